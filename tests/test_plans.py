"""Plan shape: built-in operators only, pruned scans, bounded broadcasts."""

from __future__ import annotations

from tillroll.plans import analytics, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_evaluation(spark, data_root):
    path = f"{data_root}/sf0.001"
    for fn in (reports.member_total_sales, reports.member_avg_basket, reports.product_total_sales,
               analytics.store_yearly_sales, analytics.member_running_spend):
        text = plan(fn(spark, path))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_member_report_reads_only_needed_columns(spark, data_root):
    text = plan(reports.member_total_sales(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<tran_id:string,amt:decimal(10,2)>" in text
    assert "ReadSchema: struct<tran_id:string,member_id:bigint>" in text


def test_lines_are_summed_per_basket_before_the_join(spark, data_root):
    text = plan(reports.member_total_sales(spark, f"{data_root}/sf0.001"))
    # a partial aggregate sits directly on the line scan, before any exchange
    assert "partial_sum" in text


def test_lines_meet_the_catalogue_through_a_broadcast(spark, data_root):
    text = plan(reports.product_lines(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_small_batch_probes_large_table_through_a_broadcast(spark, data_root):
    from tillroll.operators.joins import flag_membership
    from tillroll.sources.tables import RetailTables

    t = RetailTables(spark, f"{data_root}/sf0.001")
    small = t.hdr.limit(5)
    text = plan(flag_membership(small, "tran_id", t.hdr, "tran_id", "found"))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_partitions_follow_the_rows(spark, monkeypatch):
    from tillroll.operators import joins

    hdr = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "tran_id string, member_id bigint")
    dtl = spark.createDataFrame([("a", 5), ("a", 5), ("b", 5), ("c", 5), ("c", 6)], "tran_id string, product_id bigint")
    want = [(5, 2, 1, 0.5), (6, 1, 0, 0.0)]
    few = analytics.repeat_rate(hdr, dtl)
    assert "REPARTITION_BY_NUM" not in plan(few) and sorted(map(tuple, few.collect())) == want
    monkeypatch.setattr(joins, "TASK_ROWS", 1)
    dtl = dtl.union(dtl)  # ten rows, more than the session's eight partitions
    many = analytics.repeat_rate(hdr, dtl)
    assert plan(many).count("REPARTITION_BY_NUM") == 2 and sorted(map(tuple, many.collect())) == want
