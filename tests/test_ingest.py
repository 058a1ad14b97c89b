"""Ingestion: hand-made delivery cases, retries, reruns and a brute-force replay."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from table_checks import duck, table_folders, write_tables
from tillroll.plans import deliveries, ingest
from tillroll.plans.sql_parts import TYPED_DELIVERIES_CTE
from tillroll.sources.tables import RetailTables
from tillroll.sources.workspace import new_run_dir


def day(s):
    return dt.date.fromisoformat(s)


MEMBERS = [(1, "Ann", "ONE", 1, "2018-01-01"), (2, "Bo", "TWO", 2, "2018-02-01"),
           (3, "Cy", "THREE", 1, "2018-03-01"), (4, "Di", "FOUR", 3, "2018-04-01")]
PRODUCTS = [(10, "Tea", D("2.50"), "Drinks", 5), (11, "Tea", D("1.25"), "Drinks", 5),
            (12, "Lentils", D("8.00"), "Pantry", 1), (13, "Sponge", D("3.00"), "Home", 3)]
STORES = [(1, "North", "n@example.test"), (2, "South", "s@example.test"), (3, "East", "e@example.test")]
HDR = [("t1", 1, 1, day("2022-12-31")), ("t2", 2, 1, day("2023-01-01")), ("t3", 1, 2, day("2023-01-01")),
       ("t4", 1, 1, day("2023-01-02")), ("t5", 3, None, day("2023-01-02")), ("t6", 3, 3, day("2023-01-02"))]
DTL = [("t1", 10, 2, D("5.00"), day("2022-12-31")), ("t1", 10, 2, D("5.00"), day("2022-12-31")),
       ("t1", 11, 1, D("1.25"), day("2022-12-31")), ("t2", 12, 1, D("8.00"), day("2023-01-01")),
       ("t3", 11, 4, D("5.00"), day("2023-01-01")), ("t5", 10, 1, D("2.50"), day("2023-01-02"))]
# One delivery: a replay of a stored basket, a late new basket and one new basket.
DAILY_HDR = [("d1", "t5", "3", "", "2023-01-02"), ("d1", "t7", "1", "2", "2023-01-02"),
             ("d1", "t8", "2", "2", "20230103")]
DAILY_DTL = [("d1", "t5", "10", "1", "2.50", "2023-01-02"), ("d1", "t7", "12", "1", "8.00", "2023-01-02"),
             ("d1", "t8", "11", "2", "2.50", "2023-01-03"), ("d1", "t8", "11", "2", "2.5", " 2023-01-03 ")]


def make_folder(spark, **overrides):
    tables = {"members": MEMBERS, "products": PRODUCTS, "stores": STORES, "tran_hdr": HDR, "tran_dtl": DTL,
              "daily_hdr": DAILY_HDR, "daily_dtl": DAILY_DTL}
    tables.update(overrides)
    return write_tables(spark, new_run_dir(spark, "test-input"), tables)


def run(spark, folder, root=None, run_id=None):
    t = RetailTables(spark, folder)
    store = ingest.BasketStore(spark, t.hdr, t.dtl, root or new_run_dir(spark, "test-ingest"))
    ing = ingest.Ingestor(store, t.members.select("member_id"), t.products.select("product_id"), run=run_id)
    flagged = ing.prepare(deliveries.conform_headers(t.daily_hdr), deliveries.conform_lines(t.daily_dtl),
                          name=f"rows_{uuid.uuid4().hex}")
    return store, ing.apply_all(flagged)


def test_delivery_appends_new_and_skips_replay_and_late(spark):
    store, [o] = run(spark, make_folder(spark))
    assert (o.status, o.mark, o.gate_open) == ("appended", day("2023-01-02"), True)
    assert (o.headers_appended, o.lines_appended, o.rows_skipped) == (1, 2, 4)
    assert sorted(r[0] for r in store.hdr().collect()) == ["t1", "t2", "t3", "t4", "t5", "t6", "t8"]
    assert store.dtl().where(F.col("tran_id") == "t8").count() == 2


def test_rerun_appends_nothing(spark):
    folder = make_folder(spark)
    root = new_run_dir(spark, "test-ingest")
    run(spark, folder, root)
    store, [o] = run(spark, folder, root)
    assert o.status == "closed" and o.headers_appended == 0
    assert store.hdr().count() == 7 and store.dtl().count() == 8


def test_basket_id_sent_again_in_a_later_run_is_rejected(spark):
    root = new_run_dir(spark, "test-ingest")
    run(spark, make_folder(spark), root)
    again = make_folder(spark, daily_hdr=[("d2", "t8", "2", "2", "2023-01-09")], daily_dtl=[("d2", "t8", "11", "2", "2.50", "2023-01-09")])
    store, [o] = run(spark, again, root)
    assert o.status == "rejected"
    assert store.hdr().where("tran_id = 't8'").count() == 1


def test_delivery_name_with_further_rows_keeps_both_appends(spark):
    root = new_run_dir(spark, "test-ingest")
    run(spark, make_folder(spark), root)
    more = make_folder(spark, daily_hdr=[("d1", "t9", "2", "2", "2023-01-09")], daily_dtl=[("d1", "t9", "11", "2", "2.50", "2023-01-09")])
    store, [o] = run(spark, more, root)
    assert o.status == "appended"
    assert {r[0] for r in store.hdr().where("tran_id in ('t8', 't9')").collect()} == {"t8", "t9"}


def test_job_continues_an_existing_store(spark):
    folder, root = make_folder(spark), new_run_dir(spark, "test-ingest")
    assert [r["headers_appended"] for r in ingest.ingest_all_deliveries(spark, folder, root).collect()] == [1]
    assert [r["headers_appended"] for r in ingest.ingest_all_deliveries(spark, folder, root).collect()] == [0]


def test_empty_target_takes_every_dated_row(spark):
    store, [o] = run(spark, make_folder(spark, tran_hdr=[], tran_dtl=[]))
    assert (o.status, o.mark, o.headers_appended, o.lines_appended) == ("appended", None, 3, 4)


def test_empty_delivery_files_do_nothing(spark):
    store, outcomes = run(spark, make_folder(spark, daily_hdr=[], daily_dtl=[]))
    assert outcomes == [] and store.hdr().count() == 6


def test_new_lines_without_new_header_keep_gate_shut(spark):
    folder = make_folder(spark, daily_hdr=[("d1", "t5", "3", "", "2023-01-02")],
                         daily_dtl=[("d1", "t5", "10", "1", "2.50", "2023-01-05")])
    store, [o] = run(spark, folder)
    assert (o.status, o.gate_open) == ("closed", False)
    assert store.dtl().count() == 6


def test_retry_after_failure_between_writes_equals_clean_run(spark):
    folder = make_folder(spark)
    root = new_run_dir(spark, "test-ingest")
    t = RetailTables(spark, folder)
    # An earlier attempt wrote its lines, then died before headers and log.
    partial = t.daily_dtl.select(F.lit("t8").alias("tran_id"), F.lit(11).cast("bigint").alias("product_id"),
                                 F.lit(2).alias("qty"), F.lit(D("2.50")).cast("decimal(10,2)").alias("amt"),
                                 F.lit(day("2023-01-03")).alias("tran_dt")).limit(1)
    partial.write.parquet(f"{root}/tran_dtl/batch=d1/attempt=died")
    store, [o] = run(spark, folder, root)
    assert o.status == "appended" and o.lines_appended == 2
    assert store.dtl().where(F.col("tran_id") == "t8").count() == 2
    assert store.hdr().count() == 7


@pytest.mark.parametrize(
    "daily_hdr,daily_dtl",
    [
        (DAILY_HDR + [("d1", "t8", "2", "2", "2023-01-03")], DAILY_DTL),  # header twice
        (DAILY_HDR + [("d1", "t1", "1", "1", "2023-01-03")], DAILY_DTL),  # stored id, new date
        (DAILY_HDR, DAILY_DTL + [("d1", "t8", "99", "1", "1.00", "2023-01-03")]),  # unknown product
        (DAILY_HDR + [("d1", "t9", "1", "99", "2023-01-03")], DAILY_DTL),  # unknown member
        (DAILY_HDR + [("d1", "x" * 256, "1", "1", "2023-01-03")], DAILY_DTL),  # over-long id
        (DAILY_HDR, DAILY_DTL + [("d1", "t8", "10", "1", "123456789.00", "2023-01-03")]),  # amount too large
        (DAILY_HDR + [("d1", "t9", "1", "1", "2023-02-30")], DAILY_DTL),  # impossible date
        (DAILY_HDR, DAILY_DTL + [("d1", "t9", "10", "1", "2.50", "2023-01-03")]),  # line of no basket
    ],
)
def test_invalid_delivery_is_rejected_and_writes_nothing(spark, daily_hdr, daily_dtl):
    store, [o] = run(spark, make_folder(spark, daily_hdr=daily_hdr, daily_dtl=daily_dtl))
    assert o.status == "rejected" and o.violations > 0
    assert store.hdr().count() == 6 and store.dtl().count() == 6


def test_rejected_delivery_stays_rejected_on_rerun(spark):
    folder = make_folder(spark, daily_hdr=DAILY_HDR + [("d1", "t8", "2", "2", "2023-01-03")])
    root = new_run_dir(spark, "test-ingest")
    run(spark, folder, root)
    _, [o] = run(spark, folder, root)
    assert o.status == "rejected"


def test_undated_row_is_skipped_and_reported(spark):
    folder = make_folder(spark, daily_hdr=DAILY_HDR + [("d1", "t9", "1", "1", "NA")])
    store, [o] = run(spark, folder)
    assert o.status == "appended" and o.rows_skipped == 5
    late = deliveries.late_rows(spark, folder).where(F.col("tran_id") == "t9").collect()
    assert [(r["kind"], r["reason"]) for r in late] == [("header", "undated")]


def brute_force(con):
    """Apply deliveries in order with plain Python over conformed rows."""
    hdr = con.sql(f"WITH {TYPED_DELIVERIES_CTE} SELECT delivery, tran_id, member_id, tran_dt, conform_ok FROM typed_hdr").fetchall()
    dtl = con.sql(f"WITH {TYPED_DELIVERIES_CTE} SELECT delivery, tran_id, product_id, tran_dt, conform_ok FROM typed_dtl").fetchall()
    stored = {r[0] for r in con.sql("SELECT tran_id FROM tran_hdr").fetchall()}
    mark = con.sql("SELECT max(tran_dt) FROM tran_hdr").fetchall()[0][0]
    members = {r[0] for r in con.sql("SELECT member_id FROM members").fetchall()}
    products = {r[0] for r in con.sql("SELECT product_id FROM products").fetchall()}
    names = sorted({r[0] for r in hdr} | {r[0] for r in dtl})
    out = {}
    for d in names:
        h = [r for r in hdr if r[0] == d]
        lines = [r for r in dtl if r[0] == d]

        def new(x):
            return x is not None and (mark is None or x > mark)

        dated = [r[3] for r in h if r[3] is not None]
        latest = max(dated) if dated else None
        gate = new(latest)
        nh = [r for r in h if new(r[3])]
        nl = [r for r in lines if new(r[3])]
        skipped = len(h) + len(lines) - len(nh) - len(nl)
        status, ha, la, violations = "closed", 0, 0, 0
        if gate:
            ids = [r[1] for r in nh]
            bad_rows = sum(1 for r in h + lines if not r[4])
            broken = [
                r for r in nh if r[4] and (
                    r[1] is None or ids.count(r[1]) > 1 or r[1] in stored
                    or (r[2] is not None and r[2] not in members))
            ] + [
                r for r in nl if r[4] and (
                    (r[2] is not None and r[2] not in products)
                    or r[1] is None or (r[1] not in stored and r[1] not in ids))
            ]
            violations = bad_rows + len(broken)
            if violations:
                status = "rejected"
            else:
                status, ha, la = "appended", len(nh), len(nl)
                stored |= set(ids)
        out[d] = (mark, latest, gate, status, ha, la, skipped, len(nh), len(nl), violations)
        if status == "appended":
            mark = latest if mark is None else max(mark, latest)
    return out


@pytest.mark.parametrize("folder", table_folders())
def test_sequence_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    t = RetailTables(spark, path)
    store = ingest.BasketStore(spark, t.hdr, t.dtl, new_run_dir(spark, "test-ingest"))
    ing = ingest.Ingestor(store, t.members.select("member_id"), t.products.select("product_id"))
    flagged = ing.prepare(deliveries.conform_headers(t.daily_hdr), deliveries.conform_lines(t.daily_dtl))
    got = {
        o.delivery: (o.mark, o.latest_dt, o.gate_open, o.status, o.headers_appended, o.lines_appended,
                     o.rows_skipped, o.new_headers, o.new_lines, o.violations)
        for o in ing.apply_all(flagged)
    }
    assert got == brute_force(duck(path))
    expected_rows = t.hdr.count() + sum(v[4] for v in got.values())
    assert store.hdr().count() == expected_rows
    assert store.hdr().select("tran_id").distinct().count() == expected_rows
