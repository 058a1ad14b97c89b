"""Approximate and sampled queries stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from table_checks import duck
from tillroll.plans import analytics


def test_member_estimates_within_tolerance(spark, data_root):
    path = f"{data_root}/sf0.01"
    est = {(r[0], r[1]): (r[2], r[3]) for r in analytics.approx_members_by_store_month(spark, path).collect()}
    exact = duck(path).sql(
        "SELECT store_id, CAST(date_trunc('month', tran_dt) AS DATE) m, count(*), count(DISTINCT member_id) "
        "FROM tran_hdr GROUP BY ALL"
    ).fetchall()
    assert len(est) == len(exact)
    within5 = 0
    for s, m, baskets, members in exact:
        got_baskets, got = est[(s, m)]
        assert got_baskets == baskets
        assert abs(got - members) <= max(2, 0.10 * members)
        within5 += abs(got - members) <= 0.05 * members
    assert within5 >= 0.95 * len(exact)


def test_quantile_ranks_within_one_percent(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = analytics.basket_value_quantiles(spark, path).collect()
    values = {}
    for r in duck(path).sql(
        "SELECT h.store_id, year(h.tran_dt), sum(d.amt) FROM tran_hdr h JOIN tran_dtl d USING (tran_id) "
        "GROUP BY h.tran_id, h.store_id, year(h.tran_dt) HAVING sum(d.amt) IS NOT NULL"
    ).fetchall():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in got:
        vals = sorted(values[(r["store_id"], r["year"])])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_is_stratified_deterministic_and_stable(spark, data_root):
    path = f"{data_root}/sf0.01"
    from tillroll.sources.tables import RetailTables

    t = RetailTables(spark, path)
    a = analytics.sample_baskets(t.hdr, t.dtl)
    b = analytics.sample_baskets(t.hdr.repartition(7), t.dtl.repartition(3))
    ids_a = {r[0] for r in a.select("tran_id").collect()}
    assert ids_a == {r[0] for r in b.select("tran_id").collect()}
    half = analytics.sample_baskets(t.hdr.where(F.col("store_id") < 30), t.dtl)
    assert {r[0] for r in half.select("tran_id").collect()} <= ids_a
    kept = {r[0]: r[1] for r in a.groupBy("store_id").count().collect()}
    for r in t.hdr.groupBy("store_id").count().collect():
        n, f = r["count"], 0.01
        assert abs(kept.get(r["store_id"], 0) - f * n) <= 4 * math.sqrt(f * n * (1 - f)) + 1
