"""Generated tables: bounds, reproducibility across partitionings, expansion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans import generate
from tillroll.plans.dimensions import loaded_products
from tillroll.sources.tables import RetailTables
from tillroll.sources.workspace import new_run_dir


def test_expand_zero_gives_no_rows(spark):
    df = spark.createDataFrame([(1, 0), (2, 3)], "k int, n int")
    out = generate.expand(df, "n", "i").collect()
    assert sorted((r["k"], r["i"]) for r in out) == [(2, 0), (2, 1), (2, 2)]


def test_headers_same_on_any_partitioning_and_in_bounds(spark, data_root):
    t = RetailTables(spark, f"{data_root}/sf0.001")
    start, end = dt.date(2022, 1, 1), dt.date(2022, 3, 31)
    a = generate.headers(spark, t.members.repartition(1), t.stores, new_run_dir(spark, "t"), 7, start, end)
    b = generate.headers(spark, t.members.repartition(13), t.stores.repartition(5), new_run_dir(spark, "t"), 7, start, end)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    per_day = a.groupBy("tran_dt").count().collect()
    for r in per_day:
        lo, hi = (15, 24) if r["tran_dt"].weekday() >= 5 else (1, 10)
        assert lo <= r["count"] <= hi
    assert len(per_day) == (end - start).days + 1
    assert all(r[0].startswith(r[3].isoformat() + "T") for r in rows_a)
    assert len({r[0] for r in rows_a}) == len(rows_a)


def test_lines_priced_within_caps_and_reproducible(spark, data_root):
    t = RetailTables(spark, f"{data_root}/sf0.001")
    cat = loaded_products(t.products)
    hdr = t.hdr.where(F.col("tran_dt") < F.lit(dt.date(2022, 3, 1)))
    a = generate.lines(hdr, cat, new_run_dir(spark, "t"), 3)
    b = generate.lines(hdr.repartition(11), cat.repartition(3), new_run_dir(spark, "t"), 3)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    joined = a.join(cat, "product_id")
    assert joined.where((F.col("qty") < 1) | (F.col("qty") > F.col("max_qty"))).count() == 0
    assert joined.where(F.col("amt") != F.col("price") * F.col("qty")).count() == 0
    counts = a.groupBy("tran_id").count().agg(F.min("count"), F.max("count")).first()
    assert 1 <= counts[0] and counts[1] <= 10
