"""Date-partitioned storage: whole rewrite keeps rows; a window rewrite touches only its days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from table_checks import table_folders
from tillroll import schemas
from tillroll.plans import storage
from tillroll.sources.tables import RetailTables
from tillroll.sources.workspace import new_run_dir


def test_window_rewrite_replaces_only_its_partitions(spark, data_root):
    t = RetailTables(spark, f"{data_root}/{table_folders()[-1]}")
    root = new_run_dir(spark, "test-dates")
    path = f"{root}/tran_hdr"
    storage.write_by_date(t.hdr, path)
    stored = storage.read_by_date(spark, path, schemas.TRAN_HDR)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, t.hdr.collect()), key=str)
    start, end = dt.date(2023, 1, 1), dt.date(2023, 1, 31)
    window = t.hdr.where(F.col("tran_dt").between(F.lit(start), F.lit(end)))
    # Rewrite the window with changed rows: its days are replaced, other days stay as they were.
    changed = window.withColumn("store_id", F.lit(-1))
    storage.rewrite_window(spark, changed, path, start, end)
    storage.rewrite_window(spark, changed, path, start, end)
    after = storage.read_by_date(spark, path, schemas.TRAN_HDR)
    outside = ~F.coalesce(F.col("tran_dt").between(F.lit(start), F.lit(end)), F.lit(False))
    assert sorted(map(tuple, after.where(outside).collect()), key=str) == sorted(
        map(tuple, t.hdr.where(outside).collect()), key=str
    )
    inside = after.where(~outside)
    assert inside.count() == window.count()
    assert inside.where(F.col("store_id") != -1).count() == 0


def test_window_without_rows_reads_back_empty(spark):
    path = f"{new_run_dir(spark, 'test-dates')}/tran_hdr"
    day = lambda d: dt.date(2023, 1, d)
    rows = spark.createDataFrame([(f"t{d}", 1, None, day(d)) for d in (1, 2, 3, 4)] + [("t0", 1, None, None)], schemas.TRAN_HDR)
    ids = lambda: {r["tran_id"] for r in storage.read_by_date(spark, path, schemas.TRAN_HDR).collect()}
    storage.write_by_date(rows, path)
    storage.rewrite_window(spark, rows.where("tran_id <> 't2'"), path, day(2), day(3))
    assert ids() == {"t0", "t1", "t3", "t4"}
    storage.rewrite_window(spark, rows.limit(0), path, day(3), day(4))
    assert ids() == {"t0", "t1"}
