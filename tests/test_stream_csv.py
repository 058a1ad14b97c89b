"""Streaming ingestion of daily CSV files landing in a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans import ingest
from tillroll.sources.tables import RetailTables
from tillroll.sources.workspace import new_run_dir
from tillroll.streaming.deliveries import DeliveryStream

from test_ingest import make_folder


def land_csv(spark, landing, kind, delivery, header, rows):
    path = f"{landing}/{kind}/delivery={delivery}"
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in header)).coalesce(1).write.option(
        "header", True
    ).csv(path)


def test_csv_deliveries_stream_in_name_order_with_columns_bound_by_name(spark):
    folder = make_folder(spark, daily_hdr=[], daily_dtl=[])
    t = RetailTables(spark, folder)
    root = new_run_dir(spark, "test-stream-csv")
    landing = f"{root}/landing"
    # Line files land before header files; columns arrive in another order than stored.
    land_csv(spark, landing, "dtl", "d2", ["amt", "tran_id", "qty", "product_id", "tran_dt"],
             [("2.50", "t9", "1", "10", "2023-01-04")])
    land_csv(spark, landing, "dtl", "d1", ["tran_dt", "amt", "qty", "product_id", "tran_id"],
             [("2023-01-03", "2.50", "2", "11", "t8"), ("2023-01-03", "2.50", "2", "11", "t8")])
    land_csv(spark, landing, "hdr", "d2", ["tran_dt", "member_id", "store_id", "tran_id"],
             [("2023-01-04", "3", "1", "t9")])
    land_csv(spark, landing, "hdr", "d1", ["tran_id", "tran_dt", "store_id", "member_id"],
             [("t8", "20230103", "2", "2"), ("t5", "2023-01-02", "3", "NA")])
    store = ingest.BasketStore(spark, t.hdr, t.dtl, f"{root}/store")
    stream = DeliveryStream(spark, landing, store, t.members.select("member_id"), t.products.select("product_id"),
                            f"{root}/checkpoint", file_format="csv")
    stream.run_available()
    log = {r["delivery"]: (r["mark"], r["status"], r["headers_appended"], r["lines_appended"], r["rows_skipped"])
           for r in stream.log().collect()}
    assert log == {
        "d1": (dt.date(2023, 1, 2), "appended", 1, 2, 1),
        "d2": (dt.date(2023, 1, 3), "appended", 1, 1, 0),
    }
    assert store.dtl().where(F.col("tran_id") == "t8").count() == 2
    assert store.hdr().where(F.col("tran_id").isin("t8", "t9")).count() == 2
