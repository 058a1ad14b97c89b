"""Writing stored tables: the report tables and date-partitioned fact storage.

Date partitions let date filters prune whole folders and let a rewrite of a
date window replace only that window.  Each write adds a new version holding
the dates it wrote (``<path>/v=<version>/tran_dt=<day>``); a reader takes, for
every date, the newest finished version that covers it.  A version covers the
dates it holds and, if it rewrote a window, every date of that window, so a day
that lost all its rows reads back empty.  Other dates keep their older version,
and nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.plans import reports
from tillroll.sources import versions
from tillroll.sources.tables import RetailTables
from tillroll.sources.warehouse import Warehouse, default_root
from tillroll.sources.workspace import new_run_dir

# The namespace that the stored reports are declared in.
REPORTS_NAMESPACE = "sales_reports"

# The five sales reports, by the name each is stored under.
SALES_REPORTS = {
    "member_total_sales": lambda t: reports.total_sales_by_member(t.hdr, t.dtl),
    "member_avg_basket": lambda t: reports.avg_basket_by_member(t.hdr, t.dtl),
    "member_yearly_sales": lambda t: reports.yearly_sales_by_member(t.hdr, t.dtl),
    "product_total_sales": lambda t: reports.total_sales_by_product(t.products, t.dtl),
    "product_avg_sales": lambda t: reports.avg_sales_by_product(t.products, t.dtl),
}


def write_reports(spark: SparkSession, t: RetailTables, warehouse: Warehouse, namespace: str | None = None) -> DataFrame:
    """Compute and store each report whole; return (report_name, row_count) read back."""
    rows = []
    for name, build in SALES_REPORTS.items():
        stored = warehouse.replace(build(t), f"reports/{name}")
        if namespace:
            warehouse.declare_namespace(namespace)
            location = warehouse.current(f"reports/{name}")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} USING parquet LOCATION '{location}'")
            spark.sql(f"ALTER TABLE {namespace}.{name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(f"{namespace}.{name}")
        rows.append((name, stored.count()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


# Rows one task writes into one date folder before the date is split over more tasks.
ROWS_PER_DATE_TASK = 4_000_000


def write_by_date(df: DataFrame, path: str, rows_per_task: int = ROWS_PER_DATE_TASK,
                  window: tuple[dt.date, dt.date] | None = None) -> None:
    """Write rows partitioned by their own ``tran_dt`` as a new version of ``path``.

    ``window`` is the span of dates, both included, that the rows replace.

    The busiest date's row count (one small aggregate) sets how many tasks
    share a date: rows are hash-partitioned on the date plus a salt below that
    number, so every date is written in parallel and no task holds more than
    about ``rows_per_task`` rows of one date.
    """
    busiest = df.groupBy("tran_dt").count().agg(F.max("count")).first()[0] or 0
    tasks_per_date = max(1, -(-int(busiest) // rows_per_task))
    keys = [F.col("tran_dt")]
    if tasks_per_date > 1:
        keys.append(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(tasks_per_date)))
    df.repartition(*keys).write.mode("errorifexists").partitionBy("tran_dt").parquet(
        versions.new_version(path, "to".join(day.isoformat() for day in window or ())))


_NULL_DATE = "__HIVE_DEFAULT_PARTITION__"
_WINDOW = re.compile(r"(\d{4}-\d\d-\d\d)to(\d{4}-\d\d-\d\d)$")


def read_by_date(spark: SparkSession, path: str, schema) -> DataFrame:
    """For every date, the rows of the newest finished version covering that date."""
    cols = [f.name for f in schema.fields]
    newest: dict[str, str] = {}
    for version in versions.committed_versions(spark, path):
        if span := _WINDOW.search(version):
            first, last = (f"tran_dt={day}" for day in span.groups())
            newest = {folder: v for folder, v in newest.items() if not first <= folder <= last}
        for folder in versions.sub_folders(spark, version):
            if folder.startswith("tran_dt="):
                newest[folder] = version.rsplit("/", 1)[1]
    if not newest:
        return spark.createDataFrame([], schema)
    keys = [f"{v}/{d}" for d, v in newest.items()]
    full = T.StructType(
        [f for f in schema.fields if f.name != "tran_dt"]
        + [T.StructField("v", T.StringType()), T.StructField("tran_dt", T.DateType())]
    )
    day_text = F.coalesce(F.date_format("tran_dt", "yyyy-MM-dd"), F.lit(_NULL_DATE))
    rows = spark.read.schema(full).parquet(path)
    rows = rows.where(F.concat(F.lit("v="), F.col("v"), F.lit("/tran_dt="), day_text).isin(*keys))
    return rows.select(*cols)


def rewrite_window(spark: SparkSession, source: DataFrame, path: str, start: dt.date, end: dt.date) -> None:
    """Rewrite the partitions of dates start..end (both included) from ``source``."""
    window = source.where(F.col("tran_dt").between(F.lit(start), F.lit(end)))
    write_by_date(window, path, window=(start, end))


def date_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    frames = []
    for table, schema in (("tran_hdr", schemas.TRAN_HDR), ("tran_dtl", schemas.TRAN_DTL)):
        stored = read_by_date(spark, f"{root}/{table}", schema)
        frames.append(
            stored.groupBy("tran_dt").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(table).alias("table_name"), "tran_dt", "row_count"
            )
        )
    return frames[0].unionByName(frames[1])


# ---------------------------------------------------------------- jobs

def run_sales_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the five sales reports and store each as a table; return their row counts."""
    t = RetailTables(spark, tables_dir)
    return write_reports(spark, t, Warehouse(spark, default_root(spark, tables_dir)), REPORTS_NAMESPACE)


def partition_facts_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite stored headers and lines partitioned by date; return rows per table and date."""
    t = RetailTables(spark, tables_dir)
    root = new_run_dir(spark, "partition_facts_by_date")
    write_by_date(t.hdr, f"{root}/tran_hdr")
    write_by_date(t.dtl, f"{root}/tran_dtl")
    return date_partition_counts(spark, root)
