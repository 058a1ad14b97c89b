"""Copying tables to and from an external SQL database over JDBC.

Reads split a numeric key range across tasks (``partitionColumn``), and a
query such as the ingestion mark can run inside the database so only its
one-row result crosses the connection.  Callers pass the URL and driver
options; no credentials are read here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, options: dict | None = None, mode: str = "append") -> None:
    df.write.format("jdbc").options(url=url, dbtable=table, **(options or {})).mode(mode).save()


def read_table(spark: SparkSession, url: str, table: str, key: str | None = None, partitions: int = 8,
               options: dict | None = None) -> DataFrame:
    """Read a table; with a numeric ``key``, in ``partitions`` parallel key ranges."""
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **(options or {}))
    if key:
        bounds = (
            spark.read.format("jdbc")
            .options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", **(options or {}))
            .load()
            .first()
        )
        if bounds is not None and bounds[0] is not None:
            reader = reader.options(
                partitionColumn=key, lowerBound=str(bounds[0]), upperBound=str(bounds[1]), numPartitions=str(partitions)
            )
    return reader.load()


def query_scalar(spark: SparkSession, url: str, sql: str, options: dict | None = None):
    """Run a one-row query inside the database and return its first value."""
    row = spark.read.format("jdbc").options(url=url, query=sql, **(options or {})).load().first()
    return None if row is None else row[0]


def mark_in_database(spark: SparkSession, url: str, options: dict | None = None):
    """The latest stored header date, computed by the database."""
    return query_scalar(spark, url, "SELECT MAX(tran_dt) FROM tran_hdr", options)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same rows as multisets (types compared as stored)."""
    cols = a.columns
    left = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    right = b.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return left.exceptAll(right).limit(1).count() == 0 and right.exceptAll(left).limit(1).count() == 0
