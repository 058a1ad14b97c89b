"""Read the raw retail tables from a folder of Parquet tables.

A folder holds one Parquet table per name (``<root>/<name>.parquet``, a file
or a directory of files).  Tables are read with the explicit schemas of
:mod:`tillroll.schemas`, so column pruning and filter pushdown reach the scan
and no footer inference runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


class RetailTables:
    """Lazy handles on the seven raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.RAW[name]).parquet(self.path(name))

    @property
    def stores(self) -> DataFrame:
        return self.read("stores")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def members(self) -> DataFrame:
        return self.read("members")

    @property
    def hdr(self) -> DataFrame:
        return self.read("tran_hdr")

    @property
    def dtl(self) -> DataFrame:
        return self.read("tran_dtl")

    @property
    def daily_hdr(self) -> DataFrame:
        return self.read("daily_hdr")

    @property
    def daily_dtl(self) -> DataFrame:
        return self.read("daily_dtl")
