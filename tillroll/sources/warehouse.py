"""A folder of stored retail tables, optionally declared in the Spark catalog.

Each table is Parquet under ``<root>/<table>``, written once per load as a new
version (:mod:`tillroll.sources.versions`); readers and the catalog follow the
newest finished version, so loading the same input twice leaves a table with
the same rows and no file is ever deleted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.sources import versions
from tillroll.sources.workspace import shared_root

# Stored retail tables and their schemas, parents before children.
STORED = {
    "member": schemas.MEMBERS,
    "product": schemas.PRODUCTS,
    "store": schemas.STORES,
    "tran_hdr": schemas.TRAN_HDR,
    "tran_dtl": schemas.TRAN_DTL,
}


def default_root(spark: SparkSession, source_dir: str) -> str:
    """The warehouse that belongs to one source folder, under the shared root."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/tillroll/warehouse/{key}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def current(self, table: str) -> str | None:
        """Folder of the table's newest finished version."""
        return versions.latest_version(self.spark, self.path(table))

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Replace a whole table by writing a new version; return it read back."""
        df.write.mode("errorifexists").parquet(versions.new_version(self.path(table)))
        return self.read(table)

    def read(self, table: str, schema=None) -> DataFrame:
        path = self.current(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no finished version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def declare_namespace(self, namespace: str) -> None:
        """Create the namespace, its folder under this warehouse's shared root, if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.root}/_namespaces/{namespace}'")

    def declare(self, namespace: str) -> None:
        """Declare the namespace and its five typed tables if absent."""
        self.declare_namespace(namespace)
        for table, schema in STORED.items():
            cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
            location = self.current(table)
            if location is None:
                location = versions.new_version(self.path(table))
                self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(location)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {namespace}.{table} ({cols}) USING parquet LOCATION '{location}'"
            )

    def refresh(self, namespace: str, table: str) -> None:
        """Point the catalog table at the newest version and drop cached file lists."""
        self.spark.sql(f"ALTER TABLE {namespace}.{table} SET LOCATION '{self.current(table)}'")
        self.spark.catalog.refreshTable(f"{namespace}.{table}")
