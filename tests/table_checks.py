"""The test tables, DuckDB views over them, and comparison of rows."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("stores", "products", "members", "tran_hdr", "tran_dtl", "daily_hdr", "daily_dtl")


def table_folders() -> list[str]:
    """The small clean tables, plus the copy with odd rows when it is present."""
    root = os.environ["TEST_DATA_DIR"]
    return ["sf0.001"] + (["odd"] if os.path.isdir(f"{root}/odd") else [])


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(a) == Counter(b)


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small hand-made tables as Parquet under ``folder``; returns the folder."""
    from tillroll import schemas

    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RAW[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
