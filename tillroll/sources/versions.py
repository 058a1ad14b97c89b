"""Write-once table folders: every write adds a new version, readers take the newest.

A table folder holds ``v=<time>-<id>`` sub-folders, each written once by one
job.  A version counts once its ``_SUCCESS`` marker exists, so a job that died
half-way leaves a version nobody reads.  Nothing is ever deleted: replacing a
table means writing a newer version, and repeating a load writes a newer
version with the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def sub_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def new_version(table_dir: str, note: str = "") -> str:
    """A fresh version folder; ``note`` ends its name, for what readers must know before its files."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{table_dir.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:12]}{note and '-'}{note}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of the finished versions, oldest first."""
    out = []
    for name in sub_folders(spark, table_dir):
        if name.startswith("v=") and exists(spark, f"{table_dir.rstrip('/')}/{name}/_SUCCESS"):
            out.append(f"{table_dir.rstrip('/')}/{name}")
    return out


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None
