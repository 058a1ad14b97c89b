"""Shared folders for jobs that write.

Jobs that write tables or cut lineage work under the folder the cluster names
in ``spark.checkpoint.dir``: a shared file system every executor can reach.
Each run takes a fresh sub-folder, so concurrent or repeated runs never touch
each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a shared folder"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tillroll/{purpose}/{uuid.uuid4().hex}"
