"""Dense numbering of a large table by key, without a single-partition window.

A global ``row_number()`` moves every row into one task.  Here rows are range
partitioned on the key, each partition numbers its own rows, and partition
offsets (one number per partition) turn local numbers into global ones.  The
number of a row is the rank of its key, so it does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_by_key(df: DataFrame, key: str, workdir: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``idx`` = 0-based rank of the (unique) ``key``.

    The range-partitioned rows are written once to ``workdir`` (a new folder),
    so the partition counts and the numbering read the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key).withColumn("_pid", F.spark_partition_id())
    ranged.write.mode("errorifexists").parquet(workdir)
    stored = spark.read.parquet(workdir)
    counts = sorted((r["_pid"], r["n"]) for r in stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = {}, 0
    for pid, c in counts:
        offsets[pid] = total
        total += c
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else None
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(key)) - F.lit(1)
    if offset_map is None:
        return stored.drop("_pid").withColumn("idx", F.lit(0).cast("bigint")).limit(0)
    return stored.select(*[c for c in stored.columns if c != "_pid"], (offset_map[F.col("_pid")] + local).cast("bigint").alias("idx"))
