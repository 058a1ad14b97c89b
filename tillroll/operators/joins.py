"""Joins with a small side whose size is checked, and partitions whose number follows the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a dimension may have to be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Rows of a few narrow columns that one task sorts and groups in memory (some hundred MB).
TASK_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check runs a bounded count (it stops reading after ``max_rows + 1``
    rows) of ``df``, or of ``bound_by`` when given: a frame known to have at
    least as many rows (the raw table ``df`` was filtered or deduplicated
    from), which is cheaper to count.  Beyond the bound the frame is returned
    unmarked and Catalyst plans a shuffle join, with adaptive execution free
    to re-plan at run time.
    """
    n = (bound_by if bound_by is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def flag_membership(small: DataFrame, key: str, big: DataFrame, big_key: str, flag: str,
                    max_rows: int = DEFAULT_BROADCAST_ROWS, key_count: int | None = None) -> DataFrame:
    """``small`` plus a boolean ``flag``: whether its ``key`` occurs in ``big[big_key]``.

    Meant for a small batch (a delivery) checked against a large table (all
    stored headers, all members).  When the batch has at most ``max_rows``
    distinct keys (counted exactly), those keys are broadcast and the large
    table is only scanned and filtered, never shuffled; only its matching keys
    move.  Beyond the bound a shuffle join is planned instead.  ``key_count``,
    when the caller already counted the distinct keys, saves the count.
    """
    keys = small.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    probe = big.select(F.col(big_key).alias("_k")).where(F.col("_k").isNotNull())
    n = key_count if key_count is not None else keys.count()
    if n <= max_rows:
        found = probe.join(F.broadcast(keys), "_k", "left_semi").distinct()
    else:
        found = probe.distinct()
    found = found.select("_k", F.lit(True).alias(flag))
    joined = small.join(found, small[key] == found["_k"], "left").drop("_k")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def rows_matching(big: DataFrame, key: str, small_keys: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose ``key`` is among ``small_keys`` (a one-column frame named ``key``).

    With at most ``max_rows`` distinct small keys (counted exactly) the keys
    are broadcast, so ``big`` is scanned and filtered without a shuffle.
    """
    keys = small_keys.select(key).where(F.col(key).isNotNull()).distinct()
    if keys.count() <= max_rows:
        return big.join(F.broadcast(keys), key, "left_semi")
    return big.join(keys, key, "left_semi")


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to partitions of about ``TASK_ROWS`` rows, given that it has at most ``rows``.

    The session's number of shuffle partitions is fixed, so the rows of a task,
    and its memory, grow with the data.  While that number suffices, ``df`` is
    returned unchanged and the joins and groupings that follow plan their own shuffle.
    """
    n = -(-rows // TASK_ROWS)
    return df.repartition(n, *keys) if n > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df
