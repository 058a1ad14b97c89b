"""Reading documents, storing intermediate tables and drawing bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll.sources.workspace import new_run_dir

# Rows of a two- or three-column table that may be shipped whole to every task (some tens of MB).
BROADCAST_ROWS = 1_000_000
# Resolution of the share of rows that a hash sample keeps.
_SHARES = 1 << 30
# Bytes of texts that Spark hands to a Python worker at once, unless a single text is longer.
BATCH_BYTES, _DEFAULT_BYTES = 4 << 20, "67108864b"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder of the shared workspace and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    every reader sees the same rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, columns: list[str], rows: list[tuple[int, ...]]) -> DataFrame:
    """Rows of whole numbers as a table that is part of the plan.

    Rows given to Spark as Python objects are unpacked by Python workers on the
    executors, which keep their memory for a while after; an Arrow table needs none.
    """
    values = zip(*rows) if rows else [()] * len(columns)
    return spark.createDataFrame(pa.table({c: pa.array(v, pa.int64()) for c, v in zip(columns, values, strict=True)}))


def small_enough(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged (a shuffle join).

    Meant for narrow frames of fixed-size columns, where rows bound bytes.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def hash_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), the same ones on every run.

    A row is in the sample by the hash of its key, so the choice does not
    depend on partitions or order; the result is cut at ``2 * rows``.
    """
    total = df.count()
    share = _SHARES if total <= rows else max(1, int(_SHARES * rows / total))
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_SHARES)) < share).limit(2 * rows)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hand_over_small_batches() -> None:
    """Let Python workers receive about ``BATCH_BYTES`` at once, unless the session sets a limit of its own.

    A batch of whole texts is held several times over while a worker turns it
    into its result, so its size decides how much memory a worker needs.  The limit
    changes no result and stays far above what short rows need.
    """
    conf, name = SparkSession.active().conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(name) == _DEFAULT_BYTES:
        conf.set(name, str(BATCH_BYTES))


def text_udf(function: Callable[[str], object], returns: str):
    """A vectorised function of a text column; null counts as empty text.

    ``function`` returns one value, or a tuple if ``returns`` is a struct.
    """
    hand_over_small_batches()

    def values(texts: pd.Series) -> list:
        return [function(t if isinstance(t, str) else "") for t in texts]

    if not returns.lstrip().lower().startswith("struct"):
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series(values(texts), dtype=object)
    else:
        fields = DataType.fromDDL(returns).names

        def run(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(values(texts), columns=fields)

    return F.pandas_udf(run, returns)
