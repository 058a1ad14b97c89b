"""Reproducible random draws keyed on row content.

``rand(seed)`` depends on partitioning, so generated tables would change with
cluster size.  A draw here is a hash of ``seed:purpose:key``: the first 15 hex
digits of its MD5 as a non-negative integer, reduced into the wanted range.
The same seed and key give the same value on any partitioning, and any engine
with MD5 can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(seed: int, purpose: str, *keys: Column) -> Column:
    """A 60-bit non-negative integer from MD5 of ``seed:purpose:key...``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def draw(seed: int, purpose: str, keys: list[Column], lo, hi) -> Column:
    """A uniform integer in [lo, hi], both included (bounds may be columns)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = (hi_c - lo_c + F.lit(1)).cast("bigint")
    return (lo_c + F.pmod(keyed_hash(seed, purpose, *keys), span)).cast("bigint")
