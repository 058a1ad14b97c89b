"""Near-duplicate documents by SimHash, compared in bit slices.

A fingerprint has one bit per position of the hashes of a text's word shingles:
set if more than half of them set it.  Documents whose fingerprints differ in
at most ``radius`` bits are linked, and linked documents form groups.

Equal fingerprints are merged first.  The 64 bits are cut into ``radius + 2``
parts; two fingerprints within the radius agree on two parts at least, so each
pair of parts names a bucket in which they meet.  Buckets are compared in
blocks that store bit planes vertically: one machine word holds the same bit of
64 fingerprints, and a carry-save counter per lane adds up differences for all
of them at once, until every lane has left the radius.  A bucket too large for
a block takes an exact way whose cost is linear in its members: two
fingerprints are within the radius if and only if some value lies half-way
between them, so members meet at such values.

Null and empty texts, and texts without words, have fingerprint zero and are
linked like any other.  Texts with fewer words than a shingle count as one
shingle.  Repeated rows share a group; a null doc_id belongs to its group but
never names it, unless all ids of the group are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.frames import free_name, read_table, small_enough, stored, text_udf

SHINGLE_WORDS = 3
RADIUS = 2
# Fingerprints compared with each other at once; larger buckets take the half-way values.
BLOCK = 1024
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def within_radius(values: np.ndarray, radius: int) -> np.ndarray:
    """Which pairs of ``values`` (uint64) differ in at most ``radius`` bits, as a boolean matrix."""
    n = len(values)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    lanes = np.zeros((64, -(-n // 64) * 64), dtype=np.uint8)
    lanes[:, :n] = bits
    planes = np.packbits(lanes, axis=1, bitorder="little").view("<u8")
    flips = np.where(bits, _ALL, np.uint64(0))
    counter = [np.zeros((n, planes.shape[1]), dtype=np.uint64) for _ in range(radius.bit_length())]
    gone = np.zeros_like(planes, shape=(n, planes.shape[1]))
    # Values are near themselves and padding means nothing: neither keeps a block from being abandoned.
    idle = np.zeros((n, lanes.shape[1]), dtype=np.uint8)
    idle[np.arange(n), np.arange(n)] = idle[:, n:] = 1
    idle = np.packbits(idle, axis=1, bitorder="little").view("<u8")
    for k in range(64):
        carry = planes[k][None, :] ^ flips[k][:, None]
        for digit in counter:
            digit ^= carry
            carry &= ~digit
        gone |= carry
        if k % 8 == 7 and (_over(counter, radius) | gone | idle == _ALL).all():
            break
    near = ~(_over(counter, radius) | gone)
    return np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :n].astype(bool)


def _over(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose count is above the radius, comparing from the highest digit down."""
    above, equal = np.zeros_like(counter[0]), np.full_like(counter[0], _ALL)
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal = equal & counter[k]
        else:
            above = above | (equal & counter[k])
            equal = equal & ~counter[k]
    return above


def _spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """One link for each value that has a smaller-placed one in its group: as connected as all pairs."""
    near = within_radius(values, radius)
    root = np.arange(len(values))
    while True:
        new = np.where(near, root[None, :], len(values)).min(axis=1)
        if (new == root).all():
            break
        root = new
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def _compared(radius: int):
    """Buckets (array of fingerprints each) to links, many small buckets sharing a block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(block: list[np.ndarray]) -> pd.DataFrame:
            a, b = _spanning_links(np.unique(np.concatenate(block)).astype("<i8").view("<u8"), radius)
            return pd.DataFrame({"a": a.view("<i8"), "b": b.view("<i8")})

        block, size = [], 0
        for batch in batches:
            for members in batch["members"]:
                if size + len(members) > BLOCK:
                    yield links(block)
                    block, size = [], 0
                block.append(np.asarray(members))
                size += len(members)
        if block:
            yield links(block)

    return run


def _half_way_links(values: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprints (f) that meet at a value half-way between them."""
    far = [(sum(1 << b for b in bits), n) for n in range((radius + 1) // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*(F.struct(F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("m"), F.lit(n).alias("n")) for m, n in far))
    met = values.select("f", F.explode(masks).alias("x")).select("f", F.col("f").bitwiseXOR(F.col("x.m")).alias("half"), F.col("x.n").alias("n"))
    hub = met.where(F.col("n") <= radius // 2).groupBy("half").agg(F.min("f").alias("hub"))
    return met.join(hub, "half").where("f <> hub").select(F.col("f").alias("a"), F.col("hub").alias("b")).distinct()


def fingerprint_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column f) as all pairs within the radius would."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    masks = [(i, x | y) for i, (x, y) in enumerate(combinations(parts, 2))]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("f").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m).cast("long"))) for i, m in masks))
    met = values.select("f", F.explode(keys).alias("bucket"))
    crowded = stored(met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "simhash")
    members = stored(met.join(small_enough(crowded), "bucket"), "simhash")
    blocks = members.where(F.col("n") <= BLOCK).groupBy("bucket").agg(F.collect_list("f").alias("members"))
    compared = blocks.select("members").mapInPandas(_compared(radius), "a bigint, b bigint")
    return compared.union(_half_way_links(members.where(F.col("n") > BLOCK).select("f").distinct(), radius))


def _rooted_rows(docs: DataFrame, shingle_words: int, radius: int, *keys: str) -> DataFrame:
    """Rows (doc_id, keys, f, root, component_id) for every row of ``docs``; root is one value per group."""
    marks = stored(docs.select("doc_id", *keys, text_udf(lambda t: fingerprint(t, shingle_words), "bigint")("text").alias("f")), "simhash")
    values = stored(marks.groupBy("f").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = connected_components(fingerprint_links(values.select("f"), radius))
    rooted = values.join(groups, values["f"] == groups["node"], "left").select(
        "f", "first_id", F.coalesce("component", "f").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "root").select("f", "root", "component_id")
    return marks.join(small_enough(stored(named, "simhash")), "f").select("doc_id", *keys, "f", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Rows (doc_id, f, component_id) for every row of ``docs``; component_id is the group's smallest doc_id."""
    return _rooted_rows(docs, shingle_words, radius).select("doc_id", "f", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest doc_id.

    Rows get a stored number, which decides between rows that repeat a doc_id or
    have none; a row with a doc_id comes before those without.
    """
    key = free_name(docs, "row_number")
    docs = stored(docs.withColumn(key, F.monotonically_increasing_id()), "simhash")
    rows = stored(_rooted_rows(docs.select("doc_id", "text", F.col(key).alias("row")), shingle_words, radius, "row").select(
        "root", F.struct(F.col("doc_id").isNull(), "doc_id", "row").alias("at")), "simhash")
    first = rows.groupBy("root").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select("root", "first.row")
    later = rows.select("root", F.col("at.row").alias(key)).join(small_enough(first), "root").where(F.col(key) != F.col("row"))
    return docs.join(small_enough(stored(later.select(key), "simhash")), key, "left_anti").drop(key)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
