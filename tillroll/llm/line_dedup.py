"""Removal of lines that repeat across documents, exactly or nearly.

Two lines are alike if the sets of their character shingles have a Jaccard
similarity of ``SIMILARITY`` or more.  Every line gets a MinHash signature, and
lines that agree on a band of it share a bucket; buckets with the same first line
are taken together.  Each member of a bucket is checked exactly against the
bucket's first line; where that leaves members outside the first line's group,
those are compared with all others of the bucket, in blocks.  Distributed union-find joins the links, and of each group of lines
only the first one, by doc_id and place, stays.

Lines with fewer visible characters than a shingle are alike only if they are equal;
those without a letter (blank lines, braces) are never compared and stay.  A null text stays null.  Rows that repeat a doc_id
with another text are documents of their own; rows repeated in full are alike
and keep the same lines.  A null doc_id comes before all others.  Other columns
are passed on, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType

from tillroll.llm.components import connected_components
from tillroll.llm.frames import free_name, hand_over_small_batches, read_table, small_enough, stored

SHINGLE_CHARS = 8
SIMILARITY = 0.8
# Two lines at the similarity miss all bands once in 200 times, at 0.9 once in 40,000.
BANDS, BAND_ROWS = 10, 4
# Lines of a bucket compared with as many others in one step.
BLOCK = 512
# Shingles hashed at once, so that the working arrays stay in a core's cache.
_RUN = 1 << 15
# Shingles of a block compared at once.
_COLUMNS = 1 << 13
_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, (2, BANDS * BAND_ROWS), dtype=np.uint32)
# Weights of the characters in a shingle's 64-bit hash, by doubling.
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 3, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def signatures(lines: list[str]) -> np.ndarray:
    """MinHash signatures, one row per line; each line has at least ``SHINGLE_CHARS`` characters."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), dtype="<u4")
    for step in (1, 2, 4):  # from characters to hashes of 2, 4 and 8 characters
        codes = codes[:-step] * np.uint32(0x85EBCA6B) + codes[step:]
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    codes ^= codes >> np.uint32(13)
    sizes = np.array([len(line) for line in lines])
    starts = np.cumsum(sizes) - sizes
    stops = starts + sizes - SHINGLE_CHARS + 1
    found = np.full((len(lines), BANDS * BAND_ROWS), 0xFFFFFFFF, dtype=np.uint32)
    for first in range(0, len(codes), _RUN):
        part = codes[first : first + _RUN]
        a, b = np.searchsorted(stops, first, "right"), np.searchsorted(starts, first + len(part), "left")
        if a == b:
            continue
        # Even places hold the lines' own shingles, odd ones those that span a border.
        edges = np.clip(np.stack([starts[a:b], stops[a:b]], axis=1).ravel() - first, 0, len(part))
        padded = np.append(part, np.uint32(0))
        for k, (flip, factor) in enumerate(_SEEDS.T):
            hashed = (padded ^ flip) * (factor | np.uint32(1))
            hashed[-1] = 0xFFFFFFFF
            np.minimum(found[a:b, k], np.minimum.reduceat(hashed, edges)[::2], out=found[a:b, k])
    return found


@F.arrow_udf(ArrayType(LongType()))
def band_keys(lines: pa.Array) -> pa.Array:
    """The buckets of each line, one per band; a null line has none."""
    sizes = np.where(lines.is_valid().to_numpy(zero_copy_only=False), BANDS, 0)
    offsets, lines = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), lines.drop_null()
    if not len(lines):
        return pa.ListArray.from_arrays(offsets, pa.array([], pa.int64()))
    rows = signatures(lines.to_pylist()).reshape(len(lines), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        keys = (keys ^ rows[:, :, k]) * _MIX
        keys = keys ^ (keys >> np.uint64(29))
    return pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))


def shingles(line: str) -> set[str]:
    return {line[i : i + SHINGLE_CHARS] for i in range(len(line) - SHINGLE_CHARS + 1)}


@F.pandas_udf(BooleanType())
def alike(lines: pd.Series, others: pd.Series) -> pd.Series:
    """Whether the lines' shingle sets are similar enough."""
    verdicts, last, known = [], None, set()
    for line, other in zip(lines, others):
        if other != last:
            last, known = other, shingles(other)
        own = shingles(line)
        smaller, larger = sorted((len(own), len(known)))
        common = len(own & known) if smaller >= SIMILARITY * larger else 0
        verdicts.append(common >= SIMILARITY * (len(own) + len(known) - common))
    return pd.Series(verdicts)


def _lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, place, line, h) of the lines that are compared."""
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))  # before exploding, which then leaves the text behind
    lines = hashed.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    return lines.where(_has_shingles() | F.col("line").rlike(r"\p{L}")).withColumn("h", F.xxhash64("line"))


def _has_shingles() -> Column:
    """Whether a line is long enough to be like another one without being equal."""
    return F.length(F.btrim("line", F.lit(" \t\r\x0b\x0c"))) >= SHINGLE_CHARS


def _alike_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose lines are alike; ``texts`` has the lines (h, line)."""
    both = pairs.join(texts.select(F.col("h").alias("a"), F.col("line").alias("line_a")), "a")
    both = both.join(texts.select(F.col("h").alias("b"), F.col("line").alias("line_b")), "b")
    return both.where(alike("line_a", "line_b")).select("a", "b")


def line_groups(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows (node, component) for the distinct lines (by hash) that are like another one.

    ``lines`` has the hash h and the band keys of each line of ``docs``.
    """
    met = lines.select("h", F.explode("keys").alias("bucket"))
    shared = stored(met.groupBy("bucket").agg(F.min("h").alias("hub"), F.max("h").alias("last")).where("hub < last").drop("last"), "line-dedup")
    members = stored(met.join(small_enough(shared), "bucket").select("hub", "h").distinct(), "line-dedup")
    wanted = members.select("h").distinct()
    texts = stored(_lines(docs).select("h", "line").join(small_enough(wanted), "h").dropDuplicates(["h"]), "line-dedup")
    links = stored(_alike_links(members.where("h <> hub").select(F.col("h").alias("a"), F.col("hub").alias("b")), texts), "line-dedup")
    groups = connected_components(links)

    more = stored(_links_between_groups(members, groups, texts), "line-dedup")
    return connected_components(links.union(more))


def _links_between_groups(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between groups that have alike lines in one bucket.

    A bucket's lines outside its first line's group are few as a rule; they are
    dealt to blocks, as are all lines, and each block of the former meets each of
    the latter.
    """
    grouped = members.join(groups, members["h"] == groups["node"], "left").select("hub", "h", F.coalesce("component", "h").alias("root"))
    main = grouped.groupBy("hub").agg(F.min_by("root", "h").alias("main"), F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    left = grouped.join(main.where("low < high").drop("low", "high"), "hub").withColumn("outside", F.col("root") != F.col("main"))
    n_outside = left.groupBy("hub").agg(F.count_if("outside").alias("n_outside"))
    left = stored(left.join(n_outside, "hub").select("hub", "h", "root", "outside", *(
        F.ceil(F.col(n) / BLOCK).cast("int").alias(n) for n in ("n", "n_outside"))), "line-dedup")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("h"), F.col(n)).cast("int")
    rows = left.select("hub", "h", "root", F.lit(False).alias("outside"), every("n_outside").alias("i"), dealt("n").alias("j")).union(
        left.where("outside").select("hub", "h", "root", "outside", dealt("n_outside").alias("i"), every("n").alias("j")))
    met = rows.join(texts, "h").groupBy("hub", "i", "j").agg(F.collect_list(F.struct("root", "outside", "line")).alias("m"))
    return met.select("m.root", "m.outside", "m.line").mapInPandas(_compare_blocks, "a bigint, b bigint").distinct()


def shingle_rows(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct shingles, as pairs (line, number of the shingle) in order."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    for step, factor in zip((1, 2, 4), _FACTORS):  # hashes of 2, 4 and 8 characters
        codes = codes[:-step] * factor + codes[step:]
    sizes = np.array([len(line) for line in lines])
    own = np.maximum(sizes - SHINGLE_CHARS + 1, 0)
    line = np.repeat(np.arange(len(lines)), own)
    places = np.arange(len(line)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(own) + own, own)
    numbers = np.unique(codes[places], return_inverse=True)[1]
    pairs = np.sort(line << 32 | numbers)
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def common_shingles(line: np.ndarray, number: np.ndarray, is_ours: np.ndarray) -> np.ndarray:
    """How many shingles each line of ours shares with each of the others."""
    mine, n = is_ours[line], int(number.max(initial=-1)) + 1
    shared = (np.bincount(number[mine], minlength=n) > 0) & (np.bincount(number[~mine], minlength=n) > 0)
    column, place = np.cumsum(shared) - 1, np.where(is_ours, np.cumsum(is_ours), np.cumsum(~is_ours)) - 1
    total, sides = np.zeros((is_ours.sum(), (~is_ours).sum()), dtype=np.float32), []
    for side in (mine, ~mine):
        found = side & shared[number]
        rows, columns = place[line[found]], column[number[found]]
        order = np.argsort(columns)
        sides.append((rows[order], columns[order]))
    for first in range(0, int(shared.sum()), _COLUMNS):
        width, parts = min(_COLUMNS, int(shared.sum()) - first), []
        for (rows, columns), height in zip(sides, total.shape):
            a, b = np.searchsorted(columns, (first, first + width))
            parts.append(np.zeros((height, width), dtype=np.float32))
            parts[-1][rows[a:b], columns[a:b] - first] = 1
        total += parts[0] @ parts[1].T
    return total


def _compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of groups with alike lines, from arrays (root, outside, line) of two blocks each."""
    for batch in batches:
        found = set()
        for roots, outside, lines in zip(batch["root"], batch["outside"], batch["line"]):
            outside = outside.astype(bool)
            line, number = shingle_rows(lines)
            sizes, common = np.bincount(line, minlength=len(lines)), common_shingles(line, number, outside)
            near = common >= SIMILARITY * (sizes[outside][:, None] + sizes[~outside][None, :] - common)
            a, b = np.nonzero(near & (roots[outside][:, None] != roots[~outside][None, :]))
            found.update(zip(roots[outside][a].tolist(), roots[~outside][b].tolist()))
        yield pd.DataFrame(list(found), columns=["a", "b"], dtype=np.int64)


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, places: pd.Series) -> pd.Series:
    """The texts without the lines at the given places."""
    kept = []
    for text, gone in zip(texts, places):
        if text is not None and gone is not None:
            gone = set(gone)
            text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
        kept.append(text)
    return pd.Series(kept, dtype=object)


# Spark repeats a deterministic function below a filter on its result, which takes a second worker a task.
without_lines = without_lines.asNondeterministic()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, places): the places of each document's lines that an earlier line makes redundant."""
    hand_over_small_batches()
    lines = stored(_lines(docs).select("doc_id", "text_hash", "place", "h", band_keys(F.when(_has_shingles(), F.col("line"))).alias("keys")), "line-dedup")
    groups = stored(line_groups(docs, lines), "line-dedup")
    rooted = lines.join(small_enough(groups), lines["h"] == groups["node"], "left").select(
        F.struct("doc_id", "text_hash", "place").alias("at"), F.coalesce("component", "h").alias("root"))
    first = rooted.groupBy("root").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first <> last").drop("last")
    later = rooted.join(first, "root").where("at <> first")
    return later.groupBy("at.doc_id", "at.text_hash").agg(F.collect_set("at.place").alias("places"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of text, plus n_removed, the number of lines taken out."""
    gone = repeated_lines(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("_gone_id"), F.col("text_hash").alias("_gone_hash"), F.col("places").alias("_gone_places"))
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (F.xxhash64(docs["text"]) == gone["_gone_hash"]), "left")
    columns = [without_lines(docs["text"], gone["_gone_places"]).alias("text") if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size(gone["_gone_places"]), F.lit(0)).alias(free_name(docs, "n_removed")))


def without_emptied(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and without the documents that had nothing else."""
    count = free_name(docs, "n_removed")
    left = without_repeated_lines(docs)
    return left.where((F.col(count) == 0) | (F.trim(F.translate("text", "\t\n\r", "   ")) != "")).drop(count)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines went."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
