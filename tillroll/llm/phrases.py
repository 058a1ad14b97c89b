"""Phrases whose words keep company far more often than their own frequencies explain.

A phrase is a run of two to ``LONGEST`` words without punctuation inside.  Its score is
the count it has, times the language's words, over the counts of its two parts, at the
weakest of its cuts.  A phrase that always stands inside the same longer one is dropped.

The search is best first.  A phrase is never more frequent than its parts, so no phrase
beginning or ending with a word of count f can score above ``1000 * n / f``.  Rare words
thus promise most: they are opened first, and only phrases that begin or end with an open
word are grown, a word at a time, from phrases that are frequent themselves.  Once the last
phrase asked for scores above all that unopened words could still give, a
language is settled, ties included; otherwise more words are opened.

Tasks count the phrases of their texts exactly and hand on the counts.  Which phrases may
grow is looked up in a bit set of at most ``BITS`` bits, whatever the corpus; a false
hit costs a count that is thrown away later and changes no result.

A null language is ``und``; null and empty texts have no words.  Repeated rows
count as often as they occur, texts may be of any length, ties are ranked by count and then by
the phrase's bytes, an empty table gives an empty result, and other columns are never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import hand_over_small_batches, read_table, small_enough, stored

LONGEST = 5
# Lengths counted in one reading of the texts; few phrases are left to grow by the last.
GROWTH = ((2,), (3,), (4, LONGEST))
SUPPORT = 100
TOP = 2000
# Words opened per language at first, and by how much more each time a language is not settled.
FIRST_OPEN, MORE = 32 * TOP, 8
# Most bits of the set of phrases that may grow (64 MB), and bits per phrase below that.
BITS, BITS_PER_PHRASE = 1 << 29, 16
# Words counted at once.
BLOCK_WORDS = 1 << 21
# First steps of the last ranking are taken in so many parts of each language.
PARTS = 64

_BREAK = b"."
_TO_BREAK = bytes(_BREAK[0] if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_EXACT = "decimal(18,0)"


def words_of(text: str) -> list[bytes]:
    """The words of a text with ASCII letters in lower case; ``_BREAK`` stands between its pieces."""
    return text.encode().lower().translate(_TO_BREAK).replace(_BREAK, b" . ").split()


def word_hashes(lang: str, words: Iterable[bytes]) -> np.ndarray:
    seed, digest = xxhash.xxh32_intdigest(lang), xxhash.xxh64_intdigest
    return np.array([digest(w, seed) for w in words], dtype=np.uint64)


def longer_hash(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word; a phrase of one word has its word's hash."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * _FACTOR
    return mixed ^ following


def _phrase_hash(lang: str, phrase: str) -> int:
    return int(reduce(longer_hash, word_hashes(lang, phrase.encode().split(b" "))[:, None])[0])


class PhraseSet:
    """A set of phrases as bits at their hashes, filled from bitmap rows of 32,768 bits."""

    def __init__(self, n_bits: int, rows: list):
        self.mask, self.bits = np.uint64(n_bits - 1), np.zeros(max(4096, n_bits // 8), dtype=np.uint8)
        for bucket, bitmap in rows:
            self.bits[4096 * bucket - 4096 : 4096 * bucket] = np.frombuffer(bitmap, dtype=np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self.mask
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrase_set(phrases: DataFrame) -> PhraseSet:
    """The phrases (lang, phrase) as a set of bounded size."""
    wanted = phrases.count() * BITS_PER_PHRASE
    n_bits = min(BITS, 1 << max(15, int(wanted).bit_length()))
    place = F.pandas_udf(lambda langs, texts: pd.Series([_phrase_hash(*x) & n_bits - 1 for x in zip(langs, texts)], dtype="int64"), "bigint")
    bits = phrases.select((place("lang", "phrase") + 1).alias("p")).select(  # bitmaps number their bits from 1
        F.bitmap_bucket_number("p").alias("bucket"), F.bitmap_bit_position("p").alias("at"))
    return PhraseSet(n_bits, [(r["bucket"], r["bits"]) for r in bits.groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).collect()])


class _Numbers(dict):
    """Numbers words in the order they are met; ``_BREAK`` is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _distinct_runs(ids: np.ndarray, starts: np.ndarray, length: int, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of each distinct run of ``length`` ids among those at ``starts``, and how many are equal to it."""
    codes = ids[starts]
    for k in range(1, length):
        codes = pd.factorize(codes * n_ids + ids[starts + k])[0]
    if length == 1:
        codes = pd.factorize(codes)[0]
    counts = np.bincount(codes)
    one = np.empty(len(counts), dtype=np.int64)
    one[codes] = starts
    return one, counts


@dataclass(frozen=True)
class Frontier:
    """Which phrases may be grown: open words, all frequent words, and the phrases grown last (of ``length`` words)."""

    opened: PhraseSet
    frequent: PhraseSet
    grown: PhraseSet | None = None
    length: int = 1

    def starts(self, lang: str, words: list[bytes], ids: np.ndarray, length: int) -> np.ndarray:
        """Where phrases of ``length`` words begin that have an open word at an end and a grown phrase at each open end."""
        hashes = word_hashes(lang, words)
        ids = np.where(self.frequent.has(hashes)[ids], ids, 0)
        is_open, starts = self.opened.has(hashes), _whole_runs(ids, length)
        first, last = is_open[ids[starts]], is_open[ids[starts + length - 1]]
        starts, first, last = (a[first | last] for a in (starts, first, last))
        if self.grown:
            part = lambda at: self.grown.has(reduce(longer_hash, (hashes[ids[at + k]] for k in range(self.length))))
            starts = starts[(~first | part(starts)) & (~last | part(starts + length - self.length))]
        return starts


def _whole_runs(ids: np.ndarray, length: int) -> np.ndarray:
    """Where runs of ``length`` ids without a 0 begin; ``ids`` end with as many zeros at least."""
    whole = ids > 0
    for k in range(1, length):
        whole[:-k] &= ids[k:] > 0
    return np.flatnonzero(whole)


class Block:
    """Words of one language, numbered, with a 0 between pieces."""

    def __init__(self):
        self.numbers, self.ids, self.size = _Numbers({_BREAK: 0}), [], 0

    def add(self, text: str) -> None:
        self.ids.append(np.array([*map(self.numbers.__getitem__, words_of(text)), 0], dtype=np.int64))
        self.size += len(self.ids[-1])

    def counts(self, lang: str, lengths: Iterable[int], frontier: Frontier | None) -> Iterator[pa.RecordBatch]:
        """Rows (lang, phrase, n): the phrases of the block that may be grown, or all single words, and how often each occurs."""
        ids, words = np.concatenate([*self.ids, np.zeros(LONGEST, dtype=np.int64)]), list(self.numbers)
        texts = pa.array(words, pa.binary()).cast(pa.string())
        for length in lengths:
            starts = frontier.starts(lang, words, ids, length) if frontier else _whole_runs(ids, length)
            one, counts = _distinct_runs(ids, starts, length, len(words))
            parts = [texts.take(pa.array(ids[one + k])) for k in range(length)]
            phrases = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
            yield pa.record_batch({"lang": pa.array([lang]).take(pa.array(np.zeros(len(one), dtype=np.int64))), "phrase": phrases, "n": counts})


def _parts_of(text: str) -> Iterator[str]:
    """The text in parts of some ``BLOCK_WORDS`` characters that end with a line."""
    start = 0
    while start < len(text):
        stop = text.find("\n", start + BLOCK_WORDS) + 1 or len(text)
        yield text[start:stop]
        start = stop


def count_phrases(texts: DataFrame, lengths: Iterable[int] = (1,), frontier: Frontier | None = None) -> DataFrame:
    """Rows (lang, phrase, n) over all ``texts`` (lang, text), for the phrases of these lengths that may be grown."""
    held = texts.sparkSession.sparkContext.broadcast(frontier)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = defaultdict(Block)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for part in _parts_of(text):
                    blocks[lang].add(part)
            if sum(b.size for b in blocks.values()) >= BLOCK_WORDS:
                yield from counted(blocks)
                blocks.clear()
        yield from counted(blocks)

    def counted(blocks: dict[str, Block]) -> Iterator[pa.RecordBatch]:
        for lang, block in blocks.items():
            yield from block.counts(lang, lengths, held.value)

    hand_over_small_batches()
    found = texts.mapInArrow(count, "lang string, phrase string, n bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _words_to_open(frequent: DataFrame, n_open: int) -> DataFrame:
    """``frequent`` (lang, phrase, n) plus is_open: about the ``n_open`` rarest words of each language, equal counts alike."""
    step = F.floor(4 * F.log2("n"))
    steps = frequent.groupBy("lang", step.alias("step")).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.select("lang", "step", (F.coalesce(before, F.lit(0)) < n_open).alias("is_open"))
    return frequent.withColumn("step", step).join(small_enough(steps), ["lang", "step"]).drop("step")


def _words(phrase: str, first: Column, n: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The rows of ``phrases`` (lang, phrase, n) whose parts are all there, with a, l, r, n and score of the weakest cut."""
    long = phrases.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1")
    cuts = long.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _words("phrase", F.lit(1), F.col("k"))).withColumn("right", _words("phrase", F.col("k") + 1, F.col("size")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.join(small_enough(totals), "lang")
    score = F.expr(f"(cast(1000 * a as {_EXACT}) * cast(n as {_EXACT})) div (cast(l as {_EXACT}) * cast(r as {_EXACT}))")
    weakest = cuts.groupBy("lang", "phrase", "a", "n", "size").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.count("*").alias("n_cuts"))
    return weakest.where("n_cuts = size - 1").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def not_contained(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """``candidates`` that do not always stand inside one longer phrase.

    A phrase with one more word on a side is as frequent as any still longer one, at least.
    """
    longer = phrases.withColumn("size", F.size(F.split("phrase", " "))).where("size > 2")
    inner = F.array(*(_words("phrase", F.lit(first), F.col("size") - 1) for first in (1, 2)))
    held = longer.select("lang", F.col("n").alias("a"), F.explode(inner).alias("phrase")).distinct()
    return candidates.join(held, ["lang", "phrase", "a"], "left_anti")


def _top(found: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language with their rank, by way of the first of each part of it."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    parts = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = TOP, support: int = SUPPORT, first_open: int = FIRST_OPEN) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (its count), l and r (of its parts), n (all words), score."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    words = stored(count_phrases(texts), "phrases")
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "phrases")
    frequent, open_now, settled = stored(words.where(F.col("n") >= support), "phrases"), first_open, []
    while True:
        marked = stored(_words_to_open(frequent, open_now), "phrases")
        phrases = _grown(texts, marked, support)
        best = stored(_top(not_contained(scored(phrases, totals), phrases), top), "phrases")
        # What a phrase with an unopened word at an end could score at most.
        closed = marked.where("not is_open").groupBy("lang").agg(F.min("n").alias("least"))
        bound = closed.join(totals, "lang").select("lang", F.expr(f"(1000 * cast(n as {_EXACT})) div cast(least as {_EXACT})").alias("bound"))
        last = best.where(F.col("rank") == top).select("lang", F.col("score").alias("last"))
        unsettled = small_enough(stored(bound.join(last, "lang", "left").where("last is null or last <= bound").select("lang"), "phrases"))
        settled.append(best.join(unsettled, "lang", "left_anti"))
        if not unsettled.limit(1).count():
            return reduce(DataFrame.union, settled).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        frequent, texts = frequent.join(unsettled, "lang", "left_semi"), texts.join(unsettled, "lang", "left_semi")
        open_now *= MORE


def _grown(texts: DataFrame, words: DataFrame, support: int) -> DataFrame:
    """All phrases (lang, phrase, n) of at least ``support`` occurrences that begin or end with an open word, and those words."""
    levels = [words.where("is_open").drop("is_open")]
    frontier = Frontier(phrase_set(levels[0]), phrase_set(words))
    for lengths in GROWTH:
        levels.append(stored(count_phrases(texts, lengths, frontier).where(F.col("n") >= support), "phrases"))
        if lengths is not GROWTH[-1]:
            frontier = replace(frontier, grown=phrase_set(levels[-1]), length=lengths[-1])
    return stored(reduce(DataFrame.union, levels), "phrases")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    result = collocations(read_table(spark, tables_dir, "documents"))
    return result.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
