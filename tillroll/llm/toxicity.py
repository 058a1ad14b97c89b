"""Toxicity by a weighted lexicon, matched in one pass over the folded text.

Texts are folded first: lower case, letters of other scripts that look Latin,
and digits or signs inside words that stand for letters (``1d10t``).  A single
Aho-Corasick automaton then finds all lexicon entries at once.  An entry is the
beginning of a word, or a whole word if it is short, and has a weight; longer beginnings that labelled documents
show to be harmless are exception phrases, and the longest entry at a place
wins, so an exception silences the shorter entry inside it.  The weights found
are summed, normalised by the length of the text, and turned into a score.

The lexicon, its weights and the normalisation are learned from a bounded
sample of labelled documents.  Null and empty texts match nothing and get the
lowest score.  Every row is judged by its own text; other columns are never
read.  Without labelled toxic documents every text scores low.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import hash_sample, read_table, small_enough, stored, text_udf

# Cyrillic and Greek letters that look like the Latin ones beside them.
HOMOGLYPHS = dict(zip("абвгдеѕіјкмнорстухѵԁԛԝαβεικνορτυχ", "abbrdesijkmhopctyxvdqwabeiknoptux"))
# Digits and signs written for letters.
SUBSTITUTES = dict(zip("0134578@$!|", "oieastbasil"))
_FOLD = str.maketrans(HOMOGLYPHS)
_LOOKALIKES = re.compile(f"[{''.join(HOMOGLYPHS)}]")
_UNMASK = str.maketrans(SUBSTITUTES)
_MASKED = re.compile(rf"[{re.escape(''.join(SUBSTITUTES))}]+(?=[^\W\d_])")
_WORD = re.compile(r"[^\W\d_]+")

# Labelled documents used for learning, of each kind.
TRAINING_TEXTS = 4_000
# Beginnings of words considered as entries, and the most entries kept.  Shorter words are
# considered whole; their entries end with a mark that no word has.
ENTRY_LETTERS = (4, 10)
WHOLE = "$"
ENTRIES = 5_000


def folded(text: str) -> str:
    """A text of the same length with disguises undone: signs before a letter become letters."""
    text = text.lower()
    if not text.isascii() and _LOOKALIKES.search(text):
        text = text.translate(_FOLD)
    return _MASKED.sub(lambda m: m[0].translate(_UNMASK), text)


@dataclass
class Lexicon:
    """Entries (beginnings of words) to weights; exceptions weigh nothing."""

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0

    @cached_property
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            word = entry.removesuffix(WHOLE)
            found.add_word(word, (len(word), weight, word != entry))
        if self.weights:
            found.make_automaton()
        return found

    def strength(self, text: str) -> float:
        """Summed weights of the entries in a text, by the square root of its length in hundreds of letters."""
        if not self.weights:
            return 0.0
        text = folded(text)
        longest: dict[int, tuple[int, float]] = {}
        for end, (n, weight, whole) in self.automaton.iter(text):
            before = end - n
            if whole and text[end + 1 : end + 2].isalpha():
                continue
            if (before < 0 or not text[before].isalpha()) and n > longest.get(before, (0, 0))[0]:
                longest[before] = (n, weight)
        return sum(w for _, w in longest.values()) / math.sqrt(max(1.0, len(text) / 100))

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.strength(text) + self.offset))))


def _beginnings(text: str) -> list[str]:
    """Distinct beginnings of a text's words, and its short words as whole ones."""
    shortest, longest = ENTRY_LETTERS
    words = {w[:longest] for w in _WORD.findall(folded(text))}
    return list({w[:n] for w in words for n in range(shortest, len(w) + 1)} | {w + WHOLE for w in words if len(w) < shortest})


def _count_beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and harmless texts of a task each beginning occurs."""
    found = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            found[toxic].update(_beginnings(text or ""))
    entries = list(found[0].keys() | found[1].keys())
    yield pd.DataFrame({"entry": entries, "bad": [found[1][e] for e in entries], "good": [found[0][e] for e in entries]})


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """A lexicon from rows (doc_id, text, toxic); at most ``2 * TRAINING_TEXTS`` of each kind are used."""
    kinds = [hash_sample(labelled.where(F.col("toxic") == k), F.col("doc_id"), TRAINING_TEXTS) for k in (0, 1)]
    sample = kinds[0].union(kinds[1]).select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = stored(sample.repartition(sample.sparkSession.sparkContext.defaultParallelism), "toxicity")
    n = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not n.get(1) or not n.get(0):
        return Lexicon({})
    found = sample.mapInPandas(_count_beginnings, "entry string, bad bigint, good bigint").groupBy("entry")
    found = stored(found.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad >= 3 or bad = 0 and good >= 3"), "toxicity")
    rate = (F.col("bad") + 0.1) / n[1] / ((F.col("good") + 0.1) / n[0])
    entries = found.where("bad >= 3").withColumn("weight", F.log(rate)).where("weight >= 3")
    entries = entries.orderBy(F.desc(F.col("weight") * F.sqrt("bad")), "entry").limit(ENTRIES).select("entry", "weight").collect()
    weights = {r["entry"]: r["weight"] for r in entries}
    weights = {e: w for e, w in weights.items() if not any(e[:k] in weights for k in range(ENTRY_LETTERS[0], len(e)))}
    harmless = _exceptions(found, weights)
    lexicon = Lexicon(weights | dict.fromkeys(harmless, 0.0))
    strengths = sample.select(text_udf(lexicon.strength, "double")("text").alias("s"), "toxic").collect()
    lexicon.slope, lexicon.offset = _fit_logistic(np.array([r["s"] for r in strengths]), np.array([r["toxic"] for r in strengths]))
    return lexicon


def _exceptions(found: DataFrame, weights: dict[str, float]) -> list[str]:
    """Beginnings that only harmless texts have and that continue an entry."""
    if not weights:
        return []
    entries = found.sparkSession.createDataFrame([(e,) for e in weights], "start string")
    starts = F.transform(F.sequence(F.lit(ENTRY_LETTERS[0]), F.length("entry") - 1), lambda n: F.left(F.col("entry"), n))
    longer = found.where((F.col("bad") == 0) & (F.col("good") >= 3) & (F.length("entry") > ENTRY_LETTERS[0]))
    longer = longer.select("entry", "good", F.explode(starts).alias("start")).join(F.broadcast(entries), "start").select("entry", "good").distinct()
    return [r["entry"] for r in longer.orderBy(F.desc("good"), "entry").limit(ENTRIES).collect()]


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset of a logistic curve through 0/1 labels, both kinds weighing the same."""
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    features, w = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(w @ features, -30, 30)))
        gradient = features @ (weight * (p - y)) + 1e-4 * w
        curvature = (features * (weight * p * (1 - p))) @ features.T + 1e-4 * np.eye(2)
        w = w - np.linalg.solve(curvature, gradient)
    return float(w[0]), float(w[1])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the documents is held out of learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where("toxic is not null").select("doc_id", "toxic").where(~held_out)
    lexicon = learn_lexicon(docs.join(small_enough(labels), "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), text_udf(lexicon.score, "double")("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
