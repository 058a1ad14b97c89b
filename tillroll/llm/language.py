"""Language identification in two steps: family first, then the language within it.

Languages of one family share much of their spelling, so one classifier for all
spends its weight on the easy borders.  Here one set of linear support vector
machines tells families apart, and within a family one machine for each pair of
languages votes on the closer decision.  All machines read the same features:
relative frequencies of hashed letter sequences of one to three letters over
the whole text.

The machines are trained from a bounded sample of labelled documents.  A text
that is null or has no letter is ``und`` with score 0.  Every row is judged by
its own text; other columns are never read.  Training needs one labelled
document at least; without any, every text is ``und``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import hash_sample, read_table, text_udf

# Families of common languages; a language not listed is a family of its own.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}
UNKNOWN = "und"
FEATURES = 4096
# Labelled documents used for training.
TRAINING_TEXTS = 3_000
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def features(text: str) -> np.ndarray | None:
    """Hashed letter sequences of a text, scaled to length one; None without letters."""
    letters = _NOT_LETTERS.sub(" ", text.lower())
    if not any(map(str.isalpha, letters)):
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), dtype="<u4")
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
    counts = sum(np.bincount((part * np.uint32(0xC2B2AE35)) >> np.uint32(20), minlength=FEATURES) for part in (codes, pairs, triples))
    rates = np.sqrt(counts.astype(np.float32))
    return rates / np.linalg.norm(rates)


def train_machine(x: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), the bias last."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    # Both classes weigh the same, however many texts each has.
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = momentum = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(1, steps + 1):
        slack = np.maximum(0, 1 - y * (x @ momentum))
        new = momentum - 0.25 * (penalty * momentum - 2 * x.T @ (share * y * slack))
        momentum, w = new + (k - 1) / (k + 2) * (new - w), new
    return w


@dataclass
class Choice:
    """One-versus-one machines over a few names; the name with the most decisions wins."""

    names: list
    machines: dict[tuple[int, int], np.ndarray]

    @classmethod
    def train(cls, x: np.ndarray, labels: np.ndarray) -> Choice:
        names = sorted(set(labels))
        machines = {}
        for a, b in combinations(range(len(names)), 2):
            both = (labels == names[a]) | (labels == names[b])
            machines[a, b] = train_machine(x[both], labels[both] == names[a])
        return cls(names, machines)

    def of(self, vector: np.ndarray) -> tuple[str, float]:
        """The chosen name and how sure its closest decision is (0 to 1)."""
        votes, margins = np.zeros(len(self.names)), np.full(len(self.names), np.inf)
        for (a, b), w in self.machines.items():
            margin = float(vector @ w[:-1] + w[-1])
            votes[a if margin > 0 else b] += 1
            margins[a], margins[b] = min(margins[a], margin), min(margins[b], -margin)
        best = max(range(len(self.names)), key=lambda i: (votes[i], margins[i]))
        return self.names[best], float(1 / (1 + np.exp(-3 * margins[best])))


@dataclass
class LanguageModel:
    families: Choice
    languages: dict[str, Choice]

    @classmethod
    def train(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        family = np.array([FAMILY_OF.get(name, name) for name in languages], dtype=object)
        return cls(Choice.train(x, family), {f: Choice.train(x[family == f], languages[family == f]) for f in set(family)})

    def predict(self, text: str) -> tuple[str, float]:
        vector = features(text) if self.languages else None
        if vector is None:
            return UNKNOWN, 0.0
        family, sure = self.families.of(vector)
        language, surer = self.languages[family].of(vector)
        return language, sure * surer


def train_languages(labelled: DataFrame) -> LanguageModel:
    """A model from rows (doc_id, text, lang); at most ``2 * TRAINING_TEXTS`` of them are used."""
    sample = hash_sample(labelled.where("lang is not null"), F.col("doc_id"), TRAINING_TEXTS)
    as_bytes = text_udf(lambda t: None if (v := features(t)) is None else v.astype(np.float16).tobytes(), "binary")
    rows = [r for r in sample.select("lang", as_bytes("text").alias("x")).collect() if r["x"] is not None]
    x = np.array([np.frombuffer(r["x"], dtype=np.float16) for r in rows], dtype=np.float32).reshape(-1, FEATURES)
    return LanguageModel.train(x, np.array([r["lang"] for r in rows], dtype=object))


def with_language(docs: DataFrame, model: LanguageModel) -> Column:
    """A struct column (lang, score) for the texts of ``docs``."""
    return text_udf(model.predict, "struct<lang:string,score:double>")(docs["text"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), with_language(docs, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
