"""Quality rules applied as a short-circuit cascade.

Each rule rejects a document for one reason.  A bounded sample gives every rule
its cost (seconds a text) and its selectivity (share rejected); the rules then
run by rejections per second, and the first rejection ends the work on a text.
A document is kept if no rule rejects it, so the order changes only the time.

Texts: null and empty ones have no words and are rejected as too short.  Every
row is judged by its own text, so repeated rows get equal verdicts, an empty
table gives an empty result, and other columns are never read.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, hash_sample, read_table, text_udf

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
# Texts on which cost and selectivity are estimated.
SAMPLE_TEXTS = 300


class Measures:
    """Measures of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside a three-word window that the text holds more than once."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        if len(set(windows)) == len(windows):
            return 0
        found = Counter(windows)
        covered = bytearray(len(w))
        for i, window in enumerate(windows):
            if found[window] > 1:
                covered[i : i + 3] = b"\1\1\1"
        return covered.count(1)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


def too_short(m: Measures) -> bool:
    return len(m.words) < MIN_WORDS


def repetitive(m: Measures) -> bool:
    return 100 * m.repeated_words > 50 * len(m.words)


BASE_RULES = (Rule("too short", too_short), Rule("repeated passages", repetitive))
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m.symbols > len(m.words)),
    Rule("capitals", lambda m: 5 * sum(map(str.isupper, m.text)) > 2 * m.word_chars),
    Rule("exclamations", lambda m: 2 * m.text.count("!") > len(m.words)),
    Rule("repeated lines", lambda m: 2 * m.duplicate_lines > len(m.lines)),
    Rule("word length", lambda m: not 2 * len(m.words) <= m.word_chars <= 15 * len(m.words)),
)


def by_rejections_per_cost(rules: Sequence[Rule], texts: Sequence[str]) -> list[Rule]:
    """``rules`` ordered by how many of ``texts`` each rejects per second spent."""

    def rate(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(rule.rejects(Measures(t)) for t in texts)
        return rejected / max(time.perf_counter() - began, 1e-9)

    return sorted(rules, key=rate, reverse=True)


def first_rejection(rules: Sequence[Rule], measures: Measures) -> str | None:
    """The name of the first rule that rejects the text; later rules are not evaluated."""
    return next((r.name for r in rules if r.rejects(measures)), None)


def planned_cascade(docs: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """``rules`` in the order that a sample of ``docs`` suggests."""
    sample = hash_sample(docs.select("text").where(F.col("text").isNotNull()), F.col("text"), SAMPLE_TEXTS)
    return by_rejections_per_cost(rules, [r["text"] for r in sample.collect()])


def passing_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    cascade = planned_cascade(docs, rules)
    return docs.where(text_udf(lambda text: first_rejection(cascade, Measures(text)) is None, "boolean")(F.col("text")))


def rule_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` plus a struct of base measures, the base verdict and the cascade's verdict."""
    others = [r for r in planned_cascade(docs, rules) if r not in BASE_RULES]

    def judge(text: str) -> tuple:
        m = Measures(text)
        failed = any(r.rejects(m) for r in BASE_RULES)
        return (len(m.words), m.word_chars, m.symbols, m.duplicate_lines, m.repeated_words, failed,
                not failed and first_rejection(others, m) is None)

    fields = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
              "n_repeat_words:bigint,base_failed:boolean,kept:boolean>")
    return docs.withColumn(free_name(docs, "quality"), text_udf(judge, fields)(F.col("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition measures of every document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return rule_report(docs).select("doc_id", "quality.*")
