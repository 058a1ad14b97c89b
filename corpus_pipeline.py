"""Turns a table of documents into packed training sequences, stage by stage.

Quality rules first, since they are cheapest and spare the later stages work;
then repeated lines, near-duplicate documents and leaked benchmark items go, and
what is left is packed.  Each stage is a function (spark, docs, tables_dir) to a
DataFrame.  Its result is written before the next stage reads it, so a lost
executor repeats at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import without_leaks
from tillroll.llm.frames import read_table, stored
from tillroll.llm.line_dedup import without_emptied
from tillroll.llm.packing import packed_pieces
from tillroll.llm.quality import passing_documents
from tillroll.llm.simhash import one_per_group


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that no quality rule rejects."""
    return passing_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without lines that repeat earlier ones; those with no other line go."""
    return without_emptied(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark table."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
