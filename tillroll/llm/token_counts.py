"""Token counts of whole texts by a two-tier lookup on the map side.

Counting needs no ids, only how many tokens each pre-token chunk becomes.  The
first tier is a compact table of the most frequent chunks with their lengths,
counted over a bounded sample and broadcast.  What it misses is encoded once by
each worker and remembered there (second tier).  No chunk is ever shuffled
across the cluster for counting, so frequent words cause no skew.

Null counts as empty text: zero bytes, zero tokens.  Every row gets its own
count, repeated rows included; other columns are never read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, hash_sample, read_table, text_udf
from tillroll.llm.recent import Recent
from tillroll.llm.tokenizer import CACHE_CHUNKS, ChunkEncoder, encoder, tokenizer_json

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Texts that the first tier is drawn from, and its entries (about 1 MB).
SAMPLE_TEXTS = 2_000
FREQUENT_CHUNKS = 20_000


def frequent_lengths(docs: DataFrame, definition: str) -> dict:
    """The most frequent chunks of a sample of texts, with their numbers of tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(c for c in encoder(definition).chunks(text) if len(c) <= 32)
        top = found.most_common(2 * FREQUENT_CHUNKS)
        yield pd.DataFrame({"chunk": [c if isinstance(c, bytes) else c.encode() for c, _ in top], "n": [n for _, n in top]})

    sample = hash_sample(docs.select("text").where(F.col("text").isNotNull()), F.col("text"), SAMPLE_TEXTS)
    chunks = sample.mapInPandas(count, "chunk binary, n bigint").groupBy("chunk").agg(F.sum("n").alias("n"))
    top = [bytes(r["chunk"]) for r in chunks.orderBy(F.desc("n"), "chunk").limit(FREQUENT_CHUNKS).collect()]
    known = encoder(definition)
    keys = top if known.drops_space else [c.decode() for c in top]
    return {c: len(known[c]) // 4 for c in keys}


class _Lengths(Recent):
    """A worker's second tier: lengths of the chunks that the broadcast table misses."""

    def __init__(self, frequent: dict, definition: str):
        super().__init__(CACHE_CHUNKS)
        self.frequent, self.encoder = frequent, ChunkEncoder(definition)

    def compute(self, chunk) -> int:
        n = self.frequent.get(chunk)
        return len(self.encoder.compute(chunk)) // 4 if n is None else n

    def total(self, text: str) -> int:
        return sum(map(self.__getitem__, self.encoder.chunks(text)))


@lru_cache(maxsize=1)
def _lengths(table: Broadcast) -> _Lengths:
    """This worker's lengths for a broadcast table, kept from task to task."""
    return _Lengths(table.value[1], table.value[0])


def with_token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` plus n_tokens: the tokens of each text without begin, end or other added tokens."""
    table = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(docs, definition)))
    return docs.withColumn(free_name(docs, "n_tokens"), text_udf(lambda text: _lengths(table).total(text), "bigint")("text"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds the context length."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_json(TOKENIZER)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
