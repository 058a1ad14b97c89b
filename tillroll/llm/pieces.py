"""SentencePiece encoding and decoding through a table of distinct words.

SentencePiece marks white space and cuts the marked text into pieces.  Where no
piece of the model reaches across a mark that follows other text, a text's ids are the
ids of its marked words one after the other.  So the words of all documents are
counted first, each frequent one is segmented once for the whole corpus, and the
table of their ids goes to every task, which puts the ids back in the order of the
text.  The table has at most ``FREQUENT_WORDS`` short words; a rarer word is segmented
where it stands, as sending its ids around would cost more.  Models whose pieces do
reach across marks, or that rewrite text, encode whole texts.

Null and empty texts have no ids and decode to the empty text.  Texts may be of any
length, with or without white space.  Repeated rows are encoded like any other, an
empty table gives an empty result, and other columns are passed on, whatever their
names.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, hand_over_small_batches, read_table

MODEL = "piece_bpe_32k.model"
# Words segmented once for all tasks, and the longest of them in characters: some 10 MB in all.
FREQUENT_WORDS, WORD_CHARS = 100_000, 64
# Distinct words that a task counts before it hands its counts on.
COUNTED_WORDS = 500_000
# A word that occurs less often among these is rare enough to be segmented where it stands.
COUNTED_TIMES = 4
# Rarer words whose ids a worker remembers.
REMEMBERED_WORDS = 400_000
MARK = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")


def model_bytes(name: str = MODEL, folder: str | None = None) -> bytes:
    """A model file in ``folder`` (default: ``TOKENIZER_DIR``); jobs send it along to the executors."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PieceModel:
    """The library's model with its pieces' bytes and what it allows."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = spec.SentencePiece
        rules = spec.normalizer_spec
        plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        self.by_word = plain and not spec.trainer_spec.treat_whitespace_as_suffix and not any(
            MARK in p.piece.lstrip(MARK) or p.type == kind.USER_DEFINED for p in spec.pieces)
        # The library decodes texts with ids that stand for no text.
        self.special = np.array([p.type in (kind.UNKNOWN, kind.CONTROL, kind.UNUSED) for p in spec.pieces])
        # What each id stands for, and after all those, what it stands for at the beginning of a text.
        texts = [bytes([int(p.piece[3:-1], 16)]) if p.type == kind.BYTE else p.piece.replace(MARK, " ").encode() for p in spec.pieces]
        self.texts = pa.array(texts + [t.removeprefix(b" ") for t in texts], pa.binary())
        self.decodes_plainly = plain

    def words(self, text: str) -> list[str]:
        """The text's words with the white space before them, or the whole text if it can't be cut."""
        if not text:
            return []
        text = f" {text}"
        return _MARKED_WORD.findall(text.replace(MARK, " ")) if self.by_word else [text]

    def ids(self, words: list[str]) -> list[bytes]:
        """The ids of words with their white space, as little-endian 32-bit integers; the library adds the first mark."""
        found = self.library.encode([word[1:] for word in words], num_threads=1)
        lone = array("i", [self.library.piece_to_id(MARK)]).tobytes()
        return [lone if word == " " else array("i", ids).tobytes() for word, ids in zip(words, found)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        if self.decodes_plainly and not (len(flat) and self.special[flat].any()):
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            offsets, places = np.append(0, np.cumsum(sizes)).astype(np.int32), flat.astype(np.int64)
            places[offsets[:-1][sizes > 0]] += len(self.special)
            try:
                return pc.binary_join(pa.ListArray.from_arrays(offsets, self.texts.take(pa.array(places))), b"").cast(pa.string())
            except pa.ArrowInvalid:  # bytes that are no text: the library decides what stands for them
                pass
        return pa.array([self.library.decode(x or []) for x in ids.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    """This worker's copy of a model."""
    return PieceModel(model)


class WordTable:
    """Ids by word: the frequent words' from the corpus table, others' as a worker meets them."""

    def __init__(self, frequent: dict[str, bytes], model: bytes):
        self.frequent, self.known, self.model = frequent, dict(frequent), piece_model(model)

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts; each word that is not known yet is segmented once for all of them."""
        words = [self.model.words(t or "") for t in texts]
        new = list(set().union(*words).difference(self.known))
        if len(self.known) + len(new) > len(self.frequent) + REMEMBERED_WORDS:
            self.known = dict(self.frequent)
            new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, self.model.ids(new)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _word_table(table) -> WordTable:
    return WordTable(table.value[1], table.value[0])


def word_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """Rows (word, n): how often marked words of up to ``WORD_CHARS`` characters occur in all texts, but for rare ones."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(piece_model(model).words(text))
                if len(found) > COUNTED_WORDS:
                    yield as_frame(found)
                    found.clear()
        yield as_frame(found)

    def as_frame(found: Counter) -> pd.DataFrame:
        short = [(w, n) for w, n in found.items() if n >= COUNTED_TIMES and len(w) <= WORD_CHARS]
        return pd.DataFrame(short, columns=["word", "n"]).astype({"n": "int64"})

    hand_over_small_batches()
    words = docs.select("text").where(F.col("text") != "").mapInPandas(count, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_word_ids(docs: DataFrame, model: bytes) -> dict[str, bytes]:
    """The ids of the most frequent words of all texts, each segmented once."""
    segment = F.pandas_udf(lambda words: pd.Series(piece_model(model).ids(words.tolist())), "binary")
    frequent = word_counts(docs, model).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    spread = frequent.repartition(docs.sparkSession.sparkContext.defaultParallelism, "word")
    return {r["word"]: bytes(r["ids"]) for r in spread.select("word", segment("word").alias("ids")).collect()}


def piece_ids(docs: DataFrame, model: bytes) -> Column:
    """A column of ids (array of int) for the texts of ``docs``, without begin and end ids."""
    frequent = frequent_word_ids(docs, model) if piece_model(model).by_word else {}
    table = docs.sparkSession.sparkContext.broadcast((model, frequent))

    def encode(texts: pa.Array) -> pa.Array:
        parts = _word_table(table).ids(texts.to_pylist())
        offsets = np.append(0, np.cumsum([len(p) // 4 for p in parts])).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(parts), dtype="<i4"))

    hand_over_small_batches()
    return F.arrow_udf(encode, "array<int>")(docs["text"])


def decoded_text(ids: Column, model: bytes) -> Column:
    """The texts that lists of ids stand for."""
    held = SparkSession.active().sparkContext.broadcast(model)
    return F.arrow_udf(lambda lists: piece_model(held.value).decode(lists), "string")(ids)


def with_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` plus piece_ids and decoded, the text that the ids stand for."""
    ids = free_name(docs, "piece_ids")
    encoded = docs.withColumn(ids, piece_ids(docs, model))
    return encoded.withColumn(free_name(docs, "decoded"), decoded_text(F.col(ids), model))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pieces every document has, with checksums of their ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_pieces(docs, model_bytes()).select(
        "doc_id", F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
