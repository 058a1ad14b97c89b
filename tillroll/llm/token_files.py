"""Token files: Arrow files of equal-length sequences with random access.

Documents are put in doc_id order and each range of ids becomes one file in the
Arrow file format.  A file holds record batches of fixed-size lists: ``ids`` (the
smallest unsigned type that holds the vocabulary) and ``mask`` (false on the
padding at the file's end).  Every sequence has the same length, so the place of
a token follows from its number alone, and a memory-mapped file gives it without
copying or reading what lies before.  Documents follow each other without gaps;
where they begin is in a second Arrow file beside the first.

A task writes under names of its own and reports them only when it is done, so a
repeated task leaves at most files that nobody refers to.

A null text is an empty document, which still has its end token.  Rows with a
null doc_id come first, rows of one doc_id follow each other by text, and an
empty table gives no file.  Other columns are not written.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import read_table, stored
from tillroll.llm.tokenizer import encoder, tokenizer_json
from tillroll.sources.workspace import new_run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 2048
# Sequences in a record batch: batches are about 1 MB, so readers touch little more than they need.
BATCH_SEQUENCES = 256


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the place there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


class TokenWriter:
    """Writes documents one after the other into a token file and its file of document starts."""

    def __init__(self, folder: str, vocabulary: int, id_type: pa.DataType):
        self.files, root = _located(folder)
        self.files.create_dir(root, recursive=True)
        self.path = f"{folder}/{uuid.uuid4().hex}"
        self.dtype = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
        ids = pa.list_(pa.from_numpy_dtype(self.dtype), SEQUENCE_TOKENS)
        self.schema = pa.schema({"ids": ids, "mask": pa.list_(pa.bool_(), SEQUENCE_TOKENS)})
        self.id_type, self.starts = id_type, ([], [], [])
        self.waiting, self.n_waiting, self.n_tokens = [], 0, 0
        self.sink = self.files.open_output_stream(f"{root}/{self.path.rpartition('/')[2]}.arrow")
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def add(self, doc_id, ids: np.ndarray) -> None:
        for column, value in zip(self.starts, (doc_id, self.n_tokens, len(ids))):
            column.append(value)
        self.waiting.append(ids.astype(self.dtype))
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        if self.n_waiting >= SEQUENCE_TOKENS * BATCH_SEQUENCES:
            self._write_full_batches()

    def _write_full_batches(self) -> None:
        size, ids = SEQUENCE_TOKENS * BATCH_SEQUENCES, np.concatenate(self.waiting)
        full = len(ids) // size * size
        for i in range(0, full, size):
            self._write(ids[i : i + size], size)
        self.waiting, self.n_waiting = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        mask = np.arange(len(ids)) < n_real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(a), SEQUENCE_TOKENS) for a in (ids, mask)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % SEQUENCE_TOKENS)), len(ids))
        self.writer.close()
        self.sink.close()
        table = pa.table({"doc_id": pa.array(self.starts[0], self.id_type), "start": pa.array(self.starts[1], pa.int64()),
                          "n_tokens": pa.array(self.starts[2], pa.int64())})
        _, path = _located(f"{self.path}.docs.arrow")
        with self.files.open_output_stream(path) as sink, pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table, max_chunksize=1 << 16)


class TokenFile:
    """Random access to the tokens, sequences and documents of a token file."""

    def __init__(self, path: str):
        files, place = _located(f"{path}.arrow")
        local = isinstance(files, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(place) if local else files.open_input_file(place))
        self.docs = pa.ipc.open_file(files.open_input_file(place.removesuffix(".arrow") + ".docs.arrow"))
        self._batch = (-1, None)

    def _values(self, k: int) -> np.ndarray:
        """All ids of batch ``k``, as a view of the file."""
        if self._batch[0] != k:
            self._batch = (k, self.reader.get_batch(k).column("ids").values.to_numpy(zero_copy_only=True))
        return self._batch[1]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence."""
        k, row = divmod(number, BATCH_SEQUENCES)
        mask = self.reader.get_batch(k).column("mask")[row].values
        return self._values(k)[row * SEQUENCE_TOKENS : (row + 1) * SEQUENCE_TOKENS], mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` tokens from token ``start`` on; a view unless they span batches."""
        size, parts = SEQUENCE_TOKENS * BATCH_SEQUENCES, []
        while n > 0:
            k, first = divmod(start, size)
            parts.append(self._values(k)[first : first + n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` (doc_id, text) under ``folder``; returns one row per file.

    Columns: part (the files' order), path (without suffix), n_docs, n_tokens
    and first_token (tokens in the files before it).
    """
    id_type = pa.string() if dict(docs.dtypes)["doc_id"] == "string" else pa.int64()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, part = None, None
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for part, doc_id, text in zip(*(batch.column(c) for c in ("part", "doc_id", "text"))):
                out = out or TokenWriter(folder, encoder(definition).tokenizer.get_vocab_size(), id_type)
                out.add(doc_id.as_py(), np.frombuffer(encoder(definition).ids(text.as_py() or "") + end, dtype="<u4"))
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part.as_py(), "path": out.path, "n_docs": len(out.starts[0]), "n_tokens": out.n_tokens}])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(
        write, "part bigint, path string, n_docs bigint, n_tokens bigint")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files, "token-files").withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids) of all documents in token files, start counting over all files.

    ids is binary: little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first in zip(batch["path"], batch["first_token"]):
                file = TokenFile(path)
                for k in range(file.docs.num_record_batches):
                    for docs in _slices(file.docs.get_batch(k).to_pandas(), 1 << 20):
                        ids = [file.tokens(s, n).astype("<u4").tobytes() for s, n in zip(docs["start"], docs["n_tokens"])]
                        yield docs.assign(start=docs["start"] + first, ids=ids)

    n = max(1, files.count())
    return files.select("path", "first_token").repartition(n).mapInPandas(
        read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def _slices(docs: pd.DataFrame, tokens: int) -> Iterator[pd.DataFrame]:
    """``docs`` in runs of about so many tokens."""
    for _, run in docs.groupby(docs["start"] // tokens, sort=False):
        yield run


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each document as the files hold it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    files = write_token_files(docs, tokenizer_json(TOKENIZER), new_run_dir(spark, "token-files"))
    return read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
