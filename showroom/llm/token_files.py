"""Tokenised corpora in Arrow files of equal-length sequences.

``write_token_files`` encodes texts, packs their ids without gaps into
sequences of a fixed length and writes them in Arrow's IPC file format, one
file per partition, in ascending document order. Each record batch has two
fixed-size-list columns: ``ids`` and ``mask`` (false where the last sequence
of a file is padded). The result is an index ``(doc_id, file, file_start,
n_tokens)``; only files named there belong to the corpus, so what a lost or
repeated task left behind is never read.

``TokenFile`` maps such a file into memory and returns any sequence, or any
document's ids, without reading the rest.

Cases: a null or empty text has the end id alone; repeated texts and ids are
kept as they are; an empty table gives no file and an empty index; other
columns are ignored.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showroom.llm.bpe import encoder
from showroom.llm.common import pieces
from showroom.session import stage

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
INDEX_SCHEMA = "doc_id long, file string, file_start long, n_tokens long"


class SequenceWriter:
    """Packs ids into fixed-length sequences and writes full batches."""

    def __init__(self, sink, dtype: np.dtype, length: int, per_batch: int):
        self.length, self.size, self.dtype = length, length * per_batch, dtype
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)),
        ], metadata={"length": str(length), "per_batch": str(per_batch)})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting = bytearray()

    def add(self, ids: bytes) -> None:
        self.waiting += ids
        width = self.size * self.dtype.itemsize
        while len(self.waiting) >= width:
            self._write(np.frombuffer(bytes(self.waiting[:width]), self.dtype), self.size)
            del self.waiting[:width]

    def _write(self, ids: np.ndarray, real: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(len(ids)) < real)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            ids = np.frombuffer(bytes(self.waiting), self.dtype)
            padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
            padded[:len(ids)] = ids
            self._write(padded, len(ids))
        self.file.close()


class TokenFile:
    """Random access to one file of equal-length sequences."""

    def __init__(self, uri: str):
        system, path = pa.fs.FileSystem.from_uri(uri)
        local = isinstance(system, pa.fs.LocalFileSystem)
        self.source = pa.memory_map(path) if local else system.open_input_file(path)
        self.file = pa.ipc.open_file(self.source)
        self.length = int(self.file.schema.metadata[b"length"])
        self.per_batch = int(self.file.schema.metadata[b"per_batch"])

    def _column(self, batch: int, name: str) -> pa.Array:
        return self.file.get_batch(batch).column(name)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the i-th sequence."""
        batch, row = divmod(i, self.per_batch)
        ids, mask = (self._column(batch, name)[row].values for name in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file."""
        size, found = self.length * self.per_batch, []
        while count > 0:
            batch, at = divmod(start, size)
            part = self._column(batch, "ids").flatten().to_numpy()[at:at + count]
            found.append(part)
            start, count = start + len(part), count - len(part)
        return found[0] if len(found) == 1 else np.concatenate(found) if found else np.zeros(0, np.uint16)

    def close(self) -> None:
        self.source.close()


def write_token_files(documents: DataFrame, vocabulary: str, folder: str, end_id: int = 0,
                      length: int = SEQUENCE_LENGTH, per_batch: int = SEQUENCES_PER_BATCH) -> DataFrame:
    """Encode ``documents (doc_id, text)`` into files under ``folder``, a URI
    that every executor can write to, and return their index."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer, at = encoder(vocabulary), None, 0
        end = np.array([end_id], words.dtype).tobytes()
        system, path = pa.fs.FileSystem.from_uri(folder)
        name = f"tokens-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for part in pieces(batch):
                if writer is None:
                    system.create_dir(path, recursive=True)
                    sink = system.open_output_stream(f"{path}/{name}")
                    writer = SequenceWriter(sink, words.dtype, length, per_batch)
                sizes = []
                for ids in words.encode([text or "" for text in part.column("text").to_pylist()]):
                    writer.add(ids + end)
                    sizes.append(len(ids) // words.dtype.itemsize + 1)
                starts = at + np.cumsum([0, *sizes])
                at = int(starts[-1])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").cast(pa.int64()),
                    "file": pa.array([f"{folder}/{name}"] * len(sizes)),
                    "file_start": pa.array(starts[:-1]), "n_tokens": pa.array(sizes, pa.int64())})
        if writer is not None:
            writer.close()
            sink.close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stage(ordered.mapInArrow(write, INDEX_SCHEMA), "token-files")


def corpus_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all documents before this one.

    Only one row per file meets in the running total.
    """
    files = index.groupBy("file").agg(F.min("doc_id").alias("_first"), F.sum("n_tokens").alias("_size"))
    before = Window.orderBy(F.col("_first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return index.join(files, "file").withColumn("start", F.col("_before") + F.col("file_start")).drop("_before")


def checksums(index: DataFrame) -> DataFrame:
    """Read each document's ids back from its file: adds ``ids_crc32``, the
    CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, file = None, None
        for batch in batches:
            sums = []
            for name, start, count in zip(*(batch.column(c).to_pylist() for c in ("file", "file_start", "n_tokens"))):
                if name != uri:
                    if file is not None:
                        file.close()
                    uri, file = name, TokenFile(name)
                sums.append(zlib.crc32(file.tokens(start, count).astype("<u4").tobytes()))
            yield pa.record_batch([*batch.columns, pa.array(sums, pa.int64())], names=[*batch.schema.names, "ids_crc32"])

    return index.mapInArrow(read, f"{INDEX_SCHEMA}, ids_crc32 long")
