"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


BROADCAST_IDS = 1_000_000


def among(documents: DataFrame, ids: DataFrame, kept: bool = True) -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids (doc_id)``, or with ``kept=False`` the
    others. Up to a million ids are broadcast, which spares a shuffle of all texts."""
    found = ids.select("doc_id").distinct()
    if ids.count() <= BROADCAST_IDS:
        found = F.broadcast(found)
    return documents.join(found, "doc_id", "left_semi" if kept else "left_anti")


def worker_cache(name: str, make: Callable[[], object]):
    """An object kept for the life of a Python worker process.

    Spark reuses workers between tasks but unpickles functions anew for each,
    so module globals do not last. Loaded vocabularies and compiled tables are
    kept under a module entry of their own instead.
    """
    store = sys.modules.setdefault("_showroom_worker_cache", types.ModuleType("_showroom_worker_cache"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


def give_back() -> None:
    """Return freed memory to the system.

    Workers are reused, and what one operator's arrays took would otherwise stay
    with idle workers while the next one runs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string or binary column as one byte array and ``n + 1`` offsets.

    No copy is made; null texts have no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    elif pa.types.is_binary(column.type):
        column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null("" if pa.types.is_large_string(column.type) else b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, text: str = "text", most_bytes: int = 8 << 20):
    """Cut a batch into runs of rows of about ``most_bytes`` of text, so that
    working arrays stay small; a longer single text is a run of its own."""
    column = batch.column(text)
    sizes = np.diff(utf8(column)[1])
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)
    give_back()


def packed(documents: DataFrame) -> DataFrame:
    """``(doc_id, packed, size)``: texts compressed one by one, which halves what a
    join of theirs shuffles. ``unpacked`` restores them inside a task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            whole, ends = memoryview(data), offsets.tolist()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "packed": pa.array([codec.compress(whole[a:b], asbytes=True) for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                "size": pa.array(np.diff(offsets))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, packed binary, size long")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with their packed texts as ``text``; others as they are."""
    codec = pa.Codec("zstd")
    for batch in batches:
        if "packed" in batch.schema.names:
            texts = [codec.decompress(text, size, asbytes=True) if size else b"" for text, size in zip(
                batch.column("packed").to_pylist(), batch.column("size").to_pylist())]
            batch = batch.append_column("text", pa.array(texts, pa.large_binary()).view(pa.large_string()))
        yield batch
