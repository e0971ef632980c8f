"""Groups of near-duplicate texts: an exact n-gram Jaccard join.

Two texts link when the Jaccard similarity of their sets of 5-word shingles is
at least 0.8. Seen as a sparse 0/1 matrix of texts by shingles, the
similarities follow from its product with its own transpose. The product is
computed in blocks, and only where sizes allow an entry to count:

1. Texts with equal sets are one row of the matrix.
2. Links need an overlap of at least 4/9 of both sizes together. So two
   linked rows share a column among the first fifth of each, in any order of
   the columns that holds for all rows. Frequent shingles are put last; how
   frequent, a count-min sketch of fixed size tells. It affects speed only.
   Among the first three tenths, linked rows share a tenth of the longer one. So
   long rows give a sample, drawn by a hash of the column and thinner the longer
   the row; that no shared column is left has a chance of 3 in 10^10.
3. These leading columns are dealt into blocks, in which columns with one row
   only are dropped. Columns known to be frequent have more, so their rows are
   spread over blocks of their own.
4. Rows that share a column are compared by size and by the parities of their
   shingles in 1,024 slots, or more for long rows. Each slot that differs takes a
   shingle that only one of them has, which bounds their overlap. Rows within the
   bound form clusters.
5. For each cluster, a row of the product is added up at a time, and overlaps
   below the bound of both sizes are discarded. Rows that are in one group
   already aren't compared, so members of a large group cost about one row each.

Overlaps are exact counts of common shingles. Besides that sample, nothing
depends on chance but the hashes that stand for shingles.

Cases: null texts and texts without words link with nothing; equal texts share
a group; very long texts are handled whole; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showroom.llm.clusters import BUCKET_ROWS, CLUSTER_SHINGLES, Test, clustered_sets, clusters, distinct_sets, group_texts, set_keys
from showroom.llm.shingles import mix, shingled
from showroom.session import stage

PERCENT = 80  # least similarity of linked texts
LEVELS = (1024, 0), (8192, 1900), (65536, 15200)  # slots, for pairs whose longer row has more shingles than this
SHARED = 22  # columns that two linked long rows have in common after sampling, on average
WHOLE = 15 * SHARED  # longer rows are sampled
COUNTERS = 1 << 20
SEGMENT = 1 << 14
POSTINGS_PER_BLOCK = 500_000
ENTRIES_HELD = 250_000
ENTRY = np.dtype([("shingle", "<u8"), ("row", "<i8")])


def parities(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """For each set, in which of ``slots`` slots it has an odd number of shingles, as bits."""
    found = np.zeros((len(sets), slots // 8), np.uint8)
    few = max(1, (1 << 20) // slots)
    for start in range(0, len(sets), few):
        some = sets[start:start + few]
        place = np.concatenate([(s >> np.uint64(32)) % np.uint64(slots) + np.uint64(i * slots) for i, s in enumerate(some)])
        odd = np.bincount(place.astype(np.int64), minlength=len(some) * slots) & 1
        found[start:start + few] = np.packbits(odd.astype(np.uint8).reshape(len(some), slots), axis=1)
    return found


def sketches(sets: list[np.ndarray]) -> list[bytes]:
    """Each set's parities in as many slots as its pairs may need."""
    sizes, found = np.array([len(s) for s in sets]), [b""] * len(sets)
    level = np.searchsorted([4 * over // 5 for _, over in LEVELS], sizes, "left") - 1
    for k in np.unique(level).tolist():
        own = np.flatnonzero(level == k).tolist()
        for i, bits in zip(own, parities([sets[i] for i in own], LEVELS[max(k, 0)][0])):
            found[i] = bits.tobytes()
    return found


def tests(rows: DataFrame) -> list[tuple[DataFrame, Test]]:
    """For pairs whose longer row has one of three sizes: the rows that can be in
    such a pair, with parities in equally many slots, and the test of two of them.

    Of two linked rows, at most a ninth of both sizes together are shingles that
    only one of them has, and each slot that differs takes one of these.
    """
    found = []
    for k, (slots, over) in enumerate(LEVELS):
        most = LEVELS[k + 1][1] if k + 1 < len(LEVELS) else 1 << 60

        def fold(batches: Iterator[pa.RecordBatch], width: int = slots // 8) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = [np.bitwise_xor.reduce(np.frombuffer(s.as_py(), np.uint8).reshape(-1, width)) for s in batch.column("sketch")]
                yield batch.set_column(2, "sketch", pa.array([b.tobytes() for b in bits], pa.binary()))

        def may_link(others: np.ndarray, one: np.ndarray, sizes: np.ndarray, size: int, over: int = over, most: int = most) -> np.ndarray:
            apart, longer = np.bitwise_count(others ^ one).sum(1, dtype=np.int64), np.maximum(sizes, size)
            return (9 * apart <= sizes + size) & (5 * np.minimum(sizes, size) >= 4 * longer) & (longer > over) & (longer <= most)

        fitting = rows.filter((F.col("n_shingles") > 4 * over // 5) & (F.col("n_shingles") <= most))
        found.append((fitting.select("row", "n_shingles", "sketch").mapInArrow(fold, "row long, n_shingles long, sketch binary"), may_link))
    return found


def text_sets(documents: DataFrame) -> DataFrame:
    """Per text ``(doc_id, n_shingles, k1, k2, sketch)``: the keys name its set, the
    sketch has its parities. Further rows, with ``segment``, hold in ``sketch``
    each task's counts of shingles by hash."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for part, sets in shingled(batches):
            flat = np.concatenate(sets)
            counts += np.bincount((flat & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
            keys = set_keys(sets)
            yield pa.record_batch({
                "doc_id": part.column("doc_id").cast(pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "k1": pa.array(keys[:, 0]), "k2": pa.array(keys[:, 1]),
                "sketch": pa.array(sketches(sets), pa.binary()), "segment": pa.nulls(part.num_rows, pa.int32())})
        if counts.any():
            segments = counts.astype("<u4").reshape(-1, SEGMENT)
            none = pa.nulls(len(segments), pa.int64())
            yield pa.record_batch({"doc_id": none, "n_shingles": none, "k1": none, "k2": none,
                                   "sketch": pa.array([s.tobytes() for s in segments], pa.binary()),
                                   "segment": pa.array(range(len(segments)), pa.int32())})

    return documents.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, n_shingles long, k1 long, k2 long, sketch binary, segment int")


def frequency_levels(measured: DataFrame) -> np.ndarray:
    """For each hash slot, how far its count stands out from the mean: 0 for
    ordinary slots, then by powers of two. Its size does not depend on the corpus."""

    def add(kind: str):
        def total(table: pa.Table) -> pa.Table:
            counts = np.zeros(SEGMENT, np.int64)
            for part in table.column("counts"):
                counts += np.frombuffer(part.as_py(), kind)
            return pa.table({"segment": table.column("segment")[:1], "counts": pa.array([counts.tobytes()], pa.binary())})
        return total

    # Counts of a few hundred tasks are added up at a time.
    counted = measured.filter("segment IS NOT NULL").select("segment", F.col("sketch").alias("counts"), F.spark_partition_id().alias("task"))
    counted = counted.withColumn("few", F.col("task") % 256).groupBy("segment", "few").applyInArrow(add("<u4"), "segment int, counts binary")
    rows = counted.groupBy("segment").applyInArrow(add("<i8"), "segment int, counts binary").collect()
    counts = np.zeros((COUNTERS // SEGMENT, SEGMENT))
    for row in rows:
        counts[row.segment] = np.frombuffer(row.counts, np.int64)
    mean = np.median(counts)
    over = (counts - mean).reshape(-1) / max(32.0, 8 * mean ** 0.5)
    return np.where(over > 1, 1 + np.log2(np.maximum(over, 1)), 0).astype(np.uint8)


def leading(size: int) -> int:
    """How many of a row's columns are looked at: a fifth, or three tenths of a
    long row, of which only a sample is taken."""
    return size - (4 * size + 4) // 5 + 1 if size <= WHOLE else -(-3 * size // 10)


def leading_columns(documents: DataFrame, levels: np.ndarray, blocks: int) -> DataFrame:
    """The leading shingles of each row, dealt into blocks: packed arrays of
    ``(shingle, k1)``. Frequent columns are in blocks from ``blocks`` on, whose
    number depends on the row as well."""
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, held = set(), [], 0

        def dealt() -> pa.RecordBatch:
            found = np.concatenate(waiting)
            often = shared.value[(found["shingle"] & np.uint64(COUNTERS - 1)).astype(np.int64)] > 0
            name = (found["shingle"] >> np.uint64(20)) + np.where(often, found["row"].view(np.uint64), np.uint64(0))
            block = (name % np.uint64(blocks)).astype(np.int32) + np.where(often, blocks, 0).astype(np.int32)
            order = np.argsort(block, kind="stable")
            names, starts = np.unique(block[order], return_index=True)
            parts = np.split(found[order], starts[1:])
            return pa.record_batch({"block": pa.array(names), "entries": pa.array([p.tobytes() for p in parts], pa.binary())})

        for _, sets in shingled(batches):
            for shingles, key in zip(sets, set_keys(sets)[:, 0].tolist()):
                size = len(shingles)
                if not size or key in seen:
                    continue
                if len(seen) < 1_000_000:  # copies met later are merged in their block
                    seen.add(key)
                rank = shared.value[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]
                if rank.any():
                    shingles = shingles[np.argsort(rank, kind="stable")]
                shingles = shingles[:leading(size)]
                if size > WHOLE:
                    shingles = shingles[mix(shingles) < np.uint64(SHARED * 10 / size * 2.0 ** 64)]
                first = np.empty(len(shingles), ENTRY)
                first["shingle"], first["row"] = shingles, key
                waiting.append(first)
                held += len(first)
                if held > ENTRIES_HELD:
                    yield dealt()
                    waiting, held = [], 0
        if waiting:
            yield dealt()

    return documents.select("text").mapInArrow(lead, "block int, entries binary")


def meetings(columns: DataFrame, blocks: int) -> DataFrame:
    """``(bucket, k1)``: the rows of leading columns that may have more than one."""

    def meet(table: pa.Table) -> pa.Table:
        entries = np.concatenate([np.frombuffer(x.as_py(), ENTRY) for x in table.column("entries")])
        entries = entries[np.lexsort((entries["row"], entries["shingle"]))]
        fresh = (entries["shingle"][1:] != entries["shingle"][:-1]) | (entries["row"][1:] != entries["row"][:-1])
        entries = entries[np.append(True, fresh)]
        if table.column("block")[0].as_py() < blocks:
            same = entries["shingle"][1:] == entries["shingle"][:-1]
            entries = entries[np.append(same, False) | np.append(False, same)]
        return pa.table({"bucket": entries["shingle"].astype(np.int64), "k1": entries["row"]})

    return columns.groupBy("block").applyInArrow(meet, "bucket long, k1 long")


def near_duplicates(documents: DataFrame, bucket_rows: int = BUCKET_ROWS, most: int = CLUSTER_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every text, the component
    being the smallest ``doc_id`` that links lead to, the text's own included."""
    measured = stage(text_sets(documents), "text-sets")
    texts = measured.filter("segment IS NULL")
    blocks = 1 + (texts.agg(F.sum("n_shingles")).first()[0] or 0) // 5 // POSTINGS_PER_BLOCK
    rows = distinct_sets(texts)
    columns = leading_columns(documents, frequency_levels(measured), blocks)
    dealt = stage(meetings(columns, blocks).join(rows.select("k1", "row"), "k1").select("bucket", "row"), "meetings")
    clustered = clusters(dealt, tests(rows), np.uint64, bucket_rows)
    return group_texts(texts, rows, clustered_sets(documents, rows, clustered), PERCENT, most)


def keep_one(documents: DataFrame) -> DataFrame:
    """One row of each group, that with the smallest id; all columns stay.

    Where ids are missing or repeated, rows are told apart by numbers of their
    own, given once and stored. A row without an id comes after all others.
    """
    rows, ids = documents.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:  # spares a copy of all texts
        first = near_duplicates(documents).filter("doc_id = component_id").select("doc_id")
        return documents.join(first, "doc_id", "left_semi")
    numbered = stage(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull().alias("_last"), "doc_id", "_row")
    first = (numbered.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
             .groupBy("component_id").agg(F.min(order).alias("_first")).select("_first._row"))
    return numbered.join(first, "_row", "left_semi").select(*documents.columns)
