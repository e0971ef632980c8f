"""Groups of near-duplicate texts from SuperMinHash signatures.

Every element of a text's shingle set walks through a random permutation of the
signature's places, one place a level, and leaves its level and a random number
there; each place keeps the least. As an element never meets a place twice, the
places are correlated and the estimate of a Jaccard similarity varies less than
with independent hashes. A place filled at some level can't change at later
ones, so the walk of a text ends once all places are filled.

1. Texts with equal shingle sets are one row from here on.
2. Bands of six places each deal the rows into buckets. At the least similarity
   that counts, two rows miss each other in all 24 bands about once in 10^5.
3. Within a bucket whole signatures are compared, and rows that may be similar
   enough are joined into clusters. The margin is five standard deviations.
   A bucket too large for one task becomes one cluster unseen.
4. Each cluster's full shingle sets are compared, and linked rows are joined by
   union-find. Pairs already in one group are never compared, so members of a
   large group cost about one comparison each. Clusters too large for one task
   are cut into blocks: groups form within blocks first, and only rows outside
   the cluster's main group then visit the other blocks.

No pair of rows ever leaves a task; what does is one leader per row.

Cases: null texts and texts without words have no shingles and link with
nothing; texts of fewer than five words are one shingle; equal texts share a
group; very long texts are handled whole; rows with a missing or repeated
``doc_id`` are grouped by their own text, and a missing id is a group's least
only where no other is there; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from showroom.llm.clusters import BUCKET_ROWS, CLUSTER_SHINGLES, clustered_sets, clusters, distinct_sets, group_texts, set_keys
from showroom.llm.shingles import mix, shingled
from showroom.session import stage

PLACES = 144
BAND = 6
PERCENT = 85  # least similarity of linked texts
_LEVELS = mix(np.arange(1, PLACES + 1, dtype=np.uint64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PLACES`` 16-bit values per set; sets must not be empty."""
    sizes = np.array([len(s) for s in sets])
    least = np.full(len(sets) * PLACES, 0xFFFFFFFF, np.uint32)
    if not len(sets):
        return least.reshape(0, PLACES).astype(np.uint16)
    element, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = None  # each element's places that it has yet to visit
    for level in range(PLACES):
        random = mix(element + _LEVELS[level])
        place = level + ((random >> np.uint64(32)) % np.uint64(PLACES - level)).astype(np.int64)
        if level:
            if order is None:
                order = np.broadcast_to(np.arange(PLACES, dtype=np.uint8), (len(element), PLACES)).copy()
                order[at, first] = 0
            every = np.arange(len(element))
            drawn = order[every, place]
            order[every, place] = order[:, level]
            place = drawn.astype(np.int64)
        else:
            first = place
        value = (random & np.uint64(0xFFFFFF)).astype(np.uint32) | np.uint32(level << 24)
        np.minimum.at(least, row * PLACES + place, value)
        open_rows = (least.reshape(-1, PLACES) == 0xFFFFFFFF).any(1)
        going = open_rows[row]
        if not going.any():
            break
        if not going.all():
            element, row = element[going], row[going]
            first = first[going] if order is None else first
            order = order if order is None else order[going]
        at = np.arange(len(element))
    return ((least * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16).reshape(-1, PLACES)


def text_signatures(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, k1, k2, sketch)``: the keys name the set, the sketch is its signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in shingled(batches):
            keys = set_keys(sets)
            signed = iter(signatures([s for s in sets if len(s)]))
            yield pa.record_batch({
                "doc_id": part.column("doc_id").cast(pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "k1": pa.array(keys[:, 0]), "k2": pa.array(keys[:, 1]),
                "sketch": pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, k1 long, k2 long, sketch binary")


def bands(rows: DataFrame) -> DataFrame:
    """``(bucket, row)``: the buckets of every row."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).astype(np.uint64).reshape(-1, PLACES // BAND, BAND)
            names = np.arange(1, values.shape[1] + 1, dtype=np.uint64)[None, :]
            for i in range(BAND):
                names = mix(names * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
            yield pa.record_batch({"bucket": pa.array(names.reshape(-1).view(np.int64)),
                                   "row": pa.array(np.repeat(batch.column("row").to_numpy(), values.shape[1]))})

    return rows.select("row", "sketch").mapInArrow(deal, "bucket long, row long")


def near_duplicates(documents: DataFrame, bucket_rows: int = BUCKET_ROWS, most: int = CLUSTER_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every text, the component
    being the smallest ``doc_id`` that links lead to, the text's own included."""
    share = PERCENT / 100
    least = int(PLACES * share - 5 * (PLACES * share * (1 - share)) ** 0.5)
    texts = stage(text_signatures(documents), "signatures")
    rows = distinct_sets(texts)
    test = rows.select("row", "n_shingles", "sketch"), lambda others, one, *_: (others == one).sum(1) >= least
    clustered = clusters(bands(rows), [test], np.uint16, bucket_rows)
    return group_texts(texts, rows, clustered_sets(documents, rows, clustered), PERCENT, most)
