"""Whitened principal components of embeddings, from an exact scatter matrix.

Entries are fixed-point numbers with eight binary places. Each dimension is
shifted to start at zero and cut into bit planes; 64 rows of a plane make one
word. The product of two dimensions, summed over all rows, is then a weighted
count of the bits that their planes share, so the scatter matrix has no
rounding error, whatever the order or number of rows. It is centred in whole
numbers of any size, and only then handed to the eigenvalue solver.

The fit sees every distinct vector once, so copies don't weigh more. What
reaches the driver grows with the square of the dimension, not with the rows.

Cases: rows whose vector is null or empty, holds a null, NaN or infinite entry,
or has another length than most are left out; entries beyond 2^44 count as
that; directions in which the fitted vectors don't vary (all of them, if there
is one vector only) give no component; repeated rows get equal answers;
``deviation`` is null where a long can't hold it; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showroom.session import stage

COMPONENTS = 4
LARGEST = 1 << 52  # of an entry in fixed point
PART = 16  # sums travel in parts of so many bits, which no number of rows overflows


def usable(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that can be fitted, entries as doubles."""
    doubles = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = doubles.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~bad)
    usual = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.filter(F.size("embedding") == (usual.size if usual else 0))


def fixed_point(column: pa.Array) -> np.ndarray:
    """Rows of long entries, 256 to the unit, rounded down."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(256 * flat), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)


def _ranges(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest entry of each dimension."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = fixed_point(batch.column("embedding"))
                yield pa.record_batch({"dim": pa.array(range(x.shape[1]), pa.int32()), "low": x.min(0), "high": x.max(0)})

    rows = (vectors.select("embedding").mapInArrow(measure, "dim int, low long, high long")
            .groupBy("dim").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("dim").collect())
    return np.array([r.low for r in rows], np.int64), np.array([r.high for r in rows], np.int64)


def bit_planes(shifted: np.ndarray, bits: int) -> np.ndarray:
    """``planes[b][j]``: bit b of dimension j for all rows, 64 rows to a word."""
    rows = -(-len(shifted) // 64) * 64
    planes = np.zeros((bits, shifted.shape[1], rows // 8), np.uint8)
    for b in range(bits):
        packed = np.packbits(((shifted >> b) & 1).astype(np.uint8), axis=0).T
        planes[b, :, :packed.shape[1]] = packed
    return planes.view(np.uint64)


def add_products(planes: np.ndarray, parts: np.ndarray) -> None:
    """Add the rows' sums of products of dimensions j and k to ``parts[:, j, k]``."""
    for a in range(len(planes)):
        for b in range(a, len(planes)):
            shared = np.stack([np.bitwise_count(one & planes[b]).sum(1, dtype=np.int64) for one in planes[a]])
            if a != b:
                shared = shared + shared.T
            part, shift = divmod(a + b, PART)
            parts[part] += shared << shift


@dataclass
class Whitening:
    """``n`` fitted vectors with the sums ``total`` of their entries, the unit
    ``axes`` (one a column), their variances, and these as shares of the whole."""

    n: int
    total: list[int]
    axes: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - total`` in whole numbers."""
        most = max([1, *map(abs, self.total)]) + self.n * int(np.abs(x).max(initial=0))
        kind = np.int64 if most < 1 << 62 else object
        return x.astype(kind) * self.n - np.array(self.total, kind)

    def apply(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(np.float64) / self.n @ self.axes / np.sqrt(self.variances)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct ``vectors (embedding)``; None without variation."""
    low, high = _ranges(vectors)
    width = int((high - low).max(initial=0)).bit_length()
    if not width:
        return None
    size = len(low)
    kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(k).bits >= width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (fixed_point(batch.column("embedding")) - low).astype(kind) if batch.num_rows else []
            yield pa.record_batch({"packed": pa.array([row.tobytes() for row in x], pa.binary())})

    def unpacked(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column("packed").to_pylist()), kind).reshape(-1, size)

    distinct = stage(vectors.select("embedding").mapInArrow(pack, "packed binary").distinct(), "distinct-vectors")

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A last dimension that is always 1 gives the sums and, with itself, the number of rows.
        parts = np.zeros((2 * width // PART + 1, size + 1, size + 1), np.int64)
        for batch in batches:
            rows = unpacked(batch)
            if len(rows):
                add_products(bit_planes(np.hstack([rows, np.ones((len(rows), 1), kind)]), width), parts)
        part, j, k = np.nonzero(np.triu(parts))
        yield pa.record_batch({"part": part.astype(np.int32), "j": j.astype(np.int32), "k": k.astype(np.int32), "sum": parts[part, j, k]})

    products = np.zeros((size + 1, size + 1), object)
    for row in (distinct.mapInArrow(scatter, "part int, j int, k int, sum long")
                .groupBy("part", "j", "k").agg(F.sum("sum").alias("total")).collect()):
        products[row.j, row.k] += row.total << (PART * row.part)
    products = np.triu(products) + np.triu(products, 1).T
    n, sums = products[size, size], products[size, :size]
    centred = n * products[:size, :size] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > 1e-12 * variances.max()]
    axes = axes[:, order] * np.where(axes[np.abs(axes[:, order]).argmax(0), order] < 0, -1, 1)
    found = Whitening(n, [int(s) + n * int(lo) for s, lo in zip(sums, low)], axes, variances[order],
                      variances[order] / float(np.trace(centred) / (n * n)))

    def whitened_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(order) + 1, len(order) + 1))
        for batch in batches:
            rows = unpacked(batch)
            if len(rows):
                white = found.apply(found.centred(rows.astype(np.int64) + low))
                white = np.hstack([white, np.ones((len(white), 1))])
                total += white.T @ white
        j, k = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch({"j": j.astype(np.int32), "k": k.astype(np.int32), "sum": total.reshape(-1)})

    check = np.zeros((len(order) + 1, len(order) + 1))
    for row in distinct.mapInArrow(whitened_products, "j int, k int, sum double").groupBy("j", "k").agg(F.sum("sum").alias("total")).collect():
        check[row.j, row.k] = row.total / n
    means = check[-1, :-1]
    found.identity_error = float(np.abs(check[:-1, :-1] - np.outer(means, means) - np.eye(len(order))).max())
    return found


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per usable row and component ``(vec_id, component, n, deviation, whitened,
    explained, identity_error)``. ``deviation`` is the squared distance from the
    mean, times n squared; ``identity_error`` tells how far the fitted vectors'
    whitened covariance is from the identity."""
    vectors = usable(embeddings)
    found = fit(vectors, components)
    shape = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if found is None:
        return embeddings.sparkSession.createDataFrame([], shape)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(found.variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = found.centred(fixed_point(batch.column("embedding")))
            small = int(np.abs(centred).max()) ** 2 * centred.shape[1] < 1 << 63
            squares = (centred if small else centred.astype(object)) ** 2
            deviation = [d if d < 1 << 63 else None for d in squares.sum(1).tolist()]
            rows = len(deviation) * count
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").cast(pa.int64()).take(pa.array(np.repeat(np.arange(len(deviation)), count))),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(deviation)),
                "n": np.full(rows, found.n, np.int64), "deviation": pa.array([d for d in deviation for _ in range(count)], pa.int64()),
                "whitened": found.apply(centred).reshape(-1), "explained": np.tile(found.shares, len(deviation)),
                "identity_error": np.full(rows, found.identity_error)})

    return vectors.mapInArrow(project, shape)
