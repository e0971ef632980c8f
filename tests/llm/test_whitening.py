"""Whitened components against plain arithmetic on small tables."""

import math

import numpy as np

from showroom.llm import jobs, whitening


def _expected(vectors):
    x = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    covariance = np.cov(fitted.T.astype(float), bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    n, total = len(fitted), fitted.sum(0)
    return n, ((n * x - total) ** 2).sum(1), (x - total / n) @ axes / np.sqrt(values), values / np.trace(covariance)


def _check(rows, vectors):
    n, deviation, white, explained = _expected([v for _, v in vectors])
    place = {i: k for k, (i, _) in enumerate(vectors)}
    assert len(rows) == white.size
    sign = {}
    for r in rows:
        k, c = place[r.vec_id], r.component - 1
        assert (r.n, r.deviation) == (n, deviation[k])
        assert math.isclose(r.explained, explained[c], rel_tol=1e-9) and r.identity_error < 1e-6
        if abs(white[k, c]) > 1e-3:
            assert sign.setdefault(c, np.sign(white[k, c] * r.whitened)) == np.sign(white[k, c] * r.whitened)
        assert abs(abs(r.whitened) - abs(white[k, c])) < 1e-6


def test_stored_embeddings_equal_plain_arithmetic(spark, sf001):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    _check(jobs.whiten_embeddings(spark, sf001).collect(), vectors)


def test_odd_rows(spark):
    draw = np.random.default_rng(2)
    good = [(i, (draw.normal(size=3) * (1, 50, 4000)).tolist()) for i in range(90)]
    good += [(100 + i, good[0][1]) for i in range(40)]
    odd = [(200, None), (201, [1.0, None, 2.0]), (202, [1.0, float("nan"), 2.0]), (203, [float("inf"), 0.0, 0.0]), (204, []), (205, [1.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in good + odd], "vec_id long, embedding array<double>, component int").repartition(3)
    _check(whitening.whiten(table).collect(), good)
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.filter("vec_id >= 100")).count() == 0  # one vector, many times


def test_bit_planes_give_exact_products():
    rows = np.random.default_rng(3).integers(0, 1 << 40, (130, 5), np.uint64)
    parts = np.zeros((80 // whitening.PART + 1, 5, 5), np.int64)
    whitening.add_products(whitening.bit_planes(rows, 40), parts)
    whole = rows.astype(object)
    exact = sum(part.astype(object) << (whitening.PART * i) for i, part in enumerate(parts))
    assert (exact == whole.T @ whole).all()
