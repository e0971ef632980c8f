"""Near-duplicate groups found through signatures, against a comparison of all pairs."""

import numpy as np
import pytest

from showroom.llm import jobs, signature_groups
from showroom.llm.components import components
from tests.llm.test_duplicates import components_by_pairs, edited_texts


# With few shingles to a task, clusters are cut into blocks; with one row to a
# bucket, buckets become clusters without a look at the signatures.
@pytest.mark.parametrize("bucket_rows, most", [(1024, 1_000_000), (1, 700)])
def test_groups_equal_a_comparison_of_all_pairs(spark, bucket_rows, most):
    texts = edited_texts(5)
    rows = [(i * 7, t, "x", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row string, band int").repartition(4)
    found = signature_groups.near_duplicates(table, bucket_rows, most).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components_by_pairs({i: t for i, t, *_ in rows}, 85)


def test_groups_of_stored_documents(spark, sf001):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = jobs.group_by_signatures(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components_by_pairs(documents, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    text, other = (" ".join(f"{name}{i}" for i in range(50)) for name in ("a", "b"))
    rows = [(None, text), (4, text), (4, text), (4, other), (None, other + " x"), (None, None), (7, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in signature_groups.near_duplicates(table).collect()), key=str)
    assert found == sorted([(None, 46, 4), (4, 46, 4), (4, 46, 4), (4, 46, 4), (None, 47, 4), (None, 0, None), (7, 0, 7)], key=str)
    assert signature_groups.near_duplicates(table.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1)
    for size in (1, 7, 60, 3000):
        pool = draw.integers(0, 1 << 63, 2 * size, np.uint64)
        a, b = np.unique(pool[:size]), np.unique(pool[size // 10:size + size // 10])
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        one, two = signature_groups.signatures([a, b])
        assert abs((one == two).mean() - true) < 0.16


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 7), (900, 900)]
    frame = spark.createDataFrame(edges, "a long, b long").repartition(6)
    found = {r.node: r.component for r in components(frame).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 5 for i in [5, 7, *range(200, 260)]}
    assert components(frame.limit(0)).count() == 0
