"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

from showroom.llm import jobs, ranked_search


def _words(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in word) for word in found]


def _expected(documents, items, best=10):
    counts = [(i, Counter(_words(text))) for i, text in documents if _words(text)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(word for _, c in counts for word in c)
    found = set()
    for item, text in items:
        scored = []
        for i, own in counts:
            m = 25 + 75 * sum(own.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * m))
                        for w in _words(text) if own[w])
            scored += [(-score, i is None, i or 0)] if score > 0 else []
        found |= {(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scored)[:best], 1)}
    return found


def test_stored_items_equal_a_plain_ranking(spark, sf001):
    documents = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    assert {tuple(r) for r in jobs.rank_documents(spark, sf001).collect()} == _expected(documents, items)


def test_ties_repeats_and_odd_rows(spark, monkeypatch):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "Und"]
    documents = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 5, 30, 200])))) for i in range(150)]
    documents += documents[:20] + [(None, documents[0][1]), (500, None), (501, ""), (502, "-- !"), (503, documents[0][1])]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(12)]
    items += [items[0], (20, None), (21, "?"), (22, "absent"), (None, "w1 w1 UND")]
    table = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, m int").repartition(4)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, query int")
    expected = _expected(documents, items)
    assert {tuple(r) for r in ranked_search.search(table, asked).collect()} == expected
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 60)  # several groups of queries
    assert {tuple(r) for r in ranked_search.search(table, asked).collect()} == expected
    assert ranked_search.search(table.limit(0), asked).count() == 0
    assert ranked_search.search(table, asked.limit(0)).count() == 0
