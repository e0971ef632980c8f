"""Repeated passages against a direct search for every 50-byte string."""

import hashlib
import random

import numpy as np

from showroom.llm import jobs, repeated_text
from showroom.llm.repeated_text import dealt_strings, parcels, remove_repeats, shared_names


def _expected(texts):
    seen, result = {}, {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i, d in data.items():
        for k in range(len(d) - 49):
            w = d[k:k + 50]
            seen[w] = min(i, seen.get(w, i))
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - 49):
            if seen[d[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and (not k or not gone[k - 1]) for k, g in enumerate(gone))
        result[i] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def test_small_texts(spark):
    # Made up for the test: shared passages, runs of one letter, cuts next to each other, odd rows.
    draw = random.Random(5)
    passage = ["".join(draw.choices("abé ", k=k)) for k in (49, 50, 51, 120, 400)] + ["x" * 130, "ab" * 60]
    texts = [None, "", "short", "short", "y" * 50, "y" * 50, "y" * 49, "y" * 49]
    for _ in range(80):
        texts.append("".join(draw.choice([*passage, "".join(draw.choices("abcdef", k=draw.randint(0, 60)))]) for _ in range(draw.randint(1, 5))))
    draw.shuffle(texts)
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, names string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(table).collect()}
    assert got == _expected({i: t for i, t, _ in rows})
    assert remove_repeats(table.limit(0)).count() == 0


def test_a_passage_that_most_texts_hold(spark):
    # Made up for the test: one passage, with other text around it each time.
    draw = random.Random(6)

    def some(size):
        return "".join(draw.choices("abcdefghijklmnop ", k=size))

    passage = some(150)
    texts = {i: some(60) + passage + some(60) if i % 4 else some(40) + "z" * 3000 for i in range(300)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(table, most_runs=50).collect()}
    assert got == _expected(texts)
    # None of the passage's strings, however many texts hold them, meet in one block.
    names = [(r.text_key, r.names) for r in shared_names(table, 1, most_runs=50).collect()]
    common = np.frombuffer(b"".join(n for key, n in names if key is None), np.uint32)
    every = b"".join(n for key, n in names if key is not None)
    held = table.selectExpr("doc_id", "text").crossJoin(spark.createDataFrame([([every],)], "names array<binary>"))
    dealt = dealt_strings(held, 1 << 20, common).groupBy("block").count().agg({"count": "max"}).first()[0]
    assert (dealt or 0) <= 50


def test_more_texts_than_are_broadcast(spark, monkeypatch):
    # Made up for the test: few enough texts to be told apart by eye, with a low bound.
    monkeypatch.setattr(repeated_text, "BROADCAST_IDS", 2)
    texts = {i: f"{i} " * i + "a passage of more than fifty bytes that several of the texts hold" + "!" * i for i in range(12)} | {12: None, 13: "é"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(table).collect()}
    assert got == _expected(texts)


def test_strings_take_little_room_between_tasks(spark):
    # Made up for the test: copies of a long text with a change in each.
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300)]
    text = " ".join(draw.choices(words, k=2000))
    rows = [(i, f"{text[:i * 50]}{i}{text[i * 50:]}") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    names = b"".join(r.names for r in shared_names(table, 1).collect())
    held = table.crossJoin(spark.createDataFrame([([names],)], "names array<binary>"))
    sent = parcels(dealt_strings(held, 4, np.zeros(0, np.uint32))).selectExpr("sum(octet_length(strings))").first()[0]
    assert sent < sum(len(t) for _, t in rows)


def test_stored_documents(spark, sf001):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.remove_repeated_passages(spark, sf001).collect()}
    assert got == _expected(documents)
