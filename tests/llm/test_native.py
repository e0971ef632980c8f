"""Quality rules and benchmark passages against row-by-row versions."""

import hashlib
import re

from showroom.llm import jobs, phrase_index, quality_ledger

SPACES = "\x20\x09-\x0d"


def _measure(text):
    text = text or ""
    words = re.findall(f"[^{SPACES}]+", text)
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACES}]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


# Made up for the tests.
ODD = [None, "", "  \n ", "a b", "a b c a b c a b", "x x x x x", "# $ a\na\na \n\nb\n", "é\x0bñ 漢字\x85z 🙂",
       " ".join(f"w{i % 40}" for i in range(90)), " ".join(f"w{i}" for i in range(60)), "a<|>b " * 60]


def test_measurements_equal_a_row_by_row_version(spark):
    rows = [(i, text, i) for i, text in enumerate(ODD * 2)]
    got = quality_ledger.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _measure(rows[row.doc_id][1])
        assert bool(row.failed & 1) == (row.n_words < 50)


def test_policies_and_ablations_follow_from_the_bits(spark):
    ledger = quality_ledger.rule_ledger(spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string"))
    kept = quality_ledger.apply_policy(ledger, "web-1").collect()
    assert [row.doc_id for row in kept if row.kept] == [9]
    bits = [row.failed for row in kept]
    for row in quality_ledger.ablations(ledger, "web-1").collect():
        bit = quality_ledger.RULES[row.rule][0]
        assert row.rejected == sum(bool(b & bit) for b in bits)
        assert row.only_this == sum(b == bit for b in bits)


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _contaminated(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        asked = _words(item)
        size = min(10, len(asked))
        for window in {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if asked else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) == window:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_passages_equal_a_direct_search(spark):
    # Made up for the tests: overlapping windows, short items, repeats.
    base = [f"word{i}" for i in range(30)]
    items = [("10", " ".join(base)), ("9", "Éa, ONE  two"), ("8", None), ("7", "..."), ("6", " ".join(base[5:17])), ("6b", "the")]
    texts = [None, "", " ".join(base), "x " + "-".join(base[3:14]).upper() + " y " + " ".join(base[4:15]), "éa one two",
             "Éa one TWO Éa one two", "the the the", " ".join(base[:9]), " ".join(base[:5] + base[6:])]
    rows = [(i, text, "x") for i, text in enumerate(texts + texts)]
    got = phrase_index.contamination(spark.createDataFrame(rows, "doc_id long, text string, term string"),
                                     spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_words, row.n_hit, row["items"]) == _contaminated(rows[row.doc_id][1], items), row
    none = phrase_index.contamination(spark.createDataFrame(rows, "doc_id long, text string, term string"),
                                      spark.createDataFrame([], "item_id string, text string"))
    assert {row.n_hit for row in none.collect()} == {0}
    near = phrase_index.proximity_matches(spark.createDataFrame([(1, "two x x one x éa"), (2, "two")], "doc_id long, text string"),
                                          spark.createDataFrame([(1, "éa one two")], "item_id int, text string"))
    assert [(row.doc_id, row.distance) for row in near.collect()] == [(1, 2)]


def test_passages_in_rows_that_share_an_id(spark):
    # Made up for the test: a row repeated with its id, two texts under one id, and rows without an id.
    base = [f"word{i}" for i in range(12)]
    whole, halves = " ".join(base), (" ".join(base[:6]), "x x x x x x " + " ".join(base[6:]))
    rows = [(1, whole), (1, whole), (2, halves[0]), (2, halves[1]), (None, whole), (None, "clean"), (3, "clean")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", whole)], "item_id string, text string")
    got = phrase_index.contamination(documents, items).collect()
    assert sorted((row.doc_id or 0, row.n_words, row.n_hit, *row["items"]) for row in got) == [
        (0, 1, 0), (0, 12, 12, "a"), (1, 12, 12, "a"), (1, 12, 12, "a"), (2, 6, 0), (2, 12, 0), (3, 1, 0)]
    left = phrase_index.drop_contaminated(documents, items)
    assert left.columns == documents.columns
    assert sorted((row.doc_id or 0, row.text) for row in left.collect()) == [(0, "clean"), (2, halves[0]), (2, halves[1]), (3, "clean")]


def test_jobs_over_stored_tables(spark, sf001):
    documents = {row.doc_id: row.text for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in jobs.judge_quality(spark, sf001).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == _measure(
            documents[row.doc_id])[:4] if len(documents[row.doc_id] or "") < 3000 else True
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    found = jobs.find_benchmark_passages(spark, sf001).collect()
    assert len(found) == len(documents) and any(row.contaminated for row in found)
    for row in found:
        if row.contaminated or row.doc_id % 50 == 0:
            n, hit, names = _contaminated(documents[row.doc_id], items)
            assert (row.n_words, row.n_hit, row.n_items) == (n, hit, len(names))
            assert row.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
