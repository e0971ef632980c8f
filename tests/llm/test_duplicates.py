"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from showroom.llm import jobs, ngram_join


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components_by_pairs(texts, percent=80):
    """Smallest reachable id per id, comparing texts that share a shingle."""
    sets = {i: _shingles(t) for i, t in texts.items()}
    label, holders = {i: i for i in sets}, {}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, own in sorted(sets.items()):
        partners = set()
        for s in own:
            partners.update(holders.setdefault(s, []))
            holders[s].append(i)
        for j in partners:
            a, b = top(i), top(j)
            if a != b and 100 * len(own & sets[j]) >= percent * len(own | sets[j]):
                label[max(a, b)] = min(a, b)
    return {i: (len(s), top(i)) for i, s in sets.items()}


def edited_texts(seed=3):
    """Made up for the test: chains of edits, a common passage, short and odd texts."""
    draw = random.Random(seed)

    def word():
        return f"w{draw.randrange(3000)}"

    common = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "A b c\td e", "é", "É"]
    for _ in range(12):
        base = [word() for _ in range(draw.randint(20, 150))]
        for _ in range(draw.randint(1, 25)):
            texts.append(" ".join(base))
            for _ in range(draw.randint(0, 3)):
                base[draw.randrange(len(base))] = word()
    for _ in range(80):
        texts.append(" ".join(common[:draw.randint(40, 60)] + [word() for _ in range(draw.randint(0, 20))]))
    draw.shuffle(texts)
    return texts


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = edited_texts()
    rows = [(i * 7, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(table).collect()}
    assert got == components_by_pairs({i: t for i, t, _ in rows})
    kept = {r.doc_id for r in ngram_join.keep_one(table).collect()}
    assert kept == {i for i, (_, c) in got.items() if i == c}
    assert ngram_join.near_duplicates(table.limit(0)).count() == 0


def test_long_texts_in_large_clusters(spark):
    # Made up for the test: long texts with passages of each other, some of them near copies.
    draw = random.Random(8)
    texts = []
    for _ in range(12):
        words = [f"w{draw.randrange(10**6)}" for _ in range(2200)]
        if texts:
            at = draw.randrange(2000)
            words[at:at + 150] = draw.choice(texts).split()[at:at + 150]
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 2)):
            near = texts[-1].split()
            for _ in range(draw.randint(20, 60)):
                near[draw.randrange(len(near))] = "edited"
            texts.append(" ".join(near))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = ngram_join.near_duplicates(table, most=8000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components_by_pairs(dict(enumerate(texts)))


def test_groups_of_stored_documents(spark, sf001):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.group_near_duplicates(spark, sf001).collect()}
    assert got == components_by_pairs(documents)
