"""Page text, language identification and sampled segmentation."""

import math
from collections import Counter

import numpy as np
import pytest

from showroom.llm import jobs, language_id, piece_sampling
from showroom.llm.page_text import extract_text, page_text

PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style><script>var t="</p>";</script></head>
<body><h1>Head<b>ing</b></h1><p>One <!-- not shown --> two<p>three<br>four<div hidden>no</div><div style="display: none">no</div>
<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table>
<pre>x
  y</pre>tail &lt;i&gt; </i> </wrong>"""
TEXT = """Heading

One two

three
four

- a
- b
  3. c
  4. d

Name       N
long name  1

x
  y

tail <i>"""


def test_page_layout():
    assert page_text(PAGE) == TEXT
    assert page_text("") == page_text("<div><p>") == ""
    assert page_text("a < b <b") == "a < b <b"
    deep = "<div>" * 5000 + "x" + "<table><tr><td>" * 300 + "y"
    assert "x" in page_text(deep) and "y" in page_text(deep)


def test_text_in_rows_menus_and_drawings():
    assert page_text("<table><tr>loose <td>a<td>b</tr> more</table>") == "loose\nmore\na  b"
    options = "<option>red<option{}>green<option>blue</select>"
    assert page_text("Colour: <select>" + options.format("") + " now") == "Colour: red now"
    assert page_text("Colour: <select>" + options.format(" selected") + " now") == "Colour: green now"
    assert page_text("<select><option disabled>none" + options.format("")[:-9] + "</select>") == "red"
    assert page_text("<select multiple>" + options.format("")) == "red\ngreen\nblue"
    assert page_text("<table><tr><td><select>" + options.format("") + "<td>x</table>") == "red  x"
    drawing = "<svg><title>no</title><defs><text>no</text></defs><path d='M0 0'/><text>North <tspan>Sea</tspan></text><g><text>Oslo</text></g></svg>"
    assert page_text(f"Map:{drawing} end") == "Map: North Sea Oslo end"
    assert page_text("<svg><foreignObject><p>inside</p></foreignObject></svg>") == "inside"
    assert "x" in page_text("<svg><foreignObject>" * 3000 + "x")


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (1, "u", PAGE, "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).orderBy("page_id").collect()
    assert [row.text for row in got] == [TEXT, TEXT, None, ""]
    assert got[0].title == "A & B"


def test_languages_of_held_out_documents(spark, sf001):
    truth = {row.doc_id: row for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = jobs.identify_languages(spark, sf001).collect()
    assert len(found) == len(truth)
    held = [row.lang_pred == truth[row.doc_id].lang for row in found if row.held_out and row.lang_pred != "und"]
    assert sum(held) / len(held) > 0.95
    assert all(0 <= row.score <= 1 for row in found)


def test_language_of_odd_rows(spark):
    # Made up for the test.
    rows = [(i, text, lang, 1.0) for i, (text, lang) in enumerate(
        [("the cat and the hat", "en"), ("der Hund und die Katze", "de")] * 20 + [(None, "en"), ("", None), ("12 !", "de"), ("é" * 900, None)])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = {row.doc_id: row for row in language_id.identify(table, language_id.train(table)).collect()}
    assert [found[i].lang_pred for i in (0, 1, 40, 41, 42)] == ["en", "de", "und", "und", "und"]
    assert found[43].lang_pred in ("en", "de")
    unlabelled = language_id.train(table.filter("lang IS NULL"))
    assert {row.lang_pred for row in language_id.identify(table, unlabelled).collect()} == {"und"}
    assert language_id.identify(table.limit(0), None).count() == 0


def test_windows_cover_every_byte():
    texts = [b"", b"a" * 600, b"bcd", b"e" * 256]
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows, row, length = language_id.cut(data, np.cumsum([0, *map(len, texts)]))
    assert [b"".join(bytes(w[:n]) for w, r, n in zip(windows, row, length) if r == i) for i in range(4)] == texts


@pytest.mark.parametrize("word", [" them", "     a"])
def test_segmentations_follow_their_probabilities(word):
    lattice = piece_sampling.Lattices(jobs.vocabulary_path("piece_bpe_32k.model"))
    weight = {}
    for keys, ids, weights in lattice.pieces.values():
        weight |= {lattice.text[i]: w for i, w in zip(ids, weights) if i >= 0}

    def ways(rest):
        if not rest:
            return {(): 0.0}
        return {(rest[:k], *more): weight[rest[:k]] + w for k in range(1, len(rest) + 1) if rest[:k] in weight
                for more, w in ways(rest[k:]).items()}

    every = ways(word.encode())
    total = sum(map(math.exp, every.values()))
    drawn = Counter(tuple(lattice.text[i] for i in ids) for ids in lattice.encode([word] * 20000, np.arange(20000)))
    for way, w in every.items():
        expected = math.exp(w) / total
        assert abs(drawn[way] / 20000 - expected) < 0.02, way


def test_segmentation_round_trip(spark):
    path = jobs.vocabulary_path("piece_bpe_32k.model")
    # Made up for the test.
    texts = [None, "", " ", "  a  b\n\n", "é▁x 漢字🙂\x00 y ", "x" * 5000, "the same", "the same"]
    table = spark.createDataFrame([(i // 2 if i > 5 else i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    got = piece_sampling.encode(table, path)
    rows = got.collect()
    assert len(rows) == len(texts) and all(row.lossless for row in rows)
    assert rows[-1].pieces == rows[-2].pieces
    again = {tuple(row.pieces) for row in piece_sampling.encode(table.repartition(5), path).collect()}
    assert again == {tuple(row.pieces) for row in rows}
    assert Counter(row.text for row in piece_sampling.decode(got, path).collect()) == Counter(t or "" for t in texts)
    assert piece_sampling.encode(table.limit(0), path).count() == 0


def test_network_scores_equal_a_plain_loop():
    network = language_id.ByteNetwork(["a", "b", "c"])
    windows = np.random.default_rng(4).integers(0, 256, (5, 40), np.uint8)
    for window, scores in zip(windows, network.scores(windows)):
        pooled = []
        for width, table in zip(network.widths, network.tables):
            for k in range(network.filters):
                pooled.append(max(0.0, max(sum(float(table[j][window[i + j]][k]) for j in range(width))
                                           for i in range(len(window) - width + 1))))
        raw = [sum(p * float(w) for p, w in zip(pooled, network.out[:, c])) + float(network.bias[c]) for c in range(3)]
        total = sum(map(math.exp, raw))
        assert np.allclose(scores, [math.exp(x) / total for x in raw], atol=1e-4)


def test_long_runs_are_cut_at_every_place_as_often_as_they_should():
    lattice = piece_sampling.Lattices(jobs.vocabulary_path("piece_bpe_32k.model"))
    text, weight = "international" * 6, {}
    for _, ids, weights in lattice.pieces.values():
        weight |= {lattice.text[i].decode(): w for i, w in zip(ids, weights) if i >= 0}

    def reach(text, weight):
        """Log weight of all ways to write each prefix."""
        total = [0.0]
        for end in range(1, len(text) + 1):
            total.append(np.logaddexp.reduce([total[start] + weight[text[start:end]] for start in range(max(0, end - 16), end) if text[start:end] in weight]))
        return np.array(total)

    back = reach(text[::-1], {piece[::-1]: w for piece, w in weight.items()})[::-1]
    expected = np.exp(reach(text, weight) + back - back[0])
    drawn = np.zeros(len(text) + 1)
    for ids in lattice.encode([text] * 4000, np.arange(4000)):
        drawn[np.cumsum([0, *(len(lattice.text[i]) for i in ids)])] += 1 / 4000
    assert np.abs(drawn - expected).max() < 0.04
