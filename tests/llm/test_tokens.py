"""Token files, token counts and the word-wise encoder against the library's own encoding."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from showroom.llm import jobs
from showroom.llm.bpe import WordEncoder
from showroom.llm.token_counts import PrefixCounter, count_tokens, words_within
from showroom.llm.token_files import TokenFile, checksums, corpus_starts, write_token_files

# Made up for the tests: odd spacing, special strings, several scripts.
ODD = ["", " ", "a", "  a", "a ", "a  b", "a\n b", "a \nb", "x<|endoftext|> y", "<|endoftext|>",
       "it's  we'll 'tis\t\tq", "a b c", "a\x1c b", "\n\n x", "é ñandú, çava!\nÉtré.", "漢字 かな 🙂🙂 ok",
       "word.\nNext word,\nlast", "don't 's 'll", "x" * 3000, "tab\tab a_b 12 3.5"]


@pytest.fixture(scope="module")
def path():
    return jobs.vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_library(path, library):
    for words in (WordEncoder(path), WordEncoder(path, most_words=3)):
        for _ in range(2):
            got = [np.frombuffer(ids, words.dtype).tolist() for ids in words.encode(ODD)]
            assert got == [library(text) for text in ODD]


def test_counts_of_every_prefix(path, library):
    prefixes = PrefixCounter(WordEncoder(path))
    for text in [t for t in ODD if len(t) < 100] + ["The unbelievable transformations weren't reencoded, were they?"]:
        # A cut inside a special string or a run of spaces is encoded as it stands.
        assert prefixes.prefix_counts(text) == [len(library(text[:k])) for k in range(len(text) + 1)], text


def test_running_counts_come_from_the_recurrence(path, library, monkeypatch):
    prefixes = PrefixCounter(WordEncoder(path))
    texts = [text for text in ODD if "<|" not in text]
    expected = [len(library(text)) for text in texts]
    monkeypatch.setattr(WordEncoder, "encode_whole", None)  # nothing is encoded to be counted
    assert [prefixes.running_counts(text)[-1] for text in texts] == expected


def test_count_tokens_with_odd_rows(spark, path, library):
    rows = [(i, text, "x") for i, text in enumerate([*ODD, None, "again", "again"])]
    table = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), path, budget=4)
    got = table.withColumn("words", words_within(7)).collect()
    words = WordEncoder(path)
    for row in got:
        text = rows[row.doc_id][1] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library(text)))
        assert row.over_limit == (row.n_tokens > 4)
        fitting = [k for k in range(min(len(text), 100) + 1) if len(library(text[:k])) <= 4]
        assert row.fit_chars == fitting[-1]
        cut = words.cut(text)
        assert row.prefix_counts == [len(library(" ".join(cut[:k]))) for k in range(1, len(cut) + 1)]
        assert row.words == sum(n <= 7 for n in row.prefix_counts)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(empty, path).count() == 0


def test_token_files_round_trip(spark, path, library, tmp_path):
    rows = [(3 * i, text, i) for i, text in enumerate([*ODD, None, "again", "again"])]
    table = spark.createDataFrame(rows[::-1], "doc_id long, text string, file int").repartition(3)
    index = write_token_files(table, path, tmp_path.as_uri(), length=16, per_batch=4)
    at = 0
    found = corpus_starts(checksums(index)).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    for row, (doc_id, text, _) in zip(found, rows):
        ids = [*library(text), 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    file = TokenFile(found[0].file)
    ids, mask = file.sequence(0)
    assert len(ids) == len(mask) == 16
    assert ids[mask].tolist() == file.tokens(0, int(mask.sum())).tolist()


def test_token_files_of_an_empty_table(spark, path, tmp_path):
    index = write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, (tmp_path / "none").as_uri())
    assert corpus_starts(checksums(index)).count() == 0
    assert not os.path.exists(tmp_path / "none")


def test_counting_looks_up_only_possible_tokens(path, library):
    class Watched(dict):
        looked_up = 0

        def __contains__(self, token):
            self.looked_up += 1
            return super().__contains__(token)

    prefixes = PrefixCounter(WordEncoder(path))
    prefixes.vocabulary = Watched(prefixes.vocabulary)
    word = "zqxvkjwbnmzqxvkjwbnm" * 3  # made up, so that few of its endings are tokens
    assert prefixes.spelt_counts(word)[-1] == len(library(word))
    assert prefixes.vocabulary.looked_up <= 8 * len(word)
