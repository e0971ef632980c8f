"""Exact token counts of every prefix of a text.

Counts come from dynamic programming over the bytes of each word: the last token
of a prefix is the one that ends there and may stand after the last token of the
prefix before it, so each prefix's count is one more than an earlier one's, and
nothing is encoded to be counted. A prefix that ends at a word boundary costs the
tokens of its words, so one running sum per text answers for all of those; it is
stored with the text's id, and later questions about budgets and truncation read it.

Cases: a null or empty text has no tokens; repeated rows are each counted; an
empty table gives an empty result; columns other than ``doc_id`` and ``text``
are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.llm.bpe import WordEncoder, encoder
from showroom.llm.common import pieces, utf8, worker_cache


MOST_REMEMBERED = 400_000


class _Totals(dict):
    """Tokens of words that follow a space, counted when first asked for."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self.count = count

    def __missing__(self, word: str) -> int:
        total = self.count(" " + word)
        if len(self) < MOST_REMEMBERED and len(word) <= 40:
            self[word] = total
        return total


class PrefixCounter:
    """Token counts of prefixes under one byte-level BPE vocabulary."""

    def __init__(self, words: WordEncoder):
        self.words = words
        self.model = words.tokenizer.model
        self.vocabulary = words.tokenizer.get_vocab(with_added_tokens=False)
        # Longest token for each ending of four letters; other tokens have at most three.
        self.longest: dict[str, int] = {}
        for token in self.vocabulary:
            if len(token) > 3:
                self.longest[token[-4:]] = max(len(token), self.longest.get(token[-4:], 0))
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.special = [token.content for token in words.tokenizer.get_added_tokens_decoder().values()]
        self.spelt_totals: dict[str, int] = {}
        self.totals = _Totals(self.word_total)

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when encoded side by side."""
        pair = (left, right)
        if pair not in self.neighbours:
            if len(self.neighbours) >= MOST_REMEMBERED:
                self.neighbours.clear()
            self.neighbours[pair] = [t.value for t in self.model.tokenize(left + right)] == [left, right]
        return self.neighbours[pair]

    def spelt_counts(self, spelt: str) -> list[int]:
        """Counts for each prefix of one pre-token, written in byte letters."""
        last, counts, vocabulary, longest = [""], [0], self.vocabulary, self.longest
        for end in range(1, len(spelt) + 1):
            reach = longest.get(spelt[end - 4:end], 3) if end > 3 else end
            for start in range(end - reach if end > reach else 0, end):
                token = spelt[start:end]
                if token in vocabulary and (not start or self._may_follow(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return counts

    def word_total(self, word: str) -> int:
        """Tokens of a whole word, its leading space included: the recurrence's last
        count for each of its pre-tokens. Special strings are left to the library."""
        if any(special in word for special in self.special):
            return len(self.words.encode_whole([word])[0]) // self.words.dtype.itemsize
        if word.isascii() and word.removeprefix(" ").isalpha():  # a single pre-token
            parts = [self.words.spell(word)]
        else:
            parts = [spelt for spelt, _ in self.words.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        total = 0
        for spelt in parts:
            count = self.spelt_totals.get(spelt)
            if count is None:
                count = self.spelt_counts(spelt)[-1]
                if len(self.spelt_totals) < MOST_REMEMBERED and len(spelt) <= 40:
                    self.spelt_totals[spelt] = count
            total += count
        return total

    def running_counts(self, text: str) -> np.ndarray:
        """Counts for the text's prefixes that end with its first, second, ... word."""
        first, *others = self.words.cut(text)
        return np.cumsum([self.word_total(first), *map(self.totals.__getitem__, others)])

    def word_counts(self, word: str) -> list[int]:
        """Counts for the prefixes of one word, its leading space included.

        Words of letters are a single pre-token that only gains characters at
        its end, so the recurrence settles them. Next to other characters a
        cut can change where pre-tokens begin; those few prefixes are encoded.
        """
        if word.removeprefix(" ").isalpha():
            by_byte = self.spelt_counts(self.words.spell(word))
            return [0, *(by_byte[end] for end in np.cumsum([len(c.encode()) for c in word]))]
        width = self.words.dtype.itemsize
        return [len(ids) // width for ids in self.words.encode_whole([word[:k] for k in range(len(word) + 1)])]

    def prefix_counts(self, text: str) -> list[int]:
        """Counts for the text's prefixes of 0, 1, ... characters."""
        counts = [0]
        for i, word in enumerate(self.words.cut(text)):
            total = counts[-1]
            counts += [total + n for n in self.word_counts(" " * (i > 0) + word)[1:]]
        return counts

    def longest_prefix(self, text: str, counts: np.ndarray, budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens. The
        running ``counts`` tell the word in which the budget ends, and only that
        word's own prefixes are looked at."""
        if counts[-1] <= budget:
            return len(text)
        at = int(np.searchsorted(counts, budget, side="right"))
        words = self.words.cut(text)
        before = int(counts[at - 1]) if at else 0
        chars = sum(map(len, words[:at])) + max(at - 1, 0)
        inside = self.word_counts(" " * (at > 0) + words[at])
        return chars + max(k for k, n in enumerate(inside) if before + n <= budget)


def counter(vocabulary: str) -> PrefixCounter:
    return worker_cache(f"counter:{vocabulary}", lambda: PrefixCounter(encoder(vocabulary)))


def count_tokens(documents: DataFrame, vocabulary: str, budget: int = 512) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit, fit_chars, prefix_counts)`` for
    each text: its size, how many of its characters fit into ``budget`` tokens, and
    the tokens of its prefixes that end with its first, second, ... word.

    The other columns are read from ``prefix_counts``, and so is the answer for any
    other budget: see ``words_within``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = counter(vocabulary)
        for batch in batches:
            for part in pieces(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                counts = list(map(prefixes.running_counts, texts))
                totals = np.array([c[-1] for c in counts], np.int64)
                fits = [prefixes.longest_prefix(t, c, budget) for t, c in zip(texts, counts)]
                ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").cast(pa.int64()),
                    "n_bytes": pa.array(np.diff(utf8(part.column("text"))[1])),
                    "n_tokens": pa.array(totals), "over_limit": pa.array(totals > budget),
                    "fit_chars": pa.array(fits, pa.int64()),
                    "prefix_counts": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts).astype(np.int32)))})

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long, prefix_counts array<int>"
    return documents.select("doc_id", "text").mapInArrow(count, schema)


def words_within(budget: Column | int, counts: str = "prefix_counts") -> Column:
    """How many whole words of a text fit into ``budget`` tokens, from its stored
    prefix counts. Words are what stands between two single spaces."""
    limit = budget if isinstance(budget, Column) else F.lit(budget)
    return F.size(F.filter(counts, lambda n: n <= limit))
