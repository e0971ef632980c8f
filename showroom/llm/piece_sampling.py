"""Sampled segmentation of texts into subword pieces, and its exact inverse.

A word's possible segmentations form a lattice. Filtering forward gives each
position the total weight of all ways to reach it; sampling backward from the
word's end then draws a segmentation with its exact probability. Draws are
seeded by the row's key, so a row is cut the same way wherever it is computed.
A piece of rank r has weight 1 / (r + 3), raised to ``sharpness``.

Texts are cut before runs of spaces, where no piece of the vocabulary can cross,
so the lattice leaves none out. Time grows with a word's length: a text without
spaces, however long, is one word. Characters without a piece are written as
their bytes, so decoding gives back every text as it was.

Cases: a null or empty text has no pieces and decodes to an empty text;
repeated keys with equal texts get equal pieces; an empty table gives an empty
result; columns other than the key and ``text`` are ignored by ``encode``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from showroom.llm.common import pieces, worker_cache

_SPACE = "▁"  # how vocabularies write a space
_WORD = re.compile(r" *[^ ]+| +")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Lattices:
    """Segmentation lattices of many words at once."""

    def __init__(self, path: str, sharpness: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.text: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int64)
        by_length: dict[int, dict[int, tuple[int, float]]] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
                continue
            plain = piece.replace(_SPACE, " ")
            self.text.append(plain.encode())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if " " in plain.lstrip(" "):
                    raise ValueError(f"piece {i} has a space after other characters, where texts are cut")
                *openings, key = self._hashes(plain)
                for length, opening in enumerate(openings, 1):
                    by_length.setdefault(length, {}).setdefault(opening, (-1, 0.0))
                by_length.setdefault(len(plain), {})[key] = (i, -sharpness * np.log(max(0.0, -model.get_score(i)) + 3))
        self.pieces, self.slots = {}, {}
        for length, found in sorted(by_length.items()):
            keys = np.array(sorted(found), np.uint64)
            values = [found[int(k)] for k in keys]
            self.pieces[length] = keys, np.array([v[0] for v in values]), np.array([v[1] for v in values])
            self.slots[length] = self._slots(keys)
        self.missing = -sharpness * np.log(1e6)

    @staticmethod
    def _slots(keys: np.ndarray) -> tuple[np.uint64, np.ndarray]:
        """A table from a hash's upper bits to its place in ``keys``: -1 where there
        is none, -2 where several share the bits."""
        bits = (8 * len(keys)).bit_length()
        shift = np.uint64(64 - bits)
        slot = ((keys * _BASE) >> shift).astype(np.int64)
        table = np.full(1 << bits, -1, np.int32)
        table[slot] = np.arange(len(keys))
        table[np.bincount(slot, minlength=len(table)) > 1] = -2
        return shift, table

    def _find(self, length: int, rolled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are keys of ``length``, and their places."""
        keys, (shift, table) = self.pieces[length][0], self.slots[length]
        at = table[((rolled * _BASE) >> shift).astype(np.int64)]
        shared = np.flatnonzero(at == -2)
        at[shared] = np.minimum(np.searchsorted(keys, rolled[shared]), len(keys) - 1)
        known = np.flatnonzero(at >= 0)
        known = known[keys[at[known]] == rolled[known]]
        return known, at[known]

    @staticmethod
    def _hashes(text: str) -> list[int]:
        """Hash of each prefix."""
        found, total = [], 0
        for c in text:
            total = (total * int(_BASE) + ord(c) + 1) % (1 << 64)
            found.append(total)
        return found

    def build(self, words: list[str]) -> None:
        """Filter forward: for each position of each word, the pieces that end
        there and their cumulative probabilities."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(w) for w in words])
        self.points = points
        self.ends = np.cumsum(sizes + 1) - 1  # a word of n characters has n + 1 positions
        position = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left = np.repeat(sizes, sizes) - position
        node = np.arange(len(points)) + np.repeat(np.arange(len(sizes)), sizes)
        code = points.astype(np.uint64) + np.uint64(1)
        starts, ids, weights, spans, depth = [], [], [], [], []
        single = np.zeros(len(points), bool)
        open_at = np.flatnonzero(points != ord(_SPACE))  # where the text so far opens some piece
        rolled = np.zeros(len(open_at), np.uint64)
        for length, (_, piece, weight) in self.pieces.items():
            fits = left[open_at] >= length
            open_at = open_at[fits]
            rolled = rolled[fits] * _BASE + code[open_at + length - 1]
            known, at = self._find(length, rolled)
            open_at, rolled = open_at[known], rolled[known]
            whole = piece[at] >= 0
            here, at = open_at[whole], at[whole]
            if length == 1:
                single[here] = True
            starts.append(here), ids.append(piece[at]), weights.append(weight[at])
            spans.append(np.full(len(here), length)), depth.append(position[here])
        bare = np.flatnonzero(~single)  # spelt as bytes; -1 - code point stands for them
        starts.append(bare), ids.append(-1 - points[bare].astype(np.int64)), weights.append(np.full(len(bare), self.missing))
        spans.append(np.ones(len(bare), int)), depth.append(position[bare])
        start, piece, weight, span, depth = map(np.concatenate, (starts, ids, weights, spans, depth))
        source = node[start]
        target = source + span
        total = np.full(len(points) + len(sizes), -np.inf)
        total[self.ends - sizes] = 0
        # Short numbers are sorted by radix.
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        bounds = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:]):  # a word's pieces from one depth end at different places
            some = order[a:b]
            total[target[some]] = np.logaddexp(total[target[some]], total[source[some]] + weight[some])
        by_target = np.argsort(target, kind="stable")
        self.source, self.piece = source[by_target], piece[by_target]
        target = target[by_target]
        share = np.exp(total[self.source] + weight[by_target] - total[target])
        run = np.cumsum(share)
        incoming = np.bincount(target, minlength=len(total))
        self.last = np.cumsum(incoming) - 1
        self.first = self.last - incoming + 1
        base = np.concatenate([[0.0], run])[self.first[target]]
        self.chance = target + np.minimum(run - base, 1 - 1e-9)  # ascending over all edges

    def sample(self, word: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a segmentation for each occurrence of a word: ``(piece, count)``,
        the pieces of all occurrences in order and how many each has."""
        at, alive = self.ends[word], np.arange(len(word))
        origin = np.concatenate([[0], self.ends[:-1] + 1])[word]
        drawn, whose, count, step = [], [], np.zeros(len(word), np.int64), 0
        while len(alive):
            step += 1
            chance = (_mix(seed[alive] + np.full(len(alive), step, np.uint64) * _BASE) >> np.uint64(11)) * 2.0 ** -53
            edge = np.searchsorted(self.chance, at[alive] + chance, side="left")
            edge = np.clip(edge, self.first[at[alive]], self.last[at[alive]])
            drawn.append(self.piece[edge]), whose.append(alive)
            count[alive] = step
            at[alive] = self.source[edge]
            alive = alive[at[alive] > origin[alive]]
        result = np.empty(count.sum(), np.int64)
        end = np.cumsum(count)
        for back, (some, piece) in enumerate(zip(whose, drawn), 1):
            result[end[some] - back] = piece
        return result, count

    def encode(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text, drawn with its key's seed."""
        cut = [_WORD.findall(text) for text in texts]
        sizes = np.array([len(c) for c in cut])
        numbers: dict[str, int] = {}
        word = np.array([numbers.setdefault(w, len(numbers)) for c in cut for w in c], np.int64)
        if not len(word):
            return [np.zeros(0, np.int64) for _ in texts]
        self.build(list(numbers))
        place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seed = _mix(np.repeat(_mix(keys.astype(np.uint64)), sizes) + place.astype(np.uint64))
        piece, count = self.sample(word, seed)
        owner = np.repeat(np.repeat(np.arange(len(texts)), sizes), count)
        bare = np.flatnonzero(piece < 0)
        if len(bare):
            points = -1 - piece[bare]
            size = np.ones(len(piece), np.int64)
            size[bare] += (points > 0x7F) + (points > 0x7FF).astype(int) + (points > 0xFFFF)
            at = (np.cumsum(size) - size)[bare]
            piece, owner = np.repeat(piece, size), np.repeat(owner, size)
            for point in np.unique(points):
                for j, byte in enumerate(chr(point).encode()):
                    piece[at[points == point] + j] = self.byte_ids[byte]
        return np.split(piece, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode()


def lattices(path: str, sharpness: float) -> Lattices:
    return worker_cache(f"lattices:{path}:{sharpness}", lambda: Lattices(path, sharpness))


def encode(documents: DataFrame, vocabulary: str, key: str = "doc_id", sharpness: float = 1.0) -> DataFrame:
    """``(doc_id, pieces, n_pieces, lossless)``: sampled piece ids of every text
    and whether they decode to exactly that text."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattices(vocabulary, sharpness)
        for batch in batches:
            for part in pieces(batch, most_bytes=1 << 18):
                texts = [text or "" for text in part.column("text").to_pylist()]
                keys = part.column(key).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
                ids = lattice.encode(texts, keys)
                sizes = np.array([len(i) for i in ids], np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                                 pa.array(np.concatenate(ids), pa.int32()))
                yield pa.record_batch({key: part.column(key).cast(pa.int64()), "pieces": lists, "n_pieces": pa.array(sizes),
                                       "lossless": pa.array([lattice.decode(i) == t for i, t in zip(ids, texts)])})

    return documents.select(key, "text").mapInArrow(
        draw, f"{key} long, pieces array<int>, n_pieces long, lossless boolean")


def decode(encoded: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, pieces)``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattices(vocabulary, 1.0)
        for batch in batches:
            texts = [lattice.decode(np.array(ids or [], np.int64)) for ids in batch.column("pieces").to_pylist()]
            yield pa.record_batch({key: batch.column(key).cast(pa.int64()), "text": pa.array(texts, pa.string())})

    return encoded.select(key, "pieces").mapInArrow(join, f"{key} long, text string")
