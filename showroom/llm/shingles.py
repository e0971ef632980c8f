"""Word shingles of many texts at once, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from showroom.llm.common import pieces, utf8

WORDS = 5
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]  # A-Z count as a-z
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_PLACES = np.array([pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(WORDS)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (``n + 1`` numbers).
    ``between`` tells for each byte whether it parts words."""
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    # The polynomial over a word's bytes, moved to the word's own start.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _powers(_STEP, len(data))[:-1], dtype=np.uint64)])
    hashes = mix((total[ends] - total[starts]) * _powers(_BACK, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct 5-word shingles, ascending. A text of fewer words
    has their whole sequence as its only one; a text without words has none."""
    words, at = word_hashes(data, offsets)
    rolled = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for i, place in enumerate(_PLACES):
        rolled += words[i:i + len(rolled)] * place
    rolled = mix(rolled)
    found = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= WORDS:
            ordered = np.sort(rolled[a:b - WORDS + 1])
            fresh = np.empty(len(ordered), bool)
            fresh[0] = True
            np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
            found.append(ordered if fresh.all() else ordered[fresh])
        elif b > a:
            short = np.sum(words[a:b] * _PLACES[:b - a], dtype=np.uint64, keepdims=True)
            found.append(mix(short + np.uint64(b - a)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Small runs of rows with their texts' shingle sets."""
    for batch in batches:
        for part in pieces(batch, most_bytes=1 << 20):
            yield part, shingle_sets(*utf8(part.column("text")))
