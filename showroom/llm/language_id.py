"""Language identification with a convolutional network over bytes.

Texts are cut into windows of a fixed number of UTF-8 bytes. Filters of
several widths slide over a window; each keeps its strongest response, and a
softmax over these gives the window's language. A text's answer is the mean
over all its windows, weighted by their length, so no part of it is left out.

The network is trained in numpy on about ``most_rows`` labelled texts, one
window from each. Those whose hash lies below a threshold are taken, so that the
driver gets as many windows from a thousand partitions as from one; the fitted
weights are a few hundred kilobytes at any corpus size.

Cases: a text that is null or has no letter is ``und`` with score 1; so is
every text, with score 0, when no row is labelled; repeated rows get equal
answers; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showroom.llm.common import pieces, utf8

WINDOW = 256
MOST_ROWS = 6000
UNKNOWN = "und"


class ByteNetwork:
    """``tables[k][j]`` holds, for each byte at offset j of a filter of the
    k-th width, its share in all filters' responses."""

    def __init__(self, languages: list[str], widths=(2, 3, 4), filters: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages, self.widths, self.filters = languages, widths, filters
        self.tables = [draw.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in widths]
        self.out = draw.normal(0, 0.1, (len(widths) * filters, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _responses(self, windows: np.ndarray, k: int) -> np.ndarray:
        table, width = self.tables[k], self.widths[k]
        span = windows.shape[1] - width + 1
        total = table[0][windows[:, :span]]
        for j in range(1, width):
            total += table[j][windows[:, j:j + span]]
        return total

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of the languages for each window."""
        pooled = np.concatenate([self._responses(windows, k).max(1) for k in range(len(self.widths))], 1)
        return _softmax(np.maximum(pooled, 0) @ self.out + self.bias)

    def fit(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 6, batch: int = 64, rate: float = 0.05, seed: int = 7):
        """Gradient steps with per-weight rates (Adagrad)."""
        draw = np.random.default_rng(seed)
        weights = [*self.tables, self.out, self.bias]
        seen = [np.full(w.shape, 1e-6, np.float32) for w in weights]
        for _ in range(rounds):
            order = draw.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                x = windows[rows]
                best, tops = [], []
                for k in range(len(self.widths)):
                    responses = self._responses(x, k)
                    best.append(responses.argmax(1))
                    tops.append(np.take_along_axis(responses, best[-1][:, None], 1)[:, 0])
                pooled = np.concatenate(tops, 1)
                hidden = np.maximum(pooled, 0)
                error = _softmax(hidden @ self.out + self.bias)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (pooled > 0)
                steps = []
                for k, width in enumerate(self.widths):
                    step = np.zeros_like(self.tables[k])
                    part = back[:, k * self.filters:(k + 1) * self.filters]
                    for j in range(width):
                        held = np.take_along_axis(x, best[k] + j, 1)
                        np.add.at(step[j], (held, np.arange(self.filters)[None, :]), part)
                    steps.append(step)
                for weight, total, step in zip(weights, seen, [*steps, hidden.T @ error, error.sum(0)]):
                    total += step * step
                    weight -= rate * step / np.sqrt(total)
        return self


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def cut(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, padded with zeros: ``(windows, row, length)``."""
    sizes = np.diff(offsets)
    counts = -(-sizes // window)
    row = np.repeat(np.arange(len(sizes)), counts)
    first = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[row] + first * window
    length = np.minimum(window, offsets[row + 1] - start)
    padded = np.concatenate([data, np.zeros(window, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, window)[start]
    return np.where(np.arange(window) < length[:, None], windows, 0), row, length


def train(labelled: DataFrame, most_rows: int = MOST_ROWS, window: int = WINDOW) -> ByteNetwork | None:
    """Fit a network on ``labelled (doc_id, text, lang)``; None without labels."""
    usable = labelled.filter("lang IS NOT NULL AND length(text) > 0")
    share = min(1.0, most_rows / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < int(share * (1 << 40)))
    # One window from anywhere in the text, so rows stay small.
    at = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - window, F.lit(0)) + 1).cast("int") + 1
    rows = chosen.select(F.substring("text", at, F.lit(window)).alias("text"), "lang").collect()
    rows.sort(key=lambda row: (row.lang, row.text))  # the same network for any partitioning
    if not rows:
        return None
    languages = sorted({row.lang for row in rows})
    texts = [row.text.encode()[:window].ljust(window, b"\0") for row in rows]
    windows = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, window)
    return ByteNetwork(languages).fit(windows, np.array([languages.index(row.lang) for row in rows]))


def identify(documents: DataFrame, network: ByteNetwork | None, window: int = WINDOW) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every text."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, most_bytes=1 << 20):
                letters = part.column("letters").to_numpy(zero_copy_only=False).astype(bool)
                names, best = np.full(len(letters), UNKNOWN, object), np.where(letters, 0.0, 1.0)
                if network is not None:
                    windows, row, length = cut(*utf8(part.column("text")), window)
                    total = np.zeros((len(letters), len(network.languages)))
                    for at in range(0, len(row), 1024):
                        few = slice(at, at + 1024)
                        np.add.at(total, row[few], network.scores(windows[few]) * length[few, None])
                    share = total / np.maximum(total.sum(1, keepdims=True), 1)
                    names = np.where(letters, np.array(network.languages, object)[share.argmax(1)], UNKNOWN)
                    best = np.where(letters, np.minimum(share.max(1), 1), 1.0)
                yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()),
                                       "lang_pred": pa.array(names, pa.string()), "score": pa.array(best)})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return documents.select("doc_id", "text", has_letter).mapInArrow(predict, "doc_id long, lang_pred string, score double")
