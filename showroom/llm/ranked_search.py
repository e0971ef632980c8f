"""Ranked lexical search with an index in strata of equal length.

A word's share in a document's score depends on its weight, on how often the
document holds it, and on the document's length alone, as a whole number ``m``.
So documents with the same ``m`` form a stratum. Within it each word's postings
lie in order of frequency, and one number serves all postings of a frequency.
A query's words at their highest frequencies bound what any document of the
stratum can reach; strata are visited in falling order of that bound, until it
is below the score of the last document in the list.

One pass over the texts counts their words and keeps postings of the words that
queries hold. These are then sorted by length over the whole cluster. Each task
visits its strata for all queries and returns its best documents for each.

All arithmetic is in whole numbers, with a word's weight rounded down once, so
scores are the same however the work is cut. Queries go to the tasks in groups
of bounded size.

Cases: null texts and texts without words match nothing and don't count as
documents; equal scores are ordered by ``doc_id``, a missing one last; repeated
documents are each ranked; repeated queries count once; an empty table gives an
empty result; very long texts are handled whole; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showroom.llm.common import pieces, utf8
from showroom.llm.shingles import PUNCTUATION, word_hashes
from showroom.session import stage

BEST = 10
QUERY_BYTES = 4 << 20
POSTING = np.dtype([("term", "<i4"), ("tf", "<i4")])
NO_ID = (1 << 63) - 1


def query_words(texts: list[str | None]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The hashes of all queries' words, ascending, and for each query the
    places of its words among them with their numbers."""
    hashes, at = word_hashes(*utf8(pa.array(texts, pa.string())), PUNCTUATION)
    words, place = np.unique(hashes, return_inverse=True)
    return words, [np.unique(place[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:])]


def postings(documents: DataFrame, words: np.ndarray) -> DataFrame:
    """``(doc_id, n, postings)`` for every text with words; further rows, with
    ``term``, hold in ``n`` how many of a task's texts have that word."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_by = np.zeros(len(words), np.int64)
        for batch in batches:
            for part in pieces(batch, most_bytes=1 << 20):
                hashes, at = word_hashes(*utf8(part.column("text")), PUNCTUATION)
                place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = words[place] == hashes
                row = np.repeat(np.arange(part.num_rows), np.diff(at))[known]
                cells, tf = np.unique(row * len(words) + place[known], return_counts=True)
                found = np.empty(len(cells), POSTING)
                found["term"], found["tf"] = cells % len(words), tf
                held_by += np.bincount(found["term"], minlength=len(words))
                ends = np.searchsorted(cells, np.arange(part.num_rows + 1) * len(words)).tolist()
                some = np.flatnonzero(np.diff(at))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").cast(pa.int64()).take(pa.array(some)), "n": np.diff(at)[some].astype(np.int64),
                    "postings": pa.array([found[ends[i]:ends[i + 1]].tobytes() for i in some], pa.binary()),
                    "term": pa.nulls(len(some), pa.int32())})
        term = np.flatnonzero(held_by)
        none = pa.nulls(len(term), pa.int64())
        yield pa.record_batch({"doc_id": none, "n": held_by[term], "postings": pa.nulls(len(term), pa.binary()), "term": term.astype(np.int32)})

    return documents.select("doc_id", "text").mapInArrow(index, "doc_id long, n long, postings binary, term int")


class Strata:
    """The index of a run of documents in ascending order of ``m``."""

    def __init__(self, doc_id: np.ndarray, m: np.ndarray, sizes: np.ndarray, found: np.ndarray, weights: np.ndarray):
        self.starts = np.flatnonzero(np.append(True, m[1:] != m[:-1]))
        self.doc_id, self.ends = doc_id, np.append(self.starts[1:], len(m))
        row = np.repeat(np.arange(len(m)), sizes)
        stratum = np.repeat(np.repeat(np.arange(len(self.starts)), self.ends - self.starts), sizes)
        order = np.lexsort((-found["tf"], found["term"], stratum))
        term, tf, stratum, self.row = found["term"][order], found["tf"][order].astype(np.int64), stratum[order], row[order]
        # One impact for each frequency in a stratum.
        levels, level = np.unique(stratum * (int(tf.max(initial=0)) + 1) + tf, return_inverse=True)
        each, often = np.divmod(levels, int(tf.max(initial=0)) + 1)
        self.share = (1_000_000_000 * often // (1000 * often + 8 * m[self.starts[each]]))[level] * weights[term]
        cells = stratum * len(weights) + term
        self.lists = np.searchsorted(cells, np.arange(len(self.starts) * len(weights) + 1)).reshape(-1)
        self.words = len(weights)
        self.highest = np.zeros((len(self.starts), len(weights)), np.int64)
        heads = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(cells) else []
        self.highest[stratum[heads], term[heads]] = self.share[heads]

    def bounds(self, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What a document of each stratum can reach at most."""
        return self.highest[:, words] @ times

    def scores(self, stratum: int, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The scores of all documents of a stratum."""
        first = self.starts[stratum]
        total = np.zeros(self.ends[stratum] - first, np.int64)
        lists = self.lists[stratum * self.words + words], self.lists[stratum * self.words + words + 1]
        for start, end, n in zip(*map(np.ndarray.tolist, lists), times.tolist()):
            total[self.row[start:end] - first] += self.share[start:end] * n
        return total


def _best(score: np.ndarray, doc_id: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc_id, -score))[:most]
    return score[order], doc_id[order]


def _search(documents: DataFrame, queries: list, best: int) -> DataFrame:
    """``(query, doc_id, score)``: each task's best documents for each query."""
    words, asked = query_words([q.text for q in queries])
    shape = "query int, doc_id long, score long"
    if not len(words):
        return documents.sparkSession.createDataFrame([], shape)
    indexed = stage(postings(documents, words), "postings")
    texts = indexed.filter("term IS NULL")
    count, length = texts.agg(F.count(F.lit(1)), F.sum("n")).first()
    weights = np.zeros(len(words), np.int64)
    for row in indexed.filter("term IS NOT NULL").groupBy("term").agg(F.sum("n").alias("df")).collect():
        weights[row.term] = math.floor(1000 * math.log((2 * count + 2) / (2 * row.df + 1)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            for part in pieces(batch, "postings", 8 << 20):
                data, offsets = utf8(part.column("postings"))
                doc_id = part.column("doc_id").fill_null(NO_ID).to_numpy()
                strata = Strata(doc_id, part.column("m").to_numpy(), np.diff(offsets) // POSTING.itemsize, data.view(POSTING), weights)
                for q, (terms, times) in enumerate(asked):
                    reach = strata.bounds(terms, times)
                    for s in np.argsort(-reach):
                        score, ids = top[q]
                        least = max(1, score[-1] if len(score) == best else 1)
                        if reach[s] < least:
                            break
                        reached = strata.scores(s, terms, times)
                        some = np.flatnonzero(reached >= least)
                        if len(some):
                            top[q] = _best(np.append(score, reached[some]), np.append(ids, doc_id[strata.starts[s] + some]), best)
        ids = np.concatenate([ids for _, ids in top])
        yield pa.record_batch({"query": np.repeat(np.arange(len(top), dtype=np.int32), [len(s) for s, _ in top]),
                               "doc_id": pa.array(ids, mask=ids == NO_ID), "score": np.concatenate([s for s, _ in top])})

    m = F.expr(f"25 + (75 * n * {count}L) div {max(length or 0, 1)}L")
    strata = texts.filter("length(postings) > 0").select("doc_id", m.alias("m"), "postings")
    return strata.repartitionByRange("m", "doc_id").sortWithinPartitions("m").mapInArrow(visit, shape)


def search(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` highest-scoring documents
    for each of ``queries (item_id, text)``, from rank 1."""
    asked = queries.select("item_id", "text").distinct()
    groups = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    ranked = []
    for group in range(groups):
        own = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        found = _search(documents, own, best)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
        names = documents.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(own)],
                                                       f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        ranked.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, ranked)
