"""Finding benchmark passages in a corpus through a positional inverted index.

A benchmark item is searched as windows of ten consecutive words (a shorter
item is one window). One pass over the corpus counts how often it holds each
benchmark word. A second stores postings ``(term, doc_id, pos)``, but only for
the two rarest words of each window: a window occurs at ``start`` only where
both words' lists, each shifted by the word's offset in the window, hold
``start``. The few candidates left are confirmed word by word.

Everything is DataFrame operations. The corpus is exploded next to a broadcast
of benchmark words and never shuffled as words: only counts, postings of rare
words and confirmed positions are. Benchmarks of more than ``MOST_TERMS``
distinct words are joined by shuffle instead.

Cases: null texts have no words; an item without words matches nothing; repeated
items and documents each get their own result, also under one id or none, since
texts are told apart by their hashes; empty tables give no hits; other columns
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showroom.session import stage

WINDOW = 10
MOST_TERMS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _sized(small: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(small) if rows <= MOST_TERMS else small


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The words of each distinct window: ``(phrase, size, offset, term)``."""
    cut = _cut(benchmark, window).select("phrase").distinct()
    split = F.split("phrase", " ")
    return cut.select("phrase", F.size(split).alias("size"), F.posexplode(split).alias("offset", "term"))


def _cut(benchmark: DataFrame, window: int) -> DataFrame:
    listed = benchmark.select("item_id", words(F.col("text")).alias("_w")).filter(F.size("_w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_w") - window + 1, F.lit(1)))
    phrases = F.transform(starts, lambda i: F.array_join(F.slice("_w", i, window), " "))
    return listed.select("item_id", F.explode(F.array_distinct(phrases)).alias("phrase"))


def postings(documents: DataFrame, terms: DataFrame, n_terms: int) -> DataFrame:
    """``(doc_id, pos, term)`` for the occurrences of ``terms``."""
    spread = documents.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "term"))
    return spread.join(_sized(terms.select("term"), n_terms), "term").select("doc_id", "pos", "term")


def rarest_terms(documents: DataFrame, windows: DataFrame, keep: int = 2) -> DataFrame:
    """The ``keep`` rarest words of each window that the corpus can hold:
    ``(phrase, size, anchors)`` with anchors ``[(n, offset, term), ...]``."""
    terms = windows.select("term").distinct()
    counts = postings(documents, terms, terms.count()).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    # A word the corpus lacks rules its windows out.
    full = (windows.join(counts, "term").groupBy("phrase", "size")
            .agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("anchors"))
            .filter(F.size("anchors") == F.col("size")))
    return full.withColumn("anchors", F.slice("anchors", 1, keep))


def phrase_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every occurrence of every window: ``(doc_id, start, phrase, size)``."""
    windows = stage(item_windows(benchmark, window), "windows")
    rare = stage(rarest_terms(documents, windows), "rare-terms")
    anchors = rare.select("phrase", "size", F.size("anchors").alias("lists"), F.inline("anchors"))
    terms = anchors.select("term").distinct()
    index = stage(postings(documents, terms, terms.count()), "postings")
    # Shift each list by the word's offset and intersect. Repeated documents
    # repeat their postings, so the one or two offsets are told apart, not counted.
    starts = (index.join(anchors, "term").select("doc_id", "phrase", "size", "lists", "offset", (F.col("pos") - F.col("offset")).alias("start"))
              .filter("start >= 0").groupBy("doc_id", "start", "phrase", "size", "lists")
              .agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
              .filter("lists = 1 OR _low < _high").select("doc_id", "start", "phrase", "size"))
    starts = stage(starts, "candidates")
    # Confirm the whole window from the candidates' own texts.
    held = documents.join(starts.select("doc_id").distinct(), "doc_id", "left_semi")
    actual = held.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "term"))
    wanted = starts.select("doc_id", "start", "phrase", "size", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))
    wanted = wanted.withColumn("pos", F.col("start") + F.col("offset"))
    return (wanted.join(actual, ["doc_id", "pos", "term"]).groupBy("doc_id", "start", "phrase", "size")
            .agg(F.size(F.collect_set("offset")).alias("n")).filter("n = size").drop("n"))


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _text_matches(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``phrase_matches`` by text instead of id: ``(text_key, start, phrase, size)``."""
    texts = documents.select(_text_key().alias("doc_id"), "text")
    return phrase_matches(texts, benchmark, window).withColumnRenamed("doc_id", "text_key")


def proximity_matches(documents: DataFrame, benchmark: DataFrame, within: int = 20, window: int = WINDOW) -> DataFrame:
    """Windows whose two rarest words stand within ``within`` words of each
    other, in any order: ``(doc_id, phrase, distance)`` with the least distance.

    Positions meet in blocks of ``within`` words, each also seen by the next
    block, so no two far positions are ever paired.
    """
    windows = stage(item_windows(benchmark, window), "windows")
    rare = rarest_terms(documents, windows).filter(F.size("anchors") == 2)
    rare = stage(rare.select("phrase", F.col("anchors")[0]["term"].alias("a"), F.col("anchors")[1]["term"].alias("b")), "rare")
    terms = rare.select(F.explode(F.array("a", "b")).alias("term")).distinct()
    index = stage(postings(documents, terms, terms.count()).withColumn("block", F.floor(F.col("pos") / within)), "postings")
    left = index.join(rare, index["term"] == rare["a"]).select("doc_id", "phrase", "b", F.col("pos").alias("p"),
                                                               F.explode(F.array(*[F.col("block") + k for k in (-1, 0, 1)])).alias("block"))
    right = index.select("doc_id", "block", F.col("term").alias("b"), F.col("pos").alias("q"))
    distance = F.abs(F.col("p") - F.col("q"))
    return (left.join(right, ["doc_id", "block", "b"]).filter((distance <= within) & (distance > 0))
            .groupBy("doc_id", "phrase").agg(F.min(distance).alias("distance")))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside any occurrence,
    ``items`` (ids of items with an occurring window, sorted as strings)."""
    found = stage(_text_matches(documents, benchmark, window), "matches")
    # Words covered by overlapping windows count once: each start adds what
    # the one before it, at its longest, has not reached.
    ends = found.groupBy("text_key", "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    before = Window.partitionBy("text_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(before), F.lit(0))
    hits = (ends.withColumn("_new", F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0)))
            .groupBy("text_key").agg(F.sum("_new").cast("long").alias("n_hit")))
    owners = _cut(benchmark, window).select(F.col("item_id").cast("string").alias("item_id"), "phrase").distinct()
    items = (found.select("text_key", "phrase").distinct().join(owners, "phrase")
             .groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    counted = documents.select("doc_id", _text_key().alias("text_key"), F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"))
    return (counted.join(hits.join(items, "text_key"), "text_key", "left").drop("text_key")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>"))))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no window of the benchmark occurs, all columns unchanged."""
    found = _text_matches(documents, benchmark, window).select("text_key").distinct()
    return documents.join(found, _text_key() == found["text_key"], "left_anti")
