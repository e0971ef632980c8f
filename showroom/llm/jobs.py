"""One job per operator: each takes a Spark session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.llm import (language_id, ngram_join, page_text, phrase_index, piece_sampling, quality_ledger, ranked_search,
                          repeated_text, secret_scan, signature_groups, token_counts, token_files, whitening)
from showroom.llm.common import read_documents
from showroom.session import new_run_dir


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenise_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to Arrow files in ascending ``doc_id``
    order and report from them where each document starts, its number of ids
    and their checksum."""
    index = token_files.write_token_files(read_documents(spark, folder), vocabulary_path("byte_bpe_50k.json"),
                                          new_run_dir(spark, "token-files"))
    return token_files.corpus_starts(token_files.checksums(index)).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds 512 tokens, and
    how many of its characters fit into those."""
    return token_counts.count_tokens(read_documents(spark, folder), vocabulary_path("byte_bpe_50k.json"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document, note the rules it fails, and tell whether the
    base rules and the web policy keep it."""
    ledger = quality_ledger.rule_ledger(read_documents(spark, folder))
    judged = quality_ledger.apply_policy(quality_ledger.apply_policy(ledger, "base-1", "_base"), "web-1")
    return judged.withColumn("base_failed", ~F.col("_base")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat ten-word passages of benchmark
    items, and of which items."""
    found = phrase_index.contamination(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts of the three base kinds, a digest
    of their spans, and all spans as ``kind:start:end``."""
    base = [rule[0] for rule in secret_scan.RULES[:secret_scan.BASE_KINDS]]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secret_scan.find_secrets(read_documents(spark, folder))
    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside
    a held-out fifth."""
    documents = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = language_id.train(documents.filter(~held_out))
    found = language_id.identify(documents, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def sample_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document into subword pieces, seeded by
    its id and checked to decode to the same text."""
    return piece_sampling.encode(read_documents(spark, folder), vocabulary_path("piece_bpe_32k.model"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Title and visible text of every stored web page."""
    return page_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return ngram_join.near_duplicates(read_documents(spark, folder))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that a document with a
    smaller id also holds."""
    return repeated_text.remove_repeats(read_documents(spark, folder)).drop("kept")


def group_by_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, found
    through signatures, and whether it is the one to keep."""
    found = signature_groups.near_duplicates(read_documents(spark, folder))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions in which they vary most, scaled
    to unit variance."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return ranked_search.search(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
