"""From raw documents to segmented training text, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all that the one before it
kept and returns a DataFrame; ``run`` writes it as Parquet and reads it back
for the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showroom.llm import ngram_join, phrase_index, piece_sampling, quality_ledger, secret_scan
from showroom.llm.common import read_documents
from showroom.llm.jobs import vocabulary_path
from showroom.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the web policy rejects go."""
    return quality_ledger.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays, that with the smallest id."""
    return ngram_join.keep_one(docs).select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a ten-word passage of a benchmark item go."""
    return phrase_index.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(*docs.columns)


def secret_masking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets are replaced by their kind; every document stays."""
    return secret_scan.mask_secrets(docs)


def segmentation(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts become sampled piece ids that decode to the same text."""
    return piece_sampling.encode(docs, vocabulary_path("piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_masking", secret_masking),
    ("segmentation", segmentation),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs, out = read_documents(spark, folder), new_run_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}-{name}")
        docs = spark.read.parquet(f"{out}/{number}-{name}")
    return docs
