"""Streaming lead intake with Structured Streaming.

Submissions are read as a file stream in arrival order. Landing repeats are
dropped by a stateful ``dropDuplicates(["seq"])``; it has no watermark,
because late rows are never dropped, so its state holds every seq seen (use
the RocksDB state store provider for large feeds).

Sinks are ``foreachBatch`` writers that make replays harmless without
deleting anything: each micro-batch writes its outputs under
``<name>/batch=<id>/attempt=<uuid>`` and then records a commit marker.
Readers take, per batch id, only the last committed attempt; a batch replayed
after a failure writes a new attempt and commits it again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators.intake import run_intake
from showroom.operators.leads import with_outcome
from showroom.session import configure, new_run_dir, stage
from showroom.sources.requests import PARSED_LEAD_COLUMNS, lead_rows
from showroom.sources.tables import FEED_SCHEMAS, Tables


def table_glob(root: str, name: str) -> str:
    """A file-stream path matching one stored table file in ``root``."""
    return f"{root.rstrip('/')}/{name}.parq[u]et"


def submission_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lead submissions as a stream, repeats of a seq dropped across batches."""
    reader = spark.readStream.schema(FEED_SCHEMAS["lead_submissions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropDuplicates(["seq"])


class CommittedSink:
    """Per-batch outputs under one folder, visible only once committed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def attempt(self) -> str:
        return uuid.uuid4().hex[:12]

    def write(self, df: DataFrame, name: str, batch_id: int, attempt: str) -> None:
        df.write.parquet(f"{self.folder}/{name}/batch={batch_id}/attempt={attempt}")

    def commit(self, batch_id: int, attempt: str) -> None:
        marker = self.spark.range(1).select(
            F.lit(batch_id).cast("bigint").alias("batch"), F.lit(attempt).alias("attempt"),
            F.current_timestamp().alias("committed_at"))
        marker.write.parquet(f"{self.folder}/_commits/batch={batch_id}/attempt={attempt}")

    def commits(self) -> DataFrame:
        marks = self.spark.read.parquet(f"{self.folder}/_commits").select(
            F.col("batch").cast("bigint").alias("batch"), F.col("attempt").cast("string").alias("attempt"),
            "committed_at")
        return marks.groupBy("batch").agg(F.max_by("attempt", "committed_at").alias("attempt"))

    def read(self, name: str, latest_only: bool = False, keep_batch: bool = False) -> DataFrame:
        """Committed outputs ``name`` of every batch (or of the latest batch)."""
        df = self.spark.read.option("basePath", f"{self.folder}/{name}").parquet(f"{self.folder}/{name}")
        df = df.withColumn("batch", F.col("batch").cast("bigint")).withColumn("attempt", F.col("attempt").cast("string"))
        commits = self.commits()
        if latest_only:
            commits = commits.orderBy(F.desc("batch")).limit(1)
        df = df.join(commits, ["batch", "attempt"], "left_semi").drop("attempt")
        return df if keep_batch else df.drop("batch")

    def has_commits(self) -> bool:
        try:
            return self.commits().limit(1).count() > 0
        except AnalysisException as error:
            # Only a folder that is not there yet means that nothing is
            # committed; any other fault must stop the batch.
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def validate_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> CommittedSink:
    """Validate submissions as they arrive: valid leads go to ``accepted``,
    rejected ones with their outcome to ``quarantine``. Restarting with the
    same folders resumes where the checkpoint left off."""
    sink = CommittedSink(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the batch, and bodies are costly to parse.
        checked = stage(with_outcome(stage(lead_rows(batch), "lead-rows")).drop("v"), "checked-leads")
        attempt = sink.attempt()
        sink.write(checked.filter(F.col("outcome") == "ok"), "accepted", batch_id, attempt)
        sink.write(checked.filter(F.col("outcome") != "ok"), "quarantine", batch_id, attempt)
        sink.commit(batch_id, attempt)

    _run(submission_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    return sink


def daily_counts_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> CommittedSink:
    """Distinct submissions per UTC day of ``received_at`` and endpoint.

    A complete-mode aggregate after the seq de-duplication: late rows update
    their own day whenever they arrive. Each batch commits the full table."""
    sink = CommittedSink(spark, out_dir)
    counts = (submission_stream(spark, source, max_files_per_trigger)
              .groupBy(F.to_date("received_at").alias("date"), "endpoint")
              .agg(F.count(F.lit(1)).alias("submissions")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = sink.attempt()
        sink.write(batch, "counts", batch_id, attempt)
        sink.commit(batch_id, attempt)

    _run(counts, handle, checkpoint, "complete")
    return sink


def intake_stream(spark: SparkSession, source: str, tables_root: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> CommittedSink:
    """Run lead intake per micro-batch: validate, resolve customers once over
    all lead kinds in seq order, append messages and bookings, write notices.

    The customers, messages and bookings tables are the state, kept as the
    stored tables plus committed per-batch deltas: each batch commits only
    the customers it created or changed and the messages and bookings it
    appended. The current customers are the stored ones overridden by the
    latest committed version of each changed id, so identity, which has two
    changeable keys, never needs per-key streaming state and no batch
    rewrites a whole table. ``current_tables`` rebuilds the state."""
    sink = CommittedSink(spark, out_dir)
    base = Tables(spark, tables_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = current_tables(sink, base, before=batch_id)
        result = run_intake(stage(lead_rows(batch), "lead-rows"), state["customers"], base.cars,
                            state["contact_requests"], state["test_drive_requests"])
        attempt = sink.attempt()
        sink.write(result.outcomes, "outcomes", batch_id, attempt)
        sink.write(result.notices, "notices", batch_id, attempt)
        for name, df in result.deltas.items():
            sink.write(df, f"deltas/{name}", batch_id, attempt)
        sink.commit(batch_id, attempt)

    _run(submission_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    return sink


def current_tables(sink: CommittedSink, base: Tables, before: int | None = None) -> dict[str, DataFrame]:
    """Customers, messages and bookings as of the committed batches (those
    numbered below ``before`` when given, so that a replayed batch starts from
    the same state as its first attempt)."""
    if not sink.has_commits():
        return {name: getattr(base, name) for name in ("customers", "contact_requests", "test_drive_requests")}

    def committed(name: str) -> DataFrame:
        df = sink.read(f"deltas/{name}", keep_batch=True)
        return df if before is None else df.filter(F.col("batch") < before)

    changed = committed("customers")
    latest = changed.groupBy("id").agg(F.max("batch").alias("batch"))
    newest = changed.join(latest, ["id", "batch"], "left_semi").drop("batch")
    customers = base.customers.join(newest.select("id"), "id", "left_anti").unionByName(newest)
    return {
        "customers": customers,
        "contact_requests": base.contact_requests.unionByName(committed("contact_requests").drop("batch")),
        "test_drive_requests": base.test_drive_requests.unionByName(committed("test_drive_requests").drop("batch")),
    }


# Jobs over a folder of tables (a fresh output folder per run).


def stream_validate_leads(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    run = new_run_dir(spark, "stream_validate_leads")
    sink = validate_stream(spark, table_glob(root, "lead_submissions"), f"{run}/out", f"{run}/checkpoint")
    return (sink.read("accepted").unionByName(sink.read("quarantine"))
            .select("seq", "kind", "outcome"))


def stream_daily_lead_counts(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    run = new_run_dir(spark, "stream_daily_lead_counts")
    sink = daily_counts_stream(spark, table_glob(root, "lead_submissions"), f"{run}/out", f"{run}/checkpoint")
    return sink.read("counts", latest_only=True).select("date", "endpoint", "submissions")


def stream_lead_intake(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    run = new_run_dir(spark, "stream_lead_intake")
    sink = intake_stream(spark, table_glob(root, "lead_submissions"), root, f"{run}/out", f"{run}/checkpoint")
    return sink.read("outcomes").select("seq", "kind", "outcome", "customer_id", "record_id")


__all__ = ["PARSED_LEAD_COLUMNS", "CommittedSink", "current_tables", "daily_counts_stream", "intake_stream",
           "stream_daily_lead_counts", "stream_lead_intake", "stream_validate_leads",
           "submission_stream", "table_glob", "validate_stream"]
