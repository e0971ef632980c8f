"""Lead intake jobs: identity components, customer resolution, ingestion of
each lead kind, and the end-to-end intake with staff notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators import identity
from showroom.operators.intake import IntakeResult, run_intake
from showroom.operators.leads import with_outcome
from showroom.session import configure, new_run_dir, stage
from showroom.sources.requests import lead_rows
from showroom.sources.sinks import write_table
from showroom.sources.tables import Tables


def _leads(t: Tables) -> DataFrame:
    return stage(lead_rows(t.lead_submissions), "lead-rows")


def _valid_leads(t: Tables) -> DataFrame:
    return with_outcome(_leads(t)).filter(F.col("outcome") == "ok")


def lead_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Each valid lead with its identity component and the component's
    numbers of leads and stored customers."""
    t = Tables(configure(spark), root)
    labelled = identity.labelled_edges(t.customers, _valid_leads(t))
    return identity.lead_components(labelled)


def identity_component_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Every identity component holding a valid lead, with its size."""
    t = Tables(configure(spark), root)
    return identity.component_sizes(identity.labelled_edges(t.customers, _valid_leads(t)))


def _intake(spark: SparkSession, root: str, job: str, kinds: tuple[str, ...]) -> tuple[IntakeResult, str]:
    t = Tables(configure(spark), root)
    result = run_intake(_leads(t), t.customers, t.cars, t.contact_requests, t.test_drive_requests, kinds)
    run = new_run_dir(spark, job)
    write_table(result.outcomes, f"{run}/outcomes")
    for name, df in result.tables.items():
        write_table(df, f"{run}/tables/{name}")
    write_table(result.groups, f"{run}/matching_groups")
    if "contact" in kinds or "test_drive" in kinds or "typed_request" in kinds:
        write_table(result.notices, f"{run}/notices")
    return result, run


def resolve_lead_customers(spark: SparkSession, root: str) -> DataFrame:
    """Match every lead that passes its checks to a customer, in arrival
    order across all kinds: created, matched or identity_conflict."""
    _, run = _intake(spark, root, "resolve_lead_customers", ("contact", "test_drive", "typed_request"))
    out = spark.read.parquet(f"{run}/outcomes")
    return (out.filter(F.col("resolution").isNotNull())
            .select("seq", F.col("resolution").alias("outcome"),
                    F.when(F.col("resolution") != "identity_conflict", F.col("customer_id"))
                    .alias("customer_id")))


def _customer_id(out: DataFrame) -> DataFrame:
    return out.withColumn("customer_id", F.when(F.col("outcome") == "ok", F.col("customer_id")))


def ingest_contacts(spark: SparkSession, root: str) -> DataFrame:
    _, run = _intake(spark, root, "ingest_contacts", ("contact",))
    out = _customer_id(spark.read.parquet(f"{run}/outcomes"))
    return out.select("seq", "outcome", "customer_id", F.col("record_id").alias("message_id"))


def ingest_test_drives(spark: SparkSession, root: str) -> DataFrame:
    _, run = _intake(spark, root, "ingest_test_drives", ("test_drive",))
    out = _customer_id(spark.read.parquet(f"{run}/outcomes"))
    return out.select("seq", "outcome", "customer_id", F.col("record_id").alias("booking_id"), "car_model")


def ingest_typed_requests(spark: SparkSession, root: str) -> DataFrame:
    _, run = _intake(spark, root, "ingest_typed_requests", ("typed_request",))
    out = _customer_id(spark.read.parquet(f"{run}/outcomes"))
    return out.select("seq", "outcome", "customer_id", F.col("record_id").alias("message_id"),
                      "message_json")


def intake_leads(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end intake of all leads, also those sent to an unknown endpoint;
    per-lead outcomes as written."""
    _, run = _intake(spark, root, "intake_leads", ("contact", "test_drive", "typed_request", "unknown"))
    return spark.read.parquet(f"{run}/outcomes").select(
        "seq", "kind", "outcome", "customer_id", "record_id")


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Staff notices for every lead accepted by the end-to-end intake."""
    _, run = _intake(spark, root, "notification_outbox", ("contact", "test_drive", "typed_request"))
    return spark.read.parquet(f"{run}/notices")
