"""Validation and cleaning of lead submissions, as the intake endpoints do it.

Works on the internal lead rows of ``showroom.sources.requests.lead_rows``
(one per seq, with the variant body ``v``), so that missing fields follow
JavaScript falsiness: absent, null, '', false and the number 0 are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.functions.json import missing
from showroom.functions.text import js_trim, leading_integer, valid_email, valid_phone

# Required body keys per lead kind, in the order the endpoint checks them.
REQUIRED_KEYS = {
    "contact": ("name", "phone", "email", "message"),
    "test_drive": ("name", "phone", "email", "preferredDate", "preferredTime"),
    "typed_request": ("type", "name", "phone", "email"),
}
# Request types the typed-request endpoint accepts.
REQUEST_TYPES = ("credit", "leasing", "partner", "career", "corporate", "offer")

OUTCOME_COLUMNS = ("seq", "kind", "outcome")


def _any_missing(kind: str) -> Column:
    cond = F.lit(False)
    for key in REQUIRED_KEYS[kind]:
        cond = cond | missing(key)
    return cond


def lead_outcome() -> Column:
    """The first failing rule of a lead row, or 'ok'."""
    kind = F.col("kind")
    bad_email = ~valid_email(F.col("email"))
    bad_phone = ~valid_phone(F.col("phone"))
    typed = kind == "typed_request"
    return (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(kind == "unknown", F.lit("unknown_endpoint"))
        .when((kind == "contact") & _any_missing("contact"), F.lit("missing_field"))
        .when((kind == "test_drive") & _any_missing("test_drive"), F.lit("missing_field"))
        .when(typed & _any_missing("typed_request"), F.lit("missing_field"))
        .when(typed & ~F.col("type").isin(*REQUEST_TYPES), F.lit("bad_type"))
        .when(typed & bad_phone, F.lit("bad_phone"))
        .when(typed & bad_email, F.lit("bad_email"))
        .when(bad_email, F.lit("bad_email"))
        .when(bad_phone, F.lit("bad_phone"))
        .otherwise(F.lit("ok"))
    )


def with_outcome(leads: DataFrame) -> DataFrame:
    """Lead rows plus their validation ``outcome``."""
    return leads.withColumn("outcome", lead_outcome())


def validate_leads(leads: DataFrame) -> DataFrame:
    """One row per submission: seq, kind and the first failing rule."""
    return with_outcome(leads).select(*OUTCOME_COLUMNS)


def lead_outcome_summary(leads: DataFrame) -> DataFrame:
    """Submissions per kind and outcome, to watch intake quality."""
    return (validate_leads(leads).groupBy("kind", "outcome")
            .agg(F.count(F.lit(1)).alias("submissions")))


def normalize_test_drive_leads(leads: DataFrame) -> DataFrame:
    """Test-drive leads cleaned as the booking form does before sending:
    trimmed name, phone, email and notes; blank notes to null; the car id
    as the leading integer of what was sent, null when absent or 0."""
    d = leads.filter((F.col("kind") == "test_drive") & ~F.col("malformed"))
    notes = js_trim(F.col("notes"))
    car = leading_integer(F.col("car_id_text"))
    return d.select(
        "seq",
        js_trim(F.col("name")).alias("name"),
        js_trim(F.col("phone")).alias("phone"),
        js_trim(F.col("email")).alias("email"),
        F.when(notes != "", notes).alias("notes"),
        F.when(car != 0, car).alias("car_id"),
        "preferred_date", "preferred_time",
    )
