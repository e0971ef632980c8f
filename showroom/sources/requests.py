"""Raw request feeds: lead form submissions and admin change requests.

Both feeds may deliver a row more than once; rows with equal ``seq`` are
copies, so one is kept per ``seq`` (a shuffle on ``seq``, which has no hot
values). Bodies are parsed once into a variant column ``v``: null when the
body is not one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.functions.json import field_text, field_type, numbers_as_sent, parse_object, text, text_col, type_col

LEAD_KINDS = {
    "/api/contact": "contact",
    "/api/test-drive": "test_drive",
    "/api/requests": "typed_request",
}

# Lead output columns and the body keys they come from.
LEAD_FIELDS = {
    "name": "name",
    "phone": "phone",
    "email": "email",
    "message": "message",
    "notes": "notes",
    "type": "type",
    "car_id_text": "carId",
    "preferred_date": "preferredDate",
    "preferred_time": "preferredTime",
}

PARSED_LEAD_COLUMNS = ("seq", "received_at", "kind", "malformed", *LEAD_FIELDS, "data_json")


def _kind(endpoint: Column) -> Column:
    expr = F.lit("unknown")
    for path, kind in reversed(list(LEAD_KINDS.items())):
        expr = F.when(endpoint == path, F.lit(kind)).otherwise(expr)
    return expr


def lead_rows(submissions: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with ``kind``, ``malformed``, the variant
    body ``v`` and the text fields; internal form used by the intake jobs."""
    d = submissions.dropDuplicates(["seq"])
    d = d.select("seq", "received_at", _kind(F.col("endpoint")).alias("kind"),
                 parse_object(F.col("body")).alias("v"), numbers_as_sent(F.col("body")).alias("_spelled"))
    # Types come from the body as parsed, texts from one whose numbers keep their spelling.
    d = d.select("*", *[field_type(F.col("v"), key).alias(type_col(key)) for key in LEAD_FIELDS.values()],
                 *[F.when(F.col("v").isNotNull(), field_text(F.col("_spelled"), key)).alias(text_col(key)) for key in LEAD_FIELDS.values()])
    cols = [F.col("seq"), F.col("received_at"), F.col("kind"), F.col("v").isNull().alias("malformed"),
            F.col("v")]
    cols += [text(key).alias(name) for name, key in LEAD_FIELDS.items()]
    cols += [F.to_json(F.try_variant_get(F.col("v"), "$.data", "variant")).alias("data_json")]
    extracted = [c for c in d.columns if c.startswith("_j")]
    return d.select(*cols, *extracted)


def parse_lead_submissions(submissions: DataFrame) -> DataFrame:
    """Typed lead rows: one per distinct seq, fields exactly as sent (JSON
    numbers and booleans as their JSON text), malformed bodies flagged with
    all fields null."""
    return lead_rows(submissions).select(*PARSED_LEAD_COLUMNS)


# Admin routes: collection path per resource, and the actions each allows.
RESOURCES = {
    "cars": "cars",
    "customers": "customers",
    "orders": "orders",
    "test-drive": "test_drive",
    "contact": "contact",
}
CREATE_RESOURCES = ("cars", "customers", "orders")
UPDATE_RESOURCES = ("cars", "customers")
STATUS_RESOURCES = ("orders", "test_drive", "contact")

_PATH = r"^/api/(cars|customers|orders|test-drive|contact)(/([0-9]+)(/(status|payment|delivery|response))?)?\z"

ROUTED_COLUMNS = ("seq", "received_at", "resource", "action", "target_id", "body_ok")


def routed_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with resource, action, target id, body flag
    and the variant body ``v`` (an absent body reads as an empty object).

    Built in three projections (path parts, action, outputs) so each regular
    expression runs once per row.
    """
    d = requests.dropDuplicates(["seq"])
    parts = d.select(
        "seq", "received_at", "method", "body",
        F.col("path").rlike(_PATH).alias("_matched"),
        F.regexp_extract("path", _PATH, 1).alias("_seg"),
        F.regexp_extract("path", _PATH, 3).alias("_id_text"),
        F.regexp_extract("path", _PATH, 5).alias("_sub"),
        parse_object(F.coalesce(F.col("body"), F.lit("{}"))).alias("v"),
    )
    res = F.coalesce(*[F.when(F.col("_seg") == k, F.lit(v)) for k, v in RESOURCES.items()])
    has_id = F.col("_id_text") != ""
    sub = F.col("_sub")
    method = F.col("method")
    action = (
        F.when(~F.col("_matched"), F.lit(None).cast("string"))
        .when((method == "POST") & ~has_id & F.col("_res").isin(*CREATE_RESOURCES), "create")
        .when((method == "PUT") & has_id & (sub == "") & F.col("_res").isin(*UPDATE_RESOURCES), "update")
        .when((method == "PUT") & has_id & (sub == "status") & F.col("_res").isin(*STATUS_RESOURCES),
              "status")
        .when((method == "PUT") & has_id & sub.isin("payment", "delivery") & (F.col("_res") == "orders"),
              sub)
        .when((method == "PUT") & has_id & (sub == "response") & (F.col("_res") == "contact"), "response")
        .when((method == "DELETE") & has_id & (sub == ""), "delete")
    )
    acted = parts.select("*", res.alias("_res")).select(
        "*", action.alias("_action"), F.col("_id_text").try_cast("bigint").alias("_target"))
    known = F.col("_action").isNotNull() & (F.col("_target").isNotNull() | (F.col("_action") == "create"))
    return acted.select(
        "seq", "received_at",
        F.when(known, F.col("_res")).otherwise(F.lit("unknown")).alias("resource"),
        F.when(known, F.col("_action")).otherwise(F.lit("unknown")).alias("action"),
        F.when(known & (F.col("_action") != "create"), F.col("_target")).alias("target_id"),
        (F.col("body").isNull() | F.col("v").isNotNull()).alias("body_ok"),
        "v",
    )


def route_admin_requests(requests: DataFrame) -> DataFrame:
    """Classify each admin request by resource, action and target id."""
    return routed_requests(requests).select(*ROUTED_COLUMNS)


def requests_for(routed: DataFrame, resource: str, *actions: str) -> DataFrame:
    """The routed requests of one resource and action(s)."""
    return routed.filter((F.col("resource") == resource) & F.col("action").isin(*actions))


def read_feed_json(spark, location: str, feed: str = "lead_submissions") -> DataFrame:
    """Read a request feed stored as JSON lines (one record per line with the
    feed's columns). Lines that are not valid records are kept with a
    ``corrupt_record`` text and null fields, so they can be reported."""
    from pyspark.sql import types as T

    from showroom.sources.tables import FEED_SCHEMAS

    schema = T.StructType(FEED_SCHEMAS[feed].fields + [T.StructField("corrupt_record", T.StringType())])
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "corrupt_record").json(location))
