"""The stored tables, their declared types, and typed loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampType()

# Declared columns and types of the stored tables, in column order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "cars": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("engine", T.StringType()),
        T.StructField("transmission", T.StringType()),
        T.StructField("drive_type", T.StringType()),
        T.StructField("exterior_color", T.StringType()),
        T.StructField("interior_color", T.StringType()),
        T.StructField("wheel_size", T.IntegerType()),
        T.StructField("price", MONEY),
        T.StructField("description", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("is_available", T.BooleanType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "customers": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "test_drive_requests": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("car_id", T.LongType()),
        T.StructField("preferred_date", T.DateType()),
        T.StructField("preferred_time", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "contact_requests": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "car_orders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("car_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("total_amount", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "staff_accounts": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("password_hash", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("last_login", TS),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "activity_logs": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("old_values", T.StringType()),
        T.StructField("new_values", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("created_at", TS),
    ]),
}

# Raw request feeds: lead form submissions and admin change requests.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "lead_submissions": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", TS),
        T.StructField("endpoint", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "admin_requests": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", TS),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
}

STORED_TABLES = tuple(TABLE_SCHEMAS)
ALL_SCHEMAS = {**TABLE_SCHEMAS, **FEED_SCHEMAS}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it in another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, name: str, strict: bool = False) -> DataFrame:
    """Project ``df`` onto the declared columns of table ``name``.

    Safe widenings (int to bigint, timestamp without zone to UTC timestamp) are
    applied. With ``strict`` a missing column or a narrowing or lossy type
    raises ``SchemaMismatch`` instead of casting.
    """
    schema = ALL_SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        have = present[field.name]
        if strict and not _lossless(have, field.dataType):
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        col = F.col(field.name)
        cols.append((col if have == field.dataType else col.cast(field.dataType)).alias(field.name))
    return df.select(*cols)


def _lossless(have: T.DataType, want: T.DataType) -> bool:
    if have == want:
        return True
    if isinstance(want, T.LongType):
        return isinstance(have, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(want, T.IntegerType):
        return isinstance(have, (T.ByteType, T.ShortType))
    if isinstance(want, T.TimestampType):
        return isinstance(have, T.TimestampNTZType)
    if isinstance(want, T.DecimalType) and isinstance(have, T.DecimalType):
        return (have.precision - have.scale <= want.precision - want.scale
                and have.scale <= want.scale)
    if isinstance(want, T.DecimalType):
        return isinstance(have, (T.ByteType, T.ShortType, T.IntegerType))
    return False


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               strict: bool = False) -> DataFrame:
    """Scan one stored table or request feed with its declared types."""
    reader = spark.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(ALL_SCHEMAS[name])
    return typed(reader.load(table_path(root, name) if fmt == "parquet" else root), name, strict)


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).cars``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]
