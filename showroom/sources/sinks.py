"""Writing snapshots, reports and JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a parquet table at ``path`` and return the path.

    The default refuses to overwrite: each run writes a new folder, never the
    one it reads.
    """
    df.write.mode(mode).parquet(path)
    return path


# Stored times have microseconds; JSON text keeps them all.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as JSON lines, keeping null fields as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", False).option("timestampFormat", TIME_FORMAT).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back what ``export_json`` wrote."""
    return spark.read.schema(schema).option("timestampFormat", TIME_FORMAT).json(path)


# Column defaults of the stored tables, applied when rows are appended.
COLUMN_DEFAULTS = {
    "cars": {"stock_quantity": 1, "is_available": True},
    "test_drive_requests": {"status": "pending"},
    "contact_requests": {"status": "new"},
    "car_orders": {"status": "pending", "payment_status": "pending"},
    "staff_accounts": {"role": "sales", "is_active": True},
}


def bulk_load(table: DataFrame, batch: DataFrame, name: str) -> DataFrame:
    """Append ``batch`` rows to ``table``: missing columns take the table's
    defaults, ``created_at``/``updated_at`` default to the row's
    ``received_at``, and ids continue after the table's largest in ``seq``
    order. Returns the new table."""
    from pyspark.sql import functions as F

    from showroom.operators.sequence import assign_ids

    defaults = COLUMN_DEFAULTS.get(name, {})
    ranked = assign_ids(batch, table, F.lit(True), out="_new_id")
    cols = []
    for field in table.schema.fields:
        c = field.name
        if c == "id":
            value = F.col("_new_id")
        elif c in batch.columns:
            value = F.col(c)
            if c in defaults:
                value = F.coalesce(value, F.lit(defaults[c]))
        elif c in ("created_at", "updated_at") and "received_at" in batch.columns:
            value = F.col("received_at")
        elif c in defaults:
            value = F.lit(defaults[c])
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(c))
    return table.unionByName(ranked.select(*cols))
