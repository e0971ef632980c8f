"""Data-quality checks over the stored tables, and reference rules on delete.

Each check is one scan per table: column rules become an array of optional
violation structs that is exploded (one pass, no self-joins); unique keys are
unpivoted and counted with a partial aggregate; references are anti-joins of
the child's distinct keys against the parent's ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.operators.changes import BOOKING_STATUSES, MESSAGE_STATUSES, ORDER_STATUSES, PAYMENT_STATUSES

ROLES = ("admin", "manager", "sales")

# Column rules of the schema: (column, not null?, maximum characters or None).
COLUMN_RULES: dict[str, list[tuple[str, bool, int | None]]] = {
    "cars": [("model", True, 100), ("year", True, None), ("engine", True, 100),
             ("transmission", True, 50), ("drive_type", True, 50), ("exterior_color", True, 50),
             ("interior_color", True, 50), ("wheel_size", True, None), ("price", True, None),
             ("image", False, 255)],
    "customers": [("name", True, 100), ("phone", True, 20), ("email", True, 100)],
    "test_drive_requests": [("preferred_date", True, None), ("preferred_time", True, None),
                            ("status", True, 20)],
    "contact_requests": [("name", True, 100), ("phone", True, 20), ("email", True, 100),
                         ("message", True, None), ("status", True, 20)],
    "car_orders": [("customer_id", True, None), ("car_id", True, None), ("order_date", True, None),
                   ("total_amount", True, None), ("status", True, 20), ("payment_status", True, 20)],
    "staff_accounts": [("username", True, 50), ("email", True, 100), ("password_hash", True, 255),
                       ("role", True, 20)],
    "activity_logs": [("action", True, 100), ("table_name", False, 50), ("ip_address", False, 45)],
}

# Allowed values (case-sensitive) per table and column.
ALLOWED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("test_drive_requests", "status"): BOOKING_STATUSES,
    ("contact_requests", "status"): MESSAGE_STATUSES,
    ("car_orders", "status"): ORDER_STATUSES,
    ("car_orders", "payment_status"): PAYMENT_STATUSES,
    ("staff_accounts", "role"): ROLES,
}

# Declared unique keys besides every table's id.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "cars": ("id",),
    "customers": ("id", "email", "phone"),
    "test_drive_requests": ("id",),
    "contact_requests": ("id",),
    "car_orders": ("id",),
    "staff_accounts": ("id", "username", "email"),
    "activity_logs": ("id",),
}

# Declared references: (child table, column, parent table).
FOREIGN_KEYS = (
    ("test_drive_requests", "customer_id", "customers"),
    ("contact_requests", "customer_id", "customers"),
    ("car_orders", "customer_id", "customers"),
    ("test_drive_requests", "car_id", "cars"),
    ("car_orders", "car_id", "cars"),
    ("activity_logs", "user_id", "staff_accounts"),
)


def _violations(table: str, df: DataFrame) -> DataFrame:
    checks: list[Column] = []
    for col, required, limit in COLUMN_RULES[table]:
        c = F.col(col)
        if required:
            checks.append(F.when(c.isNull(), F.struct(F.lit(col).alias("c"), F.lit("not_null").alias("r"))))
        if limit is not None:
            checks.append(F.when(F.char_length(c) > limit,
                                 F.struct(F.lit(col).alias("c"), F.lit("too_long").alias("r"))))
        allowed = ALLOWED_VALUES.get((table, col))
        if allowed:
            checks.append(F.when(c.isNotNull() & ~c.isin(*allowed),
                                 F.struct(F.lit(col).alias("c"), F.lit("bad_value").alias("r"))))
    found = F.explode(F.array_compact(F.array(*checks))).alias("v")
    return df.select("id", found).select(
        F.lit(table).alias("table_name"), "id",
        F.col("v.c").alias("column_name"), F.col("v.r").alias("rule"))


def check_column_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, id, column, rule) that breaks a not-null, length or
    allowed-value rule; exact repeated rows count once."""
    out = None
    for name in COLUMN_RULES:
        v = _violations(name, tables[name])
        out = v if out is None else out.unionByName(v)
    return out.distinct()


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of declared unique keys held by two or more rows, with counts."""
    out = None
    for name, cols in UNIQUE_KEYS.items():
        df = tables[name]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                                    for c in cols])).alias("kv")
        keyed = df.select(pairs).select(F.lit(name).alias("table_name"),
                                        F.col("kv.c").alias("column_name"), F.col("kv.v").alias("value"))
        out = keyed if out is None else out.unionByName(keyed)
    return (out.filter(F.col("value").isNotNull())
            .groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference names no parent row."""
    out = None
    for child, col, parent in FOREIGN_KEYS:
        refs = (tables[child].filter(F.col(col).isNotNull())
                .select(F.lit(child).alias("table_name"), "id", F.lit(col).alias("column_name"),
                        F.col(col).alias("missing_id")))
        parents = tables[parent].select(F.col("id").alias("missing_id"))
        # Only the few orphans are de-duplicated, not the whole child table.
        orphans = refs.join(parents, "missing_id", "left_anti").select(
            "table_name", "id", "column_name", "missing_id").distinct()
        out = orphans if out is None else out.unionByName(orphans)
    return out


def audit_counts(columns: DataFrame, unique: DataFrame, references: DataFrame) -> DataFrame:
    """Violation counts per table, rule and column from the three checks."""
    col_counts = columns.groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violations"))
    key_counts = unique.groupBy("table_name", "column_name").agg(
        F.sum("occurrences").alias("violations")).withColumn("rule", F.lit("repeated_key"))
    ref_counts = references.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("violations")).withColumn("rule", F.lit("orphan"))
    cols = ["table_name", "rule", "column_name", "violations"]
    return (col_counts.select(*cols).unionByName(key_counts.select(*cols))
            .unionByName(ref_counts.select(*cols))
            .withColumn("violations", F.col("violations").cast("bigint")))


def violation_details(columns: DataFrame, unique: DataFrame, references: DataFrame) -> DataFrame:
    """All violations in one table: table, rule, column, row id (when one row
    is at fault) and the offending value as text."""
    return (columns.select("table_name", "rule", "column_name", "id", F.lit(None).cast("string").alias("value"))
            .unionByName(unique.select("table_name", F.lit("repeated_key").alias("rule"), "column_name",
                                       F.lit(None).cast("bigint").alias("id"), "value"))
            .unionByName(references.select("table_name", F.lit("orphan").alias("rule"), "column_name", "id",
                                           F.col("missing_id").cast("string").alias("value"))))


def cascade_customer_deletes(customers: DataFrame, orders: DataFrame, bookings: DataFrame,
                             messages: DataFrame, ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Hard-delete customers and apply the schema's reference rules: their
    orders are deleted, their bookings and messages keep existing with a
    null customer_id. Returns the effects (table_name, id, effect) and the
    four new tables."""
    gone = (ids.select(F.col(ids.columns[0]).alias("id")).distinct()
            .join(customers.select("id"), "id", "left_semi"))
    flag = gone.select(F.col("id").alias("customer_id"), F.lit(True).alias("_gone"))

    def nulled(df: DataFrame) -> DataFrame:
        return (df.join(flag, "customer_id", "left")
                .select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == "customer_id"
                          else F.col(c) for c in df.columns]))

    effects = (customers.join(gone, "id", "left_semi")
               .select(F.lit("customers").alias("table_name"), "id", F.lit("deleted").alias("effect"))
               .unionByName(orders.join(flag, "customer_id", "left_semi")
                            .select(F.lit("car_orders").alias("table_name"), "id",
                                    F.lit("deleted").alias("effect")))
               .unionByName(bookings.join(flag, "customer_id", "left_semi")
                            .select(F.lit("test_drive_requests").alias("table_name"), "id",
                                    F.lit("nulled").alias("effect")))
               .unionByName(messages.join(flag, "customer_id", "left_semi")
                            .select(F.lit("contact_requests").alias("table_name"), "id",
                                    F.lit("nulled").alias("effect")))
               .distinct())
    new_tables = {
        "customers": customers.join(gone, "id", "left_anti"),
        "car_orders": orders.join(flag, "customer_id", "left_anti"),
        "test_drive_requests": nulled(bookings),
        "contact_requests": nulled(messages),
    }
    return effects, new_tables
