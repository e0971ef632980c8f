"""Data-quality, snapshot and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators import catalog, enrich, quality, store
from showroom.session import configure, new_run_dir, stage
from showroom.sources.requests import requests_for, routed_requests
from showroom.sources.sinks import export_json, read_json, write_table
from showroom.sources.tables import STORED_TABLES, Tables, load_table


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(configure(spark), root)
    return {name: getattr(t, name) for name in STORED_TABLES}


def check_column_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_column_rules(_stored(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_keys(_stored(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_stored(spark, root))


def audit_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Run all checks, write the detailed violations, return counts per
    table, rule and column."""
    tables = _stored(spark, root)
    columns = stage(quality.check_column_rules(tables), "column-violations")
    unique = stage(quality.check_unique_keys(tables), "key-violations")
    references = stage(quality.check_foreign_keys(tables), "reference-violations")
    run = new_run_dir(spark, "audit_data_quality")
    write_table(quality.violation_details(columns, unique, references), f"{run}/violations")
    return quality.audit_counts(columns, unique, references)


def load_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read the seven stored tables under their declared types (failing on a
    missing or mistyped column before anything is written), write each as a
    typed snapshot, and report the rows read per table."""
    configure(spark)
    typed = {name: load_table(spark, root, name, strict=True) for name in STORED_TABLES}
    run = new_run_dir(spark, "load_snapshots")
    counts = None
    for name, df in typed.items():
        path = write_table(df, f"{run}/{name}")
        n = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = n if counts is None else counts.unionByName(n)
    return counts


def bulk_load_store(spark: SparkSession, root: str) -> DataFrame:
    """Load the seven stored tables into a new, empty store: write the accepted
    rows under fresh ids, the refused ones with their reason, and report every
    row's outcome and new id."""
    tables = {name: store.without_copies(rows) for name, rows in _stored(spark, root).items()}
    run = new_run_dir(spark, "bulk_load_store")
    outcomes = spark.read.parquet(write_table(store.load_outcomes(tables), f"{run}/outcomes"))
    for name, rows in tables.items():
        write_table(store.loaded_table(name, rows, outcomes), f"{run}/tables/{name}")
    write_table(store.quarantine(tables, outcomes), f"{run}/quarantine")
    return outcomes


def cascade_customer_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Hard-delete the customers named by DELETE requests and carry the
    deletion to orders (deleted) and to bookings and messages (detached)."""
    t = Tables(configure(spark), root)
    routed = requests_for(stage(routed_requests(t.admin_requests), "routed-requests"),
                          "customers", "delete")
    ids = routed.select(F.col("target_id").alias("id"))
    effects, tables = quality.cascade_customer_deletes(
        t.customers, t.car_orders, t.test_drive_requests, t.contact_requests, ids)
    run = new_run_dir(spark, "cascade_customer_deletes")
    path = write_table(effects, f"{run}/effects")
    for name, df in tables.items():
        write_table(df, f"{run}/tables/{name}")
    return spark.read.parquet(path)


def export_catalog_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write the product feed as JSON lines and return it as written."""
    feed = catalog.catalog_feed(Tables(configure(spark), root).cars)
    path = export_json(feed, new_run_dir(spark, "export_catalog_feed"))
    return read_json(spark, path, feed.schema)


def export_customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Write one nested profile per customer as JSON lines; return them as written."""
    t = Tables(configure(spark), root)
    profiles = enrich.customer_profiles(t.customers, t.test_drive_requests, t.car_orders,
                                        t.contact_requests, t.cars)
    path = export_json(profiles, new_run_dir(spark, "export_customer_profiles"))
    return read_json(spark, path, profiles.schema)
