"""Admin change jobs: apply one kind of change request to the stored tables.

Each job routes the raw admin requests, applies the batch of its kind, writes
the new table snapshots and the per-request outcomes under a fresh run
folder (see ``showroom.session.new_run_dir``), and returns the outcomes read
back from storage, so the caller's plan starts from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators import arrivals, changes
from showroom.operators.changes import ChangeResult
from showroom.session import configure, new_run_dir, stage
from showroom.sources.requests import requests_for, routed_requests
from showroom.sources.sinks import write_table
from showroom.sources.tables import Tables


def _setup(spark: SparkSession, root: str) -> tuple[Tables, DataFrame]:
    """The tables and the routed admin requests, staged once: every batch
    filters them, and the staged copy keeps the routing out of later plans."""
    t = Tables(configure(spark), root)
    return t, stage(routed_requests(t.admin_requests), "routed-requests")


def finish(spark: SparkSession, job: str, result: ChangeResult) -> DataFrame:
    """Write outcomes and new snapshots; return the outcomes as stored."""
    run = new_run_dir(spark, job)
    outcomes_path = write_table(result.outcomes, f"{run}/outcomes")
    for name, df in result.tables.items():
        write_table(df, f"{run}/tables/{name}")
    return spark.read.parquet(outcomes_path)


def add_cars(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "add_cars", changes.add_cars(r, t.cars))


def patch_cars(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "patch_cars", changes.patch_cars(r, t.cars))


def retire_cars(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "retire_cars", changes.retire_cars(r, t.cars))


def place_orders(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "place_orders", changes.place_orders(r, t.car_orders, t.customers, t.cars))


def set_order_status(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "set_order_status", changes.set_order_status(r, t.car_orders, t.cars))


def set_payment_status(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "set_payment_status", changes.set_payment_status(r, t.car_orders))


def set_delivery_date(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "set_delivery_date", changes.set_delivery_date(r, t.car_orders))


def delete_orders(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "delete_orders", changes.delete_orders(r, t.car_orders, t.cars))


def set_test_drive_status(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "set_test_drive_status",
                  changes.set_test_drive_status(r, t.test_drive_requests))


def delete_test_drives(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "delete_test_drives", changes.delete_test_drives(r, t.test_drive_requests))


def set_contact_status(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "set_contact_status", changes.set_contact_status(r, t.contact_requests))


def answer_contacts(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "answer_contacts", changes.answer_contacts(r, t.contact_requests))


def delete_contacts(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "delete_contacts", changes.delete_contacts(r, t.contact_requests))


def delete_customers(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "delete_customers",
                  changes.delete_customers(r, t.customers, t.test_drive_requests, t.car_orders,
                                           t.contact_requests))


def add_customers(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    return finish(spark, "add_customers", changes.add_customers(r, t.customers))


def _stored(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in arrivals.TABLE_OF.values()}


def patch_customers(spark: SparkSession, root: str) -> DataFrame:
    t, r = _setup(spark, root)
    result, _ = arrivals.apply(requests_for(r, "customers", "update"), {"customers": t.customers})
    return finish(spark, "patch_customers", ChangeResult(result.outcomes, {"customers": result.tables["customers"]}))


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Apply all order placements, status changes and deletions in one arrival
    order; report each touched car's stock before and after, and write the new
    tables and per-request outcomes."""
    t, r = _setup(spark, root)
    result, settled = arrivals.apply(requests_for(r, "orders", "create", "status", "delete"),
                                     {"car_orders": t.car_orders, "customers": t.customers, "cars": t.cars})
    run = new_run_dir(spark, "stock_ledger")
    path = write_table(arrivals.stock_ledger(settled, t.cars), f"{run}/ledger")
    write_table(result.outcomes, f"{run}/outcomes")
    for name in ("car_orders", "cars"):
        write_table(result.tables[name], f"{run}/tables/{name}")
    return spark.read.parquet(path)


def apply_admin_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply every admin change request in one arrival order, each seeing what
    all earlier accepted ones did, and write the new snapshots. Requests that
    match no route get the outcome ``unknown_route``. Returns every request's
    outcome."""
    t, r = _setup(spark, root)
    result, _ = arrivals.apply(r, _stored(t))
    unknown = r.filter(F.col("resource") == "unknown").select(
        "seq", F.lit("unknown_route").alias("outcome"), F.lit(None).cast("bigint").alias("id"))
    return finish(spark, "apply_admin_requests", ChangeResult(result.outcomes.unionByName(unknown), result.tables))


def log_admin_changes(spark: SparkSession, root: str) -> DataFrame:
    """Record what every accepted admin request changed, cell by cell, and append
    one row per accepted request to a new snapshot of the activity log."""
    t, r = _setup(spark, root)
    settled = arrivals.settle(r, _stored(t))
    run = new_run_dir(spark, "log_admin_changes")
    changed = write_table(arrivals.change_log(arrivals.cell_writes(settled, _stored(t)), _stored(t)), f"{run}/changes")
    log = spark.read.parquet(changed)
    write_table(arrivals.activity_rows(settled, log, t.activity_logs), f"{run}/tables/activity_logs")
    return log
