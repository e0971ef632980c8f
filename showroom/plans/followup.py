"""Jobs that follow up on bookings, messages, deletions and filtered lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators.catalog import like_pattern
from showroom.operators import catalog, erasure, followup
from showroom.sources.requests import requests_for, routed_requests
from showroom.sources.sinks import write_table
from showroom.sources.tables import Tables
from showroom.session import configure, new_run_dir, stage


def list_page_info(spark: SparkSession, root: str, search: str = "mail.test") -> DataFrame:
    """The paging blocks of four filtered lists: customers by a search, orders
    that are confirmed and partly paid, pending test drives, new messages."""
    t = Tables(configure(spark), root)
    pattern = like_pattern(search)
    lists = {
        "customers": t.customers.filter(F.col("name").like(pattern) | F.col("phone").like(pattern) | F.col("email").like(pattern)),
        "orders": t.car_orders.filter("status = 'confirmed' AND payment_status = 'partial'"),
        "test_drives": t.test_drive_requests.filter("status = 'pending'"),
        "contacts": t.contact_requests.filter("status = 'new'"),
    }
    blocks = None
    for name, rows in lists.items():
        block = catalog.page_info(rows).select(F.lit(name).alias("list"), "*")
        blocks = block if blocks is None else blocks.unionByName(block)
    return blocks


def test_drive_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How many completed test drives led to an order of the same model, and how soon."""
    t = Tables(configure(spark), root)
    return followup.test_drive_conversion(t.test_drive_requests, t.car_orders, t.cars)


def backfill_message_customers(spark: SparkSession, root: str) -> DataFrame:
    """Link messages to customers by email or phone, write the new table and report each outcome."""
    t = Tables(configure(spark), root)
    outcomes, messages = followup.backfill_message_customers(t.contact_requests, t.customers)
    write_table(messages, f"{new_run_dir(spark, 'backfill_message_customers')}/contact_requests")
    return outcomes


def cascade_car_staff_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Hard-delete cars named by delete requests and deactivated staff, carry
    that to dependent rows and write the five new tables."""
    t = Tables(configure(spark), root)
    asked = requests_for(stage(routed_requests(t.admin_requests), "routed-requests"), "cars", "delete")
    cars = t.cars.join(asked.select(F.col("target_id").alias("id")).distinct(), "id", "left_semi").select("id")
    staff = t.staff_accounts.filter("is_active = false").select("id")
    rows = {name: getattr(t, name) for name in ("cars", "staff_accounts", "car_orders", "test_drive_requests", "activity_logs")}
    effects, after = followup.cascade_deletes(rows, stage(cars.distinct(), "cars"), stage(staff.distinct(), "staff"))
    run = new_run_dir(spark, "cascade_car_staff_deletes")
    for name, df in after.items():
        write_table(df, f"{run}/tables/{name}")
    return spark.read.parquet(write_table(effects, f"{run}/effects"))


def check_upcoming_test_drives(spark: SparkSession, root: str, as_of: str = "2024-07-01") -> DataFrame:
    """Upcoming test drives that the showroom cannot serve, and why."""
    t = Tables(configure(spark), root)
    return followup.upcoming_problems(t.test_drive_requests, t.cars, as_of)


def signup_cohort_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's new customers came, from message to delivered car."""
    t = Tables(configure(spark), root)
    return followup.signup_cohort_funnel(t.customers, t.contact_requests, t.test_drive_requests, t.car_orders)


def unpack_typed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed requests among the messages as a table of their own,
    sorted by type within files so that a filter on it skips most of them."""
    t = Tables(configure(spark), root)
    found = followup.unpack_typed_requests(t.contact_requests).sortWithinPartitions("type")
    return spark.read.parquet(write_table(found, f"{new_run_dir(spark, 'unpack_typed_requests')}/typed_requests"))


def erase_customer_data(spark: SparkSession, root: str) -> DataFrame:
    """Report every trace of the customers named by delete requests and write the
    seven tables that may hold one without their personal data."""
    t = Tables(configure(spark), root)
    names = ("customers", "test_drive_requests", "contact_requests", "car_orders", "activity_logs", "lead_submissions", "admin_requests")
    tables = {name: getattr(t, name) for name in names}
    keys = {name: "seq" if "seq" in rows.columns else "id" for name, rows in tables.items()}
    asked = stage(routed_requests(t.admin_requests).filter("resource = 'customers' AND target_id IS NOT NULL").select("seq", "action", "target_id"))
    persons = stage(t.customers.join(asked.filter("action = 'delete'").select(F.col("target_id").alias("id")), "id", "left_semi"))
    references = {name: tables[name].select("id", "customer_id") for name in ("test_drive_requests", "contact_requests", "car_orders")}
    references["customers"] = t.customers.select("id", F.col("id").alias("customer_id"))
    references["activity_logs"] = t.activity_logs.filter("table_name = 'customers'").select("id", F.col("record_id").alias("customer_id"))
    references["admin_requests"] = asked.select(F.col("seq").alias("id"), F.col("target_id").alias("customer_id"))
    traces, after = erasure.erase_persons(tables, references, persons, keys)
    run = new_run_dir(spark, "erase_customer_data")
    for name, rows in after.items():
        write_table(rows, f"{run}/tables/{name}")
    return spark.read.parquet(write_table(traces, f"{run}/traces"))
