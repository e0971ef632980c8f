"""Dashboard statistics: cars, orders, customers, test drives and messages.

Every report is one partial aggregate, a shuffle on the group key (or none for
one-row overviews) and a final aggregate. Look-back windows compare with
``as_of`` minus an interval, with no upper bound and no gap filling. Money sums
keep Spark's decimal(22,2); averages are computed as double sum over count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)

ORDER_STATUSES = ("pending", "confirmed", "in_production", "ready", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "partial", "paid")
BOOKING_STATUSES = ("pending", "confirmed", "completed", "cancelled")
MESSAGE_STATUSES = ("new", "in_progress", "resolved")


def _as_of(as_of: dt.datetime | str | None) -> Column:
    """The report instant, read in the session time zone (UTC for the jobs)."""
    value = as_of or DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def _since(as_of: dt.datetime | None, days: int = 0, months: int = 0) -> Column:
    base = _as_of(as_of)
    if months:
        return base - F.make_ym_interval(F.lit(0), F.lit(months))
    return base - F.make_dt_interval(F.lit(days))


def _mean(col: str) -> Column:
    return F.sum(col).cast("double") / F.count(col)


def _available() -> Column:
    return F.col("is_available") == F.lit(True)


def car_overview(cars: DataFrame) -> DataFrame:
    """Counts and price statistics over all cars, retired ones included."""
    return cars.agg(
        F.count(F.lit(1)).alias("total_cars"),
        F.count_if(_available()).alias("available_cars"),
        F.count_if(F.col("stock_quantity") > 0).alias("in_stock"),
        _mean("price").alias("average_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def cars_by_model(cars: DataFrame) -> DataFrame:
    """Available configurations per model (rows, not stock units), largest first."""
    return (cars.filter(_available())
            .groupBy("model")
            .agg(F.count(F.lit(1)).alias("count"), _mean("price").alias("avg_price"))
            .orderBy(F.desc("count"), "model"))


def cars_by_color(cars: DataFrame) -> DataFrame:
    """Available cars per exterior colour code, largest first."""
    return (cars.filter(_available())
            .groupBy("exterior_color")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "exterior_color"))


def order_overview(orders: DataFrame) -> DataFrame:
    """Order counts by status and payment status, revenue and average value.

    Status and payment totals share one scan. Revenue includes cancelled and
    unpaid orders.
    """
    by_status = [F.count_if(F.col("status") == s).alias(f"{s}_orders") for s in ORDER_STATUSES]
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        *by_status,
        F.sum("total_amount").alias("total_revenue"),
        _mean("total_amount").alias("average_order_value"),
        F.count_if(F.col("payment_status") == "pending").alias("pending_payments"),
        F.count_if(F.col("payment_status") == "partial").alias("partial_payments"),
        F.count_if(F.col("payment_status") == "paid").alias("paid_orders"),
    )


def payment_overview(orders: DataFrame) -> DataFrame:
    """Orders per payment status."""
    return orders.agg(
        F.count_if(F.col("payment_status") == "pending").alias("pending_payments"),
        F.count_if(F.col("payment_status") == "partial").alias("partial_payments"),
        F.count_if(F.col("payment_status") == "paid").alias("paid_orders"),
    )


def monthly_revenue(orders: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Orders and revenue per month of order date over the last twelve months.

    A date compares as its midnight, so the boundary day counts only when the
    look-back instant is exactly midnight.
    """
    recent = orders.filter(F.col("order_date").cast("timestamp") >= _since(as_of, months=12))
    return (recent.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders_count"),
                 F.sum("total_amount").alias("monthly_revenue"))
            .orderBy(F.desc("year"), F.desc("month")))


def revenue_by_model(orders: DataFrame, cars: DataFrame) -> DataFrame:
    """Orders and revenue per car model, most orders first.

    Orders are reduced to (car_id, count, sum) before the join, so the join
    sees one row per car instead of one per order, and the hot promoted car
    never becomes one oversized join partition.
    """
    per_car = (orders.groupBy("car_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")))
    return (per_car.join(cars.select(F.col("id").alias("car_id"), "model"), "car_id")
            .groupBy("model")
            .agg(F.sum("n").alias("orders_count"),
                 F.sum("amount").cast("decimal(22,2)").alias("revenue"))
            .orderBy(F.desc("orders_count"), "model"))


def _recent_activity(as_of, *facts: DataFrame) -> DataFrame:
    since = _since(as_of, days=30)
    keys = [f.filter(F.col("created_at") >= since).select("customer_id") for f in facts]
    union = keys[0]
    for k in keys[1:]:
        union = union.unionByName(k)
    return union.filter(F.col("customer_id").isNotNull()).distinct()


def active_customers(customers: DataFrame, bookings: DataFrame, orders: DataFrame,
                     messages: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Number of stored customers with a booking, order or message in the last 30 days."""
    active = customers.select("id").distinct().join(
        _recent_activity(as_of, bookings, orders, messages).withColumnRenamed("customer_id", "id"),
        "id", "left_semi")
    return active.agg(F.count(F.lit(1)).alias("active_customers"))


def customer_overview(customers: DataFrame, bookings: DataFrame, orders: DataFrame,
                      messages: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Total customers, new in 30 and 7 days, and active in 30 days.

    The distinct active ids are flagged onto the customer scan with one
    left join, so all four counts come from a single aggregate.
    """
    active = (_recent_activity(as_of, bookings, orders, messages)
              .select(F.col("customer_id").alias("id"), F.lit(True).alias("_active")))
    return customers.join(active, "id", "left").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("created_at") >= _since(as_of, days=30)).alias("new_customers_30d"),
        F.count_if(F.col("created_at") >= _since(as_of, days=7)).alias("new_customers_7d"),
        F.count_if(F.col("_active")).alias("active_customers"),
    )


def active_customers_approx(customers: DataFrame, bookings: DataFrame, orders: DataFrame,
                            messages: DataFrame, as_of: dt.datetime | None = None,
                            relative_sd: float = 0.005) -> DataFrame:
    """Estimated number of active customers, from a HyperLogLog++ sketch.

    Activity keys are semi-joined to the customer ids (so unknown ids never
    count) and then counted by ``approx_count_distinct`` without a distinct
    shuffle: each partition builds a fixed-size sketch and only sketches are
    merged. ``relative_sd`` 0.005 keeps the error well inside 2%.
    """
    since = _since(as_of, days=30)
    keys = None
    for f in (bookings, orders, messages):
        k = f.filter(F.col("created_at") >= since).select("customer_id")
        keys = k if keys is None else keys.unionByName(k)
    known = keys.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return known.agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("double")
        .alias("active_customers_estimate"))


def monthly_signups(customers: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """New customers per month of creation over the last twelve months."""
    recent = customers.filter(F.col("created_at") >= _since(as_of, months=12))
    return (recent.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("customers_count"))
            .orderBy(F.desc("year"), F.desc("month")))


def test_drive_overview(bookings: DataFrame) -> DataFrame:
    """All bookings and bookings per status."""
    return bookings.agg(
        F.count(F.lit(1)).alias("total_requests"),
        *[F.count_if(F.col("status") == s).alias(f"{s}_requests") for s in BOOKING_STATUSES],
    )


def daily_test_drives(bookings: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Bookings created per day over the last thirty days, newest first."""
    recent = bookings.filter(F.col("created_at") >= _since(as_of, days=30))
    return (recent.groupBy(F.to_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("requests_count"))
            .orderBy(F.desc("date")))


def test_drives_by_model(bookings: DataFrame, cars: DataFrame) -> DataFrame:
    """Bookings per model of a known car, largest first; pre-aggregated per car."""
    per_car = bookings.filter(F.col("car_id").isNotNull()).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_car.join(cars.select(F.col("id").alias("car_id"), "model"), "car_id")
            .groupBy("model").agg(F.sum("n").alias("requests_count"))
            .orderBy(F.desc("requests_count"), "model"))


def test_drive_stats_by_day(bookings: DataFrame) -> DataFrame:
    """Bookings per creation date, all time; cancelled ones count only in the total."""
    return (bookings.groupBy(F.to_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("total_requests"),
                 *[F.count_if(F.col("status") == s).alias(f"{s}_requests")
                   for s in ("pending", "confirmed", "completed")])
            .orderBy(F.desc("date")))


def contact_overview(messages: DataFrame) -> DataFrame:
    """All messages and messages per status."""
    return messages.agg(
        F.count(F.lit(1)).alias("total_requests"),
        *[F.count_if(F.col("status") == s).alias(f"{s}_requests") for s in MESSAGE_STATUSES],
    )


def daily_contacts(messages: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Messages created per day over the last thirty days, newest first."""
    recent = messages.filter(F.col("created_at") >= _since(as_of, days=30))
    return (recent.groupBy(F.to_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("requests_count"))
            .orderBy(F.desc("date")))


def monthly_contacts(messages: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Messages created per month over the last twelve months, newest first."""
    recent = messages.filter(F.col("created_at") >= _since(as_of, months=12))
    return (recent.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("requests_count"))
            .orderBy(F.desc("year"), F.desc("month")))
