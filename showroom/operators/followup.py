"""Follow-up on stored bookings, messages and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showroom.functions.json import field, field_text, field_type, is_numeric_type, numbers_as_sent, parse_object
from showroom.operators.sequence import dense_ranks


def test_drive_conversion(bookings: DataFrame, orders: DataFrame, cars: DataFrame) -> DataFrame:
    """Per model, completed test drives, how many led the same customer to
    order that model on or after the preferred date, and the mean days until
    the earliest such order.

    Orders are first reduced to distinct dates per customer and model, so a
    popular model adds no more rows than its customers have order days.
    """
    models = cars.select(F.col("id").alias("car_id"), "model")
    drives = (bookings.filter("status = 'completed' AND customer_id IS NOT NULL")
              .join(models, "car_id").select("id", "customer_id", "model", "preferred_date"))
    dates = orders.join(models, "car_id").select("customer_id", "model", "order_date").distinct()
    later = (drives.join(dates, ["customer_id", "model"]).filter("order_date >= preferred_date")
             .groupBy("id").agg(F.min(F.date_diff("order_date", "preferred_date")).alias("days")))
    return drives.join(later, "id", "left").groupBy("model").agg(
        F.count(F.lit(1)).alias("test_drives"), F.count("days").alias("converted"), F.avg("days").alias("avg_days"))


def backfill_message_customers(messages: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link messages without a stored customer to the one customer with the
    same email or phone. Returns ``(id, outcome, customer_id)`` and the new
    messages table."""
    known = customers.select(F.col("id").alias("customer_id"))
    loose = messages.join(known, "customer_id", "left_anti").select("id", "email", "phone")
    found = None
    for key in ("email", "phone"):
        holders = customers.filter(F.col(key) != "").groupBy(key).agg(F.min("id").alias("_low"), F.max("id").alias("_high"))
        part = loose.join(holders, key).select("id", "_low", "_high")
        found = part if found is None else found.unionByName(part)
    found = found.groupBy("id").agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    outcome = (F.when(F.col("_low").isNull(), "unmatched").when(F.col("_low") == F.col("_high"), "linked").otherwise("ambiguous"))
    outcomes = loose.select("id").join(found, "id", "left").select(
        "id", outcome.alias("outcome"), F.when(F.col("_low") == F.col("_high"), F.col("_low")).alias("customer_id"))
    links = outcomes.filter("outcome = 'linked'").select("id", F.col("customer_id").alias("_link"))
    linked = messages.join(links, "id", "left").select(
        *[F.coalesce("_link", "customer_id").alias(c) if c == "customer_id" else F.col(c) for c in messages.columns])
    return outcomes, linked


def _flagged(df: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    return df.join(gone.select(F.col("id").alias(column), F.lit(True).alias("_gone")), column, "left").select(*df.columns, "_gone")


def cascade_deletes(rows: dict[str, DataFrame], cars: DataFrame, staff: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete ``cars`` and ``staff`` (ids) and apply the reference rules:
    orders of a deleted car go, its bookings and a deleted account's log
    entries stay without the reference. ``rows`` holds the five stored tables.
    Returns the effects ``(table_name, id, effect)`` and the new tables."""
    rules = [("cars", "id", cars, "deleted"), ("staff_accounts", "id", staff, "deleted"), ("car_orders", "car_id", cars, "deleted"),
             ("test_drive_requests", "car_id", cars, "nulled"), ("activity_logs", "user_id", staff, "nulled")]
    effects, after = None, {}
    for name, column, gone, effect in rules:
        marked = _flagged(rows[name], column, gone)
        hit = marked.filter("_gone").select(F.lit(name).alias("table_name"), "id", F.lit(effect).alias("effect")).distinct()
        effects = hit if effects is None else effects.unionByName(hit)
        if effect == "deleted":
            after[name] = marked.filter("_gone IS NULL").drop("_gone")
        else:
            after[name] = marked.withColumn(column, F.when(F.col("_gone").isNull(), F.col(column))).drop("_gone")
    return effects, after


def upcoming_problems(bookings: DataFrame, cars: DataFrame, as_of: str) -> DataFrame:
    """Open bookings from ``as_of`` on that cannot be served, with the first
    ``problem`` that applies: no_car, retired, no_stock or overbooked.

    A car's units go to the earliest bookings of a time. Places in that order come
    from range-partitioned rows, so a sought-after hour is never one task's work.
    """
    upcoming = bookings.filter(F.col("status").isin("pending", "confirmed") & (F.col("preferred_date") >= F.lit(as_of).cast("date"))
                               & F.col("car_id").isNotNull())
    held = cars.select(F.col("id").alias("car_id"), F.lit(True).alias("_known"), "is_available", "stock_quantity")
    problem = (F.when(F.col("_known").isNull(), "no_car").when(~F.coalesce("is_available", F.lit(False)), "retired")
               .when(F.coalesce("stock_quantity", F.lit(0)) <= 0, "no_stock"))
    columns = ("id", "customer_id", "car_id", "preferred_date", "preferred_time", "problem")
    judged = upcoming.join(held, "car_id", "left").withColumn("problem", problem)
    servable = judged.filter("problem IS NULL").select(
        "*", F.struct("car_id", "preferred_date", "preferred_time").alias("_slot"), F.struct("created_at", "id").alias("_turn"))
    late = dense_ranks(servable, "_slot", "_turn", "_place").filter(F.col("_place") > F.col("stock_quantity"))
    return judged.filter("problem IS NOT NULL").select(*columns).unionByName(late.withColumn("problem", F.lit("overbooked")).select(*columns))


def signup_cohort_funnel(customers: DataFrame, messages: DataFrame, bookings: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of sign-up: its customers, how many of them wrote, booked, drove,
    ordered and received a car, their revenue and the mean days to the first order.

    All events are reduced to one row per customer in a single aggregate, which
    combines before the shuffle, and only then meet the customers.
    """
    def events(rows: DataFrame, **values) -> DataFrame:
        return rows.filter("customer_id IS NOT NULL").select("customer_id", *[value.alias(name) for name, value in values.items()])

    yes = F.lit(True)
    every = (events(messages, messaged=yes)
             .unionByName(events(bookings, booked=yes, drove=F.col("status") == "completed"), allowMissingColumns=True)
             .unionByName(events(orders, ordered=yes, received=F.col("status") == "delivered", amount=F.col("total_amount"),
                                 order_date=F.col("order_date")), allowMissingColumns=True))
    stages = ("messaged", "booked", "drove", "ordered", "received")
    reached = every.groupBy(F.col("customer_id").alias("id")).agg(
        *[F.bool_or(s).alias(s) for s in stages], F.sum("amount").alias("amount"), F.min("order_date").alias("first_order"))
    joined = customers.select("id", F.to_date("created_at").alias("_day")).join(reached, "id", "left")
    return joined.groupBy(F.trunc("_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("customers"), *[F.count_if(s).alias(s) for s in stages],
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.avg(F.date_diff("first_order", "_day")).alias("days_to_order"))


def unpack_typed_requests(messages: DataFrame) -> DataFrame:
    """Messages that hold a typed request as JSON, with its type, its text and
    all its other entries as a JSON object."""
    parsed = (messages.filter(F.col("message").contains('"type"') | F.col("message").contains("\\u"))
              .withColumn("_v", parse_object("message")).withColumn("_spelled", numbers_as_sent("message")))

    def value(key: str):
        kind = field_type(F.col("_v"), key)
        return (F.when(is_numeric_type(kind), field_text(F.col("_spelled"), key))
                .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.to_json(field(F.col("_v"), key)))
                .otherwise(field_text(F.col("_v"), key)))

    entries = F.try_variant_get("_v", "$", "map<string,variant>")
    details = F.to_json(F.map_filter(entries, lambda key, _: ~key.isin("type", "message")))
    return parsed.select("id", "customer_id", value("type").alias("type"), "status", value("message").alias("request_text"),
                         details.alias("details_json"), "created_at").filter("type IS NOT NULL")
