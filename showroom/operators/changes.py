"""Applying batches of admin change requests to the stored tables.

A batch is the routed requests of one resource and action (see
``showroom.sources.requests.routed_requests``): one row per ``seq``, with the
target id and the variant body ``v``. Requests apply in ascending ``seq``,
each seeing the table as changed by earlier accepted requests of the same
batch. Every operator returns the per-request outcomes ``(seq, outcome, id)``
and the new snapshots of the tables it changes; nothing is updated in place.

How order dependence is made parallel:

* Checks that only read the stored table (existence, status) are joins.
* Patches keep, per target and column, the value of the last accepted request
  that sent it: ``max_by(value, seq)`` is a partial aggregate, so a hot
  target is combined map-side.
* Deletions accept the first valid request per target (a ``min(seq)``
  aggregate); later ones find nothing.
* Stock and status histories use the two-level scans of
  ``showroom.operators.sequence``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.functions.json import extract, jtype, missing, present, text
from showroom.functions.text import WS_CLASS, is_blank, valid_email, valid_phone
from showroom.operators import identity, sequence
from showroom.session import stage
from showroom.sources.requests import requests_for

OUTCOME_COLUMNS = ("seq", "outcome", "id")

ORDER_STATUSES = ("pending", "confirmed", "in_production", "ready", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "partial", "paid")
BOOKING_STATUSES = ("pending", "confirmed", "completed", "cancelled")
MESSAGE_STATUSES = ("new", "in_progress", "resolved")


@dataclass
class ChangeResult:
    """Outcomes per request and the new snapshots of the changed tables."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


# Column value checks: does a sent JSON value fit the column's declared type?

_INT_TEXT = rf"^{WS_CLASS}*[+-]?[0-9]+{WS_CLASS}*\z"
_NUM_TEXT = rf"^{WS_CLASS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{WS_CLASS}*\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def int_value(key: str) -> Column:
    value = text(key)
    return F.when(value.rlike(_INT_TEXT), F.trim(value).try_cast("int"))


def money_value(key: str) -> Column:
    value = text(key)
    return F.when(value.rlike(_NUM_TEXT), F.trim(value).try_cast("decimal(12,2)"))


def bool_value(key: str) -> Column:
    return F.trim(text(key)).try_cast("boolean")


def date_value(key: str) -> Column:
    value = text(key)
    return F.when(value.rlike(_DATE_TEXT), value.try_cast("date"))


def text_fits(key: str, limit: int | None) -> Column:
    if limit is None:
        return F.lit(True)
    return F.char_length(text(key)) <= limit


# Car columns the endpoints accept: kind and length limit.
CAR_FIELDS = {
    "model": ("text", 100),
    "year": ("int", None),
    "engine": ("text", 100),
    "transmission": ("text", 50),
    "drive_type": ("text", 50),
    "exterior_color": ("text", 50),
    "interior_color": ("text", 50),
    "wheel_size": ("int", None),
    "price": ("money", None),
    "description": ("text", None),
    "image": ("text", 255),
    "stock_quantity": ("int", None),
    "is_available": ("bool", None),
}
CAR_REQUIRED = ("model", "year", "engine", "transmission", "drive_type", "exterior_color",
                "interior_color", "wheel_size", "price")


def typed_value(key: str, kind: str) -> Column:
    if kind == "int":
        return int_value(key)
    if kind == "money":
        return money_value(key)
    if kind == "bool":
        return bool_value(key)
    if kind == "date":
        return date_value(key)
    return text(key)


def value_fits(key: str, kind: str, limit: int | None) -> Column:
    """A sent value fits when absent or null, or when it converts without loss."""
    sent = present(key)
    if kind == "text":
        ok = text_fits(key, limit) & ~jtype(key).startswith("OBJECT") & ~jtype(key).startswith("ARRAY")
    else:
        ok = typed_value(key, kind).isNotNull()
    return ~sent | F.coalesce(ok, F.lit(False))


ORDER_KEYS = ("customerId", "carId", "orderDate", "deliveryDate", "totalAmount", "notes")
CUSTOMER_KEYS = ("name", "phone", "email", "address", "notes")


def _batch(routed: DataFrame, resource: str, action: str, keys: tuple[str, ...]) -> DataFrame:
    """The requests of one kind, with the JSON type and text of ``keys`` extracted."""
    return extract(requests_for(routed, resource, action), keys)


def _among(col: Column, values: tuple[str, ...]) -> Column:
    """``col`` is one of ``values``; a missing value is not."""
    return F.coalesce(col.isin(*values), F.lit(False))


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The name of the first true check, else 'ok'."""
    expr = F.lit("ok")
    for cond, name in reversed(checks):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def _exists(reqs: DataFrame, table: DataFrame, flag: str = "_found",
            extra: tuple[str, ...] = ()) -> DataFrame:
    """Join the stored row's presence (and ``extra`` columns) onto each request.

    Stored ids are unique, so the table side needs no de-duplication: when
    the requests are the smaller side, adaptive execution broadcasts them and
    streams the table without a shuffle."""
    keys = table.select(F.col("id").alias("target_id"), F.lit(True).alias(flag),
                        *[F.col(c).alias(f"_t_{c}") for c in extra])
    return reqs.join(keys, "target_id", "left")


def _outcomes(df: DataFrame, id_col: str = "target_id") -> DataFrame:
    return df.select("seq", "outcome", F.col(id_col).cast("bigint").alias("id"))


def patch(table: DataFrame, accepted: DataFrame, values: dict[str, tuple[Column, Column]],
          extra: dict[str, Column] | None = None) -> DataFrame:
    """Apply accepted patch requests to ``table``.

    ``values`` maps a column to (new value, sent?) over the request rows. Per
    target id, each column takes the value of the last accepted request that
    sent it, and ``updated_at`` the last accepted request's ``received_at``.
    ``extra`` sets columns of every patched row to a fixed expression.
    """
    aggs = [F.max_by(val, F.when(sent, F.col("seq"))).alias(f"_n_{c}") for c, (val, sent) in values.items()]
    aggs.append(F.max_by(F.col("received_at"), F.col("seq")).alias("_n_updated_at"))
    changes = accepted.groupBy(F.col("target_id").alias("id")).agg(*aggs)
    joined = table.join(changes, "id", "left")
    touched = F.col("_n_updated_at").isNotNull()
    out = []
    for c in table.columns:
        if c in values:
            out.append(F.coalesce(F.col(f"_n_{c}"), F.col(c)).cast(table.schema[c].dataType).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("_n_updated_at"), F.col(c)).alias(c))
        elif extra and c in extra:
            out.append(F.when(touched, extra[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def first_valid_per_target(df: DataFrame, valid: Column) -> DataFrame:
    """Flag ``_first``: the earliest valid request of each target id."""
    d = df.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    firsts = (d.filter("_valid").groupBy("target_id").agg(F.min("seq").alias("_first_seq")))
    return (d.join(firsts, "target_id", "left")
            .withColumn("_first", F.col("_valid") & (F.col("seq") == F.col("_first_seq")))
            .drop("_first_seq"))


# Cars


def add_cars(routed: DataFrame, cars: DataFrame) -> ChangeResult:
    """Create cars: nine required fields (JavaScript falsiness), values that
    fit their columns, stock 1 by default, new ids after the largest."""
    r = _batch(routed, "cars", "create", tuple(CAR_FIELDS))
    absent = F.lit(False)
    for key in CAR_REQUIRED:
        absent = absent | missing(key)
    fits = F.lit(True)
    for key, (kind, limit) in CAR_FIELDS.items():
        if key != "is_available":
            fits = fits & value_fits(key, kind, limit)
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (absent, "missing_field"), (~fits, "constraint")]))
    r = sequence.assign_ids(r, cars, F.col("outcome") == "ok", out="new_id")
    new = r.filter(F.col("outcome") == "ok").select(
        F.col("new_id").alias("id"),
        *[typed_value(k, CAR_FIELDS[k][0]).alias(k) for k in CAR_REQUIRED[:8]],
        money_value("price").alias("price"),
        F.when(~missing("description"), text("description")).alias("description"),
        F.when(~missing("image"), text("image")).alias("image"),
        F.coalesce(int_value("stock_quantity"), F.lit(1)).alias("stock_quantity"),
        F.lit(True).alias("is_available"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
    )
    new = new.select(*[F.col(c).cast(cars.schema[c].dataType) for c in cars.columns])
    return ChangeResult(_outcomes(r, "new_id"), {"cars": cars.unionByName(new)})


def patch_cars(routed: DataFrame, cars: DataFrame) -> ChangeResult:
    """Update the sent, non-null car fields; a retired car can be restored."""
    r = _exists(_batch(routed, "cars", "update", tuple(CAR_FIELDS)), cars)
    fits = F.lit(True)
    for key, (kind, limit) in CAR_FIELDS.items():
        fits = fits & value_fits(key, kind, limit)
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (F.col("_found").isNull(), "not_found"),
        (~fits, "constraint")]))
    ok = r.filter(F.col("outcome") == "ok")
    values = {k: (typed_value(k, kind), present(k)) for k, (kind, _) in CAR_FIELDS.items()}
    return ChangeResult(_outcomes(r), {"cars": patch(cars, ok, values)})


def retire_cars(routed: DataFrame, cars: DataFrame) -> ChangeResult:
    """Soft-delete cars: mark them unavailable; the rows stay."""
    r = _exists(_batch(routed, "cars", "delete", ()), cars)
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (F.col("_found").isNull(), "not_found")]))
    ok = r.filter(F.col("outcome") == "ok")
    new = patch(cars, ok, {"is_available": (F.lit(False), F.lit(True))})
    return ChangeResult(_outcomes(r), {"cars": new})


# Orders


def set_payment_status(routed: DataFrame, orders: DataFrame) -> ChangeResult:
    r = _exists(_batch(routed, "orders", "payment", ("paymentStatus", "notes")), orders)
    status = text("paymentStatus")
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (~_among(status, PAYMENT_STATUSES), "bad_status"),
        (F.col("_found").isNull(), "not_found")]))
    ok = r.filter(F.col("outcome") == "ok")
    new = patch(orders, ok, {"payment_status": (status, F.lit(True)),
                             "notes": (text("notes"), present("notes"))})
    return ChangeResult(_outcomes(r), {"car_orders": new})


def set_delivery_date(routed: DataFrame, orders: DataFrame) -> ChangeResult:
    r = _exists(_batch(routed, "orders", "delivery", ("deliveryDate",)), orders)
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (missing("deliveryDate"), "missing_field"),
        (F.col("_found").isNull(), "not_found"),
        (date_value("deliveryDate").isNull(), "constraint")]))
    ok = r.filter(F.col("outcome") == "ok")
    new = patch(orders, ok, {"delivery_date": (date_value("deliveryDate"), F.lit(True))})
    return ChangeResult(_outcomes(r), {"car_orders": new})


def _stock_change(cars: DataFrame, delta: DataFrame) -> DataFrame:
    """Add per-car unit changes ``(car_id, delta)`` to stock; null stock stays null."""
    d = delta.groupBy("car_id").agg(F.sum("delta").alias("_delta"))
    joined = cars.join(d.withColumnRenamed("car_id", "id"), "id", "left")
    return joined.select(*[
        (F.col(c) + F.coalesce(F.col("_delta"), F.lit(0))).cast("int").alias(c)
        if c == "stock_quantity" else F.col(c) for c in cars.columns])


def order_status_moves(r: DataFrame) -> DataFrame:
    """For accepted status changes (with ``_t_status`` and ``_t_car_id`` from
    the stored order), flag ``_returns``: a move into cancelled from a status
    that was not cancelled just before."""
    ok = r.filter(F.col("outcome") == "ok").withColumn("_status", text("status"))
    ok = sequence.previous_value(ok, "_status", ["target_id"], out="_before")
    before = F.coalesce(F.col("_before"), F.col("_t_status"))
    return ok.withColumn("_returns", (F.col("_status") == "cancelled")
                         & (before.isNull() | (before != "cancelled")))


def set_order_status(routed: DataFrame, orders: DataFrame, cars: DataFrame) -> ChangeResult:
    """Set order statuses; each move into cancelled returns one unit of stock."""
    r = _exists(_batch(routed, "orders", "status", ("status", "notes")), orders, extra=("status", "car_id"))
    status = text("status")
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (~_among(status, ORDER_STATUSES), "bad_status"),
        (F.col("_found").isNull(), "not_found")]))
    ok = order_status_moves(r)
    new_orders = patch(orders, ok, {"status": (F.col("_status"), F.lit(True)),
                                    "notes": (text("notes"), present("notes"))})
    returns = ok.filter("_returns").select(F.col("_t_car_id").alias("car_id"), F.lit(1).alias("delta"))
    return ChangeResult(_outcomes(r), {"car_orders": new_orders, "cars": _stock_change(cars, returns)})


def delete_orders(routed: DataFrame, orders: DataFrame, cars: DataFrame) -> ChangeResult:
    """Delete orders that are not delivered; each returns one unit of stock."""
    r = _exists(_batch(routed, "orders", "delete", ()), orders, extra=("status", "car_id"))
    exists_ok = F.col("body_ok") & F.col("_found").isNotNull()
    r = first_valid_per_target(r, exists_ok & (F.coalesce(F.col("_t_status"), F.lit("")) != "delivered"))
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"),
        (F.col("_found").isNull(), "not_found"),
        (F.col("_t_status") == "delivered", "delivered"),
        (~F.col("_first"), "not_found")]))
    ok = r.filter(F.col("outcome") == "ok")
    new_orders = orders.join(ok.select(F.col("target_id").alias("id")), "id", "left_anti")
    returns = ok.select(F.col("_t_car_id").alias("car_id"), F.lit(1).alias("delta"))
    return ChangeResult(_outcomes(r), {"car_orders": new_orders, "cars": _stock_change(cars, returns)})


def _order_placements(routed: DataFrame, customers: DataFrame, cars: DataFrame) -> DataFrame:
    """Order creation requests with every check that does not depend on stock.

    Adds ``_pre`` (the first failing stock-independent check, or null),
    ``_constraint`` (a value that does not fit), the car's stored stock as
    ``_stock``, and the typed values.
    """
    r = _batch(routed, "orders", "create", ORDER_KEYS)
    absent = (missing("customerId") | missing("carId") | missing("orderDate")
              | missing("totalAmount"))
    r = (r.withColumn("_customer_id", F.trim(text("customerId")).try_cast("bigint"))
         .withColumn("_car_id", F.trim(text("carId")).try_cast("bigint")))
    known_customers = customers.select(F.col("id").alias("_customer_id"),
                                       F.lit(True).alias("_customer_found"))
    car_state = cars.select(F.col("id").alias("_car_id"), F.col("is_available").alias("_car_available"),
                            F.col("stock_quantity").alias("_stock")).dropDuplicates(["_car_id"])
    r = r.join(known_customers, "_customer_id", "left").join(car_state, "_car_id", "left")
    r = r.select(
        "*",
        date_value("orderDate").alias("_order_date"),
        date_value("deliveryDate").alias("_delivery_date"),
        (~missing("deliveryDate")).alias("_delivery_sent"),
        money_value("totalAmount").alias("_amount"),
        F.when(~missing("notes"), text("notes")).alias("_notes"),
        absent.alias("_missing"),
    ).drop("v")
    constraint = (F.col("_order_date").isNull()
                  | (F.col("_delivery_sent") & F.col("_delivery_date").isNull())
                  | F.col("_amount").isNull())
    pre = (F.when(~F.col("body_ok"), "bad_body")
           .when(F.col("_missing"), "missing_field")
           .when(F.col("_customer_found").isNull(), "customer_not_found")
           .when(~F.coalesce(F.col("_car_available"), F.lit(False)), "car_unavailable"))
    return stage(r.withColumn("_pre", pre).withColumn("_constraint", F.coalesce(constraint, F.lit(True))),
                 "placements")


def _placement_rows(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        F.col("new_id").alias("id"),
        F.col("_customer_id").alias("customer_id"),
        F.col("_car_id").alias("car_id"),
        F.col("_order_date").alias("order_date"),
        F.col("_delivery_date").alias("delivery_date"),
        F.col("_amount").alias("total_amount"),
        F.lit("pending").alias("status"),
        F.lit("pending").alias("payment_status"),
        F.col("_notes").alias("notes"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
    )


def decide_placements(placements: DataFrame, returned: DataFrame | None = None) -> DataFrame:
    """Settle stock for order placements in arrival order, per car.

    A placement takes a unit when the car's current stock (stored stock,
    plus units returned earlier, minus units taken earlier) is at least 1.
    With c_i the stored stock plus returns before the i-th claiming
    placement (one without a constraint breach), the units taken through it
    follow T_i = min(T_{i-1} + 1, c_i), whose closed form is

        T_i = i + min(0, min_{j <= i} (c_j - j)).

    That is a rank, a running total and a running minimum per car, each a
    skew-safe two-level scan, so the promoted car is not folded in one task.
    A placement is accepted when T rises at it. A row with a constraint
    breach never takes a unit: it is out_of_stock when no unit is free at its
    turn, else constraint. Null stock takes nothing and stays null.

    ``returned`` holds ``(car_id, seq)`` of returned units, if any.
    Adds ``stock_outcome`` (ok, out_of_stock or constraint) to rows whose
    stock-independent checks passed.
    """
    p = placements.filter(F.col("_pre").isNull())
    if returned is not None:
        events = (p.select("seq", F.col("_car_id"), F.lit(0).alias("_ret"))
                  .unionByName(returned.select(F.col("seq"), F.col("car_id").alias("_car_id"),
                                               F.lit(1).alias("_ret"))))
        events = sequence.running_total(events, F.col("_ret"), ["_car_id"], out="_returned")
        p = p.join(events.filter(F.col("_ret") == 0).select("seq", "_returned"), "seq", "left")
    else:
        p = p.withColumn("_returned", F.lit(0).cast("bigint"))
    p = (p.withColumn("_cap", F.greatest(F.coalesce(F.col("_stock"), F.lit(0)) + F.col("_returned"),
                                         F.lit(0)))
         .withColumn("_claim", F.when(F.col("_constraint"), 0).otherwise(1)))
    p = sequence.running_total(p, F.col("_claim"), ["_car_id"], out="_i")
    slack = F.when(F.col("_claim") == 1, F.col("_cap") - F.col("_i")).otherwise(F.lit(1 << 40))
    p = sequence.running_min(p, slack, ["_car_id"], out="_m")
    p = p.withColumn("_T", F.col("_i") + F.least(F.lit(0), F.col("_m")))
    p = sequence.previous_value(p, "_T", ["_car_id"], out="_T_prev")
    before = F.coalesce(F.col("_T_prev"), F.lit(0))
    no_stock = F.col("_stock").isNull()
    outcome = (F.when(no_stock, "out_of_stock")
               .when(F.col("_claim") == 1,
                     F.when(F.col("_T") > before, "ok").otherwise("out_of_stock"))
               .when(before >= F.col("_cap"), "out_of_stock")
               .otherwise("constraint"))
    return p.withColumn("stock_outcome", outcome)


def place_orders(routed: DataFrame, orders: DataFrame, customers: DataFrame,
                 cars: DataFrame) -> ChangeResult:
    """Create orders: known customer, available car with stock, valid values;
    each accepted order takes one unit, and gets the next new id."""
    placements = _order_placements(routed, customers, cars)
    settled = decide_placements(placements).select("seq", "stock_outcome")
    r = (placements.join(settled, "seq", "left")
         .withColumn("outcome", F.coalesce(F.col("_pre"), F.col("stock_outcome"))))
    r = sequence.assign_ids(r, orders, F.col("outcome") == "ok", out="new_id")
    accepted = r.filter(F.col("outcome") == "ok")
    new_orders = orders.unionByName(
        _placement_rows(accepted).select(
            *[F.col(c).cast(orders.schema[c].dataType) for c in orders.columns]))
    taken = accepted.select(F.col("_car_id").alias("car_id"), F.lit(-1).alias("delta"))
    return ChangeResult(_outcomes(r, "new_id"),
                        {"car_orders": new_orders, "cars": _stock_change(cars, taken)})


# Test-drive bookings


def set_test_drive_status(routed: DataFrame, bookings: DataFrame) -> ChangeResult:
    """Set booking statuses (any status may follow any other)."""
    r = _exists(_batch(routed, "test_drive", "status", ("status", "notes")), bookings)
    status = text("status")
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (~_among(status, BOOKING_STATUSES), "bad_status"),
        (F.col("_found").isNull(), "not_found")]))
    ok = r.filter(F.col("outcome") == "ok")
    new = patch(bookings, ok, {"status": (status, F.lit(True)),
                               "notes": (text("notes"), present("notes"))})
    return ChangeResult(_outcomes(r), {"test_drive_requests": new})


def _delete_first(r: DataFrame, table: DataFrame, name: str) -> ChangeResult:
    r = first_valid_per_target(r, F.col("body_ok") & F.col("_found").isNotNull())
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (~F.col("_first"), "not_found")]))
    ok = r.filter(F.col("outcome") == "ok").select(F.col("target_id").alias("id"))
    return ChangeResult(_outcomes(r), {name: table.join(ok, "id", "left_anti")})


def delete_test_drives(routed: DataFrame, bookings: DataFrame) -> ChangeResult:
    """Delete bookings; a second delete of the same booking finds nothing."""
    r = _exists(_batch(routed, "test_drive", "delete", ()), bookings)
    return _delete_first(r, bookings, "test_drive_requests")


# Contact messages


def set_contact_status(routed: DataFrame, messages: DataFrame) -> ChangeResult:
    """Set message statuses, optionally replacing the response."""
    r = _exists(_batch(routed, "contact", "status", ("status", "response")), messages)
    status = text("status")
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (~_among(status, MESSAGE_STATUSES), "bad_status"),
        (F.col("_found").isNull(), "not_found")]))
    ok = r.filter(F.col("outcome") == "ok")
    new = patch(messages, ok, {"status": (status, F.lit(True)),
                               "response": (text("response"), present("response"))})
    return ChangeResult(_outcomes(r), {"contact_requests": new})


def answer_contacts(routed: DataFrame, messages: DataFrame) -> ChangeResult:
    """Store responses exactly as sent and mark the messages resolved; a
    missing, non-text or blank response is refused."""
    r = _exists(_batch(routed, "contact", "response", ("response",)), messages)
    response = text("response")
    blank = (jtype("response") != "STRING") | F.coalesce(is_blank(response), F.lit(True))
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (F.coalesce(blank, F.lit(True)), "blank_response"),
        (F.col("_found").isNull(), "not_found")]))
    ok = r.filter(F.col("outcome") == "ok")
    new = patch(messages, ok, {"response": (response, F.lit(True)),
                               "status": (F.lit("resolved"), F.lit(True))})
    return ChangeResult(_outcomes(r), {"contact_requests": new})


def delete_contacts(routed: DataFrame, messages: DataFrame) -> ChangeResult:
    """Delete messages; a second delete of the same message finds nothing."""
    r = _exists(_batch(routed, "contact", "delete", ()), messages)
    return _delete_first(r, messages, "contact_requests")


# Customers


def delete_customers(routed: DataFrame, customers: DataFrame, bookings: DataFrame,
                     orders: DataFrame, messages: DataFrame) -> ChangeResult:
    """Delete customers without bookings or orders; their messages stay with
    a null customer_id."""
    r = _exists(_batch(routed, "customers", "delete", ()), customers)
    dependents = (bookings.select("customer_id").unionByName(orders.select("customer_id"))
                  .filter(F.col("customer_id").isNotNull()).distinct()
                  .select(F.col("customer_id").alias("target_id"), F.lit(True).alias("_deps")))
    r = r.join(dependents, "target_id", "left")
    r = first_valid_per_target(r, F.col("body_ok") & F.col("_found").isNotNull() & F.col("_deps").isNull())
    r = r.withColumn("outcome", first_failure([
        (~F.col("body_ok"), "bad_body"), (F.col("_found").isNull(), "not_found"),
        (F.col("_deps").isNotNull(), "has_dependents"), (~F.col("_first"), "not_found")]))
    gone = r.filter(F.col("outcome") == "ok").select(F.col("target_id").alias("id"))
    new_customers = customers.join(gone, "id", "left_anti")
    detached = detach_messages(messages, gone)
    return ChangeResult(_outcomes(r), {"customers": new_customers, "contact_requests": detached})


def detach_messages(messages: DataFrame, gone: DataFrame) -> DataFrame:
    """Set customer_id to null on messages of deleted customers."""
    flag = gone.select(F.col("id").alias("customer_id"), F.lit(True).alias("_gone")).distinct()
    return (messages.join(flag, "customer_id", "left")
            .select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == "customer_id"
                      else F.col(c) for c in messages.columns]))


def _customer_checks(r: DataFrame) -> DataFrame:
    """Format and length flags shared by customer creation and update."""
    return r.select(
        "*",
        (~valid_email(text("email"))).alias("_bad_email"),
        (~valid_phone(text("phone"))).alias("_bad_phone"),
        F.coalesce((F.char_length(text("name")) > 100) | (F.char_length(text("email")) > 100)
                   | (F.char_length(text("phone")) > 20), F.lit(False)).alias("_too_long"),
    )


def add_customers(routed: DataFrame, customers: DataFrame) -> ChangeResult:
    """Create customers: required name, phone and email in valid formats,
    refusing an email or phone held by a stored customer or by one added by
    an earlier accepted request (refused requests claim nothing)."""
    r = _customer_checks(_batch(routed, "customers", "create", CUSTOMER_KEYS))
    pre = first_failure([
        (~F.col("body_ok"), "bad_body"),
        (missing("name") | missing("phone") | missing("email"), "missing_field"),
        (F.col("_bad_email"), "bad_email"), (F.col("_bad_phone"), "bad_phone")])
    r = r.withColumn("_pre", pre).withColumn("email", text("email")).withColumn("phone", text("phone"))
    held_e = customers.select("email").distinct().withColumn("_held_e", F.lit(True))
    held_p = customers.select("phone").distinct().withColumn("_held_p", F.lit(True))
    r = stage(r.join(held_e, "email", "left").join(held_p, "phone", "left"), "customer-creates")
    stored_dup = F.col("_held_e").isNotNull() | F.col("_held_p").isNotNull()
    candidates = (r.filter((F.col("_pre") == "ok") & ~stored_dup)
                  .withColumn("_claimable", ~F.col("_too_long")))
    decided = identity.greedy_claims(candidates).withColumnRenamed("outcome", "_claim")
    r = (r.join(decided, "seq", "left")
         .withColumn("outcome", F.when(F.col("_pre") != "ok", F.col("_pre"))
                     .when(stored_dup, "duplicate").otherwise(F.col("_claim"))))
    r = sequence.assign_ids(r, customers, F.col("outcome") == "ok", out="new_id")
    new = r.filter(F.col("outcome") == "ok").select(
        F.col("new_id").alias("id"), text("name").alias("name"), "phone", "email",
        F.when(~missing("address"), text("address")).alias("address"),
        F.when(~missing("notes"), text("notes")).alias("notes"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    return ChangeResult(_outcomes(r, "new_id"), {"customers": customers.unionByName(new)})
