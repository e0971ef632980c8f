"""All admin change requests in one arrival order, and what each one changed.

Requests of all kinds see what every earlier accepted one did: an order placed
between two price changes, a customer deleted once the last booking is gone, an
email that becomes free. Instead of applying them one by one, each request looks
up the state of the rows it names at its own ``seq``: the last accepted event
before it, or the stored row. Which requests are accepted is at first unknown, so
rounds repeat until none changes its outcome. A request's outcome depends on
earlier ones only, so every round settles at least the first that is still open,
and in practice all but a few at once.

Rounds work on the requests and the stored rows they name, never on whole
tables. Requests that no other one can depend on, such as a payment status, are
decided once after the last round. Lookups are the scans of ``showroom.operators.sequence``, so a car that
most requests name doesn't end up in one task.

Accepted requests become writes of single cells. A cell's writes in ``seq``
order, starting from its stored value, are its history: ``change_log`` lists the
steps, and ``new_tables`` takes the last.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.functions.json import jtype, missing, present, text
from showroom.functions.text import is_blank
from showroom.operators import sequence
from showroom.operators.changes import (
    BOOKING_STATUSES, CAR_FIELDS, CAR_REQUIRED, CUSTOMER_KEYS, MESSAGE_STATUSES, ORDER_KEYS, ORDER_STATUSES,
    PAYMENT_STATUSES, ChangeResult, _among, _batch, _customer_checks, date_value, decide_placements, first_failure, money_value,
    typed_value, value_fits)
from showroom.session import stage, stage_table
from showroom.sources.tables import TABLE_SCHEMAS

TABLE_OF = {"cars": "cars", "customers": "customers", "orders": "car_orders",
            "test_drive": "test_drive_requests", "contact": "contact_requests"}
UNLOGGED = ("id", "created_at", "updated_at")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _sets(values: dict[str, tuple[Column, Column]]) -> Column:
    """Column name to new value as text, for the columns that a request sends."""
    cells = [F.when(sent, F.struct(F.lit(c).alias("column"), value.cast("string").alias("value")))
             for c, (value, sent) in values.items()]
    return F.map_from_entries(F.array_compact(F.array(*cells)))


def _ask(batch: DataFrame, early: list, sets: dict | None = None, middle: list = (), late: list = (), **more: Column) -> DataFrame:
    """One kind's requests in the common form. ``early`` checks come before the
    target is looked up, ``middle`` ones after, ``late`` ones after all others."""
    always, stamp = F.lit(True), F.col("received_at")
    sets = dict(sets or {}, updated_at=(stamp, always))
    failure = {name: F.nullif(first_failure(list(checks)), F.lit("ok")) for name, checks in (
        ("early", [(~F.col("body_ok"), "bad_body"), *early]), ("middle", middle), ("late", late))}
    return batch.select("seq", "received_at", "resource", "action", "target_id", _sets(sets).alias("sets"),
                        *[value.alias(name) for name, value in (failure | more).items()])


def requests_in_common_form(routed: DataFrame) -> DataFrame:
    """Every routed request with its own checks, the values it sets, and what it
    refers to; requests that match no route are left out."""
    always, stamp = F.lit(True), F.col("received_at")
    car_sets = {}
    for key, (kind, _) in CAR_FIELDS.items():
        car_sets[key] = typed_value(key, kind).cast(TABLE_SCHEMAS["cars"][key].dataType), present(key)
    unfit = reduce(lambda a, b: a | b, [~value_fits(key, *rule) for key, rule in CAR_FIELDS.items()])
    unfit_new = reduce(lambda a, b: a | b, [~value_fits(key, *rule) for key, rule in CAR_FIELDS.items() if key != "is_available"])
    absent = reduce(lambda a, b: a | b, [missing(key) for key in CAR_REQUIRED])
    created = {"created_at": (stamp, always)}
    stock = car_sets["stock_quantity"][0]
    new_car = car_sets | created | {
        "description": (text("description"), ~missing("description")), "image": (text("image"), ~missing("image")),
        "stock_quantity": (F.coalesce(stock, F.lit(1)), always), "is_available": (always, always)}
    text_sets = {key: (text(key), present(key)) for key in CUSTOMER_KEYS}
    new_customer = created | {key: (text(key), ~missing(key)) for key in CUSTOMER_KEYS}
    bad_email, bad_phone, too_long = F.col("_bad_email"), F.col("_bad_phone"), F.col("_too_long")
    sent = {key: F.when(present(key), text(key)) for key in ("email", "phone")}
    status, payment, response = text("status"), text("paymentStatus"), text("response")
    notes = {"notes": (text("notes"), present("notes"))}
    late_date = ~missing("deliveryDate") & date_value("deliveryDate").isNull()
    new_order = created | {
        "customer_id": (text("customerId"), always), "car_id": (text("carId"), always),
        "order_date": (date_value("orderDate"), always), "delivery_date": (date_value("deliveryDate"), ~missing("deliveryDate")),
        "total_amount": (money_value("totalAmount"), always), "notes": (text("notes"), ~missing("notes")),
        "status": (F.lit("pending"), always), "payment_status": (F.lit("pending"), always)}
    referred = {"customer": F.trim(text("customerId")).try_cast("bigint"), "car": F.trim(text("carId")).try_cast("bigint")}
    new_order |= {"customer_id": (referred["customer"], always), "car_id": (referred["car"], always)}
    blank = F.coalesce((jtype("response") != "STRING") | F.coalesce(is_blank(response), always), always)

    def batch(resource: str, action: str, *keys: str) -> DataFrame:
        return _batch(routed, resource, action, keys)

    return _union([
        _ask(batch("cars", "create", *CAR_FIELDS), [(absent, "missing_field"), (unfit_new, "constraint")], new_car,
             state=F.lit("true"), stock=F.coalesce(stock, F.lit(1)), stock_sent=always),
        _ask(batch("cars", "update", *CAR_FIELDS), [], car_sets, late=[(unfit, "constraint")],
             state=F.when(present("is_available"), car_sets["is_available"][0].cast("string")), stock=stock,
             stock_sent=present("stock_quantity")),
        _ask(batch("cars", "delete"), [], {"is_available": (F.lit(False), always)}, state=F.lit("false")),
        _ask(_customer_checks(batch("customers", "create", *CUSTOMER_KEYS)),
             [(missing("name") | missing("phone") | missing("email"), "missing_field"), (bad_email, "bad_email"), (bad_phone, "bad_phone")],
             new_customer, late=[(too_long, "constraint")], **sent),
        _ask(_customer_checks(batch("customers", "update", *CUSTOMER_KEYS)), [], text_sets,
             middle=[(present("email") & (text("email") != "") & bad_email, "bad_email"),
                     (present("phone") & (text("phone") != "") & bad_phone, "bad_phone")], late=[(too_long, "constraint")], **sent),
        _ask(batch("customers", "delete"), []),
        _ask(batch("orders", "create", *ORDER_KEYS),
             [(missing("customerId") | missing("carId") | missing("orderDate") | missing("totalAmount"), "missing_field")], new_order,
             late=[(date_value("orderDate").isNull() | late_date | money_value("totalAmount").isNull(), "constraint")],
             state=F.lit("pending"), **referred),
        _ask(batch("orders", "status", "status", "notes"), [(~_among(status, ORDER_STATUSES), "bad_status")],
             {"status": (status, always)} | notes, state=status),
        _ask(batch("orders", "payment", "paymentStatus", "notes"), [(~_among(payment, PAYMENT_STATUSES), "bad_status")],
             {"payment_status": (payment, always)} | notes),
        _ask(batch("orders", "delivery", "deliveryDate"), [(missing("deliveryDate"), "missing_field")],
             {"delivery_date": (date_value("deliveryDate"), always)}, late=[(late_date, "constraint")]),
        _ask(batch("orders", "delete"), []),
        _ask(batch("test_drive", "status", "status", "notes"), [(~_among(status, BOOKING_STATUSES), "bad_status")],
             {"status": (status, always)} | notes),
        _ask(batch("test_drive", "delete"), []),
        _ask(batch("contact", "status", "status", "response"), [(~_among(status, MESSAGE_STATUSES), "bad_status")],
             {"status": (status, always), "response": (response, present("response"))}),
        _ask(batch("contact", "response", "response"), [(blank, "blank_response")],
             {"response": (response, always), "status": (F.lit("resolved"), always)}),
        _ask(batch("contact", "delete"), []),
    ])


@dataclass
class Settled:
    """``requests``: all of them with ``outcome``, ``id`` and what they set.
    ``moves``: the units that orders took or gave back, ``(seq, car, units)``, with
    the stock that they are counted from."""

    requests: DataFrame
    moves: DataFrame


def _named_rows(asked: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The stored rows that requests name, with what decisions read from them."""
    named = _union([asked.filter("target_id IS NOT NULL").select("resource", F.col("target_id").alias("id")),
                    asked.filter("customer IS NOT NULL").select(F.lit("customers").alias("resource"), F.col("customer").alias("id")),
                    asked.filter("car IS NOT NULL").select(F.lit("cars").alias("resource"), F.col("car").alias("id"))]).distinct()
    named = stage(named, "named-rows")
    read = {"cars": {"state": "is_available"}, "customers": {"email": "email", "phone": "phone"},
            "orders": {"state": "status", "car": "car_id", "customer": "customer_id"}, "test_drive": {"customer": "customer_id"}, "contact": {}}
    found = []
    for resource, columns in read.items():
        ids = named.filter(F.col("resource") == resource).select("id")
        rows = tables[TABLE_OF[resource]].join(ids, "id", "left_semi")
        found.append(rows.select(F.lit(resource).alias("resource"), "id", F.lit(True).alias("found"), *[
            (F.col(c).cast("string") if name == "state" else F.col(c)).alias(name) for name, c in columns.items()]))
    return stage(_union(found), "stored-rows")


def _key_values(df: DataFrame, email: str = "email", phone: str = "phone") -> DataFrame:
    """Two rows for each: ``kind`` 'e' with the email as ``value``, 'p' with the phone."""
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in (("e", email), ("p", phone))])
    return df.select("*", F.inline(pairs)).drop(*{email, phone})


def taken_keys(keys: DataFrame, made: DataFrame) -> DataFrame:
    """``(seq, taken)``: whether someone besides the customer holds the email or
    phone that a request asks for. ``keys`` has two rows for each request."""
    after = (2 * F.col("seq") + 1).alias("at")
    sent = _key_values(made.filter("resource = 'customers'").select("id", after, "email", "phone")).filter("value IS NOT NULL")
    own = sequence.last_event(keys, sent.select("kind", "id", "at", F.col("value").alias("event")), ["kind", "id"], "at", "_last")
    own = stage(own.withColumn("_own", F.coalesce("_last", "_stored")), "own-keys")
    # Accepted requests let go of the customer's value and take the new one.
    moved = own.join(made.select("seq"), "seq", "left_semi").filter("value IS NOT NULL OR action = 'delete'")
    steps = _union([moved.select("kind", F.col("_own").alias("value"), after, F.lit(-1).alias("_n")).filter("value IS NOT NULL"),
                    moved.filter("value IS NOT NULL").select("kind", "value", after, F.lit(1).alias("_n"))])
    asking = own.filter("value IS NOT NULL").withColumn("_n", F.lit(0))
    counted = sequence.running_total(asking.unionByName(steps, allowMissingColumns=True), F.col("_n"), ["kind", "value"], "at", "_more")
    others = F.coalesce("_holders", F.lit(0)) + F.col("_more") - F.when(F.col("_own") == F.col("value"), 1).otherwise(0)
    return counted.filter("seq IS NOT NULL").groupBy("seq").agg(F.max(others > 0).alias("taken"))


def bound_customers(leaving: DataFrame, made: DataFrame) -> DataFrame:
    """``(seq, bound)``: whether bookings or orders still name the customer whom a
    request deletes. ``leaving`` has those requests with the stored number."""
    after = (2 * F.col("seq") + 1).alias("at")
    gone = made.filter("resource IN ('orders', 'test_drive') AND action = 'delete'")
    ties = _union([gone.select("customer", after, F.lit(-1).alias("_n")),
                   made.filter("resource = 'orders' AND action = 'create'").select("customer", after, F.lit(1).alias("_n"))])
    ties = ties.join(leaving.select("customer").distinct(), "customer", "left_semi")
    total = sequence.running_total(leaving.withColumn("_n", F.lit(0)).unionByName(ties, allowMissingColumns=True),
                                   F.col("_n"), ["customer"], "at", "_more")
    return total.filter("seq IS NOT NULL").select("seq", (F.coalesce("_bound", F.lit(0)) + F.col("_more") > 0).alias("bound"))


def _steers_none() -> Column:
    """Whether no other request can depend on this one: it neither makes nor removes
    a row, nor changes a state, a stock or a customer's email or phone."""
    return (~F.col("action").isin("create", "delete") & (F.col("resource") != "customers") & F.col("state").isNull()
            & ~F.coalesce("stock_sent", F.lit(False)))


def _rows_seen(roles: DataFrame, made: DataFrame) -> DataFrame:
    """Whether the rows of ``roles`` exist at that moment, and their state, given the
    accepted requests ``made``."""
    gone = (F.col("action") == "delete") & (F.col("resource") != "cars")
    told = made.filter(gone | (F.col("action") == "create") | F.col("state").isNotNull()).select(
        "resource", "id", (2 * F.col("seq") + 1).alias("at"), F.struct((~gone).alias("found"), "state").alias("event"))
    seen = sequence.last_event(roles, told, ["resource", "id"], "at")
    return seen.select("seq", "role", "_car", "_customer", F.coalesce("last.found", "found", F.lit(False)).alias("found"),
                       F.when(F.col("last").isNull(), F.col("base")).otherwise(F.col("last.state")).alias("state"))


def settle(routed: DataFrame, tables: dict[str, DataFrame]) -> Settled:
    """Decide every request of ``routed`` in one arrival order."""
    asked = stage_table(requests_in_common_form(routed).withColumn("waits", _steers_none()))
    stored = _named_rows(asked, tables)
    ordered = asked.select("car").unionByName(stored.select("car")).filter("car IS NOT NULL").distinct()
    base_stock = stage(tables["cars"].join(ordered.select(F.col("car").alias("id")), "id", "left_semi")
                       .select(F.col("id").alias("car"), F.col("stock_quantity").alias("_base")), "stored-stock")
    high = {resource: sequence.high_water_mark(tables[TABLE_OF[resource]]) for resource in ("cars", "customers", "orders")}
    # A request reads the rows it names at twice its seq; its own event comes one later.
    now, after = (2 * F.col("seq")).alias("at"), (2 * F.col("seq") + 1).alias("at")
    roles = _union([
        asked.filter("target_id IS NOT NULL").select("seq", now, F.lit("target").alias("role"), "resource", F.col("target_id").alias("id"), "waits"),
        asked.filter("customer IS NOT NULL").select("seq", now, F.lit("customer").alias("role"), F.lit("customers").alias("resource"),
                                                    F.col("customer").alias("id")),
        asked.filter("car IS NOT NULL").select("seq", now, F.lit("car").alias("role"), F.lit("cars").alias("resource"), F.col("car").alias("id"))])
    roles = stage_table(roles.join(stored.select("resource", "id", "found", F.col("state").alias("base"), F.col("car").alias("_car"),
                                                 F.col("customer").alias("_customer")), ["resource", "id"], "left"))

    kinds = {tuple(row) for row in asked.select("resource", "action").distinct().collect()}
    people = asked.filter("resource = 'customers'")
    keys = _key_values(people.select("seq", now, "action", F.col("target_id").alias("id"), "email", "phone"))
    owned = _key_values(stored.filter("resource = 'customers'").select("id", "email", "phone")).withColumnRenamed("value", "_stored")
    customers = tables["customers"]
    wanted = people.select("email", "phone")
    held = _union([customers.join(wanted.select("email").distinct(), "email", "left_semi").select(F.lit("e").alias("kind"), F.col("email").alias("value")),
                   customers.join(wanted.select("phone").distinct(), "phone", "left_semi").select(F.lit("p").alias("kind"), F.col("phone").alias("value"))])
    keys = stage(keys.join(owned, ["kind", "id"], "left")
                 .join(held.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("_holders")), ["kind", "value"], "left"), "keys")

    leaving = stage(people.filter("action = 'delete'").select("seq", now, F.col("target_id").alias("customer")), "leaving")
    left = leaving.select("customer").distinct()
    bound = _union([tables[t].select(F.col("customer_id").alias("customer")).join(left, "customer", "left_semi")
                    for t in ("test_drive_requests", "car_orders")]).groupBy("customer").agg(F.count(F.lit(1)).alias("_bound"))
    leaving = stage(leaving.join(bound, "customer", "left"), "leaving-bound")

    open_requests = asked.filter("NOT waits").drop("received_at", "sets", "waits")
    steering = roles.filter("waits IS NULL OR NOT waits").drop("waits")
    made, before = open_requests.withColumn("id", F.col("target_id")).filter(F.lit(False)), None
    while True:
        # The rows that requests name, as they are at that moment; new orders have ids above all stored ones.
        new_orders = made.filter("resource = 'orders' AND action = 'create'").select(
            F.col("id").alias("target_id"), F.lit("target").alias("role"), F.col("car").alias("_car"), F.col("customer").alias("_customer"))
        on_new = open_requests.filter((F.col("resource") == "orders") & (F.col("target_id") > high["orders"])).select("seq", "target_id")
        seen = [_rows_seen(steering, made), on_new.join(new_orders, "target_id").drop("target_id")]
        if kinds & {("customers", "create"), ("customers", "update")}:
            seen.append(taken_keys(keys, made))
        if ("customers", "delete") in kinds:
            seen.append(bound_customers(leaving, made))
        seen = _union([*seen, made.select("seq", F.lit(False).alias("taken"), F.lit(False).alias("bound")).filter(F.lit(False))])
        by_role = seen.groupBy("seq").agg(F.max("taken").alias("taken"), F.max("bound").alias("bound"), *[
            F.max(F.when(F.col("role") == role, F.col(c))).alias(f"{role}_{c}") for role, c in (
                ("target", "found"), ("target", "state"), ("customer", "found"), ("car", "found"), ("car", "state"), ("target", "_car"), ("target", "_customer"))])
        r = (open_requests.join(by_role, "seq", "left")
             .withColumn("car", F.coalesce("car", "target__car")).withColumn("customer", F.coalesce("customer", "target__customer")))

        placing = (F.col("resource") == "orders") & (F.col("action") == "create")
        fails = first_failure([
            ((F.col("action") != "create") & ~F.coalesce("target_found", F.lit(False)), "not_found"),
            (placing & ~F.coalesce("customer_found", F.lit(False)), "customer_not_found"),
            (placing & ~(F.coalesce("car_found", F.lit(False)) & (F.col("car_state") == "true")) | placing & F.col("car_state").isNull(), "car_unavailable"),
            ((F.col("resource") == "orders") & (F.col("action") == "delete") & (F.col("target_state") == "delivered"), "delivered"),
            (F.col("bound"), "has_dependents")])
        r = r.withColumn("outcome", F.coalesce(
            "early", F.nullif(fails, F.lit("ok")), "middle", F.when(F.col("taken"), "duplicate"), F.when(~placing, F.col("late"))))
        r = stage_table(r.select(*made.columns[:-1], "target_state", "outcome"))

        # Stock, counted anew from each request that sets it.
        back = r.filter("outcome IS NULL AND resource = 'orders' AND (action = 'delete' OR action = 'status' AND state = 'cancelled' "
                        "AND NOT target_state <=> 'cancelled')").select("seq", now, "car", F.lit(1).alias("units"))
        claims = r.filter(placing & F.col("outcome").isNull()).select("seq", now, "car", F.lit(-1).alias("units"), F.col("late").isNotNull().alias("_constraint"))
        stock_set = made.filter("stock_sent").select(F.coalesce("target_id", "id").alias("car"), after,
                                                     F.struct(after, F.col("stock").cast("int").alias("stock")).alias("event"))
        parts = sequence.last_event(claims.unionByName(back, allowMissingColumns=True), stock_set, ["car"], "at")
        parts = stage(parts.join(base_stock, "car", "left").select(
            "seq", "car", "units", "_constraint", F.concat_ws(":", "car", F.coalesce("last.at", F.lit(0))).alias("_car_id"),
            F.when(F.col("last").isNull(), F.col("_base")).otherwise(F.col("last.stock")).alias("_stock"), F.lit(None).cast("string").alias("_pre")), "stock-parts")
        decided = decide_placements(parts.filter("units < 0"), parts.filter("units > 0").select("seq", F.col("_car_id").alias("car_id")))
        r = (r.drop("target_state").join(decided.select("seq", "stock_outcome"), "seq", "left")
             .withColumn("outcome", F.coalesce("outcome", "stock_outcome", F.lit("ok"))).drop("stock_outcome"))

        created = (F.col("action") == "create") & (F.col("outcome") == "ok")
        r = sequence.running_total(r, created.cast("int"), ["resource"], out="_rank")
        first = F.create_map(*[F.lit(x) for pair in high.items() for x in pair])
        r = stage_table(r.withColumn("id", F.when(created, F.element_at(first, F.col("resource")) + F.col("_rank")).otherwise(F.col("target_id"))))
        made = r.filter("outcome = 'ok'").select(*made.columns)
        state = made.agg(F.count(F.lit(1)), F.sum(F.xxhash64("seq", "id", F.struct("car", "customer")).cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state

    found = _rows_seen(roles.filter("waits"), made).groupBy("seq").agg(F.max("found").alias("found"))
    rest = asked.filter("waits").join(found, "seq", "left").select("seq", F.coalesce(
        "early", F.when(~F.coalesce("found", F.lit(False)), "not_found"), "middle", "late", F.lit("ok")).alias("outcome"), F.col("target_id").alias("id"))
    outcomes = r.select("seq", "outcome", "id").unionByName(rest)
    moves = parts.join(made.select("seq"), "seq", "left_semi").select("seq", "car", "units", "_car_id", "_stock")
    return Settled(stage_table(asked.select("seq", "received_at", "resource", "action", "sets").join(outcomes, "seq")), moves)


def cell_writes(settled: Settled, tables: dict[str, DataFrame]) -> DataFrame:
    """Every cell that an accepted request writes, also by its side effects:
    ``(seq, table_name, record_id, column_name, value)``, deleted rows' cells as null."""
    done = settled.requests.filter("outcome = 'ok'")
    table = F.element_at(F.create_map(*[F.lit(x) for pair in TABLE_OF.items() for x in pair]), F.col("resource")).alias("table_name")
    record = F.col("id").alias("record_id")
    gone = (F.col("action") == "delete") & (F.col("resource") != "cars")
    writes = [done.filter(~gone).select("seq", table, record, F.explode("sets").alias("column_name", "value"))]
    for resource, name in TABLE_OF.items():
        if resource != "cars":
            columns = F.array(*[F.lit(c) for c in TABLE_SCHEMAS[name].names if c != "id"])
            writes.append(done.filter(gone & (F.col("resource") == resource)).select("seq", table, record, F.explode(columns).alias("column_name")))
    # Stock after each order request; a car without a number keeps none.
    moved = sequence.running_total(settled.moves.filter("_stock IS NOT NULL"), F.col("units"), ["_car_id"], out="_moved")
    writes.append(moved.select("seq", F.lit("cars").alias("table_name"), F.col("car").alias("record_id"), F.lit("stock_quantity").alias("column_name"),
                               (F.col("_stock") + F.col("_moved")).cast("string").alias("value")))
    # Messages that exist when their customer is deleted.
    left = done.filter("resource = 'customers' AND action = 'delete'").select("seq", F.col("id").alias("customer_id"))
    dropped = done.filter("resource = 'contact' AND action = 'delete'").select("id", F.col("seq").alias("_dropped"))
    loose = tables["contact_requests"].select("id", "customer_id").join(left, "customer_id").join(dropped, "id", "left")
    writes.append(loose.filter("_dropped IS NULL OR _dropped > seq").select(
        "seq", F.lit("contact_requests").alias("table_name"), record, F.lit("customer_id").alias("column_name")))
    return stage(_union(writes), "cell-writes")


def change_log(writes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(seq, table_name, record_id, column_name, old_value, new_value)`` for
    every cell whose value a request changed."""
    touched = stage(writes.select("table_name", "record_id").distinct(), "touched-rows")
    cells = [writes]
    for name in TABLE_OF.values():
        own = touched.filter(F.col("table_name") == name).select(F.col("record_id").alias("id"))
        columns = [c for c in TABLE_SCHEMAS[name].names if c not in UNLOGGED]
        values = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])
        cells.append(tables[name].join(own, "id", "left_semi").select(
            F.lit(-1).cast("bigint").alias("seq"), F.lit(name).alias("table_name"), F.col("id").alias("record_id"), F.explode(values).alias("column_name", "value")))
    history = _union(cells).filter(~F.col("column_name").isin(*UNLOGGED))
    steps = sequence.previous_value(history, "value", ["table_name", "record_id", "column_name"], out="old_value")
    return (steps.filter((F.col("seq") >= 0) & ~F.col("value").eqNullSafe(F.col("old_value")))
            .select("seq", "table_name", "record_id", "column_name", "old_value", F.col("value").alias("new_value")))


def new_tables(settled: Settled, writes: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored tables after all accepted requests."""
    last = writes.groupBy("table_name", "record_id", "column_name").agg(F.max_by("value", "seq").alias("value"))
    rows = stage(last.groupBy("table_name", F.col("record_id").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("_new")), "new-values")
    done = settled.requests.filter("outcome = 'ok'")
    found = {}
    for resource, name in TABLE_OF.items():
        own, table = rows.filter(F.col("table_name") == name).select("id", "_new"), tables[name]
        ids = done.filter(F.col("resource") == resource)
        added = own.join(ids.filter("action = 'create'").select("id"), "id", "left_semi")
        types = {c: table.schema[c].dataType for c in table.columns if c != "id"}
        sent = {c: F.col("_new")[c].cast(kind) for c, kind in types.items()}
        kept = table.join(own, "id", "left").select("id", *[
            F.when(F.map_contains_key("_new", F.lit(c)), value).otherwise(F.col(c)).alias(c) for c, value in sent.items()])
        whole = kept.unionByName(added.select("id", *[value.alias(c) for c, value in sent.items()]))
        if resource != "cars":
            whole = whole.join(ids.filter("action = 'delete'").select("id"), "id", "left_anti")
        found[name] = whole.select(*table.columns)
    return found


def apply(routed: DataFrame, tables: dict[str, DataFrame]) -> tuple[ChangeResult, Settled]:
    """The outcomes of ``routed`` requests and the tables they leave. ``tables``
    may lack those that the requests don't reach."""
    session = routed.sparkSession
    tables = {name: tables[name] if name in tables else session.createDataFrame([], TABLE_SCHEMAS[name]) for name in TABLE_OF.values()}
    settled = settle(routed, tables)
    after = new_tables(settled, cell_writes(settled, tables), tables)
    return ChangeResult(settled.requests.select("seq", "outcome", "id"), after), settled


def stock_ledger(settled: Settled, cars: DataFrame) -> DataFrame:
    """Each car's stock before and after the order requests that moved it."""
    def count(moved: Column) -> Column:
        return F.count(F.when(moved, 1))

    units = settled.moves.groupBy(F.col("car").alias("id")).agg(
        count(F.col("units") < 0).alias("units_taken"), count(F.col("units") > 0).alias("units_returned"))
    after = F.col("stock_quantity") - F.col("units_taken") + F.col("units_returned")
    return cars.join(units, "id").select("id", F.col("stock_quantity").alias("stock_before"), "units_taken", "units_returned",
                                         after.cast("int").alias("stock_after"))


ACTIVITY = {"create": "CREATE", "status": "STATUS_CHANGE", "delete": "DELETE"}


def activity_rows(settled: Settled, log: DataFrame, activity_logs: DataFrame) -> DataFrame:
    """``activity_logs`` with a new row for each accepted request: the row it
    names, and as JSON the old and new values of what it changed there."""
    done = settled.requests.filter("outcome = 'ok'")
    done = done.withColumn("table_name", F.element_at(F.create_map(*[F.lit(x) for pair in TABLE_OF.items() for x in pair]), F.col("resource")))

    def listed(column: str) -> Column:
        cells = F.collect_list(F.struct("column_name", column))
        return F.to_json(F.map_from_entries(F.sort_array(cells)), {"ignoreNullFields": "false"})

    values = log.groupBy("seq", "table_name", F.col("record_id").alias("id")).agg(
        listed("old_value").alias("old_values"), listed("new_value").alias("new_values"))
    action = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in ACTIVITY.items() for x in pair]), F.col("action")), F.lit("UPDATE"))
    rows = done.select("seq", "table_name", "id", "received_at", action.alias("action")).join(values, ["seq", "table_name", "id"], "left")
    rows = sequence.assign_ids(rows.withColumnRenamed("id", "record_id"), activity_logs, F.lit(True))
    return activity_logs.unionByName(rows.withColumnRenamed("received_at", "created_at").drop("seq"), allowMissingColumns=True)
