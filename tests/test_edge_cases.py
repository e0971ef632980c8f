"""Hand-built scenarios for order-dependent rules, and the skew-safe scans
checked against plain windows with bucket boundaries forced everywhere.

All names, emails, phones and bodies below are made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from showroom.functions.money import rouble_text
from showroom.operators import arrivals, changes, enrich, reports, sequence
from showroom.operators.intake import typed_message_json
from showroom.sources.requests import requests_for, routed_requests
from showroom.sources.tables import TABLE_SCHEMAS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def table(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    full = []
    for r in rows:
        d = {f.name: None for f in schema.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def admin_feed(spark, reqs):
    rows = [(i + 1, T0 + dt.timedelta(minutes=i), m, p, None if b is None else json.dumps(b))
            for i, (m, p, b) in enumerate(reqs)]
    df = spark.createDataFrame(rows, "seq bigint, received_at timestamp, method string, path string, body string")
    return routed_requests(df)


def outcomes(result):
    return [r.outcome for r in result.outcomes.orderBy("seq").collect()]


def car(i, stock=2, available=True):
    return {"id": i, "model": f"M{i}", "year": 2024, "engine": "e", "transmission": "t", "drive_type": "d",
            "exterior_color": "black", "interior_color": "black", "wheel_size": 19,
            "price": Decimal("5000000.00"), "stock_quantity": stock, "is_available": available,
            "created_at": T0, "updated_at": T0}


def customer(i, email, phone):
    return {"id": i, "name": f"C{i}", "email": email, "phone": phone, "created_at": T0, "updated_at": T0}


def order(i, customer_id, car_id, status="pending"):
    return {"id": i, "customer_id": customer_id, "car_id": car_id, "order_date": dt.date(2024, 1, 1),
            "total_amount": Decimal("1.00"), "status": status, "payment_status": "pending",
            "created_at": T0, "updated_at": T0}


def test_placements_take_stock_in_arrival_order(spark):
    cars = table(spark, "cars", [car(1, stock=2)])
    custs = table(spark, "customers", [customer(1, "a@b.c", "+70000000001")])
    orders = table(spark, "car_orders", [])
    body = {"customerId": 1, "carId": 1, "orderDate": "2024-01-02", "totalAmount": 10}
    feed = admin_feed(spark, [("POST", "/api/orders", {**body, "customerId": 9})] +
                      [("POST", "/api/orders", body)] * 3)
    res = changes.place_orders(feed, orders, custs, cars)
    assert outcomes(res) == ["customer_not_found", "ok", "ok", "out_of_stock"]
    assert res.tables["cars"].first().stock_quantity == 0
    assert [r.id for r in res.outcomes.orderBy("seq").collect()] == [None, 1, 2, None]


def test_constraint_breach_takes_no_unit(spark):
    cars = table(spark, "cars", [car(1, stock=1)])
    custs = table(spark, "customers", [customer(1, "a@b.c", "+70000000001")])
    body = {"customerId": 1, "carId": 1, "orderDate": "2024-01-02", "totalAmount": 10}
    feed = admin_feed(spark, [("POST", "/api/orders", {**body, "orderDate": "02.01.2024"}),
                              ("POST", "/api/orders", body),
                              ("POST", "/api/orders", {**body, "orderDate": "bad"})])
    res = changes.place_orders(feed, table(spark, "car_orders", []), custs, cars)
    assert outcomes(res) == ["constraint", "ok", "out_of_stock"]


def test_each_move_into_cancelled_returns_one_unit(spark):
    cars = table(spark, "cars", [car(1, stock=0)])
    orders = table(spark, "car_orders", [order(5, 1, 1)])
    feed = admin_feed(spark, [("PUT", "/api/orders/5/status", {"status": s})
                              for s in ("cancelled", "cancelled", "pending", "cancelled")])
    res = changes.set_order_status(feed, orders, cars)
    assert outcomes(res) == ["ok"] * 4
    assert res.tables["cars"].first().stock_quantity == 2


def test_cancel_then_delete_returns_two_and_frees_a_placement(spark):
    cars = table(spark, "cars", [car(1, stock=0)])
    custs = table(spark, "customers", [customer(1, "a@b.c", "+70000000001")])
    orders = table(spark, "car_orders", [order(5, 1, 1)])
    body = {"customerId": 1, "carId": 1, "orderDate": "2024-01-02", "totalAmount": 10}
    feed = admin_feed(spark, [("POST", "/api/orders", body),
                              ("PUT", "/api/orders/5/status", {"status": "cancelled"}),
                              ("POST", "/api/orders", body),
                              ("DELETE", "/api/orders/5", None),
                              ("PUT", "/api/orders/6/status", {"status": "delivered"}),
                              ("DELETE", "/api/orders/6", None)])
    res, settled = arrivals.apply(feed, {"car_orders": orders, "customers": custs, "cars": cars})
    ledger = arrivals.stock_ledger(settled, cars)
    assert outcomes(res) == ["out_of_stock", "ok", "ok", "ok", "ok", "delivered"]
    row = ledger.first()
    assert (row.stock_before, row.units_taken, row.units_returned, row.stock_after) == (0, 1, 2, 1)


def test_requests_that_no_other_depends_on_are_looked_up_once(spark, monkeypatch):
    looked_up, last_event = [], sequence.last_event

    def counted(df, *args, **more):
        if "role" in df.columns:
            looked_up.extend(row.seq for row in df.select("seq").collect())
        return last_event(df, *args, **more)
    monkeypatch.setattr(sequence, "last_event", counted)
    cars = table(spark, "cars", [car(1, stock=1)])
    custs = table(spark, "customers", [customer(1, "a@b.c", "+70000000001")])
    orders = table(spark, "car_orders", [order(5, 1, 1)])
    feed = admin_feed(spark, [("PUT", "/api/orders/5/payment", {"paymentStatus": "paid"}), ("DELETE", "/api/orders/5", None),
                              ("PUT", "/api/orders/5/payment", {"paymentStatus": "partial"}),
                              ("PUT", "/api/orders/6/delivery", {"deliveryDate": "2024-02-01"}),
                              ("POST", "/api/orders", {"customerId": 1, "carId": 1, "orderDate": "2024-01-02", "totalAmount": 10}),
                              ("PUT", "/api/orders/6/delivery", {"deliveryDate": "2024-02-01"})])
    res, _ = arrivals.apply(feed, {"car_orders": orders, "customers": custs, "cars": cars})
    assert outcomes(res) == ["ok", "ok", "not_found", "not_found", "ok", "ok"]
    seqs = [row.seq for row in res.outcomes.orderBy("seq").collect()]
    assert [looked_up.count(seqs[i]) for i in (0, 2, 3, 5)] == [1] * 4


def test_customer_creation_claims_only_when_accepted(spark):
    custs = table(spark, "customers", [customer(1, "x@y.z", "+70000000009")])
    def mk(e, p):
        return ("POST", "/api/customers", {"name": "N", "email": e, "phone": p})
    feed = admin_feed(spark, [mk("a@b.c", "+70000000001"), mk("a@b.c", "+70000000002"),
                              mk("b@b.c", "+70000000002"), mk("x@y.z", "+70000000003")])
    res = changes.add_customers(feed, custs)
    assert outcomes(res) == ["ok", "duplicate", "ok", "duplicate"]
    assert [r.id for r in res.outcomes.orderBy("seq").collect()] == [2, None, 3, None]


def test_customer_updates_release_keys_in_order(spark):
    custs = table(spark, "customers", [customer(1, "a@b.c", "+70000000001"),
                                       customer(2, "b@b.c", "+70000000002")])
    give = ("PUT", "/api/customers/1", {"email": "c@b.c"})
    take = ("PUT", "/api/customers/2", {"email": "a@b.c"})
    assert outcomes(arrivals.apply(admin_feed(spark, [give, take]), {"customers": custs})[0]) == ["ok", "ok"]
    assert outcomes(arrivals.apply(admin_feed(spark, [take, give]), {"customers": custs})[0]) == ["duplicate", "ok"]


def _leads(spark, pairs):
    rows = [(i + 1, T0, f"N{i}", e, p) for i, (e, p) in enumerate(pairs)]
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, name string, email string, phone string")


def test_typed_request_message_merge(spark):
    body = '{"type": "credit", "data": {"type": "x", "message": "m", "n": 1}}'
    out = spark.createDataFrame([(body,)], "body string").select(
        typed_message_json(F.try_parse_json("body")).alias("j")).first().j
    assert json.loads(out) == {"type": "x", "n": 1}


def test_rouble_price_text(spark):
    df = spark.createDataFrame([(Decimal("5490000.00"),), (Decimal("1234.50"),), (Decimal("0.05"),)],
                               "p decimal(12,2)")
    got = [r.t for r in df.select(rouble_text(F.col("p")).alias("t")).collect()]
    nb = "\u00a0"
    assert got == [f"5{nb}490{nb}000{nb}\u20bd", f"1{nb}234,5{nb}\u20bd", f"0,05{nb}\u20bd"]


def test_monthly_revenue_boundary(spark):
    orders = table(spark, "car_orders", [
        {**order(1, 1, 1), "order_date": dt.date(2023, 2, 28)},
        {**order(2, 1, 1), "order_date": dt.date(2023, 3, 1)},
        {**order(3, 1, 1), "order_date": dt.date(2024, 6, 1)}])
    got = reports.monthly_revenue(orders, "2024-02-29 12:00:00").collect()
    assert sorted((r.year, r.month) for r in got) == [(2023, 3), (2024, 6)]


def test_summary_view_multiplies_counts(spark):
    custs = table(spark, "customers", [customer(1, "a", "1")])
    bookings = table(spark, "test_drive_requests", [
        {"id": i, "customer_id": 1, "preferred_date": dt.date(2024, 1, 1), "preferred_time": "10:00:00",
         "status": "pending", "created_at": T0, "updated_at": T0} for i in (1, 2)])
    orders = table(spark, "car_orders", [order(i, 1, 1) for i in (1, 2, 3)])
    view = enrich.customer_summary(custs, bookings, orders).first()
    counts = enrich.customer_activity_counts(custs, bookings, orders).first()
    assert (view.test_drive_count, view.orders_count) == (6, 6)
    assert (counts.test_drive_count, counts.orders_count) == (2, 3)


def test_two_level_scans_match_plain_windows(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", "c"]), seq, rng.randint(-5, 5), rng.choice(["x", "y", None]))
            for seq in rng.sample(range(1, 400), 250)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v bigint, s string")
    w = Window.partitionBy("k").orderBy("seq")
    expect = (df.withColumn("rt", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("rm", F.min("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("pv", F.lag("s").over(w))
              .withColumn("rk", F.row_number().over(w)))
    got = sequence.running_total(df, F.col("v"), ["k"], out="rt", width=7)
    got = sequence.running_min(got, F.col("v"), ["k"], out="rm", width=5)
    got = sequence.previous_value(got, "s", ["k"], out="pv", width=3)
    got = sequence.rank_in_order(got, ["k"], out="rk", width=11)
    cols = ["k", "seq", "rt", "rm", "pv", "rk"]
    assert sorted(got.select(*cols).collect()) == sorted(expect.select(*cols).collect())
    ids = sequence.assign_ids(df, spark.createDataFrame([(41,)], "id bigint"), F.col("v") > 0,
                              out="new_id", width=13)
    accepted = sorted((r.seq for r in df.collect() if r.v > 0))
    want = {s: 41 + i + 1 for i, s in enumerate(accepted)}
    assert {r.seq: r.new_id for r in ids.collect() if r.new_id is not None} == want


def test_bulk_load_fills_defaults_and_ids(spark):
    from showroom.sources.sinks import bulk_load
    cars = table(spark, "cars", [car(40)])
    batch = spark.createDataFrame(
        [(3, T0, "X", 2024, None), (1, T0, "Y", 2025, 5)],
        "seq bigint, received_at timestamp, model string, year int, stock_quantity int")
    out = {r.id: r for r in bulk_load(cars, batch, "cars").collect()}
    assert (out[41].model, out[41].stock_quantity, out[41].is_available) == ("Y", 5, True)
    assert (out[42].model, out[42].stock_quantity, out[42].created_at) == ("X", 1, T0)


def test_feed_json_keeps_corrupt_lines(spark, tmp_path):
    from showroom.sources.requests import lead_rows, read_feed_json
    # Made-up feed lines for the test; the last one is deliberately broken.
    path = tmp_path / "feed.json"
    path.write_text('{"seq": 1, "received_at": "2024-01-01T00:00:00Z", "endpoint": "/api/contact", '
                    '"body": "{\\"name\\": \\"A\\"}"}\n{"seq": 2, "endpoint": \n')
    rows = read_feed_json(spark, str(path)).collect()
    good = [r for r in rows if r.seq == 1]
    assert len(good) == 1 and good[0].corrupt_record is None
    assert any(r.corrupt_record is not None for r in rows)
    parsed = lead_rows(read_feed_json(spark, str(path)).filter("corrupt_record IS NULL")).first()
    assert (parsed.kind, parsed.name) == ("contact", "A")


def test_outcomes_do_not_depend_on_partitioning(spark):
    from tests.conftest import data_dir
    root = data_dir("sf0.01")
    raw = spark.read.parquet(f"{root}/admin_requests.parquet")
    cars = spark.read.parquet(f"{root}/cars.parquet")
    custs = spark.read.parquet(f"{root}/customers.parquet")
    orders = spark.read.parquet(f"{root}/car_orders.parquet")

    def run(feed):
        asked = requests_for(routed_requests(feed), "orders", "create", "status", "delete")
        res, settled = arrivals.apply(asked, {"car_orders": orders, "customers": custs, "cars": cars})
        return sorted(res.outcomes.collect()), sorted(arrivals.stock_ledger(settled, cars).collect())
    base = run(raw.coalesce(1))
    shuffled = run(raw.repartition(7, F.xxhash64("path", "seq")))
    assert base == shuffled
