"""All admin requests in one arrival order, against a row-at-a-time model:
outcomes, final tables and the log of changed cells."""

import glob
import json
import os

import pytest

from showroom.plans import admin
from tests import admin_model, model
from tests.conftest import data_dir


def _table(df):
    return {r.id: {k: admin_model.as_logged(v) if k not in ("created_at", "updated_at") else v.timestamp() for k, v in r.asDict().items()}
            for r in df.collect()}


def _expected_table(rows, columns):
    return {i: {k: admin_model.as_logged(row.get(k)) if k not in ("created_at", "updated_at") else row[k].timestamp() for k in columns}
            for i, row in rows.items()}


def _newest(spark, job):
    return max(glob.glob(f"{spark.conf.get('showroom.output.dir')}/{job}/run-*"), key=os.path.getmtime)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_requests_equal_the_model(spark, scale):
    root = data_dir(scale)
    tables = {name: model.load(root, name) for name in admin_model.TABLES.values()}
    want = admin_model.apply_all(tables, model.load(root, "admin_requests"))
    got = admin.apply_admin_requests(spark, root)
    assert {r.seq: (r.outcome, r.id) for r in got.collect()} == want.outcomes
    run = _newest(spark, "apply_admin_requests")
    for name, rows in want.tables.items():
        table = spark.read.parquet(f"{run}/tables/{name}")
        assert _table(table) == _expected_table(rows, table.columns), name

    log = admin.log_admin_changes(spark, root)
    assert sorted(map(tuple, log.collect()), key=str) == sorted(want.log, key=str)
    before = spark.read.parquet(f"{root}/activity_logs.parquet")
    added = spark.read.parquet(f"{_newest(spark, 'log_admin_changes')}/tables/activity_logs").filter(f"id > {before.agg({'id': 'max'}).first()[0]}")
    accepted = {seq for seq, (outcome, _) in want.outcomes.items() if outcome == "ok"}
    assert added.count() == len(accepted) and added.select("id").distinct().count() == len(accepted)


def _made_up(spark, tmp_path, cars, customers, orders, requests):
    """A folder with these few rows, made up for the test."""
    import datetime as dt

    from showroom.sources.tables import ALL_SCHEMAS
    now = dt.datetime(2024, 1, 1)
    blank = {"created_at": now, "updated_at": now, "received_at": now}
    tables = {"cars": cars, "customers": customers, "car_orders": orders, "test_drive_requests": [], "contact_requests": [], "activity_logs": [],
              "admin_requests": [{"seq": i, "method": m, "path": p, "body": b if b is None else json.dumps(b)} for i, (m, p, b) in enumerate(requests, 1)]}
    for name, rows in tables.items():
        schema = ALL_SCHEMAS[name]
        spark.createDataFrame([tuple((blank | row).get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return {name: [dict.fromkeys(ALL_SCHEMAS[name].names) | blank | row for row in tables[name]] for name in admin_model.TABLES.values()}, [
        r | blank for r in tables["admin_requests"]]


def test_requests_that_hang_on_each_other(spark, tmp_path):
    order = {"customerId": 1, "carId": 1, "orderDate": "2024-01-05", "totalAmount": 10}
    person = {"name": "A", "email": "a@b.cd", "phone": "+7 900 000 00 01"}
    requests = []
    for i in range(4):  # one unit, placed and cancelled in turn, and asked for in between
        requests += [("POST", "/api/orders", order), ("POST", "/api/orders", order), ("PUT", f"/api/orders/{11 + i}/status", {"status": "cancelled"})]
    requests += [
        ("PUT", "/api/cars/1", {"stock_quantity": 2}), ("POST", "/api/orders", order), ("DELETE", "/api/cars/1", None), ("POST", "/api/orders", order),
        ("PUT", "/api/cars/1", {"is_available": True}), ("POST", "/api/orders", order | {"totalAmount": "x"}), ("POST", "/api/orders", order | {"customerId": 3}),
        ("POST", "/api/customers", person), ("POST", "/api/orders", order | {"customerId": 3}), ("DELETE", "/api/customers/3", None),
        ("DELETE", "/api/orders/16", None), ("DELETE", "/api/customers/3", None), ("DELETE", "/api/customers/3", None), ("POST", "/api/customers", person),
        ("PUT", "/api/customers/1", {"email": ""}), ("PUT", "/api/customers/2", {"email": ""}), ("PUT", "/api/customers/1", {"email": "new@b.cd"}),
        ("PUT", "/api/customers/2", {"email": ""}), ("PUT", "/api/customers/4", {"email": "one@b.cd", "phone": None}), ("DELETE", "/api/orders/10", None)]
    customers = [{"id": i, "name": "N", "email": f"{name}@b.cd", "phone": f"+7 900 111 00 0{i}"} for i, name in ((1, "one"), (2, "two"))]
    tables, asked = _made_up(spark, tmp_path, [{"id": 1, "stock_quantity": 1, "is_available": True}], customers,
                             [{"id": 10, "customer_id": 2, "car_id": 1, "status": "delivered"}], requests)
    want = admin_model.apply_all(tables, asked)
    got = admin.log_admin_changes(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want.log, key=str)
    assert {o for o, _ in want.outcomes.values()} >= {"ok", "out_of_stock", "car_unavailable", "constraint", "customer_not_found", "has_dependents",
                                                      "not_found", "duplicate", "delivered"}
