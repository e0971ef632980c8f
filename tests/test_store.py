"""Loading all tables into an empty store, against a row-at-a-time model."""

import glob
import json
import os
from collections import Counter

import pytest

from showroom.operators import store
from showroom.operators.quality import ALLOWED_VALUES, COLUMN_RULES, FOREIGN_KEYS, UNIQUE_KEYS
from showroom.plans import quality
from showroom.sources.tables import STORED_TABLES, TABLE_SCHEMAS
from tests import model
from tests.conftest import data_dir


def _broken(name, row):
    for column, required, limit in COLUMN_RULES[name]:
        value, allowed = row[column], ALLOWED_VALUES.get((name, column))
        if value is None and required or value is not None and (limit and len(value) > limit or allowed and value not in allowed):
            return True
    return False


def _expected(tables):
    """Outcomes and new ids, and the new tables."""
    rows = {name: list({repr(r): r for r in found}.values()) for name, found in tables.items()}
    outcome, new = {}, {}
    for name in ("customers", "cars", "staff_accounts", "test_drive_requests", "contact_requests", "car_orders", "activity_logs"):
        held = {c: Counter(r[c] for r in rows[name] if r[c] is not None) for c in UNIQUE_KEYS[name]}
        for r in rows[name]:
            if _broken(name, r):
                found = "bad_column"
            elif any(held[c][r[c]] > 1 for c in held):
                found = "repeated_key"
            elif any(r[c] is not None and outcome.get((parent, r[c])) != "loaded" for child, c, parent in FOREIGN_KEYS if child == name):
                found = "orphan"
            else:
                found = "loaded"
            outcome[name, r["id"]] = min(found, outcome.get((name, r["id"]), found), key=["bad_column", "repeated_key", "orphan", "loaded"].index)
        loaded = sorted(i for (t, i), o in outcome.items() if t == name and o == "loaded")
        new |= {(name, i): k for k, i in enumerate(loaded, 1)}
    whole = {}
    for name, found in rows.items():
        whole[name] = {}
        for r in found:
            if outcome[name, r["id"]] == "loaded":
                moved = {"id": new[name, r["id"]]} | {c: new.get((parent, r[c])) for child, c, parent in FOREIGN_KEYS if child == name}
                if name == "activity_logs":
                    moved["record_id"] = new.get(({"orders": "car_orders"}.get(r["table_name"], r["table_name"]), r["record_id"]))
                whole[name][moved["id"]] = r | moved
    return {key: (o, new.get(key)) for key, o in outcome.items()}, whole


def _plain(row):
    return {k: v.timestamp() if hasattr(v, "timestamp") else v for k, v in row.items()}


def _check(spark, root):
    tables = {name: model.load(root, name) for name in STORED_TABLES}
    outcomes, whole = _expected(tables)
    got = quality.bulk_load_store(spark, root).collect()
    assert {(r.table_name, r.old_id): (r.outcome, r.new_id) for r in got} == outcomes and len(got) == len(outcomes)
    run = max(glob.glob(f"{spark.conf.get('showroom.output.dir')}/bulk_load_store/run-*"), key=os.path.getmtime)
    for name, rows in whole.items():
        stored = spark.read.parquet(f"{run}/tables/{name}").collect()
        assert len(stored) == len(rows) and {r.id: _plain(r.asDict()) for r in stored} == {i: _plain(r) for i, r in rows.items()}, name
    refused = spark.read.parquet(f"{run}/quarantine").collect()
    assert {(r.table_name, r.old_id, r.reason) for r in refused} == {(*key, o) for key, (o, _) in outcomes.items() if o != "loaded"}
    assert all(json.loads(r.row)["id"] == r.old_id for r in refused)
    return {o for o, _ in outcomes.values()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables(spark, scale):
    assert "loaded" in _check(spark, data_dir(scale))


def test_refusals_reach_the_rows_that_refer_to_them(spark, tmp_path):
    # A few rows made up for the test; ids are far apart.
    import datetime as dt
    now, far = dt.datetime(2024, 1, 1), 1 << 50
    person = {"name": "N", "phone": "1", "email": "a@b.cd"}
    rows = {
        "customers": [person | {"id": far}, person | {"id": 5, "phone": "2", "email": "x"}, person | {"id": 6, "phone": "3", "email": "x"},
                      person | {"id": 7, "phone": "4", "email": None}, person | {"id": 9, "phone": "5", "email": "y"}],
        "contact_requests": [person | {"id": i, "customer_id": c, "message": "m", "status": s} for i, c, s in (
            (1, far, "new"), (2, 5, "new"), (3, 7, "new"), (4, None, "new"), (5, 8, "new"), (6, 5, "odd"), (far, 9, "new"), (far, 9, "new"))],
        "activity_logs": [{"id": i, "action": "A", "table_name": t, "record_id": r} for i, t, r in (
            (1, "customers", far), (2, "customers", 5), (3, "orders", 1), (4, None, 1), (5, "contact_requests", far), (6, "activity_logs", 1))]}
    for name, schema in TABLE_SCHEMAS.items():
        blank = {"created_at": now, "updated_at": now}
        spark.createDataFrame([tuple((blank | r).get(c) for c in schema.names) for r in rows.get(name, [])], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert _check(spark, str(tmp_path)) == {"loaded", "bad_column", "repeated_key", "orphan"}


def test_few_repeats_leave_the_rows_in_place(spark):
    rows = spark.range(2000).selectExpr("id % 1990 AS id", "repeat('x', 100) AS text")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")  # more than ten ids take, less than all
    try:
        once = store.without_copies(rows)
        plan = once._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert once.count() == 1990 and "SortMergeJoin" not in plan
