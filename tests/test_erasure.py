"""Erased customer data and unpacked requests, on stored tables and on rows made up for the tests."""

import datetime as dt
import glob
import json
import os

import pytest

from showroom.operators import erasure
from showroom.operators.followup import unpack_typed_requests, upcoming_problems
from showroom.plans import followup
from showroom.sources.tables import ALL_SCHEMAS
from tests import model
from tests.conftest import data_dir

SEARCHED = ("customers", "test_drive_requests", "contact_requests", "car_orders", "activity_logs", "lead_submissions", "admin_requests")


def _run_folder(spark, job):
    return max(glob.glob(f"{spark.conf.get('showroom.output.dir')}/{job}/run-*"), key=os.path.getmtime)


def _check_tables(spark, root, traces):
    """Nothing of the persons is left, and everything else is as it was."""
    run = _run_folder(spark, "erase_customer_data")
    persons = {r["id"]: r for r in model.load(root, "customers") if r["id"] in {t.customer_id for t in traces}}
    for name in SEARCHED:
        key = "seq" if "seq" in ALL_SCHEMAS[name].names else "id"
        before = spark.read.parquet(f"{root}/{name}.parquet").select(*ALL_SCHEMAS[name].names).collect()
        after = spark.read.parquet(f"{run}/tables/{name}").collect()
        touched = {t.id for t in traces if t.table_name == name}
        referred = {(t.id, t.customer_id) for t in traces if t.table_name == name and t.by_reference}
        texts = [f.name for f in ALL_SCHEMAS[name] if f.dataType.simpleString() == "string"]
        rest = [c for c in ALL_SCHEMAS[name].names if c not in texts]
        assert sorted(repr([r[c] for c in rest]) for r in before) == sorted(repr([r[c] for c in rest]) for r in after)
        assert sorted(repr(r) for r in before if r[key] not in touched) == sorted(repr(r) for r in after if r[key] not in touched)
        for row in after:
            held = "\x01".join(row[c] or "" for c in texts)
            for i, person in persons.items():
                assert not person["email"] or person["email"].lower() not in held.lower()
                assert not person["phone"] or person["phone"] not in held
                if (row[key], i) in referred:
                    assert not any(person[c] and person[c] in held for c in ("name", "address"))
        if name == "customers":
            assert len({r.email for r in after}) == len({r.email for r in before})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_persons_are_erased(spark, scale):
    root = data_dir(scale)
    traces = followup.erase_customer_data(spark, root).collect()
    assert any(t.by_value and not t.by_reference for t in traces)
    _check_tables(spark, root, traces)


def test_values_are_found_anywhere_in_a_text(spark, tmp_path):
    now = dt.datetime(2024, 1, 1)
    people = [(1, "Ann", "+70000000001", "ann@x.ru"), (2, "Joann", "0000000001", "joann@x.ru"), (3, "Odd", "no phone", "no address"),
              (4, "Two", "", "a@b@c"), (5, "Kept", "+70000000009", "kept@x.ru")]
    rows = {
        "customers": [{"id": i, "name": n, "phone": p, "email": e, "address": f"{n} street"} for i, n, p, e in people],
        "contact_requests": [{"id": i, "name": "N", "phone": "-", "email": "-", "message": m} for i, m in enumerate((
            "write to JOANN@X.RUssia", "xxann@x.ru@x.ru", "call9+700000000011", "00000000010000000001", "there is No Address or no phones",
            "A@b@C@", "kept@x.ru", "", "я" * 3000 + "ann@X.ru" + "я" * 3000, None), 1)],
        "car_orders": [{"id": 1, "customer_id": 1, "notes": "for Ann, Ann street"}, {"id": 2, "customer_id": 5, "notes": "for Ann"}],
        "admin_requests": [{"seq": i, "method": "DELETE", "path": f"/api/customers/{i}"} for i in (1, 2, 3, 4, 99)]}
    for name in SEARCHED:
        schema = ALL_SCHEMAS[name]
        blank = {"created_at": now, "updated_at": now, "received_at": now}
        spark.createDataFrame([tuple((blank | r).get(c) for c in schema.names) for r in rows.get(name, [])], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    traces = followup.erase_customer_data(spark, str(tmp_path)).collect()
    spots = {(t.id, t.customer_id) for t in traces if t.table_name == "contact_requests"}
    assert spots == {(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (4, 2), (5, 3), (6, 4), (9, 1)}
    assert {(t.id, t.customer_id) for t in traces if t.table_name == "car_orders"} == {(1, 1)}
    _check_tables(spark, str(tmp_path), traces)


def _expected_request(message):
    try:
        body = json.loads(message)
    except (TypeError, ValueError):
        return None
    return body if isinstance(body, dict) and body.get("type") is not None else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_typed_requests(spark, scale):
    root = data_dir(scale)
    expected = {r["id"]: (r["status"], found) for r in model.load(root, "contact_requests") if (found := _expected_request(r["message"]))}
    got = followup.unpack_typed_requests(spark, root).collect()
    assert expected and {r.id: (r.status, {"type": r.type, "message": r.request_text} | json.loads(r.details_json)) for r in got} == {
        i: (status, {"message": None} | body) for i, (status, body) in expected.items()}


def test_odd_request_messages(spark):
    messages = ['{"type":"credit"}', '{"type":null,"a":1}', '{"a":{"type":"x"}}', '["type"]', 'a "type"', '{"type":"x","message":""}', None,
                '{"type":1.50,"message":{"b":[1,null]},"n":null,"deep":{"k":[1,{"z":null}]}}', '{"type":" X ","message":null}', '{"type":"x"} {}',
                '{"\\u0074ype":"y","message":true}']
    rows = [(i, None, m, "new", dt.datetime(2024, 1, 1)) for i, m in enumerate(messages)]
    got = unpack_typed_requests(spark.createDataFrame(rows, "id long, customer_id long, message string, status string, created_at timestamp"))
    assert {r.id: (r.type, r.request_text, json.loads(r.details_json)) for r in got.collect()} == {
        0: ("credit", None, {}), 5: ("x", "", {}), 7: ("1.50", '{"b":[1,null]}', {"n": None, "deep": {"k": [1, {"z": None}]}}),
        8: (" X ", None, {}), 10: ("y", "true", {})}


def test_units_go_to_the_earliest_bookings(spark):
    day, at = dt.date(2024, 7, 1), dt.datetime(2024, 6, 1)
    rows = [(i, None, car, day, time, status, at - dt.timedelta(days=i % 2)) for i, car, time, status in (
        (1, 1, "10:00", "pending"), (2, 1, "10:00", "confirmed"), (3, 1, "10:00", "pending"), (4, 1, "10:00", "cancelled"),
        (5, 1, "11:00", "pending"), (6, 2, "10:00", "pending"), (7, 3, "10:00", "pending"), (8, 9, "10:00", "pending"), (9, None, "10:00", "pending"))]
    bookings = spark.createDataFrame(rows, "id long, customer_id long, car_id long, preferred_date date, preferred_time string, status string, created_at timestamp")
    cars = spark.createDataFrame([(1, True, 2), (2, None, 1), (3, True, None)], "id long, is_available boolean, stock_quantity int")
    assert {r.id: r.problem for r in upcoming_problems(bookings, cars, "2024-07-01").collect()} == {
        2: "overbooked", 6: "retired", 7: "no_stock", 8: "no_car"}


def test_phones_of_all_lengths_are_found_in_one_search(spark):
    # Phones made up for the test.
    values = spark.createDataFrame([(1, "phone", "123"), (2, "phone", "2345"), (3, "phone", "9 8")], "customer_id long, kind string, value string")
    assert len(erasure._cutters(values)) == 1
    rows = spark.createDataFrame([(7, "a123456 9 8 7"), (8, "12 34 98")], "id long, note string")
    found = erasure.find_values({"notes": rows}, {"notes": "id"}, values).collect()
    assert {(r.id, r.customer_id, r.text) for r in found} == {(7, 1, "123"), (7, 2, "2345"), (7, 3, "9 8")}
