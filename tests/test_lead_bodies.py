"""Lead bodies as the intake endpoints read them. All bodies are made up for the test."""

import datetime as dt
import json

import pytest

from showroom.operators import sequence
from showroom.operators.intake import data_entries, run_intake, typed_message_json
from showroom.sources.requests import lead_rows, parse_lead_submissions
from showroom.sources.tables import TABLE_SCHEMAS

NOW = dt.datetime(2024, 1, 1)
PERSON = {"name": "A", "phone": "+7 900 000 00 00", "email": "a@b.cd"}


def _feed(spark, bodies, endpoint="/api/requests"):
    return spark.createDataFrame([(i, NOW, endpoint, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)],
                                 "seq long, received_at timestamp, endpoint string, body string")


def test_only_whole_objects_are_bodies(spark):
    good = ['{}', ' {"name":"]}"} ', '{"name":"a","data":{"b":[1,{}]}}', '{"name":"\\"}"}']
    bad = ['{"n":"x"}]}', '{"a":1}] junk }', '{"a":1},{"b":2}', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1', '[{"a":1}]', '1', '{"a":1},"b":{}', '']
    found = parse_lead_submissions(_feed(spark, good + bad)).orderBy("seq").collect()
    assert [r.malformed for r in found] == [False] * len(good) + [True] * len(bad)


def test_numbers_keep_their_spelling(spark):
    body = '{"name": 1.10, "phone":1e2,"email" : -0.50, "message":"1.10 \\" 7", "type":true, "carId":12, "notes":0, "data":{"name":3.0}}'
    row = parse_lead_submissions(_feed(spark, [body])).first()
    assert (row.name, row.phone, row.email, row.message, row.type, row.car_id_text, row.notes) == (
        "1.10", "1e2", "-0.50", '1.10 " 7', "true", "12", "0")


@pytest.mark.parametrize("more, stored", [
    ({"message": None}, {"type": "credit", "message": None}), ({"message": ""}, {"type": "credit", "message": ""}), ({}, {"type": "credit"}),
    ({"data": "añ🙂"}, {"type": "credit", "0": "a", "1": "ñ", "2": "🙂"}), ({"data": [1, {"a": None}, "x"]}, {"type": "credit", "0": 1, "1": {"a": None}, "2": "x"}),
    ({"data": 5}, {"type": "credit"}), ({"data": True, "message": "m"}, {"type": "credit", "message": "m"}),
    ({"data": {"type": "own", "message": "lost", "b": None}, "message": "kept"}, {"type": "own", "b": None, "message": "kept"})])
def test_text_of_typed_requests(spark, more, stored):
    rows = lead_rows(_feed(spark, [PERSON | {"type": "credit"} | more]))
    assert json.loads(rows.select(typed_message_json(rows["v"]).alias("text")).first().text) == stored
    entries = rows.select(data_entries(rows["v"]).alias("found")).first().found
    assert len(entries or []) == (len(more["data"]) if isinstance(more.get("data"), (str, list, dict)) else 0)


def test_car_ids_with_signs_and_spaces(spark):
    ids = [12, "12", " 12", "+12", "12 ", "12abc", "x", 13]
    feed = _feed(spark, [PERSON | {"preferredDate": "2024-02-01", "preferredTime": "10:00", "carId": i} for i in ids], "/api/test-drive")
    feed = feed.unionByName(_feed(spark, [PERSON], "/api/other").selectExpr("seq + 100 AS seq", "received_at", "endpoint", "body"))

    def empty(name):
        return spark.createDataFrame([], TABLE_SCHEMAS[name])

    cars = spark.createDataFrame([tuple({"id": 12, "model": "M"}.get(c) for c in TABLE_SCHEMAS["cars"].names)], TABLE_SCHEMAS["cars"])
    result = run_intake(lead_rows(feed), empty("customers"), cars, empty("contact_requests"), empty("test_drive_requests"), ("test_drive", "unknown"))
    assert [r.outcome for r in result.outcomes.orderBy("seq").collect()] == ["ok"] * 5 + ["constraint", "bad_car_id", "car_not_found", "unknown_endpoint"]


def test_record_ids_are_ranked_without_texts(spark, monkeypatch):
    ranked, running_total = [], sequence.running_total
    monkeypatch.setattr(sequence, "running_total", lambda df, *args, **more: ranked.append(df.columns) or running_total(df, *args, **more))
    feed = _feed(spark, [PERSON | {"type": "credit", "data": {"sum": 5}}])
    stored = [spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in ("customers", "cars", "contact_requests", "test_drive_requests")]
    result = run_intake(lead_rows(feed), *stored)
    assert [(r.record_id, "  • sum: 5" in r.notice) for r in result.notices.collect()] == [(1, True)]
    assert ranked and not any({"message", "name"} & set(columns) for columns in ranked)
