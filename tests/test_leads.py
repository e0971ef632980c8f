"""Lead parsing, validation and cleaning: reference SQL on the tables, plus
hand-made edge cases."""

import json

import pytest
from pyspark.sql import functions as F

from showroom.operators import leads as ops
from showroom.sources import requests as feeds


def _submissions(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "2024-01-01 00:00:00", ep, body) for i, (ep, body) in enumerate(rows)],
        "seq bigint, received_at string, endpoint string, body string",
    ).withColumn("received_at", F.to_timestamp("received_at"))


def _outcomes(spark, rows):
    df = ops.validate_leads(feeds.lead_rows(_submissions(spark, rows)))
    return [r.outcome for r in df.orderBy("seq").collect()]


def _contact(**kw):
    # Made-up contact form bodies for the test.
    body = {"name": "Анна", "phone": "+7 900 123-45-67", "email": "a@b.c", "message": "hi"}
    body.update(kw)
    return ("/api/contact", json.dumps({k: v for k, v in body.items() if v is not ...}))


def test_email_formats(spark):
    rows = [_contact(email="a@b.c"), _contact(email="a@b"), _contact(email="a@b.c\n"),
            _contact(email="a x@b.c")]
    assert _outcomes(spark, rows) == ["ok", "bad_email", "bad_email", "bad_email"]


def test_phone_formats_and_falsy_fields(spark):
    rows = [_contact(phone="----------"), _contact(phone="+123456789"), _contact(phone=0),
            _contact(message=False), _contact(message="0"), _contact(name=...),
            _contact(email="bad", phone="1")]
    assert _outcomes(spark, rows) == ["ok", "bad_phone", "missing_field", "missing_field", "ok",
                                      "missing_field", "bad_email"]


def test_typed_request_checks_phone_before_email(spark):
    body = {"type": "credit", "name": "x", "phone": "1", "email": "bad"}
    rows = [("/api/requests", json.dumps(body)),
            ("/api/requests", json.dumps({**body, "type": "Credit"})),
            ("/api/other", json.dumps(body)),
            ("/api/contact", '{"name": "x", "phone": '),
            ("/api/contact", '[1, 2]')]
    assert _outcomes(spark, rows) == ["bad_phone", "bad_type", "unknown_endpoint", "malformed",
                                      "malformed"]


def test_parse_keeps_json_text_and_drops_repeats(spark):
    body = json.dumps({"name": " x ", "carId": 0, "notes": True, "data": {"a": [1, 2]}})
    df = _submissions(spark, [("/api/test-drive", body)])
    parsed = feeds.parse_lead_submissions(df.unionByName(df)).collect()
    assert len(parsed) == 1
    r = parsed[0]
    assert (r.name, r.car_id_text, r.notes, r.malformed) == (" x ", "0", "true", False)
    assert json.loads(r.data_json) == {"a": [1, 2]}


def test_normalize_car_id_and_notes(spark):
    def td(car, notes):
        # Made-up booking form bodies for the test.
        return ("/api/test-drive", json.dumps({"name": " Ann ", "carId": car, "notes": notes}))
    rows = [td("12abc", " 　"), td(" -3", "n"), td("abc", None), td(0, "x"), td("0012", "y")]
    out = ops.normalize_test_drive_leads(feeds.lead_rows(_submissions(spark, rows)))
    got = [(r.name, r.car_id, r.notes) for r in out.orderBy("seq").collect()]
    assert got == [("Ann", 12, None), ("Ann", -3, "n"), ("Ann", None, None), ("Ann", None, "x"),
                   ("Ann", 12, "y")]
