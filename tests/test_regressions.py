"""Faults that ordinary rows do not show."""

from pyspark.sql import functions as F

from showroom.functions.json import parse_object
from showroom.plans import quality
from showroom.sources.tables import Tables


def test_bodies_with_text_after_the_object_are_refused(spark):
    # Made up for the test.
    bodies = ['{"name":"x"}', ' {"a":{"b":[1]}}\n', '{"name":"x"}}', '{"name":"x"} {"name":"y"}', '{"a":1},{"b":2}', "[1]", "{}", "x"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = {r.i for r in rows.filter(parse_object("body").isNotNull()).collect()}
    assert got == {0, 1, 6}


def test_exported_profiles_keep_stored_times(spark, sf001):
    stored = Tables(spark, sf001)
    profiles = quality.export_customer_profiles(spark, sf001)
    assert profiles.select("id", "created_at", "updated_at").exceptAll(
        stored.customers.select("id", "created_at", "updated_at")).count() == 0
    nested = [f.name for f in profiles.schema.fields if f.dataType.typeName() == "array"]
    tables = {r: getattr(stored, r) for r in ("test_drive_requests", "car_orders", "contact_requests")}
    times = None
    for table in tables.values():
        times = table.select("id", "created_at") if times is None else times.unionByName(table.select("id", "created_at"))
    for name in nested:
        rows = profiles.select(F.explode(name).alias("x")).select("x.id", "x.created_at")
        assert rows.count() > 0 and rows.join(times, ["id", "created_at"], "left_anti").count() == 0
