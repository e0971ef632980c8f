"""Change batches, the order ledger and customer matching against a
row-at-a-time model applied in seq order, on clean and on odd tables."""

import pytest
from pyspark.sql import functions as F

from showroom.plans import admin, intake
from tests import model
from tests.conftest import data_dir

KINDS = ["add_cars", "patch_cars", "retire_cars", "add_customers", "patch_customers",
         "delete_customers", "set_payment_status", "set_delivery_date", "set_test_drive_status",
         "delete_test_drives", "set_contact_status", "answer_contacts", "delete_contacts"]


def _outcomes(df):
    return {r.seq: (r.outcome, r.id) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", KINDS)
def test_change_batch_matches_model(spark, name, scale):
    root = data_dir(scale)
    got = _outcomes(getattr(admin, name)(spark, root))
    want = getattr(model, name)(root)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,kinds", [("place_orders", {"create"}), ("set_order_status", {"status"}),
                                        ("delete_orders", {"delete"})])
def test_order_batch_matches_model(spark, name, kinds, scale):
    root = data_dir(scale)
    got = _outcomes(getattr(admin, name)(spark, root))
    want, _ = model.orders_model(root, kinds)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_ledger_matches_model(spark, scale):
    root = data_dir(scale)
    got = {r.id: (r.stock_before, r.units_taken, r.units_returned, r.stock_after)
           for r in admin.stock_ledger(spark, root).collect()}
    _, want = model.orders_model(root, {"create", "status", "delete"})
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_matching_matches_model(spark, scale):
    root = data_dir(scale)
    resolved = intake.resolve_lead_customers(spark, root)
    got = {r.seq: (r.outcome, r.customer_id) for r in resolved.collect()}
    parsed = spark.read.parquet(f"{root}/lead_submissions.parquet").dropDuplicates(["seq"])
    from showroom.sources.requests import parse_lead_submissions
    leads = (parse_lead_submissions(parsed).join(resolved.select("seq"), "seq", "left_semi")
             .select("seq", "name", "email", "phone").collect())
    want = model.resolve_model(root, [r.asDict() for r in leads])
    assert got == want
    assert len(got) > 100 and {o for o, _ in got.values()} >= {"created", "matched"}
