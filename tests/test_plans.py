"""Physical plans of the read jobs: no nested-loop or Cartesian joins, no
Python in read paths, filters and column pruning pushed to the scan."""

import contextlib
import io

import pytest

from showroom.plans import reads

READ_JOBS = [
    "car_overview", "cars_by_model", "order_overview", "monthly_revenue", "revenue_by_model",
    "customer_overview", "active_customers_approx", "test_drives_by_model", "search_cars",
    "car_details", "filter_showroom", "filter_catalog_page", "price_bounds", "list_orders",
    "order_details_wide", "list_test_drives", "test_drive_details_wide", "list_contacts",
    "contact_details_wide", "search_customers", "customer_activity_counts", "customer_summary_view",
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_JOBS)
def test_read_plan_has_no_pairwise_join_or_python(spark, sf001, name):
    text = plan(getattr(reads, name)(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "ArrowEvalPython", "BatchEvalPython"):
        assert bad not in text, (name, bad)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(reads.price_bounds(spark, sf001))
    assert "PushedFilters: [IsNotNull(is_available), EqualTo(is_available,true)]" in text
    assert "ReadSchema: struct<price:decimal(12,2),is_available:boolean>" in text
    text = plan(reads.search_cars(spark, sf001))
    assert "GreaterThanOrEqual(price,5000000.00)" in text and "LessThanOrEqual(price,9000000.00)" in text
    assert "TakeOrderedAndProject" in text


def test_monthly_report_reads_two_columns(spark, sf001):
    text = plan(reads.monthly_revenue(spark, sf001))
    assert "ReadSchema: struct<order_date:date,total_amount:decimal(12,2)>" in text
