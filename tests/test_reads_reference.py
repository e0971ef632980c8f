"""Read jobs against their reference SQL on the sf0.01 tables."""

import pytest

from showroom.plans import reads, reads_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    "car_overview", "cars_by_model", "cars_by_color", "order_overview", "monthly_revenue",
    "revenue_by_model", "customer_overview", "monthly_signups", "test_drive_overview",
    "daily_test_drives", "test_drives_by_model", "test_drive_stats_by_day", "contact_overview",
    "daily_contacts", "monthly_contacts", "search_cars", "search_cars_page_info", "car_details",
    "car_catalog_view", "filter_showroom", "filter_catalog_page", "featured_cars", "price_bounds",
    "list_orders", "order_details_wide", "list_test_drives", "test_drive_details_wide",
    "list_contacts", "contact_details_wide", "search_customers", "customer_activity_counts",
    "customer_summary_view", "payment_overview", "active_customers", "orders_page_info",
    "customer_true_counts",
]


@pytest.mark.parametrize("name", CASES)
def test_read_job_matches_reference(spark, sf001, name):
    df = getattr(reads, name)(spark, sf001)
    cols, rows = duckdb_rows(sf001, getattr(reads_sql, name.upper() + "_SQL"))
    assert_same_rows(df, cols, rows)


def test_newest_first_lists_are_ordered(spark, sf001):
    rows = reads.list_orders(spark, sf001).collect()
    keys = [(r.created_at, r.id) for r in rows]
    assert keys == sorted(keys, reverse=True)
    rows = reads.filter_showroom(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_active_estimate_within_two_percent(spark, sf001):
    exact = reads.customer_overview(spark, sf001).first().active_customers
    est = reads.active_customers_approx(spark, sf001).first().active_customers_estimate
    assert abs(est - exact) <= 0.02 * exact
