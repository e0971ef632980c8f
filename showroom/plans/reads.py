"""Read jobs: reports, catalog listings and joined views over the stored tables.

Each job takes a Spark session and the folder holding the tables, and returns
a lazy DataFrame. Parameters default to the dashboard's standard views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators import catalog, enrich, reports
from showroom.session import configure
from showroom.sources.tables import Tables

REPORT_AS_OF = "2024-07-01 00:00:00"


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(configure(spark), root)


# Reports


def car_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.car_overview(_tables(spark, root).cars)


def cars_by_model(spark: SparkSession, root: str) -> DataFrame:
    return reports.cars_by_model(_tables(spark, root).cars)


def cars_by_color(spark: SparkSession, root: str) -> DataFrame:
    return reports.cars_by_color(_tables(spark, root).cars)


def order_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_overview(_tables(spark, root).car_orders)


def monthly_revenue(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return reports.monthly_revenue(_tables(spark, root).car_orders, as_of)


def revenue_by_model(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.revenue_by_model(t.car_orders, t.cars)


def customer_overview(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return reports.customer_overview(t.customers, t.test_drive_requests, t.car_orders,
                                     t.contact_requests, as_of)


def active_customers_approx(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return reports.active_customers_approx(t.customers, t.test_drive_requests, t.car_orders,
                                           t.contact_requests, as_of)


def monthly_signups(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return reports.monthly_signups(_tables(spark, root).customers, as_of)


def test_drive_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.test_drive_overview(_tables(spark, root).test_drive_requests)


def daily_test_drives(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return reports.daily_test_drives(_tables(spark, root).test_drive_requests, as_of)


def test_drives_by_model(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.test_drives_by_model(t.test_drive_requests, t.cars)


def test_drive_stats_by_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.test_drive_stats_by_day(_tables(spark, root).test_drive_requests)


def contact_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.contact_overview(_tables(spark, root).contact_requests)


def daily_contacts(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return reports.daily_contacts(_tables(spark, root).contact_requests, as_of)


def monthly_contacts(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return reports.monthly_contacts(_tables(spark, root).contact_requests, as_of)


# Catalog

SEARCH = dict(model="k5", min_price=5000000, max_price=9000000, sort_by="price_asc",
              limit=50, offset=0)


def search_cars(spark: SparkSession, root: str, **params) -> DataFrame:
    return catalog.search_cars(_tables(spark, root).cars, **{**SEARCH, **params})


def search_cars_page_info(spark: SparkSession, root: str, **params) -> DataFrame:
    p = {**SEARCH, **params}
    p.pop("sort_by", None)
    return catalog.search_cars_page_info(_tables(spark, root).cars, **p)


def car_details(spark: SparkSession, root: str) -> DataFrame:
    """Details of every car that a booking names."""
    t = _tables(spark, root)
    ids = t.test_drive_requests.select("car_id").filter(F.col("car_id").isNotNull()).distinct()
    return catalog.car_details(t.cars, ids)


def car_catalog_view(spark: SparkSession, root: str) -> DataFrame:
    return catalog.car_catalog(_tables(spark, root).cars)


def filter_showroom(spark: SparkSession, root: str, price_band: str = "5000000-9000000",
                    model_text: str = "K5", sort_by: str = "stock", shown: int = 6) -> DataFrame:
    return catalog.filter_showroom(_tables(spark, root).cars, price_band=price_band,
                                   model_text=model_text, only_available=True,
                                   sort_by=sort_by, shown=shown)


def filter_catalog_page(spark: SparkSession, root: str, min_price=4000000, max_price=10000000,
                        models=("K5", "K9"), brand_prefix: str = "Vetra ",
                        sort_by: str = "available_desc", pages: int = 1) -> DataFrame:
    return catalog.filter_catalog_page(_tables(spark, root).cars, min_price, max_price, models,
                                       brand_prefix, None, True, sort_by, pages)


def featured_cars(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return catalog.featured_cars(_tables(spark, root).cars, k)


def price_bounds(spark: SparkSession, root: str) -> DataFrame:
    return catalog.price_bounds(_tables(spark, root).cars)


# Joined views


def list_orders(spark: SparkSession, root: str, **params) -> DataFrame:
    t = _tables(spark, root)
    return enrich.list_orders(t.car_orders, t.customers, t.cars, **params)


def order_details_wide(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return enrich.order_details_wide(t.car_orders, t.customers, t.cars)


def list_test_drives(spark: SparkSession, root: str, status: str = "pending", **params) -> DataFrame:
    t = _tables(spark, root)
    return enrich.list_test_drives(t.test_drive_requests, t.customers, t.cars, status=status, **params)


def test_drive_details_wide(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return enrich.test_drive_details_wide(t.test_drive_requests, t.customers, t.cars)


def list_contacts(spark: SparkSession, root: str, status: str = "new", **params) -> DataFrame:
    t = _tables(spark, root)
    return enrich.list_contacts(t.contact_requests, t.customers, status=status, **params)


def contact_details_wide(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return enrich.contact_details_wide(t.contact_requests, t.customers)


def search_customers(spark: SparkSession, root: str, search: str = "mail.test", **params) -> DataFrame:
    t = _tables(spark, root)
    return enrich.search_customers(t.customers, t.test_drive_requests, t.car_orders,
                                   search=search, **params)


def customer_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return enrich.customer_activity_counts(t.customers, t.test_drive_requests, t.car_orders)


def customer_summary_view(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return enrich.customer_summary(t.customers, t.test_drive_requests, t.car_orders)


def payment_overview(spark: SparkSession, root: str) -> DataFrame:
    """Orders per payment status (pending, partial, paid)."""
    return reports.payment_overview(_tables(spark, root).car_orders)


def active_customers(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Exact number of customers with a booking, order or message in the last 30 days."""
    t = _tables(spark, root)
    return reports.active_customers(t.customers, t.test_drive_requests, t.car_orders,
                                    t.contact_requests, as_of)


def orders_page_info(spark: SparkSession, root: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """The paging block of the order list: counted on orders alone, without joins."""
    return catalog.page_info(_tables(spark, root).car_orders, limit, offset)


def customer_true_counts(spark: SparkSession, root: str) -> DataFrame:
    """The customer summary with true booking and order counts (no fan-out)."""
    t = _tables(spark, root)
    return enrich.customer_summary(t.customers, t.test_drive_requests, t.car_orders, fan_out=False)
