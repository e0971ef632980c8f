"""Follow-up jobs against their reference SQL."""

import pytest

from showroom.plans import followup, followup_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["list_page_info", "test_drive_conversion", "backfill_message_customers", "cascade_car_staff_deletes",
                                  "check_upcoming_test_drives", "signup_cohort_funnel", "erase_customer_data"])
def test_job_equals_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same_rows(getattr(followup, name)(spark, root), *duckdb_rows(root, getattr(followup_sql, f"{name.upper()}_SQL")))
