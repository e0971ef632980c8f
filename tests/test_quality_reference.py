"""Data-quality jobs against their reference SQL, on clean and on odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from showroom.plans import quality, quality_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

JOBS = ["check_column_rules", "check_unique_keys", "check_foreign_keys", "audit_data_quality",
        "load_snapshots", "cascade_customer_deletes"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_quality_job_matches_reference(spark, name, scale):
    root = data_dir(scale)
    df = getattr(quality, name)(spark, root)
    cols, rows = duckdb_rows(root, getattr(quality_sql, name.upper() + "_SQL"))
    assert_same_rows(df, cols, rows)
