"""Each job with a reference SQL statement returns the same rows as DuckDB over the same tables."""

import os

import pytest

from compare import assert_same_rows, duckdb_rows
from velopanel import jobs
from velopanel.plans import sql

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(sql.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.exists(os.path.join(root, "station_snapshots.parquet")):
        pytest.skip(f"no tables at {root}")
    got = getattr(jobs, name)(spark, root)
    assert_same_rows(got, duckdb_rows(root, sql.REFERENCE_SQL[name]))
