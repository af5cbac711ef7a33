"""Landing, bronze loading, silver merges and the daily job."""

from __future__ import annotations

import pytest

from adlake.plans import etl
from tests.oracle import assert_same_rows, duckdb_over

NAMES = [
    "land_json_batches", "load_bronze_incremental", "bronze_schema_evolution", "refresh_silver",
    "run_daily_etl", "resume_interrupted_run", "upsert_silver_impressions", "upsert_null_safe",
    "refresh_change_summary",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, small_dir, name):
    query = getattr(etl, f"{name}_query")
    sql = getattr(etl, f"{name.upper()}_SQL")
    assert_same_rows(query(spark, small_dir), duckdb_over(small_dir), sql)
