"""Silver from new files, versions and lasting names, against SQL over the same tables and by scenario."""

from __future__ import annotations

import json

import pytest

from adlake.plans import lake_tables
from adlake.plans.etl import Lake, load_all, refresh_silver
from tests.oracle import assert_same_rows, duckdb_over

NAMES = ["refresh_silver_from_new_files", "silver_table_versions", "create_layer_tables"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    query = getattr(lake_tables, f"{name}_query")
    assert_same_rows(query(spark, data_dir), duckdb_over(data_dir), getattr(lake_tables, f"{name.upper()}_SQL"))


def land(lake: Lake, name: str, *rows: dict) -> None:
    with open(f"{lake.landing}/{name}", "w") as file:
        file.writelines(json.dumps(r) + "\n" for r in rows)


def test_bronze_names_gain_columns_and_follow_loads(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), schemas="growing_")
    (tmp_path / "landing").mkdir()
    lake.create_tables()
    other = spark.newSession()
    assert other.table("growing_bronze.clicks").columns == ["id", "landing_file"]
    for day, row in enumerate(({"id": 1, "cost_usd": 0.5}, {"id": 2, "device": "tv"}), 1):
        land(lake, f"clicks_2025-01-0{day}.json", row)
        load_all(lake, ["clicks"])
        assert other.table("growing_bronze.clicks").count() == day
    rows = other.sql("SELECT id, cost_usd, device FROM growing_bronze.clicks ORDER BY id").collect()
    assert [tuple(r) for r in rows] == [("1", "0.5", None), ("2", None, "tv")]
    refresh_silver(lake, entities=["clicks"])
    assert other.table("growing_silver.clicks").count() == 2 and other.table("growing_gold.ad_format_performance").count() == 0
