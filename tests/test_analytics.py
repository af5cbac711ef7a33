"""Analytic queries against their expected-result SQL on the small odd-rows data set."""

from __future__ import annotations

import pytest

from adlake.plans import analytics as a
from tests.oracle import assert_same_rows, duckdb_over

NAMES = [
    "ads_never_shown", "campaigns_without_delivery", "ad_reach_by_country", "clicks_before_impression",
    "orphan_key_report", "ctr_by_channel_objective", "daily_ctr_by_format", "cpc_cpm_by_format",
    "device_breakdown", "hourly_impressions_by_country", "ctr_pivot_format_country", "campaign_daily_spend",
    "budget_pacing_alerts", "roas_by_advertiser", "conversion_funnel_by_campaign", "advertiser_share_of_spend",
    "spend_rollup_hierarchy", "top_countries_by_spend", "top_ads_by_ctr", "top_ads_by_impression_share",
    "rolling_7day_ctr_by_campaign", "last_click_attribution", "impression_to_click_latency",
    "click_to_conversion_latency",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, odd_dir, name):
    query = getattr(a, f"{name}_query")
    sql = getattr(a, f"{name.upper()}_SQL")
    assert_same_rows(query(spark, odd_dir), duckdb_over(odd_dir), sql, rel_tol=1e-9)
