"""Silver cleaning and the two gold reports against their expected-result SQL."""

from __future__ import annotations

import pytest

from adlake.plans import reports, silver
from adlake.plans.silver import Silver
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (silver.clean_advertisers_query, silver.CLEAN_ADVERTISERS_SQL),
    (silver.clean_campaigns_query, silver.CLEAN_CAMPAIGNS_SQL),
    (silver.clean_ads_query, silver.CLEAN_ADS_SQL),
    (silver.clean_impressions_query, silver.CLEAN_IMPRESSIONS_SQL),
    (silver.clean_clicks_query, silver.CLEAN_CLICKS_SQL),
    (silver.clean_conversions_query, silver.CLEAN_CONVERSIONS_SQL),
    (reports.ad_format_performance_query, reports.AD_FORMAT_PERFORMANCE_SQL),
    (reports.ad_format_performance_distinct_query, reports.AD_FORMAT_PERFORMANCE_DISTINCT_SQL),
    (reports.ad_format_performance_whole_days_query, reports.AD_FORMAT_PERFORMANCE_WHOLE_DAYS_SQL),
    (reports.advertiser_impressions_query, reports.ADVERTISER_IMPRESSIONS_SQL),
    (reports.overwrite_gold_report_query, reports.OVERWRITE_GOLD_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duckdb_over(odd_dir), sql)


def test_report_order(spark, small_dir):
    rows = reports.ad_format_performance_query(spark, small_dir).collect()
    keys = [(-r.ctr, r.format, r.country) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_advertisers_beside_their_industry(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(reports.industry_benchmark_query(spark, data_dir), duckdb_over(data_dir), reports.INDUSTRY_BENCHMARK_SQL)


def test_the_detail_answers_any_question_under_any_name(spark, small_dir):
    s = Silver(spark, small_dir)
    got = reports.ask_detail(s, "SELECT channel, count(*) AS n FROM shown WHERE clicked = 1 GROUP BY channel", "shown").collect()
    assert sum(r.n for r in got) == reports.impression_detail(s).where("clicked = 1").count() > 0
