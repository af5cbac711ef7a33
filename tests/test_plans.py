"""Physical-plan properties of the headline queries: no Python in the hot path, no cartesian
products, pruned scans, and survivors selected among rows dealt by key."""

from __future__ import annotations

import contextlib
import io

import pytest

from adlake.plans import analytics, reports
from adlake.plans.silver import Silver


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


QUERIES = [
    ("ad_format_performance", lambda s: reports.ad_format_performance(s.ads, s.impressions, s.clicks)),
    ("advertiser_impressions", lambda s: reports.advertiser_impressions(s.advertisers, s.campaigns, s.ads,
                                                                        s.impressions)),
    ("campaign_daily_spend", analytics.campaign_daily_spend),
    ("roas_by_advertiser", analytics.roas_by_advertiser),
    ("top_ads_by_ctr", analytics.top_ads_by_ctr),
]


@pytest.mark.parametrize("name,build", QUERIES, ids=[q[0] for q in QUERIES])
def test_no_python_and_no_cartesian(spark, small_dir, name, build):
    plan = _plan(build(Silver(spark, small_dir)))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, (name, node)


def test_survivor_selection_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(Silver(spark, small_dir).impressions)
    # One shuffle, of rows by key; the limit follows it, as one before it would sort whole pieces of files.
    assert plan.count("WindowGroupLimit") == 1 and "Final" in plan and plan.count("Exchange") == 1
    assert plan.index("WindowGroupLimit") < plan.index("REPARTITION_BY_COL")


def test_rows_are_dealt_by_key_before_any_are_sorted(spark, small_dir):
    plan = _plan(Silver(spark, small_dir).impressions)
    before = plan[plan.index("REPARTITION_BY_COL"):]
    assert "Sort [" in plan and "Sort [" not in before and "WindowGroupLimit" not in before


def test_global_top_k_is_a_bounded_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(analytics.top_ads_by_impression_share(Silver(spark, small_dir)))
