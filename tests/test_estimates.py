"""Approximate estimates checked against brute-force exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from adlake.operators.quantiles import nearest_rank_position
from adlake.plans import analytics, estimates
from adlake.plans.silver import Silver


@pytest.fixture(scope="module")
def silver(spark, medium_dir):
    return Silver(spark, medium_dir)


def test_distinct_countries_within_bounds(silver):
    est = estimates.approx_distinct_countries_per_ad(silver.impressions).toPandas().set_index("ad_id")
    exact = analytics.ad_reach_by_country(silver.impressions).toPandas().set_index("ad_id")
    j = est.join(exact, rsuffix="_exact")
    assert len(j) == len(exact) == len(est)
    assert (j["impressions"] == j["impressions_exact"]).all()
    small = j[j["countries"] <= 10]
    assert (small["countries_estimate"] == small["countries"]).all()
    assert ((j["countries_estimate"] - j["countries"]).abs() <= 0.05 * j["countries"]).all()


def test_daily_unique_ads_within_five_percent(silver):
    est = estimates.approx_daily_unique_ads(silver.impressions).toPandas().set_index("day")
    imp = silver.impressions.where("timestamp IS NOT NULL").toPandas()
    imp["day"] = pd.to_datetime(imp["timestamp"]).dt.date
    exact = imp.groupby("day").agg(ads=("ad_id", "nunique"), impressions=("id", "size"))
    j = est.join(exact, rsuffix="_exact")
    assert len(j) == len(exact)
    assert (j["impressions"] == j["impressions_exact"]).all()
    assert ((j["ads_estimate"] - j["ads"]).abs() <= 0.05 * j["ads"]).all()


def test_cost_quantiles_rank_error(silver):
    est = estimates.approx_cost_quantiles_by_format(silver.ads, silver.impressions).toPandas().set_index("format")
    imp = silver.impressions.select("ad_id", "cost_usd").toPandas()
    ads = silver.ads.select("id", "format").toPandas()
    j = imp.merge(ads, left_on="ad_id", right_on="id")
    for fmt, grp in j.groupby("format"):
        costs = sorted(grp["cost_usd"])
        n = len(costs)
        assert est.loc[fmt, "impressions"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est.loc[fmt, col]
            ranks = [i + 1 for i, c in enumerate(costs) if c == v]
            assert ranks, (fmt, col)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_exact_guarantees(silver):
    est = estimates.approx_top_ads_heavy_hitters(silver.impressions).toPandas().set_index("ad_id")
    imp = silver.impressions.select("ad_id").toPandas()
    share = imp["ad_id"].value_counts() / len(imp)
    for ad in share[share >= 0.01].index:
        assert ad in est.index
    for ad in est.index:
        assert share[ad] >= 0.005
        assert abs(est.loc[ad, "share_estimate"] - share[ad]) <= 0.001


def test_sample_is_repeatable_and_consistent(silver):
    a = estimates.sampled_ctr_estimate(silver, seed=7).toPandas().sort_values("format").reset_index(drop=True)
    b = estimates.sampled_ctr_estimate(silver, seed=7).toPandas().sort_values("format").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    total = silver.impressions.count()
    frac = a["sample_impressions"].sum() / total
    assert 0.08 < frac < 0.12
    assert ((a["ctr_estimate"] - a["sample_clicked"] / a["sample_impressions"]).abs() < 1e-12).all()


def test_beta_binomial_fit_is_a_maximum(silver):
    out = estimates.smoothed_ctr_empirical_bayes(silver).toPandas()
    alpha, beta = out["alpha"].iloc[0], out["beta"].iloc[0]
    assert alpha > 0 and beta > 0

    def ll(a, b):
        n, k = out["impressions"].to_numpy(float), out["clicked"].to_numpy(float)
        lg = math.lgamma
        return sum(lg(ki + a) + lg(ni - ki + b) - lg(ni + a + b) - lg(a) - lg(b) + lg(a + b) for ni, ki in zip(n, k))

    best = ll(alpha, beta)
    for fa, fb in ((1.1, 1), (0.9, 1), (1, 1.1), (1, 0.9), (1.1, 1.1), (0.9, 0.9)):
        assert ll(alpha * fa, beta * fb) <= best + 1e-6
    assert ((out["smoothed_ctr"] - (out["clicked"] + alpha) / (out["impressions"] + alpha + beta)).abs() < 1e-12).all()


def test_nearest_rank_position_is_exact():
    assert nearest_rank_position(90, 70) == 63
    assert nearest_rank_position(50, 1) == 1
    assert nearest_rank_position(99, 100) == 99
