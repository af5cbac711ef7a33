"""Approximate and statistical estimates over silver: sketches, samples, shrinkage."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.columns import utc_date
from adlake.operators.sketches import bernoulli_draw, heavy_hitters
from adlake.plans.facts import ad_dimension, impression_facts
from adlake.plans.silver import Silver
from adlake.session import checkpoint_root


def approx_distinct_countries_per_ad(impressions: DataFrame) -> DataFrame:
    """HLL estimate of distinct countries per ad (exact for small counts); exact impressions.

    Values are prefixed before sketching so that the empty country counts
    like any other value.
    """
    g = impressions.groupBy("ad_id").agg(
        F.hll_sketch_agg(F.concat(F.lit("c:"), F.col("country")), 12).alias("_sk"),
        F.count(F.lit(1)).alias("impressions"))
    return g.select("ad_id", F.hll_sketch_estimate("_sk").cast("double").alias("countries_estimate"), "impressions")


def approx_cost_quantiles_by_format(ads: DataFrame, impressions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of impression cost per format (rank error at most n/accuracy)."""
    j = impressions.select("ad_id", "cost_usd").join(ad_dimension(ads), "ad_id")
    g = j.groupBy("format").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.percentile_approx("cost_usd", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("format", "impressions", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_daily_unique_ads(impressions: DataFrame) -> DataFrame:
    """HLL estimate of distinct ads per UTC day (about 0.8% standard error); exact impressions."""
    g = impressions.where(F.col("timestamp").isNotNull()).groupBy(utc_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg("ad_id", 14).alias("_sk"), F.count(F.lit(1)).alias("impressions"))
    return g.select("day", F.hll_sketch_estimate("_sk").cast("double").alias("ads_estimate"), "impressions")


def approx_top_ads_heavy_hitters(impressions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ads taking at least ``min_share`` of impressions, from one bounded-memory pass."""
    hh = heavy_hitters(impressions.where(F.col("ad_id").isNotNull()), "ad_id", min_share, k=2000)
    return hh.select(F.col("item").alias("ad_id"), "share_estimate")


def sampled_ctr_estimate(s: Silver, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """CTR per format from an independent, repeatable Bernoulli sample of impressions."""
    sample = s.impressions.where(bernoulli_draw(F.col("id"), fraction, seed))
    facts = impression_facts(sample.select("id", "ad_id"), s.clicks)
    per_ad = facts.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n"), F.sum("clicked").alias("k"))
    g = per_ad.join(ad_dimension(s.ads), "ad_id").groupBy("format").agg(
        F.sum("n").cast("long").alias("sample_impressions"), F.sum("k").cast("long").alias("sample_clicked"))
    return g.withColumn("ctr_estimate", F.col("sample_clicked") / F.col("sample_impressions"))


# ------------------------------------------------------- beta-binomial fit


def _digamma(x: np.ndarray) -> np.ndarray:
    x = np.array(x, dtype=float)
    r = np.zeros_like(x)
    while True:
        small = x < 6
        if not small.any():
            break
        r[small] -= 1.0 / x[small]
        x[small] += 1.0
    f = 1.0 / (x * x)
    return r + np.log(x) - 0.5 / x - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))


def _trigamma(x: np.ndarray) -> np.ndarray:
    x = np.array(x, dtype=float)
    r = np.zeros_like(x)
    while True:
        small = x < 6
        if not small.any():
            break
        r[small] += 1.0 / (x[small] * x[small])
        x[small] += 1.0
    f = 1.0 / (x * x)
    return r + 1 / x + f / 2 + f / x * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f / 30)))


_LGAMMA = np.frompyfunc(math.lgamma, 1, 1)


def _lgamma(x: np.ndarray) -> np.ndarray:
    return np.asarray(_LGAMMA(np.asarray(x, dtype=float)), dtype=float)


_STATS = ["ll", "ga", "gb", "haa", "hbb", "hab"]


def _likelihood_terms(a: float, b: float):
    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(len(_STATS))
        for p in batches:
            n, k, w = p["n"].to_numpy(float), p["k"].to_numpy(float), p["w"].to_numpy(float)
            s = a + b
            ll = (_lgamma(k + a) + _lgamma(n - k + b) - _lgamma(n + s)) - (_lgamma(a) + _lgamma(b) - _lgamma(s))
            d_ab = _digamma(s) - _digamma(n + s)
            t_ab = _trigamma(s) - _trigamma(n + s)
            ga = _digamma(k + a) - _digamma(a) + d_ab
            gb = _digamma(n - k + b) - _digamma(b) + d_ab
            haa = _trigamma(k + a) - _trigamma(a) + t_ab
            hbb = _trigamma(n - k + b) - _trigamma(b) + t_ab
            acc += np.array([(w * v).sum() for v in (ll, ga, gb, haa, hbb, np.broadcast_to(t_ab, n.shape))])
        yield pd.DataFrame([acc], columns=_STATS)
    return terms


def fit_beta_binomial(pairs: DataFrame, max_evals: int = 60) -> tuple[float, float]:
    """Maximum-likelihood (alpha, beta) of a beta-binomial over (n, k, w) rows (w = multiplicity).

    Newton steps on (log alpha, log beta) with step halving; each
    evaluation is one Spark aggregation over the compressed pairs.
    """
    schema = ", ".join(f"{c} double" for c in _STATS)

    def evaluate(a: float, b: float) -> np.ndarray:
        row = pairs.mapInPandas(_likelihood_terms(a, b), schema).agg(*[F.sum(c).alias(c) for c in _STATS]).first()
        return np.array([row[c] or 0.0 for c in _STATS])

    totals = pairs.agg(F.sum(F.col("k") * F.col("w")).alias("k"), F.sum(F.col("n") * F.col("w")).alias("n")).first()
    mean = min(max((totals["k"] or 0.0) / max(totals["n"] or 1.0, 1.0), 1e-6), 1 - 1e-6)
    theta = np.log([mean * 10.0, (1 - mean) * 10.0])
    cur = evaluate(*np.exp(theta))
    step_scale = 1.0
    for _ in range(max_evals):
        a, b = np.exp(theta)
        ll, ga, gb, haa, hbb, hab = cur
        g = np.array([ga * a, gb * b])
        h = np.array([[haa * a * a + ga * a, hab * a * b], [hab * a * b, hbb * b * b + gb * b]])
        if np.all(np.linalg.eigvalsh(h) < 0):
            step = -np.linalg.solve(h, g)
        else:
            step = g / max(np.abs(g).max(), 1e-12)
        norm = np.abs(step).max()
        if norm > 1.0:
            step = step / norm
        step *= step_scale
        if np.abs(step).max() < 1e-7 or np.abs(g).max() < 1e-6:
            break
        cand_theta = np.clip(theta + step, -12.0, 16.0)
        cand = evaluate(*np.exp(cand_theta))
        if cand[0] >= ll:
            theta, cur = cand_theta, cand
            step_scale = min(1.0, step_scale * 2)
        else:
            step_scale /= 2
    else:
        raise RuntimeError(f"the beta-binomial fit did not converge in {max_evals} steps")
    a, b = np.exp(theta)
    return float(a), float(b)


def smoothed_ctr_empirical_bayes(s: Silver) -> DataFrame:
    """Per-ad CTR shrunk toward a beta prior fitted to all ads by maximum likelihood."""
    checkpoint_root(s.spark)
    facts = impression_facts(s.impressions.select("id", "ad_id"), s.clicks)
    per_ad = facts.groupBy("ad_id").agg(F.count(F.lit(1)).alias("impressions"),
                                        F.sum("clicked").cast("long").alias("clicked"))
    per_ad = per_ad.join(s.ads.select(F.col("id").alias("ad_id")), "ad_id").checkpoint(eager=True)
    pairs = per_ad.groupBy(F.col("impressions").alias("n"), F.col("clicked").alias("k")).agg(
        F.count(F.lit(1)).cast("double").alias("w")).checkpoint(eager=True)
    alpha, beta = fit_beta_binomial(pairs)
    return per_ad.select(
        "ad_id", "impressions", "clicked",
        ((F.col("clicked") + F.lit(alpha)) / (F.col("impressions") + F.lit(alpha + beta))).alias("smoothed_ctr"),
        F.lit(alpha).alias("alpha"), F.lit(beta).alias("beta"))


# ------------------------------------------------------------ query entry


def approx_distinct_countries_per_ad_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL estimate of distinct viewer countries per ad, with exact impression counts."""
    return approx_distinct_countries_per_ad(Silver(spark, data_dir).impressions)


def approx_cost_quantiles_by_format_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 impression cost per ad format."""
    s = Silver(spark, data_dir)
    return approx_cost_quantiles_by_format(s.ads, s.impressions)


def approx_daily_unique_ads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL estimate of distinct ads shown per UTC day."""
    return approx_daily_unique_ads(Silver(spark, data_dir).impressions)


def approx_top_ads_heavy_hitters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads taking at least 1% of impressions, from a bounded-memory summary."""
    return approx_top_ads_heavy_hitters(Silver(spark, data_dir).impressions)


def sampled_ctr_estimate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTR per format from a repeatable 10% Bernoulli sample of impressions."""
    return sampled_ctr_estimate(Silver(spark, data_dir))


def smoothed_ctr_empirical_bayes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ad CTR shrunk toward a beta prior fitted by maximum likelihood."""
    return smoothed_ctr_empirical_bayes(Silver(spark, data_dir))
