"""Model queries checked by their laws on held-out data."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from adlake.plans import models
from adlake.plans.silver import Silver


@pytest.fixture(scope="module")
def silver(spark, medium_dir):
    return Silver(spark, medium_dir)


def _auc(labels: pd.Series, scores: pd.Series) -> float:
    ranks = scores.rank()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_click_model_is_calibrated_and_ranks(silver):
    scored = models.click_prediction_model(silver).toPandas()
    imp = silver.impressions.where("timestamp >= TIMESTAMP '2025-06-01 00:00:00'").select("id").toPandas()
    clicked = set(silver.clicks.where("id IS NOT NULL").select("impression_id").toPandas()["impression_id"])
    assert sorted(scored["id"]) == sorted(imp["id"])
    labels = scored["id"].isin(clicked).astype(int)
    assert scored["p_click"].between(0, 1).all()
    rate = labels.mean()
    assert abs(scored["p_click"].mean() - rate) <= 0.2 * rate
    assert _auc(labels, scored["p_click"]) >= 0.5


def test_conversion_regression_mean(silver):
    pred = models.conversion_value_regression(silver).toPandas()
    actual = silver.conversions.select("id", "value_usd").toPandas()
    j = pred.merge(actual, on="id")
    assert len(j) == len(pred)
    assert (j["predicted_value"] > 0).all()
    if len(j):
        assert abs(j["predicted_value"].mean() - j["value_usd"].mean()) <= 0.2 * j["value_usd"].mean()


def test_kmeans_assigns_every_shown_ad(silver):
    seg = models.ad_performance_kmeans(silver).toPandas()
    assert seg["ad_id"].is_unique
    assert set(seg["segment"]) <= {0, 1, 2, 3}


def test_forecast_is_a_rate(silver):
    f = models.ctr_forecast_next_day(silver).toPandas()
    assert len(f) > 0
    assert f["ctr_forecast"].between(0, 1).all()


def test_anomaly_scores_are_finite(silver):
    a = models.click_fraud_anomaly_scores(silver).toPandas()
    assert len(a) > 0
    assert a["anomaly_score"].notna().all() and (a["anomaly_score"] >= 0).all()


def _made_up_silver(spark, n: int = 400) -> tuple[SimpleNamespace, object]:
    """Silver tables of ``n`` invented impressions, and a count of how often one is read."""
    reads = spark.sparkContext.accumulator(0)

    def read(country: str) -> str:
        reads.add(1)
        return country

    ids = spark.range(n)
    time = F.when(F.col("id") % 4 == 0, F.lit("2025-07-01 10:00:00")).otherwise(F.lit("2025-05-01 10:00:00")).cast("timestamp").alias("timestamp")
    country = F.udf(read, "string")(F.when(F.col("id") % 3 == 0, "AR").otherwise("UY"))
    return SimpleNamespace(
        impressions=ids.select("id", (F.col("id") % 8).alias("ad_id"), F.lit(0.5).alias("cost_usd"), country.alias("country"), time),
        clicks=ids.where("id % 5 = 0 OR id % 7 = 1").select("id", F.col("id").alias("impression_id"), F.lit(0.1).alias("cost_usd"), time),
        conversions=ids.where("id % 5 = 0").select("id", F.col("id").alias("click_id"), (F.col("id") % 6 + 1).cast("double").alias("value_usd"), time),
        ads=spark.range(8).select("id", (F.col("id") % 2).alias("campaign_id"), F.when(F.col("id") < 3, "video").otherwise("text").alias("format")),
        campaigns=spark.range(2).select("id", F.lit(1).alias("advertiser_id"), F.concat(F.lit("c"), "id").alias("channel"), F.lit("sales").alias("objective"),
                                        F.lit(9.0).alias("daily_budget_usd")),
    ), reads


@pytest.mark.parametrize("model", [models.click_prediction_model, models.conversion_value_regression])
def test_fitting_reads_impressions_once(spark, model):
    silver, reads = _made_up_silver(spark)
    assert model(silver).count() > 0
    assert 0 < reads.value <= 400


def test_segments_join_impressions_once(spark):
    silver, reads = _made_up_silver(spark)
    silver.impressions = silver.impressions.withColumn("cost_usd", F.length("country") / 4)
    assert models.ad_performance_kmeans(silver, k=2).count() == 8
    assert 0 < reads.value <= 400


def test_click_model_equals_a_fit_on_single_impressions(spark):
    silver, _ = _made_up_silver(spark)
    facts = models.impression_facts(silver.impressions, silver.clicks)
    rows = models._categories(models._impression_features(silver, facts), models.CATEGORICAL).withColumn("label", F.col("clicked").cast("double"))
    late = F.col("timestamp") >= F.lit("2025-06-01").cast("timestamp")
    fit = Pipeline(stages=[*models._one_hot(models.CATEGORICAL), LogisticRegression(regParam=0.01, maxIter=50)]).fit(rows.where(~late))
    expected = {r.id: r.p for r in fit.transform(rows.where(late)).select("id", vector_to_array("probability")[1].alias("p")).collect()}
    got = {r.id: r.p_click for r in models.click_prediction_model(silver).collect()}
    assert got == pytest.approx(expected, rel=1e-5) and len(set(got.values())) > 2
