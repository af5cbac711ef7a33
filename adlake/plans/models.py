"""Models over silver, trained and scored with Spark MLlib.

Features are categorical attributes of the impression's ad and campaign,
its viewer country and its UTC hour, one-hot encoded; nothing derived from
clicks feeds a click model. Training and scoring are distributed; only
model coefficients reach the driver. Fitting reads its rows many times, so
they are joined once and stored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.columns import utc_date, utc_midnight
from adlake.plans.facts import ad_dimension, impression_facts
from adlake.plans.silver import Silver
from adlake.session import stored

TRAIN_BEFORE = "2025-06-01"
CATEGORICAL = ["format", "channel", "objective", "country", "hour"]


def _categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """Categorical text as non-empty labels (a blank country is a category of its own)."""
    return df.withColumns({f"{c}_cat": F.concat(F.lit("v:"), F.coalesce(F.col(c), F.lit("NULL"))) for c in cols})


def _one_hot(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cols], outputCol="features"))
    return stages


def _impression_features(s: Silver, impressions: DataFrame) -> DataFrame:
    """Impressions with categorical features; a missing ad or campaign reads 'unknown'."""
    dims = ad_dimension(s.ads).join(
        s.campaigns.select(F.col("id").alias("campaign_id"), "channel", "objective"), "campaign_id", "left")
    j = impressions.join(dims, "ad_id", "left")
    return j.select(
        "*",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(f"_{c}") for c in ("format", "channel", "objective")],
        F.hour(F.col("timestamp")).cast("string").alias("hour"),
    ).drop("format", "channel", "objective").withColumnsRenamed(
        {"_format": "format", "_channel": "channel", "_objective": "objective"})


def _weighted_penalty(cells: DataFrame) -> float:
    """Factor on a penalty that makes a fit on weighted cells equal one on their single rows.

    The penalty goes by the features' sample variance, whose divisor is n - 1 for n single rows,
    but n - sum(weight^2) / n for weighted ones.
    """
    n, squares = cells.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("weight"))).first()
    return (n - squares / n) / (n - 1) if n and squares < n * n else 1.0


def click_prediction_model(s: Silver, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Logistic model of P(click); scores impressions timed on or after ``train_before``.

    Impressions alike in all features and the label train as one row with their number as weight,
    so fitting costs as much as there are combinations, however many impressions there are.
    """
    cutoff = utc_midnight(F.lit(train_before).cast("date"))
    facts = impression_facts(s.impressions.where(F.col("timestamp").isNotNull()), s.clicks)
    cats = [f"{c}_cat" for c in CATEGORICAL]
    data = stored(_categories(_impression_features(s, facts), CATEGORICAL).select(
        "id", *cats, F.col("clicked").cast("double").alias("label"), (F.col("timestamp") < cutoff).alias("train")), "click-features")
    cells = stored(data.where("train").groupBy(*cats, "label").agg(F.count(F.lit(1)).cast("double").alias("weight")), "click-cells")
    model = Pipeline(stages=[*_one_hot(CATEGORICAL), LogisticRegression(
        regParam=0.01 * _weighted_penalty(cells), elasticNetParam=0.0, maxIter=50, weightCol="weight")]).fit(cells)
    scored = model.transform(data.where("NOT train"))
    return scored.select("id", vector_to_array("probability")[1].alias("p_click"))


def conversion_value_regression(s: Silver, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Log-link Poisson GLM of conversion value; predictions are always positive."""
    cutoff = utc_midnight(F.lit(train_before).cast("date"))
    conv = s.conversions.where(F.col("id").isNotNull() & F.col("value_usd").isNotNull()).select(
        "id", "click_id", "value_usd", F.col("timestamp").alias("conv_ts"))
    clk = s.clicks.where(F.col("id").isNotNull()).select(F.col("id").alias("click_id"), "impression_id")
    imp = s.impressions.select(F.col("id").alias("impression_id"), "ad_id", "country")
    dims = ad_dimension(s.ads, s.campaigns).select("ad_id", "format", "channel", "objective")
    j = conv.join(clk, "click_id").join(imp, "impression_id").join(dims, "ad_id").where(F.col("conv_ts").isNotNull())
    j = stored(_categories(j.withColumn("hour", F.hour("conv_ts").cast("string")), CATEGORICAL).select(
        "id", "conv_ts", *[f"{c}_cat" for c in CATEGORICAL], F.col("value_usd").alias("label")), "conversion-features")
    train = j.where(F.col("conv_ts") < cutoff)
    test = j.where(F.col("conv_ts") >= cutoff)
    glm = GeneralizedLinearRegression(family="poisson", link="log", regParam=0.1, maxIter=50)
    model = Pipeline(stages=[*_one_hot(CATEGORICAL), glm]).fit(train)
    return model.transform(test).select("id", F.col("prediction").alias("predicted_value"))


def ad_performance_kmeans(s: Silver, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of ads by log impressions, CTR and mean impression cost."""
    facts = impression_facts(s.impressions, s.clicks)
    per_ad = facts.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("impressions"), (F.sum("clicked") / F.count(F.lit(1))).alias("ctr"),
        F.avg("cost_usd").alias("avg_cost"))
    per_ad = per_ad.join(s.ads.select(F.col("id").alias("ad_id")), "ad_id")
    per_ad = stored(per_ad.withColumn("log_impressions", F.log1p("impressions")), "ad-features")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["log_impressions", "ctr", "avg_cost"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(per_ad)
    return model.transform(per_ad).select("ad_id", "segment", "impressions", "ctr", "avg_cost")


def ctr_forecast_next_day(s: Silver, decay: float = 0.8) -> DataFrame:
    """Next-day CTR per format: exponentially weighted (by age and volume) daily history.

    forecast = sum(decay^age * clicked) / sum(decay^age * impressions), age in
    days before the format's last day; computed as one grouped aggregation.
    """
    facts = impression_facts(s.impressions.where(F.col("timestamp").isNotNull()), s.clicks)
    per_ad = facts.groupBy("ad_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("clicked").alias("k"))
    daily = per_ad.join(ad_dimension(s.ads), "ad_id").groupBy("format", "day").agg(
        F.sum("n").alias("impressions"), F.sum("k").alias("clicked"))
    last = daily.groupBy("format").agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("history_days"))
    j = daily.join(last, "format").withColumn("w", F.pow(F.lit(decay), F.datediff("last_day", "day")))
    g = j.groupBy("format", "last_day", "history_days").agg(
        (F.sum(F.col("w") * F.col("clicked")) / F.sum(F.col("w") * F.col("impressions"))).alias("ctr_forecast"),
        F.sum(F.when(F.col("day") == F.col("last_day"), F.col("clicked") / F.col("impressions"))).alias("last_ctr"))
    return g.select("format", F.date_add("last_day", 1).alias("forecast_day"), "ctr_forecast", "last_ctr",
                    "history_days")


def click_fraud_anomaly_scores(s: Silver, fast_seconds: float = 1.0) -> DataFrame:
    """Score (ad, country) cells for unusual clicking.

    z_score: binomial excess of the cell's clicked share over its ad
    format's share; duplicate_share: clicks beyond the first on one
    impression; fast_share: clicks within ``fast_seconds`` of (or before)
    their impression. anomaly_score = max(z, 0) + 10 * duplicate_share +
    10 * fast_share.
    """
    clk = s.clicks.where(F.col("id").isNotNull()).select("impression_id", F.col("timestamp").alias("click_ts"))
    imp = s.impressions.select(F.col("id").alias("impression_id"), "ad_id", "country", F.col("timestamp").alias("imp_ts"))
    per_imp = clk.groupBy("impression_id").agg(F.count(F.lit(1)).alias("clicks"), F.min("click_ts").alias("first_click"))
    facts = imp.join(per_imp, "impression_id", "left").select(
        "ad_id", "country", F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.when((F.unix_micros("first_click") - F.unix_micros("imp_ts")) / F.lit(1e6) <= fast_seconds, 1)
        .otherwise(0).alias("fast"))
    cells = facts.groupBy("ad_id", "country").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("clicks").cast("long").alias("clicks"),
        F.sum(F.when(F.col("clicks") > 0, 1).otherwise(0)).alias("clicked"),
        F.sum(F.greatest(F.col("clicks") - 1, F.lit(0))).alias("duplicates"), F.sum("fast").alias("fast"))
    cells = cells.join(ad_dimension(s.ads).select("ad_id", "format"), "ad_id")
    base = cells.groupBy("format").agg((F.sum("clicked") / F.sum("impressions")).alias("format_rate"))
    j = cells.join(base, "format")
    p = F.col("format_rate")
    # A format in which no or every impression was clicked has no spread to deviate from.
    z = F.try_divide(F.col("clicked") - F.col("impressions") * p, F.sqrt(F.col("impressions") * p * (1 - p)))
    out = j.select(
        "ad_id", "country", "format", "impressions", "clicks",
        (F.col("clicked") / F.col("impressions")).alias("clicked_share"), F.col("format_rate").alias("expected_share"),
        F.coalesce(z, F.lit(0.0)).alias("z_score"),
        F.when(F.col("clicks") > 0, F.col("duplicates") / F.col("clicks")).otherwise(0.0).alias("duplicate_share"),
        F.when(F.col("clicked") > 0, F.col("fast") / F.col("clicked")).otherwise(0.0).alias("fast_share"))
    score = F.greatest(F.col("z_score"), F.lit(0.0)) + 10 * F.col("duplicate_share") + 10 * F.col("fast_share")
    return out.withColumn("anomaly_score", score)


# ------------------------------------------------------------ query entry


def click_prediction_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on impressions before June 2025 and score the later ones with P(click)."""
    return click_prediction_model(Silver(spark, data_dir))


def conversion_value_regression_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on conversions before June 2025 and predict the value of the later ones."""
    return conversion_value_regression(Silver(spark, data_dir))


def ad_performance_kmeans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means performance segments of ads."""
    return ad_performance_kmeans(Silver(spark, data_dir))


def ctr_forecast_next_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day CTR forecast per ad format."""
    return ctr_forecast_next_day(Silver(spark, data_dir))


def click_fraud_anomaly_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly scores of (ad, country) cells for unusual clicking."""
    return click_fraud_anomaly_scores(Silver(spark, data_dir))
