"""Building blocks shared by the analytic queries.

The impression fact is the large, skewed side of every query (one ad can
hold a large share of all impressions). Clicks and conversions are folded
into it per impression id first: silver impressions are already
hash-partitioned by id after survivor selection, so the per-impression click
statistics (aggregated by ``impression_id``) join them without moving the
impressions again. Queries then aggregate per ad (map-side partial
aggregation) before they touch the ad/campaign/advertiser dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def money(c) -> F.Column:
    """Money as a wide decimal so sums are exact and order-independent."""
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(38,10)")


def conversion_stats(conversions: DataFrame) -> DataFrame:
    """Per click id: conversions with a non-null id and their summed value."""
    return (
        conversions.where(F.col("id").isNotNull() & F.col("click_id").isNotNull())
        .groupBy("click_id")
        .agg(F.count(F.lit(1)).alias("conversions"), F.sum(money("value_usd")).alias("conversion_value"))
    )


def click_stats(clicks: DataFrame, conversions: DataFrame | None = None) -> DataFrame:
    """Per impression id: click rows (any id), clicks with an id, their cost and conversions."""
    c = clicks.where(F.col("impression_id").isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("click_rows"),
        F.count("id").alias("click_ids"),
        F.sum(F.when(F.col("id").isNotNull(), money("cost_usd"))).alias("click_cost"),
    ]
    if conversions is not None:
        conv = conversion_stats(conversions)
        c = c.join(conv, c["id"] == conv["click_id"], "left").drop("click_id")
        aggs += [F.sum("conversions").alias("conversions"), F.sum("conversion_value").alias("conversion_value")]
    return c.groupBy("impression_id").agg(*aggs)


def impression_facts(impressions: DataFrame, clicks: DataFrame, conversions: DataFrame | None = None) -> DataFrame:
    """Impressions with click counts, click cost, a clicked flag and (optionally) conversions."""
    stats = click_stats(clicks, conversions)
    out = [
        *[impressions[c] for c in impressions.columns],
        F.coalesce(F.col("click_rows"), F.lit(0)).alias("click_rows"),
        F.coalesce(F.col("click_ids"), F.lit(0)).alias("click_ids"),
        F.when(F.col("click_ids") > 0, 1).otherwise(0).alias("clicked"),
        F.coalesce(F.col("click_cost"), F.lit(0).cast("decimal(38,10)")).alias("click_cost"),
    ]
    if conversions is not None:
        out += [
            F.coalesce(F.col("conversions"), F.lit(0)).alias("conversions"),
            F.coalesce(F.col("conversion_value"), F.lit(0).cast("decimal(38,10)")).alias("conversion_value"),
        ]
    return impressions.join(stats, impressions["id"] == stats["impression_id"], "left").select(*out)


def ad_dimension(ads: DataFrame, campaigns: DataFrame | None = None, advertisers: DataFrame | None = None) -> DataFrame:
    """One row per resolvable ad: ad_id, format, campaign_id (+ campaign and advertiser attributes).

    Inner joins: an ad whose campaign (or the campaign's advertiser) is
    missing from silver drops out when that level is requested.
    """
    dim = ads.select(F.col("id").alias("ad_id"), "campaign_id", "format")
    if campaigns is not None:
        dim = dim.join(
            campaigns.select(F.col("id").alias("campaign_id"), "advertiser_id", "channel", "objective",
                             "daily_budget_usd"),
            "campaign_id",
        )
        if advertisers is not None:
            dim = dim.join(advertisers.select(F.col("id").alias("advertiser_id")), "advertiser_id")
    return dim
