"""Analytic queries over silver: delivery, rates, spend, rankings and latency.

Each ``<name>_query(spark, data_dir)`` cleans the raw tables of a data
folder and computes one result. Money is summed as exact decimals and
returned as doubles, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.functions.columns import round_half_up, utc_date, utc_hour_start
from adlake.operators.quantiles import nearest_rank_percentiles
from adlake.plans.facts import ad_dimension, impression_facts, money
from adlake.plans.reports import DEFAULT_PERIOD, in_period
from adlake.plans.silver import SILVER_CTES_SQL, Silver, survivors_sql
from adlake.session import checkpoint_root


def _dbl(c) -> F.Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _pct(num: str, den: str) -> F.Column:
    return round_half_up(F.col(num) / F.col(den) * 100, 2)


# ---------------------------------------------------------------- delivery


def shown_ad_ids(impressions: DataFrame) -> DataFrame:
    """Distinct ad ids with at least one impression (partial aggregation absorbs hot ads)."""
    return impressions.where(F.col("ad_id").isNotNull()).select("ad_id").distinct()


def ads_never_shown(ads: DataFrame, impressions: DataFrame) -> DataFrame:
    shown = shown_ad_ids(impressions)
    return ads.join(shown, ads["id"] == shown["ad_id"], "left_anti").select(
        F.col("id").alias("ad_id"), "campaign_id", "format")


def campaigns_without_delivery(campaigns: DataFrame, ads: DataFrame, impressions: DataFrame) -> DataFrame:
    shown = shown_ad_ids(impressions)
    delivered = ads.join(shown, ads["id"] == shown["ad_id"]).select(F.col("campaign_id").alias("_cid")).distinct()
    return campaigns.join(delivered, campaigns["id"] == delivered["_cid"], "left_anti").select(
        F.col("id").alias("campaign_id"), "advertiser_id", "campaign_name")


def ad_reach_by_country(impressions: DataFrame) -> DataFrame:
    return impressions.groupBy("ad_id").agg(
        F.countDistinct("country").alias("countries"), F.count(F.lit(1)).alias("impressions"))


def clicks_before_impression(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    c = clicks.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col("id").alias("click_id"), "impression_id", F.col("timestamp").alias("click_ts"))
    i = impressions.where(F.col("timestamp").isNotNull()).select(
        F.col("id").alias("impression_id"), F.col("timestamp").alias("imp_ts"))
    j = c.join(i, "impression_id").where(F.col("click_ts") < F.col("imp_ts"))
    secs = F.floor((F.unix_micros("imp_ts") - F.unix_micros("click_ts")) / F.lit(1_000_000)).cast("long")
    return j.select("click_id", "impression_id", secs.alias("seconds_before"))


def orphan_key_report(s: Silver) -> DataFrame:
    """Child rows with a non-null foreign key, and those whose parent is missing."""
    links = [
        ("campaign_advertiser", s.campaigns, "advertiser_id", s.advertisers),
        ("ad_campaign", s.ads, "campaign_id", s.campaigns),
        ("impression_ad", s.impressions, "ad_id", s.ads),
        ("click_impression", s.clicks, "impression_id", s.impressions),
        ("conversion_click", s.conversions, "click_id", s.clicks),
    ]
    out = None
    for name, child, fk, parent in links:
        per_key = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parents = parent.where(F.col("id").isNotNull()).select(F.col("id").alias("_k")).distinct()
        found = per_key.join(parents.withColumn("_hit", F.lit(True)), "_k", "left")
        row = found.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        ).select(F.lit(name).alias("relation"), "child_rows", "orphan_rows")
        out = row if out is None else out.unionByName(row)
    return out


# ------------------------------------------------------------------ rates


def ctr_by_channel_objective(s: Silver) -> DataFrame:
    """All-time CTR (percent) per campaign channel and objective, each impression counted once."""
    facts = impression_facts(s.impressions, s.clicks)
    per_ad = facts.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n"), F.sum("clicked").alias("k"))
    g = per_ad.join(ad_dimension(s.ads, s.campaigns), "ad_id").groupBy("channel", "objective").agg(
        F.sum("n").cast("long").alias("impressions"), F.sum("k").cast("long").alias("clicked_impressions"))
    return g.select("channel", "objective", "impressions", "clicked_impressions",
                    _pct("clicked_impressions", "impressions").alias("ctr"))


def daily_ctr_by_format(s: Silver) -> DataFrame:
    """Impressions, clicks (whenever clicked) and CTR per UTC day and ad format."""
    facts = impression_facts(s.impressions.where(F.col("timestamp").isNotNull()), s.clicks)
    per_ad = facts.groupBy("ad_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("click_ids").alias("c"))
    g = per_ad.join(ad_dimension(s.ads), "ad_id").groupBy("day", "format").agg(
        F.sum("n").cast("long").alias("impressions"), F.sum("c").cast("long").alias("clicks"))
    return g.select("day", "format", "impressions", "clicks", _pct("clicks", "impressions").alias("ctr"))


def cpc_cpm_by_format(s: Silver) -> DataFrame:
    """Cost per thousand impressions and cost per click per ad format, unrounded."""
    facts = impression_facts(s.impressions, s.clicks)
    per_ad = facts.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("cost_usd")).alias("ic"),
        F.sum("click_ids").alias("c"), F.sum("click_cost").alias("cc"))
    g = per_ad.join(ad_dimension(s.ads), "ad_id").groupBy("format").agg(
        F.sum("n").cast("long").alias("impressions"), _dbl(F.sum("ic")).alias("impression_cost"),
        F.sum("c").cast("long").alias("clicks"), _dbl(F.sum("cc")).alias("click_cost"))
    return g.select(
        "format", "impressions", "impression_cost", "clicks", "click_cost",
        (F.col("impression_cost") / F.col("impressions") * 1000).alias("cpm"),
        F.when(F.col("clicks") > 0, F.col("click_cost") / F.col("clicks")).alias("cpc"))


def device_breakdown(s: Silver) -> DataFrame:
    """Rate per landed device value, taken from each impression's surviving raw row."""
    from adlake.operators.cleaning import conform_raw
    from adlake.operators.dedup import latest_per_key
    from adlake.presets import IMPRESSIONS

    survivors = latest_per_key(conform_raw(s.raw("impressions"), IMPRESSIONS), IMPRESSIONS.keys, IMPRESSIONS.tiebreak)
    survivors = survivors.where(F.col("id").isNotNull() & F.col("ad_id").isNotNull()).select("id", "device")
    facts = impression_facts(survivors, s.clicks)
    g = facts.groupBy("device").agg(F.count(F.lit(1)).alias("impressions"), F.sum("click_ids").cast("long").alias("clicks"))
    return g.select("device", "impressions", "clicks", _pct("clicks", "impressions").alias("ctr"))


def hourly_impressions_by_country(s: Silver) -> DataFrame:
    """Impressions and cost per UTC clock hour and viewer country."""
    i = s.impressions.where(F.col("timestamp").isNotNull())
    return i.groupBy(utc_hour_start("timestamp").alias("hour_start"), "country").agg(
        F.count(F.lit(1)).alias("impressions"), _dbl(F.sum(money("cost_usd"))).alias("cost"))


PIVOT_COUNTRIES = ("US", "BR", "AR", "MX", "ES")


def ctr_pivot_format_country(s: Silver, start: str = DEFAULT_PERIOD[0], end: str = DEFAULT_PERIOD[1]) -> DataFrame:
    """Format x country CTR matrix with the gold report's counting and period."""
    imps = s.impressions.where(in_period("timestamp", start, end)).select("id", "ad_id", "country")
    facts = impression_facts(imps, s.clicks)
    bucket = F.when(F.col("country").isin(*PIVOT_COUNTRIES), F.col("country")).otherwise(F.lit("other"))
    per_ad = facts.groupBy("ad_id", bucket.alias("bucket")).agg(
        F.sum(F.greatest(F.col("click_rows"), F.lit(1))).alias("rows"), F.sum("click_ids").alias("clicks"))
    g = per_ad.join(ad_dimension(s.ads), "ad_id").groupBy("format").agg(*[
        F.sum(F.when(F.col("bucket") == b, F.col(m))).alias(f"{m}_{b}")
        for b in (*PIVOT_COUNTRIES, "other") for m in ("rows", "clicks")
    ])
    return g.select("format", *[
        round_half_up(F.col(f"clicks_{b}") / F.col(f"rows_{b}") * 100, 2).alias(f"ctr_{b.lower()}")
        for b in (*PIVOT_COUNTRIES, "other")
    ])


# ------------------------------------------------------------------ spend


def campaign_daily_spend(s: Silver, impressions: DataFrame | None = None, clicks: DataFrame | None = None) -> DataFrame:
    """Impressions and spend (impression cost + cost of their clicks) per campaign and UTC day."""
    imps = (impressions if impressions is not None else s.impressions).where(F.col("timestamp").isNotNull())
    facts = impression_facts(imps, clicks if clicks is not None else s.clicks)
    per_ad = facts.groupBy("ad_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("cost_usd")).alias("ic"), F.sum("click_cost").alias("cc"))
    g = per_ad.join(ad_dimension(s.ads, s.campaigns), "ad_id").groupBy("campaign_id", "day").agg(
        F.sum("n").cast("long").alias("impressions"), F.sum("ic").alias("ic"), F.sum("cc").alias("cc"))
    return g.select("campaign_id", "day", "impressions", _dbl("ic").alias("impression_cost"),
                    _dbl("cc").alias("click_cost"), _dbl(F.col("ic") + F.col("cc")).alias("spend"))


def budget_pacing_alerts(s: Silver) -> DataFrame:
    """Campaign-days whose spend (impressions plus their clicks) exceeds the daily budget."""
    spend = campaign_daily_spend(s)
    budgets = s.campaigns.select(F.col("id").alias("campaign_id"), "daily_budget_usd")
    j = spend.join(budgets, "campaign_id").where(F.col("spend") > F.col("daily_budget_usd"))
    over = F.col("spend") - F.col("daily_budget_usd")
    return j.select("campaign_id", "day", "spend", "daily_budget_usd", over.alias("overspend"),
                    F.when(F.col("daily_budget_usd") != 0, over / F.col("daily_budget_usd") * 100).alias("overspend_pct"))


def roas_by_advertiser(s: Silver) -> DataFrame:
    """Conversion value over impression and click spend per advertiser."""
    facts = impression_facts(s.impressions, s.clicks, s.conversions)
    per_ad = facts.groupBy("ad_id").agg(
        F.sum(money("cost_usd")).alias("ic"), F.sum("click_cost").alias("cc"), F.sum("conversion_value").alias("cv"))
    g = per_ad.join(ad_dimension(s.ads, s.campaigns, s.advertisers), "ad_id").groupBy("advertiser_id").agg(
        F.sum(F.col("ic") + F.col("cc")).alias("spend"), F.sum("cv").alias("cv"))
    return g.select("advertiser_id", _dbl("spend").alias("spend"), _dbl("cv").alias("conversion_value"),
                    F.when(F.col("spend") != 0, _dbl("cv") / _dbl("spend")).alias("roas"))


def conversion_funnel_by_campaign(s: Silver) -> DataFrame:
    """Impression, click and conversion counts and rates per campaign."""
    facts = impression_facts(s.impressions, s.clicks, s.conversions)
    per_ad = facts.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("clicked").alias("k"), F.sum("click_ids").alias("c"),
        F.sum("conversions").alias("v"))
    g = per_ad.join(ad_dimension(s.ads, s.campaigns), "ad_id").groupBy("campaign_id").agg(
        F.sum("n").cast("long").alias("impressions"), F.sum("k").cast("long").alias("clicked_impressions"),
        F.sum("c").cast("long").alias("clicks"), F.sum("v").cast("long").alias("conversions"))
    return g.select("campaign_id", "impressions", "clicked_impressions", "clicks", "conversions",
                    (F.col("clicked_impressions") / F.col("impressions")).alias("click_rate"),
                    F.when(F.col("clicks") > 0, F.col("conversions") / F.col("clicks")).alias("conversion_rate"))


def _spend_per_ad(s: Silver) -> DataFrame:
    return s.impressions.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n"), F.sum(money("cost_usd")).alias("spend"))


def advertiser_share_of_spend(s: Silver) -> DataFrame:
    """Each advertiser's impression spend and its percentage of the total."""
    per_adv = _spend_per_ad(s).join(ad_dimension(s.ads, s.campaigns, s.advertisers), "ad_id").groupBy(
        "advertiser_id").agg(F.sum("spend").alias("spend"))
    # The grand total is a one-row aggregate joined back by broadcast.
    total = per_adv.agg(F.sum("spend").alias("_total")).withColumn("_one", F.lit(1))
    j = per_adv.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return j.select("advertiser_id", _dbl("spend").alias("spend"),
                    F.when(F.col("_total") != 0, _dbl("spend") / _dbl("_total") * 100).alias("share_pct"))


def spend_rollup_hierarchy(s: Silver) -> DataFrame:
    """Impressions and spend rolled up over advertiser, campaign and ad with subtotals."""
    per_ad = _spend_per_ad(s).join(ad_dimension(s.ads, s.campaigns, s.advertisers), "ad_id")
    r = per_ad.rollup("advertiser_id", "campaign_id", "ad_id").agg(
        F.sum("n").cast("long").alias("impressions"), F.sum("spend").alias("spend"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "ad").when(F.col("_gid") == 1, "campaign")
             .when(F.col("_gid") == 3, "advertiser").otherwise("total"))
    return r.select(level.alias("level"), "advertiser_id", "campaign_id", "ad_id", "impressions",
                    _dbl("spend").alias("spend"))


def top_countries_by_spend(s: Silver, k: int = 3) -> DataFrame:
    """The three viewer countries with the highest impression spend per advertiser."""
    per_ad = s.impressions.groupBy("ad_id", "country").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("cost_usd")).alias("spend"))
    g = per_ad.join(ad_dimension(s.ads, s.campaigns, s.advertisers), "ad_id").groupBy("advertiser_id", "country").agg(
        F.sum("spend").alias("spend"), F.sum("n").cast("long").alias("impressions"))
    w = Window.partitionBy("advertiser_id").orderBy(F.desc("spend"), F.asc("country"))
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("advertiser_id", F.col("rank").cast("int"), "country", _dbl("spend").alias("spend"),
                         "impressions")


# --------------------------------------------------------------- rankings


def top_ads_by_ctr(s: Silver, k: int = 5, min_impressions: int = 100) -> DataFrame:
    """The five ads with the highest CTR per campaign among ads with at least 100 impressions."""
    facts = impression_facts(s.impressions, s.clicks)
    per_ad = facts.groupBy("ad_id").agg(F.count(F.lit(1)).alias("impressions"), F.sum("clicked").cast("long").alias("clicked"))
    per_ad = per_ad.where(F.col("impressions") >= min_impressions).join(ad_dimension(s.ads), "ad_id")
    per_ad = per_ad.withColumn("ctr", F.col("clicked") / F.col("impressions"))
    w = Window.partitionBy("campaign_id").orderBy(F.desc("ctr"), F.desc("impressions"), F.asc("ad_id"))
    ranked = per_ad.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("campaign_id", F.col("rank").cast("int"), "ad_id", "impressions", "clicked", "ctr")


def top_ads_by_impression_share(s: Silver, k: int = 10) -> DataFrame:
    """The ten ads with the most impressions and their share of all impressions."""
    imps = s.impressions
    counts = imps.where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(F.count(F.lit(1)).alias("impressions"))
    top = counts.orderBy(F.desc("impressions"), F.asc("ad_id")).limit(k)
    total = imps.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    j = top.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    w = Window.orderBy(F.desc("impressions"), F.asc("ad_id"))
    return j.select(F.row_number().over(w).cast("int").alias("rank"), "ad_id", "impressions",
                    (F.col("impressions") / F.col("_n")).alias("share"))


def rolling_7day_ctr_by_campaign(s: Silver) -> DataFrame:
    """Trailing seven-day impressions, clicked impressions and CTR per campaign and day."""
    facts = impression_facts(s.impressions.where(F.col("timestamp").isNotNull()), s.clicks)
    per_ad = facts.groupBy("ad_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("clicked").alias("k"))
    daily = per_ad.join(ad_dimension(s.ads), "ad_id").groupBy("campaign_id", "day").agg(
        F.sum("n").alias("n"), F.sum("k").alias("k"))
    w = Window.partitionBy("campaign_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    out = daily.select("campaign_id", "day", F.sum("n").over(w).cast("long").alias("impressions"),
                       F.sum("k").over(w).cast("long").alias("clicked_impressions"))
    return out.withColumn("ctr", F.col("clicked_impressions") / F.col("impressions"))


def last_click_attribution(s: Silver) -> DataFrame:
    """Each conversion credited to its click, impression, ad, campaign and advertiser."""
    conv = s.conversions.where(F.col("id").isNotNull()).select(
        F.col("id").alias("conversion_id"), "click_id", "value_usd")
    clk = s.clicks.where(F.col("id").isNotNull()).select(F.col("id").alias("click_id"), "impression_id")
    imp = s.impressions.select(F.col("id").alias("impression_id"), "ad_id")
    chain = conv.join(clk, "click_id").join(imp, "impression_id").join(
        ad_dimension(s.ads, s.campaigns, s.advertisers), "ad_id")
    return chain.select("conversion_id", "click_id", "impression_id", "ad_id", "campaign_id", "advertiser_id",
                        "value_usd")


# ---------------------------------------------------------------- latency


def impression_to_click_latency(s: Silver) -> DataFrame:
    """Click delay after the impression per format: count, mean and nearest-rank p50/p90."""
    c = s.clicks.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "impression_id", F.col("timestamp").alias("click_ts"))
    i = s.impressions.where(F.col("timestamp").isNotNull()).select(
        F.col("id").alias("impression_id"), "ad_id", F.col("timestamp").alias("imp_ts"))
    j = c.join(i, "impression_id").join(ad_dimension(s.ads), "ad_id").select(
        "format", ((F.unix_micros("click_ts") - F.unix_micros("imp_ts")) / F.lit(1e6)).alias("delay"))
    checkpoint_root(j.sparkSession)
    j = j.checkpoint()  # the join runs once for the counts and the percentiles
    stats = j.groupBy("format").agg(F.count(F.lit(1)).alias("clicks"), F.avg("delay").alias("mean_seconds"))
    pct = nearest_rank_percentiles(j, ["format"], "delay", [50, 90]).select(
        "format", F.col("p50").alias("p50_seconds"), F.col("p90").alias("p90_seconds"))
    return stats.join(pct, "format")


def click_to_conversion_latency(s: Silver) -> DataFrame:
    """Conversion delay after the click per objective: count and nearest-rank p50/p90 minutes."""
    v = s.conversions.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "click_id", F.col("timestamp").alias("conv_ts"))
    c = s.clicks.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col("id").alias("click_id"), "impression_id", F.col("timestamp").alias("click_ts"))
    i = s.impressions.select(F.col("id").alias("impression_id"), "ad_id")
    j = v.join(c, "click_id").join(i, "impression_id").join(ad_dimension(s.ads, s.campaigns), "ad_id").select(
        "objective", ((F.unix_micros("conv_ts") - F.unix_micros("click_ts")) / F.lit(6e7)).alias("delay"))
    checkpoint_root(j.sparkSession)
    j = j.checkpoint()  # the join runs once for the counts and the percentiles
    stats = j.groupBy("objective").agg(F.count(F.lit(1)).alias("conversions"))
    pct = nearest_rank_percentiles(j, ["objective"], "delay", [50, 90]).select(
        "objective", F.col("p50").alias("p50_minutes"), F.col("p90").alias("p90_minutes"))
    return stats.join(pct, "objective")


# ------------------------------------------------------------ query entry


def _q(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(Silver(spark, data_dir))
    run.__name__ = f"{fn.__name__}_query"
    run.__doc__ = fn.__doc__
    return run


def ads_never_shown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver ads that no silver impression shows."""
    s = Silver(spark, data_dir)
    return ads_never_shown(s.ads, s.impressions)


def campaigns_without_delivery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver campaigns none of whose ads has an impression."""
    s = Silver(spark, data_dir)
    return campaigns_without_delivery(s.campaigns, s.ads, s.impressions)


def ad_reach_by_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewer countries and impressions per ad."""
    return ad_reach_by_country(Silver(spark, data_dir).impressions)


def clicks_before_impression_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks timed before their impression."""
    s = Silver(spark, data_dir)
    return clicks_before_impression(s.impressions, s.clicks)


orphan_key_report_query = _q(orphan_key_report)
ctr_by_channel_objective_query = _q(ctr_by_channel_objective)
daily_ctr_by_format_query = _q(daily_ctr_by_format)
cpc_cpm_by_format_query = _q(cpc_cpm_by_format)
device_breakdown_query = _q(device_breakdown)
hourly_impressions_by_country_query = _q(hourly_impressions_by_country)
ctr_pivot_format_country_query = _q(ctr_pivot_format_country)
campaign_daily_spend_query = _q(campaign_daily_spend)
budget_pacing_alerts_query = _q(budget_pacing_alerts)
roas_by_advertiser_query = _q(roas_by_advertiser)
conversion_funnel_by_campaign_query = _q(conversion_funnel_by_campaign)
advertiser_share_of_spend_query = _q(advertiser_share_of_spend)
spend_rollup_hierarchy_query = _q(spend_rollup_hierarchy)
top_countries_by_spend_query = _q(top_countries_by_spend)
top_ads_by_ctr_query = _q(top_ads_by_ctr)
top_ads_by_impression_share_query = _q(top_ads_by_impression_share)
rolling_7day_ctr_by_campaign_query = _q(rolling_7day_ctr_by_campaign)
last_click_attribution_query = _q(last_click_attribution)
impression_to_click_latency_query = _q(impression_to_click_latency)
click_to_conversion_latency_query = _q(click_to_conversion_latency)


# ------------------------------------------------------------ expected-result SQL
# DuckDB statements over views raw_<entity>; SILVER_CTES_SQL defines silver.

_ROUND2 = "round(cast(cast({x} AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE"
_CHAIN = "FROM impressions i JOIN ads a ON i.ad_id = a.id JOIN campaigns m ON a.campaign_id = m.id "
_CHAIN_ADV = _CHAIN + "JOIN advertisers d ON m.advertiser_id = d.id "
_CLICKED = "clicked AS (SELECT DISTINCT impression_id FROM clicks WHERE id IS NOT NULL)"
_NCLK = "nclk AS (SELECT impression_id, count(*) AS c, coalesce(sum(cost_usd), 0) AS cc FROM clicks WHERE id IS NOT NULL GROUP BY 1)"


def _nearest_rank_sql(p: int) -> str:
    return f"max(CASE WHEN rn = greatest((n * {p} + 99) // 100, 1) THEN delay END)"


ADS_NEVER_SHOWN_SQL = (
    f"{SILVER_CTES_SQL} SELECT a.id AS ad_id, a.campaign_id, a.format FROM ads a "
    "WHERE NOT EXISTS (SELECT 1 FROM impressions i WHERE i.ad_id = a.id)"
)

CAMPAIGNS_WITHOUT_DELIVERY_SQL = (
    f"{SILVER_CTES_SQL} SELECT c.id AS campaign_id, c.advertiser_id, c.campaign_name FROM campaigns c "
    "WHERE NOT EXISTS (SELECT 1 FROM ads a JOIN impressions i ON i.ad_id = a.id WHERE a.campaign_id = c.id)"
)

AD_REACH_BY_COUNTRY_SQL = (
    f"{SILVER_CTES_SQL} SELECT ad_id, count(DISTINCT country)::BIGINT AS countries, count(*)::BIGINT AS impressions "
    "FROM impressions GROUP BY ad_id"
)

CLICKS_BEFORE_IMPRESSION_SQL = (
    f"{SILVER_CTES_SQL} SELECT c.id AS click_id, c.impression_id, "
    "((epoch_us(i.timestamp) - epoch_us(c.timestamp)) // 1000000)::BIGINT AS seconds_before "
    "FROM clicks c JOIN impressions i ON c.impression_id = i.id WHERE c.id IS NOT NULL "
    "AND c.timestamp IS NOT NULL AND i.timestamp IS NOT NULL AND c.timestamp < i.timestamp"
)


def _orphan_sql(name: str, child: str, fk: str, parent: str) -> str:
    return (
        f"SELECT '{name}' AS relation, count(*)::BIGINT AS child_rows, "
        f"count(*) FILTER (WHERE p.id IS NULL)::BIGINT AS orphan_rows FROM {child} c "
        f"LEFT JOIN (SELECT DISTINCT id FROM {parent} WHERE id IS NOT NULL) p ON c.{fk} = p.id WHERE c.{fk} IS NOT NULL"
    )


ORPHAN_KEY_REPORT_SQL = f"{SILVER_CTES_SQL} " + " UNION ALL ".join([
    _orphan_sql("campaign_advertiser", "campaigns", "advertiser_id", "advertisers"),
    _orphan_sql("ad_campaign", "ads", "campaign_id", "campaigns"),
    _orphan_sql("impression_ad", "impressions", "ad_id", "ads"),
    _orphan_sql("click_impression", "clicks", "impression_id", "impressions"),
    _orphan_sql("conversion_click", "conversions", "click_id", "clicks"),
])

CTR_BY_CHANNEL_OBJECTIVE_SQL = (
    f"{SILVER_CTES_SQL}, {_CLICKED}, g AS (SELECT m.channel, m.objective, count(*)::BIGINT AS impressions, "
    f"count(k.impression_id)::BIGINT AS clicked_impressions {_CHAIN}"
    "LEFT JOIN clicked k ON k.impression_id = i.id GROUP BY 1, 2) "
    f"SELECT channel, objective, impressions, clicked_impressions, "
    f"{_ROUND2.format(x='clicked_impressions / impressions * 100')} AS ctr FROM g"
)

DAILY_CTR_BY_FORMAT_SQL = (
    f"{SILVER_CTES_SQL}, {_NCLK}, g AS (SELECT CAST(i.timestamp AS DATE) AS day, a.format, "
    "count(*)::BIGINT AS impressions, coalesce(sum(n.c), 0)::BIGINT AS clicks FROM impressions i "
    "JOIN ads a ON i.ad_id = a.id LEFT JOIN nclk n ON n.impression_id = i.id WHERE i.timestamp IS NOT NULL "
    f"GROUP BY 1, 2) SELECT day, format, impressions, clicks, {_ROUND2.format(x='clicks / impressions * 100')} AS ctr FROM g"
)

CPC_CPM_BY_FORMAT_SQL = (
    f"{SILVER_CTES_SQL}, {_NCLK}, g AS (SELECT a.format, count(*)::BIGINT AS impressions, "
    "sum(i.cost_usd) AS impression_cost, coalesce(sum(n.c), 0)::BIGINT AS clicks, "
    "coalesce(sum(n.cc), 0.0)::DOUBLE AS click_cost FROM impressions i JOIN ads a ON i.ad_id = a.id "
    "LEFT JOIN nclk n ON n.impression_id = i.id GROUP BY 1) "
    "SELECT format, impressions, impression_cost, clicks, click_cost, impression_cost / impressions * 1000 AS cpm, "
    "CASE WHEN clicks > 0 THEN click_cost / clicks END AS cpc FROM g"
)

DEVICE_BREAKDOWN_SQL = (
    f"{SILVER_CTES_SQL}, {_NCLK}, surv AS ("
    + survivors_sql("raw_impressions", ["ad_id", "cost_usd", "country", "timestamp", "device"],
                    "id IS NOT NULL AND ad_id IS NOT NULL")
    + "), g AS (SELECT s.device, count(*)::BIGINT AS impressions, coalesce(sum(n.c), 0)::BIGINT AS clicks "
    "FROM surv s LEFT JOIN nclk n ON n.impression_id = s.id GROUP BY 1) "
    f"SELECT device, impressions, clicks, {_ROUND2.format(x='clicks / impressions * 100')} AS ctr FROM g"
)

HOURLY_IMPRESSIONS_BY_COUNTRY_SQL = (
    f"{SILVER_CTES_SQL} SELECT date_trunc('hour', timestamp) AS hour_start, country, count(*)::BIGINT AS impressions, "
    "sum(cost_usd) AS cost FROM impressions WHERE timestamp IS NOT NULL GROUP BY 1, 2"
)

CTR_PIVOT_FORMAT_COUNTRY_SQL = (
    f"{SILVER_CTES_SQL}, j AS (SELECT a.format, CASE WHEN i.country IN ('US', 'BR', 'AR', 'MX', 'ES') "
    "THEN i.country ELSE 'other' END AS b, i.id AS iid, c.id AS cid FROM impressions i JOIN ads a ON i.ad_id = a.id "
    "LEFT JOIN clicks c ON c.impression_id = i.id "
    "WHERE i.timestamp BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2027-12-31 00:00:00') "
    "SELECT format, "
    + ", ".join(
        _ROUND2.format(x=f"count(cid) FILTER (WHERE b = '{b}') / nullif(count(iid) FILTER (WHERE b = '{b}'), 0) * 100")
        + f" AS ctr_{b.lower()}" for b in ("US", "BR", "AR", "MX", "ES", "other"))
    + " FROM j GROUP BY format"
)

_DAILY_SPEND_SQL = (
    "SELECT a.campaign_id, CAST(i.timestamp AS DATE) AS day, count(*)::BIGINT AS impressions, "
    "sum(i.cost_usd) AS impression_cost, coalesce(sum(n.cc), 0.0)::DOUBLE AS click_cost, "
    f"sum(i.cost_usd) + coalesce(sum(n.cc), 0.0) AS spend {_CHAIN}"
    "LEFT JOIN nclk n ON n.impression_id = i.id WHERE i.timestamp IS NOT NULL GROUP BY 1, 2"
)

CAMPAIGN_DAILY_SPEND_SQL = f"{SILVER_CTES_SQL}, {_NCLK} {_DAILY_SPEND_SQL}"

BUDGET_PACING_ALERTS_SQL = (
    f"{SILVER_CTES_SQL}, {_NCLK}, s AS ({_DAILY_SPEND_SQL}) SELECT s.campaign_id, s.day, s.spend, m.daily_budget_usd, "
    "s.spend - m.daily_budget_usd AS overspend, CASE WHEN m.daily_budget_usd <> 0 THEN "
    "(s.spend - m.daily_budget_usd) / m.daily_budget_usd * 100 END AS overspend_pct "
    "FROM s JOIN campaigns m ON m.id = s.campaign_id WHERE s.spend > m.daily_budget_usd"
)

ROAS_BY_ADVERTISER_SQL = (
    f"{SILVER_CTES_SQL}, cv AS (SELECT click_id, sum(value_usd) AS v FROM conversions WHERE id IS NOT NULL GROUP BY 1), "
    "cs AS (SELECT c.impression_id, coalesce(sum(c.cost_usd), 0) AS cc, coalesce(sum(cv.v), 0) AS v FROM clicks c "
    "LEFT JOIN cv ON cv.click_id = c.id WHERE c.id IS NOT NULL GROUP BY 1), "
    "g AS (SELECT m.advertiser_id, sum(i.cost_usd) + coalesce(sum(s.cc), 0) AS spend, coalesce(sum(s.v), 0) AS cvv "
    f"{_CHAIN_ADV} LEFT JOIN cs s ON s.impression_id = i.id GROUP BY 1) "
    "SELECT advertiser_id, spend::DOUBLE AS spend, cvv::DOUBLE AS conversion_value, "
    "CASE WHEN spend <> 0 THEN cvv / spend END::DOUBLE AS roas FROM g"
)

CONVERSION_FUNNEL_BY_CAMPAIGN_SQL = (
    f"{SILVER_CTES_SQL}, cv AS (SELECT click_id, count(*) AS n FROM conversions WHERE id IS NOT NULL GROUP BY 1), "
    "cs AS (SELECT c.impression_id, count(*) AS c, coalesce(sum(cv.n), 0) AS v FROM clicks c "
    "LEFT JOIN cv ON cv.click_id = c.id WHERE c.id IS NOT NULL GROUP BY 1), "
    "g AS (SELECT a.campaign_id, count(*)::BIGINT AS impressions, count(s.impression_id)::BIGINT AS clicked_impressions, "
    f"coalesce(sum(s.c), 0)::BIGINT AS clicks, coalesce(sum(s.v), 0)::BIGINT AS conversions {_CHAIN}"
    "LEFT JOIN cs s ON s.impression_id = i.id GROUP BY 1) "
    "SELECT campaign_id, impressions, clicked_impressions, clicks, conversions, "
    "clicked_impressions / impressions AS click_rate, CASE WHEN clicks > 0 THEN conversions / clicks END AS conversion_rate "
    "FROM g"
)

ADVERTISER_SHARE_OF_SPEND_SQL = (
    f"{SILVER_CTES_SQL}, g AS (SELECT m.advertiser_id, sum(i.cost_usd) AS spend {_CHAIN_ADV}GROUP BY 1) "
    "SELECT advertiser_id, spend, CASE WHEN sum(spend) OVER () <> 0 THEN spend / sum(spend) OVER () * 100 END AS share_pct "
    "FROM g"
)

SPEND_ROLLUP_HIERARCHY_SQL = (
    f"{SILVER_CTES_SQL}, j AS (SELECT m.advertiser_id, a.campaign_id, i.ad_id, i.cost_usd {_CHAIN_ADV}) "
    "SELECT CASE grouping(advertiser_id, campaign_id, ad_id) WHEN 0 THEN 'ad' WHEN 1 THEN 'campaign' "
    "WHEN 3 THEN 'advertiser' ELSE 'total' END AS level, advertiser_id, campaign_id, ad_id, "
    "count(*)::BIGINT AS impressions, sum(cost_usd) AS spend FROM j GROUP BY ROLLUP (advertiser_id, campaign_id, ad_id)"
)

TOP_COUNTRIES_BY_SPEND_SQL = (
    f"{SILVER_CTES_SQL}, g AS (SELECT m.advertiser_id, i.country, sum(CAST(i.cost_usd AS DECIMAL(38,10))) AS spend, "
    f"count(*)::BIGINT AS impressions {_CHAIN_ADV}GROUP BY 1, 2), r AS (SELECT *, row_number() OVER "
    "(PARTITION BY advertiser_id ORDER BY spend DESC, country ASC) AS rk FROM g) "
    "SELECT advertiser_id, rk::INTEGER AS rank, country, spend::DOUBLE AS spend, impressions FROM r WHERE rk <= 3"
)

TOP_ADS_BY_CTR_SQL = (
    f"{SILVER_CTES_SQL}, {_CLICKED}, p AS (SELECT a.campaign_id, a.id AS ad_id, count(*)::BIGINT AS impressions, "
    "count(k.impression_id)::BIGINT AS clicked FROM impressions i JOIN ads a ON i.ad_id = a.id "
    "LEFT JOIN clicked k ON k.impression_id = i.id GROUP BY 1, 2 HAVING count(*) >= 100), "
    "r AS (SELECT *, clicked / impressions AS ctr, row_number() OVER (PARTITION BY campaign_id "
    "ORDER BY clicked / impressions DESC, impressions DESC, ad_id ASC) AS rk FROM p) "
    "SELECT campaign_id, rk::INTEGER AS rank, ad_id, impressions, clicked, ctr FROM r WHERE rk <= 5"
)

TOP_ADS_BY_IMPRESSION_SHARE_SQL = (
    f"{SILVER_CTES_SQL}, c AS (SELECT ad_id, count(*)::BIGINT AS impressions FROM impressions "
    "WHERE ad_id IS NOT NULL GROUP BY 1), n AS (SELECT count(*) AS n FROM impressions) "
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY impressions DESC, ad_id)::INTEGER AS rank, ad_id, impressions, "
    "impressions / n.n AS share FROM c, n) WHERE rank <= 10"
)

ROLLING_7DAY_CTR_BY_CAMPAIGN_SQL = (
    f"{SILVER_CTES_SQL}, {_CLICKED}, d AS (SELECT a.campaign_id, CAST(i.timestamp AS DATE) AS day, count(*) AS n, "
    "count(k.impression_id) AS k FROM impressions i JOIN ads a ON i.ad_id = a.id "
    "LEFT JOIN clicked k ON k.impression_id = i.id WHERE i.timestamp IS NOT NULL GROUP BY 1, 2) "
    "SELECT d1.campaign_id, d1.day, sum(d2.n)::BIGINT AS impressions, sum(d2.k)::BIGINT AS clicked_impressions, "
    "sum(d2.k) / sum(d2.n) AS ctr FROM d d1 JOIN d d2 ON d1.campaign_id = d2.campaign_id "
    "AND d2.day BETWEEN d1.day - 6 AND d1.day GROUP BY 1, 2"
)

LAST_CLICK_ATTRIBUTION_SQL = (
    f"{SILVER_CTES_SQL} SELECT v.id AS conversion_id, v.click_id, c.impression_id, i.ad_id, a.campaign_id, "
    "m.advertiser_id, v.value_usd FROM conversions v JOIN clicks c ON v.click_id = c.id "
    "JOIN impressions i ON c.impression_id = i.id JOIN ads a ON i.ad_id = a.id JOIN campaigns m ON a.campaign_id = m.id "
    "JOIN advertisers d ON m.advertiser_id = d.id WHERE v.id IS NOT NULL"
)

IMPRESSION_TO_CLICK_LATENCY_SQL = (
    f"{SILVER_CTES_SQL}, j AS (SELECT a.format, (epoch_us(c.timestamp) - epoch_us(i.timestamp)) / 1e6 AS delay "
    "FROM clicks c JOIN impressions i ON c.impression_id = i.id JOIN ads a ON i.ad_id = a.id "
    "WHERE c.id IS NOT NULL AND c.timestamp IS NOT NULL AND i.timestamp IS NOT NULL), "
    "r AS (SELECT format, delay, row_number() OVER (PARTITION BY format ORDER BY delay) AS rn, "
    "count(*) OVER (PARTITION BY format) AS n FROM j) "
    f"SELECT format, count(*)::BIGINT AS clicks, avg(delay) AS mean_seconds, {_nearest_rank_sql(50)} AS p50_seconds, "
    f"{_nearest_rank_sql(90)} AS p90_seconds FROM r GROUP BY format"
)

CLICK_TO_CONVERSION_LATENCY_SQL = (
    f"{SILVER_CTES_SQL}, j AS (SELECT m.objective, (epoch_us(v.timestamp) - epoch_us(c.timestamp)) / 6e7 AS delay "
    "FROM conversions v JOIN clicks c ON v.click_id = c.id JOIN impressions i ON c.impression_id = i.id "
    "JOIN ads a ON i.ad_id = a.id JOIN campaigns m ON a.campaign_id = m.id "
    "WHERE v.id IS NOT NULL AND c.id IS NOT NULL AND v.timestamp IS NOT NULL AND c.timestamp IS NOT NULL), "
    "r AS (SELECT objective, delay, row_number() OVER (PARTITION BY objective ORDER BY delay) AS rn, "
    "count(*) OVER (PARTITION BY objective) AS n FROM j) "
    f"SELECT objective, count(*)::BIGINT AS conversions, {_nearest_rank_sql(50)} AS p50_minutes, "
    f"{_nearest_rank_sql(90)} AS p90_minutes FROM r GROUP BY objective"
)
