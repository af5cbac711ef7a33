"""Gold reports.

Both reports pre-aggregate impressions before they meet the dimensions:
impressions (partitioned by id after survivor selection) meet their
per-impression click counts without another shuffle of the large side, then
collapse to one row per (ad, country) with map-side partial aggregation. A
hot ad that holds a large share of all impressions therefore never moves as
raw rows, and the join to ads sees one row per ad and country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.columns import exact_sum, round_half_up, utc_midnight
from adlake.plans.facts import impression_facts
from adlake.plans.silver import SILVER_CTES_SQL, Silver
from adlake.session import ensure_utc, new_run_dir
from adlake.sources.tables import overwrite_table, read_table, sql_over

# Standing period of the gold format report, start and end dates inclusive.
DEFAULT_PERIOD = ("2025-01-01", "2027-12-31")

AD_FORMAT_PERFORMANCE_DDL = (
    "format string, country string, total_impressions bigint, total_clicks bigint, ctr double, "
    "start_date string, end_date string"
)
ADVERTISER_IMPRESSIONS_DDL = (
    "advertiser_id bigint, advertiser_name string, advertiser_country string, total_cost double, "
    "total_impressions bigint"
)


def in_period(ts: str, start: str, end: str, whole_end_day: bool = False):
    """Impression time within [start 00:00, end 00:00] UTC, or [start, end + 1 day) for whole days."""
    lo = utc_midnight(F.lit(start).cast("date"))
    if whole_end_day:
        return (F.col(ts) >= lo) & (F.col(ts) < utc_midnight(F.date_add(F.lit(end).cast("date"), 1)))
    return F.col(ts).between(lo, utc_midnight(F.lit(end).cast("date")))


def clicks_per_impression(clicks: DataFrame) -> DataFrame:
    """Per impression id: click rows (any id) and clicks with a non-null id."""
    return clicks.where(F.col("impression_id").isNotNull()).groupBy("impression_id").agg(
        F.count(F.lit(1)).alias("click_rows"), F.count("id").alias("click_ids")
    )


def impressions_with_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions with their click counts (0 when never clicked)."""
    per_imp = clicks_per_impression(clicks)
    return impressions.join(per_imp, impressions["id"] == per_imp["impression_id"], "left").select(
        *[impressions[c] for c in impressions.columns],
        F.coalesce(F.col("click_rows"), F.lit(0)).alias("click_rows"),
        F.coalesce(F.col("click_ids"), F.lit(0)).alias("click_ids"),
    )


def ad_format_performance(
    ads: DataFrame,
    impressions: DataFrame,
    clicks: DataFrame,
    start: str = DEFAULT_PERIOD[0],
    end: str = DEFAULT_PERIOD[1],
    distinct_impressions: bool = False,
    whole_end_day: bool = False,
) -> DataFrame:
    """Impressions, clicks and CTR (percent) per ad format and impression country.

    Default counting follows the left join of impressions to clicks: an
    impression with k clicks counts k times and CTR is clicks over joined
    rows. ``distinct_impressions`` counts each impression once and makes CTR
    the share of impressions with at least one click. Only impression time
    is filtered; the end bound is 00:00:00 of the end date unless
    ``whole_end_day``.
    """
    imps = impressions.where(in_period("timestamp", start, end, whole_end_day)).select("id", "ad_id", "country")
    enriched = impressions_with_clicks(imps, clicks)
    if distinct_impressions:
        rows = F.lit(1)
        clicked = F.when(F.col("click_ids") > 0, 1).otherwise(0)
    else:
        rows = F.greatest(F.col("click_rows"), F.lit(1))
        clicked = F.col("click_ids")
    per_ad = enriched.groupBy("ad_id", "country").agg(
        F.sum(rows).alias("n_rows"), F.sum("click_ids").alias("n_clicks"), F.sum(clicked).alias("n_clicked")
    )
    ad_format = ads.select(F.col("id").alias("ad_id"), "format")
    grouped = per_ad.join(ad_format, "ad_id").groupBy("format", "country").agg(
        F.sum("n_rows").cast("long").alias("total_impressions"),
        F.sum("n_clicks").cast("long").alias("total_clicks"),
        F.sum("n_clicked").cast("long").alias("_clicked"),
    )
    ctr = round_half_up(F.col("_clicked") / F.col("total_impressions") * 100, 2)
    return grouped.select(
        "format", "country", "total_impressions", "total_clicks", ctr.alias("ctr"),
        F.lit(start).alias("start_date"), F.lit(end).alias("end_date"),
    ).orderBy(F.desc("ctr"), "format", "country")


def advertiser_impressions(advertisers: DataFrame, campaigns: DataFrame, ads: DataFrame, impressions: DataFrame) -> DataFrame:
    """All-time impression count and exact impression cost per advertiser, most impressions first."""
    per_ad = impressions.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n"), exact_sum("cost_usd").alias("cost"))
    chain = (
        per_ad.join(ads.select(F.col("id").alias("ad_id"), "campaign_id"), "ad_id")
        .join(campaigns.select(F.col("id").alias("campaign_id"), "advertiser_id"), "campaign_id")
        .join(
            advertisers.select(
                F.col("id").alias("advertiser_id"),
                "advertiser_name",
                F.col("country").alias("advertiser_country"),
            ),
            "advertiser_id",
        )
    )
    grouped = chain.groupBy("advertiser_id", "advertiser_name", "advertiser_country").agg(
        F.sum("cost").alias("cost"), F.sum("n").cast("long").alias("total_impressions")
    )
    return grouped.select(
        "advertiser_id", "advertiser_name", "advertiser_country",
        F.round(F.col("cost"), 2).cast("double").alias("total_cost"), "total_impressions",
    ).orderBy(F.desc("total_impressions"), "advertiser_id")


def impression_detail(s: Silver) -> DataFrame:
    """One row per impression that reaches an advertiser: its chain, their attributes, cost and whether it was clicked."""
    chain = (
        s.ads.select(F.col("id").alias("ad_id"), "campaign_id", "format")
        .join(s.campaigns.select(F.col("id").alias("campaign_id"), "advertiser_id", "channel", "objective"), "campaign_id")
        .join(s.advertisers.select(F.col("id").alias("advertiser_id"), "advertiser_name", "industry"), "advertiser_id")
    )
    facts = impression_facts(s.impressions, s.clicks).select("ad_id", F.col("id").alias("impression_id"), "country", "timestamp", "cost_usd", "clicked")
    return facts.join(chain, "ad_id")


DETAIL_NAME = "impression_detail"

# Asked of the detail by default: each advertiser beside its industry as a whole.
INDUSTRY_BENCHMARK = f"""
WITH totals AS (
  SELECT advertiser_id, industry, count(*) AS impressions, sum(clicked) AS clicked, sum(CAST(cost_usd AS DECIMAL(38, 10))) AS cost
  FROM {DETAIL_NAME} GROUP BY advertiser_id, industry
), compared AS (
  SELECT *, sum(impressions) OVER same AS all_impressions, sum(clicked) OVER same AS all_clicked, sum(cost) OVER same AS all_cost
  FROM totals WINDOW same AS (PARTITION BY industry)
)
SELECT advertiser_id, industry, impressions,
       clicked / impressions AS ctr, CAST(cost AS DOUBLE) / impressions * 1000 AS cpm,
       all_clicked / all_impressions AS industry_ctr, CAST(all_cost AS DOUBLE) / all_impressions * 1000 AS industry_cpm
FROM compared
"""


def ask_detail(s: Silver, query: str = INDUSTRY_BENCHMARK, name: str = DETAIL_NAME) -> DataFrame:
    """Answer the caller's SQL over the impression detail, which the text reads as ``name``."""
    return sql_over(impression_detail(s), query, name)


def publish(spark: SparkSession, report: DataFrame, path: str, ddl: str, order: list) -> DataFrame:
    """Overwrite a gold table with ``report`` and return it read back in report order."""
    return overwrite_table(spark, report, path, ddl).orderBy(*order)


def _ad_format_order() -> list:
    return [F.desc("ctr"), "format", "country"]


def _advertiser_order() -> list:
    return [F.desc("total_impressions"), "advertiser_id"]


def ad_format_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold format x country report for the default period, published to a gold table."""
    s = Silver(spark, data_dir)
    report = ad_format_performance(s.ads, s.impressions, s.clicks)
    return publish(spark, report, f"{new_run_dir(spark, 'gold')}/ad_format_performance", AD_FORMAT_PERFORMANCE_DDL,
                   _ad_format_order())


def ad_format_performance_distinct_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format x country report counting each impression once."""
    s = Silver(spark, data_dir)
    return ad_format_performance(s.ads, s.impressions, s.clicks, distinct_impressions=True)


def ad_format_performance_whole_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format x country report for the first quarter of 2025, end day included in full."""
    s = Silver(spark, data_dir)
    return ad_format_performance(s.ads, s.impressions, s.clicks, "2025-01-01", "2025-03-31", whole_end_day=True)


def advertiser_impressions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold advertiser report, published to a gold table."""
    ensure_utc(spark)
    s = Silver(spark, data_dir)
    report = advertiser_impressions(s.advertisers, s.campaigns, s.ads, s.impressions)
    return publish(spark, report, f"{new_run_dir(spark, 'gold')}/advertiser_impressions",
                   ADVERTISER_IMPRESSIONS_DDL, _advertiser_order())


def industry_benchmark_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate and cost per thousand impressions of each advertiser and of its industry."""
    return ask_detail(Silver(spark, data_dir))


def overwrite_gold_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the format report for two periods into one gold table; the second replaces the first.

    A third write of a frame lacking a column is refused and leaves the
    second result in place.
    """
    s = Silver(spark, data_dir)
    path = f"{new_run_dir(spark, 'gold')}/ad_format_performance"
    first = ad_format_performance(s.ads, s.impressions, s.clicks, "2025-01-01", "2025-06-30")
    overwrite_table(spark, first, path, AD_FORMAT_PERFORMANCE_DDL)
    second = ad_format_performance(s.ads, s.impressions, s.clicks, "2025-03-01", "2025-03-31")
    overwrite_table(spark, second, path, AD_FORMAT_PERFORMANCE_DDL)
    try:
        overwrite_table(spark, second.drop("end_date"), path, AD_FORMAT_PERFORMANCE_DDL)
    except ValueError:
        pass
    else:
        raise AssertionError("a frame lacking a column was written over the gold table")
    return read_table(spark, path).orderBy(*_ad_format_order())


# Expected-result SQL (DuckDB) for the reports; each impression with k clicks counts k times.
_CTR_ROUND_SQL = "round(cast(cast({x} AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE"


def _format_report_sql(start: str, end: str, period: str, distinct: bool) -> str:
    if distinct:
        counts = (
            "count(DISTINCT i.id)::BIGINT AS total_impressions, count(c.id)::BIGINT AS total_clicks, "
            "count(DISTINCT CASE WHEN c.id IS NOT NULL THEN i.id END)::BIGINT AS clicked"
        )
        rate = "clicked / total_impressions * 100"
    else:
        counts = "count(i.id)::BIGINT AS total_impressions, count(c.id)::BIGINT AS total_clicks"
        rate = "total_clicks / total_impressions * 100"
    return (
        f"{SILVER_CTES_SQL}, g AS (SELECT a.format, i.country, {counts} FROM impressions i "
        "JOIN ads a ON i.ad_id = a.id LEFT JOIN clicks c ON c.impression_id = i.id "
        f"WHERE {period} GROUP BY a.format, i.country) "
        f"SELECT format, country, total_impressions, total_clicks, {_CTR_ROUND_SQL.format(x=rate)} AS ctr, "
        f"'{start}' AS start_date, '{end}' AS end_date FROM g ORDER BY ctr DESC, format, country"
    )


AD_FORMAT_PERFORMANCE_SQL = _format_report_sql(
    "2025-01-01", "2027-12-31",
    "i.timestamp BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2027-12-31 00:00:00'", False)

AD_FORMAT_PERFORMANCE_DISTINCT_SQL = _format_report_sql(
    "2025-01-01", "2027-12-31",
    "i.timestamp BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2027-12-31 00:00:00'", True)

AD_FORMAT_PERFORMANCE_WHOLE_DAYS_SQL = _format_report_sql(
    "2025-01-01", "2025-03-31",
    "i.timestamp >= TIMESTAMP '2025-01-01 00:00:00' AND i.timestamp < TIMESTAMP '2025-04-01 00:00:00'", False)

OVERWRITE_GOLD_REPORT_SQL = _format_report_sql(
    "2025-03-01", "2025-03-31",
    "i.timestamp BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'", False)

ADVERTISER_IMPRESSIONS_SQL = (
    f"{SILVER_CTES_SQL} SELECT v.id AS advertiser_id, v.advertiser_name, v.country AS advertiser_country, "
    "round(sum(CAST(i.cost_usd AS DECIMAL(38,10))), 2)::DOUBLE AS total_cost, count(*)::BIGINT AS total_impressions "
    "FROM impressions i JOIN ads a ON i.ad_id = a.id JOIN campaigns c ON a.campaign_id = c.id "
    "JOIN advertisers v ON c.advertiser_id = v.id GROUP BY v.id, v.advertiser_name, v.country "
    "ORDER BY total_impressions DESC, advertiser_id"
)

INDUSTRY_BENCHMARK_SQL = (
    f"{SILVER_CTES_SQL}, detail AS (SELECT v.id AS advertiser_id, v.industry, i.cost_usd, "
    "EXISTS (SELECT 1 FROM clicks c WHERE c.impression_id = i.id AND c.id IS NOT NULL) AS hit FROM impressions i "
    "JOIN ads a ON i.ad_id = a.id JOIN campaigns m ON a.campaign_id = m.id JOIN advertisers v ON m.advertiser_id = v.id), "
    "industries AS (SELECT industry, avg(hit::INTEGER) AS ctr, sum(cost_usd) / count(*) * 1000 AS cpm FROM detail GROUP BY industry) "
    "SELECT advertiser_id, d.industry, count(*)::BIGINT AS impressions, avg(hit::INTEGER) AS ctr, sum(cost_usd) / count(*) * 1000 AS cpm, "
    "any_value(n.ctr) AS industry_ctr, any_value(n.cpm) AS industry_cpm FROM detail d JOIN industries n ON n.industry = d.industry GROUP BY ALL"
)
