"""Reports that depend on when something was known: creatives in force and monthly invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.functions.columns import event_time, landing_date, trim_spaces, utc_date
from adlake.operators.cleaning import conform_raw
from adlake.operators.history import count_in_force, join_versions, row_versions
from adlake.plans.facts import impression_facts
from adlake.plans.silver import SILVER_CTES_SQL, Silver, _event_time_sql
from adlake.presets import ENTITIES


def landed_versions(s: Silver, entity: str, monthly: bool = False) -> DataFrame:
    """Raw records of an entity as known from each landing date, or month, on."""
    spec, day = ENTITIES[entity], landing_date("landing_file")
    return row_versions(conform_raw(s.raw(entity), spec), ["id"], F.trunc(day, "month") if monthly else day, spec.tiebreak)


def creative_version_performance(s: Silver) -> DataFrame:
    """Impressions and click-through rate of each creative that an ad has carried."""
    versions = landed_versions(s, "ads").select(
        F.col("id").alias("ad_id"), "valid_from", trim_spaces(F.coalesce("creative_url", F.lit("unknown"))).alias("creative_url"))
    before = F.lag("creative_url").over(Window.partitionBy("ad_id").orderBy("valid_from"))
    versions = versions.withColumn("_before", before).where("_before IS NULL OR _before <> creative_url").drop("_before")
    # Creatives change at midnight, so counts per ad and day are enough, and a busy ad is few rows.
    daily = impression_facts(s.impressions, s.clicks).groupBy("ad_id", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("clicked").alias("clicked"))
    counted = count_in_force(daily, versions, "ad_id", "day", ["impressions", "clicked"])
    ctr = F.when(F.col("impressions") > 0, F.col("clicked") / F.col("impressions"))
    return counted.select("ad_id", "valid_from", "creative_url", "impressions", "clicked", ctr.alias("ctr"))


def monthly_advertiser_invoices(s: Silver) -> DataFrame:
    """What each month's invoice adds to the amounts already invoiced, per advertiser and service month.

    Costs and the chain up to the advertiser all hold for a time. Amounts are summed per time that they
    hold, so that late and corrected records cost one pass over row versions, not one a month.
    """
    cents6 = lambda c: F.round(F.col(c).cast("decimal(38,18)"), 6).cast("decimal(28,6)")
    span = ["valid_from", "valid_to"]

    def summed(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key, "service_month", *span).agg(F.sum("cost").cast("decimal(28,6)").alias("cost"))

    service = F.trunc(utc_date(event_time("timestamp")), "month")
    impressions = landed_versions(s, "impressions", monthly=True).where("ad_id IS NOT NULL").select(
        F.col("id").alias("impression_id"), "ad_id", service.alias("service_month"), F.coalesce(cents6("cost_usd"), F.lit(0)).alias("cost"), *span)
    impressions = impressions.where("service_month IS NOT NULL")
    clicks = landed_versions(s, "clicks", monthly=True).where("cost_usd IS NOT NULL").select("impression_id", cents6("cost_usd").alias("cost"), *span)
    clicked = join_versions(clicks, impressions.drop("cost"), "impression_id")
    costs = summed(impressions.drop("impression_id").unionByName(clicked.drop("impression_id")), "ad_id")
    for entity, key, parent in (("ads", "ad_id", "campaign_id"), ("campaigns", "campaign_id", "advertiser_id")):
        links = landed_versions(s, entity, monthly=True).where(F.col(parent).isNotNull()).select(F.col("id").alias(key), parent, *span)
        costs = summed(join_versions(costs, links, key), parent)
    advertisers = landed_versions(s, "advertisers", monthly=True).select(F.col("id").alias("advertiser_id"), *span)
    costs = join_versions(costs, advertisers, "advertiser_id")
    events = F.array(F.struct(F.col("valid_from").alias("invoice_month"), F.col("cost").alias("change")),
                     F.struct(F.col("valid_to").alias("invoice_month"), (-F.col("cost")).alias("change")))
    changes = costs.select("advertiser_id", "service_month", F.inline(events)).where("invoice_month IS NOT NULL")
    monthly = changes.groupBy("advertiser_id", "service_month", "invoice_month").agg(F.sum("change").alias("change"))
    by_month = Window.partitionBy("advertiser_id", "service_month").orderBy("invoice_month")
    known = monthly.withColumn("known", F.round(F.sum("change").over(by_month), 2))
    amount = (F.col("known") - F.coalesce(F.lag("known").over(by_month), F.lit(0))).cast("decimal(18,2)")
    return known.select("advertiser_id", "invoice_month", "service_month", amount.alias("amount_usd")).where("amount_usd <> 0")


# ------------------------------------------------------------ query entry


def creative_version_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate of each creative, each impression credited to the one in force."""
    return creative_version_performance(Silver(spark, data_dir))


def monthly_advertiser_invoices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly invoices with late and corrected records as adjustments."""
    return monthly_advertiser_invoices(Silver(spark, data_dir))


# ------------------------------------------------------------ expected-result SQL

_LANDED = r"try_cast(regexp_extract(landing_file, '_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE)"

CREATIVE_VERSION_PERFORMANCE_SQL = (
    f"{SILVER_CTES_SQL}, landed AS (SELECT id, {_LANDED} AS day, trim(coalesce(creative_url, 'unknown'), ' ') AS url, "
    "row_number() OVER (PARTITION BY id, landing_file ORDER BY campaign_id NULLS LAST, creative_url NULLS LAST, format NULLS LAST) AS r "
    "FROM raw_ads WHERE id IS NOT NULL), "
    "turns AS (SELECT *, lag(url) OVER (PARTITION BY id ORDER BY day) AS before FROM landed WHERE r = 1), "
    "versions AS (SELECT id, day, url, lag(day) OVER (PARTITION BY id ORDER BY day) AS earlier, lead(day) OVER (PARTITION BY id ORDER BY day) AS later "
    "FROM turns WHERE before IS DISTINCT FROM url), "
    "seen AS (SELECT i.*, EXISTS (SELECT 1 FROM clicks c WHERE c.impression_id = i.id AND c.id IS NOT NULL) AS hit FROM impressions i) "
    "SELECT v.id AS ad_id, v.day AS valid_from, v.url AS creative_url, count(s.id)::BIGINT AS impressions, "
    "count(*) FILTER (WHERE s.hit)::BIGINT AS clicked, count(*) FILTER (WHERE s.hit) / nullif(count(s.id), 0) AS ctr "
    "FROM versions v LEFT JOIN seen s ON s.ad_id = v.id AND (v.earlier IS NULL OR s.timestamp >= v.day) "
    "AND (v.later IS NULL OR s.timestamp < v.later) AND s.timestamp IS NOT NULL GROUP BY v.id, v.day, v.url"
)


def _as_of_sql(entity: str, columns: str) -> str:
    """Survivors of an entity over the rows landed by the end of each month ``l``."""
    order = ", ".join(f"r.{c} NULLS LAST" for c in ENTITIES[entity].tiebreak)
    required = " AND ".join(f"{c} IS NOT NULL" for c in ("id", *ENTITIES[entity].drop_nulls))
    return (f"{entity} AS (SELECT l, id, {columns} FROM (SELECT l, r.*, row_number() OVER (PARTITION BY l, r.id ORDER BY {_LANDED} DESC, {order}) AS n "
            f"FROM raw_{entity} r JOIN months ON {_LANDED} < l + INTERVAL 1 MONTH) WHERE n = 1 AND {required})")


MONTHLY_ADVERTISER_INVOICES_SQL = (
    "WITH files AS (" + " UNION ".join(f"SELECT {_LANDED} AS d FROM raw_{e}" for e in ("advertisers", "campaigns", "ads", "impressions", "clicks")) + "), "
    "months AS (SELECT unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH))::DATE AS l FROM files), "
    + ", ".join([
        _as_of_sql("advertisers", "true AS known"), _as_of_sql("campaigns", "advertiser_id"), _as_of_sql("ads", "campaign_id"),
        _as_of_sql("impressions", f"ad_id, round(CAST(coalesce(cost_usd, 0) AS DECIMAL(38,18)), 6) AS cost, date_trunc('month', {_event_time_sql('timestamp')})::DATE AS m"),
        _as_of_sql("clicks", "impression_id, round(CAST(cost_usd AS DECIMAL(38,18)), 6) AS cost")])
    + ", costs AS (SELECT l, id, ad_id, m, cost FROM impressions UNION ALL "
    "SELECT i.l, i.id, i.ad_id, i.m, c.cost FROM impressions i JOIN clicks c ON c.l = i.l AND c.impression_id = i.id WHERE c.cost IS NOT NULL), "
    "known AS (SELECT v.id AS a, x.m, x.l, round(sum(x.cost), 2) AS amount FROM costs x JOIN ads d ON d.l = x.l AND d.id = x.ad_id "
    "JOIN campaigns g ON g.l = x.l AND g.id = d.campaign_id JOIN advertisers v ON v.l = x.l AND v.id = g.advertiser_id WHERE x.m IS NOT NULL GROUP BY ALL) "
    "SELECT coalesce(n.a, o.a) AS advertiser_id, coalesce(n.l, (o.l + INTERVAL 1 MONTH)::DATE) AS invoice_month, coalesce(n.m, o.m) AS service_month, "
    "CAST(coalesce(n.amount, 0) - coalesce(o.amount, 0) AS DECIMAL(18,2)) AS amount_usd "
    "FROM known n FULL JOIN known o ON n.a = o.a AND n.m = o.m AND n.l = (o.l + INTERVAL 1 MONTH)::DATE "
    "WHERE coalesce(n.amount, 0) <> coalesce(o.amount, 0) AND (n.l IS NOT NULL OR o.l < (SELECT max(l) FROM months))"
)
