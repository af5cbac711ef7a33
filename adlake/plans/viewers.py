"""The viewer feed: taken in by configuration, then reach, frequency and multi-touch attribution."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.operators.cleaning import clean_by_rules
from adlake.plans.etl import Lake, load_all, refresh_silver
from adlake.plans.silver import SILVER_CTES_SQL, Silver, survivors_sql
from adlake.presets import EXPOSURES
from adlake.session import new_run_dir
from adlake.sources.landing import land_json
from adlake.sources.raw import read_raw

LOOKBACK_HOURS = 168
SLICE_HOURS = 24
FREQUENCY_CAP = 2  # impressions of a campaign per viewer within LOOKBACK_HOURS
HOUR = 3_600_000_000  # microseconds
SHARE = "decimal(38,18)"  # shares are summed exactly, so that differences of running sums are too


def exposures(s: Silver) -> DataFrame:
    """One viewer per impression, cleaned."""
    return clean_by_rules(s.raw("exposures"), EXPOSURES)


def seen_impressions(s: Silver) -> DataFrame:
    """Silver impressions with their viewer, null where unknown."""
    viewers = exposures(s).select(F.col("impression_id").alias("id"), "viewer_id")
    return s.impressions.join(viewers, "id", "left")


def campaign_reach_frequency(s: Silver) -> DataFrame:
    """Impressions, identified ones, distinct viewers and impressions per viewer of each campaign.

    Viewers are counted in two steps, first per campaign and viewer, so that no task holds all viewers of a campaign.
    """
    per_ad = seen_impressions(s).groupBy("ad_id", "viewer_id").agg(F.count(F.lit(1)).alias("n"))
    chain = s.ads.select(F.col("id").alias("ad_id"), "campaign_id").join(s.campaigns.select(F.col("id").alias("campaign_id")), "campaign_id")
    per_viewer = per_ad.join(chain, "ad_id").groupBy("campaign_id", "viewer_id").agg(F.sum("n").alias("n"))
    totals = per_viewer.groupBy("campaign_id").agg(
        F.sum("n").alias("impressions"),
        F.coalesce(F.sum(F.when(F.col("viewer_id").isNotNull(), F.col("n"))), F.lit(0)).alias("identified"),
        F.count("viewer_id").alias("reach"))
    return totals.select("*", F.when(F.col("reach") > 0, F.col("identified") / F.col("reach")).alias("frequency"))


def campaign_audience_overlap(s: Silver) -> DataFrame:
    """Pairs of an advertiser's campaigns with viewers in common, and the shared part of the smaller audience.

    Viewers who saw the same campaigns of an advertiser are counted together before pairs are formed, so
    the pairs grow with the different combinations of campaigns, not with the viewers.
    """
    per_ad = seen_impressions(s).filter("viewer_id IS NOT NULL").select("ad_id", "viewer_id").distinct()
    chain = s.ads.select(F.col("id").alias("ad_id"), "campaign_id").join(s.campaigns.select(F.col("id").alias("campaign_id"), "advertiser_id"), "campaign_id")
    audiences = per_ad.join(chain, "ad_id").filter("advertiser_id IS NOT NULL")
    seen = audiences.groupBy("advertiser_id", "viewer_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("seen"))
    counted = seen.groupBy("advertiser_id", "seen").agg(F.count(F.lit(1)).alias("viewers"))
    one = counted.select("*", F.explode("seen").alias("campaign_a"))
    # A campaign's pair with itself is its reach.
    both = one.select("*", F.explode(F.filter("seen", lambda c: c >= F.col("campaign_a"))).alias("campaign_b"))
    shared = both.groupBy("advertiser_id", "campaign_a", "campaign_b").agg(F.sum("viewers").alias("shared"))
    reach_a, reach_b = (shared.filter("campaign_a = campaign_b").select(f"campaign_{x}", F.col("shared").alias(f"reach_{x}")) for x in "ab")
    pairs = shared.filter("campaign_a < campaign_b").join(reach_a, "campaign_a").join(reach_b, "campaign_b")
    return pairs.select("campaign_a", "campaign_b", "advertiser_id", "reach_a", "reach_b", "shared", (F.col("shared") / F.least("reach_a", "reach_b")).alias("overlap"))


def beyond_cap(seen: DataFrame, cap: int = FREQUENCY_CAP, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """The rows of ``seen`` (campaign_id, viewer_id, at, id, cost_usd) that a frequency cap would have cut.

    An impression is cut if the viewer was served ``cap`` others of the campaign less than ``hours`` before;
    cut ones don't count. Each viewer's impressions pass in order of time and id, and only the last
    ``cap`` served times are held.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, served = None, deque(maxlen=cap)
        for frame in frames:
            beyond = []
            for campaign, viewer, at in zip(frame["campaign_id"], frame["viewer_id"], frame["at"], strict=True):
                if (campaign, viewer) != current:
                    current = (campaign, viewer)
                    served.clear()
                beyond.append(len(served) == cap and at - served[0] < hours * HOUR)
                if not beyond[-1]:
                    served.append(at)
            yield frame[pd.Series(beyond, index=frame.index, dtype=bool)]

    key = ["campaign_id", "viewer_id"]
    return seen.repartition(*key).sortWithinPartitions(*key, "at", "id").mapInPandas(cut, seen.schema)


def frequency_cap_simulation(s: Silver) -> DataFrame:
    """What a frequency cap would have cut from each campaign: impressions, their clicks and the cost of both."""
    chain = s.ads.select(F.col("id").alias("ad_id"), "campaign_id").join(s.campaigns.select(F.col("id").alias("campaign_id")), "campaign_id")
    totals = s.impressions.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n")).join(chain, "ad_id").groupBy("campaign_id").agg(F.sum("n").alias("impressions"))
    known = seen_impressions(s).filter("viewer_id IS NOT NULL AND timestamp IS NOT NULL").join(chain, "ad_id")
    cut = beyond_cap(known.select("campaign_id", "viewer_id", F.unix_micros("timestamp").alias("at"), "id", "cost_usd"))
    clicks = s.clicks.filter("id IS NOT NULL").groupBy(F.col("impression_id").alias("id")).agg(F.count(F.lit(1)).alias("clicks"), F.sum("cost_usd").alias("click_cost"))
    cost = F.coalesce("cost_usd", F.lit(0.0)) + F.coalesce("click_cost", F.lit(0.0))
    lost = cut.join(clicks, "id", "left").groupBy("campaign_id").agg(F.count(F.lit(1)).alias("cut"), F.sum("clicks").alias("lost_clicks"), F.sum(cost).alias("saved"))
    return totals.join(lost, "campaign_id", "left").fillna(0, ["cut", "lost_clicks", "saved"])


def share_among_touches(touches: DataFrame, conversions: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Each touch with the conversions that it helped and its share of them and of their value.

    ``touches`` (viewer_id, at, ...) are impressions, ``conversions`` (viewer_id, at, value) come up to
    ``lookback_hours`` later; both times are in microseconds. Every conversion is shared equally among its
    viewer's touches in that time. No touch is paired with a conversion: running sums over a viewer's events
    give both sides their numbers. Time is cut into slices, each with the touches that reach into it, so
    that a busy viewer is spread over many groups.
    """
    span, width = lookback_hours * HOUR, SLICE_HOURS * HOUR
    slices = F.sequence(F.floor(F.col("at") / width), F.floor((F.col("at") + span) / width))
    others = [c for c in touches.columns if c not in ("viewer_id", "at")]
    sliced = conversions.select("viewer_id", F.floor(F.col("at") / width).alias("slice"), "at", F.col("value").cast(SHARE).alias("value"))
    reached = touches.select("*", F.explode(slices).alias("slice")).join(sliced.select("viewer_id", "slice").distinct(), ["viewer_id", "slice"], "left_semi")
    events = reached.withColumn("converts", F.lit(0)).unionByName(sliced.withColumn("converts", F.lit(1)), allowMissingColumns=True)
    order = Window.partitionBy("viewer_id", "slice").orderBy("at")

    def between(total: Column, first: int, last: int) -> Column:
        """``total`` over events from ``first`` to ``last`` microseconds from a row's own time."""
        upto = lambda end: F.coalesce(total.over(order.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
        return upto(last) - upto(first - 1)

    touched = events.withColumn("shared_by", between(F.sum(1 - F.col("converts")), -span, 0))
    part = lambda amount: F.when((F.col("converts") == 1) & (F.col("shared_by") > 0), (amount / F.col("shared_by")).cast(SHARE))
    shares = touched.withColumns({"one": F.when(part(F.lit(1)).isNotNull(), 1), "credit": part(F.lit(1).cast(SHARE)), "worth": part(F.col("value"))})
    helped = {name: between(F.sum(c), 0, span) for name, c in (("touches", "one"), ("conversion_credit", "credit"), ("value_credit", "worth"))}
    return shares.withColumns(helped).where("converts = 0 AND touches > 0").select("viewer_id", "at", *others, *helped)


def multi_touch_attribution(s: Silver) -> DataFrame:
    """Conversions and their value, shared among all ads that the viewer saw in the week before."""
    seen = seen_impressions(s).where("viewer_id IS NOT NULL")
    micros = F.unix_micros("timestamp").alias("at")
    converted = s.conversions.where("id IS NOT NULL AND value_usd IS NOT NULL AND timestamp IS NOT NULL").select("click_id", F.col("value_usd").alias("value"), micros)
    clicks = s.clicks.select(F.col("id").alias("click_id"), F.col("impression_id").alias("id"))
    conversions = converted.join(clicks, "click_id").join(seen.select("id", "viewer_id"), "id").select("viewer_id", "at", "value")
    touches = seen.where("timestamp IS NOT NULL").select("viewer_id", micros, "ad_id")
    return share_among_touches(touches, conversions).groupBy("ad_id").agg(
        F.sum("touches").cast("long").alias("touches"), F.sum("conversion_credit").cast("double").alias("conversion_credit"),
        F.sum("value_credit").cast("double").alias("value_credit"))


# ------------------------------------------------------------ query entry


def onboard_new_entity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load and clean the viewer feed as a lake's own entity; a second run must change nothing."""
    lake = Lake(spark, new_run_dir(spark, "lake"), entities={EXPOSURES.name: EXPOSURES})
    lake.create_tables()
    land_json(read_raw(spark, data_dir, EXPOSURES.name), lake.landing, EXPOSURES.name)
    load_all(lake)
    refresh_silver(lake)
    if load_all(lake).count() or any(refresh_silver(lake).values()):
        raise AssertionError("a second run loaded or cleaned files again")
    return lake.read_silver(EXPOSURES.name)


def campaign_reach_frequency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and frequency per campaign."""
    return campaign_reach_frequency(Silver(spark, data_dir))


def campaign_audience_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns of one advertiser that reach the same viewers."""
    return campaign_audience_overlap(Silver(spark, data_dir))


def frequency_cap_simulation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What two impressions a week per viewer would have saved and cost each campaign."""
    return frequency_cap_simulation(Silver(spark, data_dir))


def multi_touch_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per ad for all conversions of viewers who saw it in the week before."""
    return multi_touch_attribution(Silver(spark, data_dir))


# ------------------------------------------------------------ expected-result SQL

ONBOARD_NEW_ENTITY_SQL = (
    "SELECT impression_id, viewer_id, upper(trim(coalesce(id_type, 'unknown'), ' ')) AS id_type FROM ("
    + survivors_sql("raw_exposures", ["viewer_id", "id_type"], "impression_id IS NOT NULL AND viewer_id IS NOT NULL").replace(
        "PARTITION BY id", "PARTITION BY impression_id") + ")"
)

_SEEN_SQL = f"{SILVER_CTES_SQL}, exposures AS ({ONBOARD_NEW_ENTITY_SQL})"

CAMPAIGN_REACH_FREQUENCY_SQL = (
    f"{_SEEN_SQL} SELECT m.id AS campaign_id, count(*)::BIGINT AS impressions, count(e.viewer_id)::BIGINT AS identified, "
    "count(DISTINCT e.viewer_id)::BIGINT AS reach, count(e.viewer_id) / nullif(count(DISTINCT e.viewer_id), 0) AS frequency "
    "FROM impressions i JOIN ads a ON i.ad_id = a.id JOIN campaigns m ON a.campaign_id = m.id "
    "LEFT JOIN exposures e ON e.impression_id = i.id GROUP BY m.id"
)

CAMPAIGN_AUDIENCE_OVERLAP_SQL = (
    f"{_SEEN_SQL}, audience AS (SELECT DISTINCT m.id AS campaign_id, m.advertiser_id, e.viewer_id FROM impressions i JOIN ads a ON i.ad_id = a.id "
    "JOIN campaigns m ON a.campaign_id = m.id JOIN exposures e ON e.impression_id = i.id), "
    "reach AS (SELECT campaign_id, count(*)::BIGINT AS n FROM audience GROUP BY campaign_id), "
    "pairs AS (SELECT x.campaign_id AS a, y.campaign_id AS b, x.advertiser_id, count(*)::BIGINT AS shared FROM audience x JOIN audience y "
    "ON x.viewer_id = y.viewer_id AND x.advertiser_id = y.advertiser_id AND x.campaign_id < y.campaign_id GROUP BY ALL) "
    "SELECT a AS campaign_a, b AS campaign_b, advertiser_id, r.n AS reach_a, q.n AS reach_b, shared, shared / least(r.n, q.n) AS overlap "
    "FROM pairs JOIN reach r ON r.campaign_id = a JOIN reach q ON q.campaign_id = b"
)

# Walks along each viewer's impressions of a campaign; s1 and s2 are the last two served times.
FREQUENCY_CAP_SIMULATION_SQL = (
    f"{_SEEN_SQL.replace('WITH ', 'WITH RECURSIVE ', 1)}, shown AS (SELECT i.id, i.cost_usd, i.timestamp AS t, m.id AS campaign_id, e.viewer_id FROM impressions i "
    "JOIN ads a ON i.ad_id = a.id JOIN campaigns m ON a.campaign_id = m.id LEFT JOIN exposures e ON e.impression_id = i.id), "
    "queue AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY campaign_id, viewer_id ORDER BY t, id) AS k FROM shown WHERE viewer_id IS NOT NULL AND t IS NOT NULL), "
    "walk AS (SELECT campaign_id, viewer_id, k, id, cost_usd, NULL::TIMESTAMP AS s1, t::TIMESTAMP AS s2, false AS cut FROM queue WHERE k = 1 "
    "UNION ALL SELECT campaign_id, viewer_id, k, id, cost_usd, CASE WHEN cut THEN s1 ELSE s2 END, CASE WHEN cut THEN s2 ELSE t END, cut FROM ("
    "SELECT q.campaign_id, q.viewer_id, q.k, q.id, q.cost_usd, w.s1, w.s2, q.t::TIMESTAMP AS t, "
    f"coalesce(q.t::TIMESTAMP < w.s1 + INTERVAL {LOOKBACK_HOURS} HOUR, false) AS cut "
    "FROM walk w JOIN queue q ON q.campaign_id = w.campaign_id AND q.viewer_id = w.viewer_id AND q.k = w.k + 1)), "
    "lost AS (SELECT impression_id, count(*) AS n, sum(cost_usd) AS cost FROM clicks WHERE id IS NOT NULL GROUP BY impression_id), "
    "gone AS (SELECT campaign_id, count(*) AS cut, sum(coalesce(n, 0)) AS clicks, sum(coalesce(cost_usd, 0) + coalesce(cost, 0)) AS saved "
    "FROM walk LEFT JOIN lost ON impression_id = id WHERE cut GROUP BY campaign_id) "
    "SELECT campaign_id, count(*)::BIGINT AS impressions, coalesce(any_value(cut), 0)::BIGINT AS cut, coalesce(any_value(clicks), 0)::BIGINT AS lost_clicks, "
    "coalesce(any_value(saved), 0.0)::DOUBLE AS saved FROM shown LEFT JOIN gone USING (campaign_id) GROUP BY campaign_id"
)

MULTI_TOUCH_ATTRIBUTION_SQL = (
    f"{_SEEN_SQL}, sold AS (SELECT v.id, v.value_usd, v.timestamp AS t, e.viewer_id FROM conversions v JOIN clicks c ON v.click_id = c.id "
    "JOIN impressions i ON c.impression_id = i.id JOIN exposures e ON e.impression_id = i.id "
    "WHERE v.id IS NOT NULL AND v.value_usd IS NOT NULL AND v.timestamp IS NOT NULL), "
    "pairs AS (SELECT s.id, s.value_usd, i.ad_id, count(*) OVER (PARTITION BY s.id) AS n FROM sold s JOIN exposures e ON e.viewer_id = s.viewer_id "
    f"JOIN impressions i ON i.id = e.impression_id AND i.timestamp BETWEEN s.t - INTERVAL {LOOKBACK_HOURS} HOUR AND s.t) "
    "SELECT ad_id, count(*)::BIGINT AS touches, sum(1.0::DOUBLE / n) AS conversion_credit, sum(value_usd / n) AS value_credit FROM pairs GROUP BY ad_id"
)
