"""Seeded test-table generation as Spark jobs, at any size.

Every random value is a uniform number in [0, 1) hashed from (seed, entity,
row id, field), so a table does not depend on the partition count or on
task retries, and a day's events do not depend on the date range asked for.
Event ids are ``epoch_day * per_day + n``, unique across days; children
draw their parent from the same day. Defects (NULLs, zeroes, missing URL
scheme, orphan keys, copied rows) are injected at given rates by
:func:`inject_defects`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SEED = 2026

# Category values of the advertising domain.
INDUSTRIES = ["Retail", "FinTech", "Gaming", "Travel", "SaaS"]
CHANNELS = ["Search", "Social", "Display", "Video"]
OBJECTIVES = ["Awareness", "Traffic", "Conversions"]
FORMATS = ["Banner", "Video", "Native", "SearchText"]
COUNTRIES = ["US", "BR", "AR", "MX", "ES", "DE", "GB", "FR", "IN", "CO", "CL", "IT", "CA", "JP", "PE", "UY"]
NAME_STEMS = ["Acme", "Brilyfa", "Cufati", "Tigorno", "Quakisa", "Orgorpi", "Treorly", "Nimbo", "Velta", "Zorin"]
NAME_KINDS = ["Outfitters", "Games", "Mercado", "Pay", "Cloud", "Travel", "Labs", "Foods"]
SLOGAN_WORDS = ["Rapid", "Rewards", "Winter", "Wins", "Bold", "Launch", "Summer", "Sale", "Smart", "Growth"]

ORPHAN_KEY = -1


def uniform(seed: int, entity: str, row_id: Column, field: str) -> Column:
    """A repeatable uniform value in [0, 1) for one field of one row."""
    h = F.xxhash64(F.lit(seed), F.lit(entity), row_id, F.lit(field))
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def choice(values: Sequence[str], u: Column) -> Column:
    """Uniform choice from a literal list."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def _field_uniform(seed: int, entity: str, id_col: str = "id"):
    def u(field: str) -> Column:
        return uniform(seed, entity, F.col(id_col), field)
    return u


def _landing(entity: str, run_date: dt.date) -> Column:
    return F.lit(f"{entity}_{run_date.isoformat()}.json")


def gen_advertisers(spark: SparkSession, n: int = 200, seed: int = DEFAULT_SEED,
                    run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or dt.date.today()
    ids = spark.range(1, n + 1)
    u = _field_uniform(seed, "advertisers")
    name = F.concat_ws(" ", choice(NAME_STEMS, u("stem")), choice(NAME_KINDS, u("kind")), F.col("id").cast("string"))
    slug = F.lower(F.regexp_replace(name, " ", "-"))
    return ids.select(
        "id", name.alias("advertiser_name"), choice(COUNTRIES, u("country")).alias("country"),
        choice(INDUSTRIES, u("industry")).alias("industry"),
        F.concat(F.lit("https://www."), slug, F.lit(".example")).alias("website"),
        _landing("advertisers", run_date).alias("landing_file"))


def gen_campaigns(spark: SparkSession, n: int = 2000, advertisers: int = 200, seed: int = DEFAULT_SEED,
                  run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or dt.date.today()
    u = _field_uniform(seed, "campaigns")
    title = F.initcap(F.concat_ws(" ", choice(SLOGAN_WORDS, u("w1")), choice(SLOGAN_WORDS, u("w2"))))
    return spark.range(1, n + 1).select(
        "id", (F.pmod(F.col("id"), F.lit(advertisers)) + 1).alias("advertiser_id"), title.alias("campaign_name"),
        choice(CHANNELS, u("channel")).alias("channel"),
        F.round(F.lit(50.0) + u("budget") * F.lit(2950.0), 2).alias("daily_budget_usd"),
        choice(OBJECTIVES, u("objective")).alias("objective"),
        _landing("campaigns", run_date).alias("landing_file"))


def gen_ads(spark: SparkSession, n: int = 500_000, campaigns: int = 2000, seed: int = DEFAULT_SEED,
            run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or dt.date.today()
    u = _field_uniform(seed, "ads")
    token = F.substring(F.sha2(F.concat_ws("|", F.lit(seed), F.lit("ads"), F.col("id").cast("string")), 256), 1, 32)
    return spark.range(1, n + 1).select(
        "id", (F.pmod(F.col("id"), F.lit(campaigns)) + 1).alias("campaign_id"),
        F.concat(F.lit("https://cdn.example/creatives/"), token, F.lit(".png")).alias("creative_url"),
        choice(FORMATS, u("format")).alias("format"),
        _landing("ads", run_date).alias("landing_file"))


def _event_days(start: dt.date | None, end: dt.date | None) -> tuple[dt.date, int]:
    if start is None and end is not None:
        raise ValueError("an end date needs a start date")
    if start is None:
        start = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    end = end or start
    return start, max(0, (end - start).days + 1)


def _events(spark: SparkSession, entity: str, per_day: int, start: dt.date, days: int) -> DataFrame:
    """Rows (id, epoch_day, n) for ``days`` days from ``start``; ids are unique across days."""
    first = (start - dt.date(1970, 1, 1)).days
    rows = spark.range(0, days * per_day).select(
        (F.lit(first) + F.floor(F.col("id") / per_day)).cast("long").alias("epoch_day"),
        F.pmod(F.col("id"), F.lit(per_day)).alias("n"))
    return rows.withColumn("id", F.col("epoch_day") * per_day + F.col("n"))


def _instant(epoch_day: Column, u: Column) -> Column:
    """ISO-8601 UTC text at a uniform second of the day (0 to 86,399)."""
    ts = F.timestamp_seconds(epoch_day * 86400 + F.floor(u * 86400))
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit("UTC"), ts), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")


def _landed_next_day(epoch_day: Column, entity: str) -> Column:
    return F.concat(F.lit(f"{entity}_"), F.date_format(F.date_from_unix_date((epoch_day + 1).cast("int")),
                                                       "yyyy-MM-dd"), F.lit(".json"))


def gen_impressions(spark: SparkSession, start: dt.date | None = None, end: dt.date | None = None,
                    per_day: int = 5000, ads: int = 500_000, seed: int = DEFAULT_SEED) -> DataFrame:
    start, days = _event_days(start, end)
    u = _field_uniform(seed, "impressions")
    ev = _events(spark, "impressions", per_day, start, days)
    return ev.select(
        "id", (F.floor(u("ad") * ads) + 1).cast("long").alias("ad_id"),
        F.round(F.lit(0.001) + u("cost") * F.lit(0.019), 6).alias("cost_usd"),
        choice(COUNTRIES, u("country")).alias("country"), _instant(F.col("epoch_day"), u("time")).alias("timestamp"),
        _landed_next_day(F.col("epoch_day"), "impressions").alias("landing_file"))


def gen_clicks(spark: SparkSession, start: dt.date | None = None, end: dt.date | None = None,
               per_day: int = 100, impressions_per_day: int = 5000, seed: int = DEFAULT_SEED) -> DataFrame:
    start, days = _event_days(start, end)
    u = _field_uniform(seed, "clicks")
    ev = _events(spark, "clicks", per_day, start, days)
    parent = F.col("epoch_day") * impressions_per_day + F.floor(u("parent") * impressions_per_day)
    return ev.select(
        "id", parent.cast("long").alias("impression_id"),
        F.round(F.lit(0.1) + u("cost") * F.lit(2.9), 4).alias("cost_usd"),
        _instant(F.col("epoch_day"), u("time")).alias("timestamp"),
        _landed_next_day(F.col("epoch_day"), "clicks").alias("landing_file"))


def gen_conversions(spark: SparkSession, start: dt.date | None = None, end: dt.date | None = None,
                    per_day: int = 8, clicks_per_day: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    start, days = _event_days(start, end)
    u = _field_uniform(seed, "conversions")
    ev = _events(spark, "conversions", per_day, start, days)
    parent = F.col("epoch_day") * clicks_per_day + F.floor(u("parent") * clicks_per_day)
    # Box-Muller: a standard normal from two uniforms; value is log-normal (mu 3, sigma 0.6).
    z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u("z1"))) * F.cos(F.lit(6.283185307179586) * u("z2"))
    return ev.select(
        "id", parent.cast("long").alias("click_id"), F.round(F.exp(F.lit(3.0) + F.lit(0.6) * z), 2).alias("value_usd"),
        _instant(F.col("epoch_day"), u("time")).alias("timestamp"),
        _landed_next_day(F.col("epoch_day"), "conversions").alias("landing_file"))


def inject_defects(df: DataFrame, rules: Sequence[tuple[str, str, float]], entity: str,
                   seed: int = DEFAULT_SEED, key: str = "id") -> DataFrame:
    """Apply defect rules ``(kind, column, rate)`` in order; kinds:

    ``null`` (set NULL), ``zero`` (set 0.0), ``strip_scheme`` (drop a leading
    ``http(s)://``), ``orphan`` (point the key at no parent) and ``copy``
    (add an exact copy of the row).
    """
    for kind, column, rate in rules:
        hit = uniform(seed, entity, F.col(key), f"defect:{kind}:{column}") < F.lit(rate)
        if kind == "null":
            df = df.withColumn(column, F.when(hit, F.lit(None)).otherwise(F.col(column)))
        elif kind == "zero":
            df = df.withColumn(column, F.when(hit, F.lit(0.0)).otherwise(F.col(column)))
        elif kind == "strip_scheme":
            df = df.withColumn(column, F.when(hit, F.regexp_replace(column, r"^https?://", "")).otherwise(F.col(column)))
        elif kind == "orphan":
            df = df.withColumn(column, F.when(hit, F.lit(ORPHAN_KEY)).otherwise(F.col(column)))
        elif kind == "copy":
            df = df.withColumn("_copies", F.when(hit, 2).otherwise(1)).withColumn(
                "_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")
        else:
            raise ValueError(f"unknown defect kind {kind!r}")
    return df


# The injected defects of the domain: missing URL scheme, zero budgets and costs,
# NULL creatives, copied impressions and orphan clicks and conversions.
DEFAULT_DEFECTS = {
    "advertisers": [("strip_scheme", "website", 0.02)],
    "campaigns": [("zero", "daily_budget_usd", 0.01)],
    "ads": [("null", "creative_url", 0.01)],
    "impressions": [("zero", "cost_usd", 0.01), ("copy", "id", 0.005)],
    "clicks": [("orphan", "impression_id", 0.005)],
    "conversions": [("orphan", "click_id", 0.01)],
}


def generate_day(spark: SparkSession, run_date: dt.date, scale: float = 1.0,
                 seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """One daily run's batches: dimension snapshots and yesterday's events, with defects."""
    n_adv, n_cmp, n_ads = max(1, int(200 * scale)), max(1, int(2000 * scale)), max(1, int(500_000 * scale))
    imp_day, clk_day, conv_day = max(1, int(5000 * scale)), max(1, int(100 * scale)), max(1, int(8 * scale))
    event_day = run_date - dt.timedelta(days=1)
    tables = {
        "advertisers": gen_advertisers(spark, n_adv, seed, run_date),
        "campaigns": gen_campaigns(spark, n_cmp, n_adv, seed, run_date),
        "ads": gen_ads(spark, n_ads, n_cmp, seed, run_date),
        "impressions": gen_impressions(spark, event_day, event_day, imp_day, n_ads, seed),
        "clicks": gen_clicks(spark, event_day, event_day, clk_day, imp_day, seed),
        "conversions": gen_conversions(spark, event_day, event_day, conv_day, clk_day, seed),
    }
    return {e: inject_defects(df, DEFAULT_DEFECTS[e], e, seed) for e, df in tables.items()}
