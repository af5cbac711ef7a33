"""Silver layer: raw or bronze rows of each entity cleaned by its spec.

``clean_<entity>_query(spark, data_dir)`` merges the cleaned rows of a data
folder into a silver table; :class:`Silver` gives the six cleaned frames to the reports.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adlake.operators.cleaning import clean_by_rules
from adlake.presets import ENTITIES
from adlake.session import ensure_utc, new_run_dir
from adlake.sources.raw import read_raw
from adlake.sources.tables import merge_into_table


def clean_entity(raw: DataFrame, entity: str, on_error: str = "raise") -> DataFrame:
    """Clean raw (or bronze) rows of ``entity`` with its preset rules."""
    return clean_by_rules(raw, ENTITIES[entity], on_error)


class Silver:
    """Lazily built silver frames of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, on_error: str = "raise") -> None:
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.on_error = on_error

    def raw(self, entity: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, entity)

    def clean(self, entity: str) -> DataFrame:
        return clean_entity(self.raw(entity), entity, self.on_error)

    @cached_property
    def advertisers(self) -> DataFrame:
        return self.clean("advertisers")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.clean("campaigns")

    @cached_property
    def ads(self) -> DataFrame:
        return self.clean("ads")

    @cached_property
    def impressions(self) -> DataFrame:
        return self.clean("impressions")

    @cached_property
    def clicks(self) -> DataFrame:
        return self.clean("clicks")

    @cached_property
    def conversions(self) -> DataFrame:
        return self.clean("conversions")


def _upserted(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The entity's cleaned rows merged by key into a silver table, read back from it."""
    spec, path = ENTITIES[entity], f"{new_run_dir(spark, 'silver')}/{entity}"
    return merge_into_table(spark, Silver(spark, data_dir).clean(entity), path, spec.keys, spec.silver_ddl, unique_source=True)


def clean_advertisers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current-state advertisers."""
    return _upserted(spark, data_dir, "advertisers")


def clean_campaigns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current-state campaigns."""
    return _upserted(spark, data_dir, "campaigns")


def clean_ads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current-state ads."""
    return _upserted(spark, data_dir, "ads")


def clean_impressions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed impressions: one per id, keyless rows dropped, country normalised, time parsed."""
    return _upserted(spark, data_dir, "impressions")


def clean_clicks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks: one per id (NULL id kept once), time parsed."""
    return _upserted(spark, data_dir, "clicks")


def clean_conversions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed conversions: one per id (NULL id kept once), time parsed."""
    return _upserted(spark, data_dir, "conversions")


# Expected-result SQL (DuckDB dialect) stating what each silver table holds. The
# raw tables are views named ``raw_<entity>``. Used by the test-suite.

_LANDING_DATE_SQL = r"try_cast(regexp_extract(landing_file, '_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE)"
_CLOCK_SQL = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"


def _event_time_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T{_CLOCK_SQL}(Z|[+-]\\d{{2}}:\\d{{2}})') "
        f"THEN timezone('UTC', try_cast({c} AS TIMESTAMPTZ)) "
        f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} {_CLOCK_SQL}') "
        f"THEN try_cast({c} AS TIMESTAMP) END"
    )


def survivors_sql(table: str, tiebreak: list[str], where: str = "TRUE") -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in tiebreak)
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_LANDING_DATE_SQL} DESC NULLS LAST, "
        f"landing_file DESC NULLS LAST, {order}) AS _rn FROM {table}) WHERE _rn = 1 AND {where}"
    )


_CLEAN_SELECT = {
    "advertisers": (
        "SELECT id, trim(coalesce(advertiser_name, 'unknown'), ' ') AS advertiser_name, "
        "upper(trim(coalesce(country, 'unknown'), ' ')) AS country, "
        "trim(coalesce(industry, 'unknown'), ' ') AS industry, trim(website, ' ') AS website",
        ["advertiser_name", "country", "industry", "website"], "id IS NOT NULL"),
    "campaigns": (
        "SELECT id, advertiser_id, trim(coalesce(campaign_name, 'unknown'), ' ') AS campaign_name, "
        "trim(coalesce(channel, 'unknown'), ' ') AS channel, coalesce(daily_budget_usd, 0.0) AS daily_budget_usd, "
        "trim(coalesce(objective, 'unknown'), ' ') AS objective",
        ["advertiser_id", "campaign_name", "channel", "daily_budget_usd", "objective"],
        "id IS NOT NULL AND advertiser_id IS NOT NULL"),
    "ads": (
        "SELECT id, campaign_id, trim(coalesce(creative_url, 'unknown'), ' ') AS creative_url, "
        "trim(coalesce(format, 'unknown'), ' ') AS format",
        ["campaign_id", "creative_url", "format"], "id IS NOT NULL AND campaign_id IS NOT NULL"),
    "impressions": (
        "SELECT id, ad_id, coalesce(cost_usd, 0.0) AS cost_usd, upper(trim(coalesce(country, 'unknown'), ' ')) AS country, "
        + _event_time_sql("timestamp") + " AS timestamp",
        ["ad_id", "cost_usd", "country", "timestamp", "device"], "id IS NOT NULL AND ad_id IS NOT NULL"),
    "clicks": (
        "SELECT id, impression_id, cost_usd, " + _event_time_sql("timestamp") + " AS timestamp",
        ["impression_id", "cost_usd", "timestamp"], "TRUE"),
    "conversions": (
        "SELECT click_id, value_usd, id, " + _event_time_sql("timestamp") + " AS timestamp",
        ["click_id", "value_usd", "timestamp"], "TRUE"),
}


def clean_sql(entity: str, source: str | None = None) -> str:
    """Expected-result SQL cleaning ``source`` (a table name or a parenthesised query) as ``entity``."""
    select, tiebreak, keep = _CLEAN_SELECT[entity]
    return f"{select} FROM ({survivors_sql(source or f'raw_{entity}', tiebreak, keep)})"


CLEAN_ADVERTISERS_SQL = clean_sql("advertisers")
CLEAN_CAMPAIGNS_SQL = clean_sql("campaigns")
CLEAN_ADS_SQL = clean_sql("ads")
CLEAN_IMPRESSIONS_SQL = clean_sql("impressions")
CLEAN_CLICKS_SQL = clean_sql("clicks")
CLEAN_CONVERSIONS_SQL = clean_sql("conversions")

# A WITH-clause prefix naming the six silver tables for other expected-result queries.
SILVER_CTES_SQL = (
    f"WITH advertisers AS ({CLEAN_ADVERTISERS_SQL}), campaigns AS ({CLEAN_CAMPAIGNS_SQL}), ads AS ({CLEAN_ADS_SQL}), "
    f"impressions AS ({CLEAN_IMPRESSIONS_SQL}), clicks AS ({CLEAN_CLICKS_SQL}), conversions AS ({CLEAN_CONVERSIONS_SQL})"
)
