"""A small hand-checked case: cleaning rules, both reports and their options."""

from __future__ import annotations

import pytest

from adlake.plans import reports
from adlake.plans.silver import clean_entity
from adlake.sources.tables import merge_into_table, read_table
from adlake.presets import ENTITIES

# Made-up bronze rows (every value as landed text), all from one landing file per entity.
BRONZE = {
    "advertisers": (["id", "advertiser_name", "country", "industry", "website"], [
        ["1", " Acme ", " ar ", "Retail", "https://acme.test"],
        ["2", None, None, None, None],
        ["3", "Idle", "US", "  ", "idle.test"],
        [None, "Ghost", "US", "SaaS", None],
    ]),
    "campaigns": (["id", "advertiser_id", "campaign_name", "channel", "daily_budget_usd", "objective"], [
        ["10", "1", " Launch ", "Search", "100.5", "Traffic"],
        ["20", "2", None, None, None, None],
        ["30", None, "Lost", "Video", "0.0", "Awareness"],
    ]),
    "ads": (["id", "campaign_id", "creative_url", "format"], [
        ["100", "10", "a.png", " Banner "],
        ["200", "20", None, None],
        ["300", "30", "c.png", "Video"],
        ["400", "10", "d.png", "Native"],
    ]),
    "impressions": (["id", "ad_id", "cost_usd", "country", "timestamp"], [
        ["1", "100", "0.014", " ar ", "2025-01-01T00:00:00+00:00"],
        ["1", "100", "0.014", " ar ", "2025-01-01T00:00:00+00:00"],
        ["2", "100", "0.014", "AR", "2025-01-01T12:00:00+00:00"],
        ["3", "200", None, None, "2025-01-02T00:00:00+00:00"],
        ["4", "100", "0.014", "AR", "2025-01-02T00:00:01+00:00"],
        ["5", "300", "0.02", "us", "2024-12-31T22:00:00-03:00"],
        ["6", "999", "0.01", "US", "2025-01-01T10:00:00+00:00"],
        ["7", None, "0.01", "US", "2025-01-01T11:00:00+00:00"],
    ]),
    "clicks": (["id", "impression_id", "cost_usd", "timestamp"], [
        ["1", "1", "0.5", "2025-01-01T00:05:00+00:00"],
        ["2", "1", "0.7", "2025-02-01T00:00:00+00:00"],
        ["3", "9999999", "1.0", "2025-01-01T06:00:00+00:00"],
        ["4", "4", None, "2025-01-01T08:00:00+00:00"],
        [None, "2", "0.3", "2025-01-01T12:01:00+00:00"],
    ]),
    "conversions": (["id", "click_id", "value_usd", "timestamp"], [
        ["1", "1", "20.0", "2025-01-01T01:00:00+00:00"],
        ["2", "8888888", "15.5", "2025-01-01T02:00:00+00:00"],
    ]),
}


@pytest.fixture(scope="module")
def silver(spark):
    out = {}
    for entity, (cols, rows) in BRONZE.items():
        schema = ", ".join(f"{c} string" for c in cols) + ", landing_file string"
        df = spark.createDataFrame([[*r, f"{entity}_2025-01-03.json"] for r in rows], schema)
        out[entity] = clean_entity(df, entity)
    return out


def test_silver_counts_and_values(silver):
    counts = {e: df.count() for e, df in silver.items()}
    assert counts == {"advertisers": 3, "campaigns": 2, "ads": 4, "impressions": 6, "clicks": 5, "conversions": 2}
    adv = {r.id: r for r in silver["advertisers"].collect()}
    assert adv[1].advertiser_name == "Acme" and adv[1].country == "AR"
    assert adv[2].website is None and adv[2].country == "UNKNOWN" and adv[2].advertiser_name == "unknown"
    assert adv[3].industry == ""
    assert {r.id: r.daily_budget_usd for r in silver["campaigns"].collect()}[20] == 0.0
    assert {r.id: r.cost_usd for r in silver["impressions"].collect()}[3] == 0.0
    assert {r.id: r.cost_usd for r in silver["clicks"].collect()}[4] is None


def _format_rows(df):
    return {(r.format, r.country): (r.total_impressions, r.total_clicks, r.ctr) for r in df.collect()}


def test_format_report_and_options(silver):
    s = silver
    default = _format_rows(reports.ad_format_performance(s["ads"], s["impressions"], s["clicks"], "2025-01-01",
                                                         "2025-01-02"))
    assert default == {("Banner", "AR"): (3, 2, 66.67), ("Video", "US"): (1, 0, 0.0),
                       ("unknown", "UNKNOWN"): (1, 0, 0.0)}
    distinct = _format_rows(reports.ad_format_performance(s["ads"], s["impressions"], s["clicks"], "2025-01-01",
                                                          "2025-01-02", distinct_impressions=True))
    assert distinct[("Banner", "AR")] == (2, 2, 50.0)
    whole = _format_rows(reports.ad_format_performance(s["ads"], s["impressions"], s["clicks"], "2025-01-01",
                                                       "2025-01-02", whole_end_day=True))
    assert whole[("Banner", "AR")] == (4, 3, 75.0)


def test_advertiser_report_rounds_once(silver):
    s = silver
    rows = [tuple(r) for r in reports.advertiser_impressions(s["advertisers"], s["campaigns"], s["ads"],
                                                             s["impressions"]).collect()]
    assert rows == [(1, "Acme", "AR", 0.04, 3), (2, "unknown", "UNKNOWN", 0.0, 1)]


def test_second_refresh_repeats_the_null_click_unless_null_safe(spark, silver, tmp_path):
    spec = ENTITIES["clicks"]
    plain, safe = str(tmp_path / "plain"), str(tmp_path / "safe")
    for _ in range(2):
        merge_into_table(spark, silver["clicks"], plain, spec.keys, spec.silver_ddl)
        merge_into_table(spark, silver["clicks"], safe, spec.keys, spec.silver_ddl, null_safe=True)
    assert read_table(spark, plain).count() == 6
    assert read_table(spark, safe).count() == 5
    clicks_twice = read_table(spark, plain)
    again = _format_rows(reports.ad_format_performance(silver["ads"], silver["impressions"], clicks_twice,
                                                       "2025-01-01", "2025-01-02"))
    assert again[("Banner", "AR")] == (4, 2, 50.0)
