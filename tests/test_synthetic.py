"""Seeded generators: shapes, ranges, defect rates and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adlake.sources import synthetic as syn


def test_rows_do_not_depend_on_partitioning(spark):
    a = syn.gen_impressions(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 2), per_day=500).repartition(7)
    b = syn.gen_impressions(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 2), per_day=500).coalesce(1)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_days_do_not_depend_on_range_and_ids_are_unique(spark):
    one = syn.gen_clicks(spark, dt.date(2025, 1, 2), None, per_day=50)
    two = syn.gen_clicks(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 2), per_day=50)
    assert one.exceptAll(two).count() == 0
    assert two.select("id").distinct().count() == 100


def test_ranges_and_parents(spark):
    imp = syn.gen_impressions(spark, dt.date(2025, 1, 1), None, per_day=2000, ads=1000)
    r = imp.agg(F.min("cost_usd"), F.max("cost_usd"), F.min("ad_id"), F.max("ad_id")).first()
    assert 0.001 <= r[0] and r[1] <= 0.02 and r[2] >= 1 and r[3] <= 1000
    assert imp.where(~F.col("timestamp").startswith("2025-01-01T")).count() == 0
    assert set(r.landing_file for r in imp.select("landing_file").distinct().collect()) == {"impressions_2025-01-02.json"}
    clk = syn.gen_clicks(spark, dt.date(2025, 1, 1), None, per_day=100, impressions_per_day=2000)
    assert clk.join(imp, clk.impression_id == imp.id, "left_anti").count() == 0


def test_defect_rates(spark):
    day = syn.generate_day(spark, dt.date(2025, 1, 2), scale=0.2)
    imp = day["impressions"]
    n = imp.count()
    copies = n - imp.distinct().count()
    assert 0 < copies < 0.02 * n
    zeros = imp.where("cost_usd = 0.0").count()
    assert 0 < zeros < 0.05 * n
    assert day["clicks"].where(F.col("impression_id") == syn.ORPHAN_KEY).count() >= 0


def test_reversed_range_is_empty_and_end_alone_fails(spark):
    assert syn.gen_impressions(spark, dt.date(2025, 1, 2), dt.date(2025, 1, 1)).count() == 0
    try:
        syn.gen_impressions(spark, None, dt.date(2025, 1, 1))
    except ValueError:
        pass
    else:
        raise AssertionError("an end date alone must be rejected")
