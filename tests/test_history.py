"""Row versions: creatives in force and monthly invoices, against SQL and on made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest

from adlake.operators.history import count_in_force
from adlake.plans import history
from tests.oracle import assert_same_rows, duckdb_over


@pytest.mark.parametrize("name", ["creative_version_performance", "monthly_advertiser_invoices"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    query = getattr(history, f"{name}_query")
    assert_same_rows(query(spark, data_dir), duckdb_over(data_dir), getattr(history, f"{name.upper()}_SQL"))


def test_facts_count_for_the_version_in_force(spark):
    day = lambda d: dt.date(2025, 1, d)
    # Made-up history: creative a returns later as a version of its own; ad 2 has no version.
    versions = spark.createDataFrame([(1, day(5), "a"), (1, day(7), "b"), (1, day(9), "a")], "ad long, valid_from date, url string")
    facts = spark.createDataFrame([(1, day(1), 2), (1, day(5), 3), (1, day(9), 4), (1, None, 9), (2, day(5), 9)], "ad long, day date, n long")
    got = count_in_force(facts, versions, "ad", "day", ["n"]).collect()
    assert sorted(map(tuple, got)) == [(1, day(5), "a", 5), (1, day(7), "b", 0), (1, day(9), "a", 4)]


def test_invoices_add_up_to_the_last_known_amount(spark, small_dir):
    invoices = history.monthly_advertiser_invoices_query(spark, small_dir)
    con = duckdb_over(small_dir)
    known = history.MONTHLY_ADVERTISER_INVOICES_SQL.rsplit("SELECT coalesce(n.a", 1)[0].rstrip()
    last = f"{known} SELECT a, m, amount FROM known WHERE l = (SELECT max(l) FROM months) AND amount <> 0"
    total = invoices.groupBy("advertiser_id", "service_month").agg({"amount_usd": "sum"}).where("`sum(amount_usd)` <> 0")
    assert_same_rows(total, con, last)
