"""The viewer feed and what builds on it, against SQL over the same tables and by brute force."""

from __future__ import annotations

import random

import pytest

from adlake.plans import viewers
from tests.oracle import assert_same_rows, duckdb_over

NAMES = ["onboard_new_entity", "campaign_reach_frequency", "campaign_audience_overlap", "frequency_cap_simulation", "multi_touch_attribution"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    query = getattr(viewers, f"{name}_query")
    assert_same_rows(query(spark, data_dir), duckdb_over(data_dir), getattr(viewers, f"{name.upper()}_SQL"))


def test_a_cut_impression_does_not_count_towards_the_cap(spark):
    hour = viewers.HOUR
    # Made-up impressions of two viewers: (viewer, hours, id).
    seen = [(1, 0, 1), (1, 0, 2), (1, 0, 3), (1, 167, 4), (1, 168, 5), (1, 169, 6), (1, 170, 7), (2, 5, 8)]
    rows = [(9, viewer, at * hour, i, 0.5) for viewer, at, i in seen]
    cut = viewers.beyond_cap(spark.createDataFrame(rows, "campaign_id long, viewer_id long, at long, id long, cost_usd double"))
    assert sorted(r.id for r in cut.collect()) == [3, 4, 7]


def test_shares_equal_brute_force(spark):
    rng, hour = random.Random(1), viewers.HOUR
    # Made-up events of three viewers, one of them busy; some exactly at the ends of the week.
    touches = [(rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 400) * hour, f"ad{rng.randint(0, 4)}") for _ in range(150)]
    sold = [(rng.choice([1, 2, 4]), rng.randint(0, 500) * hour, float(rng.randint(1, 9))) for _ in range(30)] + [(2, touches[0][1] - 1, 1.0)]
    wanted: dict = {}
    for viewer, at, value in sold:
        near = [t for t in touches if t[0] == viewer and at - 168 * hour <= t[1] <= at]
        for _, _, ad in near:
            one = wanted.setdefault(ad, [0, 0.0, 0.0])
            one[0], one[1], one[2] = one[0] + 1, one[1] + 1 / len(near), one[2] + value / len(near)
    shared = viewers.share_among_touches(spark.createDataFrame(touches, "viewer_id long, at long, ad string"),
                                         spark.createDataFrame(sold, "viewer_id long, at long, value double"))
    got: dict = {}
    for r in shared.collect():
        one = got.setdefault(r.ad, [0, 0.0, 0.0])
        one[0], one[1], one[2] = one[0] + r.touches, one[1] + float(r.conversion_credit), one[2] + float(r.value_credit)
    assert got.keys() == wanted.keys()
    assert all(got[ad] == pytest.approx(wanted[ad], rel=1e-9) for ad in wanted)
