"""Property tests: merges against a dictionary model, survivor choice against brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adlake.operators.dedup import latest_per_key
from adlake.operators.merge import merge_by_key

keys = st.integers(min_value=0, max_value=6)
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, values), max_size=8)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(target=rows, source=rows)
def test_merge_matches_a_dictionary_and_is_idempotent(spark, target, source):
    source = list({k: (k, v) for k, v in source}.values())
    target = list({k: (k, v) for k, v in target}.values())
    ddl = "id bigint, v string"
    t, s = spark.createDataFrame(target, ddl), spark.createDataFrame(source, ddl)
    once = merge_by_key(t, s, ["id"])
    twice = merge_by_key(once, s, ["id"])
    model = {k: v for k, v in target}
    model.update({k: v for k, v in source})
    assert sorted(tuple(r) for r in once.collect()) == sorted(model.items())
    assert sorted(tuple(r) for r in twice.collect()) == sorted(model.items())


dates = st.sampled_from(["2025-01-01", "2025-01-02", "2025-01-10"])


@SLOW
@given(data=st.lists(st.tuples(st.one_of(st.none(), keys), values, dates), min_size=1, max_size=10))
def test_survivor_is_newest_file_then_smallest(spark, data):
    df = spark.createDataFrame([(k, v, f"x_{d}.json") for k, v, d in data], "id bigint, v string, landing_file string")
    got = {r.id: r.v for r in latest_per_key(df, ["id"]).collect()}
    expected = {}
    for k in {k for k, _, _ in data}:
        cands = [(d, v) for kk, v, d in data if kk == k]
        newest = max(d for d, _ in cands)
        vals = [v for d, v in cands if d == newest]
        expected[k] = min(vals, key=lambda x: (x is None, x or ""))
    assert got == expected
