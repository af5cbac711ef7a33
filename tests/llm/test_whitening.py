"""Whitened vectors against a plain computation in numpy, on small rows and odd ones."""

from __future__ import annotations

import numpy as np

from adlake.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def test_whitening_equals_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) + 7
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5), (905, [1e300] * 5), (906, [1.0, 2.0])]
    rows = [*enumerate(data.tolist()), (None, data[0].tolist()), (7, data[7].tolist()), *odd]
    df = spark.createDataFrame([(*r, "kept out") for r in rows], SCHEMA).repartition(3)
    got = whitening.whiten(df, components=4).collect()

    x = np.floor(1024 * np.array([v for _, v in rows[:202]])).astype(int) + 100_000
    n = len(x)
    deviations = ((n * x - x.sum(0)) ** 2).sum(1)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    wanted = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    by_id = {(r.vec_id, r.component): r for r in got}
    found = np.array([[by_id[i, k].whitened for k in (1, 2, 3, 4)] for i, _ in rows[:202]])
    assert len(got) == 4 * n and np.allclose(found * np.sign((found * wanted).sum(0)), wanted, atol=1e-8)
    assert [int(by_id[i, 1].deviation) for i, _ in rows[:202]] == deviations.tolist() and {r.n for r in got} == {n}
    assert np.allclose([by_id[0, k].explained for k in (1, 2, 3, 4)], values[::-1][:4] / values.sum(), rtol=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_sums_stay_exact_beyond_64_bits(spark):
    rows = [(i, [(-1.0) ** i * 2.0**40, 1.0]) for i in range(6)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {int(r.deviation) for r in got} == {(6 * 2**50) ** 2}
    assert {(r.component, r.whitened) for r in got} == {(1, 1.0), (1, -1.0), (2, 0.0)} or {abs(r.whitened) for r in got} == {1.0, 0.0}


def test_rows_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(3)], "vec_id long, embedding array<double>")
    assert {(r.whitened, r.explained, r.identity_error) for r in whitening.whiten(same).collect()} == {(0.0, 0.0, 0.0)}
    empty = whitening.whiten(same.limit(0))
    assert empty.count() == 0 and empty.dtypes == whitening.whiten(same).dtypes
