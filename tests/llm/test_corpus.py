"""Searches, joins, repeats, mixing and packing against brute force on small built rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from adlake.llm import mixing, repeats, shingle_join, vector_search


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    data = {i: rng.integers(-3, 4, 6).astype(float).tolist() for i in range(300)}  # small whole numbers: many ties
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (None, [1.0] * 6), (7, data[7])]
    df = spark.createDataFrame([*data.items(), *odd, (950, [1.0, 2.0])], "id long, vector array<double>")
    found = vector_search.top_k(df, df.filter("id % 10 = 0"), k=5).collect()
    got = {q: [(r.id, r.score) for r in sorted(rows, key=lambda r: r["rank"])] for q, rows in itertools.groupby(sorted(found, key=lambda r: r.query_id), lambda r: r.query_id)}
    for q in range(0, 300, 10):
        scores = sorted((-np.dot(data[q], v), i) for i, v in data.items() if i != q)
        assert got.pop(q) == [(i, -s) for s, i in scores[:5]]
    assert not got  # the only vector of two components has no candidates
    assert vector_search.top_k(df.limit(0), df, k=5).count() == 0


def near_rows() -> list[tuple]:
    rng = random.Random(6)
    common, rows = words(rng, 30), []
    for _ in range(12):
        base = words(rng, rng.choice([3, 20, 90]))
        for _ in range(rng.randint(1, 5)):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = rng.choice("xyz")
            rows.append(" ".join(own if rng.random() < 0.6 else common + own))
    rows += [None, "", " \t\n", "one", "ONE", "one two", " ".join(common)]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_near_duplicate_groups_equal_brute_force(spark, size, percent):
    rows = near_rows()
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, min(len(w), 1)))}
    name = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((name[a], name[b]))
            name = {i: low if n == high else n for i, n in name.items()}
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(df, size, percent).collect()}
    assert got == {i: (len(s), name[i]) for i, s in sets.items()}


def test_near_duplicates_in_several_blocks_equal_one_block(spark, monkeypatch):
    rng = random.Random(5)
    base = words(rng, 60)
    texts = []
    for _ in range(40):
        own = list(base)
        for _ in range(rng.randint(1, 3)):
            own[rng.randrange(60)] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    df = spark.createDataFrame(list(enumerate(texts + texts[:5])), "doc_id long, text string")
    whole = sorted(shingle_join.near_duplicate_groups(df).collect())
    assert 1 < len({r.component_id for r in whole}) < 40
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", 7)
    assert sorted(shingle_join.near_duplicate_groups(df).collect()) == whole


def test_documents_that_share_an_id_are_one_when_links_are_followed(spark):
    one, other = (" ".join(words(random.Random(seed), 50)) for seed in (1, 2))
    rows = [(1, one), (2, one + " more"), (2, other), (3, other + " more"), (3, other + " more"), (4, None)]
    found = shingle_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (2, 1), (3, 1), (3, 1), (4, 4)]


@pytest.mark.parametrize("largest", [16_384, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(repeats, "LARGEST_GROUP", largest)  # 2: nearly every core is counted by hash
    rng, length = random.Random(7), 60
    shared = [" ".join(words(rng, 25)) for _ in range(3)]
    texts = [" ".join(words(rng, 5) + [rng.choice(shared)[rng.randint(0, 20) : rng.randint(70, 120)]] + words(rng, 20)) for _ in range(30)]
    texts += ["ha " * 60, "é" * 100, None, "", "short", texts[0], texts[0], shared[0] + "\n" + shared[0]]
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    wanted = {}
    for k, d in enumerate(data):
        covered = {j for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for j in range(i, i + length)}
        wanted[k] = bytes(b for j, b in enumerate(d) if j not in covered)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeats.find_repeats(df, length).collect():
        assert repeats.without(data[r.doc_id], repeats.merged([s.asDict() for s in r.repeats or []])) == wanted[r.doc_id]


def test_rates_meet_their_targets(spark):
    rng = random.Random(8)
    rows = [(i, ("x", "y")[i % 4 == 0], " ".join(rng.choices(("aa ab ba", "qq qz zq")[i % 4 == 0].split(), k=40))) for i in range(80)]
    rows += [(100, None, None), (101, "x", ""), (102, None, "aa qq ab zq " * 10)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    mixed = mixing.mix(df, "lang", lambda now: np.full(2, now.sum() / 2)).collect()
    assert len(mixed) == len(rows) and all(r.mix_rate >= 0 for r in mixed)
    tokens = {d: sum(r.mix_rate * r.mix_tokens for r in mixed if r.lang == d) for d in "xy"}
    assert abs(tokens["x"] - tokens["y"]) < 0.1 * tokens["x"]
    kept = mixing.mix(df, "lang", mixing.tempered_upwards, least_rate=1.0).collect()
    assert all(r.mix_copies >= 1 for r in kept)
    assert {r.mix_rate for r in mixing.mix(df.filter("lang = 'x'"), "lang").collect()} == {1.0}


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_small_domains_meet_their_own_targets(spark, least):
    sizes = [70_000, 29_890, 100, 10]  # tokens: 0.1% and 0.01% in the last two
    rows = [([n / 10, *(0.997 if k == d else 0.001 * (d < 2 and k < 2) for k in range(4))],) for d, n in enumerate(sizes) for _ in range(10)]
    members = spark.createDataFrame(rows, "member array<double>")
    targets = mixing.tempered_upwards if least else mixing.tempered
    steps = mixing.fit_rates(members, 4, targets, least)
    now, reached = mixing.totals(members, 4, [], 1.0)[0], mixing.totals(members, 4, steps, least)[0]
    assert np.allclose(reached, targets(now), rtol=0.01)


def test_a_rare_domain_has_examples_and_a_target(spark):
    rng = random.Random(10)
    letters = {"x": "aa ab ba", "y": "qq qz zq", "rare": "mm mn nm"}
    rows = [(i, lang, " ".join(rng.choices(letters[lang].split(), k=40))) for i, lang in enumerate(["x", "y"] * 300 + ["rare"])]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = mixing.train_domains(df, "lang", limit=30)
    assert model.domains == ["rare", "x", "y"]
    features = np.array([mixing.text_features(text)[1:] for _, _, text in rows])
    assert np.allclose(model.posteriors(features).sum(0), [1, 300, 300], rtol=0.2)
