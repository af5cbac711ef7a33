"""SimHash groups against brute force, on small texts and on fingerprints that crowd together."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from adlake.llm import simhash_trie


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict, distance: int) -> dict:
    name = {i: i for i in prints}
    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            low, high = sorted((name[a], name[b]))
            name = {i: low if n == high else n for i, n in name.items()}
    return name


def test_groups_of_texts_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeÉ", k=5))
    texts: list = [None, "", " \t\n", "one", "ONE", "one two\tthree", "ÉÀ ab É x à y"]
    for _ in range(15):
        base = [word() for _ in range(rng.choice([5, 60, 400]))]
        texts += [" ".join([*base[:i], word(), *base[i + 1 :]]) for i in rng.sample(range(len(base)), 4)] + [" ".join(base).upper()]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash_trie.simhash_groups(df).collect()}
    name = plain_groups(prints, 4)
    assert got == {i: (prints[i], name[i]) for i in prints}
    assert simhash_trie.simhash_groups(df.limit(0)).count() == 0


def test_documents_without_an_id(spark):
    df = spark.createDataFrame([(None, "a b c d e"), (5, "a b c d e"), (None, "quite another text here"), (5, "")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_trie.simhash_groups(df).collect())
    assert got == [(0, 0), (0, 5), (5, 5), (5, 5)]


@pytest.mark.parametrize(("distance", "node_rows", "at_once"), [(4, 1 << 18, 1 << 20), (4, 3, 50), (2, 5, 7), (0, 4, 9), (7, 1 << 18, 20)])
def test_links_of_crowded_fingerprints_equal_brute_force(spark, monkeypatch, distance, node_rows, at_once):
    monkeypatch.setattr(simhash_trie, "NODE_ROWS", node_rows)
    monkeypatch.setattr(simhash_trie, "PAIRS_AT_ONCE", at_once)
    rng, values = random.Random(distance), {0, 1, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            values.add(base)
            for _ in range(rng.randint(1, distance + 2)):
                base ^= 1 << rng.randrange(64)
    prints = {v - (1 << 64) if v >> 63 else v: v for v in values}
    df = spark.createDataFrame([(v,) for v in prints], "fingerprint long")
    name = {v: v for v in prints}
    for r in simhash_trie.links(df, distance).collect():
        low, high = sorted((name[r.a], name[r.b]))
        name = {i: low if n == high else n for i, n in name.items()}
    assert name == plain_groups(prints, distance)
