"""Document fingerprints from closed syncmers.

A k-mer (``K`` characters) is a closed syncmer when the least of its inner substrings of
``S`` characters lies at its start or end. Whether it is one depends on its own characters
alone, so a passage has the same anchors wherever it stands, and at least one in any
stretch of ``K + WINDOW - 1`` characters.

A fingerprint holds the ``size`` anchors with the least hashes, written in text order, eight
hex digits each. Likeness matches two fingerprints by position: of the anchors that they
share, the longest run in the same order counts.

* Equal texts have equal fingerprints. Null counts as empty; an empty text's fingerprint is ''.
* A text without an anchor (shorter than ``K`` characters) has the hash of the whole as its only one.
* Whole texts are read, very long ones in overlapping blocks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

S = 8
WINDOW = 16  # inner substrings in a k-mer
K = S + WINDOW - 1
SIZE = 128
BLOCK = 1 << 20
DIGITS = 8


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, each to another one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def anchors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the closed syncmers among code points."""
    if len(codes) < K:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = codes.astype(np.uint64) + np.uint64(1)
    for length in (1, 2, 4):  # hashes of 2, 4, then S characters
        h = mixed(h[:-length] * np.uint64(0x9E3779B97F4A7C15) + h[length:])
    least = h
    for length in (1, 2, 4, 8):  # minima over 2, 4, 8, then WINDOW substrings
        least = np.minimum(least[:-length], least[length:])
    first, last = h[: len(least)], h[WINDOW - 1 :]
    at = np.flatnonzero((first == least) | (last == least))
    middle = h[at + S]
    return mixed(first[at] * np.uint64(3) + middle * np.uint64(5) + last[at] * np.uint64(7)), at


def fingerprint(text: str | None, size: int = SIZE) -> str:
    """The fingerprint of one text."""
    if not text:
        return ""
    hashes, places = np.empty(0, np.uint64), np.empty(0, np.int64)
    for start in range(0, len(text), BLOCK):
        block = text[start : start + BLOCK + K - 1]
        found, at = anchors(np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32))
        hashes, first = np.unique(np.concatenate([hashes, found >> np.uint64(32)]), return_index=True)
        places = np.concatenate([places, at + start])[first]
        hashes, places = hashes[:size], places[:size]
    if not len(hashes):
        return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=DIGITS // 2).hexdigest()
    return hashes[np.argsort(places, kind="stable")].astype(">u4").tobytes().hex()


def longest_rise(values: list[int]) -> int:
    """Length of the longest increasing subsequence."""
    tails: list[int] = []
    for v in values:
        at = bisect_left(tails, v)
        tails[at : at + 1] = [v]
    return len(tails)


def likeness(a: str | None, b: str | None, size: int = SIZE) -> float:
    """Share of two texts' anchors that match in the same order: 0 for none, 1 for equal fingerprints."""
    if (a or "") == (b or ""):
        return 1.0
    if not a or not b:
        return 0.0
    ours = [a[i : i + DIGITS] for i in range(0, len(a), DIGITS)]
    theirs = {b[i : i + DIGITS]: i for i in range(0, len(b), DIGITS)}
    shared = theirs.keys() & set(ours)
    if not shared:
        return 0.0
    union = set(sorted(theirs.keys() | set(ours))[:size])  # what both sketches know of the union
    matched = longest_rise([theirs[x] for x in ours if x in shared and x in union])
    return 2 * matched / (len(union) + matched)


def fingerprint_column(text: Column, size: int = SIZE) -> Column:
    """Fingerprint of a text column."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="object")

    return F.pandas_udf(fingerprints, "string")(text)


def likeness_column(a: Column, b: Column, size: int = SIZE) -> Column:
    """Likeness of two fingerprint columns, 0 to 1."""

    def likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y, size) for x, y in zip(left, right, strict=True)], dtype="float64")

    return F.pandas_udf(likenesses, "double")(a, b)


def compare_versions(df: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how near ``text`` is to ``edited`` and to ``next_text``."""
    prints = df.select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.encode(F.coalesce("edited", F.lit("")), "UTF-8"), 256).alias("edited_sha256"),
        fingerprint_column(F.col("text")).alias("fingerprint"),
        fingerprint_column(F.col("edited")).alias("edited_fingerprint"),
        fingerprint_column(F.col("next_text")).alias("next_fingerprint"),
    )
    return prints.select(
        *(c for c in prints.columns if c != "next_fingerprint"),
        likeness_column(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness_column(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
