"""Near-duplicate documents: an exact Jaccard join on word shingles by grouped prefixes.

Two documents link when their sets of shingles are similar enough. Sets that link share several
of their first shingles, their prefixes, in any common order. So:

1. documents with identical prefixes and set sizes collapse into one group. A group that shares
   too few prefix shingles with other groups has no link and drops out, mostly all documents
   without copies;
2. for those that stay, shingles are ordered by how many of them hold each, rare ones first,
   which gives short prefixes that hardly ever meet by chance, and new groups;
3. pairs of groups that share a prefix shingle and have near sizes expand into their members,
   which are verified on their whole sets.

Where more than ``CROWD`` documents meet at a shingle, as in large groups of near copies, pairs
aren't listed. Documents connected by such shingles are compared in blocks of bounded size, every
block with every other, and each comparison returns one row per linked document instead of its pairs.

Words are runs of bytes other than ASCII white space, A-Z in lower case. A text with fewer words
than a shingle is one shingle; one without words has an empty set and links with nothing. Null
counts as empty. Rows that share a doc_id are one document when links are followed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.llm.fingerprints import mixed
from adlake.llm.tables import components, probably_in, stored
from adlake.sources.raw import read_table

CROWD = 6  # documents at one shingle; beyond it they are compared in blocks
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1 << 19
COLUMNS = 4096  # shingles that a comparison of blocks takes at a time
BLOCK = 1 << 20

BASE = 0x9E3779B97F4A7C15
FOLDED = np.arange(256, dtype=np.uint64) + np.uint64(1)
FOLDED[ord("A") : ord("Z") + 1] += np.uint64(32)
BETWEEN_WORDS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@cache
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for texts of up to 2**bits bytes."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text."""
    data, start, found = (text or "").encode("utf-8", "replace"), 0, []
    while start < len(data):
        end = start + BLOCK
        while end < len(data) and not BETWEEN_WORDS[data[end]]:
            end += 1
        block = np.frombuffer(data, np.uint8, min(end, len(data)) - start, start)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], BETWEEN_WORDS[block], [True]])))
        first, last = edges[::2], edges[1::2]
        up, down = powers(max(12, int(len(block)).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(FOLDED[block] * up[: len(block)], dtype=np.uint64)])
        found.append(mixed((sums[last] - sums[first]) * down[first]))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, as sorted hashes."""
    words = word_hashes(text)
    n = max(len(words) - size + 1, min(len(words), 1))
    total = np.full(n, len(words) if len(words) < size else size, np.uint64)
    for i in range(min(size, len(words))):
        total = total * np.uint64(BASE) + words[i : i + n]
    total = np.sort(mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])] if n else total


def prefix_lengths(n: int, percent: int) -> tuple[int, int]:
    """How many first shingles of a set of ``n`` to look at, and how many of them every linked set shares.

    A linked set lacks at most ``lacking`` of the n, so the other places of the prefix are shared;
    the least linked set, of percent x n, has a shorter prefix and sets the number.
    """
    if not n:
        return 0, 0

    def lacking(size: int) -> int:
        return size - (percent * size + 99) // 100

    def length(size: int) -> int:
        return min(size, 2 * lacking(size) + 1)

    least = n - lacking(n)
    return length(n), length(least) - lacking(least)


def set_rows(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, a key of the whole set, a key of (prefix, size), and the prefix.

    Of documents with the same prefix and size, only the first in each task carries the prefix, so a
    text copied a million times doesn't send its shingles as often.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), set()
        for batch in batches:
            sizes, keys, groups, prefixes, needed = [], [], [], [], []
            for text in batch["text"].to_pylist():
                own = shingles(text, size)
                length, least = prefix_lengths(len(own), percent)
                prefix = own[:length].view(np.int64)
                group = int.from_bytes(hashlib.blake2b(prefix.tobytes() + str(len(own)).encode(), digest_size=8).digest(), "big", signed=True)
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                groups.append(group)
                prefixes.append(None if group in seen else prefix)
                needed.append(least)
                seen.add(group)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(groups, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(needed, pa.int64()), pa.array([task] * len(sizes), pa.int32())],
                ["doc_id", "n_shingles", "set_key", "group_key", "prefix", "needed", "task"],
            )

    slim = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(slim.mapInArrow(rows, "doc_id long, n_shingles long, set_key binary, group_key long, prefix array<long>, needed long, task int"), "shingle-sets")


def possible_copies(rows: DataFrame) -> DataFrame:
    """(doc_id): one document per distinct set, of the groups that share enough prefix shingles with others."""
    full = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    members = full.groupBy("group_key", "set_key").agg(F.min("doc_id").alias("doc_id"), F.min("needed").alias("needed"))
    at_shingle = Window.partitionBy("shingle")
    met = full.select(F.explode("prefix").alias("shingle"), "group_key", "task").withColumn("least", F.min("group_key").over(at_shingle)).withColumn("greatest", F.max("group_key").over(at_shingle))
    shared = met.filter("least < greatest").groupBy("group_key", "task").count().groupBy("group_key").agg(F.max("count").alias("shared"))
    counted = members.join(shared, "group_key", "left").withColumn("sets", F.count("*").over(Window.partitionBy("group_key")))
    return stored(counted.filter("shared >= needed OR sets > 1").select("doc_id"), "possible-copies")


def whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(doc_id, set_id, n, shingles) for the wanted documents; several sets where texts share an id."""
    listed = F.pandas_udf(lambda texts: pd.Series([shingles(t, size).view(np.int64) for t in texts], dtype="object"), "array<long>")
    likely = docs.select(F.col("doc_id").cast("long"), "text").filter(probably_in(wanted)(F.col("doc_id")))
    sets = likely.join(wanted, "doc_id", "left_semi").select("doc_id", listed("text").alias("shingles"))
    named = sets.filter(F.size("shingles") > 0).select("doc_id", F.xxhash64("shingles").alias("set_id"), F.size("shingles").cast("long").alias("n"), "shingles")
    return stored(named.dropDuplicates(["doc_id", "set_id"]), "whole-sets")


def meeting_points(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, held, doc_id, n, group_key): the documents at each shared prefix shingle, rare ones first."""
    held = sets.select("doc_id", "set_id", "n", F.explode("shingles").alias("shingle")).withColumn("held", F.count("*").over(Window.partitionBy("shingle")))
    lacking = F.col("n") - F.ceil(F.col("n") * percent / 100)
    shared = held.filter("held > 1").groupBy("doc_id", "set_id", "n").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("shared"))
    alone = F.col("n") - F.size("shared")  # these come first in the order and meet nobody
    prefixes = shared.withColumn("places", (lacking + 1 - alone).cast("int")).filter("places > 0").withColumn("prefix", F.slice("shared", 1, F.col("places")))
    grouped = prefixes.select("doc_id", "n", F.when(alone == 0, F.xxhash64("prefix", "n")).otherwise(F.xxhash64("prefix", "n", "set_id")).alias("group_key"), F.explode("prefix").alias("at"))
    return stored(grouped.select("at.shingle", "at.held", "doc_id", "n", "group_key"), "shingle-meetings")


def links_of_pairs(places: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): linked documents among the members of group pairs that share a prefix shingle."""
    one, other = (places.select("shingle", F.col("group_key").alias(f"group_{x}"), F.col("n").alias(f"n_{x}")).distinct() for x in "ab")
    near_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    groups = one.join(other, "shingle").filter((F.col("group_a") <= F.col("group_b")) & near_size).select("group_a", "group_b").distinct()
    members = places.select("group_key", "doc_id").distinct()
    a, b = (members.select(F.col("group_key").alias(f"group_{x}"), F.col("doc_id").alias(x)) for x in "ab")
    pairs = groups.join(a, "group_a").join(b, "group_b").filter("group_a < group_b OR a < b").select("a", "b")

    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right, strict=True):
            both = np.sort(np.concatenate([x, y]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    set_a, set_b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return pairs.join(set_b, "b").join(set_a, "a").filter(F.pandas_udf(similar, "boolean")("set_a", "set_b")).select("a", "b")


def linked_to(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set on the left links with each on the right."""
    sizes = np.array([len(s) for s in left + right])
    shingle, owner = np.concatenate(left + right), np.repeat(np.arange(len(sizes)), sizes)
    _, column, held = np.unique(shingle, return_inverse=True, return_counts=True)
    several = held > 1
    column, owner = (np.cumsum(several) - 1)[column[several[column]]], owner[several[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(left), len(right)))
    for start in range(0, int(several.sum()), COLUMNS):
        first, last = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sizes), COLUMNS), np.float32)
        holds[owner[first:last], column[first:last] - start] = 1
        shared += holds[: len(left)] @ holds[len(left) :].T
    return 100 * shared >= percent * (sizes[: len(left), None] + sizes[None, len(left) :] - shared)


def links_of_crowds(places: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): each linked document with the least one that links lead to, within two blocks at a time."""
    firsts = places.groupBy("shingle").agg(F.min("doc_id").alias("b"))
    crowds = components(places.join(firsts, "shingle").select(F.col("doc_id").alias("a"), "b")).withColumnRenamed("node", "doc_id")
    sized = stored(crowds.join(sets, "doc_id"), "crowds")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).cast("long")
    placed = sized.join(sized.groupBy("component").agg(blocks.alias("blocks")), "component").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = met.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "doc_id", "shingles")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("doc_id")
        lower = (cell["own"] == cell["low"]).to_numpy()
        upper = (cell["own"] == cell["high"]).to_numpy()
        ids, own_sets = cell["doc_id"].to_numpy(), cell["shingles"].to_numpy()
        least = ids.copy()
        if lower.any() and upper.any():
            linked = linked_to(list(own_sets[lower]), list(own_sets[upper]), percent)
            before = None
            while before is None or (before != least).any():
                before = least.copy()
                least[upper] = np.minimum(least[upper], np.where(linked, least[lower][:, None], ids[-1]).min(axis=0))
                least[lower] = np.minimum(least[lower], np.where(linked, least[upper][None, :], ids[-1]).min(axis=1))
        return pd.DataFrame({"a": ids, "b": least})[ids != least]

    return cells.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")


def link_components(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Per-document set rows, and (node, component) for all linked documents with distinct sets."""
    rows = set_rows(docs, size, percent)
    sets = whole_sets(docs, possible_copies(rows), size)
    places = meeting_points(sets, percent)
    few, many = places.filter(F.col("held") <= CROWD), places.filter(F.col("held") > CROWD)
    return rows, components(links_of_pairs(few, sets, percent).union(links_of_crowds(many, sets, percent)))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least doc_id that links lead to.

    Sets of ``size``-word shingles link when their intersection is ``percent`` per cent of their
    union or more.
    """
    rows, found = link_components(docs, size, percent)
    first = rows.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    named = first.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    joined = rows.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_rows(docs: DataFrame, size: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a ``row_key`` of each row, and (row_key, n_shingles, component_id).

    For documents whose ids may be null or stand for several texts. The numbered rows are stored,
    so keys stay the same when a task runs again.
    """
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text"), size, percent)
    return rows, stored(groups.withColumnRenamed("doc_id", "row_key"), "row-groups")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 85 per cent alike."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), 4, 85)
