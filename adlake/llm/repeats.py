"""Repeated passages: every byte that lies in a string of ``length`` bytes which also starts elsewhere.

A sparse suffix array finds them, with comparisons by hash:

1. Anchors: in any ``length`` bytes, the substring of half that length with the least hash marks a place.
   Equal strings have their anchor at the same place, so only suffixes that begin at anchors need
   sorting, about four per ``length`` bytes, and of those only anchors whose core repeats.
2. Anchors whose whole surroundings repeat are settled by counting, large groups of copies too.
3. The other surroundings are sorted as suffixes by a mergesort. It compares two suffixes by
   binary search on prefix polynomial hashes, which finds their common extension in a few steps.
   Neighbours' common extensions, together with the hashes of what stands before the anchors, say
   which strings of ``length`` bytes repeat. Every match is verified on the bytes themselves.
4. A core with more different surroundings than one task should sort has its strings counted by
   hash instead, which spreads over all tasks: first what each run of neighbouring strings has in
   common, then, where that repeats, the strings themselves.

Texts are UTF-8 bytes; matches never cross documents but may lie in one. Null counts as empty, and
texts shorter than ``length`` hold no repeats. Repeated rows are documents of their own, so they
repeat each other wholly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.fingerprints import mixed
from adlake.llm.shingle_join import powers
from adlake.llm.tables import probably_in, stored
from adlake.sources.raw import read_table

LENGTH = 400  # bytes; the anchor's core is half as long
BLOCK = 1 << 19
PLACE_BITS = np.uint64((1 << 20) - 1)
SORTED_AT_ONCE = 4_096
LARGEST_GROUP = 16_384  # different surroundings of one core; at 5 KB each, 80 MB

ANCHORS = ["core", "around", "row", "place", "before", "after"]


def anchor_rows(data: bytes, length: int) -> np.ndarray:
    """(core, around, place, before, after) of each anchor: hashes of its core and of all that a
    string around it can hold, its position, and how many bytes that is on either side."""
    found, last, core = [], -1, length // 2
    reach = length - core  # how far before its anchor a string can begin
    for start in range(0, len(data) - length + 1, BLOCK):
        low, high = max(0, start - reach), min(len(data), start + BLOCK + 2 * length)
        block = np.frombuffer(data, np.uint8, high - low, low)
        up, down = powers(max(12, len(block).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((block + np.uint64(1)) * up[: len(block)], dtype=np.uint64)])
        first = start - low
        n = min(BLOCK, len(data) - length + 1 - start) + reach  # cores in the block's strings
        cores = mixed((sums[first + core : first + core + n] - sums[first : first + n]) * down[first : first + n])
        least = (cores & ~PLACE_BITS) | np.arange(n, dtype=np.uint64)  # of equal hashes, the first counts
        step = 1
        while 2 * step <= reach + 1:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        rest = reach + 1 - step
        at = (np.minimum(least[: len(least) - rest], least[rest:]) & PLACE_BITS).astype(np.int64)
        at = at[np.concatenate([[True], at[1:] != at[:-1]])]
        at = at[at + start > last]
        if not len(at):
            continue
        last = int(at[-1]) + start
        place = at + start
        before, after = np.minimum(place, reach), np.minimum(len(data) - place, length)
        here = at + first
        around = mixed((sums[here + after] - sums[here - before]) * down[here - before] ^ mixed((before * 1024 + after).astype(np.uint64)))
        found.append(np.stack([cores[at].view(np.int64), around.view(np.int64), place, before, after]))
    return np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)


def anchors(rows: DataFrame, length: int) -> DataFrame:
    """The anchors of all texts of (row, text)."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for start in range(0, len(texts), 512):
                each = [anchor_rows(t, length) for t in texts[start : start + 512].to_pylist()]
                core, around, place, before, after = np.concatenate(each, axis=1)
                row = np.repeat(batch["row"][start : start + 512].to_numpy(), [x.shape[1] for x in each])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (core, around, row, place, before, after)], ANCHORS)

    long_enough = rows.filter(F.octet_length("text") >= length)
    return stored(long_enough.mapInArrow(marked, ", ".join(f"{c} long" for c in ANCHORS)), "anchors")


class Suffixes:
    """Surroundings of anchors as one matrix, compared by prefix hashes."""

    def __init__(self, texts: list[bytes], before: np.ndarray, length: int) -> None:
        self.length, self.reach = length, length - length // 2
        width = self.reach + length
        self.before, self.after = before, np.array([len(t) for t in texts]) - before
        padded = b"".join(bytes(self.reach - b) + t + bytes(length + b - len(t)) for t, b in zip(texts, before.tolist(), strict=True))
        self.bytes = np.frombuffer(padded, np.uint8).reshape(len(texts), width)
        up, self.down = powers(max(12, width.bit_length()))
        self.sums = np.zeros((len(texts), width + 1), np.uint64)
        for start in range(0, len(texts), 1024):
            part = slice(start, start + 1024)
            np.cumsum((self.bytes[part] + np.uint64(1)) * up[:width], axis=1, out=self.sums[part, 1:])

    def hashed(self, i: np.ndarray | slice, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        return (self.sums[i, end] - self.sums[i, start]) * self.down[start]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common extension after the anchors of i and j, by binary search."""
        low, high = np.zeros(len(i), np.int64), np.minimum(self.after[i], self.after[j])
        while (open_ := low < high).any():
            middle = (low + high + 1) >> 1
            same = self.hashed(i, self.reach, self.reach + middle) == self.hashed(j, self.reach, self.reach + middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low

    def precedes(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether suffix i comes before suffix j; an end comes before any byte."""
        at = self.common(i, j)
        ended_i, ended_j = at >= self.after[i], at >= self.after[j]
        place = np.minimum(self.reach + at, self.reach + self.length - 1)
        return np.where(ended_i | ended_j, ended_i & ~ended_j, self.bytes[i, place] < self.bytes[j, place])

    def sort(self) -> np.ndarray:
        """Order of the suffixes: a mergesort that merges all pairs of runs of a level at once."""
        order, width = np.arange(len(self.before)), 1
        while width < len(order):
            at = np.arange(len(order))
            run = at // width
            other = (run ^ 1) * width  # where the run to merge with begins
            low, high = np.minimum(other, len(order)), np.minimum(other + width, len(order))
            start, left = low.copy(), run % 2 == 0
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) >> 1
                own, theirs = order[open_], order[middle]
                # Equal suffixes keep their order: a left one goes first.
                passes = np.where(left[open_], self.precedes(theirs, own), ~self.precedes(own, theirs))
                low[open_], high[open_] = np.where(passes, middle + 1, low[open_]), np.where(passes, high[open_], middle)
            merged = np.empty_like(order)
            merged[np.minimum(run, run ^ 1) * width + at % width + low - start] = order
            order, width = merged, width * 2
        return order

    def covered(self) -> tuple[np.ndarray, np.ndarray]:
        """How far repeated strings around each anchor reach before and after it; -1 for none."""
        order = self.sort()
        shared = np.concatenate([[0], self.common(order[:-1], order[1:])])
        verify = self.bytes[order[1:], self.reach:] == self.bytes[order[:-1], self.reach:]
        truly = np.where(verify.all(1), self.length, verify.argmin(1))
        if (truly < shared[1:]).any():
            raise RuntimeError("two different passages have one hash")
        reach_before, reach_after = np.full(len(order), -1), np.full(len(order), -1)
        for p in range(self.reach + 1):  # strings that begin p bytes before the anchor
            block = np.cumsum(shared < self.length - p)
            fits = np.flatnonzero((self.before[order] >= p) & (self.after[order] >= self.length - p))
            key = mixed(self.hashed(order[fits], self.reach - p, self.reach) ^ mixed(block[fits].astype(np.uint64)))
            ranked = np.argsort(key, kind="stable")
            twin = np.flatnonzero(key[ranked[1:]] == key[ranked[:-1]])
            one, two = order[fits[ranked[twin]]], order[fits[ranked[twin + 1]]]
            if p and not np.array_equal(self.bytes[one, self.reach - p : self.reach], self.bytes[two, self.reach - p : self.reach]):
                raise RuntimeError("two different passages have one hash")
            for i in (one, two):
                reach_before[i] = p
                reach_after[i] = np.maximum(reach_after[i], self.length - p)
        return reach_before, reach_after


SPAN = "row long, start long, end long"
RUNS = 8  # into which the strings around an anchor are cut


def compared(surroundings: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings in (core, row, place, before, around_text) rows, sorted by core in
    each partition."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def settle(rows: list[dict]) -> pa.RecordBatch:
            row, place, before = (np.array([r[c] for r in rows], np.int64) for c in ("row", "place", "before"))
            left, right = Suffixes([r["around_text"] for r in rows], before, length).covered()
            good = left >= 0
            return pa.RecordBatch.from_arrays([pa.array(x[good]) for x in (row, place - left, place + right)], ["row", "start", "end"])

        for batch in batches:
            for r in batch.to_pylist():
                if len(held) >= SORTED_AT_ONCE and r["core"] != held[-1]["core"]:
                    yield settle(held)
                    held = []
                held.append(r)
        if held:
            yield settle(held)

    return surroundings.mapInArrow(spans, SPAN)


def string_hashes(surroundings: DataFrame, length: int) -> DataFrame:
    """(row, place, back, string): the hash of what each run of strings has in common, ``back`` being
    how far before the anchor the run begins; with a column ``back``, of each string in that run."""
    reach, runs_known = length - length // 2, "back" in surroundings.columns
    width = -(-(reach + 1) // RUNS)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 1024) for b in batches for i in range(0, len(b), 1024)):
            row, place, before = (part[c].to_numpy() for c in ("row", "place", "before"))
            group = Suffixes(part["around_text"].to_pylist(), before, length)
            for step in range(width if runs_known else RUNS):
                low = part["back"].to_numpy() + step if runs_known else np.full(len(row), step * width)
                high = low if runs_known else np.minimum(low + width - 1, reach)
                fits = np.flatnonzero((low <= reach) & (before >= low) & (group.after >= length - high))
                low, high = low[fits], high[fits]
                string = group.hashed(fits, reach - low, reach + length - high)
                string = mixed(string if runs_known else string ^ mixed(low.astype(np.uint64) + np.uint64(1)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row[fits], place[fits], low, string.view(np.int64))], ["row", "place", "back", "string"])

    return surroundings.mapInArrow(hashes, "row long, place long, back long, string long")


def counted(surroundings: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings like ``compared``, found by counting hashes."""
    start = (F.col("place") - F.col("back")).alias("start")

    def repeated(strings: DataFrame) -> DataFrame:
        several = strings.select("string", "row", start).distinct().groupBy("string").count().filter("count > 1")
        return strings.join(several.select("string"), "string")

    runs = repeated(stored(string_hashes(surroundings, length), "string-runs")).select("row", "place", "back")
    strings = stored(string_hashes(surroundings.join(runs, ["row", "place"]), length), "strings")
    return repeated(strings).select("row", start, (start + length).alias("end"))


def around_anchors(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes around each wanted anchor (row, core, place, before, after, large)."""
    places = wanted.groupBy("row").agg(F.collect_list(F.struct("core", "place", "before", "after", "large")).alias("places"))
    texts = docs.filter(probably_in(wanted.select("row").distinct())(F.col("row"))).dropDuplicates(["row"]).join(places, "row")
    each = texts.select("row", F.encode("text", "UTF-8").alias("bytes"), F.inline("places"))
    cut = F.substring("bytes", (F.col("place") - F.col("before") + 1).cast("int"), (F.col("before") + F.col("after")).cast("int"))
    return each.select("core", "row", "place", "before", "large", cut.alias("around_text"))


def repeated_spans(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, start, end): byte spans that repeated strings cover in the texts of (row, text)."""
    marks = anchors(rows, length)
    kinds = stored(
        marks.groupBy("core", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "place", "before", "after")).alias("one")).repartition("core"), "anchor-kinds"
    )
    copied = kinds.filter("n > 1").select("core", "around")
    whole = marks.join(copied, ["core", "around"]).select("row", (F.col("place") - F.col("before")).alias("start"), (F.col("place") + F.col("after")).alias("end"))
    varied = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 AND least = 1")
    wanted = kinds.join(varied, "core").select("core", "one.*", (F.col("kinds") > LARGEST_GROUP).alias("large"))
    surroundings = around_anchors(rows, stored(wanted, "anchors-to-sort"))
    small = surroundings.filter("NOT large").repartition("core").sortWithinPartitions("core")
    found = whole.union(compared(small, length))
    if not varied.filter(F.col("kinds") > LARGEST_GROUP).isEmpty():
        found = found.union(counted(surroundings.filter("large"), length))
    return stored(found, "repeated-spans")


def merged(spans: Iterable[dict] | None) -> list[tuple[int, int]]:
    """Spans joined where they touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in (() if spans is None else spans)):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` less the spans."""
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``repeats``: the byte spans, not yet merged, that repeated strings cover (null for none)."""
    key = F.xxhash64("doc_id", "text").alias("row")
    spans = repeated_spans(docs.select(key, "text"), length)
    lists = spans.distinct().groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    keyed = docs.select("*", key)
    likely = probably_in(spans.select("row").distinct())(F.col("row"))
    marked = keyed.withColumn("likely", likely)
    touched = marked.filter("likely").join(lists, "row", "left")
    clean = marked.filter("NOT likely").withColumn("repeats", F.lit(None).cast(lists.schema["repeats"].dataType))
    return touched.unionByName(clean).drop("row", "likely")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; characters cut in part go as well."""

    def cut(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([t if r is None or t is None else without(t.encode(), merged(r)).decode("utf-8", "ignore") for t, r in zip(texts, repeats, strict=True)], dtype="object")

    return find_repeats(docs, length).withColumn("text", F.pandas_udf(cut, "string")("text", "repeats")).drop("repeats")


DIGEST = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing all repeated passages leaves of every document."""

    def digest(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, repeats, strict=True):
            data, spans = (text or "").encode(), merged(found)
            kept = without(data, spans)
            out.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = find_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.pandas_udf(digest, DIGEST)("text", "repeats").alias("digest")).select("doc_id", "digest.*")
