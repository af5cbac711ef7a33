"""Near-duplicate documents by SimHash: a self-join of fingerprints in binary tries.

A fingerprint's bit is 1 if it is set in over half of the hashes of a text's shingles, repeats
included. Two fingerprints link when at most ``distance`` of their 64 bits differ. Links are found
by walking pairs of trie nodes together from the root: each step down adds the bit in which the
two nodes differ, and a pair with more differing bits than its depth allows is dropped.

What a depth allows grows from 0 to ``distance``. The 64 bits are a ring of ``distance + 1`` blocks, and
there is a trie for each block that comes first. Fingerprints that link have some start on
the ring from which the first block is equal, the first two differ in at most one bit, the first
three in at most two, and so on. So each link shows in at least one trie, and pairs are few near
the root, where tries are full.

* Equal fingerprints are one trie leaf. Nodes under the first block are joined in separate tasks;
  one that holds more than ``NODE_ROWS`` fingerprints is cut into pairs of deeper nodes, so that no
  task gets an unbounded group.
* Pairs of nodes whose leaves are all connected already are skipped: a dense group doesn't turn
  into all its pairs.
* Words are runs of bytes other than ASCII white space, A-Z in lower case; shingles join them with
  single spaces. A text with fewer words is one shingle. Null counts as empty; texts without words
  have fingerprint zero and link like any other.
* A document without an id has a fingerprint and the component of what it links to, if any of
  that has an id. Other columns don't come along. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.tables import components, stored
from adlake.sources.raw import read_table

BITS = 64
WORDS = 4
DISTANCE = 4
SEED = 42
NODE_ROWS = 1 << 18
DEEPER = 6  # bits that an overfull node is cut by at a time
PAIRS_AT_ONCE = 1 << 20
BLOCK = 1 << 20
SET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
NODE = ["trie", "depth", "low", "high"]


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, about ``BLOCK`` bytes at a time."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        yield text[start:end].lower().split()
        start = end


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[a:b], SEED) for a, b in spans], np.uint64)


def simhash(text: bytes | None, size: int = WORDS) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit number."""
    counts, n, held = np.zeros(BITS, np.int64), 0, []
    places = 256 * np.arange(8)

    def add(words: list[bytes]) -> None:
        nonlocal counts, n
        hashes = shingle_hashes(words, size)
        values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + places).ravel(), minlength=2048)
        counts += (values.reshape(8, 256) @ SET_BITS).ravel()
        n += len(hashes)

    for words in word_blocks(text or b""):
        held += words
        if len(held) >= size:
            add(held)
            held = held[len(held) - size + 1 :]
    if held and not n:
        add(held)
    bits = np.packbits(2 * counts > n, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py(), size) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(rows, "doc_id long, fingerprint long")


def block_starts(distance: int) -> list[int]:
    """First bits of the blocks on the ring."""
    return [BITS * i // (distance + 1) for i in range(distance + 1)]


def allowed(depth: int, distance: int) -> int:
    """How many of the first ``depth`` bits may differ in any trie."""
    return int(np.searchsorted(block_starts(distance)[1:], depth - 1, "right")) if depth else 0


def trie_rows(prints: DataFrame, distance: int) -> DataFrame:
    """Every fingerprint once a trie, its bits turned to start at the trie's block, under its first node.

    A row stands under a pair of nodes, ``low`` and ``high``, which are one node here.
    """
    turned = prints.select("fingerprint", F.explode(F.array(*map(F.lit, block_starts(distance)))).alias("trie"))
    value = F.expr("shiftleft(fingerprint, trie) | shiftrightunsigned(fingerprint, 64 - trie)")
    depth = BITS // (distance + 1)
    node = F.shiftrightunsigned("value", BITS - depth)
    return turned.select("trie", value.alias("value")).select("trie", F.lit(depth).alias("depth"), node.alias("low"), node.alias("high"), "value")


def cut_deeper(rows: DataFrame, distance: int) -> DataFrame:
    """The same rows under pairs of nodes ``DEEPER`` bits further down, as far as those may differ."""
    masks = F.array(*map(F.lit, sorted(range(1 << DEEPER), key=int.bit_count)))
    step = F.least(F.lit(DEEPER), BITS - F.col("depth")).cast("int")
    limit = F.element_at(F.array(*(F.lit(allowed(d, distance)) for d in range(1, BITS + 1))), F.col("depth"))
    own = F.expr("shiftrightunsigned(value, 64 - depth)")
    below = rows.withColumn("above", F.expr("shiftrightunsigned(value, 64 - depth)")).withColumn("other", F.when(F.col("above") == F.col("low"), F.col("high")).otherwise(F.col("low")))
    below = below.withColumn("step", step).withColumn("depth", F.col("depth") + step).withColumn("own", own)
    turned = below.withColumn("mask", F.explode(masks)).filter("mask < shiftleft(1, step)")
    turned = turned.withColumn("other", F.expr("shiftleft(other, step) | ((own & (shiftleft(1L, step) - 1)) ^ mask)"))
    near = turned.filter(F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= limit)
    return near.select("trie", "depth", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "value")


def bounded_nodes(prints: DataFrame, distance: int) -> DataFrame:
    """Rows under pairs of nodes, none of which holds more than ``NODE_ROWS`` fingerprints."""
    rows, done = trie_rows(prints, distance), []
    while True:
        overfull = stored(rows.groupBy(*NODE).count().filter((F.col("count") > NODE_ROWS) & (F.col("depth") < BITS)).select(*NODE), "overfull-nodes")
        if overfull.isEmpty():
            break
        done.append(rows.join(overfull, NODE, "left_anti").select(*NODE, "value"))
        rows = stored(cut_deeper(rows.join(overfull, NODE, "left_semi"), distance), "deeper-nodes")
    for other in done:
        rows = rows.union(other)
    return rows


class Components:
    """Connected rows of a sorted list of fingerprints."""

    def __init__(self, n: int) -> None:
        self.labels = np.arange(n)
        self.changes = np.arange(n)

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.labels[a], self.labels[b]
            least = np.minimum(x, y)
            for at in (x, y, a, b):
                np.minimum.at(self.labels, at, least)
            while (shorter := self.labels[self.labels] != self.labels).any():
                self.labels[shorter] = self.labels[self.labels[shorter]]
            apart = self.labels[a] != self.labels[b]
            a, b = a[apart], b[apart]
        self.changes = np.concatenate([[0], np.cumsum(self.labels[1:] != self.labels[:-1])])

    def apart(self, pairs: np.ndarray) -> np.ndarray:
        """Pairs of nodes (ranges of rows) that aren't one component yet."""
        first, last, other, end = pairs[:, 0], pairs[:, 1] - 1, pairs[:, 2], pairs[:, 3] - 1
        one = (self.changes[first] == self.changes[last]) & (self.changes[other] == self.changes[end])
        return pairs[~(one & (self.labels[first] == self.labels[other]))]


def join_nodes(values: np.ndarray, pairs: np.ndarray, depth: int, distance: int, at_once: int) -> np.ndarray:
    """The component of each fingerprint, by its first row.

    ``values`` are distinct and sorted within each node. A pair of nodes is a row of ``pairs``: start and end
    of the first, start and end of the second, and the bits in which they differ so far. At most
    ``at_once`` pairs go down together.
    """
    found, waiting = Components(len(values)), [(depth, pairs)]
    ones = np.zeros((BITS - depth, len(values) + 1), np.int32)  # rows before each with a 1 at that depth
    for d in range(depth, BITS):
        np.cumsum((values >> np.uint64(BITS - 1 - d)) & np.uint64(1), out=ones[d - depth, 1:])
    while waiting:
        at, pairs = waiting.pop()
        pairs = found.apart(pairs)
        if len(pairs) > at_once:
            half = len(pairs) // 2
            waiting += [(at, pairs[half:]), (at, pairs[:half])]
            continue
        a, a_end, b, b_end, _ = pairs.T
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(values[x] ^ values[y]) <= distance
        found.connect(x[near], y[near])
        pairs = pairs[~leaves]
        if not len(pairs):
            continue
        a, a_end, b, b_end, differ = pairs.T
        count = ones[at - depth]
        a_cut, b_cut = (end - (count[end] - count[start]) for start, end in ((a, a_end), (b, b_end)))
        same = a == b
        below = [
            np.stack([a, a_cut, b, b_cut, differ], 1),
            np.stack([a_cut, a_end, b_cut, b_end, differ], 1),
            np.stack([a, a_cut, b_cut, b_end, differ + 1], 1),
            np.stack([a_cut, a_end, b, b_cut, differ + 1], 1)[~same],  # in one node, the same as the pair before
        ]
        below = np.concatenate(below)
        filled = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])
        waiting.append((at + 1, below[filled & (below[:, 4] <= allowed(at + 1, distance))]))
    return found.labels


def whole_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of rows sorted by node, cut only between nodes."""
    held: list[dict[str, np.ndarray]] = []

    def joined() -> dict[str, np.ndarray]:
        return {c: np.concatenate([h[c] for h in held]) for c in [*NODE, "value"]}

    for batch in batches:
        rows = {c: batch[c].to_numpy() for c in [*NODE, "value"]}
        new = np.flatnonzero(np.any([rows[c][1:] != rows[c][:-1] for c in NODE], axis=0)) + 1
        if len(new) or (held and batch.num_rows and any(rows[c][0] != held[-1][c][-1] for c in NODE)):
            cut = int(new[-1]) if len(new) else 0
            held.append({c: r[:cut] for c, r in rows.items()})
            yield joined()
            held, rows = [], {c: r[cut:] for c, r in rows.items()}
        if batch.num_rows:
            held.append(rows)
    if held:
        yield joined()


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(a, b): links between distinct fingerprints, enough to connect all that links connect."""
    at_once = PAIRS_AT_ONCE

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_nodes(batches):
            for depth in np.unique(rows["depth"]).tolist():
                here = {c: r[rows["depth"] == depth] for c, r in rows.items()}
                values = here["value"].view(np.uint64)
                order = np.lexsort([values, *(here[c] for c in reversed(NODE))])
                here, values = {c: r[order] for c, r in here.items()}, values[order]
                new = np.any([here[c][1:] != here[c][:-1] for c in NODE], axis=0)
                start = np.concatenate([[0], np.flatnonzero(new) + 1])
                end = np.append(start[1:], len(values))
                low, high = here["low"][start], here["high"][start]
                above = (values >> np.uint64(BITS - depth)).astype(np.int64) if depth < BITS else here["value"]
                cut = start + np.add.reduceat(above == here["low"], start)  # rows of the first node come first
                one = low == high
                pairs = np.stack([start, cut, np.where(one, start, cut), end, np.bitwise_count(low ^ high)], 1).astype(np.int64)
                label = join_nodes(values, pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])], depth, distance, at_once)
                linked = np.flatnonzero(label != np.arange(len(label)))
                turn = here["trie"][linked].astype(np.uint64)
                back = lambda v: ((v >> turn) | np.where(turn > 0, v << ((np.uint64(BITS) - turn) % np.uint64(BITS)), np.uint64(0))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(back(values[linked])), pa.array(back(values[label[linked]]))], ["a", "b"])

    rows = bounded_nodes(prints, distance).repartition(*NODE).sortWithinPartitions(*NODE)
    return rows.mapInArrow(joined, "a long, b long")


def simhash_groups(docs: DataFrame, size: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id, the least doc_id that links lead to."""
    prints = stored(fingerprints(docs, size), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = components(links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(classes.select("fingerprint", "component").join(least, "component").drop("component"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash groups of all documents: four-word shingles, fingerprints at most four bits apart."""
    groups = simhash_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
