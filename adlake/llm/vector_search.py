"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are sorted by descending length and packed into blocks, each rotated by the
right singular vectors of all of them, so that the first coordinates carry most of every
product. A query meets a block in three steps:

1. a block whose longest vector can't reach the query's k-th best score is left out;
2. partial products over the first rotated coordinates, plus the Cauchy-Schwarz bound of the
   rest (length of the query's rest times that of the vector's), discard most vectors;
3. what is left is scored on the original components, so results are exact.

The k-th best score starts from the block of longest vectors, which every query meets first.
Queries and vectors move in blocks; no pair of rows does, and nothing is approximate.

* Vectors that are null or hold null or non-finite components take no part.
* Rows that share an id count as one: the one whose vector sorts first.
* Vectors are compared with those of their own dimension only.
* Ties go to the smaller id. A query with fewer than ``k`` candidates returns them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.session import checkpoint_root
from adlake.sources.raw import read_table

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
STEP = 512  # vectors bounded at a time; the k-th best score rises in between
PACKED = "dims int, block long, longest double, ids binary, vectors binary"
K = 20


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows (dims, id, vector) of each partition, in order, as blocks of ``rows`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, made, held = TaskContext.get().partitionId(), 0, {}

        def block(dims: int) -> pa.RecordBatch:
            nonlocal made
            ids, data = (np.concatenate(x) for x in zip(*held.pop(dims), strict=True))
            made += 1
            longest = float(np.sqrt(np.einsum("ij,ij->i", data, data).max()))
            return pa.RecordBatch.from_pydict(
                {"dims": pa.array([dims], pa.int32()), "block": [(part << 32) + made], "longest": [longest], "ids": [ids.tobytes()], "vectors": [data.tobytes()]}
            )

        for batch in batches:
            sizes = batch["dims"].to_numpy()
            ids, lists = batch["id"].to_numpy(), batch["vector"]
            for dims in np.unique(sizes):
                chosen = np.flatnonzero(sizes == dims)
                data = lists.take(pa.array(chosen)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                for start in range(0, len(chosen), rows):
                    held.setdefault(dims, []).append((ids[chosen[start : start + rows]], data[start : start + rows]))
                    if sum(len(x) for x, _ in held[dims]) >= rows:
                        yield block(dims)
        for dims in list(held):
            yield block(dims)

    return vectors.select("dims", "id", "vector").mapInArrow(pack, PACKED)


def rotations(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each dimension, the right singular vectors of all its vectors, strongest first.

    Each task adds up its own products of components; dims x dims sums reach the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch["dims"].to_numpy()
            for dims in np.unique(sizes):
                chosen = batch["vector"].take(pa.array(np.flatnonzero(sizes == dims)))
                data = chosen.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                sums[int(dims)] = sums.get(int(dims), 0) + data.T @ data
        for dims, total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"dims": pa.array([dims] * dims, pa.int32()), "line": pa.array(range(dims), pa.int32()), "total": list(total)}
            )

    lines = vectors.select("dims", "vector").mapInArrow(products, "dims int, line int, total array<double>")
    cells = lines.select("dims", "line", F.posexplode("total")).groupBy("dims", "line", "pos").agg(F.sum("col").alias("total"))
    gram: dict[int, np.ndarray] = {}
    for dims, line, pos, total in cells.collect():
        gram.setdefault(dims, np.zeros((dims, dims)))[line, pos] = total
    return {dims: np.linalg.eigh(g)[1][:, ::-1] for dims, g in gram.items()}


class Best:
    """The k best (score, id) found so far for each query of a block."""

    def __init__(self, n: int, k: int, floor: np.ndarray) -> None:
        self.n, self.k, self.floor = n, k, floor
        self.query, self.score, self.id = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        first = np.searchsorted(query, np.arange(self.n))
        rank = np.arange(len(query)) - first[query]
        kth = rank == self.k - 1
        self.floor = self.floor.copy()
        self.floor[query[kth]] = np.maximum(self.floor[query[kth]], score[kth])
        kept = rank < self.k
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int, floor: np.ndarray) -> Best:
    """The k best of a block of vectors, longest first, for each query; ``floor`` holds scores
    that a result must reach. A vector with the query's own id doesn't count."""
    best = Best(len(queries), k, floor)
    head = max(1, vectors.shape[1] // 4)
    turned_q, turned_v = queries @ turn, vectors @ turn
    length = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x))
    rest_q, rest_v, whole_q, whole_v = length(turned_q[:, head:]), length(turned_v[:, head:]), length(queries), length(vectors)
    slack = 1e-9 * (1 + whole_q * (whole_v[0] if len(whole_v) else 0))  # covers rounding in the rotation
    for start in range(0, len(vectors), STEP):
        part = slice(start, start + STEP)
        alive = np.flatnonzero(whole_q * whole_v[start] + slack >= best.floor)
        if not len(alive):
            break  # all further vectors are shorter still
        bound = turned_q[alive, :head] @ turned_v[part, :head].T + rest_q[alive, None] * rest_v[None, part]
        q, v = np.nonzero(bound + slack[alive, None] >= best.floor[alive, None])
        q, v = alive[q], v + start
        apart = query_ids[q] != ids[v]
        q, v = q[apart], v[apart]
        score = np.concatenate([np.einsum("ij,ij->i", queries[q[i : i + 65536]], vectors[v[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.empty(0)])
        good = score >= best.floor[q]
        best.add(q[good], score[good], ids[v[good]])
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product for each row of ``queries``.

    Both have columns ``id`` (long) and ``vector`` (array of numbers). Returns query_id, rank
    (from 1), id and score.
    """
    checkpoint_root(vectors.sparkSession)

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.filter(F.col("id").isNotNull() & usable(F.col("vector"))).select("id", F.col("vector").cast("array<double>").alias("vector"))
        return rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))

    longest_first = F.desc(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    candidates = prepared(vectors)
    turns = rotations(candidates)
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = candidates.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    blocks = packed(ordered.repartitionByRange(parts, F.desc("length")).sortWithinPartitions(longest_first), BLOCK_ROWS).checkpoint()
    heads = {r.dims: r for r in blocks.withColumn("place", F.row_number().over(Window.partitionBy("dims").orderBy(F.desc("longest"), "block"))).filter("place = 1").collect()}
    directory = {dims: sorted(r.block for r in rows) for dims, rows in by_dims(blocks.select("dims", "block").collect()).items()}

    unpacked = lambda row, dims: (np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, dims))

    def with_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            dims = row["dims"]
            if dims not in heads:
                continue
            (own, data), (ids, longest) = unpacked(row, dims), unpacked(heads[dims], dims)
            best = search(data, own, longest, ids, turns[dims], k, np.full(len(own), -np.inf))
            row |= {"floor": best.floor.tobytes(), "blocks": directory[dims]}
            yield pa.RecordBatch.from_pylist([row], WITH_FLOOR)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                dims = row["dims"]
                own, data = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"]).reshape(-1, dims)
                ids, stored = unpacked(row, dims)
                best = search(data, own, stored, ids, turns[dims], k, np.frombuffer(row["floor"]))
                yield pa.RecordBatch.from_arrays([pa.array(own[best.query]), pa.array(best.id), pa.array(best.score)], ["query_id", "id", "score"])

    asked = packed(prepared(queries), QUERY_ROWS).mapInArrow(with_floor, f"{PACKED}, floor binary, blocks array<long>")
    asked = asked.select("dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "floor", F.explode("blocks").alias("block"))
    scores = asked.join(blocks, ["dims", "block"]).mapInArrow(found, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return scores.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


WITH_FLOOR = pa.schema(
    [("dims", pa.int32()), ("block", pa.int64()), ("longest", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("floor", pa.binary()), ("blocks", pa.list_(pa.int64()))]
)


def by_dims(rows: list) -> dict[int, list]:
    groups: dict[int, list] = {}
    for row in rows:
        groups.setdefault(row.dims, []).append(row)
    return groups


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, on components in steps of 1/64."""
    rows = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).filter(usable(F.col("vector")))
    steps = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * 64)))
    best = top_k(steps, steps.filter("id % 20 = 0"))
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
