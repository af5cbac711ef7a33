"""Embedding whitening from exact variances, by the polarisation identity.

A covariance follows from three variances: those of two dimensions and that of their sum,
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. So tasks only add up squares, in whole numbers:

1. entries become whole numbers; their sums per dimension give the means;
2. every entry is centred on the whole number nearest to its mean, and each task adds the squares
   of all dimensions and of all sums of two dimensions. What the rounded mean left over is taken
   off afterwards, so all variances are exact fractions, however many rows or tasks there are;
3. the covariance matrix, as large as the square of the vectors' length, is decomposed once, and
   each row is projected on its first components.

* Vectors that are null, empty or hold null or non-finite entries take no part, nor do entries too
  large for a 64-bit whole number.
* Vectors of one length are whitened together: the length that most rows have, of equal ones the
  greatest. Other lengths have no place in that space and are left out.
* Rows that share an id each count and come back each. Other columns don't come along.
* A component without variance (all rows alike, or fewer rows than components) has ``whitened`` 0.
* A table without usable vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.tables import stored
from adlake.llm.vector_search import usable
from adlake.sources.raw import read_table

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
LEAST_SHARE = 1e-12  # of the total variance; a component with less has none but for rounding
WHOLE = pa.decimal128(38)


def whole_vectors(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, x) for the usable vectors, each entry ``c`` as the whole number floor(SCALE * c) + OFFSET."""
    scaled = lambda c: F.floor(c.cast("double") * SCALE) + OFFSET
    slim = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")).filter(usable(F.col("vector")))
    small = F.forall("vector", lambda c: F.abs(c.cast("double")) < float(2**52))
    return slim.filter(small).select("id", F.transform("vector", scaled).alias("x"))


def matrices(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of a batch as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def exact_sums(rows: np.ndarray) -> list[int]:
    """Column sums of whole numbers, without overflow."""
    top = int(np.abs(rows).max(initial=0)) * len(rows)
    return [int(s) for s in (rows if top < 1 << 62 else rows.astype(object)).sum(0)]


def column_totals(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and the sum of each dimension, for the length that most vectors have."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["x"].value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(sizes).tolist():
                chosen = batch["x"].filter(pa.array(sizes == length))
                sums = exact_sums(matrices(chosen, length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([length] * length, pa.int64()), pa.array(range(length), pa.int64()), pa.array([len(chosen)] * length, pa.int64()), pa.array(sums, WHOLE)],
                    ["length", "place", "n", "total"],
                )

    parts = vectors.select("x").mapInArrow(add, "length long, place long, n long, total decimal(38,0)")
    totals = parts.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"))
    by_length = totals.groupBy("length").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("totals"))
    first = by_length.orderBy(F.desc("n"), F.desc("length")).first()
    return (first["n"], [int(t["total"]) for t in first["totals"]]) if first else (0, [])


def squared_totals(vectors: DataFrame, centre: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums of squares of every centred dimension (i, i) and of every sum of two dimensions (i, j)."""
    length = len(centre)
    left, right = np.triu_indices(length)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(left), object)
        for batch in batches:
            y = matrices(batch["x"], length) - centre
            if (2 * int(np.abs(y).max(initial=0))) ** 2 * len(y) >= 1 << 63:
                y = y.astype(object)
            sums = []
            for i in range(length):
                both = y[:, i:] + y[:, i : i + 1]
                both[:, 0] = y[:, i]
                sums.append((both * both).sum(0))
            held += np.concatenate(sums).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), pa.array([int(t) for t in held], WHOLE)], ["i", "j", "total"])

    parts = vectors.select("x").mapInArrow(add, "i long, j long, total decimal(38,0)")
    return {(r["i"], r["j"]): int(r["total"]) for r in parts.groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}


def covariances(n: int, left_over: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix, each entry rounded once from its exact value.

    ``left_over`` are the sums of the centred dimensions, which a whole centre can't bring to zero.
    """

    def spread(i: int, j: int) -> int:  # n * n times a variance
        rest = left_over[i] + (left_over[j] if i != j else 0)
        return n * squares[i, j] - rest * rest

    matrix = np.empty((len(left_over), len(left_over)))
    for i, j in squares:
        cov = Fraction(spread(i, i), n * n) if i == j else Fraction(spread(i, j) - spread(i, i) - spread(j, j), 2 * n * n)
        matrix[i, j] = matrix[j, i] = float(cov)
    return matrix


@dataclass(frozen=True)
class Whitening:
    """What projects rows: exact means, and components by falling variance."""

    n: int
    centre: list[int]  # whole numbers nearest to the means
    left_over: list[int]  # n * (mean - centre)
    axes: np.ndarray  # one column a component, divided by the root of its variance
    explained: list[float]

    def project(self, vectors: DataFrame) -> DataFrame:
        """(id, deviation, whitened): squared distance from the mean times n * n, and the projections."""
        n, centre, rest, axes = self.n, np.array(self.centre), np.array(self.left_over, object), self.axes
        shift = np.array([r / n for r in self.left_over])

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                y = matrices(batch["x"], len(centre)) - centre
                far = n * y.astype(object) - rest
                deviations = [int(d) for d in (far * far).sum(1)]
                found = (y - shift) @ axes
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(deviations, WHOLE), pa.array(found.tolist(), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

        kind = vectors.schema["id"].dataType.simpleString()
        return vectors.mapInArrow(rows, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of whole-number vectors, or None if there are none."""
    n, totals = column_totals(vectors)
    if not n:
        return None
    centre = [(2 * t + n) // (2 * n) for t in totals]
    left_over = [t - n * c for t, c in zip(totals, centre, strict=True)]
    same_length = vectors.filter(F.size("x") == len(centre))
    matrix = covariances(n, left_over, squared_totals(same_length, np.array(centre)))
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    total = float(np.trace(matrix))
    varied = values > LEAST_SHARE * total
    axes = np.where(varied, axes / np.sqrt(np.where(varied, values, 1.0)), 0.0)
    explained = [float(v / total) if v > 0 else 0.0 for v in values]
    return Whitening(n, centre, left_over, axes, explained)


def identity_error(projected: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the projected rows is from the identity, at its worst entry."""
    used = [k for k in range(len(whitening.explained)) if whitening.axes[:, k].any()]
    pairs = [(a, b) for a in used for b in used if a <= b]
    if not pairs:
        return 0.0
    measured = projected.agg(*(F.covar_pop(F.get("whitened", F.lit(a)), F.get("whitened", F.lit(b))) for a, b in pairs)).first()
    return max(abs(m - (a == b)) for m, (a, b) in zip(measured, pairs, strict=True))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, with the columns that the module's text explains.

    ``explained`` is the component's share of the total variance, ``identity_error`` the same
    number on every row.
    """
    whole = whole_vectors(vectors, id_column, vector)
    fitted = fit_whitening(whole, components)
    kind = whole.schema["id"].dataType.simpleString()
    if fitted is None:
        names = f"`{id_column}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], names)
    rows = stored(fitted.project(whole.filter(F.size("x") == len(fitted.centre))), "whitened")
    error = identity_error(rows, fitted)
    share: Column = F.get(F.array(*map(F.lit, fitted.explained)), F.col("place"))
    return rows.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        share.alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding.

    ``deviation`` is null where it exceeds 64 bits, which takes some ten million rows.
    """
    return whiten(read_table(spark, sf_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
