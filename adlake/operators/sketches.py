"""Bounded-memory summaries: heavy hitters (Misra-Gries) and hash-based sampling.

Spark has HyperLogLog (``hll_sketch_agg``) and quantile sketches
(``percentile_approx``) built in; it has no frequent-items summary with
counts, so :func:`heavy_hitters` runs a Misra-Gries summary of at most
``k`` counters inside each task (Arrow batches through ``mapInPandas``),
then merges the per-task summaries with a distributed ``groupBy``. Every
counter underestimates its item's frequency by at most n / (k + 1) in
total, which bounds the error of the reported shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "item long, cnt long, part_n long"


def _misra_gries(k: int, column: str):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            values = batch[column].dropna()
            n += len(values)
            counts = counts.add(values.value_counts(), fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"item": counts.index.astype("int64"), "cnt": counts.values.astype("int64"),
                            "part_n": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "cnt": [0], "part_n": [n]})], ignore_index=True).astype(
            {"item": "Int64", "cnt": "int64", "part_n": "int64"})
    return summarise


def heavy_hitters(df: DataFrame, column: str, min_share: float, k: int = 2000) -> DataFrame:
    """Items of an integer column holding at least ``min_share`` of the non-null values.

    Returns (item, share_estimate, n). Every item with a true share of at
    least ``min_share`` is reported; reported shares are within 1/(2(k+1))
    of the truth, and an item is reported only if its true share is at least
    ``min_share - 1/(k+1)``.
    """
    summaries = df.select(F.col(column).cast("long").alias(column)).mapInPandas(
        _misra_gries(k, column), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("item").agg(F.sum("cnt").alias("cnt"), F.sum("part_n").alias("part_n"))
    total = merged.agg(F.sum("part_n").alias("n")).withColumn("_one", F.lit(1))
    slack = 1.0 / (k + 1)
    j = merged.where(F.col("item").isNotNull()).withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    lower = F.col("cnt") / F.col("n")
    return j.where(lower >= F.lit(min_share - slack)).select(
        "item", (lower + F.lit(slack / 2)).alias("share_estimate"), "n")


def bernoulli_draw(key: Column, fraction: float, seed: int) -> Column:
    """True for a repeatable, independent draw of each key with probability ``fraction``.

    The draw hashes the key with the seed, so it does not depend on
    partitioning or task retries.
    """
    scale = 1_000_000
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(scale)) < F.lit(int(round(fraction * scale)))
