"""Row versions: what was known about a key, and from when until when.

A version holds from its ``valid_from`` until the next version of its key (``valid_to``, null for the
last one). Facts meet versions without being paired with all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.operators.dedup import latest_per_key


def row_versions(df: DataFrame, keys: Sequence[str], period: Column, tiebreak: Sequence[str]) -> DataFrame:
    """The row that survives in each period per key, with ``valid_from`` and ``valid_to``.

    ``period`` dates a row, such as the month of its landing file. Rows without a period or key are left out.
    """
    dated = df.withColumn("valid_from", period).na.drop("any", subset=[*keys, "valid_from"])
    kept = latest_per_key(dated, [*keys, "valid_from"], tiebreak).drop("landing_file")
    return kept.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")))


def join_versions(facts: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Both sides hold for a time; rows that share a ``key`` and overlap, for the time that they share."""
    right = versions.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    start, end = F.greatest("valid_from", "_from"), F.least("valid_to", "_to")  # both skip nulls
    joined = facts.join(right, key).withColumns({"valid_from": start, "valid_to": end})
    return joined.where("valid_to IS NULL OR valid_from < valid_to").drop("_from", "_to")


def count_in_force(facts: DataFrame, versions: DataFrame, key: str, day: str, sums: Sequence[str]) -> DataFrame:
    """Sums of facts per version in force on their day: ``key``, ``valid_from``, other version columns, ``sums``.

    The first version of a key also covers all days before it. Versions without facts have zeros; facts of
    unknown keys drop. Facts should hold few rows a key and day, since the rows of a key are sorted together.
    """
    others = [c for c in versions.columns if c not in (key, "valid_from", "valid_to")]
    first = F.lag("valid_from").over(Window.partitionBy(key).orderBy("valid_from")).isNull()
    version = F.struct("valid_from", *others)
    starts = versions.select(key, F.when(~first, F.col("valid_from")).alias("_day"), version.alias("_version"), *(F.lit(0).cast("long").alias(s) for s in sums))
    rows = facts.where(F.col(day).isNotNull()).select(key, F.col(day).alias("_day"), F.lit(None).cast(starts.schema["_version"].dataType).alias("_version"), *sums)
    order = Window.partitionBy(key).orderBy(F.asc_nulls_first("_day"), F.col("_version").isNull())
    placed = starts.unionByName(rows).withColumn("_version", F.last("_version", ignorenulls=True).over(order))
    summed = placed.where("_version IS NOT NULL").groupBy(key, "_version").agg(*(F.sum(s).cast("long").alias(s) for s in sums))
    return summed.select(key, "_version.*", *sums)
