"""Exact nearest-rank percentiles per group without gathering a group in one task.

The p-th percentile of n sorted values is the value at 1-based position
ceil(p/100 * n). Values are range-partitioned on (group, value), which
spreads even a group holding most rows over many tasks, and sorted inside
each partition. The sorted data is checkpointed so positions are stable.
Small per-(partition, group) counts then give every row's rank within its
group, and the wanted ranks are looked up with a join against a table of at
most (groups x percentiles) rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.session import checkpoint_root

_PART_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def nearest_rank_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Sequence[float],
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per group: ``n`` and ``p<percent>`` columns (NULL values are ignored)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    group_cols = list(group_cols)
    values = df.select(*group_cols, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = values.repartitionByRange(parts, *group_cols, "_v").sortWithinPartitions(*group_cols, "_v")
    ordered = ordered.checkpoint(eager=True)
    positioned = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _PART_SHIFT)
    )
    cells = positioned.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    # Rows before each cell inside the same group, accumulated over earlier partitions.
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    groups = cells.groupBy(*group_cols).agg(F.sum("_cnt").alias("n"))
    targets = None
    for p in percents:
        # ceil(p/100 * n) in exact decimal arithmetic (0.9 * 70 must give 63, not 64).
        exact = F.lit(p).cast("decimal(12,6)") * F.col("n").cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")
        t = groups.select(*group_cols, F.lit(float(p)).alias("_p"), F.ceil(exact).cast("long").alias("_rank"))
        targets = t if targets is None else targets.unionByName(t)
    targets = targets.withColumn("_rank", F.greatest(F.col("_rank"), F.lit(1)))
    # The cell holding each wanted rank, and the local position inside it.
    hit = targets.join(cells, group_cols).where(
        (F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_cnt"))
    ).select(*group_cols, "_p", "_pid", (F.col("_first") + F.col("_rank") - F.col("_before") - 1).alias("_local"))
    picked = positioned.join(hit, [*group_cols, "_pid", "_local"]).select(*group_cols, "_p", "_v")
    wide = picked.groupBy(*group_cols).pivot("_p", [float(p) for p in percents]).agg(F.first("_v"))
    for p in percents:
        wide = wide.withColumnRenamed(str(float(p)), f"p{_label(p)}")
    return groups.join(wide, group_cols, "left")


def _label(p: float) -> str:
    return str(int(p)) if float(p).is_integer() else str(p).replace(".", "_")


def nearest_rank_position(p: float, n: int) -> int:
    """1-based position of the p-th nearest-rank percentile among n values."""
    return max(1, math.ceil(Fraction(str(p)) * n / 100))
