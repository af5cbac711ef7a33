"""Key merges (upsert) as DataFrame plans.

``merge_by_key`` is the row-level meaning of MERGE ... WHEN MATCHED UPDATE
SET * WHEN NOT MATCHED INSERT *: an anti-join of the target against the
source keys, unioned with the source. Both sides shuffle once on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The source of a merge holds a non-null key more than once."""


def _key_condition(target: DataFrame, source_keys: DataFrame, keys: Sequence[str], null_safe: bool):
    cond = None
    for i, k in enumerate(keys):
        left, right = target[k], source_keys[f"_merge_key{i}"]
        c = left.eqNullSafe(right) if null_safe else left == right
        cond = c if cond is None else cond & c
    return cond


def _renamed_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    return source.select(*[F.col(k).alias(f"_merge_key{i}") for i, k in enumerate(keys)])


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """All source rows plus the target rows whose key matches no source key.

    With plain equality a NULL key never matches, so a NULL-keyed source row
    is added again on every run; ``null_safe=True`` treats NULLs as equal.
    """
    source_keys = _renamed_keys(source, keys)
    kept = target.join(source_keys, _key_condition(target, source_keys, keys, null_safe), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a non-null key occurs twice (only a boolean reaches the driver)."""
    not_null = source.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)) if keys else source
    dup = not_null.groupBy(*keys).count().where("count > 1").limit(1).count()
    if dup:
        raise DuplicateKeyError(f"merge source holds duplicate keys on {list(keys)}")


def change_summary(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Counts of what a merge of ``source`` into ``target`` would do.

    One row: source_rows, inserted (no matching target key), replaced
    (matching a target row) and identical (replaced rows equal in every
    column, NULLs equal), and result_rows.
    """
    cols = [c for c in source.columns]
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols]).withColumn("_t_hit", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_t_{k}")) if null_safe else F.col(k) == F.col(f"_t_{k}")
        cond = c if cond is None else cond & c
    same = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_t_{c}"))
        same = e if same is None else same & e
    joined = source.join(t, cond, "left").select(
        F.lit(1).alias("_source_row"),
        F.col("_t_hit").isNull().alias("_inserted"),
        F.col("_t_hit").isNotNull().alias("_replaced"),
        (F.col("_t_hit").isNotNull() & same).alias("_identical"),
        F.lit(0).alias("_target_row"),
    )
    target_rows = target.select(
        F.lit(0).alias("_source_row"), F.lit(False).alias("_inserted"), F.lit(False).alias("_replaced"),
        F.lit(False).alias("_identical"), F.lit(1).alias("_target_row"),
    )
    totals = joined.unionByName(target_rows).agg(
        F.sum("_source_row").cast("long").alias("source_rows"),
        F.count(F.when(F.col("_inserted"), 1)).alias("inserted"),
        F.count(F.when(F.col("_replaced"), 1)).alias("replaced"),
        F.count(F.when(F.col("_identical"), 1)).alias("identical"),
        F.sum("_target_row").cast("long").alias("_target_rows"),
    )
    return totals.select(
        "source_rows", "inserted", "replaced", "identical",
        (F.coalesce(F.col("_target_rows"), F.lit(0)) + F.col("inserted")).alias("result_rows"),
    )
