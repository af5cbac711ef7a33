"""Survivor selection: one row per key, newest landing first.

A row's landing name carries its date; the row from the latest-dated file
wins. Ties inside one file go to the row smallest in the remaining data
columns (declared order, ascending, nulls last), so the survivor never
depends on partitioning or arrival order. NULL keys form one group.

Rows are dealt by key before they are ranked, so what a task sorts is its share of the keys. Ranking
in the order of the files first would sort each piece of a file whole, and large tables come in large
pieces, to spare only the few rows that have copies in the same piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.columns import landing_date


def survivor_order(tiebreak: Sequence[str], landing_col: str | None = "landing_file") -> list:
    """Ordering that ranks the preferred row first."""
    order = []
    if landing_col is not None:
        order.append(landing_date(landing_col).desc_nulls_last())
        order.append(F.col(landing_col).desc_nulls_last())
    order.extend(F.col(c).asc_nulls_last() for c in tiebreak)
    return order


def _first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in the given order."""
    columns = [F.col(k) for k in keys]
    ranked = df.repartition(*columns).withColumn("_survivor_rank", F.row_number().over(Window.partitionBy(*columns).orderBy(*order)))
    return ranked.where("_survivor_rank = 1").drop("_survivor_rank")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak: Sequence[str] | None = None,
    landing_col: str | None = "landing_file",
) -> DataFrame:
    """Keep one survivor per key (see module doc).

    ``tiebreak`` defaults to every column that is neither a key nor the
    landing column, in the frame's declared order.
    """
    keys = list(keys)
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != landing_col]
    return _first_per_key(df, keys, survivor_order(tiebreak, landing_col))


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak: Sequence[str] | None = None,
    landing_col: str = "landing_file",
) -> DataFrame:
    """Keep the first-landed row per key (earliest file, then smallest data)."""
    keys = list(keys)
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != landing_col]
    order = [landing_date(landing_col).asc_nulls_last(), F.col(landing_col).asc_nulls_last()]
    order.extend(F.col(c).asc_nulls_last() for c in tiebreak)
    return _first_per_key(df, keys, order)
