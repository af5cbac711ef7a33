"""Helpers for jobs of several steps: intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node ties its greater neighbours to its
    least one, then its smaller ones. The number of rounds grows with the logarithm of the size.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = stored(small.select("e.u", F.col("e.m").alias("v")).filter("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        state = now


FILTER_BITS = 1 << 25  # 4 MB, however many ids there are
PART_BYTES = 4096


def probably_in(ids: DataFrame) -> Callable[[Column], Column]:
    """A test for membership in the single long column ``ids``, to run before a join.

    It is true for all of them and for few others, as long as ids are few for the bitmap's fixed
    size; with more ids it only spares less.
    """

    def slot(column: Column) -> Column:  # bitmaps count positions from 1
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1

    slots = ids.select(slot(F.col(ids.columns[0])).alias("slot"))
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")))
    bits = np.zeros((FILTER_BITS // 8 // PART_BYTES, PART_BYTES), np.uint8)
    for part, bitmap in parts.collect():
        bits[part - 1] = np.frombuffer(bitmap, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits.ravel())

    def found(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy("int64") - 1
        return pd.Series((shared.value[at >> 3] >> (at & 7)) & 1 == 1)

    return lambda column: F.pandas_udf(found, "boolean")(slot(column))
