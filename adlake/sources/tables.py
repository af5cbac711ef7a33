"""Versioned Parquet tables: create, overwrite, merge by key, read and restore any version.

A table is a folder::

    <path>/data/<write>/...          files of one write, never changed afterwards
    <path>/versions/00000007.json    which of them make up version 7, its columns and a note

A write first puts all its files into a folder of its own. They count from the moment that the next version
file appears, which takes one rename. So readers see a whole version or the one before it, a write
that stops leaves no trace but unused files, and a reader keeps the version that it began on.

A table with keys is cut into buckets, and a merge rewrites only those that hold keys of its
source. Neighbouring whole-number ids share a bucket: a day's new ids, which follow each other,
touch few buckets however large the table is. Other keys are spread by hash. Null keys have a bucket like any other.

Files of earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from adlake.operators.merge import check_unique_keys, merge_by_key
from adlake.sources.files import create_file, exists, list_names, read_file

IDS_PER_BUCKET = 1 << 18
BUCKETS = 4096  # the most that a table has; beyond their product several stretches of ids share one
BUCKET_COL = "key_bucket"
WHOLE = "whole"  # the only part of a table without keys


class SchemaMismatchError(ValueError):
    """A write whose columns do not match the target table."""


class ConflictError(RuntimeError):
    """Another write added the version that this one was to become."""


@dataclass(frozen=True)
class Version:
    """One version: its number, columns, parts (name -> folder below the table) and the writer's note."""

    number: int
    schema: StructType
    parts: dict[str, str]
    keys: list[str]
    note: dict = field(default_factory=dict)


def _versions_dir(path: str) -> str:
    return f"{path.rstrip('/')}/versions"


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions of a table, ascending; empty if there is no table."""
    folder = _versions_dir(path)
    return [int(n.removesuffix(".json")) for n in list_names(spark, folder)] if exists(spark, folder) else []


def table_version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """A version by its number, by default the latest; None if there is no table."""
    if number is None:
        number = max(version_numbers(spark, path), default=None)
        if number is None:
            return None
    stored = json.loads(read_file(spark, f"{_versions_dir(path)}/{number:08d}.json"))
    return Version(number, StructType.fromJson(stored["schema"]), stored["parts"], stored["keys"], stored["note"])


def read_parts(spark: SparkSession, path: str, version: Version, parts: Sequence[str] | None = None) -> DataFrame:
    """Rows of a version, or of some of its parts."""
    folders = [version.parts[p] for p in (version.parts if parts is None else parts)]
    if not folders:
        return spark.createDataFrame([], version.schema)
    return spark.read.schema(version.schema).parquet(*(f"{path.rstrip('/')}/{f}" for f in folders))


def read_table(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The latest version of the table at ``path``, or the one of that number."""
    version = table_version(spark, path, number)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    return read_parts(spark, path, version)


def bucket_of(schema: StructType, keys: Sequence[str], ids_per_bucket: int = IDS_PER_BUCKET) -> Column:
    """The bucket of a row by its keys."""
    if len(keys) == 1 and isinstance(schema[keys[0]].dataType, IntegralType):
        stretch = F.coalesce(F.expr(f"`{keys[0]}` div {ids_per_bucket}"), F.lit(0))
    else:
        stretch = F.xxhash64(*keys)
    return F.pmod(stretch, F.lit(BUCKETS)).cast("int")


def write_parts(df: DataFrame, path: str, keys: Sequence[str] = (), ids_per_bucket: int = IDS_PER_BUCKET) -> dict[str, str]:
    """Write rows into a new folder of the table. They don't count before ``commit`` names them."""
    folder = f"data/{uuid.uuid4().hex}"
    target = f"{path.rstrip('/')}/{folder}"
    if not keys:
        df.write.parquet(target)
        return {WHOLE: folder}
    bucketed = df.withColumn(BUCKET_COL, bucket_of(df.schema, keys, ids_per_bucket))
    bucketed.hint("rebalance", BUCKET_COL).write.partitionBy(BUCKET_COL).parquet(target)
    return {name: f"{folder}/{name}" for name in list_names(df.sparkSession, target)}


def commit(spark: SparkSession, path: str, version: Version) -> Version:
    """Make a version the latest one, in one step; fails if its number is taken."""
    text = json.dumps({"schema": version.schema.jsonValue(), "parts": version.parts, "keys": version.keys, "note": version.note})
    if not create_file(spark, f"{_versions_dir(path)}/{version.number:08d}.json", text):
        raise ConflictError(f"version {version.number} of {path} was added by another write")
    return version


def _fields(spark: SparkSession, schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema


def create_table(spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str] = ()) -> bool:
    """Create an empty table if none exists; an existing table keeps its rows."""
    if version_numbers(spark, path):
        return False
    commit(spark, path, Version(1, _fields(spark, schema), {}, list(keys)))
    return True


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == [
        (f.name, f.dataType.simpleString()) for f in b.fields
    ]


def overwrite_table(spark: SparkSession, df: DataFrame, path: str, schema: StructType | str | None = None,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Add a version that holds the rows of ``df`` alone.

    The frame's columns must match the table's (or ``schema`` for a new
    table) by name, order and type; otherwise nothing is written. ``keys`` are those of a new table.
    """
    latest = table_version(spark, path)
    expected = latest.schema if latest else _fields(spark, schema or df.schema)
    if not _same_columns(df.schema, expected):
        raise SchemaMismatchError(
            f"columns {df.schema.simpleString()} do not match {expected.simpleString()} of {path}"
        )
    number, keys = (latest.number + 1, latest.keys) if latest else (1, list(keys))
    return read_parts(spark, path, commit(spark, path, Version(number, expected, write_parts(df, path, keys), keys)))


def restore_table(spark: SparkSession, path: str, number: int) -> DataFrame:
    """Add a version with exactly the rows of an earlier one. No data is written."""
    old, latest = table_version(spark, path, number), table_version(spark, path)
    again = Version(latest.number + 1, old.schema, old.parts, old.keys, {**old.note, "restored": number})
    return read_parts(spark, path, commit(spark, path, again))


def merge_into_table(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    schema: StructType | str,
    null_safe: bool = False,
    unique_source: bool = False,
    combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    note: dict | None = None,
    ids_per_bucket: int = IDS_PER_BUCKET,
) -> DataFrame:
    """Upsert ``source`` into the table at ``path`` by ``keys``.

    Matching target rows are replaced whole (NULLs included), new keys are
    inserted and target-only rows stay. Duplicate non-null source keys fail
    the merge before the table changes, unless the caller vouches for
    ``unique_source`` (e.g. survivor selection output, one row per key).
    Creates the table if absent.

    The source is computed once. ``combine`` replaces the rule by which target and source rows of the same
    buckets become one; ``note`` is kept with the new version.
    """
    latest = table_version(spark, path) or Version(0, _fields(spark, schema), {}, list(keys))
    source = source.select(*[F.col(f.name).cast(f.dataType) for f in latest.schema.fields])
    written = write_parts(source, path, keys, ids_per_bucket)
    arrived = Version(latest.number, latest.schema, written, latest.keys)
    if not unique_source:
        check_unique_keys(read_parts(spark, path, arrived), keys)
    shared = [p for p in written if p in latest.parts]
    parts = latest.parts | written
    if shared:
        combine = combine or (lambda target, new: merge_by_key(target, new, keys, null_safe=null_safe))
        merged = combine(read_parts(spark, path, latest, shared), read_parts(spark, path, arrived, shared))
        parts = {p: f for p, f in parts.items() if p not in shared} | write_parts(merged, path, keys, ids_per_bucket)
    merged_version = Version(latest.number + 1, latest.schema, parts, latest.keys, latest.note if note is None else note)
    return read_parts(spark, path, commit(spark, path, merged_version))


def changed_keys(spark: SparkSession, path: str, before: int | None, after: int, keys: Sequence[str],
                 view: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Keys whose row differs between two versions: ``keys`` and ``change``, 'inserted', 'changed' or 'removed'.

    Only parts that differ are read. NULL keys are one key, NULL values equal. ``view`` may filter and select rows
    first. Without ``before`` every row is inserted.
    """
    new = table_version(spark, path, after)
    old = table_version(spark, path, before) if before is not None else Version(0, new.schema, {}, new.keys)
    sides = []
    for side, one, other in (("old", old, new), ("new", new, old)):
        rows = view(read_parts(spark, path, one, [p for p in one.parts if one.parts[p] != other.parts.get(p)]))
        values = F.struct(*(F.col(c) for c in rows.columns))
        empty = F.lit(None).cast(values_type(rows))
        sides.append(rows.select(*keys, (values if side == "old" else empty).alias("old"), (values if side == "new" else empty).alias("new")))
    rows = sides[0].union(sides[1]).groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    return rows.select(*keys, change.alias("change")).where("change IS NOT NULL")


def values_type(df: DataFrame) -> str:
    """The type of a struct of all columns."""
    return df.schema.simpleString()


def sql_over(df: DataFrame, query: str, name: str | None = None) -> DataFrame:
    """Run the caller's SQL over ``df``.

    The text reads the frame as ``name``, a view of this session, or without a name as ``{view}``.
    """
    view = name or f"adlake_view_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query if name else query.format(view=view))
