"""JSON landing files: one file ``<entity>_<YYYY-MM-DD>.json`` per name in the landing folder.

Spark writes all names of an entity in one job, one part per name, to a folder of its own beside
them; each part then takes its name in one step, replacing an older file. Readers never see half
a file, and a file that an outside feed drops into the folder is like any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.columns import entity_of_landing, landing_date
from adlake.sources.files import is_missing_path, list_names, partition_value, replace_file

LANDING_COL = "landing_file"


def landing_pattern(landing_dir: str, entity: str) -> str:
    """Path pattern of an entity's landing files."""
    return f"{landing_dir.rstrip('/')}/{entity}_*.json"


def landing_names(spark: SparkSession, landing_dir: str, entity: str) -> DataFrame:
    """Names of an entity's landing files; no contents are read."""
    try:
        files = spark.read.format("binaryFile").load(landing_pattern(landing_dir, entity))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], f"{LANDING_COL} string")
    return files.select(F.col("_metadata.file_name").alias(LANDING_COL))


def _write(df: DataFrame, landing_dir: str) -> list[str]:
    """Write one file per landing name and return the names."""
    spark, part_dir = df.sparkSession, f"{landing_dir.rstrip('/')}/_writing-{uuid.uuid4().hex[:12]}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by a hash of the name: rows that a join has dealt by name would stay in place, a large file split over tasks.
    df.repartition(parts, F.xxhash64(LANDING_COL)).write.option("ignoreNullFields", "false").partitionBy(LANDING_COL).json(part_dir)
    names = []
    for folder in list_names(spark, part_dir):
        (part,) = list_names(spark, f"{part_dir}/{folder}")
        names.append(partition_value(folder))
        replace_file(spark, f"{part_dir}/{folder}/{part}", f"{landing_dir.rstrip('/')}/{names[-1]}")
    return names


def land_json(df: DataFrame, landing_dir: str, entity: str, field_since: Mapping[str, str] | None = None) -> DataFrame:
    """Write every landing name of ``df`` as a JSON file; returns (landing_file, entity, records).

    NULL values are written as ``null``. ``field_since`` maps a field to the first landing date
    that carries it; files dated earlier, or without a readable date, omit the field. The counts are
    computed when the result is read.
    """
    data = df.where(F.col(LANDING_COL).isNotNull())
    day, names = F.coalesce(landing_date(LANDING_COL), F.lit("0001-01-01").cast("date")), []
    cutoffs = sorted(set((field_since or {}).values()))
    for since, until in zip([None, *cutoffs], [*cutoffs, None], strict=True):  # files with one set of fields
        part = data if since is None else data.where(day >= F.lit(since).cast("date"))
        part = part if until is None else part.where(day < F.lit(until).cast("date"))
        names += _write(part.drop(*(f for f, first in (field_since or {}).items() if since is None or first > since)), landing_dir)
    if not names:
        return df.sparkSession.createDataFrame([], f"{LANDING_COL} string, entity string, records bigint")
    counted = data.groupBy(LANDING_COL).agg(F.count(F.lit(1)).alias("records"))
    return counted.select(LANDING_COL, entity_of_landing(LANDING_COL).alias("entity"), "records")
