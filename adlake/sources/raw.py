"""Access to the raw advertising tables (one Parquet dataset per entity)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_PREFIX = "raw_"


def raw_path(data_dir: str, entity: str) -> str:
    return f"{data_dir.rstrip('/')}/{RAW_PREFIX}{entity}.parquet"


def read_raw(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Raw rows of one entity exactly as landed (``landing_file`` included)."""
    return spark.read.parquet(raw_path(data_dir, entity))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other table of the data folder, e.g. ``load_log``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
