"""Session settings and per-run working folders.

All event-time logic in the library is written against UTC instants; the
session time zone is pinned to UTC so that timestamps render the same way
everywhere (collect, CSV/JSON writers, SQL literals).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "adlake") -> SparkSession:
    """A session configured the way the library expects (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC and store timestamps as INT64 micros (idempotent).

    INT64 timestamps carry Parquet min/max statistics, so time filters on
    stored tables can skip row groups; the legacy INT96 type cannot.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.parquet.outputTimestampType", None) != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system. Only a local-mode
    session without the setting gets a fresh private temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and context.getCheckpointDir() is None and not re.match(r"local(\[|$)", context.master):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    if context.getCheckpointDir() is None:  # the setting itself can't change in a running session
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="adlake-checkpoints-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/adlake-runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    The plan starts anew from files that every executor sees, so a lost executor costs only its
    running tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
