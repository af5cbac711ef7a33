"""The daily job and its steps: land, load bronze, refresh silver, rebuild gold.

A lake root holds::

    <root>/landing/<entity>_<date>.json            JSON as landed, one file per name
    <root>/bronze/<entity>/landing_file=<name>/    Parquet, every field as text
    <root>/load_log/                               one row per load attempt
    <root>/silver/<entity>/                        typed current state, versioned
    <root>/gold/<report>/                          reports, versioned, overwritten per run

Every step is idempotent, so an interrupted run is finished by running it
again: landed names load once, silver merges by key and gold is overwritten.

Silver is kept up to date from new files alone. Each row remembers its landing file, and so does
a record that cleaning drops, so whatever arrives late loses to records of later-dated files. The
table's version also notes the last load attempt that it holds; a refresh reads only bronze files loaded
after it. The result equals cleaning all of bronze again. NULL keys are one key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.functions.columns import landing_date
from adlake.operators.cleaning import ORIGIN_DDL, EntitySpec, clean_with_origin, newest_origin
from adlake.operators.merge import change_summary, check_unique_keys
from adlake.plans.quality import landed_names, retry_failed_loads
from adlake.plans.reports import AD_FORMAT_PERFORMANCE_SQL as _AFP_SQL
from adlake.plans.reports import ADVERTISER_IMPRESSIONS_SQL as _ADV_SQL
from adlake.plans.reports import (
    AD_FORMAT_PERFORMANCE_DDL,
    ADVERTISER_IMPRESSIONS_DDL,
    DEFAULT_PERIOD,
    ad_format_performance,
    advertiser_impressions,
)
from adlake.plans.silver import SILVER_CTES_SQL, clean_entity, clean_sql
from adlake.presets import ENTITIES, ENTITY_ORDER
from adlake.session import ensure_utc, new_run_dir
from adlake.sources import tables
from adlake.sources.bronze import LoadLog, bronze_path, load_new_files, read_bronze, read_bronze_files
from adlake.sources.catalog import create_schema, name_bronze, name_table
from adlake.sources.files import exists
from adlake.sources.landing import LANDING_COL, land_json
from adlake.sources.raw import read_raw, read_table
from adlake.sources.tables import create_table, merge_into_table, overwrite_table, table_version

# A field that first appears in later landing files: impression files dated
# before 2025-04-01 carry no device field.
FIELD_SINCE = {"impressions": {"device": "2025-04-01"}}

GOLD_TABLES = {
    "ad_format_performance": AD_FORMAT_PERFORMANCE_DDL,
    "advertiser_impressions": ADVERTISER_IMPRESSIONS_DDL,
}


class Lake:
    """Paths of one lake root and the entities it holds.

    ``entities`` maps names to specs, parents first; add a spec of your own and it is landed,
    loaded and refreshed like the six built-in ones. The gold reports need those six.

    With ``schemas``, a prefix, the tables also have lasting names in Spark's catalog, such as
    ``<schemas>silver.ads``. Every step brings the names of the tables that it writes up to date.
    """

    def __init__(self, spark: SparkSession, root: str, load_history: DataFrame | None = None,
                 entities: Mapping[str, EntitySpec] = ENTITIES, schemas: str | None = None,
                 ids_per_bucket: int = tables.IDS_PER_BUCKET) -> None:
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.entities = dict(entities)
        self.landing = f"{self.root}/landing"
        self.bronze = f"{self.root}/bronze"
        self.log = LoadLog(spark, f"{self.root}/load_log", load_history)
        self.schemas = schemas
        self.ids_per_bucket = ids_per_bucket

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    def gold(self, report: str) -> str:
        return f"{self.root}/gold/{report}"

    def create_tables(self) -> None:
        """Create the fixed-schema silver and gold tables if absent; existing rows stay."""
        if self.schemas is not None:
            for layer in ("bronze", "silver", "gold"):
                create_schema(self.spark, f"{self.schemas}{layer}")
        for entity, spec in self.entities.items():
            create_table(self.spark, self.silver(entity), self.stored_ddl(entity), spec.keys)
            self.name("silver", entity)
            self.name("bronze", entity)
        for report, ddl in self.reports().items():
            create_table(self.spark, self.gold(report), ddl)
            self.name("gold", report)

    def reports(self) -> dict[str, str]:
        """Gold tables and their columns; they need the six built-in entities."""
        return GOLD_TABLES if set(ENTITY_ORDER) <= set(self.entities) else {}

    def stored_ddl(self, entity: str) -> str:
        """Columns of a stored silver table: those of silver, and where a row is from."""
        return f"{self.entities[entity].silver_ddl}, {ORIGIN_DDL}"

    def name(self, layer: str, table: str) -> None:
        """Bring a table's name in the catalog up to date, if the lake has names."""
        if self.schemas is None:
            return
        name = f"`{self.schemas}{layer}`.`{table}`"
        if layer == "silver":
            name_table(self.spark, name, self.silver(table), self.entities[table].silver_names, "NOT dropped")
        elif layer == "gold":
            name_table(self.spark, name, self.gold(table))
        else:
            folder = bronze_path(self.bronze, table)
            name_bronze(self.spark, name, folder, [*self.entities[table].keys, LANDING_COL], exists(self.spark, folder))

    def silver_view(self, entity: str) -> Callable[[DataFrame], DataFrame]:
        """From stored silver rows to the table that readers see."""
        return lambda stored: stored.where("NOT dropped").select(*self.entities[entity].silver_names)

    def read_silver(self, entity: str, version: int | None = None) -> DataFrame:
        """The entity's current silver rows, or those of an earlier version."""
        return self.silver_view(entity)(tables.read_table(self.spark, self.silver(entity), version))

    def read_gold(self, report: str) -> DataFrame:
        return tables.read_table(self.spark, self.gold(report))

    def existing_tables(self) -> dict[tuple[str, str], DataFrame]:
        """Every table of the lake that is there, by layer and name."""
        found = {}
        for layer, names, read in (("bronze", self.entities, lambda e: read_bronze(self.spark, self.bronze, e)),
                                   ("silver", self.entities, self.read_silver), ("gold", self.reports(), self.read_gold)):
            for name in names:
                try:
                    found[layer, name] = read(name)
                except (AnalysisException, FileNotFoundError):
                    continue  # not created yet
        return found

    def register_views(self, prefix: str = "") -> list[str]:
        """Name every existing table of the lake as a session view for SQL.

        Views are ``<prefix>bronze_<entity>``, ``<prefix>silver_<entity>`` and
        ``<prefix>gold_<report>``; tables not created yet are skipped.
        """
        named = []
        for (layer, table), df in self.existing_tables().items():
            named.append(f"{prefix}{layer}_{table}")
            df.createOrReplaceTempView(named[-1])
        return named


def land_all(lake: Lake, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Write every entity's records as landing files; one row per file written."""
    out = None
    for entity, df in raw.items():
        written = land_json(df, lake.landing, entity, FIELD_SINCE.get(entity))
        out = written if out is None else out.unionByName(written)
    return out


def load_all(lake: Lake, entities: Iterable[str] | None = None) -> DataFrame:
    """Load every new landing file of the given entities (default: all) into bronze."""
    out = None
    for entity in entities or lake.entities:
        loaded = load_new_files(lake.spark, lake.landing, lake.bronze, entity, lake.log)
        lake.name("bronze", entity)
        out = loaded if out is None else out.unionByName(loaded)
    return out


def attempts_report(lake: Lake, loaded: DataFrame) -> DataFrame:
    """Every attempt to load a file of this lake: its number for that file, 'loaded' or 'rejected', and records added.

    ``loaded`` holds what the load runs returned.
    """
    order = Window.partitionBy("landing_file").orderBy("attempt_id")
    attempts = lake.log.own_attempts().select("landing_file", "entity", F.row_number().over(order).alias("attempt"), (F.col("status") == "ok").alias("ok"))
    added = attempts.join(loaded.select("landing_file", "records"), "landing_file", "left")
    return added.select(
        "landing_file", "attempt", "entity", F.when(F.col("ok"), "loaded").otherwise("rejected").alias("status"),
        F.when(F.col("ok"), F.col("records")).otherwise(0).cast("long").alias("records"))


def refresh_silver(lake: Lake, sources: Mapping[str, DataFrame] | None = None,
                   entities: Iterable[str] | None = None) -> dict[str, list[str]]:
    """Clean the records of newly loaded files, or of ``sources``, and merge them into silver by key.

    Each entity is committed separately. Returns the bronze files read per entity.
    """
    read = {}
    for entity in entities or lake.entities:
        spec, path = lake.entities[entity], lake.silver(entity)
        latest = table_version(lake.spark, path)
        note = latest.note if latest else {}
        if sources is not None:
            rows, read[entity] = sources[entity], []
        else:
            fresh = lake.log.loaded_since(entity, note.get("attempt", 0))
            read[entity] = sorted(fresh)
            if not fresh:
                continue
            rows, note = read_bronze_files(lake.spark, lake.bronze, entity, fresh), {"attempt": max(fresh.values())}
        # Survivor selection leaves one row per key, so the merge needs no duplicate-key check.
        merge_into_table(lake.spark, clean_with_origin(rows, spec), path, spec.keys, lake.stored_ddl(entity), unique_source=True,
                         combine=partial(newest_origin, keys=spec.keys), note=note, ids_per_bucket=lake.ids_per_bucket)
        lake.name("silver", entity)
    return read


def rebuild_gold(lake: Lake, period: tuple[str, str] = DEFAULT_PERIOD) -> None:
    s = {e: lake.read_silver(e) for e in ENTITY_ORDER}
    overwrite_table(lake.spark, ad_format_performance(s["ads"], s["impressions"], s["clicks"], *period),
                    lake.gold("ad_format_performance"), AD_FORMAT_PERFORMANCE_DDL)
    overwrite_table(lake.spark, advertiser_impressions(s["advertisers"], s["campaigns"], s["ads"], s["impressions"]),
                    lake.gold("advertiser_impressions"), ADVERTISER_IMPRESSIONS_DDL)
    for report in GOLD_TABLES:
        lake.name("gold", report)


def table_counts(lake: Lake) -> DataFrame:
    """Row count of every bronze, silver and gold table (one small job)."""
    parts = [df.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name")) for (layer, name), df in lake.existing_tables().items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counted = union.groupBy("layer", "table_name").agg(F.count(F.lit(1)).alias("rows"))
    expected = lake.spark.createDataFrame(
        [("bronze", e) for e in lake.entities] + [("silver", e) for e in lake.entities]
        + [("gold", r) for r in GOLD_TABLES], "layer string, table_name string")
    return expected.join(counted, ["layer", "table_name"], "left").select(
        "layer", "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def run_daily_etl(lake: Lake, raw: Mapping[str, DataFrame], period: tuple[str, str] = DEFAULT_PERIOD,
                  stop_after: str | None = None) -> DataFrame:
    """Create tables, land, load new files, refresh silver, rebuild gold; returns table row counts.

    ``stop_after`` ends the run early at a named point (used to rehearse
    recovery): ``'bronze:impressions,clicks'`` or ``'silver:advertisers'``.
    """
    lake.create_tables()
    land_all(lake, raw)
    if stop_after and stop_after.startswith("bronze:"):
        load_all(lake, stop_after.split(":", 1)[1].split(","))
        return table_counts(lake)
    load_all(lake)
    if stop_after and stop_after.startswith("silver:"):
        refresh_silver(lake, entities=stop_after.split(":", 1)[1].split(","))
        return table_counts(lake)
    refresh_silver(lake)
    rebuild_gold(lake, period)
    return table_counts(lake)


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {e: read_raw(spark, data_dir, e) for e in ENTITY_ORDER}


# ------------------------------------------------------------ query entry


def land_json_batches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw landing name as a JSON landing file; one row per file written."""
    lake = Lake(spark, new_run_dir(spark, "lake"))
    written = land_all(lake, _raw_tables(spark, data_dir))
    return written


def load_bronze_incremental_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing files without an 'ok' attempt in the load log into bronze; a rerun loads nothing."""
    lake = Lake(spark, new_run_dir(spark, "lake"), load_history=read_table(spark, data_dir, "load_log"))
    land_all(lake, _raw_tables(spark, data_dir))
    loaded = load_all(lake).select("landing_file", "entity", "records")
    rows = loaded.collect()
    again = load_all(lake)
    if again.count():
        raise AssertionError("a second load run appended files again")
    return spark.createDataFrame(rows, "landing_file string, entity string, records bigint")


def retry_failed_loads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files without a successful load, and why; all of them are loaded, each attempt logged."""
    history = read_table(spark, data_dir, "load_log")
    missing = retry_failed_loads(landed_names(spark, data_dir), history)
    lake = Lake(spark, new_run_dir(spark, "lake"), load_history=history)
    land_all(lake, _raw_tables(spark, data_dir))
    load_all(lake)
    left = missing.join(lake.log.loaded_names(), "landing_file", "left_anti").count()
    if left:
        raise RuntimeError(f"{left} landing files still could not be loaded; see the load log")
    return missing


def bronze_schema_evolution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze impression width after each impression file loads, in landing-date order."""
    lake = Lake(spark, new_run_dir(spark, "lake"))
    land_json(read_raw(spark, data_dir, "impressions"), lake.landing, "impressions", FIELD_SINCE["impressions"])
    loaded = load_new_files(spark, lake.landing, lake.bronze, "impressions", lake.log, measure_columns=True)
    return loaded.select("landing_file", F.col("bronze_columns").cast("int"), "records")


def refresh_silver_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge all six entities into empty silver tables; rows per silver table."""
    lake = Lake(spark, new_run_dir(spark, "lake"))
    refresh_silver(lake, sources=_raw_tables(spark, data_dir))
    parts = [lake.read_silver(e).select(F.lit(e).alias("entity")) for e in ENTITY_ORDER]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("entity").agg(F.count(F.lit(1)).alias("rows"))


def run_daily_etl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily job from an empty lake; row count of every table written."""
    lake = Lake(spark, new_run_dir(spark, "lake"))
    return run_daily_etl(lake, _raw_tables(spark, data_dir))


def resume_interrupted_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a daily run part way, start it again, and return the finished tables' row counts."""
    lake = Lake(spark, new_run_dir(spark, "lake"))
    raw = _raw_tables(spark, data_dir)
    run_daily_etl(lake, raw, stop_after="bronze:impressions,clicks")
    # The interrupted state also holds a silver advertiser table from an earlier refresh.
    refresh_silver(lake, sources={"advertisers": raw["advertisers"]}, entities=["advertisers"])
    return run_daily_etl(lake, raw)


def _split_by_landing(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    d = landing_date("landing_file")
    return df.where(d <= F.lit(cutoff).cast("date")), df.where(~(d <= F.lit(cutoff).cast("date")) | d.isNull())


UPSERT_CUTOFF = "2025-04-30"


def _upsert_twice(spark: SparkSession, data_dir: str, entity: str, null_safe: bool) -> DataFrame:
    spec = ENTITIES[entity]
    early, late = _split_by_landing(read_raw(spark, data_dir, entity), UPSERT_CUTOFF)
    path = f"{new_run_dir(spark, 'silver')}/{entity}"
    overwrite_table(spark, clean_entity(early, entity), path, spec.silver_ddl, spec.keys)
    source = clean_entity(late, entity)
    n1 = merge_into_table(spark, source, path, spec.keys, spec.silver_ddl, null_safe=null_safe).count()
    result = merge_into_table(spark, source, path, spec.keys, spec.silver_ddl, null_safe=null_safe)
    if null_safe and result.count() != n1:
        raise AssertionError("rerunning the merge changed the table")
    return result


def upsert_silver_impressions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later-landed impressions into silver by id (run twice: the rerun changes nothing)."""
    spec = ENTITIES["impressions"]
    early, late = _split_by_landing(read_raw(spark, data_dir, "impressions"), UPSERT_CUTOFF)
    check_unique_keys(clean_entity(late, "impressions"), spec.keys)
    return _upsert_twice(spark, data_dir, "impressions", null_safe=False)


def upsert_null_safe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later-landed clicks into silver, NULL ids matched as equal."""
    return _upsert_twice(spark, data_dir, "clicks", null_safe=True)


def refresh_change_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: what merging later-landed rows into earlier silver inserts, replaces or leaves identical."""
    out = None
    for entity in ENTITY_ORDER:
        early, late = _split_by_landing(read_raw(spark, data_dir, entity), UPSERT_CUTOFF)
        summary = change_summary(clean_entity(early, entity), clean_entity(late, entity), ENTITIES[entity].keys)
        summary = summary.select(F.lit(entity).alias("entity"), "*")
        out = summary if out is None else out.unionByName(summary)
    return out


# ------------------------------------------------------------ expected-result SQL

_LD = r"try_cast(regexp_extract(landing_file, '_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE)"
_ENTITY_OF = r"nullif(regexp_extract(landing_file, '^(.+)_(\d{4}-\d{2}-\d{2})\.json$', 1), '')"

LAND_JSON_BATCHES_SQL = " UNION ALL ".join(
    f"SELECT landing_file, {_ENTITY_OF} AS entity, count(*)::BIGINT AS records FROM raw_{e} "
    "WHERE landing_file IS NOT NULL GROUP BY 1" for e in ENTITY_ORDER)

LOAD_BRONZE_INCREMENTAL_SQL = (
    f"SELECT * FROM ({LAND_JSON_BATCHES_SQL}) f WHERE landing_file NOT IN "
    "(SELECT landing_file FROM load_log WHERE status = 'ok')"
)

BRONZE_SCHEMA_EVOLUTION_SQL = (
    f"SELECT landing_file, CASE WHEN {_LD} < DATE '2025-04-01' THEN 5 ELSE 6 END::INTEGER AS bronze_columns, "
    "count(*)::BIGINT AS records FROM raw_impressions GROUP BY landing_file"
)

REFRESH_SILVER_SQL = f"{SILVER_CTES_SQL} " + " UNION ALL ".join(
    f"SELECT '{e}' AS entity, count(*)::BIGINT AS rows FROM {e}" for e in ENTITY_ORDER)


def _counts_sql() -> str:
    bronze = [f"SELECT 'bronze' AS layer, '{e}' AS table_name, count(*)::BIGINT AS rows FROM raw_{e}"
              for e in ENTITY_ORDER]
    silver = [f"SELECT 'silver', '{e}', count(*)::BIGINT FROM {e}" for e in ENTITY_ORDER]
    gold = [f"SELECT 'gold', 'ad_format_performance', count(*)::BIGINT FROM ({_AFP_SQL})",
            f"SELECT 'gold', 'advertiser_impressions', count(*)::BIGINT FROM ({_ADV_SQL})"]
    return f"{SILVER_CTES_SQL} " + " UNION ALL ".join(bronze + silver + gold)


RUN_DAILY_ETL_SQL = _counts_sql()
RESUME_INTERRUPTED_RUN_SQL = RUN_DAILY_ETL_SQL


def _split_sql(entity: str) -> tuple[str, str]:
    early = f"(SELECT * FROM raw_{entity} WHERE {_LD} <= DATE '{UPSERT_CUTOFF}')"
    late = f"(SELECT * FROM raw_{entity} WHERE NOT ({_LD} <= DATE '{UPSERT_CUTOFF}') OR {_LD} IS NULL)"
    return clean_sql(entity, early), clean_sql(entity, late)


def _upsert_sql(entity: str, null_safe: bool) -> str:
    target, source = _split_sql(entity)
    eq = "t.id IS NOT DISTINCT FROM s.id" if null_safe else "t.id = s.id"
    return (f"WITH t AS ({target}), s AS ({source}) SELECT * FROM s UNION ALL "
            f"SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE {eq})")


UPSERT_SILVER_IMPRESSIONS_SQL = _upsert_sql("impressions", False)
UPSERT_NULL_SAFE_SQL = _upsert_sql("clicks", True)


def _change_summary_sql(entity: str) -> str:
    target, source = _split_sql(entity)
    cols = [c for c, _ in ENTITIES[entity].silver_columns]
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in cols)
    return (
        f"SELECT '{entity}' AS entity, count(*)::BIGINT AS source_rows, "
        "count(*) FILTER (WHERE t.id IS NULL)::BIGINT AS inserted, "
        "count(*) FILTER (WHERE t.id IS NOT NULL)::BIGINT AS replaced, "
        f"count(*) FILTER (WHERE t.id IS NOT NULL AND {same})::BIGINT AS identical, "
        f"((SELECT count(*) FROM ({target})) + count(*) FILTER (WHERE t.id IS NULL))::BIGINT AS result_rows "
        f"FROM ({source}) s LEFT JOIN ({target}) t ON s.id = t.id"
    )


REFRESH_CHANGE_SUMMARY_SQL = " UNION ALL ".join(_change_summary_sql(e) for e in ENTITY_ORDER)
