"""What the lake's tables promise: silver follows new files alone, versions stay readable, names last."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.columns import landing_date
from adlake.operators.cleaning import ORIGIN_DDL, clean_with_origin, newest_origin
from adlake.plans.etl import FIELD_SINCE, GOLD_TABLES, Lake, load_all, rebuild_gold, refresh_silver
from adlake.plans.facts import money
from adlake.plans.reports import AD_FORMAT_PERFORMANCE_SQL, ADVERTISER_IMPRESSIONS_SQL
from adlake.plans.silver import SILVER_CTES_SQL, clean_sql
from adlake.presets import ENTITIES, ENTITY_ORDER
from adlake.session import ensure_utc, new_run_dir
from adlake.sources.landing import land_json
from adlake.sources.raw import read_raw, read_table
from adlake.sources.tables import changed_keys, merge_into_table, restore_table, table_version, version_numbers, write_parts
from adlake.sources.tables import read_table as read_version


def _change_counts(changes: DataFrame) -> DataFrame:
    """One row: keys inserted, changed and removed."""
    return changes.agg(*(F.count(F.when(F.col("change") == c, 1)).alias(c) for c in ("inserted", "changed", "removed")))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------ silver from new files alone


def refresh_report(lake: Lake, loaded: DataFrame) -> DataFrame:
    """Refresh silver from the files just loaded; per entity, what came and what changed."""
    versions = {e: (table_version(lake.spark, lake.silver(e)) or None) for e in lake.entities}
    refresh_silver(lake)
    parts = []
    for entity, spec in lake.entities.items():
        path, before = lake.silver(entity), versions[entity]
        changes = changed_keys(lake.spark, path, before and before.number, table_version(lake.spark, path).number, spec.keys,
                               lake.silver_view(entity))
        rows = lake.read_silver(entity).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(_change_counts(changes).crossJoin(rows).select(F.lit(entity).alias("entity"), "*"))  # one row each
    came = loaded.groupBy("entity").agg(F.count(F.lit(1)).alias("new_files"), F.sum("records").alias("new_records"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return _union(parts).join(came, "entity", "left").select(
        "entity", zero("new_files"), zero("new_records"), "inserted", "changed", "removed", "rows")


def refresh_silver_from_new_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring silver up to date from files that the load log doesn't know yet; per entity, what that changed.

    Silver begins with the known files. All others arrive at once, some dated before known ones. A second
    refresh must find nothing to read.
    """
    history = read_table(spark, data_dir, "load_log")
    lake = Lake(spark, new_run_dir(spark, "lake"), load_history=history)
    known = lake.log.loaded_names()
    raw = {e: read_raw(spark, data_dir, e) for e in ENTITY_ORDER}
    refresh_silver(lake, sources={e: df.join(known, "landing_file", "left_semi") for e, df in raw.items()})
    for entity, df in raw.items():
        land_json(df.join(known, "landing_file", "left_anti"), lake.landing, entity, FIELD_SINCE.get(entity))
    report = refresh_report(lake, load_all(lake))
    if any(refresh_silver(lake).values()):
        raise AssertionError("a second refresh read files again")
    return report


# ------------------------------------------------------------ versions


def silver_table_versions(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Build silver impressions month by month of landing; a stopped write and a restore follow.

    Each month's rows are merged into the version before. Returns one row per version of the table.
    """
    spec, ddl = ENTITIES["impressions"], f"{ENTITIES['impressions'].silver_ddl}, {ORIGIN_DDL}"
    month = F.trunc(landing_date("landing_file"), "month")
    months = sorted(r[0] for r in raw.select(month).distinct().collect() if r[0] is not None)
    for m in months:
        rows = clean_with_origin(raw.where(month == F.lit(m)), spec)
        merge_into_table(spark, rows, path, spec.keys, ddl, unique_source=True, combine=partial(newest_origin, keys=spec.keys))
    columns = "version int, rows bigint, cost double, inserted bigint, changed bigint, removed bigint, is_current boolean"
    if not months:
        return spark.createDataFrame([], columns)
    write_parts(read_version(spark, path, 1), path, spec.keys)  # a write that stops before its files count
    restore_table(spark, path, 1)
    numbers, parts = version_numbers(spark, path), []
    view = lambda stored: stored.where("NOT dropped").select(*spec.silver_names)
    for n in numbers:
        totals = view(read_version(spark, path, n)).agg(F.count(F.lit(1)).alias("rows"), F.sum(money("cost_usd")).cast("double").alias("cost"))
        changes = _change_counts(changed_keys(spark, path, n - 1 or None, n, spec.keys, view))
        parts.append(totals.crossJoin(changes).select(F.lit(n).alias("version"), "*", F.lit(n == numbers[-1]).alias("is_current")))  # one row each
    return _union(parts)


def silver_table_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, cost and changes of every version of silver impressions, one version a landing month."""
    ensure_utc(spark)
    return silver_table_versions(spark, read_raw(spark, data_dir, "impressions"), f"{new_run_dir(spark, 'silver')}/impressions")


# ------------------------------------------------------------ lasting names


def described_tables(lake: Lake, reader: SparkSession) -> DataFrame:
    """Columns of the silver and gold tables as ``reader`` finds them by name, with their filled rows."""
    rows = []
    for layer, names in (("silver", lake.entities), ("gold", lake.reports())):
        for name in names:
            table = reader.table(f"`{lake.schemas}{layer}`.`{name}`")
            counts = table.agg(F.count(F.lit(1)), *(F.count(c) for c in table.columns)).first()
            rows += [(layer, name, i, c, t, counts[0], counts[i]) for i, (c, t) in enumerate(table.dtypes, 1)]
    return lake.spark.createDataFrame(
        rows, "layer string, table_name string, position int, column_name string, column_type string, rows bigint, non_null bigint")


def create_layer_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and fill the silver and gold tables, create them again, and describe them from another session."""
    run = new_run_dir(spark, "lake")
    lake = Lake(spark, run, schemas=f"{run.rsplit('/', 1)[-1].replace('-', '_')}_")
    lake.create_tables()
    refresh_silver(lake, sources={e: read_raw(spark, data_dir, e) for e in ENTITY_ORDER})
    rebuild_gold(lake)
    lake.create_tables()
    other = spark.newSession()
    ensure_utc(other)
    return described_tables(lake, other)


# ------------------------------------------------------------ expected-result SQL

_LANDED = r"try_cast(regexp_extract(landing_file, '_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE)"


def _differ(columns: list[str]) -> str:
    return " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in columns)


def _refresh_sql(entity: str) -> str:
    known = "landing_file IN (SELECT landing_file FROM load_log WHERE status = 'ok')"
    before = clean_sql(entity, f"(SELECT * FROM raw_{entity} WHERE {known})")
    return (
        f"SELECT '{entity}' AS entity, "
        f"(SELECT count(DISTINCT landing_file) FROM raw_{entity} WHERE NOT {known})::BIGINT AS new_files, "
        f"(SELECT count(*) FROM raw_{entity} WHERE NOT {known})::BIGINT AS new_records, "
        "count(*) FILTER (WHERE b._in IS NULL)::BIGINT AS inserted, "
        f"count(*) FILTER (WHERE a._in AND b._in AND ({_differ(ENTITIES[entity].silver_names)}))::BIGINT AS changed, "
        "count(*) FILTER (WHERE a._in IS NULL)::BIGINT AS removed, count(a._in)::BIGINT AS rows "
        f"FROM (SELECT *, true AS _in FROM ({clean_sql(entity)})) a "
        f"FULL JOIN (SELECT *, true AS _in FROM ({before})) b ON a.id IS NOT DISTINCT FROM b.id"
    )


REFRESH_SILVER_FROM_NEW_FILES_SQL = " UNION ALL ".join(_refresh_sql(e) for e in ENTITY_ORDER)

_MONTHS = (f"SELECT m, row_number() OVER (ORDER BY m) AS v FROM (SELECT DISTINCT date_trunc('month', {_LANDED}) AS m "
           "FROM raw_impressions) WHERE m IS NOT NULL")
# The survivor of each id as of each month: the survivors query of the cleaning rules, once a version.
_AS_OF = clean_sql("impressions", f"(SELECT r.*, v FROM raw_impressions r JOIN months ON date_trunc('month', {_LANDED}) <= m)")
_AS_OF = _AS_OF.replace("PARTITION BY id", "PARTITION BY v, id").replace("SELECT id,", "SELECT v, id,", 1)

SILVER_TABLE_VERSIONS_SQL = (
    f"WITH months AS ({_MONTHS}), s AS ({_AS_OF}), "
    "t AS (SELECT * FROM s UNION ALL SELECT (SELECT max(v) + 1 FROM months), * EXCLUDE (v) FROM s WHERE v = 1), "
    "d AS (SELECT coalesce(a.v, b.v + 1) AS version, a.id AS new, b.id AS old, a.cost_usd AS cost, "
    f"({_differ(ENTITIES['impressions'].silver_names)}) AS differs FROM t a FULL JOIN t b ON a.v = b.v + 1 AND a.id = b.id) "
    "SELECT version::INTEGER AS version, count(new)::BIGINT AS rows, sum(CAST(cost AS DECIMAL(38,10)))::DOUBLE AS cost, "
    "count(*) FILTER (WHERE old IS NULL)::BIGINT AS inserted, "
    "count(*) FILTER (WHERE new IS NOT NULL AND old IS NOT NULL AND differs)::BIGINT AS changed, "
    "count(*) FILTER (WHERE new IS NULL)::BIGINT AS removed, version = (SELECT max(v) + 1 FROM months) AS is_current "
    "FROM d WHERE version <= (SELECT max(v) + 1 FROM months) GROUP BY version"
)


def _described_sql(layer: str, name: str, ddl: str, rows: str) -> str:
    columns = [part.split() for part in ddl.replace("`", "").split(", ")]
    return " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, {i} AS position, '{c}' AS column_name, '{t}' AS column_type, "
        f"count(*)::BIGINT AS rows, count({c})::BIGINT AS non_null FROM {rows}" for i, (c, t) in enumerate(columns, 1))


CREATE_LAYER_TABLES_SQL = (
    f"{SILVER_CTES_SQL}, gold_formats AS ({AD_FORMAT_PERFORMANCE_SQL}), gold_advertisers AS ({ADVERTISER_IMPRESSIONS_SQL}) "
    + " UNION ALL ".join(
        [_described_sql("silver", e, ENTITIES[e].silver_ddl, e) for e in ENTITY_ORDER]
        + [_described_sql("gold", r, GOLD_TABLES[r], t) for r, t in zip(GOLD_TABLES, ("gold_formats", "gold_advertisers"), strict=True)]))
