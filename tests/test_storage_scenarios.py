"""Multi-run scenarios for landing, bronze loading, merges and overwrites."""

from __future__ import annotations

import json
import os

import pytest

from adlake.operators.merge import DuplicateKeyError
from adlake.plans.silver import clean_entity
from adlake.sources import tables
from adlake.sources.landing import land_json
from adlake.sources.tables import SchemaMismatchError, create_table, merge_into_table, overwrite_table, read_table


def _land(root: str, entity: str, name: str, text: str) -> None:
    folder = os.path.join(root, "landing")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def _lines(rows: list[dict]) -> str:
    return "".join(json.dumps(r) + "\n" for r in rows)


def test_create_again_keeps_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    assert create_table(spark, path, "id bigint, v string")
    overwrite_table(spark, spark.createDataFrame([(1, "a")], "id bigint, v string"), path)
    assert not create_table(spark, path, "id bigint, v string")
    assert read_table(spark, path).count() == 1


def test_upsert_replaces_inserts_keeps_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    ddl = "id bigint, v string"
    overwrite_table(spark, spark.createDataFrame([(1, "a"), (3, "c")], ddl), path, keys=["id"])
    source = spark.createDataFrame([(1, None), (2, "b")], ddl)
    for _ in range(2):
        merge_into_table(spark, source, path, ["id"], ddl)
        assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [(1, None), (2, "b"), (3, "c")]


def test_duplicate_source_keys_fail_and_leave_target(spark, tmp_path):
    path = str(tmp_path / "t")
    ddl = "id bigint, v string"
    overwrite_table(spark, spark.createDataFrame([(1, "a")], ddl), path, keys=["id"])
    with pytest.raises(DuplicateKeyError):
        merge_into_table(spark, spark.createDataFrame([(2, "x"), (2, "y")], ddl), path, ["id"], ddl)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(1, "a")]


def test_bad_casts_fail_or_become_null(spark):
    # Made-up bad ids.
    raw = spark.createDataFrame([("x", "1", "1.0", None, "clicks_2025-01-01.json"),
                                 ("1.0", "1", "1.0", None, "clicks_2025-01-01.json")],
                                "id string, impression_id string, cost_usd string, timestamp string, "
                                "landing_file string")
    with pytest.raises(Exception):
        clean_entity(raw, "clicks").collect()
    lenient = clean_entity(raw, "clicks", on_error="null").collect()
    assert [r.id for r in lenient] == [None]


def test_overwrite_replaces_rows_and_refuses_other_columns(spark, tmp_path):
    path = str(tmp_path / "gold")
    ddl = "k string, n bigint"
    overwrite_table(spark, spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], ddl), path, ddl)
    overwrite_table(spark, spark.createDataFrame([("z", 9)], ddl), path, ddl)
    with pytest.raises(SchemaMismatchError):
        overwrite_table(spark, spark.createDataFrame([("y",)], "k string"), path, ddl)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [("z", 9)]


def test_sql_over_a_named_result(spark):
    from adlake.sources.tables import sql_over

    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "id bigint, k string")
    out = sql_over(df, "SELECT k, count(*) AS n FROM {view} GROUP BY k ORDER BY k").collect()
    assert [(r.k, r.n) for r in out] == [("a", 2), ("b", 1)]


def test_lake_tables_are_named_for_sql(spark, tmp_path):
    from adlake.plans.etl import Lake

    lake = Lake(spark, str(tmp_path / "lake"))
    lake.create_tables()
    names = lake.register_views(prefix="t_")
    assert "t_silver_impressions" in names and "t_gold_ad_format_performance" in names
    assert not any(n.startswith("t_bronze_") for n in names)
    assert spark.sql("SELECT count(*) AS n FROM t_silver_impressions").first().n == 0


def test_a_stopped_write_leaves_the_last_version(spark, tmp_path, monkeypatch):
    path, ddl = str(tmp_path / "t"), "id bigint, v string"
    overwrite_table(spark, spark.createDataFrame([(1, "a"), (2, "b")], ddl), path, keys=["id"])
    source = spark.createDataFrame([(2, "x"), (3, "c")], ddl)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "commit", stop)  # all files are written, but don't count yet
        with pytest.raises(KeyboardInterrupt):
            merge_into_table(spark, source, path, ["id"], ddl)
    assert tables.version_numbers(spark, path) == [1]
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [(1, "a"), (2, "b")]
    merge_into_table(spark, source, path, ["id"], ddl)
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [(1, "a"), (2, "x"), (3, "c")]


def test_a_merge_rewrites_only_buckets_with_its_keys(spark, tmp_path):
    path, ddl = str(tmp_path / "t"), "id bigint, v string"
    merge = lambda rows: merge_into_table(spark, spark.createDataFrame(rows, ddl), path, ["id"], ddl, null_safe=True, ids_per_bucket=10)
    merge([(i, "a") for i in range(10, 40)] + [(None, "a")])
    before = tables.table_version(spark, path)
    assert len(before.parts) == 4  # three stretches of ids, and that of the null id
    rows = merge([(15, "b"), (45, "b"), (None, "b")])
    after = tables.table_version(spark, path)
    assert {p for p in before.parts if after.parts[p] == before.parts[p]} == {"key_bucket=2", "key_bucket=3"}
    assert sorted((r.id or 0, r.v) for r in rows.where("v = 'b'").collect()) == [(0, "b"), (15, "b"), (45, "b")] and rows.count() == 32
    changes = tables.changed_keys(spark, path, before.number, after.number, ["id"]).collect()
    assert {(r.id, r.change) for r in changes} == {(15, "changed"), (45, "inserted"), (None, "changed")}


def test_readers_keep_their_version_and_versions_come_back(spark, tmp_path):
    path, ddl = str(tmp_path / "t"), "id bigint, v string"
    overwrite_table(spark, spark.createDataFrame([(1, "a")], ddl), path)
    reader = read_table(spark, path)
    overwrite_table(spark, spark.createDataFrame([(2, "b")], ddl), path)
    assert [tuple(r) for r in reader.collect()] == [(1, "a")]
    assert [tuple(r) for r in tables.restore_table(spark, path, 1).collect()] == [(1, "a")]
    assert [[r.id for r in read_table(spark, path, n).collect()] for n in tables.version_numbers(spark, path)] == [[1], [2], [1]]
    with pytest.raises(tables.ConflictError):
        tables.commit(spark, path, tables.table_version(spark, path, 2))


def test_landing_writes_one_plain_file_per_name_and_replaces_it(spark, tmp_path):
    from adlake.sources.landing import land_json

    ddl = "id bigint, device string, landing_file string"
    rows = [(1, None, "clicks_2025-01-01.json"), (2, "tv", "clicks_2025-02-01.json"), (3, "tv", "clicks_undated.json")]
    for _ in range(2):
        written = land_json(spark.createDataFrame(rows, ddl), str(tmp_path), "clicks", {"device": "2025-02-01"})
        assert {r.landing_file: r.records for r in written.collect()} == {r[2]: 1 for r in rows}
    assert json.loads((tmp_path / "clicks_2025-01-01.json").read_text()) == {"id": 1}
    assert json.loads((tmp_path / "clicks_2025-02-01.json").read_text()) == {"id": 2, "device": "tv"}


def test_a_landing_file_stays_one_file_after_a_skewed_join(spark, tmp_path):
    settings = {"adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "adaptive.skewJoin.skewedPartitionFactor": "1",
                "adaptive.advisoryPartitionSizeInBytes": "1k", "autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(f"spark.sql.{k}") for k in settings}
    rows = spark.range(0, 40000, 1, 8).selectExpr("id", "concat('clicks_2025-01-0', if(id % 100 = 0, id % 7 + 2, 1), '.json') AS landing_file")
    known = spark.createDataFrame([("clicks_2024-12-31.json",)], "landing_file string")
    try:
        for k, v in settings.items():
            spark.conf.set(f"spark.sql.{k}", v)
        land_json(rows.join(known, "landing_file", "left_anti"), str(tmp_path / "landing"), "clicks")
    finally:
        for k, v in before.items():
            spark.conf.set(f"spark.sql.{k}", v)
    assert len(os.listdir(tmp_path / "landing")) >= 8
    assert spark.read.json(str(tmp_path / "landing/clicks_*.json")).count() == 40000


def test_an_entity_of_ones_own_reaches_silver(spark, tmp_path):
    from adlake.operators.cleaning import EntitySpec
    from adlake.plans.etl import Lake, load_all, refresh_silver

    columns = (("id", "bigint"), ("name", "string"))
    own = EntitySpec(name="partners", raw_columns=columns, silver_columns=columns, drop_nulls=("id",), trim=("name",))
    lake = Lake(spark, str(tmp_path), entities={"partners": own})
    lake.create_tables()
    _land(str(tmp_path), "partners", "partners_2025-01-01.json", _lines([{"id": 1, "name": " a "}, {"id": None, "name": "b"}]))
    load_all(lake)
    refresh_silver(lake)
    assert [tuple(r) for r in lake.read_silver("partners").collect()] == [(1, "a")]
