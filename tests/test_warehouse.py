import uuid
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyarrow import orc
from pyspark.errors import PySparkException

from sitebeacon.session import settings
from sitebeacon.sources.keyed_table import KeyedTable
from sitebeacon.sources.reader import (
    SchemaMismatch,
    validate_source_schemas,
    read_source,
)
from sitebeacon.sources.warehouse import DATABASE_SETTING, Table, Warehouse
from sitebeacon.sources.workspace import (
    discard,
    materialize,
    materialize_measured,
    get_shared_folder,
    temporary_steps,
)
from tests.support import day, create_df, collect_sorted

NOTES_TABLE = Table("notes", "id int, text varchar(3)", format="orc")
DAILY_TABLE = Table("daily", "day date, total int", partition_by="day")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "a warehouse")


def notes(spark, *rows):
    return create_df(spark, rows, NOTES_TABLE.schema)


def test_writes_snappy_orc_and_truncates_varchar_by_code_points(spark, warehouse):
    assert collect_sorted(warehouse.read(NOTES_TABLE)) == []
    assert collect_sorted(
        warehouse.replace(NOTES_TABLE, notes(spark, (1, "🏥é記x")))
    ) == [(1, "🏥é記")]
    files = list(Path(warehouse.locations(NOTES_TABLE)[0]).glob("*.orc"))
    assert {orc.ORCFile(file).compression for file in files} == {"SNAPPY"}


def test_failed_write_preserves_published_table(spark, warehouse):
    warehouse.replace(NOTES_TABLE, notes(spark, (1, "old")))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "id", "IF(id = 7, raise_error('stopped'), 'new') AS text"
    )
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.replace(NOTES_TABLE, failing_df)
    assert collect_sorted(Warehouse(spark, warehouse.root).read(NOTES_TABLE)) == [
        (1, "old")
    ]


@pytest.fixture
def database(spark):
    name = f"reporting_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    with settings(spark, {DATABASE_SETTING: name}):
        yield name


def test_catalog_table_reflects_data_and_schema_changes(spark, warehouse, database):
    id_only_table = replace(NOTES_TABLE, columns="id int")
    for note_id, table in enumerate(
        (NOTES_TABLE, NOTES_TABLE, id_only_table, NOTES_TABLE)
    ):
        warehouse.replace(table, notes(spark, (note_id, "new")))
        assert collect_sorted(spark.table(f"{database}.notes")) == [
            (note_id, "new")[: len(table.types)]
        ]


def test_partitioned_appended_and_upserted_tables_are_registered_in_catalog(
    spark, warehouse, database
):
    day1, day2 = day("2025-01-01"), day("2025-01-02")
    for rows, expected_count in [
        ([], 0),
        ([(day1, 1), (None, 0)], 2),
        ([(day2, 2)], 3),
    ]:
        warehouse.replace_partitions(
            DAILY_TABLE, create_df(spark, rows, DAILY_TABLE.schema), dict(rows)
        )
        assert (
            collect_sorted(spark.table(f"{database}.daily"))
            == [(None, 0), (day1, 1), (day2, 2)][:expected_count]
        )
    for label in ("old", "new"):
        KeyedTable(warehouse, NOTES_TABLE, ["id"]).upsert(
            notes(spark, (1, label)), label
        )
        warehouse.append(
            replace(NOTES_TABLE, name="log"), notes(spark, (1, label)), label
        )
    assert collect_sorted(spark.table(f"{database}.notes")) == [(1, "new")]
    assert collect_sorted(spark.table(f"{database}.log")) == [(1, "new"), (1, "old")]


def test_catalog_updates_only_after_commit_and_recovers_from_failure(
    spark, warehouse, database
):
    warehouse.replace(NOTES_TABLE, notes(spark, (1, "old")))
    for patch_target in (
        "sitebeacon.sources.files.Files.rename",
        "sitebeacon.sources.warehouse.show_folder",
    ):
        with patch(patch_target, side_effect=OSError), pytest.raises(OSError):
            warehouse.replace(NOTES_TABLE, notes(spark, (2, "new")), label="run")
        assert collect_sorted(spark.table(f"{database}.notes")) == [(1, "old")]
    assert warehouse.holds(NOTES_TABLE, "run")
    assert collect_sorted(spark.table(f"{database}.notes")) == [(2, "new")]


def test_does_not_overwrite_managed_table_with_same_name(spark, warehouse, database):
    spark.range(1).write.saveAsTable(f"{database}.notes")
    with pytest.raises(ValueError, match="no external table"):
        warehouse.replace(NOTES_TABLE, notes(spark, (1, "new")))
    assert collect_sorted(spark.table(f"{database}.notes")) == [(0,)]


def test_run_removes_only_its_own_superseded_folders(spark, warehouse):
    previous_run_df = Warehouse(spark, warehouse.root).replace(
        NOTES_TABLE, notes(spark, (0, "a"))
    )
    version_dfs = [
        warehouse.replace(NOTES_TABLE, notes(spark, (note_id, "b")))
        for note_id in (1, 2, 3, 4)
    ]
    assert [Path(path).name.split("-")[0] for path in warehouse.superseded()] == [
        "commit"
    ] * 4 + ["data"] * 2
    assert [
        collect_sorted(retained_df, "id")
        for retained_df in (previous_run_df, *version_dfs[-2:])
    ] == [[(0,)], [(3,)], [(4,)]]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    day1 = day("2025-01-01")
    day2 = day("2025-01-02")
    day3 = day("2025-01-03")
    warehouse.replace(
        DAILY_TABLE,
        create_df(
            spark, [(None, 0), (day1, 1), (day2, 2), (day3, 3)], DAILY_TABLE.schema
        ),
    )
    warehouse.replace_partitions(
        DAILY_TABLE,
        create_df(spark, [(None, 9), (day1, 10)], DAILY_TABLE.schema),
        [None, day1, day2],
    )
    assert collect_sorted(warehouse.read(DAILY_TABLE)) == [
        (None, 9),
        (day1, 10),
        (day3, 3),
    ]
    assert collect_sorted(warehouse.read(DAILY_TABLE, [day2, day3])) == [(day3, 3)]
    with pytest.raises(ValueError, match="outside the partitions"):
        warehouse.replace_partitions(
            DAILY_TABLE, create_df(spark, [(day3, 30)], DAILY_TABLE.schema), [day1]
        )


def test_append_with_same_label_is_idempotent(spark, warehouse):
    for label, note_id in (("one", 1), ("two", 2), ("two", 2)):
        warehouse.append(NOTES_TABLE, notes(spark, (note_id, label)), label)
    assert collect_sorted(warehouse.read(NOTES_TABLE)) == [(1, "one"), (2, "two")]


def test_upserts_are_compacted_without_rewriting_large_table(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("sitebeacon.sources.keyed_table.MAX_BATCH_FOLDERS", 3)
    initial_rows = [(None, "old"), *[(key**2, "old") for key in range(5000)]]
    table = KeyedTable(warehouse, NOTES_TABLE, ["id"])
    table.upsert(notes(spark, *initial_rows), "first")
    (base_location,) = warehouse.locations(NOTES_TABLE)
    for label in ("a", "b", "c", "d", "new", "new"):
        changes_df = table.upsert(
            notes(spark, (None, label), (0, None), (1, "old")), label
        )
    assert collect_sorted(changes_df) == [(None, "d", -1), (None, "new", 1)]
    assert collect_sorted(table.read()) == [(None, "new"), (0, None), *initial_rows[2:]]
    assert warehouse.locations(NOTES_TABLE)[0] == base_location
    assert len(warehouse.locations(NOTES_TABLE)) <= 3


def test_rejects_source_with_schema_mismatch(spark, tiny_tables):
    validate_source_schemas(spark, tiny_tables, "site_master", strict=True)
    queries_df = read_source(spark, tiny_tables, "data_queries")
    validate_source_schemas(
        spark, {"data_queries": queries_df.selectExpr("*", "1 AS more")}, "data_queries"
    )
    drifted_df = queries_df.selectExpr(
        "query_id",
        "project_id AS project",
        "int_site_id",
        "string(query_age) AS query_age",
    )
    with pytest.raises(
        SchemaMismatch,
        match="project_id is missing.*query_age is retyped.*project is unexpected",
    ):
        validate_source_schemas(
            spark, {"data_queries": drifted_df}, "data_queries", strict=True
        )


def test_intermediate_results_are_stored_in_shared_folder_until_discarded(spark):
    materialized_df, metrics = materialize_measured(spark.range(5), total="sum(id)")
    assert (materialized_df.count(), metrics) == (5, {"total": 10})
    files = [Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()]
    assert all(
        file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        for file in files
    )
    discard(materialized_df)
    assert not any(file.exists() for file in files)


def test_temporary_steps_cleans_up_only_results_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_steps(spark):
        files = [
            Path(file.removeprefix("file:"))
            for file in materialize(outer_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
