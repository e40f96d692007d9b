"""Refreshes are published to fixed table names and paths that can be read without this library."""

from unittest.mock import Mock, patch

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyarrow import orc

from sitebeacon.plain_sql import load_statement
from sitebeacon.plans import reported_kpis, site_detail
from sitebeacon.plans.refresh import TABLES_BY_JOB, reporting_publish
from sitebeacon.quality.schema_check import source_schema_check
from sitebeacon.session import settings
from sitebeacon.sources.files import Files
from sitebeacon.sources.fixed_places import FixedPathPublisher
from sitebeacon.sources.warehouse import Table
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    day,
    get_executed_plan,
    create_df,
    collect_sorted,
    write_sources,
)

TIMES_TABLE = Table("times", "id int, time timestamp_ntz", format="orc")


def read_without_spark(root, table):
    return [
        tuple(row.values())
        for row in ds.dataset(root / table.name, format=table.format)
        .to_table()
        .to_pylist()
    ]


def publish(spark, root, *rows):
    with FixedPathPublisher(spark, root, "fixed") as publisher:
        assert collect_sorted(
            publisher.stage(TIMES_TABLE, create_df(spark, rows, TIMES_TABLE.schema))
        ) == list(rows)
        publisher.publish()


def test_external_readers_see_only_latest_refresh(spark, tiny_tables, tmp_path):
    summary = {
        row[:2]: row[2:]
        for row in reporting_publish(spark, tiny_tables, output_dir=tmp_path).collect()
    }
    assert (
        summary[day("2025-06-23"), "mvr_aging_kpi"][1]
        == "project_id,kpi_rag,last_processed_date"
    )
    for job, table in TABLES_BY_JOB.items():
        expected = connect_duckdb(tiny_tables).sql(load_statement(job))
        published_rows = read_without_spark(tmp_path, table)
        assert_same_rows(published_rows, expected.fetchall())
        assert summary[day("2025-06-30"), job] == (
            len(published_rows),
            ",".join(expected.columns),
        )
    assert {orc.ORCFile(file).compression for file in tmp_path.rglob("*.orc")} == {
        "SNAPPY"
    }
    assert not any(tmp_path.glob("_*/*"))


def test_timestamp_ntz_round_trips_regardless_of_session_time_zone(spark, tmp_path):
    rows = [
        (0, None),
        (1, at("1900-01-01")),
        (2, at("2025-03-09 02:30:00.000001")),
        (3, at("2025-11-02 01:30")),
    ]
    publish(spark, tmp_path, *rows)
    assert_same_rows(read_without_spark(tmp_path, TIMES_TABLE), rows)


def test_timestamp_ntz_round_trips_via_cast_when_session_uses_jvm_time_zone(
    spark, tmp_path
):
    rows = [
        (0, None),
        (1, at("1900-01-01")),
        (2, at("2025-03-09 02:30:00.000001")),
        (3, at("2025-11-02 01:30")),
    ]
    jvm_zone = spark._jvm.java.time.ZoneId.systemDefault().getId()
    with settings(spark, {"spark.sql.session.timeZone": jvm_zone}), FixedPathPublisher(
        spark, tmp_path, "fixed"
    ) as publisher:
        staged_df = publisher.stage(
            TIMES_TABLE, create_df(spark, rows, TIMES_TABLE.schema)
        )
        assert collect_sorted(staged_df) == rows
        assert "convert_timezone" not in get_executed_plan(staged_df)
        publisher.publish()
    assert_same_rows(read_without_spark(tmp_path, TIMES_TABLE), rows)


def test_refreshes_share_lookups_and_report_per_load_row_counts(
    spark, messy_tables, tmp_path, monkeypatch
):
    for module, builder in (
        (site_detail, "build_site_detail"),
        (reported_kpis, "build_commented_kpis"),
    ):
        monkeypatch.setattr(module, builder, Mock(wraps=getattr(module, builder)))
    summary_df = reporting_publish(spark, messy_tables, output_dir=tmp_path)
    assert (
        site_detail.build_site_detail.call_count
        == reported_kpis.build_commented_kpis.call_count
        == 1
    )
    for processed_date, job, row_count, _ in summary_df.filter(
        "job IN ('site_detail', 'kpi_raw')"
    ).collect():
        expected = (
            connect_duckdb(messy_tables)
            .sql(load_statement(job).replace("2025-06-30", str(processed_date)))
            .fetchall()
        )
        assert row_count == len(expected) > 0


def test_milestones_are_deduplicated_across_loads_before_lookup_join(spark, tmp_path):
    ids_by_load = {
        "2025-06-23": ["kept", "withdrawn"],
        "2025-06-30": ["kept", "kept", "new", None],
    }
    milestone = {"feed": "EVENT", "project_id": "P", "int_site_id": "S"}
    facts = [
        milestone | {"hrow_id": row_id, "last_processed_date": load_date}
        for load_date in ids_by_load
        for row_id in ids_by_load[load_date]
    ]
    source = write_sources(
        tmp_path / "in",
        site_facts=facts,
        site_history=[{"project_code": "P", "int_site_id": "S"}],
    )
    with patch.object(
        site_detail, "join_in_parts", wraps=site_detail.join_in_parts
    ) as join_spy:
        summary_df = reporting_publish(spark, source, output_dir=tmp_path / "out")
    assert collect_sorted(join_spy.call_args_list[0].args[0], "hrow_id") == [
        (None,),
        ("kept",),
        ("new",),
        ("withdrawn",),
    ]
    counts = collect_sorted(
        summary_df.filter("job = 'site_detail'"), "processed_date", "row_count"
    )
    assert counts == [(day("2025-06-23"), 2), (day("2025-06-30"), 3)]


@pytest.mark.parametrize(
    "first_date", ["2025-06-30", "2020-01-01"], ids=["same date", "no load"]
)
def test_second_refresh_is_complete_regardless_of_first_date(
    spark, messy_tables, tmp_path, first_date
):
    assert (
        reporting_publish(
            spark, messy_tables, first_date=day(first_date), output_dir=tmp_path
        ).count()
        == 26
    )
    for job in ("site_detail", "kpi_raw"):
        expected = connect_duckdb(messy_tables).sql(load_statement(job)).fetchall()
        assert_same_rows(read_without_spark(tmp_path, TABLES_BY_JOB[job]), expected)
    assert not any(tmp_path.glob("_*/*"))


def test_rerun_recovers_from_failure_between_renames_without_deleting_earlier_output(
    spark, tmp_path
):
    publish(spark, tmp_path, (1, None))
    original_rename = Files.rename

    def fail_on_staged_rename(files, source_dir, target_dir):
        if "_staged" in source_dir:
            raise OSError
        original_rename(files, source_dir, target_dir)

    with patch.object(Files, "rename", fail_on_staged_rename), pytest.raises(OSError):
        publish(spark, tmp_path, (2, None))
    publish(spark, tmp_path, (2, None))
    assert collect_sorted(spark.table("fixed.times")) == [(2, None)]
    assert [path.parent.name for path in tmp_path.glob("_*/*")] == ["_superseded"]


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "times").mkdir()
    (tmp_path / "times" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(spark, tmp_path, (1, None))
    assert (tmp_path / "times" / "notes.txt").read_text() == "mine"


def test_schema_check_profiles_all_expected_and_actual_columns(spark, tmp_path):
    columns = {
        "New.Name": ["", None],
        "SCORE": [float("nan"), None],
        "id": ["1", "2"],
        "tags": [[], [1]],
    }
    pq.write_table(pa.table(columns), tmp_path / "cards.parquet")
    expected_schemas = {
        "cards": {
            "id": "bigint",
            "name": "string",
            "score": "double",
            "tags": "array<long>",
        },
        "absent": {"Id": "int"},
    }
    assert collect_sorted(
        source_schema_check(spark, str(tmp_path), expected_schemas)
    ) == [
        ("absent", "id", "missing", True, 0, None),
        ("cards", "id", "retyped", True, 2, 0),
        ("cards", "name", "missing", True, 2, None),
        ("cards", "new.name", "unexpected", False, 2, 1),
        ("cards", "score", "ok", False, 2, 1),
        ("cards", "tags", "ok", False, 2, 0),
    ]
