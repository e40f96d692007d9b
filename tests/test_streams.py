"""Tests for streaming failure recovery, incremental file ingestion and late-arriving data."""

import os
import uuid
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sitebeacon.jobs import JOBS
from sitebeacon.session import ROCKSDB_STATE_SETTINGS
from sitebeacon.sources.files import Files
from sitebeacon.sources.warehouse import Table, Warehouse
from sitebeacon.streaming.kpis import (
    stream_kpi_escalations,
    stream_kpi_review_sessions,
    stream_query_aging_kpi,
)
from sitebeacon.streaming.reports import stream_open_reports, stream_visit_report_match
from sitebeacon.streaming.runtime import (
    read_stream,
    run_stream,
    get_state_store_defaults,
)
from tests.support import (
    create_arrow_table,
    assert_matches_statement,
    at,
    get_executed_plan,
    collect_sorted,
    write_sources,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")] + [
    "visit_report_upsert"
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a new file for each given table, then runs the stream from its checkpoint."""

    def write_and_run(job, **tables):
        for name, rows in tables.items():
            table_dir = tmp_path / "in" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(name, rows),
                table_dir / f"{uuid.uuid4().hex}.parquet",
            )
        return collect_sorted(
            job(spark, str(tmp_path / "in"), output_dir=tmp_path / "out")
        )

    return write_and_run


def rating(when, value="R"):
    return {
        "structure_code": "L",
        "alt_structure": "K",
        "new_value": value,
        "action_date": when,
    }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_exactly_once_with_failures_before_and_after_commit(
    spark, messy_tables, tmp_path, monkeypatch, name
):
    original_rename = Files.rename
    outcomes = iter(["commit", "stop before", "stop after"])

    def flaky_rename(files, temp_path, target):
        outcome = "commit" if "_replay/" in target else next(outcomes, "commit")
        if outcome != "stop before":
            original_rename(files, temp_path, target)
        if outcome != "commit":
            raise OSError(outcome)

    monkeypatch.setattr("sitebeacon.sources.keyed_table.MAX_BATCH_FOLDERS", 2)
    monkeypatch.setattr(Files, "rename", flaky_rename)
    for failure_point in ("stop before", "stop after"):
        with pytest.raises(StreamingQueryException, match=failure_point):
            JOBS[name](spark, messy_tables, output_dir=tmp_path)
    assert_matches_statement(
        JOBS[name](spark, messy_tables, output_dir=tmp_path), name, messy_tables
    )


def test_late_ratings_update_and_retract_alerts(deliver):
    codes = [
        {"structure_code": name[0], "kind": "VALUE", "description": name}
        for name in ("Green", "Amber", "Red")
    ]
    history = [rating("2025-01-01", "G"), rating("2025-04-01")]
    alerts = deliver(
        stream_kpi_escalations, plan_structure=codes, attribute_history=history
    )
    assert alerts == [("L", "K", at("2025-04-01"), "GREEN")]
    alerts = deliver(
        stream_kpi_escalations, attribute_history=[rating("2025-02-01", "A")]
    )
    assert alerts == [("L", "K", at("2025-04-01"), "AMBER")]
    alerts = deliver(stream_kpi_escalations, attribute_history=[rating("2025-02-01")])
    assert alerts == [("L", "K", at("2025-02-01"), "GREEN")]


def test_preserves_alerts_for_unchanged_kpis(deliver):
    codes = [{"structure_code": "R", "kind": "VALUE", "description": "Red"}]
    history = [rating("2025-01-01") | {"structure_code": f"L{i}"} for i in range(30)]
    initial_alerts = deliver(
        stream_kpi_escalations, plan_structure=codes, attribute_history=history
    )
    assert len(initial_alerts) == 30
    assert (
        deliver(
            stream_kpi_escalations,
            attribute_history=[rating("2025-02-01", "no colour")],
        )
        == initial_alerts
    )
    assert (
        deliver(stream_kpi_escalations, attribute_history=[rating("2025-02-01")])[1:]
        == initial_alerts
    )


@pytest.mark.parametrize(
    "name",
    [
        "visit_report_upsert",
        "stream_open_reports",
        "stream_kpi_current_values",
        "stream_kpi_escalations",
        "stream_kpi_review_sessions",
    ],
)
def test_small_batch_into_large_table_has_bounded_write_amplification(
    deliver, tmp_path, name
):
    def run_and_count_written_rows(ids, when):
        existing_files = set((tmp_path / "out").rglob("*.parquet"))
        report = {"visit_end_date": when, "sys_update_date": when}
        deliver(
            JOBS[name],
            plan_structure=[
                {"structure_code": "R", "kind": "VALUE", "description": "Red"}
            ]
            * (not existing_files),
            attribute_history=[rating(when) | {"structure_code": f"L{i}"} for i in ids],
            visit_reports=[
                report | {"int_site_visit_id": f"V{i}", "project_code": f"P{i // 3}"}
                for i in ids
            ],
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in set((tmp_path / "out").rglob("*.parquet")) - existing_files
        )

    assert run_and_count_written_rows(range(60_000), "2025-01-01 09:00") >= 60_000
    assert (
        100
        <= run_and_count_written_rows(range(59_900, 60_100), "2025-01-01 09:10")
        <= 4 * 200
    )


def test_late_event_merges_two_sessions(deliver):
    first = rating("2025-01-01 09:00")
    last = rating("2025-01-01 10:00")
    assert (
        len(deliver(stream_kpi_review_sessions, attribute_history=[first, last])) == 2
    )
    sessions = deliver(
        stream_kpi_review_sessions,
        attribute_history=[first, rating("2025-01-01 09:30")],
    )
    assert sessions == [("L", at("2025-01-01 09:00"), at("2025-01-01 10:00"), 3)]


def test_session_gap_is_configurable(deliver):
    changes = [rating(f"2025-01-01 09:{minute}") for minute in ("00", "10", "21")]
    sessions = deliver(
        partial(stream_kpi_review_sessions, gap_minutes=10), attribute_history=changes
    )
    assert [count for *_, count in sessions] == [2, 1]


def test_report_can_reopen_in_another_project(deliver):
    report = {"int_site_visit_id": "V", "visit_end_date": "2025-01-01"}
    closed = report | {
        "project_code": "A",
        "mvr_completion_date": "2025-01-02",
        "sys_update_date": "2025-01-02",
    }
    reopened = report | {"project_code": "B", "sys_update_date": "2025-01-03"}
    assert deliver(stream_open_reports, visit_reports=[closed]) == [("A", 1, 0, None)]
    assert deliver(stream_open_reports, visit_reports=[reopened]) == [
        ("B", 1, 1, at("2025-01-01"))
    ]


def test_completed_report_matches_late_arriving_planned_visits(deliver):
    report = {"project_code": "P", "int_site_id": "S", "int_site_visit_id": "V"}
    visit = {"feed": "VISIT", "project_id": "P", "int_site_id": "S", "visit_id": "V"}
    completed_report = report | {"mvr_completion_date": "2025-04-01 12:00"}
    planned_times = [
        "2025-01-01 11:59:59",
        "2025-01-01 12:00",
        "2025-05-01 12:00",
        "2025-05-01 12:00:01",
    ]
    planned_visits = [visit | {"event_date": when} for when in planned_times]
    assert (
        deliver(
            stream_visit_report_match, site_facts=[], visit_reports=[completed_report]
        )
        == []
    )
    matches = deliver(
        stream_visit_report_match,
        site_facts=planned_visits,
        visit_reports=[completed_report],
    )
    assert [days for *_, days in matches] == [90, -30]


def test_match_window_is_configurable(deliver):
    completed_report = {
        "project_code": "P",
        "int_site_id": "S",
        "int_site_visit_id": "V",
        "mvr_completion_date": "2025-04-15",
    }
    visit = {"feed": "VISIT", "project_id": "P", "int_site_id": "S", "visit_id": "V"}
    planned_visits = [
        visit | {"event_date": f"2025-04-{day_of_month}"}
        for day_of_month in range(10, 20)
    ]
    job = partial(stream_visit_report_match, days_before=1, days_after=2)
    assert [
        days
        for *_, days in deliver(
            job, site_facts=planned_visits, visit_reports=[completed_report]
        )
    ] == [2, 1, 0, -1]


def test_ingests_new_file_with_old_modification_time(deliver, tmp_path):
    deliver(stream_open_reports, visit_reports=[{"int_site_visit_id": "new"}])
    backdated_file = tmp_path / "in" / "visit_reports.parquet" / "copied.parquet"
    pq.write_table(
        create_arrow_table("visit_reports", [{"int_site_visit_id": "old"}]),
        backdated_file,
    )
    os.utime(backdated_file, (1, 1))
    assert deliver(stream_open_reports) == [(None, 2, 0, None)]


def test_overwritten_source_file_raises_error(spark, tmp_path):
    stream_query_aging_kpi(
        spark, write_sources(tmp_path / "in"), output_dir=tmp_path / "out"
    )
    source = write_sources(tmp_path / "in", data_queries=[{"query_id": "Q"}])
    with pytest.raises(ValueError, match="has changed"):
        stream_query_aging_kpi(spark, source, output_dir=tmp_path / "out")


def test_file_is_split_into_micro_batches_with_aqe_enabled(
    spark, messy_tables, tmp_path
):
    warehouse, plans = Warehouse(spark, tmp_path), []
    stream_df = read_stream(
        warehouse, messy_tables, "data_queries", batches=4
    ).dropDuplicates()

    def record_plan(batch_df, _):
        plans.append(get_executed_plan(batch_df.groupBy("query_age").count()))

    run_stream(warehouse, Table("unused", "id int"), stream_df, record_plan)
    assert len(plans) == 4
    assert all(plan.startswith("AdaptiveSparkPlan") for plan in plans)


def test_session_config_overrides_state_store_defaults():
    def get_defaults(master, conf):
        context = SimpleNamespace(master=master, defaultParallelism=2)
        return get_state_store_defaults(
            SimpleNamespace(conf=conf, sparkContext=context)
        )

    assert get_defaults("yarn", {}) == ROCKSDB_STATE_SETTINGS
    assert get_defaults("yarn", dict.fromkeys(ROCKSDB_STATE_SETTINGS, "chosen")) == {}
    assert get_defaults("local[2]", {}) == {"spark.sql.shuffle.partitions": "2"}
