"""Jobs that write tables can resume after a failure and are safe to rerun."""

import inspect
import os

import pyarrow.parquet as pq
import pytest

from sitebeacon.health.month_ends import KPI_MONTH_ENDS, kpi_month_end_backfill
from sitebeacon.ingest.loads import (
    ACCEPTED_FACTS,
    QUARANTINED_FACTS,
    site_facts_intake,
    site_facts_merge,
)
from sitebeacon.ingest.report_versions import CURRENT_REPORTS, REPORT_ID, upsert_reports
from sitebeacon.jobs import JOBS
from sitebeacon.plans.refresh import TABLES_BY_JOB, full_refresh
from sitebeacon.sources.keyed_table import KeyedTable
from sitebeacon.sources.reader import SchemaMismatch, read_source
from sitebeacon.sources.schemas import SOURCE_SCHEMAS
from sitebeacon.sources.warehouse import Warehouse
from tests.support import (
    create_arrow_table,
    assert_matches_statement,
    day,
    collect_sorted,
    write_sources,
)

PUBLISHING_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters
]


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def writes(monkeypatch):
    """Record each table overwrite, and fail once at the table name or label set in `stop_at`."""

    class WriteLog(list):
        stop_at = None

    write_log = WriteLog()
    original_replace = Warehouse.replace

    def replace_spy(warehouse, table, df, label=None):
        if write_log.stop_at is not None and write_log.stop_at in (table.name, label):
            write_log.stop_at = None
            raise SimulatedFailure
        write_log.append((table.name, label))
        return original_replace(warehouse, table, df, label)

    monkeypatch.setattr(Warehouse, "replace", replace_spy)
    return write_log


def test_failed_refresh_resumes_and_completed_refresh_reruns_in_full(
    spark, messy_tables, tmp_path, writes
):
    writes.stop_at = "mvrs_overdue"
    with pytest.raises(SimulatedFailure):
        full_refresh(spark, messy_tables, output_dir=tmp_path)
    assert len(writes) == 11

    counts = dict(
        collect_sorted(full_refresh(spark, messy_tables, output_dir=tmp_path))
    )
    assert sorted(name for name, _ in writes) == sorted(
        table.name for table in TABLES_BY_JOB.values()
    )
    assert (
        dict(collect_sorted(full_refresh(spark, messy_tables, output_dir=tmp_path)))
        == counts
    )
    assert len(writes) == 26
    warehouse = Warehouse(spark, tmp_path)
    assert counts == {
        job: assert_matches_statement(warehouse.read(table), job, messy_tables)
        for job, table in TABLES_BY_JOB.items()
    }


def test_refresh_starts_new_run_when_sources_change(spark, tmp_path):
    full_refresh(spark, write_sources(tmp_path / "in"), output_dir=tmp_path / "out")
    source = write_sources(tmp_path / "in", scorecards=[{"card": "PAYMENTS"}])
    assert (
        dict(collect_sorted(full_refresh(spark, source, output_dir=tmp_path / "out")))[
            "investigator_payments_kpi"
        ]
        == 1
    )


def test_resumed_refresh_detects_same_size_change_to_part_file(spark, tmp_path, writes):
    table_dir = tmp_path / "in" / "scorecards.parquet"
    table_dir.mkdir(parents=True)
    for name in SOURCE_SCHEMAS.keys() - {"scorecards"}:
        pq.write_table(
            create_arrow_table(name, []), table_dir.with_name(f"{name}.parquet")
        )

    def write_scorecard(score):
        pq.write_table(
            create_arrow_table(
                "scorecards", [{"card": "PAYMENTS", "total_score": score}]
            ),
            table_dir / "part.parquet",
        )
        return os.stat(table_dir).st_mtime, os.stat(table_dir / "part.parquet").st_size

    original_metadata, writes.stop_at = write_scorecard(9.0), "mvrs_overdue"
    with pytest.raises(SimulatedFailure):
        full_refresh(spark, str(table_dir.parent), output_dir=tmp_path / "out")
    assert write_scorecard(2.0) == original_metadata
    full_refresh(spark, str(table_dir.parent), output_dir=tmp_path / "out")
    payments_df = Warehouse(spark, tmp_path / "out").read(
        TABLES_BY_JOB["investigator_payments_kpi"]
    )
    assert collect_sorted(payments_df, "value", "kpi_rag") == [(2.0, "RAW")]


@pytest.mark.parametrize("name", PUBLISHING_JOBS)
def test_schema_drift_fails_job_before_any_write(spark, tmp_path, name):
    for table, columns in SOURCE_SCHEMAS.items():
        drifted_table = create_arrow_table(table, []).rename_columns(
            [*list(columns)[:-1], "renamed"]
        )
        pq.write_table(drifted_table, tmp_path / f"{table}.parquet")
    with pytest.raises(SchemaMismatch, match=r"\w+\.\w+ is missing"):
        JOBS[name](spark, str(tmp_path), output_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_late_arriving_batch_appends_to_existing_load_and_quarantine(spark, tmp_path):
    fact = {"feed": "EVENT", "project_id": "P", "int_site_id": "S", "data_source": "MC"}
    dated_facts = [
        fact | {"hrow_id": f"H{i}", "last_processed_date": "2025-06-23"}
        for i in range(101)
    ]
    initial_source = write_sources(
        tmp_path / "first",
        site_facts=[*dated_facts[:100], fact | {"hrow_id": "undated"}],
    )
    late_source = write_sources(
        tmp_path / "late",
        site_facts=[dated_facts[100], fact | {"hrow_id": "undated too"}] * 2,
    )
    site_facts_intake(spark, initial_source, output_dir=tmp_path / "out")
    for _ in range(2):
        assert collect_sorted(
            site_facts_intake(spark, late_source, output_dir=tmp_path / "out"),
            "outcome",
            "row_count",
        ) == [
            ("accepted", 101),
            ("no_load_date", 3),
            ("repeat", 1),
        ]


def test_intake_stores_each_row_exactly_once_across_batches_and_reruns(
    spark, messy_tables, tmp_path
):
    facts_df = read_source(spark, messy_tables, "site_facts")
    site_facts_intake(spark, messy_tables, output_dir=tmp_path)
    site_facts_intake(
        spark,
        {"site_facts": facts_df.filter("last_processed_date < '2025-06-20'")},
        output_dir=tmp_path,
    )

    warehouse = Warehouse(spark, tmp_path)
    accepted_df = warehouse.read(ACCEPTED_FACTS).drop("times_received")
    quarantined_df = warehouse.read(QUARANTINED_FACTS)
    assert collect_sorted(
        accepted_df.union(quarantined_df.drop("outcome"))
    ) == collect_sorted(facts_df)
    assert accepted_df.count() == accepted_df.distinct().count()


def test_failed_merge_resumes_from_first_unapplied_load(
    spark, messy_tables, tmp_path, writes
):
    writes.stop_at = "2025-06-23"
    with pytest.raises(SimulatedFailure):
        site_facts_merge(spark, messy_tables, output_dir=tmp_path)
    for _ in range(2):
        merged_df = site_facts_merge(spark, messy_tables, output_dir=tmp_path)
        assert_matches_statement(merged_df, "site_facts_merge", messy_tables)
    assert [label for _, label in writes] == ["2025-06-16", "2025-06-23", "2025-06-30"]


def test_report_upsert_handles_out_of_order_and_replayed_batches(
    spark, messy_tables, tmp_path
):
    reports_df = read_source(spark, messy_tables, "visit_reports")
    warehouse = Warehouse(spark, tmp_path)
    newer_df, older_df = (
        reports_df.filter(f"(sys_update_date >= '2025-07-01') IS {condition}")
        for condition in ("TRUE", "NOT TRUE")
    )
    target_table = KeyedTable(warehouse, CURRENT_REPORTS, [REPORT_ID])
    for i, batch_df in enumerate((newer_df, older_df, older_df)):
        upsert_reports(target_table, batch_df, f"delivery-{i}")
    assert_matches_statement(target_table.read(), "current_reports", messy_tables)


def test_month_end_backfill_overwrites_only_requested_months(spark, tmp_path):
    def write_rating_source(colour, action_date):
        return write_sources(
            tmp_path / colour,
            plan_structure=[
                {"structure_code": "C", "kind": "VALUE", "description": colour}
            ],
            attribute_history=[
                {
                    "structure_code": "L",
                    "alt_structure": "K",
                    "new_value": "C",
                    "action_date": action_date,
                }
            ],
        )

    output_dir = tmp_path / "out"
    kpi_month_end_backfill(
        spark, write_rating_source("green", "2025-03-31 23:59"), output_dir=output_dir
    )
    corrected_source = write_rating_source("red", "2025-05-01")
    kpi_month_end_backfill(
        spark,
        corrected_source,
        first_day=day("2025-04-30"),
        last_day=day("2025-06-29"),
        output_dir=output_dir,
    )
    assert collect_sorted(
        Warehouse(spark, output_dir).read(KPI_MONTH_ENDS), "month_end", "worst_colour"
    ) == [
        (day("2025-03-31"), "GREEN"),
        (day("2025-05-31"), "RED"),
        (day("2025-06-30"), "GREEN"),
    ]
