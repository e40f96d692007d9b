"""Tests for physical plan properties whose performance impact would only show at scale."""

import re

from sitebeacon.defaults import RUN_DATE
from sitebeacon.health.dashboards import project_kpi_matrix
from sitebeacon.ingest.report_versions import read_current_reports
from sitebeacon.monitoring.backlog import mvr_overdue_worklist
from sitebeacon.plans.report_aging import age_open_reports
from sitebeacon.plans.reported_kpis import build_commented_kpis
from sitebeacon.plans.site_detail import build_site_detail, list_open_reports
from sitebeacon.session import settings
from sitebeacon.sources.reader import read_load
from tests.support import get_executed_plan

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_site_detail_scans_single_load_once_without_forced_broadcast(
    spark, tiny_tables
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_executed_plan(
            build_site_detail(
                spark, tiny_tables, read_load(spark, tiny_tables, RUN_DATE)
            )
        )
    (facts_scan,) = find_file_scans(plan, "site_facts")
    assert "EqualTo(last_processed_date,2025-06-30T00:00)" in facts_scan
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_site_detail_avoids_redundant_sort_after_join(spark, messy_tables):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_executed_plan(
            build_site_detail(
                spark, messy_tables, read_load(spark, messy_tables, RUN_DATE)
            )
        )
    assert re.search("SortMergeJoin .*visit_id", plan)
    assert not re.search(r"Sort \[.*numbering", plan)


def test_reported_kpis_scan_each_history_table_once_without_forced_broadcast(
    spark, tiny_tables
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_executed_plan(build_commented_kpis(spark, tiny_tables))
    (ratings_scan,), (comments_scan,) = find_file_scans(
        plan, "attribute_history"
    ), find_file_scans(plan, "long_text")
    assert "In(alt_structure" in ratings_scan and "In(key1" in comments_scan
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_jobs_prune_unused_tables_and_columns(spark, tiny_tables):
    with settings(spark, NO_BROADCAST_SETTINGS):
        aging_plan = get_executed_plan(
            age_open_reports(
                list_open_reports(spark, tiny_tables, RUN_DATE), RUN_DATE, RUN_DATE
            )
        )
        matrix_plan = get_executed_plan(project_kpi_matrix(spark, tiny_tables))
        reports_plan = get_executed_plan(
            read_current_reports(spark, tiny_tables, "int_site_id")
        )
    assert (
        find_file_scans(aging_plan, "site_facts")
        and not find_file_scans(aging_plan, "persons")
        and not find_file_scans(aging_plan, "site_master")
    )
    assert find_file_scans(matrix_plan, "attribute_history") and not find_file_scans(
        matrix_plan, "long_text"
    )
    assert "project_code" in reports_plan and "visit_mode" not in reports_plan


def test_worklist_applies_window_limit_before_shuffle(spark, tiny_tables):
    assert "row_number(), 10, Partial" in get_executed_plan(
        mvr_overdue_worklist(spark, tiny_tables)
    )
