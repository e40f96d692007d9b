"""Tests for jobs and their options, using small inputs and hand-calculated expected results."""

import pytest

from sitebeacon.jobs import JOBS
from tests.support import at, day, collect_sorted, write_sources

BASE_FACT = {
    "project_id": "P",
    "int_site_id": "S",
    "data_source": "MC",
    "last_processed_date": "2025-06-30",
}
BASE_SITE_VERSION = {
    "project_code": "P",
    "int_site_id": "S",
    "active_flag": "Y",
    "event_source": "MA",
}
COLOURS = [
    {"structure_code": name[0], "kind": "VALUE", "description": name}
    for name in ("Green", "Amber", "Red")
]
KPI = {"structure_code": "Wbs73", "kind": "ATTRIBUTE", "description": "Report aging"}


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes the source tables and returns a job runner.

    The runner runs a job on those tables and collects the selected columns as sorted rows.
    """

    def make_job_runner(**tables):
        source = write_sources(tmp_path, **tables)
        return lambda name, *columns, **options: collect_sorted(
            JOBS[name](spark, source, **options), *columns
        )

    return make_job_runner


def make_event(event_type, when, **overrides):
    return (
        BASE_FACT
        | {"feed": "EVENT", "event_type": event_type, "event_date": when}
        | overrides
    )


def make_visit(visit_id, when=None, **overrides):
    return (
        BASE_FACT
        | {
            "feed": "VISIT",
            "event_type": "SMV",
            "visit_id": visit_id,
            "event_date": when,
        }
        | overrides
    )


def report(visit_id, when, **overrides):
    dates = {"visit_start_date": when, "visit_end_date": when, "sys_update_date": when}
    return (
        {"int_site_visit_id": visit_id, "project_code": "P", "int_site_id": "S"}
        | dates
        | overrides
    )


def rating(plan, value, when="2025-01-01", kpi="Wbs73"):
    return {
        "structure_code": plan,
        "alt_structure": kpi,
        "new_value": value,
        "action_date": when,
    }


def plan(code, project):
    return {"structure_code": code, "kind": "PLAN", "project_code": project}


def link(child, master):
    return {"child_proj_id": child, "child_source": "PV", "master_proj_id": master}


def make_data_query(project, age, site_id="S", query_id="Q"):
    return {
        "project_id": project,
        "query_age": age,
        "int_site_id": site_id,
        "query_id": query_id,
    }


def test_isolated_rows_and_partial_loads_do_not_lower_completeness_threshold(given):
    load_sizes = {
        "01": 1000,
        "02 08:00": 1,
        "03 08:00": 1,
        "04 08:00": 1,
        "05": 5,
        "06": 5,
        "07": 5,
        "08": 5,
        "09": 900,
    }
    facts = [
        make_event("", None, last_processed_date=f"2025-06-{load_time}")
        for load_time, n in load_sizes.items()
        for _ in range(n)
    ]
    run_job = given(site_facts=facts)
    complete_loads = [
        (load_time.day, ratio)
        for load_time, *_, ratio, is_complete in run_job("load_completeness")
        if is_complete
    ]
    assert complete_loads == [(1, None), (9, 0.9)]
    assert (
        run_job("load_completeness", "is_complete", min_share=0.95).count((True,)) == 1
    )


def test_plan_is_classified_as_reported_only_if_present_in_kpi_table(given):
    run_job = given(
        plan_structure=[
            KPI,
            KPI | {"structure_code": "Other"},
            plan("f", None),
            *map(plan, "abcdeg", "ABCDEG"),
        ],
        attribute_history=[
            *(rating(code, "R") for code in "abfgz"),
            *(rating("c", "R", kpi=attribute) for attribute in ("Unknown", "Other")),
            rating("d", "R", kpi="Wbs72"),
            rating("e", "R", when=None),
        ],
        project_mapping=[*map(link, "ABCDE", "MMMMM"), link("B", "N")],
    )
    assert dict(run_job("kpi_plan_reconciliation", "structure_code", "outcome")) == {
        "a": "reported",
        "b": "repeated",
        "c": "no_kpi_rated",
        "d": "no_kpi_rated",
        "e": "never_rated",
        "f": "no_project",
        "g": "unmapped",
        "z": "unknown_plan",
    }
    assert run_job("kpi_raw", "project_code") == [("A",), ("B",), ("B",)]


def test_conflicting_ratings_include_cause(given):
    run_job = given(
        plan_structure=[KPI, *COLOURS, *map(plan, "abcd", "ABBD")],
        attribute_history=[
            *map(rating, "aabd", "GRGG"),
            *map(rating, "cd", "AR", ["2025-02-01"] * 2),
        ],
        project_mapping=map(link, "ABD", "ABD"),
    )
    assert run_job(
        "conflicting_kpi_ratings",
        "project_code",
        "best_colour",
        "worst_colour",
        "cause",
    ) == [
        ("A", "GREEN", "RED", "tied_ratings"),
        ("B", "GREEN", "AMBER", "several_plans"),
    ]


def test_report_stage_reflects_as_of_date(given):
    stage_dates = {
        "mvr_created": "2025-06-04",
        "first_draft": "2025-06-10",
        "mvr_completion_date": "2025-06-12",
    }
    run_job = given(visit_reports=[report("V", "2025-06-02", **stage_dates)])
    as_of_dates = [
        day(f"2025-06-{day_of_month:02}") for day_of_month in (1, 3, 9, 10, 12)
    ]
    stages = [
        run_job("open_report_stages", "stage", "max_days", as_of=as_of)
        for as_of in as_of_dates
    ]
    assert stages == [
        [],
        [("not_started", 2)],
        [("in_draft", 4)],
        [("awaiting_approval", 1)],
        [],
    ]


def test_forecast_ignores_visits_after_as_of_date(given):
    known_reports = [
        report("old", "2025-03-03", mvr_completion_date="2025-03-10"),
        report("open", "2025-03-27"),
    ]
    forecasts = [
        given(visit_reports=reports)(
            "mvr_backlog_forecast", as_of=day("2025-03-31"), weeks=2
        )
        for reports in (known_reports, [*known_reports, report("later", "2025-04-03")])
    ]
    assert len(forecasts[0]) == 2
    assert forecasts[0] == forecasts[1]


def test_active_investigators_milestone_details_and_backlog_reconciliation(given):
    versions = [
        (1, "2024-01-01", "7"),
        (2, "2025-01-01", "7"),
        (3, "2025-01-01", "7"),
        (4, "2025-02-01", "7"),
    ]
    history = [
        BASE_SITE_VERSION
        | dict(zip(("int_pi_id", "event_date", "sponsor_ref_site_nbr"), version))
        for version in versions
    ]
    closed_report = report(
        "B",
        "2025-06-02",
        mvr_completion_date="2025-06-05",
        sys_update_date="2025-06-05",
    )
    run_job = given(
        site_history=[*history[:3], history[3] | {"active_flag": "N"}],
        site_facts=[
            make_event("Site Activated", "2025-03-01"),
            make_visit("A"),
            make_visit("B"),
        ],
        visit_reports=[
            *(report(visit_id, "2025-06-02") for visit_id in "ABC"),
            closed_report,
        ],
    )
    assert run_job("latest_active_investigators") == [
        ("S", investigator_id, "MA", at("2025-01-01")) for investigator_id in (2, 3)
    ]
    assert run_job("site_milestone_details", "event_type", "int_pi_id") == [
        ("Site Activated", 2),
        ("Site Activated", 3),
    ]
    assert run_job("mvr_outstanding_reconciliation") == [("P", 4, 2, 1, 1, 2)]


def test_aged_query_counts_include_reason_for_unrated_projects(given):
    queries = [
        make_data_query("A", 31),
        make_data_query("A", 30),
        make_data_query("B", 30),
        make_data_query("C", 99, query_id=None),
        make_data_query(None, 40),
    ]
    assert given(data_queries=queries)("aged_query_counts") == [
        (None, 1, 1, 0, "no_project"),
        ("A", 2, 1, 0, None),
        ("B", 1, 0, 0, "nothing_aged"),
        ("C", 0, 0, 1, "no_query_ids"),
    ]


def test_investigator_track_record_counts_each_site_once(given):
    assignments = [(1, "S"), (1, "S"), (1, "T"), (1, "U"), (2, "T")]
    run_job = given(
        site_history=[
            BASE_SITE_VERSION | {"int_pi_id": investigator_id, "int_site_id": site_id}
            for investigator_id, site_id in assignments
        ],
        site_facts=[
            make_event("Site Selected", "2025-01-01 23:00"),
            make_event("Site Activated", "2025-01-11 01:00"),
            make_event("Site Activated", "2025-03-01", project_id="Q"),
            make_event("First Subject Enrolled", "2025-04-01"),
            make_event("Site Selected", "2025-02-01", int_site_id="T"),
            make_event("Site Activated", "2025-01-01", int_site_id="T"),
            make_event("First Subject Enrolled", "2025-04-01", int_site_id="U"),
        ],
        data_queries=[
            make_data_query("P", 31),
            make_data_query("P", 31),
            make_data_query("P", 30),
            make_data_query("P", 99, query_id=None),
        ],
    )
    assert run_job("investigator_track_record") == [
        (1, None, 3, 2, 2, 1, 10.0, 3, 2),
        (2, None, 1, 1, 1, 0, None, 0, 0),
    ]


def test_project_with_two_masters_is_counted_once_for_common_ancestor(given):
    run_job = given(
        project_mapping=map(link, "aabc", "bctt"),
        data_queries=[make_data_query("a", 31), make_data_query("b", 1)],
    )
    assert run_job(
        "programme_query_aging", "master_proj_id", "members", "queries", "aged"
    ) == [
        ("b", 2, 2, 1),
        ("c", 2, 1, 1),
        ("t", 4, 2, 1),
    ]


def test_monitoring_job_options(given):
    run_job = given(
        site_facts=[
            make_event("Site Activated", "2025-01-01"),
            make_visit("A", "2025-05-08"),
            make_visit("D", "2025-07-10"),
        ],
        visit_reports=[
            report("A", "2025-05-05"),
            report("B", "2025-05-15"),
            report("C", "2025-05-26"),
        ],
    )
    assert run_job(
        "visit_schedule_adherence", "early", "in_window", tolerance_days=3
    ) == [(0, 1)]
    assert run_job(
        "visit_schedule_adherence", "early", "in_window", tolerance_days=2
    ) == [(1, 0)]
    assert run_job("monitoring_visit_gaps", "gap_days", max_gap_days=10) == [(11,)]
    assert run_job(
        "monitoring_visit_gaps", "gap_days", max_gap_days=9, as_of=day("2025-05-25")
    ) == [(10,)]
    assert run_job(
        "mvr_overdue_worklist", "int_site_visit_id", "days_over", per_project=2
    ) == [("A", 31), ("B", 23)]
    assert run_job(
        "sites_due_for_visit", "last_visit", recent_days=34, soon_days=9
    ) == [(day("2025-05-26"),)]
    assert run_job("sites_due_for_visit", recent_days=35, soon_days=9) == []
    assert run_job("sites_due_for_visit", recent_days=34, soon_days=10) == []


def test_outlier_threshold_is_configurable(given):
    run_job = given(
        data_queries=[make_data_query("P", 31, "S")] * 4
        + [make_data_query("P", 1, "T")] * 4
    )
    assert run_job("site_query_outliers", "z_score", "is_outlier", threshold=1.9) == [
        (-2.0, False),
        (2.0, True),
    ]
    assert run_job("site_query_outliers", "is_outlier", threshold=2.0) == [
        (False,),
        (False,),
    ]


def test_site_load_diff_compares_specified_loads(given):
    row_ids_by_load = {"2025-06-16": "ab", "2025-06-23": "bc", "2025-06-30": "cd"}
    facts = [
        make_event("", None, hrow_id=row_id, last_processed_date=load_date)
        for load_date, row_ids in row_ids_by_load.items()
        for row_id in row_ids
    ]
    changes = given(site_facts=facts)(
        "site_load_diff",
        "hrow_id",
        "change_type",
        old_load=day("2025-06-16"),
        new_load=day("2025-06-23"),
    )
    assert changes == [("a", "delete"), ("c", "insert")]


def test_change_order_backfill_rates_month_ends_in_date_range(given):
    change_order = {
        "project_code": "P",
        "record_type_name": "Change Order",
        "contract_initiation_date": "2024-12-31",
    }
    run_job = given(project_contracts=[change_order | {"execution_date": "2025-05-31"}])
    ratings = run_job(
        "change_order_backfill", first_day=day("2025-02-01"), last_day=day("2025-06-01")
    )
    assert [row[-2:] for row in ratings] == [
        (59, "GREEN"),
        (90, "AMBER"),
        (120, "AMBER"),
    ]
