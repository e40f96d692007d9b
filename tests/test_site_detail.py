"""Tests for the site detail and report aging business rules, using synthetic sites and people."""

from unittest.mock import patch

import pytest

from sitebeacon.defaults import FULL_LOADS
from sitebeacon.operators.parts import join_in_parts
from sitebeacon.operators.skew import MIN_HOT_KEY_ROWS_SETTING
from sitebeacon.plain_sql import load_statement
from sitebeacon.plans.report_aging import (
    MVR_AGING,
    MVRS_OUTSTANDING,
    MVRS_OVERDUE,
    mvr_aging,
    mvr_aging_kpi,
    mvrs_outstanding,
)
from sitebeacon.plans.site_detail import (
    SITE_DETAIL,
    SITE_DETAIL_HISTORY,
    site_detail,
    site_detail_backfill,
    site_detail_replica,
)
from sitebeacon.session import settings
from sitebeacon.sources.warehouse import Warehouse
from tests.messy import generate_messy_rows
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    at,
    connect_duckdb,
    day,
    collect_sorted,
    count_shuffled_rows,
    write_sources,
)

BASE_FACT = {
    "project_id": "P",
    "int_site_id": "S",
    "data_source": "MC",
    "last_processed_date": "2025-06-30",
}
BASE_SITE = {"project_code": "P", "int_site_id": "S", "site_id": 42, "active_flag": "Y"}


def make_milestone(**columns):
    return BASE_FACT | {"feed": "EVENT"} | columns


def make_visit(visit_id, event_type="SMV", **columns):
    return (
        BASE_FACT
        | {"feed": "VISIT", "visit_id": visit_id, "event_type": event_type}
        | columns
    )


def report(visit_id, ended, **columns):
    return {
        "int_site_visit_id": visit_id,
        "project_code": "P",
        "int_site_id": "S",
        "visit_end_date": ended,
    } | columns


def test_site_number_depends_on_source_system(spark, tmp_path):
    facts = [make_milestone(data_source=code) for code in ("MC", "IC", "OTHERS", None)]
    facts += [
        make_milestone(int_site_id="not in the history"),
        make_visit("V", data_source="OTHERS"),
    ]
    source = write_sources(
        tmp_path,
        site_facts=facts,
        site_history=[BASE_SITE, BASE_SITE | {"sponsor_ref_site_nbr": "7"}],
    )
    assert collect_sorted(
        site_detail(spark, source), "data_source_disp", "sponsor_ref_site_nbr"
    ) == [
        (None, None),
        ("IC", "42"),
        ("IC", "7"),
        ("MC", None),
        ("MC", "7"),
        ("OTHER", None),
    ]


def test_deduplicates_after_cleaning_and_before_truncation(spark, tmp_path):
    names = ["/North", "! North", "x" * 60 + "1", "x" * 60 + "2"]
    facilities = [
        {"facility_name": name, "primary_flag": "Y", "active_flag": "Y"}
        for name in names
    ]
    source = write_sources(
        tmp_path,
        site_facts=[
            make_milestone(event_type="SIV"),
            make_milestone(event_type="SIV", visit_id="stray"),
            make_visit(None, "SIV"),
        ],
        site_history=[BASE_SITE],
        site_master=[{"int_site_id": "S", "facilities": facilities}],
    )
    assert collect_sorted(site_detail(spark, source), "site_name") == [
        ("North",),
        ("x" * 60,),
        ("x" * 60,),
    ]


@pytest.mark.parametrize("job", [site_detail, site_detail_replica, mvrs_outstanding])
def test_handles_skewed_join_keys_in_lookup_tables(spark, tmp_path, either_plan, job):
    tables = generate_messy_rows(seed=2)
    tables["site_facts"] += [make_visit("hot"), make_milestone()]
    tables["site_history"].append(BASE_SITE | {"int_pi_id": 99, "event_source": "MA"})
    tables["visit_reports"] += [
        report("hot", "2025-06-02", dos=str(i % 100), visit_monitoring_cra=99)
        for i in range(150)
    ]
    for i in range(20):
        facility = {
            "facility_name": str(i % 5),
            "primary_flag": "Y",
            "active_flag": "Y",
        }
        tables["site_master"].append(
            {"project_code": "P", "int_site_id": "S", "facilities": [facility]}
        )
        person = {
            "person_id": 99,
            "event_source": "MA",
            "first_name": "A",
            "last_name": str(i % 3),
        }
        tables["persons"] += [
            person | {"person_role": role} for role in ("CONTACT", "RESOURCE")
        ]
    source = write_sources(tmp_path, **tables)
    assert_matches_statement(job(spark, source), job.__name__, source)


def test_report_aging_end_to_end(spark, tmp_path):
    reports = [
        report("at the limit", "2025-06-17"),
        report("over the limit", "2025-06-16 23:59"),
        report("two ends", "2025-06-27 09:00"),
        report("two ends", "2025-06-27 17:00"),
        report("future", "2025-07-01"),
        report("done", "2025-01-06", mvr_completion_date="2025-01-07"),
        report("contact", "2025-06-19"),
    ]
    visit_ids = {row["int_site_visit_id"] for row in reports}
    visits = [
        make_visit(visit_id, "SMC" if visit_id == "contact" else "SMV")
        for visit_id in visit_ids
    ]
    source = write_sources(
        tmp_path / "in",
        site_facts=visits,
        site_history=[BASE_SITE],
        visit_reports=reports,
    )

    kpi_df = mvr_aging_kpi(
        spark, source, without_value=True, output_dir=tmp_path / "out"
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    age_by_visit = dict(
        collect_sorted(warehouse.read(MVR_AGING), "visit_id", "mvr_aging")
    )
    assert age_by_visit == {
        "at the limit": 10,
        "over the limit": 11,
        "two ends": 4,
        "contact": 8,
    }
    assert collect_sorted(warehouse.read(MVRS_OUTSTANDING)) == [
        ("P", "IMV", 5),
        ("P", "SMC", 1),
    ]
    assert collect_sorted(warehouse.read(MVRS_OVERDUE)) == [
        ("P", "IMV", 1),
        ("P", "SMC", 1),
    ]
    assert collect_sorted(kpi_df) == [
        ("P", "AMBER", at("2025-06-30")),
        ("P", "RED", at("2025-06-30")),
    ]


def test_aging_excludes_report_open_only_over_weekend(spark, tmp_path):
    source = write_sources(
        tmp_path,
        site_facts=[
            make_visit(visit_id, last_processed_date="2025-06-23")
            for visit_id in ("friday", "saturday")
        ],
        site_history=[BASE_SITE],
        visit_reports=[
            report("friday", "2025-06-27"),
            report("saturday", "2025-06-28"),
        ],
    )
    aging_df = mvr_aging(
        spark, source, as_of=day("2025-06-29"), processed_date=day("2025-06-23")
    )
    assert collect_sorted(aging_df) == [("P", "IMV", "friday", 1, at("2025-06-23"))]


def test_out_of_order_backfills_build_full_history_and_publish_latest_load(
    spark, messy_tables, tmp_path
):
    oldest, middle, newest = FULL_LOADS
    site_detail_backfill(
        spark, messy_tables, processed_dates=[newest, middle], output_dir=tmp_path
    )
    dates = [middle, oldest, day("2025-08-04")]
    summary_df = site_detail_backfill(
        spark, messy_tables, processed_dates=dates, output_dir=tmp_path
    )

    queries = [
        load_statement("site_detail").replace("2025-06-30", load_date.isoformat())
        for load_date in FULL_LOADS
    ]
    expected_history = connect_duckdb(messy_tables).sql(
        " UNION ALL ".join(f"({query})" for query in queries)
    )
    agg_exprs = "last_processed_date, project_id, count(*), count(DISTINCT int_site_id), count(DISTINCT visit_id)"
    warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(
        warehouse.read(SITE_DETAIL_HISTORY).collect(), expected_history.fetchall()
    )
    assert_same_rows(
        summary_df.collect(), expected_history.aggregate(agg_exprs).fetchall()
    )
    assert_matches_statement(warehouse.read(SITE_DETAIL), "site_detail", messy_tables)


def test_backfill_does_not_overwrite_newer_published_load(spark, tmp_path):
    facts = [make_milestone(), make_milestone(last_processed_date="2025-06-16")]
    source = write_sources(tmp_path / "in", site_facts=facts, site_history=[BASE_SITE])
    output_dir = tmp_path / "out"
    site_detail(spark, source, output_dir=output_dir)
    site_detail_backfill(
        spark, source, processed_dates=[day("2025-06-16")], output_dir=output_dir
    )
    assert collect_sorted(
        Warehouse(spark, output_dir).read(SITE_DETAIL), "last_processed_date"
    ) == [(at("2025-06-30"),)]


def write_site_visits(source_dir, site_ids, last_names=("Kest",)):
    """Write a source with one visit and one report per entry in `site_ids`, repeating each visit in every load."""
    staff = {"visit_monitoring_cra": 1, "visit_approved_by_id": 2}
    return write_sources(
        source_dir,
        site_facts=[
            make_visit(f"V{i}", int_site_id=site_id, last_processed_date=str(load_date))
            for load_date in FULL_LOADS
            for i, site_id in enumerate(site_ids)
        ],
        visit_reports=[
            report(f"V{i}", None, int_site_id=site_id, **staff)
            for i, site_id in enumerate(site_ids)
        ],
        site_history=[
            BASE_SITE | {"int_site_id": site_id} for site_id in set(site_ids)
        ],
        persons=[
            {
                "person_id": 1,
                "person_role": "RESOURCE",
                "first_name": "Pia",
                "last_name": name,
            }
            for name in last_names
        ],
    )


def test_backfill_shuffles_each_fact_and_report_once(spark, tmp_path):
    source = write_site_visits(tmp_path, [f"S{i % 20}" for i in range(2000)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_row_count = count_shuffled_rows(
            spark,
            lambda: site_detail_backfill(spark, source, output_dir=tmp_path / "out"),
        )
    assert Warehouse(spark, tmp_path / "out").read(SITE_DETAIL_HISTORY).count() == 6000
    assert 8000 <= shuffled_row_count < 8500


def test_backfill_deduplicates_visits_across_loads_before_join(spark, tmp_path):
    source = write_site_visits(tmp_path, ["S1", "S1", "S2"])
    with patch(
        "sitebeacon.plans.site_detail.join_in_parts", wraps=join_in_parts
    ) as join_spy:
        summary_df = site_detail_backfill(spark, source, output_dir=tmp_path / "out")
    assert collect_sorted(join_spy.call_args_list[0].args[0], "visit_id") == [
        ("V0",),
        ("V1",),
        ("V2",),
    ]
    assert collect_sorted(summary_df) == [
        (at(str(load_date)), "P", 3, 2, 3) for load_date in FULL_LOADS
    ]


@pytest.mark.parametrize("names", [2, 30], ids=["few names", "heavy monitor"])
def test_site_detail_is_complete_with_skewed_and_non_skewed_sites(
    spark, tmp_path, names
):
    site_ids = ["heavy"] * 40 + [None] * 30 + [f"S{i % 20}" for i in range(60)]
    source = write_site_visits(tmp_path, site_ids, [f"Kest {i}" for i in range(names)])
    with settings(spark, {MIN_HOT_KEY_ROWS_SETTING: "25"}):
        assert (
            assert_matches_statement(site_detail(spark, source), "site_detail", source)
            == 100 * names
        )
