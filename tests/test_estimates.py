"""Check that sketches and samples stay within their error bounds relative to exact results."""

import math
from collections import Counter

import pytest

from sitebeacon.health.data_queries import approx_query_age_percentiles
from sitebeacon.monitoring.audit_sample import report_audit_sample
from sitebeacon.monitoring.coverage import (
    MONTHLY_SITE_SKETCHES,
    approx_sites_visited,
    estimate_distinct_sites_visited,
)
from sitebeacon.plain_sql import load_statement
from sitebeacon.sources.warehouse import Warehouse
from tests.support import connect_duckdb, day, collect_sorted


@pytest.fixture(params=["large", "messy"])
def source(request, data_dir, messy_tables):
    return str(data_dir / "sf0.1") if request.param == "large" else messy_tables


def test_approx_age_percentiles_are_within_rank_error(spark, source):
    ages_by_project = dict(connect_duckdb(source).sql("""
            SELECT project_id, list(query_age) FROM data_queries
            WHERE project_id IS NOT NULL AND query_age IS NOT NULL GROUP BY ROLLUP (project_id)
            """).fetchall())
    rows = collect_sorted(approx_query_age_percentiles(spark, source))
    assert Counter(row[0] for row in rows) == Counter(ages_by_project.keys())
    for project, count, *estimates in rows:
        assert count == len(ages_by_project[project])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in ages_by_project[project]
            assert (
                sum(age <= estimate for age in ages_by_project[project])
                >= (quantile - 0.005) * count - 1
            )
            assert (
                sum(age < estimate for age in ages_by_project[project])
                <= (quantile + 0.005) * count + 1
            )


def test_approx_distinct_site_counts_are_within_tolerance(spark, source, tmp_path):
    visits = (
        connect_duckdb(source)
        .sql(
            "SELECT date_trunc('month', visit_start_date)::DATE AS month, int_site_id FROM visit_reports"
        )
        .filter("month IS NOT NULL AND int_site_id IS NOT NULL")
        .fetchall()
    )

    def expected_site_count(start_exclusive, end):
        return pytest.approx(
            len({site for month, site in visits if start_exclusive < month <= end}),
            rel=0.05,
            abs=2,
        )

    rows = collect_sorted(approx_sites_visited(spark, source, output_dir=tmp_path))
    assert [row[:2] for row in rows] == sorted(
        Counter(month for month, _ in visits).items()
    )
    for month, _, monthly_estimate, trailing_year_estimate in rows:
        assert monthly_estimate == expected_site_count(month - month.resolution, month)
        assert trailing_year_estimate == expected_site_count(
            month.replace(year=month.year - 1), month
        )

    warehouse = Warehouse(spark, tmp_path)
    estimate = estimate_distinct_sites_visited(
        warehouse, day("2024-02-15"), day("2025-03-01")
    )
    assert estimate == expected_site_count(day("2024-01-31"), day("2025-03-01"))
    assert (
        estimate_distinct_sites_visited(warehouse, day("1990-01-01"), day("1990-12-01"))
        == 0
    )
    assert all(
        len(sketch) < 17_000
        for (sketch,) in warehouse.read(MONTHLY_SITE_SKETCHES).select("sites").collect()
    )


def test_audit_sample_has_exact_size_and_is_unbiased(spark, source):
    eligible_reports = dict(
        connect_duckdb(source)
        .sql(load_statement("current_reports"))
        .filter("project_code IS NOT NULL AND mvr_completion_date IS NOT NULL")
        .aggregate("project_code, list(int_site_visit_id ORDER BY int_site_visit_id)")
        .fetchall()
    )
    sample = collect_sorted(report_audit_sample(spark, source))
    assert len(set(sample)) == len(sample)
    assert Counter(row[1:] for row in sample) == {
        (project, len(reports)): math.ceil(len(reports) / 20)
        for project, reports in eligible_reports.items()
    }
    relative_ranks = [
        (eligible_reports[project].index(report) + 0.5) / size
        for report, project, size in sample
    ]
    assert sum(relative_ranks) / len(sample) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sample))
    )
