"""Check that each job with a plain SQL statement returns the same schema and rows as that statement."""

import pytest

from sitebeacon.jobs import JOBS
from sitebeacon.plain_sql import list_statement_names
from tests.support import assert_matches_statement

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]
EMPTY_INPUT_ROW_COUNTS = {
    "full_refresh": 13,
    "reporting_publish": 26,
    "source_schema_check": 73,
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, tiny_tables, name):
    assert_matches_statement(JOBS[name](spark, tiny_tables), name, tiny_tables)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_messy_tables(spark, messy_tables, name):
    assert (
        assert_matches_statement(JOBS[name](spark, messy_tables), name, messy_tables)
        > 0
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_statement(JOBS[name](spark, empty_tables), name, empty_tables)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_empty_tables(spark, empty_tables, name):
    assert JOBS[name](spark, empty_tables).count() == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
