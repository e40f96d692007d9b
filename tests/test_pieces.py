"""Tests for splitting scans of large sources across more tasks. All test data is synthetic."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from sitebeacon.ingest.loads import site_load_diff
from sitebeacon.operators.parts import ROWS_PER_BUCKET_SETTING
from sitebeacon.plans.site_detail import site_detail
from sitebeacon.session import settings
from tests.support import (
    create_arrow_table,
    assert_matches_statement,
    get_executed_plan,
    measure_max_task_shuffle_rows,
    write_sources,
)

# By default Spark does not split files this small.
SMALL_SPLIT_SETTINGS = {
    ROWS_PER_BUCKET_SETTING: "500",
    "spark.sql.files.openCostInBytes": "1",
}


def write_two_loads(source_dir, num_sites):
    """Write two loads with one milestone per site. Every tenth milestone changes date between the loads."""
    facts = [
        {
            "hrow_id": f"H{i}",
            "feed": "EVENT",
            "int_site_id": f"S{i}",
            "event_date": "2025-01-01" if i % 10 else load_date,
            "last_processed_date": load_date,
        }
        for load_date in ("2025-06-23", "2025-06-30")
        for i in range(num_sites)
    ]
    source = write_sources(source_dir)
    pq.write_table(
        create_arrow_table("site_facts", facts),
        source_dir / "site_facts.parquet",
        row_group_size=250,
    )
    return source


@pytest.mark.parametrize("ids", [8000, 24_000])
def test_shuffle_rows_per_task_stay_bounded_as_loads_grow(spark, tmp_path, ids):
    source = write_two_loads(tmp_path, ids)
    with settings(spark, SMALL_SPLIT_SETTINGS):
        check_result = partial(
            assert_matches_statement,
            site_load_diff(spark, source),
            "site_load_diff",
            source,
        )
        assert 0 < measure_max_task_shuffle_rows(spark, check_result) <= 3000


def test_respects_smaller_max_partition_bytes_from_caller(spark, tmp_path):
    source = write_two_loads(tmp_path, 8000)
    with settings(
        spark, SMALL_SPLIT_SETTINGS | {"spark.sql.files.maxPartitionBytes": "4k"}
    ):
        assert (
            0
            < measure_max_task_shuffle_rows(
                spark, site_load_diff(spark, source).collect
            )
            <= 500
        )


def test_split_read_preserves_session_and_scans_once_with_filter_pushdown(
    spark, tmp_path
):
    source = write_two_loads(tmp_path, 8000)
    with settings(
        spark, SMALL_SPLIT_SETTINGS | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        original_conf = spark.conf.getAll
        diff_df = site_load_diff(spark, source)
        (scan,) = [
            line
            for line in get_executed_plan(diff_df).splitlines()
            if "FileScan" in line
        ]
        assert diff_df.sparkSession is spark
        assert SparkSession.active().conf.getAll == spark.conf.getAll == original_conf
    assert "In(last_processed_date" in scan


@pytest.mark.parametrize("job", [site_load_diff, site_detail])
def test_split_read_of_messy_tables_matches_reference_sql(
    spark, messy_tables, tmp_path, job
):
    source = write_sources(tmp_path)
    for path in tmp_path.glob("*.parquet"):
        pq.write_table(
            pq.read_table(f"{messy_tables}/{path.name}"), path, row_group_size=10
        )
    with settings(spark, SMALL_SPLIT_SETTINGS | {ROWS_PER_BUCKET_SETTING: "10"}):
        assert assert_matches_statement(job(spark, source), job.__name__, source) > 0
