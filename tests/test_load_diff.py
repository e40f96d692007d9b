"""Tests for diffing two loads of synthetic milestones."""

import pytest
from pyspark.sql import functions as F

from sitebeacon.ingest.loads import site_load_diff
from sitebeacon.session import settings
from tests.support import assert_matches_statement, collect_sorted, write_sources


def make_rescheduled_milestones(hrow_ids):
    return [
        {
            "hrow_id": hrow_id,
            "feed": "EVENT",
            "event_date": load_date,
            "last_processed_date": load_date,
        }
        for load_date in ("2025-06-23", "2025-06-30")
        for hrow_id in hrow_ids
    ]


@pytest.mark.parametrize("ids", [2000, 8000])
def test_partition_size_stays_bounded_as_loads_grow(spark, tmp_path, ids):
    source = write_sources(
        tmp_path, site_facts=make_rescheduled_milestones([f"H{i}" for i in range(ids)])
    )
    with settings(spark, {"spark.sitebeacon.rowsPerPart": "1000"}):
        partition_sizes = collect_sorted(
            site_load_diff(spark, source).groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert sum(count for (count,) in partition_sizes) == ids
    assert max(partition_sizes) < (600,)


def test_load_diff_matches_sql_with_hot_key(spark, tmp_path, either_plan):
    source = write_sources(
        tmp_path,
        site_facts=make_rescheduled_milestones(["heavy"] * 50 + ["a", "b", None]),
    )
    assert (
        assert_matches_statement(
            site_load_diff(spark, source), "site_load_diff", source
        )
        == 3
    )
