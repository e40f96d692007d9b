import pytest
from pyspark.sql import functions as F

from sitebeacon.operators import skew
from sitebeacon.operators.latest import get_max_row_per_key, get_latest_with_ties
from sitebeacon.operators.skew import (
    skew_aware_join,
    broadcast_if_small,
    find_hot_keys,
    skew_aware_left_join,
    repeat_rows,
    find_skewed_tables,
)
from sitebeacon.session import settings
from tests.support import get_executed_plan, create_df, collect_sorted

# Scale down Spark's thresholds so that it plans these small DataFrames as it would large ones.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def test_find_hot_keys_detects_key_with_a_third_of_rows(spark, skewed):
    (key_hash,) = spark.sql("SELECT xxhash64(0L)").first()
    assert find_hot_keys(skewed, ["key"]) == {key_hash: pytest.approx(1 / 3, abs=0.02)}
    assert find_hot_keys(skewed, ["payload"]) == {}
    assert find_hot_keys(skewed.limit(0), ["key"]) == {}
    assert find_skewed_tables(
        {"pairs": skewed, "keys": skewed.select("key"), "none": skewed.limit(0)}
    ) == {"keys"}


def test_hot_key_threshold_scales_with_shuffle_partitions(spark):
    # Each of 1,500 keys has 1/3000 of the rows, more than twice the average size of 8,000 partitions.
    df = spark.range(0, 300_000, 1, 4).selectExpr(
        "IF(id < 150000, id % 1500, id) AS key"
    )
    expected = {
        key_hash
        for (key_hash,) in spark.range(1500).selectExpr("xxhash64(id)").collect()
    }
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "8000", skew.MIN_HOT_KEY_ROWS_SETTING: "2"},
    ):
        assert find_hot_keys(df, ["key"]).keys() == expected
        assert find_skewed_tables(
            {"none": df.limit(0), "keys": df, "even": spark.range(20_000)}
        ) == {"keys"}


def test_skew_aware_join_splits_partitions_when_plain_join_does_not(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        assert "skew=true" not in get_executed_plan(skewed.join(counts_df, "key"))
        assert "skew=true" in get_executed_plan(
            skew_aware_join(skewed, counts_df, ["key"])
        )
        aggregated_df = (
            skew_aware_join(skewed, counts_df, ["key"], "left")
            .groupBy("key")
            .agg(F.max("payload"), F.max("count"))
        )
        assert "skew=true" in get_executed_plan(aggregated_df)


def test_skew_aware_left_join_splits_skewed_right_side(spark, skewed):
    left_df = create_df(spark, [(0,), (1,), (1,), (3,), (None,)], "key bigint")
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        joined_df = skew_aware_left_join(left_df, skewed, ["key"], right_is_skewed=True)
        assert "skew=true" in get_executed_plan(joined_df)
        assert collect_sorted(joined_df) == collect_sorted(
            left_df.join(skewed, "key", "left")
        )


def test_only_small_lookups_are_broadcast(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        for row_count, is_broadcast in ((10, True), (11, False)):
            lookup_df = broadcast_if_small(spark.range(1, row_count + 1).toDF("key"))
            assert (
                "BroadcastHashJoin"
                in get_executed_plan(skew_aware_join(skewed, lookup_df, ["key"]))
            ) == is_broadcast


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts_df = create_df(
        spark,
        [("none", 0), ("one", 1), ("chunk", 10_000), ("many", 45_001)],
        "name string, n bigint",
    )
    repeated_df = repeat_rows(counts_df, "n").withColumn("task", F.spark_partition_id())
    distribution = collect_sorted(
        repeated_df.groupBy("name").agg(F.count("*"), F.count_distinct("task"))
    )
    summary = {
        name: (row_count, partition_count)
        for name, row_count, partition_count in distribution
    }
    assert summary == {"one": (1, 1), "chunk": (10_000, 1), "many": (45_001, 4)}


def test_get_latest_with_ties(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, "x"),
        ("a", 2, "x"),
        ("a", 2, None),
        ("a", None, "undated"),
        ("b", None, "only"),
    ]
    rows += [(None, 1, "old"), (None, 5, "new")]
    latest_df = get_latest_with_ties(
        create_df(spark, rows, "key string, at int, text string").repartition(3),
        ["key"],
        "at",
    )
    assert collect_sorted(latest_df) == [
        (None, 5, "new"),
        ("a", 2, None),
        ("a", 2, "x"),
        ("b", None, "only"),
    ]
    assert "1, Partial" in get_executed_plan(
        latest_df
    ), "losers must be dropped before the window's shuffle"


def test_get_max_row_per_key_ranks_nulls_lowest_and_returns_entire_row(spark):
    rows = [
        ("a", None, "z", 9),
        ("a", 1, None, 9),
        ("a", 1, "b", None),
        (None, None, None, None),
    ]
    versions_df = create_df(spark, rows, "key string, x int, y string, z int")
    max_rows_df = get_max_row_per_key(
        versions_df, ["key"], ["x", "y", "z"], F.count("*").alias("versions")
    )
    assert collect_sorted(max_rows_df) == [
        (None, None, None, None, 1),
        ("a", 1, "b", None, 3),
    ]
