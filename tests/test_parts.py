import pytest
from pyspark.sql import functions as F

from sitebeacon.operators.parts import (
    ROWS_PER_BUCKET_SETTING,
    KeyBuckets,
    get_bucket_keys,
)
from sitebeacon.session import settings
from tests.support import collect_sorted


@pytest.mark.parametrize("size", [8000, 32_000])
def test_partition_size_stays_bounded_as_input_grows(spark, size):
    df = spark.range(size)
    with settings(spark, {ROWS_PER_BUCKET_SETTING: "1000"}):
        partition_sizes = collect_sorted(
            KeyBuckets("id", df).gather(df).groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert sum(count for (count,) in partition_sizes) == size
    assert max(partition_sizes) < (1200,)


@pytest.mark.parametrize("heavy_key", ["0", "NULL"])
def test_hot_key_is_excluded_from_buckets_but_still_processed(spark, heavy_key):
    df = spark.range(9000).selectExpr(f"IF(id % 3 = 0, {heavy_key}, id) AS key")
    buckets = KeyBuckets("key", df)
    assert buckets.gather(df).count() == 6000
    counts_df = buckets.apply(
        df,
        lambda subset_df: subset_df.groupBy("key", *get_bucket_keys(subset_df)).count(),
    )
    assert collect_sorted(counts_df) == collect_sorted(df.groupBy("key").count())
