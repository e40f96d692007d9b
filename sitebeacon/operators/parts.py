"""Bucket rows by key so that a series of per-key transformations needs only one shuffle."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.operators.skew import collect_key_stats

BUCKET_COLUMN = "_part"
KEY_HASH_COLUMN = "_part_key_hash"
ROWS_PER_BUCKET_SETTING = "spark.sitebeacon.rowsPerPart"
_DEFAULT_ROWS_PER_BUCKET = 300_000


class KeyBuckets:
    """A hash bucketing scheme on column `key` that co-partitions all `tables`.

    Once rows are partitioned by bucket, aggregations, windows and joins whose keys include `BUCKET_COLUMN` need no
    further shuffle. One scan of the key column counts the rows, so that larger tables get more buckets rather than
    larger ones; `growth` is the expected fan-out per input row. The scan also detects hot keys, which are too large
    for one task. These are excluded from the buckets and left to transformations that can split them.
    """

    def __init__(self, key: str, *tables: DataFrame, growth: int = 1):
        spark = tables[0].sparkSession
        row_counts, hot_keys = zip(
            *collect_key_stats([table.select(key) for table in tables])
        )
        num_cores = spark.sparkContext.defaultParallelism
        rows_per_wave = num_cores * get_rows_per_bucket(spark)
        self._count = num_cores * max(
            1, math.ceil(sum(row_counts) * growth / rows_per_wave)
        )
        self._hash = F.xxhash64(key)
        self._heavy = sorted(set().union(*hot_keys))

    @property
    def has_heavy_keys(self) -> bool:
        """Whether there are any hot keys, which `gather` excludes."""
        return bool(self._heavy)

    def heavy_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with hot keys, which are not assigned to a bucket."""
        return df.filter(self._is_heavy())

    def light_rows(self, df: DataFrame) -> DataFrame:
        """Filter out hot keys and add `BUCKET_COLUMN`, without shuffling."""
        return df.filter(~self._is_heavy()).withColumn(
            BUCKET_COLUMN, F.pmod(self._hash, F.lit(self._count)).cast("int")
        )

    def send(self, df: DataFrame) -> DataFrame:
        """Repartition `df` using `BUCKET_COLUMN` as the partition id."""
        return df.repartitionById(self._count, BUCKET_COLUMN)

    def gather(self, df: DataFrame) -> DataFrame:
        """Filter out hot keys and repartition the remaining rows by bucket."""
        return self.send(self.light_rows(df))

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` separately to the bucketed rows and the hot-key rows, and union the results."""
        result = transform(self.gather(df)).drop(BUCKET_COLUMN)
        return (
            result.unionByName(transform(self.heavy_rows(df)))
            if self.has_heavy_keys
            else result
        )

    def _is_heavy(self) -> Column:
        return self._hash.isin(self._heavy)


def get_rows_per_bucket(spark: SparkSession) -> int:
    """Return the configured upper bound on the average number of rows per bucket."""
    return int(spark.conf.get(ROWS_PER_BUCKET_SETTING, str(_DEFAULT_ROWS_PER_BUCKET)))


def get_bucket_keys(df: DataFrame) -> list[str]:
    """Return the key columns that keep an operation bucket-local, or an empty list if `df` is not bucketed."""
    return [BUCKET_COLUMN] if BUCKET_COLUMN in df.columns else []


def join_in_parts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two co-partitioned DataFrames on `keys`, the first of which must be the bucketing key.

    Joining on a hash of that key first makes the sort cheaper. The hash is kept as `KEY_HASH_COLUMN`, so that a
    subsequent join on the leading keys can reuse the sort order.
    """
    left, right = (
        (
            side
            if KEY_HASH_COLUMN in side.columns
            else side.withColumn(KEY_HASH_COLUMN, F.hash(keys[0]))
        )
        for side in (left, right)
    )
    return left.join(right, [KEY_HASH_COLUMN, BUCKET_COLUMN, *keys], how)
