"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_HOT_KEY_ROWS_SETTING = "spark.sitebeacon.minHeavyKeyRows"
MAX_BROADCAST_ROWS = 100_000
_DEFAULT_MIN_HOT_KEY_ROWS = 2000
_KEYS_PER_SKETCH = 1024
_COPIES_PER_CHUNK = 10_000


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the session's shuffle partitions, and at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Find keys that exceed one shuffle task's fair share of `df`, mapping their `xxhash64` to their fraction of rows.

    One scan of the key columns builds fixed-size frequent-items sketches, one per cluster task rather than per
    input file. On a large cluster the keys are hashed into shards whose sketches are merged independently.
    At most about one key per task is returned. Callers use them only to choose a plan, so estimation errors never
    affect results.
    """
    ((_, hot_keys),) = collect_key_stats([df.selectExpr(*keys)])
    return hot_keys


def find_skewed_tables(keys_by_name: Mapping[str, DataFrame]) -> set[str]:
    """Return the names of the key-column DataFrames that have hot keys, checking all of them in a single job."""
    key_stats = collect_key_stats(list(keys_by_name.values()))
    return {name for name, (_, hot_keys) in zip(keys_by_name, key_stats) if hot_keys}


def collect_key_stats(
    tables: Sequence[DataFrame],
) -> list[tuple[int, dict[int, float]]]:
    """Collect the row count and hot keys (see `find_hot_keys`) of each key-column DataFrame in a single job."""
    spark = tables[0].sparkSession
    num_tasks = get_parallelism(spark)
    min_rows = int(
        spark.conf.get(MIN_HOT_KEY_ROWS_SETTING, str(_DEFAULT_MIN_HOT_KEY_ROWS))
    )
    top_k = max(num_tasks, 8)
    sketches = [
        _sketch_frequent_keys(keys.coalesce(num_tasks), top_k).selectExpr(
            str(table_index), "total", "frequent"
        )
        for table_index, keys in enumerate(tables)
    ]
    row_counts = [0] * len(tables)
    key_counts = [{} for _ in tables]
    for table_index, total, top_keys in reduce(DataFrame.union, sketches).collect():
        row_counts[table_index] += total
        key_counts[table_index].update(top_keys or [])
    return [
        (
            total,
            {
                key: count / total
                for key, count in top_keys.items()
                if count >= max(total / top_k, min_rows)
            },
        )
        for total, top_keys in zip(row_counts, key_counts)
    ]


def _sketch_frequent_keys(keys: DataFrame, top_k: int) -> DataFrame:
    """Return the row count (`total`) and most `frequent` key hashes per shard, using enough shards for `top_k` keys."""
    num_shards = math.ceil(top_k / _KEYS_PER_SKETCH)
    keys_per_shard = min(top_k, _KEYS_PER_SKETCH)
    shard_columns = [F.expr(f"pmod(key, {num_shards})")] if num_shards > 1 else []
    top_keys = F.expr(
        f"approx_top_k(key, {keys_per_shard}, {16 * keys_per_shard}) AS frequent"
    )
    return (
        keys.selectExpr("xxhash64(*) AS key")
        .groupBy(*shard_columns)
        .agg(F.count("*").alias("total"), top_keys)
    )


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning. Grouping by the join keys just before or after the join silently disables this.
    Adding a hash of the keys to the join keys satisfies both conditions and makes the sort cheaper. Spark still
    broadcasts a side that it measures to be small. The join keys must have the same types on both sides.
    """
    key_hash = f"hash({', '.join(keys)}) AS _key_hash"
    joined = left.selectExpr("*", key_hash).join(
        right.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a lookup table of short codes and mark it for broadcast if it is small. Larger tables are shuffled."""
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def skew_aware_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, right_is_skewed: bool
) -> DataFrame:
    """Left-join two DataFrames whose right side may have hot keys.

    Spark cannot split the right side of a left outer join, but it can split either side of an inner join. If the
    right side is skewed, matched and unmatched rows are therefore computed separately. The merge hint prevents a
    broadcast join, which would produce all matches for a left row in a single task.
    """
    if not right_is_skewed:
        return skew_aware_join(left, right, keys, "left")
    unmatched = skew_aware_join(left, right.select(*keys).distinct(), keys, "left_anti")
    matched = skew_aware_join(left, right.hint("merge"), keys)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given by `count_column`, then drop that column.

    Large counts are first split into chunks, which are repartitioned across the cluster before being exploded.
    """
    return (
        df.filter(f"{count_column} > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0L, {count_column} - 1L, {_COPIES_PER_CHUNK}L)) AS _done",
        )
        .repartition(get_parallelism(df.sparkSession))
        .selectExpr(
            "*",
            f"explode(sequence(1L, least({count_column} - _done, {_COPIES_PER_CHUNK}L))) AS _copy",
        )
        .drop(count_column, "_done", "_copy")
    )
