import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sitebeacon.operators.ordered import SlicedWindowFunction, OrderedGroups, group_size
from sitebeacon.operators.sampling import stratified_sample
from sitebeacon.operators.timelines import (
    as_of_join,
    merge_sessions,
    build_validity_periods,
    build_timeline,
)
from sitebeacon.session import settings
from tests.support import assert_same_rows, at, create_df, collect_sorted

START = at("2025-03-09 00:00")
SCHEMA = "key string, time timestamp_ntz, value int"


@pytest.fixture(scope="module")
def history():
    """Generate skewed history rows with rare keys, duplicates and timestamp ties.

    One hot key has about half of the rows and validity periods that span many slices.
    """
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        key = rng.choice(["hot", f"key{rng.randrange(40)}"])
        minute = rng.randrange(2000)
        value = 1 if 300 < minute < 1500 else rng.randrange(3)
        rows.append((key, START + timedelta(minutes=minute), value))
    return rows + rows[:60]


def group_timelines_by_key(rows):
    max_values = defaultdict(dict)
    for key, time, value in rows:
        max_values[key][time] = max(value, max_values[key].get(time, value))
    return {key: sorted(values.items()) for key, values in max_values.items()}


def test_build_timeline(spark, history, either_plan):
    expected = [
        (key, *entry, *previous_entry)
        for key, entries in group_timelines_by_key(history).items()
        for entry, previous_entry in zip(entries, [(None, None), *entries])
    ]
    assert_same_rows(
        build_timeline(
            create_df(spark, history, SCHEMA), ["key"], "time", "value"
        ).collect(),
        expected,
    )


def test_as_of_join_distributes_rows_with_same_hot_key_and_timestamp(spark):
    history_df = create_df(
        spark, [("hot", START, 1), ("hot", START + timedelta(days=1), 2)], SCHEMA
    )
    left_df = spark.range(5000).selectExpr(
        "'hot' AS key", f"TIMESTAMP_NTZ'{START}' AS time", "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = as_of_join(left_df, history_df, ["key"], "time", "value")
        partition_counts = (
            joined_df.groupBy("value", F.spark_partition_id()).count().collect()
        )
    assert {row.value for row in partition_counts} == {1}
    assert (
        2 * max(row["count"] for row in partition_counts)
        < sum(row["count"] for row in partition_counts)
        == 5000
    )


def test_build_validity_periods(spark, history, either_plan):
    expected = []
    for key, entries in group_timelines_by_key(history).items():
        runs = [list(run) for _, run in groupby(entries, lambda entry: entry[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][0], end, run[0][1], len(run))
            for run, end in zip(runs, end_times)
        ]
    assert_same_rows(
        build_validity_periods(
            create_df(spark, history, SCHEMA), ["key"], "time", "value"
        ).collect(),
        expected,
    )


def test_as_of_join(spark, history, either_plan):
    sparse_history = history[::25]
    left_rows = [*history, ("unknown", START, 0)]
    timelines = group_timelines_by_key(sparse_history)
    expected = set()
    for key, time, detail in left_rows:
        valid_from, value = max(
            (entry for entry in timelines.get(key, []) if entry[0] <= time),
            default=(None, None),
        )
        expected.add((key, time, detail, value, valid_from))
    left_df = create_df(spark, left_rows, "key string, time timestamp_ntz, detail int")
    assert_same_rows(
        as_of_join(
            left_df, create_df(spark, sparse_history, SCHEMA), ["key"], "time", "value"
        ).collect(),
        expected,
    )


def test_merge_sessions(spark, history, either_plan):
    gap = timedelta(minutes=10)
    sessions = [
        (key, time, time + timedelta(minutes=value), 2) for key, time, value in history
    ]
    sessions.append(("hot", START + timedelta(hours=9), START + timedelta(hours=25), 1))
    expected = []
    for key, start, end, count in sorted(sessions):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= gap:
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + count
        else:
            expected.append([key, start, end, count])
    sessions_df = create_df(
        spark,
        sessions,
        "key string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint",
    )
    assert_same_rows(
        merge_sessions(sessions_df, ["key"], "events", gap).collect(), expected
    )


def test_hot_key_is_sliced_evenly_when_timestamps_fall_within_one_second(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key",
        "TIMESTAMP_NTZ'2025-01-01' + id * INTERVAL 1 MICROSECOND AS time",
    )
    total_size = group_size()
    slice_size = SlicedWindowFunction(
        total_size.within_slice,
        total_size.slice_summary,
        total_size.across_slices,
        lambda slice_count, _: slice_count,
    )
    sizes_df = OrderedGroups(df, ["key"], ["time"]).annotate(
        df, whole=total_size, part=slice_size
    )
    max_group_size, max_slice_size = sizes_df.agg(F.max("whole"), F.max("part")).first()
    assert max_group_size == 10_000
    assert max_slice_size < 1_500


def test_stratified_sample_selects_lowest_hashes_regardless_of_partitioning(
    spark, either_plan
):
    df = spark.range(1000).selectExpr(
        "id", "IF(id < 401, -1, int(sqrt(id))) AS stratum"
    )
    hashes_by_stratum = defaultdict(list)
    for key, stratum, key_hash in df.selectExpr("*", "xxhash64(5, id)").collect():
        hashes_by_stratum[stratum].append((key_hash, key))
    expected = [
        (key, stratum, len(entries))
        for stratum, entries in hashes_by_stratum.items()
        for _, key in sorted(entries)[: -(-len(entries) // 20)]
    ]
    sample_df = stratified_sample(
        df.repartition(7), key="id", stratum="stratum", one_in=20, seed=5
    )
    assert_same_rows(sample_df.collect(), expected)
    assert collect_sorted(
        stratified_sample(df, key="id", stratum="stratum", one_in=20, seed=6)
    ) != collect_sorted(sample_df)
