"""Time series operators: timelines, validity periods, as-of joins and sessionization.

Keys, timestamps and values must be non-null. If a key has several values at one timestamp, the maximum is used.
There is no limit on the number of rows per key; see `OrderedGroups`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_size,
    lag_value,
    running_count,
    running_max,
)


def build_timeline(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one row per key and timestamp, with the key's `previous_time` and `previous_value`."""
    groups = OrderedGroups(df, keys, [time_col])
    deduplicated = groups.collapse(df, F.max(value_col).alias(value_col))
    lagged = groups.annotate(
        deduplicated,
        previous_time=lag_value(time_col),
        previous_value=lag_value(value_col),
    )
    return lagged.selectExpr(
        *keys, time_col, value_col, "previous_time", "previous_value"
    )


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into validity periods (SCD Type 2).

    Each period covers [`valid_from`, `valid_to`), and `instants` is its number of distinct timestamps.
    `valid_to` is null for a key's last period.
    """
    groups = OrderedGroups(df, keys, [time_col])
    deduplicated = groups.collapse(df, F.max(value_col).alias(value_col))
    numbered = groups.annotate(
        deduplicated,
        _was=lag_value(value_col),
        _index=running_count(F.lit(True)),
        _size=group_size(),
    )
    changes = numbered.filter(f"{value_col} IS DISTINCT FROM _was")
    return groups.annotate(
        changes, valid_to=lead_value(time_col), _next_index=lead_value("_index")
    ).selectExpr(
        *keys,
        f"{time_col} AS valid_from",
        "valid_to",
        value_col,
        "coalesce(_next_index, _size + 1) - _index AS instants",
    )


def as_of_join(
    left: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Join each distinct `left` row to the latest `history` value for its key at or before its timestamp.

    `value_since` is the timestamp of the matched value; both are null if there is no match. The inputs are unioned
    and sorted by time, which avoids joining each left row to the full history of its key.
    """
    payload_cols = [
        column for column in left.columns if column not in {*keys, time_col}
    ]
    # History rows sort first on equal timestamps. Left rows follow in an arbitrary but deterministic order,
    # which allows them to be split into slices.
    tiebreaker = F.shiftrightunsigned(F.xxhash64(*left.columns), 1).alias("_turn")
    combined = history.select(*keys, time_col, value_col, F.lit(-1).alias("_turn"))
    combined = combined.unionByName(
        left.select("*", tiebreaker), allowMissingColumns=True
    )
    groups = OrderedGroups(combined, keys, [time_col, "_turn"])
    deduplicated = groups.collapse(
        combined, F.max(value_col).alias(value_col), also_by=payload_cols
    )
    timestamped_value = F.expr(
        f"IF({value_col} IS NULL, NULL, struct({time_col}, {value_col}))"
    )
    return (
        groups.annotate(deduplicated, _latest=running_max(timestamped_value))
        .filter("_turn >= 0")
        .selectExpr(
            *left.columns, f"_latest.{value_col}", f"_latest.{time_col} AS value_since"
        )
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], count_col: str, max_gap: timedelta
) -> DataFrame:
    """Merge [`session_start`, `session_end`] intervals that are at most `max_gap` apart, summing `count_col`.

    A single event is a zero-length interval, so new events can be merged incrementally into existing sessions.
    """
    aggregations = [
        F.max("session_end").alias("session_end"),
        F.sum(count_col).alias(count_col),
    ]
    groups = OrderedGroups(intervals, keys, ["session_start"])
    intervals_by_start = groups.collapse(intervals, *aggregations)
    with_prior_end = groups.annotate(
        intervals_by_start, _reach=running_max("session_end", include_current=False)
    )
    is_new_session = F.col("_reach").isNull() | (
        F.col("session_start") - F.col("_reach") > F.lit(max_gap)
    )
    return (
        groups.annotate(
            with_prior_end,
            _opened=running_max(F.when(is_new_session, F.col("session_start"))),
        )
        .groupBy(*keys, F.col("_opened").alias("session_start"))
        .agg(*aggregations)
    )
