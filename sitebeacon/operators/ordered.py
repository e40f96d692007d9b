"""Skew-aware window functions for groups of any size.

A standard window sorts each group in a single task. `OrderedGroups` first detects hot keys and splits their groups
at quantiles of the sort order into slices that are sorted independently. One summary row per slice then propagates
state across slice boundaries. Without hot keys, the plan is the same as for a standard window.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitebeacon.operators.skew import find_hot_keys, get_parallelism

_SLICE = "_slice"
_UNSLICED = -1
_SLICES_PER_TASK = 8
_MAX_SLICES = 10_000
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated across slices.

    `within_slice` is the window function itself. `slice_summary` aggregates one slice, `across_slices` computes
    each slice's carry-over value from the summaries, and `combine` merges that with a row's slice-local result.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_value(value: Column | str) -> SlicedWindowFunction:
    """Return `value` from the previous row. `value` must be non-null and the sort order must have no ties."""
    return SlicedWindowFunction(
        lambda window: F.lag(value).over(window),
        lambda sort_key: F.max_by(value, sort_key),
        lambda summary, window: F.lag(summary).over(window),
        F.coalesce,
    )


def lead_value(value: Column | str) -> SlicedWindowFunction:
    """Return `value` from the next row. `value` must be non-null and the sort order must have no ties."""
    return SlicedWindowFunction(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


def running_max(
    value: Column | str, *, include_current: bool = True
) -> SlicedWindowFunction:
    """Return the maximum `value` through the current row and its ties, or optionally over preceding rows only."""
    return SlicedWindowFunction(
        lambda window: F.max(value).over(
            window if include_current else _preceding_frame(window)
        ),
        lambda sort_key: F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        F.greatest,
    )


def running_count(condition: Column) -> SlicedWindowFunction:
    """Count the rows that satisfy `condition`, up to and including the current row and its ties."""
    return SlicedWindowFunction(
        lambda window: F.count_if(condition).over(window),
        lambda sort_key: F.count_if(condition),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda local_count, offset: local_count + F.zeroifnull(offset),
    )


def group_size() -> SlicedWindowFunction:
    """Count the rows in the whole group."""
    return SlicedWindowFunction(
        lambda window: F.count("*").over(_unbounded_frame(window)),
        lambda sort_key: F.count("*"),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda local_count, total_count: F.coalesce(total_count, local_count),
    )


class OrderedGroups:
    """A skew-aware window partitioned by `keys` and sorted ascending by `order_by`. These columns must be non-null.

    The constructor eagerly scans `df` for skew. The instance can then be applied to `df` or to any DataFrame derived
    from it, so create it before expensive transformations. Slice boundaries use the full sort key, so only rows
    that tie on every sort column must stay in the same slice.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._heavy = find_hot_keys(df, keys)
        self._cuts = self._find_cuts(df) if self._heavy else []

    def collapse(
        self, df: DataFrame, *aggregates: Column, also_by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate to one row per combination of the keys, sort columns and `also_by` columns.

        Without hot keys, one shuffle serves both this method and `annotate`. Hot keys may consist of duplicates,
        which must be aggregated before any shuffle. In that case the result includes a slice column, so that
        subsequent `annotate` calls reuse one partitioning.
        """
        group_columns = [*self._keys, *self._order, *also_by]
        if not self._cuts:
            return df.repartition(*self._keys).groupBy(*group_columns).agg(*aggregates)
        return self._sliced(df.groupBy(*group_columns).agg(*aggregates))

    def annotate(self, df: DataFrame, **functions: SlicedWindowFunction) -> DataFrame:
        """Add one column to `df` for each named window function."""
        if not self._cuts:
            return self._annotate_within(df, self._keys, functions)
        sliced = self._sliced(df)
        slice_keys = [*self._keys, _SLICE]
        combined = {
            name: func.combine(F.col(name), F.col(f"_carried.{name}"))
            for name, func in functions.items()
        }
        return (
            self._annotate_within(sliced, slice_keys, functions)
            .join(self._carried(sliced, functions), slice_keys, "left")
            .withColumns(combined)
            .select(*df.columns, *functions)
        )

    def _annotate_within(
        self, df: DataFrame, keys: list[str], functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        return df.withColumns(
            {name: func.within_slice(window) for name, func in functions.items()}
        )

    def _carried(
        self, sliced: DataFrame, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_over = [
            func.across_slices(F.col(name), window).alias(name)
            for name, func in functions.items()
        ]
        return (
            sliced.filter(f"{_SLICE} <> {_UNSLICED}")
            .groupBy(*self._keys, _SLICE)
            .agg(
                *[
                    func.slice_summary(sort_key).alias(name)
                    for name, func in functions.items()
                ]
            )
            .select(*self._keys, _SLICE, F.struct(*carry_over).alias("_carried"))
        )

    def _find_cuts(self, df: DataFrame) -> list[dict[str, str]]:
        """Pick evenly spaced slice boundaries, with fields cast to strings, from a bounded sample of hot-key rows."""
        num_tasks = get_parallelism(df.sparkSession)
        num_slices = min(
            math.ceil(sum(self._heavy.values()) * num_tasks * _SLICES_PER_TASK) + 1,
            _MAX_SLICES,
        )
        hot_df = df.filter(self._is_heavy()).select(
            self._position().alias("position"), F.rand(0).alias("ticket")
        )
        sample = (
            hot_df.orderBy("ticket")
            .limit(num_slices * _SAMPLES_PER_SLICE)
            .orderBy("position")
            .select("position.*")
        )
        sample_rows = sample.select(
            *(F.col(name).cast("string") for name in sample.columns)
        ).collect()
        return [
            row.asDict()
            for row in dict.fromkeys(
                sample_rows[:: max(len(sample_rows) // num_slices, 1)]
            )
        ]

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or before its sort key, found by binary search."""
        if _SLICE in df.columns:
            return df
        sort_key = self._position()
        key_type = df.select(sort_key).schema[0].dataType
        json_schema = (
            f"array<struct<{', '.join(f'{name}: string' for name in key_type.names)}>>"
        )
        boundaries = F.from_json(F.lit(json.dumps(self._cuts)), json_schema).cast(
            f"array<{key_type.simpleString()}>"
        )
        strides = F.lit(
            [2**power for power in reversed(range(len(self._cuts).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        slice_index = F.when(self._is_heavy(), F.aggregate(strides, F.lit(0), advance))
        return df.withColumn(_SLICE, F.coalesce(slice_index, F.lit(_UNSLICED)))

    def _is_heavy(self) -> Column:
        return F.xxhash64(*self._keys).isin(list(self._heavy))

    def _position(self) -> Column:
        return F.struct(F.xxhash64(*self._keys).alias("_group"), *self._order)
