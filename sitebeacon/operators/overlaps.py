"""Detect overlapping intervals without enumerating the pairs.

Each owner's intervals are numbered by start time. The later intervals that an interval overlaps then form a
contiguous range, which decomposes into a few aligned blocks of size 1, 2, 4, ..., as in a segment tree. Every
overlapping pair shares exactly one block, which the earlier interval covers and the later one belongs to. It is
therefore enough to aggregate both sides of each block and join each interval to the opposite side's aggregates.
This takes O(n log n) rows even when all n intervals overlap each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.operators.ordered import OrderedGroups, running_count
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.sources.workspace import discard, materialize, materialize_measured

_BLOCK_SIDE_KEYS = ["owner", "level", "block", "covers"]


def find_conflicting_intervals(
    intervals: DataFrame, *, key: str, owner: str, place: str, start: str, end: str
) -> DataFrame:
    """Find intervals that overlap others with the same `owner` and a different `place`.

    Returns `key`, `owner`, the conflict count (`clashes`) and the smallest conflicting key (`first_clash`).
    Keys must be unique and all columns non-null. Intervals are half-open, [`start`, `end`), with `start` < `end`.
    """
    renamed = intervals.select(key, owner, place, start, end).toDF(
        "key", "owner", "place", "opens", "closes"
    )
    materialized = materialize(renamed)
    ranges, metrics = materialize_measured(
        _find_overlap_ranges(materialized), longest="max(past_last - first)"
    )
    discard(materialized)
    members = _assign_to_blocks(ranges, levels=(metrics["longest"] or 1).bit_length())
    return (
        _aggregate_opposite_side(members)
        .filter("clashes > 0")
        .groupBy(F.col("key").alias(key), F.col("owner").alias(owner))
        .agg(
            F.sum("clashes").alias("clashes"), F.min("first_clash").alias("first_clash")
        )
    )


def _find_overlap_ranges(intervals: DataFrame) -> DataFrame:
    """Return each overlapping interval with its sequence `number` and the range of intervals that start during it.

    The range is half-open, [`first`, `past_last`). End events sort before start events at the same timestamp, so
    adjacent intervals do not count as overlapping.
    """
    events = intervals.selectExpr(
        "key",
        "owner",
        "place",
        "stack(2, opens, true, closes, false) AS (time, is_start)",
    )
    timelines = OrderedGroups(events, ["owner"], ["time", "is_start", "key"])
    is_start = F.col("is_start")
    return (
        timelines.annotate(
            events, started=running_count(is_start), ended=running_count(~is_start)
        )
        .groupBy("owner", "key", "place")
        .agg(
            F.expr("min(started) AS number"),
            F.expr("min(started) + 1 AS first"),
            F.expr("max(started) + 1 AS past_last"),
            F.expr("any(is_start AND started - ended > 1) AS starts_during_another"),
        )
        .filter("first < past_last OR starts_during_another")
        .drop("starts_during_another")
    )


def _assign_to_blocks(ranges: DataFrame, levels: int) -> DataFrame:
    """At each level, assign an interval to the block that contains it and to at most two blocks that it `covers`.

    Its range spans the blocks [`low`, `high`). These merge pairwise into blocks of the next level, except for an
    unpaired block at either end, which is therefore covered at this level.
    """
    blocks_sql = """
        stack(
            3,
            shiftright(number, level), false,
            IF(low < high AND low % 2 = 1, low, NULL), true,
            IF(low < high AND high % 2 = 1, high - 1, NULL), true
        ) AS (block, covers)
    """
    return (
        ranges.selectExpr("*", f"explode(sequence(0, {levels - 1})) AS level")
        .selectExpr(
            "*",
            "shiftright(first - 1, level) + 1 AS low",
            "shiftright(past_last, level) AS high",
        )
        .selectExpr("key", "owner", "place", "level", blocks_sql)
        .filter("block IS NOT NULL")
    )


def _aggregate_opposite_side(members: DataFrame) -> DataFrame:
    """For each block member, compute the count and minimum key of opposite-side members with a different `place`.

    Spark underestimates the size of exploded rows, so the merge hints prevent a broadcast join.
    """
    by_place = members.groupBy(*_BLOCK_SIDE_KEYS, "place").agg(
        F.count("*").alias("here"), F.min("key").alias("first_here")
    )
    min_keys = by_place.groupBy(*_BLOCK_SIDE_KEYS).agg(
        F.expr("min(struct(first_here AS key, place)) AS leader")
    )
    side_stats = (
        skew_aware_join(by_place, min_keys.hint("merge"), _BLOCK_SIDE_KEYS)
        .groupBy(*_BLOCK_SIDE_KEYS, "leader")
        .agg(
            F.sum("here").alias("everywhere"),
            F.expr("min(first_here) FILTER (WHERE place <> leader.place) AS second"),
        )
    )
    joined = skew_aware_join(
        members.withColumn("covers", ~F.col("covers")),
        side_stats.hint("merge"),
        _BLOCK_SIDE_KEYS,
    )
    return skew_aware_join(
        joined, by_place.hint("merge"), [*_BLOCK_SIDE_KEYS, "place"], "left"
    ).selectExpr(
        "key",
        "owner",
        "everywhere - coalesce(here, 0) AS clashes",
        "IF(place = leader.place, second, leader.key) AS first_clash",
    )
