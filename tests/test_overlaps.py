import random

from sitebeacon.operators.overlaps import find_conflicting_intervals
from tests.support import assert_same_rows, create_df, collect_sorted

SCHEMA = "id int, who int, site int, opens int, closes int"


def clashes(intervals_df):
    return find_conflicting_intervals(
        intervals_df, key="id", owner="who", place="site", start="opens", end="closes"
    )


def test_matches_brute_force_pairwise_comparison(spark, either_plan):
    rng = random.Random(3)
    intervals = []
    for key in range(400):
        start, length = rng.randrange(300), rng.choice([1, 1, 1, 2, 2, 5, 20, 250])
        intervals.append(
            (
                key,
                rng.choice([0, rng.randrange(30)]),
                rng.choice([0, 0, 1, 2]),
                start,
                start + length,
            )
        )
    expected = []
    for key, owner, place, start, end in intervals:
        conflicting_keys = [
            k
            for k, o, p, s, e in intervals
            if o == owner and p != place and s < end and start < e
        ]
        if conflicting_keys:
            expected.append((key, owner, len(conflicting_keys), min(conflicting_keys)))
    assert_same_rows(clashes(create_df(spark, intervals, SCHEMA)).collect(), expected)


def test_adjacent_and_same_site_intervals_do_not_conflict(spark):
    assert (
        collect_sorted(
            clashes(
                create_df(
                    spark, [(1, 0, 0, 0, 5), (2, 0, 1, 5, 9), (3, 0, 1, 6, 7)], SCHEMA
                )
            )
        )
        == []
    )


def test_scales_to_20k_overlapping_intervals_without_pairwise_join(spark):
    intervals_df = spark.range(20_000).selectExpr(
        "id", "0 who", "id % 2 site", "id opens", "id + 50000 closes"
    )
    assert collect_sorted(
        clashes(intervals_df).groupBy("clashes", "first_clash").count()
    ) == [
        (10_000, 0, 10_000),
        (10_000, 1, 10_000),
    ]
