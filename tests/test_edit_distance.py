import random
from itertools import combinations
from unittest.mock import patch

import pytest

from sitebeacon.operators.edit_distance import _meeting, find_pairs_within_two_edits
from sitebeacon.sites.facilities import facility_name_matches
from tests.support import assert_same_rows, connect_duckdb, create_df


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def brute_force_close_pairs(texts):
    candidates = [
        (a, b)
        for a, b in combinations(sorted(set(texts)), 2)
        if abs(len(a) - len(b)) <= 2
    ]
    return [
        (a, b, distance)
        for a, b in candidates
        if (distance := edit_distance(a, b)) <= 2
    ]


@pytest.mark.parametrize("crowd", [1, 4, 10_000], ids=["exhaustive", "mixed", "cheap"])
def test_pairs_match_brute_force(spark, crowd):
    # Synthetic names, deliberately corrupted with up to three random edits.
    rng = random.Random(11)
    alphabet = "abcdefghijklmnopqrstuvwxyz é記🏥\u0301'\\\n"
    texts = ["a", "b", "ab", "🏥", "aaaa", "aa"]
    for _ in range(40):
        base_name = "".join(rng.choices(alphabet, k=rng.randrange(2, 10))) + rng.choice(
            ["", " general hospital"]
        )
        for _ in range(6):
            variant = base_name
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(variant) + 1)
                insertion = rng.choice(["", *rng.choices(alphabet, k=2)])
                variant = (
                    variant[:position]
                    + insertion
                    + variant[position + rng.randrange(2) :]
                )
            texts.append(variant or base_name)
    pairs_df = find_pairs_within_two_edits(
        create_df(spark, zip(texts), "text string"), crowd
    )
    assert_same_rows(pairs_df.collect(), brute_force_close_pairs(texts))


def test_signature_count_is_bounded_for_long_numbered_names(spark):
    numbers = [str(i) for i in range(1, 400)]
    template = "the royal infirmary no. {} of the northern counties"
    with patch("sitebeacon.operators.edit_distance._meeting", wraps=_meeting) as spy:
        df = find_pairs_within_two_edits(
            create_df(spark, zip(map(template.format, numbers)), "text string"), crowd=8
        )
    expected = [
        (*sorted(map(template.format, pair)), distance)
        for *pair, distance in brute_force_close_pairs(numbers)
    ]
    assert_same_rows(df.collect(), expected)
    assert spy.call_args.args[0].count() <= 7 * len(numbers)


def test_signature_count_is_below_character_count_for_20k_numbered_names(spark):
    prefix = "the royal infirmary of the northern counties no. "
    names_df = spark.range(1, 20_001).selectExpr(f"concat('{prefix}', id)")
    with patch("sitebeacon.operators.edit_distance._meeting", wraps=_meeting) as spy:
        find_pairs_within_two_edits(names_df)
    cheap_count, exhaustive_count = (
        call.args[0].count() for call in spy.call_args_list
    )
    assert (
        exhaustive_count <= 16 * 20_000
    ), "five digits allow sixteen ways to delete up to two"
    assert cheap_count + exhaustive_count <= len(prefix) * 20_000


@pytest.mark.parametrize("tables", ["tiny_tables", "messy_tables"])
def test_facility_name_pairs_match_brute_force(spark, request, tables):
    source = request.getfixturevalue(tables)
    names = (
        connect_duckdb(source)
        .sql("SELECT facility_name FROM site_master WHERE facility_name IS NOT NULL")
        .fetchall()
    )
    expected = brute_force_close_pairs(
        filter(None, (name.lstrip("!/ ").lower() for (name,) in names))
    )
    assert expected
    assert_same_rows(facility_name_matches(spark, source).collect(), expected)
