from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sitebeacon.functions import rag
from sitebeacon.functions.dates import (
    last_completed_month,
    get_month_ends,
    month_number,
    month_start,
    count_weekdays_between,
)
from sitebeacon.functions.text import (
    clean_site_name,
    decode,
    format_full_name,
    format_last_first,
)
from tests.support import day, create_df


def evaluate(spark, expression, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        result
        for (result,) in create_df(spark, rows, schema).select(expression).collect()
    ]


def test_count_weekdays_between_matches_brute_force(spark):
    starts = [
        base + timedelta(offset)
        for base in (date(1899, 12, 27), date(2024, 2, 24))
        for offset in range(7)
    ]
    pairs = [
        (start, start + timedelta(length))
        for start in starts
        for length in (*range(-9, 16), 50_000)
    ]
    counts = [
        sum((start + timedelta(n)).weekday() < 5 for n in range((end - start).days + 1))
        for start, end in pairs
    ]
    assert (
        evaluate(spark, count_weekdays_between("a", "b"), "a date, b date", pairs)
        == counts
    )


def test_count_weekdays_between_propagates_nulls(spark):
    pairs = [(None, day("2025-06-30")), (day("2025-06-30"), None)]
    assert evaluate(
        spark, count_weekdays_between("a", "b"), "a date, b date", pairs
    ) == [None, None]


def test_month_boundaries(spark):
    dates = [day("2024-02-28"), day("2024-02-29"), day("2025-01-01")]
    current = month_start(month_number("d"))
    last_completed = month_start(last_completed_month("d"))
    assert evaluate(spark, current, "d date", dates) == [
        day("2024-02-01"),
        day("2024-02-01"),
        day("2025-01-01"),
    ]
    assert evaluate(spark, last_completed, "d date", dates) == [
        day("2024-01-01"),
        day("2024-02-01"),
        day("2024-12-01"),
    ]
    assert get_month_ends(day("2023-12-31"), day("2024-03-30")) == [
        day("2023-12-31"),
        day("2024-01-31"),
        day("2024-02-29"),
    ]


NAN = float("nan")


@pytest.mark.parametrize(
    ("ladder", "expected"),
    [
        (
            rag.change_order_rag,
            {"GREEN": [None, -5, 59], "AMBER": [60, 120], "RED": [121]},
        ),
        (
            rag.payment_rag,
            {
                "RAW": [0, 3],
                "AMBER": [4, 7],
                "GREEN": [8, 10],
                None: [-1, 3.5, 7.5, 11, NAN, None],
            },
        ),
        (
            rag.query_aging_rag,
            {"GREEN": [0, 10], "AMBER": [10.01, 20], "RED": [20.01], None: [None]},
        ),
        (
            rag.data_entry_rag,
            {"GREEN": [7.9], "AMBER": [8, 29], "RED": [30], None: [29.5, NAN, None]},
        ),
    ],
)
def test_rag_thresholds(spark, ladder, expected):
    values = [
        value if value is None else float(value)
        for band in expected.values()
        for value in band
    ]
    statuses = [status for status, band in expected.items() for _ in band]
    assert evaluate(spark, ladder(F.col("x")), "x double", values) == statuses


def test_report_aging_thresholds(spark):
    cases = {
        (19, 24.9): "AMBER",
        (20, 1.0): "RED",
        (11, 25.0): "RED",
        (20, None): "RED",
        (19, None): None,
    }
    status = rag.report_aging_rag(F.col("age"), F.col("share"))
    assert evaluate(spark, status, "age int, share double", cases) == list(
        cases.values()
    )


def test_colour_parsing_ignores_case_but_not_whitespace(spark):
    labels = {
        "green": "GREEN",
        "aMBER": "AMBER",
        "Red": "RED",
        "Green ": None,
        "Yellow": None,
        None: None,
    }
    assert evaluate(
        spark, rag.severity_to_colour(rag.colour_to_severity("x")), "x string", labels
    ) == list(labels.values())


def test_clean_site_name_strips_only_leading_markers_and_spaces(spark):
    names = {
        "! /A / b! ": "A / b! ",
        "!-A": "-A",
        "(old) A": "(old) A",
        " \tA": "\tA",
        "/": "",
        None: None,
    }
    assert evaluate(spark, clean_site_name("x"), "x string", names) == list(
        names.values()
    )


def test_person_name_formatting(spark):
    # Synthetic names.
    names = [("Ina", "Volt"), (None, "Volt"), ("", "Volt"), ("Ina", None)]
    schema = "a string, b string"
    assert evaluate(spark, format_last_first("a", "b"), schema, names) == [
        "Volt, Ina",
        "Volt",
        "Volt, ",
        None,
    ]
    assert evaluate(spark, format_full_name("a", "b"), schema, names) == [
        "Ina Volt",
        None,
        " Volt",
        None,
    ]


def test_decode_treats_special_characters_as_literals(spark):
    mapping = {"it's": "a\\n", "%": "'"}
    assert evaluate(
        spark, decode("x", mapping), "x string", ["it's", "%", "other", None]
    ) == ["a\\n", "'", None, None]
