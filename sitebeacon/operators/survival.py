"""Kaplan-Meier estimation of time to completion from right-censored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_survival_curve(
    cases: DataFrame, keys: Sequence[str], duration_column: str, event_column: str
) -> DataFrame:
    """Compute the `at_risk` and `completed` counts and survival probability (`still_open`) per key and duration.

    Durations are whole days. The windows process one row per observed duration rather than one per case.
    """
    shortest_first = Window.partitionBy(*keys).orderBy(duration_column)
    longest_first = Window.partitionBy(*keys).orderBy(F.desc(duration_column))
    return (
        cases.groupBy(*keys, duration_column)
        .agg(F.count("*").alias("leaving"), F.count_if(event_column).alias("completed"))
        .select(
            *keys,
            duration_column,
            F.sum("leaving").over(longest_first).alias("at_risk"),
            "completed"
        )
        .withColumn(
            "still_open",
            F.product(F.expr("1 - completed / at_risk")).over(shortest_first),
        )
    )
