"""History of the RAG ratings that managers assigned to their plans' KPIs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.functions.rag import severity_to_colour, colour_to_severity
from sitebeacon.functions.text import decode
from sitebeacon.operators.skew import skew_aware_join, broadcast_if_small
from sitebeacon.operators.timelines import (
    as_of_join,
    build_validity_periods,
    build_timeline,
)
from sitebeacon.plans.kpi_catalog import COMMENT_FIELDS
from sitebeacon.sources.reader import Source, read_source

PLAN_KPI_KEYS = ["structure_code", "alt_structure"]


@command
def kpi_colour_periods(
    spark: SparkSession, source: Source, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Build colour validity periods per plan and KPI. The open-ended period is measured up to `as_of`."""
    duration_days = F.datediff(
        F.coalesce(F.to_date("valid_to"), F.lit(as_of)), "valid_from"
    )
    return build_validity_periods(
        read_ratings(spark, source), PLAN_KPI_KEYS, "action_date", "severity"
    ).select(
        *PLAN_KPI_KEYS,
        "valid_from",
        "valid_to",
        severity_to_colour("severity").alias("colour"),
        F.col("instants").alias("ratings"),
        F.greatest(duration_days, F.lit(0)).alias("duration_days"),
    )


@command
def kpi_colour_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency and mean duration of each KPI's colour transitions between consecutive plan reviews.

    Includes self-transitions, where the colour is unchanged.
    """
    from_colour_window = Window.partitionBy("alt_structure", "previous_value")
    return (
        build_timeline(
            read_ratings(spark, source), PLAN_KPI_KEYS, "action_date", "severity"
        )
        .filter("previous_value IS NOT NULL")
        .groupBy("alt_structure", "previous_value", "severity")
        .agg(
            F.count("*").alias("transitions"),
            F.expr("avg(datediff(action_date, previous_time)) AS mean_days"),
        )
        .select(
            "alt_structure",
            severity_to_colour("previous_value").alias("from_colour"),
            severity_to_colour("severity").alias("to_colour"),
            "transitions",
            (
                F.col("transitions") / F.sum("transitions").over(from_colour_window)
            ).alias("share"),
            "mean_days",
        )
    )


@command
def comment_colour_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Join each historical KPI comment to the colour in effect when it was written."""
    comments = (
        read_source(spark, source, "long_text")
        .filter(F.col("key1").isin(*COMMENT_FIELDS.values()))
        .filter("key2 IS NOT NULL AND last_updated_on IS NOT NULL")
        .select("key2", "key1", "last_updated_on")
    )
    ratings = (
        read_ratings(spark, source)
        .filter(F.col("alt_structure").isin(*COMMENT_FIELDS))
        .select(
            "structure_code",
            decode("alt_structure", COMMENT_FIELDS),
            "action_date",
            "severity",
        )
        .toDF(*comments.columns, "severity")
    )
    return as_of_join(
        comments, ratings, ["key2", "key1"], "last_updated_on", "severity"
    ).select(
        *comments.columns,
        severity_to_colour("severity").alias("colour"),
        F.col("value_since").alias("rated_at"),
    )


def read_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's full attribute history and apply `extract_ratings`."""
    colour_codes = get_colour_codes(read_source(spark, source, "plan_structure"))
    return extract_ratings(
        read_source(spark, source, "attribute_history"), colour_codes
    )


def get_colour_codes(plan_structure: DataFrame) -> DataFrame:
    """Build a lookup table from colour value codes to severities.

    The lookup has only a few rows while its source table grows with the plans, so Spark's file-size estimate cannot
    tell that it is small enough to broadcast.
    """
    codes = plan_structure.select(
        "structure_code", colour_to_severity("description")
    ).toDF("new_value", "severity")
    return broadcast_if_small(codes.filter("severity IS NOT NULL"))


def extract_ratings(attribute_history: DataFrame, colour_codes: DataFrame) -> DataFrame:
    """Extract plan, KPI, action_date and severity from history rows with a colour value and non-null keys and date.

    A timestamp may still have multiple ratings. The timeline operators keep the highest severity when they aggregate.
    """
    valid_history = attribute_history.filter(
        "structure_code IS NOT NULL AND alt_structure IS NOT NULL AND action_date IS NOT NULL"
    )
    return skew_aware_join(valid_history, colour_codes, ["new_value"]).select(
        *PLAN_KPI_KEYS, "action_date", "severity"
    )
