"""Turnaround time metrics for visit reports.

Each job first aggregates reports by day or by duration. The input to its percentiles and windows is therefore
bounded by the number of calendar days, regardless of how many reports a project has.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.functions.dates import count_weekdays_between
from sitebeacon.ingest.report_versions import read_current_reports
from sitebeacon.operators.survival import compute_survival_curve
from sitebeacon.plans.report_aging import VISIT_LIMIT
from sitebeacon.sources.reader import Source


@command
def report_turnaround_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median and 90th percentile of report turnaround in business days, per project and quarter."""
    return (
        _compute_turnaround_times(spark, source)
        .groupBy(
            "project_code",
            F.trunc("visit_end_date", "quarter").alias("quarter_start"),
            "days",
        )
        .agg(F.count("*").alias("reports"))
        .groupBy("project_code", "quarter_start")
        .agg(
            F.sum("reports").alias("reports"),
            F.expr("percentile(days, array(0.5, 0.9), reports) AS quantiles"),
            F.max("days").alias("max_days"),
        )
        .selectExpr(
            "project_code",
            "quarter_start",
            "reports",
            "quantiles[0] AS median_days",
            "quantiles[1] AS p90_days",
            "max_days",
        )
    )


@command
def report_on_time_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each project's rolling 90-day on-time completion rate for every day on which it completed a report."""
    last_90_days = (
        Window.partitionBy("project_code").orderBy("day_number").rangeBetween(-89, 0)
    )
    return (
        _compute_turnaround_times(spark, source)
        .groupBy("project_code", F.to_date("mvr_completion_date").alias("completed_on"))
        .agg(
            F.count("*").alias("reports"),
            F.expr(f"count_if(days <= {VISIT_LIMIT}) AS on_time"),
        )
        .withColumn("day_number", F.unix_date("completed_on"))
        .select(
            "project_code",
            "completed_on",
            F.sum("reports").over(last_90_days).alias("reports_90d"),
            F.sum("on_time").over(last_90_days).alias("on_time_90d"),
        )
        .selectExpr("*", "on_time_90d / reports_90d AS on_time_share")
    )


@command
def report_completion_curve(
    spark: SparkSession, source: Source, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate the probability that a report is still open N calendar days after the visit, per visit mode.

    Reports that are open on `as_of` are right-censored at that date, so slow reports are not excluded from the
    estimate.
    """
    as_of_date = F.lit(as_of)
    completed_on = F.to_date("mvr_completion_date")
    durations = (
        read_current_reports(
            spark, source, "visit_mode", "visit_end_date", "mvr_completion_date"
        )
        .filter(F.to_date("visit_end_date") <= as_of_date)
        .filter("mvr_completion_date IS NULL OR mvr_completion_date >= visit_end_date")
        .select(
            "visit_mode",
            F.datediff(F.least(completed_on, as_of_date), "visit_end_date").alias(
                "duration_days"
            ),
            (completed_on <= as_of_date).alias("is_completed"),
        )
    )
    return compute_survival_curve(
        durations, ["visit_mode"], "duration_days", "is_completed"
    ).filter("completed > 0")


def _compute_turnaround_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed reports with `days`, the number of weekdays from visit end through report completion."""
    return (
        read_current_reports(
            spark, source, "project_code", "visit_end_date", "mvr_completion_date"
        )
        .filter("project_code IS NOT NULL AND mvr_completion_date >= visit_end_date")
        .withColumn(
            "days", count_weekdays_between("visit_end_date", "mvr_completion_date")
        )
    )
