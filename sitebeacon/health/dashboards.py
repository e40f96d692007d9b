"""Views of the latest reported KPIs for portfolio reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.functions.rag import RED, severity_to_colour, colour_to_severity
from sitebeacon.plans.reported_kpis import (
    build_commented_kpis,
    build_uncommented_kpis,
    is_in_kpi_group,
    kpi_latest_values,
)
from sitebeacon.sources.reader import Source

_MATRIX_GROUPS = ("OVERALL", "SCHEDULE", "QUALITY", "RESOURCE", "BUDGET")


@command
def project_kpi_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per project with its worst reported colour in each KPI group, including budget."""
    worst_colour_exprs = [
        severity_to_colour(
            F.max(F.when(is_in_kpi_group(group), F.col("severity")))
        ).alias(f"{group.lower()}_rag")
        for group in _MATRIX_GROUPS
    ]
    return (
        build_uncommented_kpis(spark, source)
        .withColumn("severity", colour_to_severity("event_value"))
        .groupBy("project_code")
        .agg(
            *worst_colour_exprs,
            F.expr(
                f"count(DISTINCT IF(severity = {RED}, event_type, NULL)) AS red_kpis"
            ),
            F.max("event_date").alias("last_rated"),
        )
    )


@command
def master_project_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the latest colours of direct child projects to the worst per master project and attribute."""
    return (
        kpi_latest_values(spark, source)
        .withColumn("severity", colour_to_severity("event_value"))
        .filter("master_proj_id IS NOT NULL AND severity IS NOT NULL")
        .groupBy("master_proj_id", "alt_structure", "project_code")
        .agg(
            F.max("severity").alias("severity"), F.max("event_date").alias("event_date")
        )
        .groupBy("master_proj_id", "alt_structure")
        .agg(
            severity_to_colour(F.max("severity")).alias("worst_colour"),
            F.count("*").alias("projects"),
            F.expr(f"count_if(severity = {RED}) AS red_projects"),
            F.max("event_date").alias("last_rated"),
        )
    )


@command
def unexplained_red_kpis(
    spark: SparkSession, source: Source, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Find red KPIs whose latest comment is missing, blank, or dated before the day of the rating."""
    is_non_blank = F.col("comments").rlike(r"[^ \t\r\n]")
    reason_sql = """
        CASE WHEN commented_at IS NULL THEN 'no_comment'
             WHEN to_date(commented_at) < to_date(rated_at) THEN 'stale_comment' END AS reason
    """
    return (
        build_commented_kpis(spark, source)
        .filter(colour_to_severity("event_value") == RED)
        .groupBy("project_code", "event_type")
        .agg(
            F.max("event_date").alias("rated_at"),
            F.max(F.when(is_non_blank, F.col("comments_updated"))).alias(
                "commented_at"
            ),
        )
        .selectExpr("*", reason_sql)
        .filter("reason IS NOT NULL")
        .withColumn("days_since_rating", F.datediff(F.lit(as_of), "rated_at"))
    )
