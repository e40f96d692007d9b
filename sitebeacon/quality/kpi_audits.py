"""Audits of records that the KPI tables silently drop or duplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.functions.rag import severity_to_colour, colour_to_severity
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.plans.computed_kpis import IS_AGED_QUERY
from sitebeacon.plans.reported_kpis import (
    REPORTED_ATTRIBUTES,
    get_latest_reported_values,
    map_plans_to_projects,
    get_master_projects,
)
from sitebeacon.sources.reader import Source, read_source


@command
def kpi_plan_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each plan's ratings reach the reported KPI tables and, if not, why they are dropped.

    The `outcome` is the first that applies: 'unknown_plan' if the rated code is not a plan, 'never_rated' if there
    is no dated rating, 'no_kpi_rated' if no rated attribute is both listed and reported as a KPI, 'no_project',
    'unmapped', 'repeated' if multiple masters duplicate the project's rows, and otherwise 'reported'.
    """
    plan_structure = read_source(spark, source, "plan_structure")
    kpis = plan_structure.filter(F.col("structure_code").isin(*REPORTED_ATTRIBUTES))
    kpis = kpis.selectExpr(
        "structure_code AS alt_structure", "true AS is_kpi"
    ).distinct()
    rating_stats = (
        read_source(spark, source, "attribute_history")
        .filter("structure_code IS NOT NULL AND action_date IS NOT NULL")
        .join(F.broadcast(kpis), "alt_structure", "left")
        .groupBy("structure_code")
        .agg(
            F.count("*").alias("ratings"),
            F.count("is_kpi").alias("kpi_ratings"),
            F.max("action_date").alias("last_rated"),
        )
    )
    plans = map_plans_to_projects(plan_structure).withColumn("is_plan", F.lit(True))
    masters = get_master_projects(read_source(spark, source, "project_mapping"))
    master_counts = masters.groupBy("project_code").agg(F.count("*").alias("masters"))
    outcome_expr = """
        CASE WHEN is_plan IS NULL THEN 'unknown_plan' WHEN ratings = 0 THEN 'never_rated'
             WHEN kpi_ratings = 0 THEN 'no_kpi_rated'
             WHEN project_code IS NULL THEN 'no_project' WHEN masters = 0 THEN 'unmapped'
             WHEN masters > 1 THEN 'repeated' ELSE 'reported' END AS outcome
    """
    return (
        skew_aware_join(
            plans.join(rating_stats, "structure_code", "full"),
            master_counts,
            ["project_code"],
            "left",
        )
        .fillna(0, ["ratings", "kpi_ratings", "masters"])
        .selectExpr(
            "structure_code",
            "project_code",
            "ratings",
            "kpi_ratings",
            "last_rated",
            "masters",
            outcome_expr,
        )
    )


@command
def conflicting_kpi_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Find project KPIs whose latest ratings have conflicting RAG colours.

    The `cause` is 'tied_ratings' if all ratings share a timestamp, and 'several_plans' if an older rating is
    still the latest for another of the project's plans.
    """
    return (
        get_latest_reported_values(spark, source)
        .withColumn("severity", colour_to_severity("event_value"))
        .filter("severity IS NOT NULL")
        .groupBy("project_code", "alt_structure", "event_type")
        .agg(
            severity_to_colour(F.min("severity")).alias("best_colour"),
            severity_to_colour(F.max("severity")).alias("worst_colour"),
            F.max("event_date").alias("last_rated"),
            F.expr(
                "IF(min(event_date) = max(event_date), 'tied_ratings', 'several_plans') AS cause"
            ),
        )
        .filter("best_colour <> worst_colour")
    )


@command
def aged_query_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the counts behind each project's query aging KPI, with a reason for any unrated project."""
    reason_expr = f"""
        CASE WHEN project_id IS NULL THEN 'no_project' WHEN count(query_id) = 0 THEN 'no_query_ids'
             WHEN count_if({IS_AGED_QUERY}) = 0 THEN 'nothing_aged' END AS unrated_because
    """
    return (
        read_source(spark, source, "data_queries")
        .groupBy("project_id")
        .agg(
            F.expr("count(query_id) AS queries"),
            F.expr(f"count(query_id) FILTER (WHERE {IS_AGED_QUERY}) AS aged"),
            F.expr("count_if(query_id IS NULL) AS rows_without_id"),
            F.expr(reason_expr),
        )
    )
