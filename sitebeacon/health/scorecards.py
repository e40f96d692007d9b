"""Project scorecards of computed KPIs, and their reconciliation with manager-reported KPIs."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.functions.rag import RED, severity_to_colour, colour_to_severity
from sitebeacon.plans.computed_kpis import (
    rate_change_orders,
    rate_data_entry,
    rate_payments,
    rate_query_aging,
)
from sitebeacon.plans.report_aging import (
    age_open_reports,
    count_outstanding,
    rate_report_aging,
)
from sitebeacon.plans.reported_kpis import build_uncommented_kpis
from sitebeacon.plans.site_detail import SITE_DETAIL, count_open_report_rows
from sitebeacon.sources.reader import Source, read_source
from sitebeacon.sources.workspace import materialize

# Maps each computed KPI's scorecard column to the name under which managers report the same KPI.
COMPUTED_KPIS = {
    "mvr_rag": "Monitoring Visit Reports Aging",
    "change_order_rag": "Change Order Status",
    "payments_rag": "Investigator Payments",
    "query_rag": "Query Aging",
    "data_entry_rag": "Site Data Entry",
}


@command
def project_health_scorecard(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
) -> DataFrame:
    """Return one row per project with its worst status in each of the five computed KPIs, and overall."""
    max_severity_sql = {
        column: f"max(severity) FILTER (WHERE event_type = '{name}')"
        for column, name in COMPUTED_KPIS.items()
    }
    return (
        compute_kpi_statuses(spark, source, as_of, processed_date)
        .groupBy("project_id")
        .agg(
            *[
                severity_to_colour(F.expr(severity)).alias(column)
                for column, severity in max_severity_sql.items()
            ],
            severity_to_colour(F.max("severity")).alias("overall_rag"),
            F.expr(
                " + ".join(
                    f"int({severity} <=> {RED})"
                    for severity in max_severity_sql.values()
                )
            ).alias("red_kpis"),
        )
    )


@command
def kpi_reported_vs_computed(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
) -> DataFrame:
    """Compare the manager-reported colour with the one computed from operational data, per project and KPI."""
    computed = compute_kpi_statuses(
        spark, source, as_of, processed_date
    ).withColumnRenamed("severity", "computed")
    reported = (
        build_uncommented_kpis(spark, source)
        .filter(F.col("event_type").isin(*COMPUTED_KPIS.values()))
        .select(
            _normalise_project_id("project_code"),
            "event_type",
            colour_to_severity("event_value"),
        )
        .toDF("project_id", "event_type", "reported")
    )
    verdict_sql = """
        CASE WHEN reported IS NULL THEN 'not_reported' WHEN computed IS NULL THEN 'not_computed'
             WHEN reported < computed THEN 'reported_better' WHEN reported > computed THEN 'reported_worse'
             ELSE 'agrees' END AS verdict
    """
    return (
        computed.unionByName(reported, allowMissingColumns=True)
        .groupBy("project_id", "event_type")
        .agg(F.max("reported").alias("reported"), F.max("computed").alias("computed"))
        .filter("reported IS NOT NULL OR computed IS NOT NULL")
        .selectExpr("*", verdict_sql)
        .withColumns(
            {column: severity_to_colour(column) for column in ("reported", "computed")}
        )
    )


def compute_kpi_statuses(
    spark: SparkSession, source: Source, as_of: date, processed_date: date
) -> DataFrame:
    """Union the five computed KPIs as (project_id, event_type, severity) so they can be aggregated without joins."""
    open_reports = materialize(count_open_report_rows(spark, source, processed_date))
    aging = age_open_reports(open_reports, as_of, processed_date)
    scorecards = read_source(spark, source, "scorecards")
    kpis = {
        "mvr_rag": rate_report_aging(
            aging, count_outstanding(open_reports), processed_date
        ),
        "change_order_rag": rate_change_orders(
            read_source(spark, source, "project_contracts"), as_of, processed_date
        ),
        "payments_rag": rate_payments(scorecards, processed_date).withColumnRenamed(
            "project_number", "project_id"
        ),
        "query_rag": rate_query_aging(
            read_source(spark, source, "data_queries"), processed_date
        ),
        "data_entry_rag": rate_data_entry(scorecards, processed_date),
    }
    statuses = [
        kpi_df.selectExpr(
            "project_id", f"'{COMPUTED_KPIS[column]}' AS event_type", "kpi_rag"
        )
        for column, kpi_df in kpis.items()
    ]
    return (
        reduce(DataFrame.union, statuses)
        .filter("project_id IS NOT NULL")
        .select(
            _normalise_project_id("project_id"),
            "event_type",
            F.when(F.expr("kpi_rag = 'RAW'"), RED)
            .otherwise(colour_to_severity("kpi_rag"))
            .alias("severity"),
        )
    )


def _normalise_project_id(column: str) -> Column:
    """Truncate a project id to match the site detail table, since the report aging KPI only has truncated ids."""
    return F.expr(SITE_DETAIL.stored_form("project_id", column))
