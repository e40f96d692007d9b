"""Reconcile the site detail with its source rows, its replica and the actual report backlog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.ingest.report_versions import read_current_reports
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.plans.report_aging import filter_known_visit_types
from sitebeacon.plans.site_detail import (
    SITE_DETAIL,
    build_milestone_detail,
    build_replica,
    is_from_known_system,
    count_open_report_rows,
)
from sitebeacon.plans.site_lookups import SITE_KEYS
from sitebeacon.sources.reader import Source, is_in_loads, read_load, read_source

# Maps each replica reconciliation flag to the column it compares.
_COMPARED_COLUMNS = {
    "number_differs": "sponsor_ref_site_nbr",
    "investigator_differs": "pi_name",
    "name_differs": "site_name",
}


@command
def site_row_reconciliation(
    spark: SparkSession, source: Source, *, processed_date: date = RUN_DATE
) -> DataFrame:
    """Count the source rows that the site detail keeps, and those it drops by reason, per project and feed.

    Facts are pre-aggregated per site, so only the counts are joined to the site history.
    """
    in_load = is_in_loads([processed_date]).eqNullSafe(True)
    is_unknown_system_visit = F.expr("feed = 'VISIT'") & ~is_from_known_system()
    site_counts = (
        read_source(spark, source, "site_facts")
        .groupBy(*SITE_KEYS, "feed")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if(~in_load).alias("other_load"),
            F.count_if(in_load & is_unknown_system_visit).alias("other_source"),
        )
        .selectExpr("*", "source_rows - other_load - other_source AS remaining")
    )
    known_sites = (
        read_source(spark, source, "site_history")
        .selectExpr("project_code AS project_id", "int_site_id", "true AS is_known")
        .distinct()
    )
    return (
        skew_aware_join(site_counts, known_sites, SITE_KEYS, "left")
        .groupBy("project_id", "feed")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("source_rows", "other_load", "other_source")
            ],
            F.expr("sum(IF(is_known, 0, remaining)) AS no_site"),
            F.expr("sum(IF(is_known, remaining, 0)) AS kept"),
        )
    )


@command
def replica_reconciliation(
    spark: SparkSession, source: Source, *, processed_date: date = RUN_DATE
) -> DataFrame:
    """Compare each site's numbers, investigators and names between the site detail and its replica.

    In both tables, a milestone's site attributes depend only on the site and the source system. Both are therefore
    built with the production code from one placeholder milestone per site and system.
    """
    milestones = read_load(spark, source, processed_date).filter("feed = 'EVENT'")
    key_columns = {*SITE_KEYS, "feed", "data_source"}
    placeholders = milestones.selectExpr(
        *[
            name if name in key_columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in milestones.dtypes
        ]
    ).distinct()

    def unpivot(df: DataFrame, is_replica: bool) -> DataFrame:
        stack_args = ", ".join(
            f"'{flag}', {column}" for flag, column in _COMPARED_COLUMNS.items()
        )
        return df.selectExpr(
            *SITE_KEYS,
            f"{is_replica} AS is_replica",
            f"stack(3, {stack_args}) AS (flag, value)",
        )

    detail = unpivot(
        build_milestone_detail(spark, source, placeholders), is_replica=False
    )
    replica = unpivot(
        build_replica(placeholders, read_source(spark, source, "site_master")),
        is_replica=True,
    )
    status_expr = """
        CASE WHEN NOT any(in_detail) THEN 'replica_only' WHEN any(in_detail <> in_replica) THEN 'different'
        ELSE 'same' END AS status
    """
    flag_exprs = [
        f"IF(any(in_detail), any(flag = '{flag}' AND in_detail <> in_replica), NULL) AS {flag}"
        for flag in _COMPARED_COLUMNS
    ]
    return (
        detail.union(replica)
        .groupBy(*SITE_KEYS, "flag", "value")
        .agg(
            F.expr("any(NOT is_replica) AS in_detail"),
            F.expr("any(is_replica) AS in_replica"),
        )
        .groupBy(*SITE_KEYS)
        .agg(F.expr(status_expr), *map(F.expr, flag_exprs))
    )


@command
def mvr_outstanding_reconciliation(
    spark: SparkSession, source: Source, *, processed_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile each project's published count of outstanding reports with the number actually open.

    `really_open` = `published` - `repeated_rows` - `no_longer_open` + `not_shown`, where `published` counts site
    detail rows, `repeated_rows` the duplicate rows of a visit, `no_longer_open` the visits whose current version is
    not open for the project, and `not_shown` the open reports missing from the published count.
    """
    published_reports = filter_known_visit_types(
        count_open_report_rows(spark, source, processed_date)
    ).filter("visit_id IS NOT NULL")
    open_reports = (
        read_current_reports(
            spark, source, "project_code", "visit_end_date", "mvr_completion_date"
        )
        .filter(
            "project_code IS NOT NULL AND visit_end_date IS NOT NULL AND mvr_completion_date IS NULL"
        )
        .selectExpr(
            SITE_DETAIL.stored_form("project_id", "project_code"),
            SITE_DETAIL.stored_form("visit_id", "int_site_visit_id"),
            "0L AS detail_rows",
            "true AS is_open",
        )
    )
    return (
        open_reports.union(
            published_reports.selectExpr(
                "project_id", "visit_id", "detail_rows", "false"
            )
        )
        .groupBy("project_id", "visit_id")
        .agg(
            F.expr("sum(detail_rows) AS detail_rows"), F.expr("any(is_open) AS is_open")
        )
        .groupBy("project_id")
        .agg(
            F.expr("sum(detail_rows) AS published"),
            F.expr("sum(greatest(detail_rows - 1, 0)) AS repeated_rows"),
            F.expr("count_if(NOT is_open) AS no_longer_open"),
            F.expr("count_if(detail_rows = 0) AS not_shown"),
            F.expr("count_if(is_open) AS really_open"),
        )
    )
