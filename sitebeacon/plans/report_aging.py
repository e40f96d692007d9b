"""Monitoring visit report (MVR) aging tables and per-project RAG statuses, derived from the site detail."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.functions.dates import midnight, count_weekdays_between
from sitebeacon.functions.rag import report_aging_rag
from sitebeacon.plans.site_detail import (
    DETAIL_SOURCES,
    IS_OPEN_REPORT,
    SITE_DETAIL,
    VISIT_TYPES,
    build_site_detail,
    list_open_reports,
    count_open_report_rows,
)
from sitebeacon.sources.reader import Source, read_loads_in_splits
from sitebeacon.sources.warehouse import Table, Warehouse

# Maximum weekdays a report may stay open. Monitoring contacts have a lower limit than other visit types.
CONTACT_TYPE = "SMC"
CONTACT_LIMIT = 7
VISIT_LIMIT = 10

MVR_AGING = Table(
    "mvr_aging",
    "project_id string, event_type string, visit_id string, mvr_aging bigint, last_process_date timestamp_ntz",
)
MVRS_OUTSTANDING = Table(
    "mvrs_outstanding", "project_id string, event_type string, mvrs_outstanding bigint"
)
MVRS_OVERDUE = Table(
    "mvrs_overdue", "project_id string, event_type string, mvrs_overdue bigint"
)
MVR_AGING_KPI = Table(
    "mvr_aging_kpi",
    "project_id string, kpi_rag string, value double, last_processed_date timestamp_ntz",
)
MVR_AGING_KPI_WITHOUT_VALUE = Table(
    "mvr_aging_kpi",
    "project_id string, kpi_rag string, last_processed_date timestamp_ntz",
)

_BACKLOG_KEYS = ["project_id", "event_type"]


@command
def mvr_aging(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish table mvr_aging: the age in business days of every open visit report."""
    warehouse = Warehouse.fed_by(spark, source, DETAIL_SOURCES, output_dir)
    aging = age_open_reports(
        list_open_reports(spark, source, processed_date), as_of, processed_date
    )
    return warehouse.replace(MVR_AGING, aging)


@command
def mvrs_outstanding(
    spark: SparkSession,
    source: Source,
    *,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish table mvrs_outstanding: the number of open visit reports per project and visit type."""
    warehouse = Warehouse.fed_by(spark, source, DETAIL_SOURCES, output_dir)
    outstanding = count_outstanding(
        count_open_report_rows(spark, source, processed_date)
    )
    return warehouse.replace(MVRS_OUTSTANDING, outstanding)


@command
def mvrs_overdue(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish table mvrs_overdue: the number of overdue visit reports per project and visit type."""
    warehouse = Warehouse.fed_by(spark, source, DETAIL_SOURCES, output_dir)
    aging = age_open_reports(
        list_open_reports(spark, source, processed_date), as_of, processed_date
    )
    return warehouse.replace(MVRS_OVERDUE, count_overdue(aging))


@command
def mvr_aging_kpi(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
    without_value: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the site detail, the three aging tables and mvr_aging_kpi, which rates projects red or amber.

    Each table is built from its published upstream tables. `without_value` selects the legacy mvr_aging_kpi schema.
    """
    warehouse = Warehouse.fed_by(spark, source, DETAIL_SOURCES, output_dir)
    facts = read_loads_in_splits(spark, source, [processed_date])
    detail = warehouse.replace(SITE_DETAIL, build_site_detail(spark, source, facts))
    open_reports = extract_open_reports(detail)
    aging = warehouse.replace(
        MVR_AGING, age_open_reports(open_reports, as_of, processed_date)
    )
    outstanding = warehouse.replace(MVRS_OUTSTANDING, count_outstanding(open_reports))
    warehouse.replace(MVRS_OVERDUE, count_overdue(aging))
    kpi_table = MVR_AGING_KPI_WITHOUT_VALUE if without_value else MVR_AGING_KPI
    return warehouse.replace(
        kpi_table, rate_report_aging(aging, outstanding, processed_date)
    )


def age_open_reports(
    open_reports: DataFrame, as_of: date, processed_date: date
) -> DataFrame:
    """Compute each open report's age in weekdays, from its visit end date through `as_of`.

    If a visit has several distinct end times, their ages are summed. Visits less than one weekday old are
    excluded.
    """
    return (
        filter_known_visit_types(open_reports)
        .select(*_BACKLOG_KEYS, "visit_id", "visit_end_date")
        .distinct()
        .groupBy(*_BACKLOG_KEYS, "visit_id")
        .agg(
            F.sum(count_weekdays_between("visit_end_date", F.lit(as_of))).alias(
                "mvr_aging"
            )
        )
        .filter("mvr_aging > 0")
        .withColumn("last_process_date", midnight(processed_date))
    )


def count_outstanding(open_reports: DataFrame) -> DataFrame:
    """Count open site detail rows with a non-null visit_id per project and visit type, including duplicate visits."""
    outstanding_count = F.expr(
        "sum(IF(visit_id IS NULL, 0, detail_rows)) AS mvrs_outstanding"
    )
    return (
        filter_known_visit_types(open_reports)
        .groupBy(*_BACKLOG_KEYS)
        .agg(outstanding_count)
    )


def count_overdue(aging: DataFrame) -> DataFrame:
    """Count reports past their age limit per project and visit type, with the maximum age as `oldest`."""
    return (
        aging.filter(
            f"mvr_aging > IF(event_type = '{CONTACT_TYPE}', {CONTACT_LIMIT}, {VISIT_LIMIT})"
        )
        .groupBy(*_BACKLOG_KEYS)
        .agg(F.count("*").alias("mvrs_overdue"), F.max("mvr_aging").alias("oldest"))
    )


def rate_report_aging(
    aging: DataFrame, outstanding: DataFrame, processed_date: date
) -> DataFrame:
    """Return a RAG status for each project and visit type with overdue reports.

    Within a project, visit types with the same overdue and outstanding counts are merged into one row.
    """
    overdue_percent = F.expr("try_divide(100 * mvrs_overdue, mvrs_outstanding)")
    return (
        count_overdue(aging)
        .join(outstanding, _BACKLOG_KEYS)
        .groupBy("project_id", "mvrs_overdue", "mvrs_outstanding")
        .agg(F.max("oldest").alias("oldest"))
        .select(
            "project_id",
            report_aging_rag(F.col("oldest"), overdue_percent).alias("kpi_rag"),
            F.expr("CAST(NULL AS double) AS value"),
            midnight(processed_date).alias("last_processed_date"),
        )
    )


def extract_open_reports(detail: DataFrame) -> DataFrame:
    """Select the open reports from a site detail table, matching the output format of `count_open_report_rows`."""
    return detail.filter(IS_OPEN_REPORT).selectExpr(
        *_BACKLOG_KEYS, "visit_id", "visit_end_date", "1L AS detail_rows"
    )


def filter_known_visit_types(open_reports: DataFrame) -> DataFrame:
    """Filter open reports to the five visit types included in the aging tables."""
    return open_reports.filter(F.col("event_type").isin(*VISIT_TYPES.values()))
