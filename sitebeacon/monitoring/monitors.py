"""Workload and scheduling conflicts of site monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.functions.text import format_full_name
from sitebeacon.ingest.report_versions import REPORT_ID, read_current_reports
from sitebeacon.operators.overlaps import find_conflicting_intervals
from sitebeacon.sources.reader import Source, read_source

MONITOR = "visit_monitoring_cra"

# Days on site is a free-text field. Valid values have up to three digits, with optional decimals and space padding.
_VALID_DAYS_PATTERN = r"\A *[0-9]{1,3}(\.[0-9]+)? *\z"


@command
def monitor_monthly_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate visits, distinct sites, open reports and days on site by monitor and month."""
    monitor_names = (
        read_source(spark, source, "persons")
        .filter("person_role = 'RESOURCE'")
        .groupBy(F.col("person_id").alias(MONITOR))
        .agg(F.min(format_full_name("first_name", "last_name")).alias("monitor"))
    )
    aggregations = {
        "visits": "count(*)",
        "sites": "count(DISTINCT int_site_id)",
        "open_reports": "count_if(mvr_completion_date IS NULL)",
        "days_on_site": "coalesce(sum(days), 0D)",
        "unreadable_days": "count_if(days IS NULL)",
    }
    return (
        read_current_reports(
            spark,
            source,
            "int_site_id",
            "visit_start_date",
            "dos",
            "mvr_completion_date",
            MONITOR,
        )
        .filter(f"{MONITOR} IS NOT NULL AND visit_start_date IS NOT NULL")
        .withColumn(
            "days",
            F.when(
                F.col("dos").rlike(_VALID_DAYS_PATTERN),
                F.expr("try_cast(dos AS double)"),
            ),
        )
        .groupBy(MONITOR, F.trunc("visit_start_date", "month").alias("month_start"))
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()])
        .join(monitor_names, MONITOR, "left")
        .select(MONITOR, "month_start", "monitor", *aggregations)
    )


@command
def monitor_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find on-site visits that overlap an on-site visit by the same monitor at a different site.

    Each row includes the number of conflicting visits and their minimum ID. Visits that only share an endpoint
    do not conflict.
    """
    visits = (
        read_current_reports(
            spark,
            source,
            "int_site_id",
            "visit_mode",
            "visit_start_date",
            "visit_end_date",
            MONITOR,
        )
        .filter(
            f"visit_mode LIKE 'On-site%' AND {MONITOR} IS NOT NULL AND int_site_id IS NOT NULL"
        )
        .filter("visit_start_date < visit_end_date")
    )
    return find_conflicting_intervals(
        visits,
        key=REPORT_ID,
        owner=MONITOR,
        place="int_site_id",
        start="visit_start_date",
        end="visit_end_date",
    )
