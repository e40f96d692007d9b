"""Streaming jobs that process visit report versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.functions.dates import explode_range
from sitebeacon.ingest.report_versions import REPORT_ID, upsert_reports
from sitebeacon.plans.site_lookups import VISIT
from sitebeacon.sources.keyed_table import KeyedTable
from sitebeacon.sources.schemas import source_ddl
from sitebeacon.sources.warehouse import Table, Warehouse
from sitebeacon.streaming.runtime import (
    DEFAULT_BATCHES,
    drop_repeats,
    read_stream,
    run_stream,
)

STREAMED_REPORTS = Table("visit_reports_streamed", source_ddl("visit_reports"))
REPORT_STATES = Table("report_states", "project_code string, open_since timestamp_ntz")
OPEN_REPORTS = Table(
    "open_reports",
    "project_code string, reports bigint, open_reports bigint, oldest_open_end timestamp_ntz",
)
VISIT_REPORT_MATCHES = Table(
    "visit_report_matches",
    """
    project_id string, int_site_id string, visit_id string, planned_at timestamp_ntz, completed_at timestamp_ntz,
    days_to_report int
    """,
)


@command
def stream_open_reports(
    spark: SparkSession,
    source: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the count of open visit reports per project.

    A new version can close a report, reopen it or move it to another project, and a running aggregate cannot
    retract the oldest open report. Reports are therefore counted by project and, while open, by visit end time.
    A change decrements the old count and increments the new one, and only the affected projects are re-aggregated.
    """
    warehouse = Warehouse.fed_by(spark, source, ["visit_reports"], output_dir)
    reports = KeyedTable(warehouse, STREAMED_REPORTS, [REPORT_ID])
    states, totals = (
        KeyedTable(warehouse, table, ["project_code"])
        for table in (REPORT_STATES, OPEN_REPORTS)
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        changes = upsert_reports(reports, batch, label)
        open_since = F.when(F.isnull("mvr_completion_date"), F.col("visit_end_date"))
        states.add(changes.withColumn("open_since", open_since), label)
        counts = (
            states.read_counted(changes)
            .groupBy("project_code")
            .agg(
                F.sum("copies").alias("reports"),
                F.expr("sum(IF(open_since IS NULL, 0, copies)) AS open_reports"),
                F.min("open_since").alias("oldest_open_end"),
            )
        )
        totals.merge(changes, lambda *_: counts, label)

    run_stream(
        warehouse,
        OPEN_REPORTS,
        read_stream(warehouse, source, "visit_reports", batches),
        process_batch,
    )
    return totals.read()


@command
def stream_visit_report_match(
    spark: SparkSession,
    source: str,
    *,
    days_before: int = 30,
    days_after: int = 90,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Join planned visits to their completed reports, regardless of arrival order.

    The report must be completed between `days_before` days before and `days_after` days after the planned time,
    inclusive. The join key includes a date bucket as wide as that range, so each row is stored with and compared
    to only rows that are close in time.
    """
    warehouse = Warehouse.fed_by(
        spark, source, ["site_facts", "visit_reports"], output_dir
    )

    def to_date_bucket(day: Column | str) -> Column:
        return F.floor(F.unix_date(F.to_date(day)) / (days_before + days_after + 1))

    first_bucket = to_date_bucket(F.date_sub("completed_at", days_after))
    last_bucket = to_date_bucket(F.date_add("completed_at", days_before))
    planned_visits = (
        read_stream(warehouse, source, "site_facts", batches)
        .filter("feed = 'VISIT'")
        .selectExpr(*VISIT, "event_date AS planned_at")
        .dropna()
        .transform(drop_repeats)
        .withColumn("stretch", to_date_bucket("planned_at"))
    )
    completed_reports = (
        read_stream(warehouse, source, "visit_reports", batches)
        .select("project_code", "int_site_id", REPORT_ID, "mvr_completion_date")
        .toDF(*VISIT, "completed_at")
        .dropna()
        .transform(drop_repeats)
        .withColumn("stretch", explode_range(first_bucket, last_bucket))
    )
    matches = (
        planned_visits.join(completed_reports, [*VISIT, "stretch"])
        .filter(
            f"completed_at - planned_at BETWEEN INTERVAL {-days_before} DAYS AND INTERVAL {days_after} DAYS"
        )
        .withColumn("days_to_report", F.datediff("completed_at", "planned_at"))
    )

    def append_batch(new_matches: DataFrame, label: str) -> None:
        warehouse.append(VISIT_REPORT_MATCHES, new_matches, label)

    run_stream(warehouse, VISIT_REPORT_MATCHES, matches, append_batch)
    return warehouse.read(VISIT_REPORT_MATCHES)
