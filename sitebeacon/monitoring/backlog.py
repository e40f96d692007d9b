"""Current and historical backlog of open visit reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import HISTORY_START, RUN_DATE
from sitebeacon.functions.dates import explode_range, count_weekdays_between
from sitebeacon.ingest.report_versions import REPORT_ID, read_current_reports
from sitebeacon.plans.report_aging import CONTACT_LIMIT, CONTACT_TYPE, VISIT_LIMIT
from sitebeacon.sources.reader import Source, read_load


@command
def mvr_backlog_history(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = HISTORY_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Count each project's open visit reports on every Monday from `first_day` through `last_day`.

    Each report is exploded to only the Mondays on which it was open, and rows are pre-aggregated before the shuffle.
    """
    first_monday = first_day + timedelta(days=-first_day.weekday() % 7)
    start = F.lit(first_monday)
    first_offset = F.greatest(
        F.ceil(F.datediff("visit_end_date", start) / 7).cast("int") * 7, F.lit(0)
    )
    last_offset = F.least(
        F.datediff("mvr_completion_date", start) - 1,
        F.lit((last_day - first_monday).days),
    )
    return (
        read_current_reports(
            spark, source, "project_code", "visit_end_date", "mvr_completion_date"
        )
        .filter("project_code IS NOT NULL AND visit_end_date IS NOT NULL")
        .withColumn("offset", explode_range(first_offset, last_offset, step=7))
        .withColumn("as_of", F.date_add(start, "offset"))
        .withColumn("age", count_weekdays_between("visit_end_date", "as_of"))
        .groupBy("project_code", "as_of")
        .agg(
            F.count("*").alias("open_reports"),
            F.expr("count_if(age > 10) AS over_10_days"),
            F.max("age").alias("max_age"),
        )
    )


@command
def mvr_overdue_worklist(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
    per_project: int = 10,
) -> DataFrame:
    """Return the most overdue visit reports for each project, with the responsible monitor.

    Spark also applies the limit before the window shuffle, so only a large project's top-ranked rows are shuffled.
    """
    open_reports = (
        read_current_reports(
            spark,
            source,
            "project_code",
            "visit_end_date",
            "mvr_completion_date",
            "visit_monitoring_cra",
        )
        .filter("project_code IS NOT NULL AND mvr_completion_date IS NULL")
        .withColumn("age", count_weekdays_between("visit_end_date", F.lit(as_of)))
    )
    priority_window = Window.partitionBy("project_code").orderBy(
        F.desc("days_over"), REPORT_ID
    )
    return (
        with_age_limit(open_reports, read_load(spark, source, processed_date))
        .selectExpr("*", "age - age_limit AS days_over")
        .filter("days_over > 0")
        .withColumn("priority", F.row_number().over(priority_window))
        .filter(F.col("priority") <= per_project)
        .select(
            "project_code",
            "priority",
            REPORT_ID,
            "visit_monitoring_cra",
            "age",
            "days_over",
        )
    )


@command
def open_report_stages(
    spark: SparkSession, source: Source, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Summarise open visit reports by project and workflow stage, with the weekdays spent in that stage.

    A report is 'not_started' from the visit's end, 'in_draft' from its creation (both waiting on the monitor), and
    'awaiting_approval' from its first draft. Visit end dates and report workflow dates after `as_of` are
    treated as null.
    """
    stage_sql = """
        CASE WHEN first_draft IS NOT NULL THEN 'awaiting_approval' WHEN mvr_created IS NOT NULL THEN 'in_draft'
             ELSE 'not_started' END AS stage
    """
    stage_date_cols = ["first_draft", "mvr_created", "visit_end_date"]
    dates_as_of = {
        c: F.when(F.to_date(c) <= as_of, F.col(c))
        for c in (*stage_date_cols, "mvr_completion_date")
    }
    return (
        read_current_reports(spark, source, "project_code", *dates_as_of)
        .withColumns(dates_as_of)
        .filter(
            "project_code IS NOT NULL AND visit_end_date IS NOT NULL AND mvr_completion_date IS NULL"
        )
        .withColumn(
            "waiting",
            count_weekdays_between(F.coalesce(*stage_date_cols), F.lit(as_of)),
        )
        .groupBy("project_code", F.expr(stage_sql))
        .agg(
            F.count("*").alias("reports"),
            F.avg("waiting").alias("mean_days"),
            F.max("waiting").alias("max_days"),
        )
    )


def with_age_limit(reports: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `age_limit` to each current report, using the shorter limit if `facts` lists its visit as a contact."""
    contacts = (
        facts.filter(f"feed = 'VISIT' AND event_type = '{CONTACT_TYPE}'")
        .selectExpr(f"visit_id AS {REPORT_ID}", f"{CONTACT_LIMIT} AS age_limit")
        .distinct()
    )
    return reports.join(contacts, REPORT_ID, "left").fillna({"age_limit": VISIT_LIMIT})
