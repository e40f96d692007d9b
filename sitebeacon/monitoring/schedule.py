"""Schedule adherence and frequency of site visits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.ingest.report_versions import read_current_reports
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.operators.timelines import build_timeline
from sitebeacon.plans.site_lookups import SITE_KEYS, VISIT
from sitebeacon.sites.milestones import MILESTONES
from sitebeacon.sources.reader import Source, read_load, read_source


@command
def visit_schedule_adherence(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
    tolerance_days: int = 7,
) -> DataFrame:
    """Count the visits planned through `as_of` that started early, on time or late, by project and visit type.

    A visit's planned date is its latest event date in the load. It counts as unreported unless its current report
    matches on project and site and has a start date.
    """
    planned_visits = (
        read_load(spark, source, processed_date)
        .filter(
            "feed = 'VISIT' AND project_id IS NOT NULL AND int_site_id IS NOT NULL AND visit_id IS NOT NULL"
        )
        .groupBy(*VISIT, "event_type")
        .agg(F.to_date(F.max("event_date")).alias("planned_on"))
        .filter(F.col("planned_on") <= as_of)
    )
    actual_starts = read_current_reports(
        spark, source, "project_code", "int_site_id", "visit_start_date"
    ).toDF("visit_id", *SITE_KEYS, "started_at")
    return (
        skew_aware_join(planned_visits, actual_starts, VISIT, "left")
        .withColumn("slip", F.datediff("started_at", "planned_on"))
        .groupBy("project_id", "event_type")
        .agg(
            F.expr("count(*) AS planned"),
            F.expr(f"count_if(slip < {-tolerance_days}) AS early"),
            F.expr(f"count_if(abs(slip) <= {tolerance_days}) AS in_window"),
            F.expr(f"count_if(slip > {tolerance_days}) AS late"),
            F.expr("count_if(slip IS NULL) AS unreported"),
            F.expr("avg(slip) AS mean_slip_days"),
        )
    )


@command
def visit_replanning(spark: SparkSession, source: Source) -> DataFrame:
    """Find visits whose planned date changed between loads, with the number of changes and the net shift in days.

    Every distinct `last_processed_date` counts as a load, including partial loads.
    """
    planned_visits = (
        read_source(spark, source, "site_facts")
        .filter(
            "feed = 'VISIT' AND visit_id IS NOT NULL AND event_date IS NOT NULL AND last_processed_date IS NOT NULL"
        )
        .selectExpr(
            "visit_id", "last_processed_date", "to_date(event_date) AS planned_on"
        )
    )
    return (
        build_timeline(
            planned_visits, ["visit_id"], "last_processed_date", "planned_on"
        )
        .groupBy("visit_id")
        .agg(
            F.expr("count_if(planned_on <> previous_value) AS moves"),
            F.expr("min_by(planned_on, last_processed_date) AS first_planned"),
            F.expr("max_by(planned_on, last_processed_date) AS last_planned"),
        )
        .filter("moves > 0")
        .withColumn("net_days", F.datediff("last_planned", "first_planned"))
    )


@command
def monitoring_visit_gaps(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    max_gap_days: int = 90,
) -> DataFrame:
    """Find gaps longer than `max_gap_days` between consecutive visits to a site, through `as_of`.

    The window runs over each site's distinct visit dates, so its partitions stay small regardless of report count.
    """
    window = Window.partitionBy("project_code", "int_site_id").orderBy("next_visit")
    return (
        read_current_reports(
            spark, source, "project_code", "int_site_id", "visit_start_date"
        )
        .filter("project_code IS NOT NULL AND int_site_id IS NOT NULL")
        .selectExpr(
            "project_code", "int_site_id", "to_date(visit_start_date) AS next_visit"
        )
        .filter(F.col("next_visit") <= as_of)
        .distinct()
        .select(
            "project_code",
            "int_site_id",
            F.lag("next_visit").over(window).alias("previous_visit"),
            "next_visit",
        )
        .withColumn("gap_days", F.datediff("next_visit", "previous_visit"))
        .filter(F.col("gap_days") > max_gap_days)
    )


@command
def sites_due_for_visit(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
    recent_days: int = 60,
    soon_days: int = 30,
) -> DataFrame:
    """Find active sites with no visit in the last `recent_days` and none planned in the next `soon_days`."""
    as_of_col = F.lit(as_of)
    event_category_sql = f"""
        CASE WHEN feed = 'EVENT' AND days_ahead <= 0 AND event_type = '{MILESTONES["activated_on"]}' THEN 'activated'
             WHEN feed = 'EVENT' AND days_ahead <= 0 AND event_type = '{MILESTONES["closed_on"]}' THEN 'closed'
             WHEN feed = 'VISIT' AND days_ahead BETWEEN 0 AND {soon_days} THEN 'visited soon' END AS meaning
    """
    unscheduled_sites = (
        read_load(spark, source, processed_date)
        .withColumn("days_ahead", F.datediff("event_date", as_of_col))
        .selectExpr(*SITE_KEYS, "event_date", event_category_sql)
        .filter(
            "project_id IS NOT NULL AND int_site_id IS NOT NULL AND meaning IS NOT NULL"
        )
        .groupBy(*SITE_KEYS)
        .agg(
            F.expr(
                "to_date(min(event_date) FILTER (WHERE meaning = 'activated')) AS activated_on"
            ),
            F.expr("any(meaning IN ('closed', 'visited soon')) AS needs_no_visit"),
        )
        .filter("NOT needs_no_visit")
        .drop("needs_no_visit")
    )
    last_visits = (
        read_source(spark, source, "visit_reports")
        .selectExpr(
            "project_code AS project_id",
            "int_site_id",
            "to_date(visit_end_date) AS ended_on",
        )
        .filter(F.col("ended_on") <= as_of_col)
        .groupBy(*SITE_KEYS)
        .agg(F.max("ended_on").alias("last_visit"))
    )
    return unscheduled_sites.join(last_visits, SITE_KEYS, "left").filter(
        F.isnull("last_visit") | (F.datediff(as_of_col, "last_visit") > recent_days)
    )
