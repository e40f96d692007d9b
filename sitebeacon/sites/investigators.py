"""Principal investigator assignment history and site performance metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.operators.latest import get_max_row_per_key
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.operators.timelines import as_of_join, build_validity_periods
from sitebeacon.plans.computed_kpis import IS_AGED_QUERY
from sitebeacon.plans.site_lookups import SiteLookups
from sitebeacon.sites.milestones import first_day_of
from sitebeacon.sources.reader import Source, read_load, read_source


@command
def site_investigator_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build contiguous principal investigator validity periods per site. A returning investigator starts a new one."""
    return build_validity_periods(
        _read_investigator_assignments(spark, source),
        ["int_site_id"],
        "event_date",
        "int_pi_id",
    ).selectExpr(
        "int_site_id",
        "valid_from",
        "valid_to",
        "int_pi_id",
        "valid_to IS NULL AS is_current",
    )


@command
def visit_investigator_as_of(
    spark: SparkSession, source: Source, *, processed_date: date = RUN_DATE
) -> DataFrame:
    """Return each visit with the site's investigator as of the visit date and its current investigator."""
    assignments = _read_investigator_assignments(spark, source)
    visits = (
        read_load(spark, source, processed_date)
        .filter(
            "feed = 'VISIT' AND visit_id IS NOT NULL AND int_site_id IS NOT NULL AND event_date IS NOT NULL"
        )
        .select("visit_id", "int_site_id", "event_date")
    )
    visits_with_pi = as_of_join(
        visits, assignments, ["int_site_id"], "event_date", "int_pi_id"
    )
    current_pis = get_max_row_per_key(
        assignments, ["int_site_id"], ["event_date", "int_pi_id"]
    ).selectExpr("int_site_id", "int_pi_id AS current_pi")
    return skew_aware_join(
        visits_with_pi, current_pis, ["int_site_id"], "left"
    ).selectExpr(
        *visits.columns,
        "int_pi_id AS pi_at_visit",
        "current_pi",
        "(int_pi_id <> current_pi) IS TRUE AS pi_changed",
    )


@command
def investigator_track_record(
    spark: SparkSession, source: Source, *, processed_date: date = RUN_DATE
) -> DataFrame:
    """Summarize each investigator's performance across projects to support site selection for a new study.

    Reports the sites they currently lead, how many were activated and then enrolled, the mean days from selection
    to activation, and the sites' data query counts. A site with several investigators counts fully for each.
    """
    investigator_keys = ["int_pi_id", "pi_name"]
    profiles = SiteLookups(spark, source, measure=["persons"]).profiles()
    assignments = (
        profiles.select(*investigator_keys, "int_site_id")
        .dropna(subset=["int_pi_id", "int_site_id"])
        .distinct()
    )
    events = read_load(spark, source, processed_date).filter(
        "feed = 'EVENT' AND event_date IS NOT NULL"
    )
    milestone_dates = events.groupBy("int_site_id").agg(
        *map(first_day_of, ("selected_on", "activated_on", "first_subject_on"))
    )
    query_counts = (
        read_source(spark, source, "data_queries")
        .filter("query_id IS NOT NULL")
        .groupBy("int_site_id")
        .agg(
            F.count("*").alias("queries"), F.expr(f"count_if({IS_AGED_QUERY}) AS aged")
        )
    )
    sites = skew_aware_join(
        assignments,
        milestone_dates.join(query_counts, "int_site_id", "full"),
        ["int_site_id"],
        "left",
    )
    projects = skew_aware_join(
        assignments,
        events.select("int_site_id", "project_id").distinct(),
        ["int_site_id"],
    )
    startup_days = F.datediff("activated_on", "selected_on")
    return (
        sites.unionByName(
            projects.drop("int_site_id").distinct(), allowMissingColumns=True
        )
        .groupBy(*investigator_keys)
        .agg(
            F.expr("count(int_site_id) AS sites"),
            F.expr("count(project_id) AS projects"),
            F.expr("count(activated_on) AS activated_sites"),
            F.expr("count(activated_on, first_subject_on) AS enrolling_sites"),
            F.avg(F.when(startup_days >= 0, startup_days)).alias("mean_startup_days"),
            F.expr("coalesce(sum(queries), 0) AS queries"),
            F.expr("coalesce(sum(aged), 0) AS aged_queries"),
        )
    )


def _read_investigator_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Read the active, dated site history rows that have an investigator, across all projects and source systems."""
    return (
        read_source(spark, source, "site_history")
        .filter(
            "active_flag = 'Y' AND int_site_id IS NOT NULL AND event_date IS NOT NULL AND int_pi_id IS NOT NULL"
        )
        .select("int_site_id", "event_date", "int_pi_id")
    )
