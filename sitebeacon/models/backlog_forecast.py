"""Backlog forecasting for open visit reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.functions.dates import explode_range, count_weekdays_between
from sitebeacon.ingest.report_versions import REPORT_ID, get_latest_versions
from sitebeacon.monitoring.backlog import with_age_limit
from sitebeacon.operators.latest import get_max_row_per_key
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.operators.survival import compute_survival_curve
from sitebeacon.sources.reader import Source, read_load, read_source
from sitebeacon.sources.workspace import materialize, materialize_measured

# Pseudo-count of completions at the average rate, which stabilises the completion ratio of small projects.
_PRIOR_COMPLETIONS = 30

_CURVE_KEYS = ["age_limit", "age"]


@command
def mvr_backlog_forecast(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
    weeks: int = 8,
) -> DataFrame:
    """Forecast open and overdue visit reports per project at the end of each of the next `weeks` weeks.

    Survival curves are estimated from historical reports, separately for contacts and other visits, and adjusted
    by each project's relative completion rate. An open report contributes its probability of surviving to its future
    age given its current age (`from_backlog`). A planned visit contributes the probability that it yields a report
    still open on the forecast date (`from_planned_visits`). Project-weeks with neither are omitted.

    Visits and completions after `as_of` are ignored, so the forecast can be backtested from a past date.
    """
    visits, metrics = materialize_measured(
        _read_visits_as_of(spark, source, as_of, processed_date),
        planned="count_if(was_due)",
        held="count_if(was_due AND is_reported)",
    )
    report_probability = (metrics["held"] + 1) / (metrics["planned"] + 1)
    ended_visits = visits.filter("age IS NOT NULL")
    curve = materialize(_compute_survival_curve(ended_visits, extra_days=5 * weeks))

    cohorts = (
        visits.filter("NOT is_completed AND ends_on IS NOT NULL")
        .groupBy("project_code", "age_limit", "age", "ends_on")
        .agg(F.count("*").alias("visits"))
    )
    current_cohorts = skew_aware_join(
        cohorts, curve.drop("hazard"), _CURVE_KEYS, "left"
    ).selectExpr(
        "project_code",
        "age_limit",
        "ends_on",
        "visits",
        "age IS NOT NULL AS in_backlog",
        "still_open AS open_now",
    )
    forecast = (
        current_cohorts.withColumn(
            "week", F.explode(F.sequence(F.lit(1), F.lit(weeks)))
        )
        .withColumn("forecast_date", F.date_add(F.lit(as_of), F.col("week") * 7))
        .filter("ends_on <= forecast_date")
        .withColumn("age", count_weekdays_between("ends_on", "forecast_date"))
    )
    forecast = skew_aware_join(forecast, curve, _CURVE_KEYS, "left")
    forecast = skew_aware_join(
        forecast,
        _compute_completion_ratios(ended_visits, curve),
        ["project_code"],
        "left",
    )
    expected_sql = f"""
        visits * IF(in_backlog, 1, {report_probability:e}D)
        * pow(coalesce(still_open, 1) / coalesce(open_now, 1), coalesce(pace, 1)) AS expected
    """
    conditions = {
        "expected_open": "true",
        "expected_overdue": "age > age_limit",
        "from_backlog": "in_backlog",
        "from_planned_visits": "NOT in_backlog",
    }
    return (
        forecast.selectExpr("*", expected_sql)
        .groupBy("project_code", "forecast_date")
        .agg(
            *[
                F.expr(f"round(sum(IF({cond}, expected, 0)), 3) AS {name}")
                for name, cond in conditions.items()
            ]
        )
    )


def _read_visits_as_of(
    spark: SparkSession, source: Source, as_of: date, processed_date: date
) -> DataFrame:
    """Return a point-in-time snapshot of all reported or planned visits on `as_of`.

    For ended visits, `age` is the report's age in weekdays at completion, or on `as_of` if still open. `ends_on` is
    the actual or expected end date, and is null for visits that were due but never reported.
    """
    as_of_col = F.lit(as_of)
    facts = read_load(spark, source, processed_date)
    plans = get_max_row_per_key(
        facts.filter("feed = 'VISIT' AND visit_id IS NOT NULL"),
        ["visit_id"],
        ["event_date", "project_id"],
    ).selectExpr(
        f"visit_id AS {REPORT_ID}", "project_id", "to_date(event_date) AS planned_on"
    )
    # Keep versions saved after `as_of` only if the visit had ended by then; otherwise they would leak future data.
    was_known = (
        F.to_date(F.least("sys_update_date", "visit_end_date")) <= as_of_col
    ).eqNullSafe(True)
    versions = read_source(spark, source, "visit_reports").filter(was_known)
    reports = get_latest_versions(
        versions, "project_code", "visit_end_date", "mvr_completion_date"
    )

    planned = F.col("planned_on")
    ended = F.to_date("visit_end_date")
    completed = F.to_date("mvr_completion_date")
    visits = reports.join(plans, REPORT_ID, "full").select(
        REPORT_ID,
        F.coalesce("project_code", "project_id").alias("project_code"),
        F.when(ended <= as_of_col, ended)
        .when(planned > as_of_col, planned)
        .otherwise(ended)
        .alias("ends_on"),
        F.when(
            ended <= as_of_col,
            count_weekdays_between(ended, F.least(completed, as_of_col)),
        ).alias("age"),
        (completed <= as_of_col).eqNullSafe(True).alias("is_completed"),
        (planned <= as_of_col).alias("was_due"),
        ended.isNotNull().alias("is_reported"),
    )
    return with_age_limit(visits.filter("project_code IS NOT NULL"), facts).drop(
        REPORT_ID
    )


def _compute_survival_curve(ended_visits: DataFrame, extra_days: int) -> DataFrame:
    """Compute survival (`still_open`) and cumulative `hazard` at every age, forward-filled past the oldest report."""
    age_window = Window.partitionBy("age_limit").orderBy("age")
    return (
        compute_survival_curve(ended_visits, ["age_limit"], "age", "is_completed")
        .withColumns(
            {
                "hazard": F.expr("sum(completed / at_risk)").over(age_window),
                "holds_through": F.coalesce(
                    F.lead("age").over(age_window) - 1, F.col("age") + extra_days
                ),
            }
        )
        .select(
            "age_limit",
            explode_range(F.col("age"), F.col("holds_through")).alias("age"),
            "still_open",
            "hazard",
        )
    )


def _compute_completion_ratios(ended_visits: DataFrame, curve: DataFrame) -> DataFrame:
    """Compute each project's smoothed ratio of observed to expected completions, given its reports' time at risk."""
    exposure = ended_visits.groupBy("project_code", *_CURVE_KEYS).agg(
        F.count("*").alias("reports"), F.count_if("is_completed").alias("completed")
    )
    ratio_sql = f"(sum(completed) + {_PRIOR_COMPLETIONS}) / (sum(reports * hazard) + {_PRIOR_COMPLETIONS}) AS pace"
    return (
        skew_aware_join(exposure, curve, _CURVE_KEYS)
        .groupBy("project_code")
        .agg(F.expr(ratio_sql))
    )
