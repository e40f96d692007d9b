"""Site lifecycle milestones, from identification to closure."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.functions.dates import explode_range, month_number, month_start
from sitebeacon.plans.site_lookups import SITE_KEYS
from sitebeacon.sources.reader import Source, read_load

# Maps each milestone's date column to its event type, in lifecycle order. The first five are the start-up stages.
MILESTONES = {
    "identified_on": "Site Identified",
    "selected_on": "Site Selected",
    "submitted_on": "Regulatory Submitted",
    "activated_on": "Site Activated",
    "first_subject_on": "First Subject Enrolled",
    "closed_on": "Site Closed",
}
STARTUP_STAGES = list(MILESTONES)[:5]


@command
def site_milestone_summary(
    spark: SparkSession, source: Source, *, processed_date: date = RUN_DATE
) -> DataFrame:
    """Pivot milestone dates to one row per site and flag sites whose milestones are out of order."""
    non_null_dates = f"array_compact(array({', '.join(MILESTONES)}))"
    return milestone_days(read_load(spark, source, processed_date)).selectExpr(
        *SITE_KEYS,
        *MILESTONES,
        "datediff(activated_on, selected_on) AS startup_days",
        f"{non_null_dates} <> sort_array({non_null_dates}) AS out_of_order",
    )


@command
def site_startup_funnel(
    spark: SparkSession, source: Source, *, processed_date: date = RUN_DATE
) -> DataFrame:
    """Count the sites per country that reach each start-up stage in order, with the median stage duration in days.

    The median is exact. It is computed from a histogram of durations, which stays small because they are whole days.
    """
    reached_condition = f"{STARTUP_STAGES[0]} IS NOT NULL"
    stage_exprs = [f"1, {reached_condition}, int(NULL)"]
    for stage, (previous_milestone, milestone) in enumerate(
        zip(STARTUP_STAGES, STARTUP_STAGES[1:]), start=2
    ):
        reached_condition += f" AND {milestone} >= {previous_milestone}"
        stage_exprs.append(
            f"{stage}, {reached_condition}, IF({reached_condition}, datediff({milestone}, {previous_milestone}), NULL)"
        )

    previous_stage_sites = F.lag("sites").over(
        Window.partitionBy("country_id").orderBy("stage")
    )
    return (
        milestone_days(read_load(spark, source, processed_date))
        .selectExpr(
            "country_id",
            f"stack({len(stage_exprs)}, {', '.join(stage_exprs)}) AS (stage, is_reached, days)",
        )
        .groupBy("country_id", "stage", "days")
        .agg(F.count_if("is_reached").alias("sites"))
        .groupBy("country_id", "stage")
        .agg(
            F.sum("sites").alias("sites"),
            F.expr("percentile(days, 0.5, sites) AS median_days"),
        )
        .select(
            "country_id",
            "stage",
            "sites",
            F.try_divide("sites", previous_stage_sites).alias("conversion"),
            "median_days",
        )
    )


@command
def site_activation_curve(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
) -> DataFrame:
    """Count each project's activated, closed and active sites for every month since its first activation.

    Closures dated before activation are ignored. The running total is computed over one row per project and month.
    """
    as_of_date = F.lit(as_of)
    month_window = Window.partitionBy("project_id").orderBy("changed_in")
    changes = (
        milestone_days(
            read_load(spark, source, processed_date), "activated_on", "closed_on"
        )
        .selectExpr(
            "project_id",
            "activated_on",
            "stack(2, true, activated_on, false, closed_on) AS (opens, day)",
        )
        .filter(F.col("day").between(F.col("activated_on"), as_of_date))
        .groupBy("project_id", month_number("day").alias("changed_in"))
        .agg(
            F.expr("count_if(opens) AS activated"),
            F.expr("count_if(NOT opens) AS closed"),
        )
        .withColumns(
            {
                "active_sites": F.expr("sum(activated - closed)").over(month_window),
                "steady_through": F.coalesce(
                    F.lead("changed_in").over(month_window) - 1,
                    month_number(as_of_date),
                ),
            }
        )
    )
    return changes.withColumn(
        "month", explode_range(F.col("changed_in"), F.col("steady_through"))
    ).select(
        "project_id",
        month_start(F.col("month")).alias("month_start"),
        F.expr("IF(month = changed_in, activated, 0) AS activated"),
        F.expr("IF(month = changed_in, closed, 0) AS closed"),
        "active_sites",
    )


def milestone_days(facts: DataFrame, *milestones: str) -> DataFrame:
    """Return the country and the earliest date of each milestone for every site with a dated event.

    Passing a subset of `MILESTONES` as `milestones` filters out all other events, and any site left without events.
    """
    events = facts.filter(
        "feed = 'EVENT' AND project_id IS NOT NULL AND int_site_id IS NOT NULL"
    )
    if milestones:
        events = events.filter(
            F.col("event_type").isin([MILESTONES[column] for column in milestones])
        )
    date_aggregates = map(first_day_of, milestones or MILESTONES)
    return (
        events.filter("event_date IS NOT NULL")
        .groupBy(*SITE_KEYS)
        .agg(F.min("country_id").alias("country_id"), *date_aggregates)
    )


def first_day_of(milestone: str) -> Column:
    """Return an aggregate expression for the earliest event date of `milestone`, a key of `MILESTONES`."""
    return F.expr(
        f"to_date(min(event_date) FILTER (WHERE event_type = '{MILESTONES[milestone]}')) AS {milestone}"
    )
