"""Backfills of historical month-end KPI snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import HISTORY_START, RUN_DATE
from sitebeacon.functions.dates import (
    explode_range,
    last_completed_month,
    get_month_ends,
    month_number,
    month_start,
)
from sitebeacon.functions.rag import (
    AMBER,
    GREEN,
    RED,
    change_order_rag,
    severity_to_colour,
)
from sitebeacon.health.ratings import PLAN_KPI_KEYS, read_ratings
from sitebeacon.plans.computed_kpis import IS_CHANGE_ORDER
from sitebeacon.sources.reader import Source, read_source
from sitebeacon.sources.warehouse import Table, Warehouse

KPI_MONTH_ENDS = Table(
    "kpi_month_ends",
    "structure_code string, month_end date, green_kpis bigint, amber_kpis bigint, red_kpis bigint, worst_colour string",
    partition_by="month_end",
    gather=True,
)


@command
def kpi_month_end_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = HISTORY_START,
    last_day: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill each plan's green, amber and red KPI counts for every month end in a date range.

    Only the partitions in the range are overwritten and returned.
    """
    warehouse = Warehouse.fed_by(
        spark, source, ["attribute_history", "plan_structure"], output_dir
    )
    month_ends = get_month_ends(first_day, last_day)
    snapshots = get_month_end_colours(read_ratings(spark, source), first_day, last_day)
    warehouse.replace_partitions(KPI_MONTH_ENDS, snapshots, month_ends)
    return warehouse.read(KPI_MONTH_ENDS, month_ends)


@command
def change_order_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = HISTORY_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Count each project's unsigned change orders at every month end in a range, rated by the age of the oldest."""
    first_open_month = F.greatest(
        month_number("contract_initiation_date"), month_number(F.lit(first_day))
    )
    last_open_month = F.least(
        month_number("execution_date") - 1, last_completed_month(F.lit(last_day))
    )
    return (
        read_source(spark, source, "project_contracts")
        .filter(
            f"{IS_CHANGE_ORDER} AND project_code IS NOT NULL AND contract_initiation_date IS NOT NULL"
        )
        .withColumn("month", explode_range(first_open_month, last_open_month))
        .withColumn("month_end", F.last_day(month_start(F.col("month"))))
        .groupBy("project_code", "month_end")
        .agg(
            F.count("*").alias("open_orders"),
            F.expr("datediff(month_end, min(contract_initiation_date)) AS oldest_days"),
        )
        .withColumn("kpi_rag", change_order_rag(F.col("oldest_days")))
    )


def get_month_end_colours(
    ratings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count each plan's KPIs by colour at every month end in a range, forward-filling until the next rating.

    Each KPI is first reduced to its latest rating per month, so its window partition has at most one row per month.
    Ratings from before the range are assigned to its first month.
    """
    last_month = last_completed_month(F.lit(last_day))
    latest_severity_sql = f"""
        CASE max(action_date)
            WHEN max(action_date) FILTER (WHERE severity = {RED}) THEN {RED}
            WHEN max(action_date) FILTER (WHERE severity = {AMBER}) THEN {AMBER}
            ELSE {GREEN}
        END AS severity
    """
    next_rating_month = F.lead("rated_in").over(
        Window.partitionBy(*PLAN_KPI_KEYS).orderBy("rated_in")
    )
    count_cols = {"green_kpis": GREEN, "amber_kpis": AMBER, "red_kpis": RED}
    return (
        ratings.withColumn(
            "rated_in",
            F.greatest(month_number("action_date"), month_number(F.lit(first_day))),
        )
        .filter(F.col("rated_in") <= last_month)
        .groupBy(*PLAN_KPI_KEYS, "rated_in")
        .agg(F.expr(latest_severity_sql))
        .withColumn("lasts_through", F.coalesce(next_rating_month - 1, last_month))
        .withColumn("month", explode_range(F.col("rated_in"), F.col("lasts_through")))
        .groupBy("structure_code", "month")
        .agg(
            *[
                F.expr(f"count_if(severity = {severity}) AS {name}")
                for name, severity in count_cols.items()
            ],
            severity_to_colour(F.max("severity")).alias("worst_colour"),
        )
        .select(
            "structure_code",
            F.last_day(month_start(F.col("month"))).alias("month_end"),
            *count_cols,
            "worst_colour",
        )
    )
