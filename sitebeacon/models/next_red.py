"""Prediction of which KPIs will be rated red at their next review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import TRAINING_CUTOFF
from sitebeacon.functions.dates import midnight
from sitebeacon.functions.rag import GREEN, RED, severity_to_colour
from sitebeacon.health.ratings import PLAN_KPI_KEYS, read_ratings
from sitebeacon.models.risk_model import RiskModel
from sitebeacon.operators.ordered import (
    OrderedGroups,
    lead_value,
    lag_value,
    running_count,
)
from sitebeacon.sources.reader import Source
from sitebeacon.sources.workspace import materialize

_FEATURES = ["last_two_colours", "green_record", *PLAN_KPI_KEYS]


@command
def kpi_next_red_risk(
    spark: SparkSession, source: Source, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each KPI rated before `cutoff` is rated red next, alongside the actual outcome.

    The model is trained on ratings whose next rating also precedes the cutoff. The features are the last two
    colours, the cumulative share of green ratings, the KPI and the plan.
    """
    ratings = read_ratings(spark, source)
    timelines = OrderedGroups(ratings, PLAN_KPI_KEYS, ["action_date"])
    annotated = timelines.annotate(
        timelines.collapse(ratings, F.max("severity").alias("severity")),
        earlier=lag_value("severity"),
        ratings=running_count(F.lit(True)),
        greens=running_count(F.col("severity") == GREEN),
        next_severity=lead_value("severity"),
        next_date=lead_value("action_date"),
    )
    samples = materialize(
        annotated.filter(F.col("action_date") < midnight(cutoff)).select(
            *PLAN_KPI_KEYS,
            "severity",
            F.expr("concat_ws('>', earlier, severity) AS last_two_colours"),
            F.expr("concat_ws('/', severity, 5 * greens DIV ratings) AS green_record"),
            F.expr(f"next_severity = {RED} AS next_is_red"),
            (F.col("next_date") < midnight(cutoff))
            .eqNullSafe(True)
            .alias("is_settled"),
        )
    )
    model = RiskModel.train(samples.filter("is_settled"), _FEATURES, "next_is_red")
    return model.score(samples.filter("NOT is_settled")).select(
        *PLAN_KPI_KEYS,
        severity_to_colour("severity").alias("last_colour"),
        "next_is_red",
        "risk",
    )
