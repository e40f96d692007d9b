"""Prediction of the time from site selection to activation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.plans.site_lookups import SITE_KEYS
from sitebeacon.sites.milestones import MILESTONES, milestone_days
from sitebeacon.sources.reader import Source, read_load
from sitebeacon.sources.workspace import materialize

# Number of activated sites at which a country's median has the same weight as the global median.
_PRIOR_SITES = 2


@command
def site_activation_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2024, 7, 1),
    processed_date: date = RUN_DATE,
) -> DataFrame:
    """Return predicted and actual days from selection to activation for each site selected on or after `cutoff`.

    Start-up time depends mostly on a country's regulators and ethics committees. The prediction is the country's
    median over sites selected before the cutoff, shrunk towards the global median for small samples. The median
    minimises absolute error and is robust to outliers, such as sites that stall for years.
    """
    facts = read_load(spark, source, processed_date)
    country_at_selection = (
        f"IF(event_type = '{MILESTONES['selected_on']}', upper(trim(country_id)), NULL)"
    )
    known_at_selection = facts.withColumn("country_id", F.expr(country_at_selection))
    sites = materialize(
        milestone_days(known_at_selection, "selected_on", "activated_on").selectExpr(
            "*",
            "IF(activated_on >= selected_on, datediff(activated_on, selected_on), NULL) AS actual_days",
        )
    )
    duration_counts = (
        sites.filter(F.col("selected_on") < cutoff)
        .filter("actual_days IS NOT NULL")
        .groupBy("country_id", "actual_days")
        .agg(F.count("*").alias("sites"))
    )
    median = F.expr("percentile(actual_days, 0.5, sites)")
    global_median = duration_counts.agg(median).first()[0] or 0.0
    smoothed_median = (median * F.sum("sites") + global_median * _PRIOR_SITES) / (
        F.sum("sites") + _PRIOR_SITES
    )
    country_predictions = duration_counts.groupBy("country_id").agg(
        smoothed_median.alias("predicted_days")
    )
    return (
        skew_aware_join(
            sites.filter(F.col("selected_on") >= cutoff),
            country_predictions,
            ["country_id"],
            "left",
        )
        .fillna({"predicted_days": global_median})
        .select(*SITE_KEYS, "actual_days", "predicted_days")
    )
