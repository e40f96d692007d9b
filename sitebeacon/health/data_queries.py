"""Drill-down reports on the open data queries behind the query aging KPI."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.plans.computed_kpis import IS_AGED_QUERY
from sitebeacon.sources.reader import Source, read_source

AGE_BANDS = {
    "up_to_30": "query_age <= 30",
    "from_31_to_60": "query_age BETWEEN 31 AND 60",
    "from_61_to_90": "query_age BETWEEN 61 AND 90",
    "over_90": "query_age > 90",
    "unknown_age": "query_age IS NULL",
}


@command
def query_aging_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count open data queries by age band at site, project and total grain.

    Coarser grains are aggregated from the site counts. The total row is returned even for empty input.
    """
    count_conditions = {"queries": "true", **AGE_BANDS}
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_conditions
    ]
    site_counts = (
        read_source(spark, source, "data_queries")
        .filter("query_id IS NOT NULL")
        .groupBy("project_id", "int_site_id")
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ]
        )
    )
    project_counts = site_counts.groupBy("project_id").agg(*sum_exprs)
    return (
        site_counts.selectExpr("'site' AS grain", "*")
        .unionByName(
            project_counts.selectExpr("'project' AS grain", "*"),
            allowMissingColumns=True,
        )
        .unionByName(
            site_counts.agg(*sum_exprs).selectExpr("'total' AS grain", "*"),
            allowMissingColumns=True,
        )
    )


@command
def site_query_outliers(
    spark: SparkSession, source: Source, *, threshold: float = 3.0
) -> DataFrame:
    """Score each site's aged query count against its project's aged rate, flagging z-scores above `threshold`.

    The z-score is null if all or none of a project's queries are aged. The numerator uses decimal arithmetic because
    the product of two counts can overflow a 64-bit integer.
    """
    sites = (
        read_source(spark, source, "data_queries")
        .filter(
            "query_id IS NOT NULL AND project_id IS NOT NULL AND int_site_id IS NOT NULL AND query_age IS NOT NULL"
        )
        .groupBy("project_id", "int_site_id")
        .agg(
            F.count("*").alias("queries"), F.expr(f"count_if({IS_AGED_QUERY}) AS aged")
        )
    )
    projects = sites.groupBy("project_id").agg(
        F.sum("queries").alias("all_queries"), F.sum("aged").alias("all_aged")
    )
    z_score_sql = """
        try_divide(
            double(CAST(aged AS decimal(18)) * all_queries - CAST(queries AS decimal(18)) * all_aged),
            sqrt(double(queries) * all_aged * (all_queries - all_aged))
        ) AS z_score
    """
    return (
        skew_aware_join(sites, projects, ["project_id"])
        .selectExpr(*sites.columns, z_score_sql)
        .withColumn("is_outlier", (F.col("z_score") > threshold).eqNullSafe(True))
    )


@command
def approx_query_age_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p50, p90 and p99 ages of open data queries per project and overall (null project_id).

    Each percentile is an observed age with a relative rank error of at most 1 / `accuracy`. Only bounded-size
    sketches are shuffled, not raw ages.
    """
    return (
        read_source(spark, source, "data_queries")
        .filter("project_id IS NOT NULL AND query_age IS NOT NULL")
        .rollup("project_id")
        .agg(
            F.count("*").alias("queries"),
            F.percentile_approx("query_age", [0.5, 0.9, 0.99], accuracy).alias("ages"),
        )
        .selectExpr(
            "project_id",
            "queries",
            "ages[0] AS p50",
            "ages[1] AS p90",
            "ages[2] AS p99",
        )
    )
