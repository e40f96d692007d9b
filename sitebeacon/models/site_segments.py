"""Site segmentation for risk-based monitoring."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.plans.computed_kpis import IS_AGED_QUERY
from sitebeacon.sources.reader import Source, read_source
from sitebeacon.sources.workspace import materialize_measured

_FEATURE_EXPRESSIONS = {
    "load": "ln(queries)",
    "aging": "aged_share",
    "delay": "mean_report_days",
}


@command
def site_risk_segments(
    spark: SparkSession, source: Source, *, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster sites by data query count, share of aged queries and mean report delay.

    Runs k-means on the standardised features. Clusters are ranked by the sum of their centroid's
    coordinates, so segment 0 has the lowest risk.
    """
    sites, metrics = materialize_measured(
        _compute_site_metrics(spark, source),
        **{
            f"{name}_mean": f"avg({expr})"
            for name, expr in _FEATURE_EXPRESSIONS.items()
        },
        **{
            f"{name}_spread": f"stddev_pop({expr})"
            for name, expr in _FEATURE_EXPRESSIONS.items()
        },
    )
    scaled_features = [
        (F.expr(expr) - metrics[f"{name}_mean"]) / metrics[f"{name}_spread"]
        for name, expr in _FEATURE_EXPRESSIONS.items()
        if metrics[f"{name}_spread"]
    ]
    if not scaled_features:
        return sites.withColumn("segment", F.lit(0))

    features_df = sites.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    cluster_risks = [
        (centroid.sum(), cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment_by_cluster = F.lit(
        [sorted(cluster_risks).index(risk) for risk in cluster_risks]
    )
    return model.transform(features_df).select(
        *sites.columns, F.get(segment_by_cluster, "prediction").alias("segment")
    )


def _compute_site_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate metrics for sites with both dated queries and completed reports, including duplicates and versions."""
    query_metrics = (
        read_source(spark, source, "data_queries")
        .filter("query_age IS NOT NULL")
        .groupBy("int_site_id")
        .agg(
            F.count("*").alias("queries"),
            F.expr(f"count_if({IS_AGED_QUERY}) / count(*) AS aged_share"),
        )
    )
    report_metrics = (
        read_source(spark, source, "visit_reports")
        .filter("visit_end_date IS NOT NULL AND mvr_completion_date IS NOT NULL")
        .groupBy("int_site_id")
        .agg(
            F.expr(
                "avg(datediff(mvr_completion_date, visit_end_date)) AS mean_report_days"
            )
        )
    )
    return query_metrics.join(report_metrics, "int_site_id")
