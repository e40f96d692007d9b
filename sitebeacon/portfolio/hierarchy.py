"""Resolve project codes to their master projects at any depth.

Each mapping row, from any system, is an edge from a child to a different master. A code may have several masters,
and the graph may contain cycles.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.functions.rag import query_aging_rag
from sitebeacon.operators.graph import connected_components
from sitebeacon.operators.reachability import (
    compute_hop_distances,
    sum_over_descendants,
)
from sitebeacon.plans.computed_kpis import IS_AGED_QUERY
from sitebeacon.sources.reader import Source, read_source


@command
def project_top_masters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project code's reachable top-level masters and the minimum number of hops to each.

    A code whose paths all end in cycles gets one row with a null master.
    """
    mapping = read_source(spark, source, "project_mapping")
    nodes = (
        mapping.selectExpr(
            "stack(2, child_proj_id, child_proj_id <> master_proj_id, master_proj_id, false) AS (node, has_master)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.expr("any(has_master) IS TRUE AS has_master"))
    )
    distances = compute_hop_distances(
        _links(mapping), nodes.filter("NOT has_master").select("node")
    )
    unresolved_nodes = nodes.select("node").join(
        distances.select("node").distinct(), "node", "left_anti"
    )
    return distances.unionByName(unresolved_nodes, allowMissingColumns=True).selectExpr(
        "node AS project_id", "target AS top_master", "int(hops) AS hops"
    )


@command
def project_families(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project code's family: its connected component in the undirected mapping graph."""
    edges = (
        read_source(spark, source, "project_mapping")
        .filter("child_proj_id IS NOT NULL OR master_proj_id IS NOT NULL")
        .selectExpr(
            "least(child_proj_id, master_proj_id)",
            "greatest(child_proj_id, master_proj_id)",
        )
        .distinct()
    )
    return connected_components(edges).toDF("project_id", "family_id", "family_size")


@command
def programme_query_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up data query aging over each master project and all its descendants.

    Each code counts once, even if it has several paths to the master. Queries are pre-aggregated per project.
    """
    edges = _links(read_source(spark, source, "project_mapping"))
    query_counts = (
        read_source(spark, source, "data_queries")
        .filter("query_id IS NOT NULL")
        .groupBy("project_id")
        .agg(
            F.count("*").alias("queries"), F.expr(f"count_if({IS_AGED_QUERY}) AS aged")
        )
    )
    return (
        sum_over_descendants(edges, query_counts)
        .filter("members > 1")
        .withColumnRenamed("node", "master_proj_id")
        .selectExpr("*", "try_divide(100 * aged, queries) AS aged_percent")
        .withColumn("kpi_rag", query_aging_rag(F.col("aged_percent")))
    )


def _links(mapping: DataFrame) -> DataFrame:
    return (
        mapping.filter("child_proj_id <> master_proj_id")
        .select("child_proj_id", "master_proj_id")
        .distinct()
    )
