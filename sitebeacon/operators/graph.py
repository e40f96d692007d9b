"""Connected components using iterative joins.

Each iteration is materialized to the shared folder, which truncates its lineage and provides the counts for the
convergence check. Depth is unlimited, and no step collects all of a node's neighbours in one task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.sources.workspace import discard, materialize, materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with its `component` (the smallest node in it) and component `size`.

    `edges` must have two non-null columns; a self-loop only declares the node. Each iteration assigns the nodes
    random priorities and merges each node into the one with the lowest value within two hops. This removes a
    constant fraction of the nodes for any topology, so few iterations are needed and each is smaller than the last.
    """
    graph = materialize(edges.toDF("a", "b"))
    leader_mappings = []
    while True:
        leader_mappings.append(
            materialize(_choose_leaders(graph, seed=len(leader_mappings)))
        )
        previous_graph = graph
        graph, metrics = materialize_measured(
            _contract_graph(graph, leader_mappings[-1]), edges="count(*)"
        )
        discard(previous_graph)
        if not metrics["edges"]:
            break

    roots = materialize(reduce(_compose_leader_mappings, reversed(leader_mappings)))
    for intermediate in (graph, *leader_mappings):
        discard(intermediate)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_aware_join(roots, components, ["leader"]).drop("leader")


def _choose_leaders(graph: DataFrame, seed: int) -> DataFrame:
    adjacency = graph.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    priorities = ", ".join(
        f"struct(xxhash64({seed}, {col}) AS ticket, {col} AS holder)"
        for col in adjacency.columns
    )
    one_hop_min = adjacency.groupBy("neighbour").agg(
        F.expr(f"min(least({priorities})) AS lowest")
    )
    two_hop_candidates = skew_aware_join(adjacency, one_hop_min, ["neighbour"])
    return two_hop_candidates.groupBy("node").agg(
        F.expr("min(lowest).holder AS leader")
    )


def _compose_leader_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = skew_aware_join(earlier, later.toDF("leader", "root"), ["leader"], "left")
    return joined.selectExpr("node", "coalesce(root, leader) AS leader")


def _contract_graph(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = graph.filter("a <> b")
    for endpoint in ("a", "b"):
        edges = skew_aware_join(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    return (
        edges.filter("a_leader <> b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )
