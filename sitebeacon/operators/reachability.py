"""Directed graph traversal to any depth: hop distances to targets and sums over a node's descendants.

Most nodes in a hierarchy have one outgoing edge, so they form converging chains. Pointer doubling resolves these in
a logarithmic number of iterations with at most one row per node. Only the remaining branch nodes are traversed edge
by edge, with each iteration extending just the frontier of paths found by the previous one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.sources.workspace import discard, materialize, materialize_measured


def compute_hop_distances(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `node` to every `target` reachable along the directed `edges`.

    `edges` must hold distinct (from, to) pairs and `targets` distinct nodes. A target reaches itself in 0 hops.
    """
    chains = _ChainIndex(edges, targets)
    paths = _find_shortest_paths(chains.between_roots(), targets).toDF(
        "root", "target", "further"
    )
    return skew_aware_join(chains.roots, paths, ["root"]).selectExpr(
        "node", "target", "hops + further AS hops"
    )


def sum_over_descendants(edges: DataFrame, values: DataFrame) -> DataFrame:
    """For each `node` in `edges`, count its `members` (itself and all nodes that reach it) and sum their values.

    `values` has a node column followed by integer columns, which default to 0 for missing nodes. Each member is
    counted once, even with multiple paths or cycles.

    The chains form disjoint trees. A node's members are its own subtree plus the whole tree of every branch node
    that reaches it. If its own root is one of those, or it lies on a cycle, that whole tree replaces the subtree.
    """
    sum_columns = ["members", *values.columns[1:]]
    chains = _ChainIndex(edges, edges.limit(0).select(edges.columns[0]))
    nodes = chains.roots.join(
        values.toDF("node", *sum_columns[1:]), "node", "left"
    ).withColumn("members", F.lit(1))
    nodes = materialize(nodes.fillna(0, sum_columns))
    tree_totals = nodes.groupBy(F.col("root").alias("origin")).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )

    branch_nodes = chains.onward.select("node").distinct()
    reached = _find_shortest_paths(chains.between_roots(), branch_nodes).selectExpr(
        "node AS origin", "target AS node"
    )
    entry_nodes = skew_aware_join(reached, chains.onward, ["node"]).selectExpr(
        "origin", "target AS node"
    )
    tree_contributions = skew_aware_join(
        entry_nodes.union(chains.loops).distinct(), tree_totals, ["origin"]
    )
    contributions = tree_contributions.unionByName(
        nodes.select("node", *sum_columns), allowMissingColumns=True
    )
    contributions = skew_aware_join(
        chains.carry_up(contributions, sum_columns),
        nodes.select("node", "root"),
        ["node"],
    )

    tree_sum_sql = "sum(IF(origin IS NULL, 0, {0}))"
    subtree_sum_sql = "sum(IF(origin IS NULL, {0}, 0))"
    total_sql = (
        f"{tree_sum_sql} + IF(any(origin = root), 0, {subtree_sum_sql}) AS {{0}}"
    )
    return contributions.groupBy("node").agg(
        *(F.expr(total_sql.format(name)) for name in sum_columns)
    )


class _ChainIndex:
    """Maps each node along its chain to a root: a branch node, a node with no outgoing edges, or one of `stop_nodes`.

    `roots` holds each `node` with its `root` and the `hops` to it. `onward` holds the outgoing edges of roots. If a
    chain ends in a cycle, the cycle's smallest node is the root; `loops` holds that root for each node on a cycle.
    """

    def __init__(self, edges: DataFrame, stop_nodes: DataFrame):
        edges = materialize(edges.toDF("node", "target"))
        endpoints = edges.selectExpr(
            "stack(2, node, target, 1, target, NULL, 0) AS (node, target, ways)"
        )
        nodes = endpoints.union(stop_nodes.selectExpr("*", "NULL", "2")).groupBy("node")
        nodes = nodes.agg(F.expr("IF(sum(ways) = 1, max(target), NULL) AS next"))
        self._levels = _build_jump_pointers(
            nodes.selectExpr(
                "node",
                "coalesce(next, node) AS target",
                "bigint(next IS NOT NULL) AS hops",
                "node AS lowest",
            )
        )
        self.onward = edges.join(
            self._levels[0].filter("hops = 0"), "node", "left_semi"
        )
        resolved = [
            level.filter(f"hops < {2**k}") for k, level in enumerate(self._levels)
        ]
        cyclic = self._levels[-1].filter(f"hops = {2 ** (len(self._levels) - 1)}")
        cyclic = skew_aware_join(
            cyclic, cyclic.selectExpr("node AS target", "lowest AS root"), ["target"]
        )
        self.loops = cyclic.select("root", "target").distinct()
        self.roots = materialize(
            reduce(DataFrame.union, resolved)
            .selectExpr("node", "target AS root", "hops")
            .union(cyclic.select("node", "root", "hops"))
        )

    def between_roots(self) -> DataFrame:
        """Extend each root's outgoing edges to the next root, returning `node`, `via` and `length`."""
        extended = skew_aware_join(
            self.onward, self.roots.withColumnRenamed("node", "target"), ["target"]
        )
        return materialize(
            extended.selectExpr("node", "root AS via", "hops + 1 AS length")
        )

    def carry_up(self, contributions: DataFrame, names: Sequence[str]) -> DataFrame:
        """Propagate each node's `contributions` to every node on the path to its root.

        Contributions with the same `origin` are counted once; those with a null `origin` are summed.
        """
        aggregates = [
            F.expr(f"IF(origin IS NULL, sum({name}), max({name})) AS {name}")
            for name in names
        ]
        for k, level in enumerate(self._levels):
            jumps = level.filter(f"hops = {2**k}").select("node", "target")
            joined = skew_aware_join(contributions, jumps, ["node"], "left")
            propagated = joined.selectExpr(
                "explode(array_compact(array(node, target))) AS node", "origin", *names
            )
            contributions = propagated.groupBy("node", "origin").agg(*aggregates)
        return contributions


def _build_jump_pointers(pointers: DataFrame) -> list[DataFrame]:
    """Build one DataFrame of jump pointers per level by pointer doubling.

    Level k holds the pointers that span 2**k hops or just reached their root in fewer, with the `lowest` node visited.
    """
    levels = []
    while True:
        max_hops = 2 ** len(levels)
        pointers, counts = materialize_measured(
            pointers, underway=f"count_if(hops = {max_hops})", total="count(*)"
        )
        levels.append(pointers)
        if not counts["underway"] or counts["total"] == counts["underway"] <= max_hops:
            return levels
        unresolved = pointers.filter(f"hops = {max_hops}").toDF(
            "node", "via", "hops_before", "lowest_before"
        )
        # A pointer may target a node that was resolved in any earlier iteration.
        resolved = [
            level.filter(f"hops < {2**k}") for k, level in enumerate(levels[:-1])
        ]
        lookup = reduce(DataFrame.union, resolved, pointers).withColumnRenamed(
            "node", "via"
        )
        pointers = skew_aware_join(unresolved, lookup, ["via"]).selectExpr(
            "node",
            "target",
            "hops_before + hops AS hops",
            "least(lowest_before, lowest) AS lowest",
        )


def _find_shortest_paths(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return `node`, `target` and `hops` for the shortest paths along `edges` weighted by `length`.

    Materialized batches from earlier iterations are compacted only when they are of similar size.
    """
    frontier = targets.toDF("node").selectExpr("node", "node AS target", "0L AS hops")
    batches = []
    initial_paths = frontier
    while True:
        known_paths = reduce(
            DataFrame.union, (paths for paths, _ in batches), initial_paths
        )
        extended = skew_aware_join(
            edges, frontier.withColumnRenamed("node", "via"), ["via"]
        )
        candidates = _aggregate_min_hops(
            extended.withColumn("hops", F.expr("length + hops"))
        ).alias("new")
        is_not_shorter = F.expr(
            "new.node = old.node AND new.target = old.target AND new.hops >= old.hops"
        )
        frontier, metrics = materialize_measured(
            candidates.join(known_paths.alias("old"), is_not_shorter, "left_anti"),
            routes="count(*)",
        )
        if not metrics["routes"]:
            return _aggregate_min_hops(known_paths)
        while len(batches) > 4 and batches[-2][1] <= 2 * batches[-1][1]:
            (later, later_size), (earlier, earlier_size) = batches.pop(), batches.pop()
            batches.append(
                (materialize(earlier.union(later)), earlier_size + later_size)
            )
            discard(earlier)
            discard(later)
        batches.append((frontier, metrics["routes"]))


def _aggregate_min_hops(routes: DataFrame) -> DataFrame:
    return routes.groupBy("node", "target").agg(F.min("hops").alias("hops"))
