import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from sitebeacon.operators import graph, reachability
from sitebeacon.operators.graph import connected_components
from sitebeacon.operators.reachability import (
    compute_hop_distances,
    sum_over_descendants,
)
from sitebeacon.portfolio.hierarchy import project_top_masters
from sitebeacon.sources import workspace
from tests.support import assert_same_rows, create_df, collect_sorted, write_sources


def compute_bfs_distances(edges, start):
    adjacency = defaultdict(list)
    for node, neighbour in edges:
        adjacency[node].append(neighbour)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


@pytest.fixture(params=[60, 130], ids=["sparse", "looping"])
def links(request):
    rng = random.Random(request.param)
    return sorted({tuple(rng.sample(range(100), 2)) for _ in range(request.param)})


@pytest.fixture
def passes(monkeypatch):
    spy = Mock(wraps=graph.materialize_measured)
    for module in (graph, reachability):
        monkeypatch.setattr(module, "materialize_measured", spy)
    return spy


def test_hop_distances_match_bfs(spark, links):
    targets = range(0, 100, 3)
    expected = [
        (node, target, hops)
        for node in range(100)
        for target, hops in compute_bfs_distances(links, node).items()
        if target in targets
    ]
    hops_df = compute_hop_distances(
        create_df(spark, links, "a int, b int"),
        create_df(spark, zip(targets), "node int"),
    )
    assert_same_rows(hops_df.collect(), expected)


def test_sum_over_descendants_counts_nodes_once_with_diamonds_and_cycles(spark, links):
    links = [
        *links,
        (200, 201),
        (201, 202),
        (202, 200),
        (203, 201),
        (204, 203),
        (205, 203),
        (205, 202),
    ]
    descendants = defaultdict(list)
    for node in {node for edge in links for node in edge}:
        for ancestor in compute_bfs_distances(links, node):
            descendants[ancestor].append(node)
    expected = [
        (node, len(ids), sum(node_id for node_id in ids if node_id % 2))
        for node, ids in descendants.items()
    ]
    values_df = create_df(
        spark, [(node, node) for node in range(1, 300, 2)], "node int, value bigint"
    )
    assert_same_rows(
        sum_over_descendants(
            create_df(spark, links, "a int, b int"), values_df
        ).collect(),
        expected,
    )


def test_sum_over_descendants_materializes_n_log_n_rows_on_long_chain(
    spark, monkeypatch
):
    length = 20_000
    row_counts = []
    original_materialize = workspace.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (workspace, reachability):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    sums_df = sum_over_descendants(
        spark.range(1, length + 1).selectExpr("id", "id - 1 AS master"), spark.range(0)
    )
    assert collect_sorted(sums_df) == [
        (node, length + 1 - node) for node in range(length + 1)
    ]
    assert sum(row_counts) <= length * (length.bit_length() + 4)


def test_connected_components_match_bfs(spark, links):
    edges = [*links, *links[:5], (500, 500)]
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    reachable = {
        node: compute_bfs_distances(undirected_edges, node)
        for node, _ in undirected_edges
    }
    expected = [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "a int, b int")).collect(),
        expected,
    )


def test_hop_distances_converge_in_few_iterations_on_long_chain(spark, passes):
    hops_df = compute_hop_distances(
        spark.range(1, 2001).selectExpr("id", "id - 1"), spark.range(1)
    )
    assert collect_sorted(hops_df) == [(node, 0, node) for node in range(2001)]
    assert passes.call_count <= 13


def test_connected_components_converge_in_few_iterations_on_long_chain(spark, passes):
    components_df = connected_components(
        spark.range(1, 2001).selectExpr("id", "id - 1")
    )
    assert collect_sorted(components_df) == [(node, 0, 2001) for node in range(2001)]
    assert passes.call_count <= 16


def test_top_master_is_null_only_when_cycle_has_no_outgoing_edge(spark, tmp_path):
    edges = ["ab", "ba", "ca", "xy", "yx", "yt", "tt"]
    source = write_sources(
        tmp_path,
        project_mapping=[{"child_proj_id": c, "master_proj_id": m} for c, m in edges],
    )
    assert collect_sorted(project_top_masters(spark, source)) == [
        ("a", None, None),
        ("b", None, None),
        ("c", None, None),
        ("t", "t", 0),
        ("x", "t", 2),
        ("y", "t", 1),
    ]
