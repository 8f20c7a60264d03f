"""Test graph algorithms against brute-force dense-matrix implementations."""

from itertools import combinations

import numpy as np
import pytest

from tests.compare import run_sql
from tripstar.graph import queries
from tripstar.graph.communities import detect_communities
from tripstar.graph.pagerank import pagerank
from tripstar.graph.paths import shortest_paths
from tripstar.graph.regions import find_catchment_regions
from tripstar.schemas import LONG, build_schema
from tripstar.sources.tables import create_literal_df

TRIP_COUNTS_SQL = """
    SELECT pickup_location_id, dropoff_location_id, count(*) FROM $routed_facts GROUP BY ALL"""
MEDIAN_DURATIONS_SQL = """
    SELECT pickup_location_id, dropoff_location_id,
           list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2]
    FROM $routed_facts
    WHERE pickup_location_id <> dropoff_location_id AND trip_duration_minutes > 0
    GROUP BY ALL"""

folders = pytest.mark.parametrize(
    "folder", ["small", "medium", "awkward", "empty"], indirect=True
)


def fetch_sql_rows(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def create_edges_df(spark, edges):
    return create_literal_df(
        spark, edges, build_schema(source=LONG, target=LONG, weight=LONG)
    )


def to_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    return nodes, weights


def assert_is_pagerank(result_df, edges):
    nodes, weights = to_adjacency_matrix(edges)
    rows = sorted(result_df.collect())
    num_nodes = len(nodes)
    out_weights = weights.sum(axis=1)
    weights[out_weights == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    fixed_point = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15) / num_nodes
    )
    assert [row[:2] for row in rows] == list(zip(nodes, out_weights))
    assert [row[2] for row in rows] == pytest.approx(list(fixed_point), rel=1e-7, abs=0)


def modularity(weights, labels):
    membership = np.equal.outer(labels, np.unique(labels)).astype(float)
    mixing_matrix = membership.T @ weights @ membership / weights.sum()
    return np.trace(mixing_matrix) - (mixing_matrix.sum(axis=1) ** 2).sum()


@folders
def test_pagerank_converges_to_fixed_point(spark, folder):
    assert_is_pagerank(
        queries.zone_pagerank(spark, folder), fetch_sql_rows(folder, TRIP_COUNTS_SQL)
    )


def test_pagerank_handles_dangling_nodes_self_loops_and_unreachable_nodes(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 2, 1), (2, 4, 1), (5, 1, 1), (6, 7, 2)]
    assert_is_pagerank(pagerank(create_edges_df(spark, edges)), edges)


@folders
def test_fastest_paths_match_floyd_warshall(spark, folder):
    edges = fetch_sql_rows(folder, MEDIAN_DURATIONS_SQL)
    nodes, times = to_adjacency_matrix(
        [(source, target, 100 * time) for source, target, time in edges]
    )
    times[times == 0] = np.inf
    for via in range(len(nodes)):
        times = np.minimum(times, times[:, [via]] + times[[via], :])
    direct_times = {edge[:2]: edge[2] for edge in edges}
    expected = [
        (nodes[i], nodes[j], int(times[i, j]), direct_times.get((nodes[i], nodes[j])))
        for i, j in np.argwhere(np.isfinite(times))
        if i != j
    ]
    rows = queries.zone_fastest_paths(spark, folder).collect()
    assert (
        sorted((a, b, 100 * fastest, direct) for a, b, fastest, direct in rows)
        == expected
    )


def test_shortest_paths_prefer_cheaper_multi_hop_path_to_direct_edge(spark):
    chain_edges = [(node, node + 1, 1) for node in range(12)]
    paths = shortest_paths(
        create_edges_df(spark, [*chain_edges, (0, 12, 13)])
    ).collect()
    assert sorted(paths) == [(a, b, b - a) for a, b in combinations(range(13), 2)]


def test_catchment_regions_handle_long_chains_ending_in_cycles(spark):
    chain_edges = [(node, node + 1, 2) for node in range(40)] + [(40, 31, 2)]
    other_edges = [(50, 52, 1), (50, 51, 1), (53, 51, 4), (53, 0, 3), (60, 60, 9)]
    rows = {
        row[0]: row[1:]
        for row in find_catchment_regions(
            create_edges_df(spark, chain_edges + other_edges)
        ).collect()
    }
    assert rows == {
        **{node: (target, 0, 41) for node, target, _ in chain_edges},
        50: (51, 50, 3),
        51: (None, 50, 3),
        53: (51, 50, 3),
        52: (None, 52, 1),
        60: (None, 60, 1),
    }


@pytest.mark.parametrize("folder", ["small", "medium", "awkward"], indirect=True)
def test_no_node_move_or_community_merge_improves_modularity(spark, folder):
    edges = fetch_sql_rows(folder, TRIP_COUNTS_SQL)
    nodes, directed_weights = to_adjacency_matrix(
        [edge for edge in edges if edge[0] != edge[1]]
    )
    weights = directed_weights + directed_weights.T
    rows = sorted(queries.zone_flow_communities(spark, folder).collect())
    assert [row[:2] for row in rows] == list(zip(nodes, weights.sum(axis=1)))

    labels = np.array([row.community_id for row in rows])
    assert all(label == np.array(nodes)[labels == label].min() for label in set(labels))
    moves = [
        np.where(np.equal(nodes, node), label, labels)
        for node in nodes
        for label in {*labels, -99}
    ]
    merges = [np.where(labels == a, b, labels) for a, b in combinations(set(labels), 2)]
    actual_modularity = modularity(weights, labels)
    assert (
        max(modularity(weights, candidate) for candidate in moves + merges)
        <= actual_modularity + 0.001
    )

    latest_borough_sql = "SELECT location_id, arg_max_null(borough, location_sk) FROM location_dim GROUP BY 1"
    boroughs = dict(fetch_sql_rows(folder, latest_borough_sql))
    borough_labels = np.array([repr(boroughs[node]) for node in nodes])
    assert actual_modularity >= max(modularity(weights, borough_labels), 0)


@pytest.mark.parametrize("start_group", ["node", "node % 2"])
def test_detects_two_cliques_despite_poor_initialization(spark, start_group):
    clique_edges = [
        (a, b, 5)
        for first in (0, 4)
        for a, b in combinations(range(first, first + 4), 2)
    ]
    initial_df = (
        spark.range(8).toDF("node").selectExpr("node", f"{start_group} AS group")
    )
    rows = detect_communities(
        create_edges_df(spark, [*clique_edges, (3, 4, 1), (0, 0, 50)]), initial_df
    ).collect()
    assert [row.community for row in sorted(rows)] == [0, 0, 0, 0, 4, 4, 4, 4]


def test_empty_input_returns_no_communities(spark, empty_folder):
    assert queries.zone_flow_communities(spark, empty_folder).collect() == []
