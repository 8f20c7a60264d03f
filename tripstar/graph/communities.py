"""Louvain-style community detection that optimizes modularity through local moves and merges."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when, xxhash64

from tripstar.graph.network import ENDPOINT_COLUMNS, extract_nodes, drop_self_loops
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.sources.scratch import materialize, materialize_with_metrics

# Modularity gains below this threshold are treated as floating-point error.
_EPSILON = 1e-12


class _CommunityAssignment(NamedTuple):
    """Nodes with their current ``community``, ``best`` candidate and its modularity ``gain``."""

    nodes: DataFrame
    modularity: float
    willing_to_move: int


def detect_communities(
    edges: DataFrame, start: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community``, labelled by its lowest node ID.

    Edge direction and self-loops are ignored. Communities are initialized from the ``group`` column
    of ``start``, and modularity never decreases. The search converges when no merge of two
    communities improves modularity and no single-node move gains more than ``tolerance``.
    """
    directed_edges = drop_self_loops(edges).select(*ENDPOINT_COLUMNS, "weight")
    symmetric_edges = _sum_edge_weights(
        directed_edges.union(directed_edges.select("target", "source", "weight"))
    )
    undirected_edges, metrics = materialize_with_metrics(
        symmetric_edges, strength=F.sum("weight")
    )
    total_strength = float(metrics["strength"] or 1)
    initial_nodes = (
        extract_nodes(undirected_edges)
        .withColumnRenamed("out_weight", "strength")
        .join(start, "node", "left")
    )
    nodes = materialize(
        initial_nodes.select("node", "strength", xxhash64("group").alias("community"))
    )

    while True:
        nodes, _ = _optimize_modularity(
            undirected_edges, nodes, total_strength, tolerance
        )
        # Merging two communities is equivalent to moving a node in the aggregated community graph.
        communities, any_merged = _optimize_modularity(
            *_build_community_graph(undirected_edges, nodes), total_strength, _EPSILON
        )
        if not any_merged:
            break
        nodes = materialize(
            _relabel_communities(nodes, communities.select("node", "community"))
        )
    return _relabel_communities(nodes, nodes.groupBy("community").agg(F.min("node")))


def _optimize_modularity(
    edges: DataFrame, nodes: DataFrame, total_strength: float, tolerance: float
) -> tuple[DataFrame, bool]:
    """Move nodes until no gain exceeds ``tolerance``. Return the nodes and whether any moved.

    All eligible nodes move at once. Simultaneous moves can cancel out, so a step that does not
    improve modularity is retried with the top half by gain. A single move always succeeds.
    """
    initial = assignment = _evaluate_assignment(edges, nodes, total_strength, tolerance)
    move_count = assignment.willing_to_move
    while move_count:
        should_move = col("gain") > tolerance
        if move_count < assignment.willing_to_move:
            should_move = _is_top_n_by_gain(assignment.nodes, move_count)
        community = (
            when(should_move, col("best"))
            .otherwise(col("community"))
            .alias("community")
        )
        updated_nodes = assignment.nodes.select("node", "strength", community)
        candidate = _evaluate_assignment(
            edges, updated_nodes, total_strength, tolerance
        )
        if move_count == 1 or candidate.modularity > assignment.modularity + _EPSILON:
            assignment = candidate
            move_count = candidate.willing_to_move
        else:
            move_count //= 2
    return (
        assignment.nodes.select("node", "strength", "community"),
        assignment is not initial,
    )


def _is_top_n_by_gain(nodes: DataFrame, n: int) -> Column:
    """Return a predicate matching exactly the top ``n`` nodes by gain, breaking ties by node ID."""
    sort_key = struct("gain", "node")
    cutoff = nodes.orderBy(sort_key.desc()).offset(n - 1).first()
    return sort_key >= struct(
        lit(cutoff.gain).alias("gain"), lit(cutoff.node).alias("node")
    )


def _evaluate_assignment(
    edges: DataFrame, nodes: DataFrame, total_strength: float, tolerance: float
) -> _CommunityAssignment:
    """Compute the modularity of a community assignment and each node's best move.

    Only neighbouring communities are tried, as a node without a self-loop cannot gain more elsewhere.
    """
    target_communities = nodes.select("node", "community").toDF("target", "candidate")
    neighbours = edges.join(target_communities, "target").select(
        "source", "candidate", "weight"
    )
    candidate_weights = (
        neighbours.union(nodes.select("node", "community", lit(0)))
        .groupBy(col("source").alias("node"), "candidate")
        .agg(F.sum("weight").alias("weight"))
    )
    community_strengths = (
        nodes.groupBy("community").sum("strength").toDF("candidate", "size")
    )
    candidates = join_lookups(
        candidate_weights, Lookup(community_strengths, ["candidate"]), row_id="node"
    ).join(nodes, "node")

    # Affinity is a node's edge weight to a community minus the weight expected under the null model.
    is_current = col("candidate") == col("community")
    node_share = col("strength") / total_strength
    other_members_share = col("size") / total_strength - when(
        is_current, node_share
    ).otherwise(0.0)
    affinity = col("weight") / total_strength - node_share * other_members_share
    best = F.max(struct(affinity, "candidate"))
    current_affinity = F.max(when(is_current, affinity))
    best_moves = candidates.groupBy("node", "strength", "community").agg(
        best["candidate"].alias("best"),
        (2 * (F.max(affinity) - current_affinity)).alias("gain"),
        (current_affinity - node_share * node_share).alias("modularity"),
    )
    scored_nodes, metrics = materialize_with_metrics(
        best_moves,
        modularity=F.sum("modularity"),
        willing=count_if(col("gain") > tolerance),
    )
    return _CommunityAssignment(scored_nodes, metrics["modularity"], metrics["willing"])


def _build_community_graph(
    edges: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Collapse each community into one node with its own label, and return the edges and nodes."""
    for endpoint in ENDPOINT_COLUMNS:
        membership = nodes.select(col("node").alias(endpoint), "community")
        edges = (
            edges.join(membership, endpoint)
            .drop(endpoint)
            .withColumnRenamed("community", endpoint)
        )
    communities = nodes.groupBy("community").agg(F.sum("strength").alias("strength"))
    return materialize(
        _sum_edge_weights(drop_self_loops(edges))
    ), communities.withColumn("node", col("community"))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*ENDPOINT_COLUMNS).agg(F.sum("weight").alias("weight"))


def _relabel_communities(nodes: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Relabel communities using a mapping from old to new labels."""
    lookup = Lookup(label_mapping.toDF("community", "new_name"), ["community"])
    joined_df = join_lookups(nodes, lookup, row_id="node")
    return joined_df.select("node", "strength", col("new_name").alias("community"))
