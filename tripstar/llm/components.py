"""Distributed connected components for graphs of any size and topology.

Rounds alternate the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The small-star step also merges components locally within each task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
)

from tripstar.llm.arrays import RaggedArray
from tripstar.llm.workers import Batches, rebatch, map_batches
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.sources.scratch import materialize, materialize_with_metrics

EDGE_SCHEMA = "node long, root long"

_NODES_PER_BATCH = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` are undirected and follow ``EDGE_SCHEMA``. No step collects a full adjacency list: a
    task leaves each node one edge to a smaller node, and edges from larger nodes are only counted.
    """
    edges = _merge_within_partitions(edges.select("node", array("root").alias("roots")))
    while True:
        min_neighbours, counts = materialize_with_metrics(
            _find_min_neighbours(edges), unsettled=count_if(col("degree") > 1)
        )
        if not counts["unsettled"]:
            return edges
        parent_lookup = Lookup(
            min_neighbours.select(col("node").alias("root"), "lowest"), ["root"]
        )
        edges_by_node = join_lookups(edges, parent_lookup, row_id="node").groupBy(
            "node"
        )
        roots = collect_set(coalesce("lowest", "root")).alias("roots")
        edges = _merge_within_partitions(edges_by_node.agg(roots))


def build_star_edges(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Reduce each component to a star, with one edge from every other node to its minimum node."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    sources, targets = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[sources] != parent[targets]).any():
        sources = parent[sources[is_unmerged]]
        targets = parent[targets[is_unmerged]]
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_non_root = nodes[parent] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("node", "root")).alias("node"), "root")
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("degree")
    )
    return nodes.where(col("lowest") < col("node"))


def _merge_within_partitions(neighbours: DataFrame) -> DataFrame:
    def merge_components(batches: Batches) -> Batches:
        for batch in rebatch(batches, _NODES_PER_BATCH):
            roots = RaggedArray.of_lists(batch["roots"])
            yield build_star_edges(
                batch["node"].to_numpy()[roots.owners()], roots.values
            )

    return materialize(
        map_batches(neighbours, merge_components, EDGE_SCHEMA).distinct()
    )
