"""Catchment regions formed by following each node's highest-weight outgoing edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, least

from tripstar.graph.network import extract_nodes, drop_self_loops
from tripstar.operators.grouping import top_per_group
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.sources.scratch import materialize


def find_catchment_regions(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``main_target``, ``region`` and ``region_size``.

    The main target is the target of the node's highest-weight outgoing edge, ignoring self-loops
    and breaking ties by lowest id. A region is a connected component of the main-target graph,
    identified by its minimum node id.
    """
    order_by = [desc("weight"), "target"]
    top_edges = top_per_group(
        drop_self_loops(edges), ["source"], order_by, 1, rank="position"
    )
    main_targets = top_edges.select("source", "target").toDF("node", "main_target")
    labelled = _label_by_cycle(
        extract_nodes(edges).select("node").join(main_targets, "node", "left")
    )
    regions = labelled.groupBy("label").agg(
        F.min("node").alias("region"), count("*").alias("region_size")
    )
    return join_lookups(labelled, Lookup(regions, ["label"]), row_id="node").drop(
        "label"
    )


def _label_by_cycle(nodes: DataFrame) -> DataFrame:
    """Add a ``label`` that identifies each node's connected component, using pointer jumping.

    Following main targets always ends in a cycle, and each region has exactly one. Every node
    tracks a pointer (``ahead``) and the minimum node id on the path to it (``lowest``). Each
    iteration doubles the jump distance, so the iteration count is logarithmic in the longest chain.
    """
    successor = coalesce("main_target", "node")
    pointers = materialize(
        nodes.withColumns({"ahead": successor, "lowest": least("node", successor)})
    )
    while True:
        next_pointers = pointers.select("node", "ahead", "lowest").toDF(
            "ahead", "further", "label"
        )
        advanced_pointers = join_lookups(
            pointers, Lookup(next_pointers, ["ahead"]), row_id="node"
        ).withColumns({"ahead": col("further"), "lowest": least("lowest", "label")})
        labelled = materialize(advanced_pointers.drop("further"))

        # A label is always a node in the same region, so labels have converged once both
        # endpoints of every edge agree.
        target_labels = labelled.select("node", "label").toDF(
            "main_target", "target_label"
        )
        edge_labels = join_lookups(
            labelled, Lookup(target_labels, ["main_target"]), row_id="node"
        )
        if edge_labels.where(col("label") != col("target_label")).isEmpty():
            return labelled.select(*nodes.columns, "label")
        pointers = labelled.drop("label")
