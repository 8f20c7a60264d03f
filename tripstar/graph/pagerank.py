"""Weighted PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from tripstar.graph.network import extract_nodes
from tripstar.sources.scratch import materialize, materialize_with_metrics

_ITERATIONS_PER_JOB = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its ``out_weight`` and PageRank ``score``. Scores sum to 1.

    Dangling nodes (no outgoing edges) distribute their score uniformly across all nodes. Iteration
    stops when the L1 change in scores over one iteration is below ``tolerance``.
    """
    is_dangling = col("out_weight") == 0
    nodes, counts = materialize_with_metrics(
        extract_nodes(edges), nodes=count("*"), dead_ends=count_if(is_dangling)
    )
    num_nodes = counts["nodes"] or 1
    scores = nodes.withColumn("score", lit(1 / num_nodes))
    dangling_mass = counts["dead_ends"] / num_nodes

    # Add a zero-weight self-loop to each node. This carries its columns through each iteration and
    # retains nodes with no incoming edges, without a second join.
    normalized_edges = edges.join(nodes, col("source") == col("node")).select(
        "node", "target", (col("weight") / col("out_weight")).alias("share")
    )
    self_loops = nodes.withColumns({"target": col("node"), "share": lit(0.0)})
    transitions = materialize(
        normalized_edges.unionByName(self_loops, allowMissingColumns=True)
    )

    score = col("score")
    incoming_score = damping * F.sum(score * col("share"))
    passthrough_columns = (
        F.max("out_weight").alias("out_weight"),
        F.max(when(isnotnull("out_weight"), score)).alias("previous"),
    )
    while counts["nodes"]:
        # The dangling mass is updated only once per job, which does not change the fixed point.
        next_score = (
            incoming_score + (1 - damping + damping * dangling_mass) / num_nodes
        ).alias("score")
        for _ in range(_ITERATIONS_PER_JOB):
            contributions = scores.select("node", "score").join(transitions, "node")
            scores = contributions.groupBy(col("target").alias("node")).agg(
                next_score, *passthrough_columns
            )
        scores, metrics = materialize_with_metrics(
            scores,
            total=F.sum(score),
            stranded=F.sum(when(is_dangling, score).otherwise(0.0)),
            moved=F.sum(F.abs(score - col("previous"))),
        )
        scores = scores.withColumn("score", score / metrics["total"])
        dangling_mass = metrics["stranded"] / metrics["total"]
        if metrics["moved"] + abs(metrics["total"] - 1) < tolerance:
            break
    return scores.select("node", "out_weight", "score")
