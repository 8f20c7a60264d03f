"""All-pairs shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tripstar.graph.network import ENDPOINT_COLUMNS, drop_self_loops
from tripstar.sources.scratch import materialize_with_metrics


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path ``length`` for every reachable pair of distinct nodes.

    Weights must be positive integers. Runs Bellman-Ford from all sources at once. Each iteration
    extends only the paths improved by the previous one, so the work shrinks until convergence.
    """
    next_hops = edges.select(col("source").alias("via"), "target", "weight")
    paths = drop_self_loops(edges).select(
        *ENDPOINT_COLUMNS, col("weight").alias("length"), lit(True).alias("improved")
    )
    while True:
        frontier = paths.where("improved").withColumnRenamed("target", "via")
        extended_paths = drop_self_loops(frontier.join(next_hops, "via")).select(
            *ENDPOINT_COLUMNS,
            (col("length") + col("weight")).alias("length"),
            lit(None).alias("known")
        )
        candidates = extended_paths.union(
            paths.select(*ENDPOINT_COLUMNS, "length", "length")
        )
        best_paths = candidates.groupBy(*ENDPOINT_COLUMNS).agg(
            F.min("length").alias("length"),
            (~F.min("length").eqNullSafe(F.min("known"))).alias("improved"),
        )
        paths, counts = materialize_with_metrics(
            best_paths, improved=count_if("improved")
        )
        if not counts["improved"]:
            return paths.drop("improved")
