"""Clustering of locations by their hour-of-day pickup distribution."""

from functools import partial
from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from tripstar.plans.star import read_resolved_facts
from tripstar.session import run_concurrently
from tripstar.sources.scratch import materialize
from tripstar.sources.tables import Tables

_HOURS = range(24)
_NUM_INITIALIZATIONS = 4


def build_daily_profiles(tables: Tables) -> DataFrame:
    """Return each location's total ``pickups`` and a ``profile`` of shares by hour of day."""
    hourly_counts = (
        read_resolved_facts(tables, "pickup_datetime", "pickup_location_id")
        .groupBy("pickup_location_id", F.hour("pickup_datetime").alias("hour"))
        .count()
    )
    by_hour = map_from_entries(collect_list(struct("hour", "count")))
    location_counts = hourly_counts.groupBy(
        col("pickup_location_id").alias("location_id")
    ).agg(F.sum("count").alias("pickups"), by_hour.alias("by_hour"))
    shares = transform(
        lit(list(_HOURS)),
        lambda hour: zeroifnull(col("by_hour")[hour]) / col("pickups"),
    )
    return location_counts.select("location_id", "pickups", shares.alias("profile"))


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster profiles with k-means, using each cluster's lowest location ID as its ID.

    ``distance`` is the Euclidean distance from a profile to its centroid. Fewer than
    ``num_clusters`` clusters are returned only if there are fewer distinct profiles.
    """
    points = materialize(profiles).withColumn("features", array_to_vector("profile"))
    if (
        points.select("profile").distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        assignments = points.withColumn("prediction", col("profile"))
    else:
        assignments = _fit_best_kmeans(points, num_clusters).transform(points)

    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    centroids = assignments.groupBy("prediction").agg(
        F.min("location_id").alias("cluster_id"), mean_profile.alias("centre")
    )
    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(broadcast(centroids), "prediction").select(
        "location_id", "pickups", "cluster_id", distance.alias("distance")
    )


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty cluster."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, tol=1e-9, maxIter=500).fit(points)

    for base_seed in count(step=_NUM_INITIALIZATIONS):
        jobs = (
            partial(fit, base_seed + offset) for offset in range(_NUM_INITIALIZATIONS)
        )
        models = run_concurrently(points.sparkSession, *jobs)
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if all(model.summary.clusterSizes):
                return model
