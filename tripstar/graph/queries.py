"""Graph analytics queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstar.graph.chains import chain_trips
from tripstar.graph.communities import detect_communities
from tripstar.graph.network import (
    ENDPOINT_COLUMNS,
    build_travel_time_edges,
    build_trip_count_edges,
)
from tripstar.graph.pagerank import pagerank
from tripstar.graph.paths import shortest_paths
from tripstar.graph.regions import find_catchment_regions
from tripstar.operators.grouping import latest_per_key
from tripstar.plans.warehouse import open_tables
from tripstar.schemas import LONG, TOTAL


def zone_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each location's PageRank in the trip graph."""
    scores = pagerank(build_trip_count_edges(open_tables(spark, sf_dir)))
    return scores.toDF("location_id", "departures", "score")


def zone_fastest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fastest travel time over observed routes and the direct time per location pair."""
    direct_edges = build_travel_time_edges(open_tables(spark, sf_dir))
    scaled_edges = direct_edges.withColumn("weight", (col("weight") * 100).cast(LONG))
    fastest_paths = shortest_paths(scaled_edges).join(
        direct_edges, list(ENDPOINT_COLUMNS), "left"
    )
    return fastest_paths.select(
        col("source").alias("origin_id"),
        col("target").alias("destination_id"),
        (col("length").cast(TOTAL) / 100).cast(TOTAL).alias("fastest_minutes"),
        col("weight").alias("direct_minutes"),
    )


def zone_catchment_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group locations into regions by linking each to its most frequent destination."""
    regions = find_catchment_regions(build_trip_count_edges(open_tables(spark, sf_dir)))
    return regions.toDF(
        "location_id", "main_destination_id", "region_id", "region_size"
    )


def zone_flow_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect service areas densely connected by trips, using boroughs as initial communities."""
    tables = open_tables(spark, sf_dir)
    latest_locations = latest_per_key(
        tables["location_dim"], ["location_id"], by="location_sk"
    )
    boroughs = latest_locations.select("location_id", "borough").toDF("node", "group")
    communities = detect_communities(build_trip_count_edges(tables), start=boroughs)
    return communities.toDF("location_id", "strength", "community_id")


def cab_trip_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link trips into the fewest feasible single-cab chains, with idle time before each trip."""
    return chain_trips(open_tables(spark, sf_dir))
