"""Build graph edges from the trip fact table."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripstar.operators.grouping import exact_quantiles
from tripstar.plans.star import ROUTE_COLUMNS, read_resolved_facts
from tripstar.sources.scratch import materialize
from tripstar.sources.tables import Tables

ENDPOINT_COLUMNS = ("source", "target")


def _get_trip_edges(tables: Tables) -> DataFrame:
    return read_resolved_facts(tables, *ROUTE_COLUMNS).withColumnsRenamed(
        dict(zip(ROUTE_COLUMNS, ENDPOINT_COLUMNS))
    )


def build_trip_count_edges(tables: Tables) -> DataFrame:
    """Return one edge per route, weighted by trip count. Self-loops are included."""
    return materialize(
        _get_trip_edges(tables)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(count("*").alias("weight"))
    )


def build_travel_time_edges(tables: Tables) -> DataFrame:
    """Return one edge per route, weighted by median duration in minutes, excluding self-loops."""
    timed_trips = drop_self_loops(_get_trip_edges(tables)).where(
        col("trip_duration_minutes") > 0
    )
    medians = exact_quantiles(
        timed_trips,
        ENDPOINT_COLUMNS,
        "trip_duration_minutes",
        {"weight": Fraction(1, 2)},
    )
    return materialize(medians.select(*ENDPOINT_COLUMNS, "weight"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(col("source") != col("target"))


def extract_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct source or target ``node`` with its total outgoing ``out_weight``."""
    endpoints = edges.select("source", "weight").union(edges.select("target", lit(0)))
    return endpoints.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
