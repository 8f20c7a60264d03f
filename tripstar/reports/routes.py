"""Route reports covering trip volume, duration, speed and wait time."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tripstar.functions.clock import seconds_between
from tripstar.functions.logic import or_unknown
from tripstar.functions.measures import trips_and_revenue
from tripstar.functions.numbers import exact_sum
from tripstar.months import LOAD_MONTH_COLUMNS
from tripstar.operators.grouping import exact_quantiles, top_per_group
from tripstar.operators.skew import HotKeys
from tripstar.operators.windows import OrderedGroups, least_after
from tripstar.plans.star import (
    ROUTE_COLUMNS,
    TIME_COLUMNS,
    read_enriched_facts,
    read_resolved_facts,
)
from tripstar.sources.scratch import materialize
from tripstar.sources.tables import Tables


def busiest_routes(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by trip count in each load month."""
    routes = (
        read_resolved_facts(tables, *ROUTE_COLUMNS)
        .groupBy(*LOAD_MONTH_COLUMNS, *ROUTE_COLUMNS)
        .agg(*trips_and_revenue())
    )
    order_by = [desc("trips"), desc("revenue"), *ROUTE_COLUMNS]
    top_routes = top_per_group(
        routes, LOAD_MONTH_COLUMNS, order_by, top_n, rank="route_rank"
    )
    return top_routes.select(
        *LOAD_MONTH_COLUMNS, "route_rank", *ROUTE_COLUMNS, "trips", "revenue"
    )


def duration_percentiles(tables: Tables) -> DataFrame:
    """Compute each route's exact p50, p90 and p95 durations and its buffer time (p95 - p50)."""
    percentiles = {
        f"p{percent}_minutes": Fraction(percent, 100) for percent in (50, 90, 95)
    }
    facts = read_resolved_facts(tables, *ROUTE_COLUMNS)
    buffer_minutes = (col("p95_minutes") - col("p50_minutes")).cast("decimal(8,2)")
    return (
        exact_quantiles(facts, ROUTE_COLUMNS, "trip_duration_minutes", percentiles)
        .withColumnRenamed("value_count", "trips")
        .withColumn("buffer_minutes", buffer_minutes)
    )


def borough_flows(tables: Tables) -> DataFrame:
    """Aggregate trips, miles and overall speed by pickup borough, dropoff borough and time of day."""
    has_distance_and_duration = isnotnull("trip_distance") & (
        col("trip_duration_minutes") > 0
    )
    borough_columns = ("pickup_borough", "dropoff_borough")
    flows = (
        read_enriched_facts(
            tables,
            *borough_columns,
            "pickup_time_of_day",
            where=has_distance_and_duration,
        )
        .groupBy(
            *map(or_unknown, borough_columns),
            or_unknown("pickup_time_of_day").alias("time_of_day"),
        )
        .agg(
            count("*").alias("trips"),
            exact_sum("trip_distance").alias("miles"),
            exact_sum("trip_duration_minutes").alias("minutes"),
        )
    )
    miles = col("miles").cast("double")
    minutes = col("minutes").cast("double")
    return flows.withColumn("speed_mph", 60 * miles / minutes)


def wait_for_next_pickup(tables: Tables) -> DataFrame:
    """For each dropoff, find the vendor's first strictly later pickup at the same location.

    This is a forward as-of join implemented as one ordered scan over pickup and dropoff events,
    which avoids a self-join on trips.
    """
    facts = read_resolved_facts(
        tables, *TIME_COLUMNS, *ROUTE_COLUMNS, where=isnotnull("vendor_id")
    )
    event_structs = (
        struct(
            col(f"{endpoint}_location_id").alias("location_id"),
            col(f"{endpoint}_datetime").alias("moment"),
            lit(endpoint == "dropoff").alias("is_dropoff"),
        )
        for endpoint in ("pickup", "dropoff")
    )
    events = materialize(
        facts.select("trip_id", "vendor_id", inline(array(*event_structs)))
    )

    # On timestamp ties, pickups sort before dropoffs so that they do not count as later.
    ordered_groups = OrderedGroups(
        ["vendor_id", "location_id"], ["moment", "is_dropoff", "trip_id"]
    )
    pickup_event = when(~col("is_dropoff"), struct("moment", "trip_id"))
    partitioned = ordered_groups.cut(events, HotKeys.find(events, ordered_groups.group))
    dropoffs = ordered_groups.scan(partitioned, next=least_after(pickup_event)).where(
        "is_dropoff"
    )
    return dropoffs.select(
        "trip_id",
        col("next.trip_id").alias("next_trip_id"),
        seconds_between(col("moment"), col("next.moment")).alias("wait_seconds"),
    )
