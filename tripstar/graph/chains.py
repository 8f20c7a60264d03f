"""Link trips into the fewest chains that could each be driven by one cab (minimum path cover).

Maximizing the number of links minimizes the number of chains, and each (vendor, location) group
can be matched independently. Within a group, FIFO matching is optimal: each pickup takes the
earliest unmatched dropoff within the wait limit. The queue is evaluated for all pickups in
parallel, so no task has to process an entire group.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tripstar.functions.clock import seconds_between
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.operators.sequence import with_running_totals
from tripstar.plans.star import ROUTE_COLUMNS, TIME_COLUMNS, read_resolved_facts
from tripstar.sources.scratch import materialize, materialize_with_metrics
from tripstar.sources.tables import Tables

_BLOCK_ROWS = 64
_UNBOUNDED = 2**62


def chain_trips(
    tables: Tables, max_wait: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each trip's ``chain_id``, ``chain_position``, ``idle_seconds`` and vendor chain count.

    A trip can follow an earlier trip by the same vendor that ended at its pickup location at most
    ``max_wait`` before the pickup. The chain ID is the ID of its first trip. Fact rows are excluded
    if the vendor, a timestamp or a location is missing, or if the dropoff is not after the pickup.
    """
    trips = read_resolved_facts(
        tables, *TIME_COLUMNS, *ROUTE_COLUMNS, where=isnotnull("vendor_id")
    )
    trips = trips.where(col("dropoff_datetime") > col("pickup_datetime"))
    trips, metrics = materialize_with_metrics(
        trips.select("trip_id", "vendor_id", *TIME_COLUMNS, *ROUTE_COLUMNS),
        count=count("*"),
    )
    linked_trips = materialize(_link_trips(trips, metrics["count"], max_wait))
    heads_by_vendor = linked_trips.where(isnull("previous_id")).groupBy("vendor_id")
    chain_counts = Lookup(
        materialize(heads_by_vendor.agg(count("*").alias("vendor_chains"))),
        ["vendor_id"],
    )
    chained_trips = join_lookups(linked_trips, chain_counts, row_id="trip_id").join(
        _compute_chain_positions(linked_trips), "trip_id"
    )
    return chained_trips.select(
        "trip_id",
        "vendor_id",
        "chain_id",
        "chain_position",
        "idle_seconds",
        "vendor_chains",
    )


def _link_trips(trips: DataFrame, trip_count: int, max_wait: timedelta) -> DataFrame:
    """Match pickups to dropoffs, adding ``previous_id`` and ``idle_seconds`` (null if unmatched).

    Dropoffs and pickups are numbered separately in (vendor, location, time) order. Pickup j can
    match dropoffs in the range ``(gone, arrived]`` and advances the queue offset to
    ``min(max(previous_offset + 1, gone + 1), arrived)``. Subtracting j turns each step into a clamp
    of the previous value, so the recurrence can be computed with a prefix scan.
    """

    def build_event(endpoint: str, timestamp: Column, event_type: int) -> Column:
        location = col(f"{endpoint}_location_id").alias("location_id")
        return struct(location, timestamp.alias("time"), lit(event_type).alias("kind"))

    expiry, pickup, dropoff = range(3)
    pickup_time, dropoff_time = map(col, TIME_COLUMNS)
    trip_events = array(
        build_event("pickup", pickup_time - max_wait, expiry),
        build_event("pickup", pickup_time, pickup),
        build_event("dropoff", dropoff_time, dropoff),
    )
    event_type = col("kind")
    events = with_running_totals(
        trips.select("trip_id", "vendor_id", inline(trip_events)),
        ["vendor_id", "location_id", "time", "kind", "trip_id"],
        cab=(event_type == dropoff).cast("int"),
        turn=(event_type == pickup).cast("int"),
    )
    events = materialize(events)

    expired_counts = events.where(event_type == expiry).select(
        "trip_id", col("cab").alias("gone")
    )
    pickups = events.where(event_type == pickup).withColumnRenamed("cab", "arrived")
    pickups = materialize(
        pickups.join(expired_counts, "trip_id").withColumn("row", col("turn") - 1)
    )
    num_expired = col("gone")
    num_arrived = col("arrived")
    row_index = col("row")
    clamps = pickups.select(
        row_index,
        array(num_expired - row_index, num_arrived - row_index - 1).alias("limits"),
    )
    next_cab = greatest(col("before") + row_index, num_expired) + 1
    assignments = pickups.join(_prefix_scan_clamps(clamps, trip_count), "row")
    # Cab numbers start at 1, so negating the index gives unmatched pickups unique, unused join keys.
    assignments = assignments.withColumn(
        "cab", when(next_cab <= num_arrived, next_cab).otherwise(-row_index)
    )

    dropoffs = events.where(event_type == dropoff).select("cab", "trip_id", "time")
    linked_trips = assignments.join(
        dropoffs.toDF("cab", "previous_id", "free_since"), "cab", "left"
    )
    idle_seconds = seconds_between(col("free_since"), col("time"))
    return linked_trips.select(
        "trip_id", "vendor_id", "previous_id", idle_seconds.alias("idle_seconds")
    )


def _prefix_scan_clamps(clamps: DataFrame, row_count: int) -> DataFrame:
    """Compute ``before`` for each zero-based ``row``: 0, clamped by all earlier ``limits`` in order.

    This is an exclusive prefix scan. Consecutive clamps compose, so each block is reduced to one
    clamp, those are scanned recursively, and each block is then scanned from its starting value.
    """
    if row_count <= 1:
        return clamps.select("row", lit(0).cast("long").alias("before"))

    def clamp(value: Column, step: Column) -> Column:
        return least(greatest(value, step["limits"][0]), step["limits"][1])

    block_index = call_function("div", col("row"), lit(_BLOCK_ROWS)).alias("row")
    steps = sort_array(collect_list(struct("row", "limits"))).alias("steps")
    blocks = materialize(clamps.groupBy(block_index).agg(steps))
    composed_limits = aggregate(
        "steps",
        lit([-_UNBOUNDED, _UNBOUNDED]),
        lambda limits, step: transform(limits, lambda limit: clamp(limit, step)),
    )
    block_count = (row_count - 1) // _BLOCK_ROWS + 1
    block_starts = _prefix_scan_clamps(
        blocks.select("row", composed_limits.alias("limits")), block_count
    )
    prefix_values = aggregate(
        "steps",
        array("before"),
        lambda acc, step: array_append(acc, clamp(element_at(acc, -1), step)),
    )
    exploded_values = posexplode(F.slice(prefix_values, 1, size("steps")))
    exploded_df = blocks.join(block_starts, "row").select("row", exploded_values)
    return exploded_df.select(col("row") * _BLOCK_ROWS + col("pos"), "col").toDF(
        "row", "before"
    )


def _compute_chain_positions(linked_trips: DataFrame) -> DataFrame:
    """Find each trip's chain ID and position by pointer jumping, doubling the stride each round."""
    state = linked_trips.select(
        "trip_id",
        "previous_id",
        col("trip_id").alias("chain_id"),
        lit(1).cast("long").alias("chain_position"),
    )
    while True:
        state, metrics = materialize_with_metrics(
            state, unfinished=count("previous_id")
        )
        if not metrics["unfinished"]:
            return state.drop("previous_id")
        predecessors = state.toDF("previous_id", "further_id", "earliest_id", "length")
        updated_state = state.join(predecessors, "previous_id").select(
            "trip_id",
            "further_id",
            "earliest_id",
            col("chain_position") + col("length"),
        )
        state = state.where(isnull("previous_id")).union(updated_state)
