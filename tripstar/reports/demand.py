"""Taxi demand reports by time and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    weekday,
    zeroifnull,
)

from tripstar.functions.clock import hour_start
from tripstar.functions.logic import all_not_null
from tripstar.operators.grouping import top_per_group
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.operators.sequence import with_running_total
from tripstar.plans.star import TIME_COLUMNS, read_resolved_facts
from tripstar.sources.tables import Tables


def hourly_pickups(tables: Tables) -> DataFrame:
    """Count ``pickups`` per ``location_id`` and ``hour_start``, omitting hours with none."""
    return (
        read_resolved_facts(tables, "pickup_datetime", "pickup_location_id")
        .groupBy(
            col("pickup_location_id").alias("location_id"),
            hour_start(col("pickup_datetime")).alias("hour_start"),
        )
        .agg(count("*").alias("pickups"))
    )


def demand_by_weekday_and_hour(tables: Tables) -> DataFrame:
    """Aggregate trips, passengers and mean duration by pickup weekday and hour."""
    measures = {
        "trips": count("*"),
        "passengers": F.sum("passenger_count"),
        "minutes": F.sum("trip_duration_minutes"),
        "timed_trips": count("trip_duration_minutes"),
    }
    # Pre-aggregating on the join key shares the join's shuffle and reduces each hot key to one row.
    pickup_time = col("full_datetime")
    hourly = (
        tables["trips_fact"]
        .groupBy(col("pickup_datetime_id").alias("datetime_id"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(tables["datetime_dim"].select("datetime_id", pickup_time), "datetime_id")
        .groupBy(
            pickup_time.cast("date").alias("day"),
            F.hour(pickup_time).cast("smallint").alias("hour"),
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    mean_duration = try_divide(F.sum("minutes").cast("double"), F.sum("timed_trips"))
    return hourly.groupBy(weekday("day").cast("smallint").alias("weekday"), "hour").agg(
        F.sum("trips").alias("trips"),
        count("*").alias("active_days"),
        avg("trips").alias("trips_per_day"),
        zeroifnull(F.sum("passengers")).alias("passengers"),
        mean_duration.alias("mean_duration_minutes"),
    )


def net_flow(tables: Tables) -> DataFrame:
    """Compute arrivals minus departures per location and hour, with a daily running total."""

    def build_event(endpoint: str) -> Column:
        return struct(
            col(f"{endpoint}_datetime_id").alias("datetime_id"),
            col(f"{endpoint}_location_sk").alias("location_sk"),
            lit(endpoint == "dropoff").alias("arrives"),
        )

    # Unpivot pickups and dropoffs into rows so that each dimension is joined only once.
    events = inline(array(build_event("pickup"), build_event("dropoff")))
    datetime_lookup = Lookup(
        tables["datetime_dim"].select("datetime_id", "full_datetime"), ["datetime_id"]
    )
    location_lookup = Lookup(
        tables["location_dim"].select("location_sk", "location_id"), ["location_sk"]
    )
    hourly = (
        join_lookups(
            tables["trips_fact"].select("trip_id", events),
            datetime_lookup,
            location_lookup,
            row_id="trip_id",
        )
        .where(all_not_null("location_id", "full_datetime"))
        .groupBy("location_id", hour_start(col("full_datetime")).alias("hour_start"))
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
    )
    day_window = Window.partitionBy(
        "location_id", col("hour_start").cast("date")
    ).orderBy("hour_start")
    return hourly.withColumn("day_balance", F.sum("net_flow").over(day_window))


def demand_spikes(tables: Tables, top_n: int = 3) -> DataFrame:
    """Return each location's top hours by excess pickups over the same hour in surrounding weeks."""
    # Partitioned by location, weekday and hour, a +/-14-day frame covers the 4 surrounding weeks.
    hour = col("hour_start")
    baseline_window = (
        Window.partitionBy("location_id", weekday(hour), F.hour(hour))
        .orderBy(unix_date(hour.cast("date")))
        .rangeBetween(-14, 14)
    )
    above_baseline = (
        hourly_pickups(tables)
        .withColumn(
            "baseline", (F.sum("pickups").over(baseline_window) - col("pickups")) / 4
        )
        .withColumn("excess", col("pickups") - col("baseline"))
        .where(col("excess") > 0)
    )
    order_by = [desc("excess"), hour]
    top_spikes = top_per_group(
        above_baseline, ["location_id"], order_by, top_n, rank="spike_rank"
    )
    return top_spikes.select(
        "location_id", "spike_rank", "hour_start", "pickups", "baseline", "excess"
    )


def peak_concurrency(tables: Tables) -> DataFrame:
    """Compute each day's peak concurrent trips with a sweep line over pickups and dropoffs."""
    pickup_time, dropoff_time = map(col, TIME_COLUMNS)

    def build_event(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("moment"), lit(delta).alias("change"))

    deltas = (
        read_resolved_facts(tables, *TIME_COLUMNS)
        .where(dropoff_time > pickup_time)
        .select(
            inline(array(build_event(pickup_time, 1), build_event(dropoff_time, -1)))
        )
        .groupBy("moment")
        .agg(
            count_if(col("change") > 0).alias("started"),
            F.sum("change").alias("change"),
        )
    )
    concurrency = with_running_total(deltas, "change", ["moment"], "under_way").where(
        col("started") > 0
    )
    earliest_peak = F.min(struct((-col("under_way")).alias("negated"), "moment"))
    daily = concurrency.groupBy(col("moment").cast("date").alias("pickup_date")).agg(
        F.sum("started").alias("trips_started"), earliest_peak.alias("peak")
    )
    return daily.select(
        "pickup_date",
        "trips_started",
        (-col("peak.negated")).alias("peak_trips"),
        col("peak.moment").alias("peak_at"),
    )
