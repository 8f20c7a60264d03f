"""Streaming aggregations over windows of local event time.

Spark's state store holds one row per place and window, so it grows with the time range rather than
with trip volume. Each batch upserts the aggregates it changed, which makes replays idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, window
from pyspark.sql.streaming import DataStreamWriter

from tripstar.functions.measures import trips_and_revenue
from tripstar.plans import cleaning
from tripstar.plans.locations import LOCATION_SCD2, with_pickup_attribute
from tripstar.schemas import DROPOFF_TIME, PICKUP_TIME
from tripstar.sources.parquet_table import MonthlyTable
from tripstar.streaming.running import create_foreach_batch_writer


class StreamingAggregateTable:
    """Upserts a streaming aggregate into a table keyed by its place and window start columns."""

    def __init__(self, folder: str, aggregates_df: DataFrame, place: str, start: str):
        self.folder = folder
        self.totals = aggregates_df
        self.key = (place, start)
        self.table = MonthlyTable(
            aggregates_df.sparkSession,
            f"{folder}/totals",
            aggregates_df.schema.toNullable(),
            dated_by=start,
        )

    def writer(self) -> DataStreamWriter:
        return create_foreach_batch_writer(
            self.totals, self.folder, self.add_batch, mode="update"
        )

    def add_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(updates_df, self.key)


def aggregate_hourly_pickups(folder: str, trips: DataFrame) -> StreamingAggregateTable:
    """Count accepted trips and their passengers per pickup location and hour."""
    valid_df = cleaning.filter_accepted_trips(trips).where(isnotnull("pulocationid"))
    hourly_df = (
        cleaning.with_defaults(valid_df)
        .groupBy(
            col("pulocationid").alias("location_id"), window(PICKUP_TIME, "1 hour")
        )
        .agg(count("*").alias("pickups"), F.sum("passenger_count").alias("passengers"))
        .select(
            "location_id",
            col("window.start").alias("hour_start"),
            "pickups",
            "passengers",
        )
    )
    return StreamingAggregateTable(folder, hourly_df, "location_id", "hour_start")


def aggregate_sliding_revenue(
    folder: str,
    trips: DataFrame,
    location_history: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> StreamingAggregateTable:
    """Aggregate trips and revenue per current pickup borough over sliding dropoff-time windows."""
    facts_df = cleaning.conform_to_fact_schema(cleaning.filter_fact_trips(trips))
    windowed_df = (
        with_pickup_attribute(
            facts_df, LOCATION_SCD2.current(location_history), "borough"
        )
        .groupBy("borough", window(DROPOFF_TIME, window_duration, slide_duration))
        .agg(*trips_and_revenue())
        .select(
            "borough", col("window.start").alias("window_start"), "trips", "revenue"
        )
    )
    return StreamingAggregateTable(folder, windowed_df, "borough", "window_start")
