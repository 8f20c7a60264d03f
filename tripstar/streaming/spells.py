"""Gap-based sessionization of pickups per location."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import DataStreamWriter

from tripstar.functions.clock import month_number
from tripstar.schemas import LONG, PICKUP_TIME, TIMESTAMP_NTZ, build_schema
from tripstar.sources.parquet_table import MonthlyTable
from tripstar.sources.scratch import materialize
from tripstar.streaming.running import create_foreach_batch_writer

_SESSIONS_SCHEMA = build_schema(
    location_id=LONG,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    pickups=LONG,
    batches=LONG,
)


class PickupSessionizer:
    """Maintains a table of sessions, which end when more than ``gap`` passes without a pickup.

    Each batch is pre-aggregated into tumbling windows of length ``gap``, which cannot contain a
    session boundary. Even the busiest location therefore produces one row per window, regardless
    of trip volume. The windows are then merged with the stored sessions, so a late-arriving trip
    can bridge two sessions.

    Stored sessions are split at calendar month boundaries, so a batch reads and writes only the
    partitions of its own pickups. The few sessions near a month boundary are merged on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=10)
    ):
        self.folder = folder
        self.gap = gap
        self.table = MonthlyTable(
            spark, f"{folder}/spells", _SESSIONS_SCHEMA, "first_pickup", key="batches"
        )

    def read(self) -> DataFrame:
        segments_df = self.table.read().drop("batches")
        padded_bounds = col("first_pickup") - self.gap, col("last_pickup") + self.gap
        is_within_month = month_number(padded_bounds[0]) == month_number(
            padded_bounds[1]
        )
        merged_df = self._join_up(segments_df.where(~is_within_month), ["location_id"])
        return segments_df.where(is_within_month).unionByName(merged_df)

    def writer(self, trips: DataFrame) -> DataStreamWriter:
        pickups_df = trips.select(col("pulocationid").alias("location_id"), PICKUP_TIME)
        return create_foreach_batch_writer(
            pickups_df.dropna(), self.folder, self.add_batch
        )

    def add_batch(self, pickups_df: DataFrame, batch_id: int) -> None:
        # Sessions are stored with the number of batches processed, so replayed batches are skipped.
        if batch_id < self.table.last_key():
            return
        time_window = window(
            PICKUP_TIME, f"{self.gap // timedelta(microseconds=1)} microseconds"
        )
        windowed_df = pickups_df.groupBy(
            "location_id", time_window, month_number(col(PICKUP_TIME))
        ).agg(
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
            count("*").alias("pickups"),
        )
        windowed_df = materialize(
            windowed_df.select("location_id", "first_pickup", "last_pickup", "pickups")
        )
        if months := self.table.months_of(windowed_df):
            segments_df = windowed_df.unionByName(
                self.table.read(months).drop("batches")
            )
            segments_df = segments_df.withColumn(
                "month", month_number(col("first_pickup"))
            )
            group_keys = ["month", "location_id"]
            sessions_df = self._join_up(
                segments_df.repartitionByRange(*group_keys), group_keys
            )
            self.table.replace_months(
                sessions_df.withColumn("batches", lit(batch_id + 1)), months
            )

    def _join_up(self, segments_df: DataFrame, group_keys: list[str]) -> DataFrame:
        """Merge session segments in each group that overlap or are at most ``gap`` apart."""
        window_spec = Window.partitionBy(*group_keys).orderBy("first_pickup")
        previous_max_end = F.max("last_pickup").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            segments_df.withColumn(
                "after_break", col("first_pickup") - previous_max_end > self.gap
            )
            .withColumn("spell", count_if("after_break").over(window_spec))
            .groupBy(*group_keys, "spell")
            .agg(
                F.min("first_pickup").alias("first_pickup"),
                F.max("last_pickup").alias("last_pickup"),
                F.sum("pickups").alias("pickups"),
            )
            .drop("spell")
        )
