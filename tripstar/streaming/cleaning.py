"""Streaming jobs that clean and deduplicate trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from tripstar.functions.logic import any_of, all_not_null
from tripstar.functions.rules import passes_fact_rules
from tripstar.months import Month
from tripstar.plans import cleaning
from tripstar.plans.locations import with_pickup_attribute, deduplicate_zones
from tripstar.schemas import (
    BOOLEAN,
    LONG,
    PICKUP_TIME,
    TRIP_NATURAL_KEY,
    TRIPS_RAW,
    TIMESTAMP_NTZ,
    build_schema,
)
from tripstar.sources.parquet_table import MonthlyTable
from tripstar.streaming.running import create_foreach_batch_writer

_DEDUPLICATED_TRIPS_SCHEMA = build_schema(
    **{name: TRIPS_RAW[name].dataType for name in TRIP_NATURAL_KEY},
    is_reversal=BOOLEAN,
    src_row=LONG,
)


class TripRouter:
    """Routes valid trips, enriched with metrics and pickup zone, and rejects to separate tables.

    Both are Spark file sinks, which guarantee exactly-once output across restarts.
    """

    def __init__(self, folder: str, trips: DataFrame, zone_lookup_df: DataFrame):
        valid_df = cleaning.with_defaults(
            cleaning.without_nan(cleaning.filter_fact_trips(trips))
        )
        enriched_df = with_pickup_attribute(
            valid_df, deduplicate_zones(zone_lookup_df), "zone"
        )
        self.folder = folder
        self.routes = {
            "clean": cleaning.with_metrics(enriched_df).withColumnRenamed(
                "zone", "pickup_zone"
            ),
            "rejected": trips.where(~passes_fact_rules().eqNullSafe(True)),
        }

    def writers(self) -> list[DataStreamWriter]:
        return [
            df.writeStream.format("parquet").options(
                path=f"{self.folder}/{route}",
                checkpointLocation=f"{self.folder}/progress/{route}",
            )
            for route, df in self.routes.items()
        ]

    def read(self, route: str) -> DataFrame:
        """Read the output table for ``route``, either 'clean' or 'rejected'."""
        df = self.routes[route]
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.folder}/{route}")


class TripDeduplicator:
    """Deduplicates a stream of trips, no matter how late a duplicate arrives.

    A reversal is not a duplicate of the charge it cancels. The output table serves as the
    deduplication state, because a state store would have to retain every trip indefinitely. Each
    batch reads only its own pickup date ranges, and replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = MonthlyTable(
            spark,
            f"{folder}/trips",
            _DEDUPLICATED_TRIPS_SCHEMA,
            dated_by=PICKUP_TIME,
            sort_by=[PICKUP_TIME],
        )

    def writer(self, trips: DataFrame) -> DataStreamWriter:
        is_reversal = (col("total_amount") < 0).eqNullSafe(True)
        keyed_df = trips.where(all_not_null(*TRIP_NATURAL_KEY)).withColumn(
            "is_reversal", is_reversal
        )
        return create_foreach_batch_writer(
            keyed_df.select(*_DEDUPLICATED_TRIPS_SCHEMA.names),
            self.folder,
            self.add_batch,
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append trips not already in the table. Duplicates are combined before the shuffle."""
        dedup_key = [*TRIP_NATURAL_KEY, "is_reversal"]
        deduplicated_df = batch_df.groupBy(*dedup_key).agg(
            F.min("src_row").alias("src_row")
        )
        if self.table.exists():
            deduplicated_df = deduplicated_df.join(
                self.seen_on_days_of(batch_df), dedup_key, "left_anti"
            )
        # Range partitioning by time gives each task one or two months, and each file a few days.
        self.table.append(deduplicated_df.repartitionByRange(PICKUP_TIME, "src_row"))

    def seen_on_days_of(self, batch_df: DataFrame) -> DataFrame:
        """Read stored trips within the batch's pickup date range for each month in the batch."""
        pickup_date = col(PICKUP_TIME).cast("date")
        date_ranges = (
            batch_df.groupBy(trunc(pickup_date, "month"))
            .agg(F.min(pickup_date), F.max(pickup_date) + 1)
            .collect()
        )
        months = [
            Month(start_date.year, start_date.month) for _, start_date, _ in date_ranges
        ]
        bounds = (
            [lit(day).cast(TIMESTAMP_NTZ) for day in row[1:]] for row in date_ranges
        )
        pickup_time = col(PICKUP_TIME)
        in_date_range = any_of(
            (pickup_time >= start) & (pickup_time < end) for start, end in bounds
        )
        return self.table.read(months).where(in_date_range)
