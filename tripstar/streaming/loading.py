"""Streaming jobs that update the warehouse and zone history as files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripstar.codes import UNKNOWN
from tripstar.months import (
    LOAD_MONTH_COLUMNS,
    Month,
    load_month_end,
    count_rows_by_month,
)
from tripstar.plans.load import LoadOptions, LoadResult, Status, load_months
from tripstar.plans.locations import LOCATION_SCD2, deduplicate_zones
from tripstar.plans.warehouse import Warehouse
from tripstar.schemas import (
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    ZONE_ATTRIBUTES,
    build_schema,
)
from tripstar.sources.landing import LandedTables
from tripstar.sources.parquet_table import ParquetTable
from tripstar.sources.scratch import materialize
from tripstar.sources.tables import TableDirectory
from tripstar.streaming.running import create_foreach_batch_writer

# No surrogate key, because a late-arriving record can insert a version between two existing ones.
_ZONE_VERSIONS_SCHEMA = build_schema(
    location_id=LONG,
    valid_from=TIMESTAMP_NTZ,
    **dict.fromkeys(ZONE_ATTRIBUTES, STRING),
    valid_to=TIMESTAMP_NTZ,
    is_current=BOOLEAN,
)


class StarSchemaLoader:
    """Loads each month of the source's ``trips_raw`` as it arrives, with all its files at once.

    Only the load month columns are streamed. Trips are read from the full table, so batch
    boundaries do not matter. All state is in the warehouse, whose ledger makes batch replays
    idempotent. ``results`` holds each month's load result, including failures.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: TableDirectory,
        options: LoadOptions = LoadOptions(),
    ):
        self.warehouse = warehouse
        self.source = source
        self.options = options
        self.results: dict[Month, LoadResult] = {}

    def writer(self, trips: DataFrame) -> DataStreamWriter:
        """Create a writer for ``trips``, a stream of the source's ``trips_raw`` of any batch size."""
        folder = f"{self.warehouse.path}/trip_stream"
        return create_foreach_batch_writer(
            trips.select(*LOAD_MONTH_COLUMNS), folder, self.load_batch
        )

    def load_batch(self, months_df: DataFrame, batch_id: int) -> None:
        landing = LandedTables(self.source["trips_raw"], self.source["zone_lookup"])
        for result in load_months(
            self.warehouse, landing, count_rows_by_month(months_df), self.options
        ):
            if result.status != Status.SKIPPED:
                self.results[result.month] = result


class ZoneHistory:
    """Maintains an SCD Type 2 history of all zones in the lookup, regardless of arrival order.

    The streaming state holds one deduplicated record per month and location ID. Every batch
    rebuilds the history from that state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = ParquetTable(spark, f"{folder}/versions", _ZONE_VERSIONS_SCHEMA)

    def writer(self, zone_lookup_df: DataFrame) -> DataStreamWriter:
        return create_foreach_batch_writer(
            deduplicate_zones(zone_lookup_df),
            self.folder,
            self.rewrite,
            mode="complete",
        )

    def rewrite(self, zones_df: DataFrame, batch_id: int) -> None:
        dated_df = zones_df.withColumn("valid_from", load_month_end())
        change_log_df = materialize(dated_df.fillna(UNKNOWN, ZONE_ATTRIBUTES))
        self.table.replace(LOCATION_SCD2.from_log(change_log_df, tie_breaker="line_id"))
