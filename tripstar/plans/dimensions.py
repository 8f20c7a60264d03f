"""Insert-only dimensions: payment types, rate codes, vendors and timestamps.

Existing rows are never overwritten or inserted again, so every step is idempotent.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, isnotnull

from tripstar.codes import PAYMENT_TYPES, RATE_CODES, VENDOR_NAMES
from tripstar.functions.clock import calendar_attributes
from tripstar.functions.logic import decode
from tripstar.months import Month, load_month_number
from tripstar.operators.sequence import with_row_numbers
from tripstar.plans.trip_times import TripTimes
from tripstar.schemas import DROPOFF_TIME, PICKUP_TIME
from tripstar.sources.parquet_table import MonthlyTable, ParquetTable
from tripstar.sources.tables import create_literal_df

SEED_CODES = {"payment_dim": PAYMENT_TYPES, "ratecode_dim": RATE_CODES}

# Column holding the number of the earliest load month in which a dimension member appears.
FIRST_MONTH = "first_month"


def get_distinct_members(
    trips: DataFrame, columns: Sequence[str], alias: str
) -> DataFrame:
    """Return the distinct non-null values of ``columns`` with their ``FIRST_MONTH`` in one scan."""
    exploded = trips.select(
        load_month_number().alias(FIRST_MONTH), explode(array(*columns)).alias(alias)
    )
    return (
        exploded.where(isnotnull(alias))
        .groupBy(alias)
        .agg(F.min(FIRST_MONTH).alias(FIRST_MONTH))
    )


def build_code_rows(table: ParquetTable, labels: Mapping[int, str]) -> DataFrame:
    """Build a small DataFrame of codes in the table's schema, coalesced to write a single file."""
    return create_literal_df(table.spark, labels.items(), table.schema).coalesce(1)


def seed_codes(table: ParquetTable, labels: Mapping[int, str]) -> DataFrame:
    """Append and return the standard codes missing from a code table."""
    code = col(table.schema.names[0])
    existing = {row[0] for row in table.read().where(code.isin(*labels)).collect()}
    missing = build_code_rows(
        table, {key: label for key, label in labels.items() if key not in existing}
    )
    if len(existing) < len(labels):
        table.append(missing)
    return missing


def build_vendor_rows(trips: DataFrame) -> DataFrame:
    """Return the distinct vendors in ``trips`` with their names."""
    vendors = get_distinct_members(trips, ["vendorid"], "vendor_id")
    return vendors.withColumn("vendor_name", decode(col("vendor_id"), VENDOR_NAMES))


def new_vendors(table: ParquetTable, trips: DataFrame) -> DataFrame:
    """Return rows to append for vendors in ``trips`` that are not yet in the dimension."""
    return build_vendor_rows(trips).join(table.read(), "vendor_id", "left_anti")


def get_trip_timestamps(trips: DataFrame) -> DataFrame:
    """Return the distinct pickup and dropoff timestamps at microsecond precision."""
    return get_distinct_members(trips, [PICKUP_TIME, DROPOFF_TIME], "full_datetime")


def build_datetime_rows(timestamps: DataFrame, after: int = 0) -> DataFrame:
    """Assign surrogate keys to distinct timestamps in time order and add calendar attributes."""
    keyed = with_row_numbers(timestamps, ["full_datetime"], "datetime_id", after)
    return keyed.withColumns(calendar_attributes(col("full_datetime")))


def new_datetimes(
    table: MonthlyTable,
    trips: DataFrame,
    calendar_months: Collection[Month] | None = None,
    trip_times: TripTimes | None = None,
) -> DataFrame:
    """Return rows to append, with stable keys, for trip timestamps not yet in the dimension.

    The dimension has one row per exact timestamp and is as large as the fact table, so only the
    calendar months the trips cover are read. Passing ``calendar_months`` avoids a scan to find
    them. With ``trip_times``, only existing rows in the same seconds as the trips are shuffled.
    """
    if calendar_months is None:
        timestamps = explode(array_compact(array(PICKUP_TIME, DROPOFF_TIME)))
        calendar_months = table.months_of(
            trips.select(timestamps.alias("full_datetime"))
        )
    existing = table.read(calendar_months)
    if trip_times:
        existing = trip_times.narrow(existing)
    new_timestamps = get_trip_timestamps(trips).join(
        existing, "full_datetime", "left_anti"
    )
    return build_datetime_rows(new_timestamps, after=table.last_key())
