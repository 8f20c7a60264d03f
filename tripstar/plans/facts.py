"""Resolve dimension keys and assign trip ids for cleaned trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, create_map, lit, raise_error, when

from tripstar.functions.logic import all_not_null
from tripstar.months import (
    LOAD_MONTH_COLUMNS,
    Month,
    load_month_number,
    get_month_columns,
)
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.operators.sequence import with_row_numbers
from tripstar.plans.cleaning import conform_to_fact_schema
from tripstar.plans.trip_times import TripTimes
from tripstar.schemas import DROPOFF_TIME, PICKUP_TIME, TRIPS_FACT

# Maps each surrogate key in the fact table to its raw source column.
DATETIME_KEYS = {"pickup_datetime_id": PICKUP_TIME, "dropoff_datetime_id": DROPOFF_TIME}
LOCATION_KEYS = {
    "pickup_location_sk": "pulocationid",
    "dropoff_location_sk": "dolocationid",
}
SURROGATE_KEYS = (*DATETIME_KEYS, *LOCATION_KEYS)

# Sparse ids may use up to half of the bigint range, leaving the other half for dense ids.
_MAX_SPARSE_ID = 2**62


def resolve_keys(
    trips: DataFrame,
    datetimes: DataFrame,
    locations: DataFrame,
    trip_times: TripTimes | None = None,
) -> DataFrame:
    """Add the four ``SURROGATE_KEYS`` to every trip, null where no dimension row matches.

    ``locations`` must have one ``location_sk`` per ``location_id``, or per load month and id.
    Passing ``trip_times`` that cover these trips avoids shuffling them when ``datetimes`` is large.
    """
    month_columns = get_month_columns(locations)
    lookups = []
    if trip_times and trip_times.can_add_keys(datetimes):
        trips = trip_times.add_keys(trips, datetimes, DATETIME_KEYS)
    else:
        for key, source_column in DATETIME_KEYS.items():
            lookup_df = datetimes.select("full_datetime", "datetime_id").toDF(
                source_column, key
            )
            lookups.append(Lookup(lookup_df, [source_column]))
    for key, source_column in LOCATION_KEYS.items():
        lookup_df = locations.select(*month_columns, "location_id", "location_sk").toDF(
            *month_columns, source_column, key
        )
        lookups.append(Lookup(lookup_df, [*month_columns, source_column]))
    return join_lookups(trips, *lookups, row_id="src_row")


def with_dense_ids(trips: DataFrame, after: int) -> DataFrame:
    """Add consecutive ``trip_id`` values in file order, starting at ``after + 1``."""
    return with_row_numbers(trips, [*LOAD_MONTH_COLUMNS, "src_row"], "trip_id", after)


def can_use_sparse_ids(after: int, row_ranges: Mapping[Month, range]) -> bool:
    """Return whether the source row ranges fit within the id limit of ``with_sparse_ids``."""
    return (
        after + sum(rows.stop - rows.start for rows in row_ranges.values())
        <= _MAX_SPARSE_ID
    )


def with_sparse_ids(
    trips: DataFrame, after: int, row_ranges: Mapping[Month, range]
) -> DataFrame:
    """Add ``trip_id`` values above ``after`` that increase in file order, without a shuffle.

    Each month is allocated a block of ids the size of its source row range, so rejected rows leave
    gaps.
    """
    if not can_use_sparse_ids(after, row_ranges):
        raise ValueError(
            "the row numbers are too sparse for trip ids with gaps; use dense ones"
        )
    blocks, last_id = [], after
    for month, rows in sorted(row_ranges.items()):
        block = array(lit(rows.start), lit(last_id + 1)).cast("array<bigint>")
        blocks += [lit(month.number()), block]
        last_id += rows.stop - rows.start
    month_block = create_map(blocks)[load_month_number()]
    first_row = month_block[0]
    first_id = month_block[1]
    return trips.withColumn("trip_id", col("src_row") - first_row + first_id)


def build_fact_rows(
    trips: DataFrame,
    datetimes: DataFrame,
    locations: DataFrame,
    trip_times: TripTimes | None = None,
) -> DataFrame:
    """Build fact rows from validated trips with ids. An unresolved key fails the job."""
    conformed = conform_to_fact_schema(
        resolve_keys(trips, datetimes, locations, trip_times)
    )
    # Embed the check in an output column, since Spark would prune an unused expression.
    unresolved_error = raise_error("a trip's time or location has no dimension row")
    checked_id = when(all_not_null(*SURROGATE_KEYS), col("trip_id")).otherwise(
        unresolved_error
    )
    return conformed.withColumn("trip_id", checked_id).select(*TRIPS_FACT.names)
