"""The location dimension: an SCD Type 2 history of zone attributes for the ids used by trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull

from tripstar.functions.logic import or_unknown
from tripstar.months import (
    LOAD_MONTH_COLUMNS,
    in_months,
    get_month_columns,
    count_rows_by_month,
)
from tripstar.operators.grouping import latest_per_key
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.operators.scd2 import MergeResult, Scd2Dimension
from tripstar.schemas import ZONE_ATTRIBUTES
from tripstar.sources.parquet_table import ParquetTable

LOCATION_SCD2 = Scd2Dimension("location_id", ZONE_ATTRIBUTES, "location_sk")


def deduplicate_zones(zone_lookup: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_id`` per ``location_id`` and, if present, load month."""
    zones = zone_lookup.withColumnRenamed("locationid", "location_id")
    key_columns = [*get_month_columns(zones), "location_id"]
    return latest_per_key(
        zones.where(isnotnull("location_id")), key_columns, by="line_id"
    )


def get_latest_zone_snapshot(zone_lookup: DataFrame) -> DataFrame:
    """Return the latest monthly zone snapshot, for use with trips from any month."""
    latest_month = list(count_rows_by_month(zone_lookup))[-1:]
    return zone_lookup.where(in_months(latest_month)).drop(*LOAD_MONTH_COLUMNS)


def stage_locations(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Return distinct pickup and dropoff location ids with attributes, per load month if present.

    ``in_lookup`` flags ids found in the zone lookup. Missing attributes default to 'Unknown'.
    """
    location_id = explode(array("pulocationid", "dolocationid")).alias("location_id")
    referenced = trips.select(*get_month_columns(trips), location_id).where(
        isnotnull("location_id")
    )
    zones = deduplicate_zones(zone_lookup)
    enriched = referenced.distinct().join(
        zones, [*get_month_columns(zones), "location_id"], "left"
    )
    in_lookup = isnotnull("line_id").alias("in_lookup")
    return enriched.select(
        *referenced.columns, *map(or_unknown, ZONE_ATTRIBUTES), in_lookup
    )


def merge_locations(table: ParquetTable, staged: DataFrame) -> MergeResult:
    """Merge staged locations, effective at their ``valid_from``, into the stored history.

    Closed and opened versions are committed in one write. Nothing is written if nothing changed.
    """
    result = LOCATION_SCD2.merge(
        table.read(), staged, table.last_key() if table.key else None
    )
    if not result.opened.isEmpty():
        table.replace(result.history)
    return result


def with_pickup_attribute(
    trips: DataFrame, locations: DataFrame, attribute: str
) -> DataFrame:
    """Add a pickup location attribute to batch or streaming raw trips, defaulting to 'Unknown'.

    ``locations`` must have one row per ``location_id``, or per load month and ``location_id``.
    """
    month_columns = get_month_columns(locations)
    lookup_df = locations.select(
        *month_columns, col("location_id").alias("pulocationid"), attribute
    )
    enriched = join_lookups(
        trips, Lookup(lookup_df, [*month_columns, "pulocationid"]), row_id="src_row"
    )
    return enriched.withColumn(attribute, or_unknown(attribute))
