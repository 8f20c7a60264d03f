"""Clean raw trips and conform them to the fact table schema. None of these steps shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.types import DecimalType, DoubleType, ShortType

from tripstar.functions import measures, rules
from tripstar.functions.logic import all_of
from tripstar.functions.numbers import nan_to_null, overflows
from tripstar.schemas import TRIPS_FACT

# Default values for fields the meter did not report.
DEFAULTS = {
    "passenger_count": 1,
    "congestion_surcharge": 0,
    "airport_fee": 0,
    "store_and_fwd_flag": "N",
}

# Maps raw code columns to their names in the fact table.
FACT_COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "payment_type": "payment_type_id",
}


def filter_valid(trips: DataFrame) -> DataFrame:
    """Return trips with a positive distance and a dropoff after the pickup."""
    return trips.where(all_of(rules.validity_rules().values()))


def filter_plausible(trips: DataFrame) -> DataFrame:
    """Return trips within the caps and duration limits that have no negative amounts."""
    return trips.where(all_of(rules.business_rules().values()))


def filter_accepted_trips(trips: DataFrame) -> DataFrame:
    """Return trips passing all cleaning rules. They feed the dimensions regardless of rate code."""
    return trips.where(rules.is_accepted())


def filter_fact_trips(trips: DataFrame) -> DataFrame:
    """Return accepted trips with a known rate code. These become facts, duplicates included."""
    return trips.where(rules.passes_fact_rules())


def find_unstorable_trips(trips: DataFrame) -> DataFrame:
    """Return the rows a load cannot store, unchanged except for an added ``reason`` column."""
    # Exploding a single-element array stops Spark from re-evaluating the reason in the filter.
    reason = explode(array(rules.load_outcome()))
    return trips.withColumn("reason", reason).where(col("reason") != rules.LOADED)


def without_nan(trips: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_columns = [
        field.name for field in trips.schema if isinstance(field.dataType, DoubleType)
    ]
    return trips.withColumns({name: nan_to_null(col(name)) for name in double_columns})


def with_defaults(trips: DataFrame) -> DataFrame:
    """Fill null and NaN in the columns that have a default."""
    return trips.fillna(DEFAULTS)


def with_metrics(trips: DataFrame) -> DataFrame:
    """Add the duration, the clamped average speed and the tip flag."""
    speed = measures.speed_mph(col("trip_distance"), col("trip_duration_minutes"))
    return (
        trips.withColumn("trip_duration_minutes", measures.duration_minutes())
        .withColumn("avg_speed_mph", speed)
        .withColumn("avg_speed_mph", measures.clamp_speed(col("avg_speed_mph")))
        .withColumn("is_tipped", measures.is_tipped())
    )


def conform_to_fact_schema(trips: DataFrame) -> DataFrame:
    """Add measures and defaults, then rename and cast columns to match the fact table schema.

    Doubles are rounded last, half away from zero on their decimal representation, so 1.005 becomes
    1.01. Values that overflow their type become null. Columns not in the fact table pass through.
    """
    enriched = with_metrics(with_defaults(trips)).withColumnsRenamed(
        FACT_COLUMN_RENAMES
    )
    casts: dict[str, Column] = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in TRIPS_FACT
        if isinstance(field.dataType, DecimalType | ShortType)
    }
    for name in rules.COLUMNS_BY_TARGET_TYPE[rules.FLAG_TYPE]:
        casts[name] = when(~overflows(rules.FLAG_TYPE, name), col(name))
    return enriched.withColumns(casts)
