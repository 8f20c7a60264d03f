"""Checks for derived columns made inconsistent by manual edits or outdated rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tripstar.functions.clock import calendar_attributes, seconds_between
from tripstar.functions.measures import clamp_speed, speed_mph
from tripstar.plans.star import TIME_COLUMNS, read_enriched_facts
from tripstar.sources.tables import Tables

# Maximum error from rounding to two decimal places, plus a margin for floating-point error.
_ROUNDING_TOLERANCE = 0.005001


def count_derived_mismatches(tables: Tables) -> DataFrame:
    """Count null, checked and mismatched values for each derived column."""
    expected_attributes = calendar_attributes(col("full_datetime"))
    attribute_checks = {
        name: col(name) == value for name, value in expected_attributes.items()
    }

    # Speed was computed from the unrounded distance, so it can only be checked against a range.
    minutes = col("minutes")
    miles = col("trip_distance").cast("double")
    min_speed, max_speed = (
        clamp_speed(speed_mph(miles + error, minutes)) + error
        for error in (-_ROUNDING_TOLERANCE, _ROUNDING_TOLERANCE)
    )
    tip = col("tip_amount")
    measure_checks = {
        "trip_duration_minutes": F.abs(col("trip_duration_minutes") - minutes)
        <= _ROUNDING_TOLERANCE,
        "avg_speed_mph": col("avg_speed_mph").between(min_speed, max_speed),
        # Skip tips stored as 0.00, which may have been rounded from a fraction of a cent.
        "is_tipped": when(tip != 0, col("is_tipped") == (tip > 0)),
    }
    elapsed_minutes = seconds_between(*map(col, TIME_COLUMNS)) / 60
    facts = read_enriched_facts(tables, *TIME_COLUMNS).withColumn(
        "minutes", elapsed_minutes
    )
    return _count_mismatches(
        tables["datetime_dim"], "datetime_dim", "datetime_id", attribute_checks
    ).union(_count_mismatches(facts, "trips_fact", "trip_id", measure_checks))


def _count_mismatches(
    df: DataFrame, table_name: str, row_id: str, checks: Mapping[str, Column]
) -> DataFrame:
    def build_mismatch_stats(name: str) -> Column:
        is_match = col(f"{name}_agrees")
        return struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("missing"),
            count(is_match).alias("checked"),
            count_if(~is_match).alias("wrong"),
            F.min(when(~is_match, col(row_id))).alias("first_id"),
        )

    flagged = df.withColumns(
        {f"{name}_agrees": is_match for name, is_match in checks.items()}
    )
    grouped = flagged.groupBy(lit(table_name).alias("table_name"))
    stats = grouped.agg(array(*map(build_mismatch_stats, checks)).alias("findings"))
    return stats.select("table_name", inline("findings"))
