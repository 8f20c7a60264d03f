"""Column expressions for trip measures. No rounding is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, try_divide

from tripstar.functions.clock import seconds_between
from tripstar.functions.numbers import clamp, exact_sum, nan_to_null
from tripstar.schemas import DROPOFF_TIME, PICKUP_TIME

MAX_SPEED_MPH = 120.0


def duration_minutes() -> Column:
    """Return a raw trip's wall-clock duration in minutes, which may be zero or negative."""
    return seconds_between(col(PICKUP_TIME), col(DROPOFF_TIME)) / 60


def speed_mph(miles: Column, minutes: Column) -> Column:
    """Return the average speed in mph, or null if the duration is zero."""
    return try_divide(nan_to_null(miles), minutes / 60)


def clamp_speed(speed: Column) -> Column:
    """Clamp a speed to the plausible range of 0 to ``MAX_SPEED_MPH``."""
    return clamp(speed, 0.0, MAX_SPEED_MPH)


def is_tipped() -> Column:
    """Return whether a raw trip has a positive tip. Never null."""
    return (nan_to_null(col("tip_amount")) > 0).eqNullSafe(True)


def trips_and_revenue() -> tuple[Column, Column]:
    """Return the trip count and total revenue aggregates used by most reports."""
    return count("*").alias("trips"), exact_sum("total_amount").alias("revenue")
