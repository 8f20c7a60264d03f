"""Wall-clock arithmetic on timestamps without a time zone (``timestamp_ntz``).

This module avoids ``timestamp_diff``, ``date_trunc`` and ``date_format``: they convert through the
session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    get,
    hour,
    lit,
    minute,
    month,
    timestamp_add,
    weekday,
    year,
)

# Day names, Monday first.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Time-of-day buckets with inclusive hour ranges. All other hours are night.
DAY_PARTS = {"Morning": (5, 11), "Afternoon": (12, 16), "Evening": (17, 20)}
NIGHT = "Night"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def month_number(timestamp: Column) -> Column:
    """Return the month index counted from year 0, for computing differences in months."""
    return year(timestamp) * 12 + month(timestamp)


def is_weekend(timestamp: Column) -> Column:
    return weekday(timestamp) >= WEEKDAY_NAMES.index("Saturday")


def time_of_day(timestamp: Column) -> Column:
    """Return the time-of-day label for a timestamp."""
    labels_by_hour = [NIGHT] * 24
    for label, (first_hour, last_hour) in DAY_PARTS.items():
        labels_by_hour[first_hour : last_hour + 1] = [label] * (
            last_hour - first_hour + 1
        )
    return get(lit(labels_by_hour), hour(timestamp))


def calendar_attributes(timestamp: Column) -> dict[str, Column]:
    """Return the attribute columns of the datetime dimension."""
    extractors = {
        "minute": minute,
        "hour": hour,
        "day": dayofmonth,
        "month": month,
        "year": year,
        "weekday": weekday,
    }
    return {
        **{
            name: extract(timestamp).cast("smallint")
            for name, extract in extractors.items()
        },
        "weekday_name": get(lit(list(WEEKDAY_NAMES)), weekday(timestamp)),
        "is_weekend": is_weekend(timestamp),
        "time_of_day": time_of_day(timestamp),
    }
