"""Week-ahead forecast of hourly pickups for every location."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    nth_value,
    pmod,
    posexplode,
    timestamp_add,
    when,
)

from tripstar.functions.clock import timestamp_ntz_literal, seconds_between
from tripstar.sources.scratch import materialize

HOURS_PER_WEEK = 168

_HALF_LIFE_WEEKS = 12
_RECENT_WEEKS = 3

# Prior strength: at this many pickups, local and citywide weekly seasonality have equal weight.
_CITY_PRIOR_PICKUPS = 500


def forecast_week(
    hourly: DataFrame, start: datetime, pile_factor: float | None = 2
) -> DataFrame:
    """Forecast the week from ``start``, returning it with actual and previous-week pickups.

    ``start`` must be on the hour. ``hourly`` has ``pickups`` by ``location_id`` and ``hour_start``;
    only hours before ``start`` are used for training. The forecast is the product of recent
    citywide weekly volume, the location's share of it, and the location's weekly seasonality. Most
    locations have too few trips to estimate seasonality, so it is shrunk toward the citywide
    profile. Weights decay exponentially with age, which also downweights misdated trips.

    One-off spikes are capped at ``pile_factor`` times the location's third busiest hour, plus a
    noise margin. Pass ``None`` to disable the cap.
    """
    hour_offset = floor(
        seconds_between(timestamp_ntz_literal(start), col("hour_start")) / 3600
    )
    week, pickups = col("week"), col("pickups")
    history = materialize(
        hourly.withColumn("week", floor(hour_offset / HOURS_PER_WEEK))
        .withColumn("slot", pmod(hour_offset, HOURS_PER_WEEK))
        .where(week <= 0)
        .withColumn("usual", _cap_outliers(when(week < 0, pickups), pile_factor))
    )
    weighted_pickups = F.sum(col("usual") * F.pow(2.0, week / _HALF_LIFE_WEEKS))

    city_by_slot = dict(
        history.where(week < 0).groupBy("slot").agg(weighted_pickups).collect()
    )
    city_total = sum(city_by_slot.values()) or 1.0
    city_seasonality = [
        city_by_slot.get(slot, 0.0) / city_total for slot in range(HOURS_PER_WEEK)
    ]
    recent_weeks = (
        history.where(week.between(-_RECENT_WEEKS, -1)).groupBy(week).sum("usual")
    )
    volumes = [volume for _, volume in recent_weeks.collect()]
    weekly_volume = sum(volumes) / (len(volumes) or 1)

    observed = history.groupBy("location_id", "slot").agg(
        weighted_pickups.alias("evidence"),
        F.sum(when(week == 0, pickups)).alias("actual_pickups"),
        F.sum(when(week == -1, pickups)).alias("last_week_pickups"),
    )
    locations = history.where(week < 0).select("location_id").distinct()
    slots = locations.select(
        "*", posexplode(lit(city_seasonality)).alias("slot", "city_rhythm")
    )

    location_total = F.sum("evidence").over(Window.partitionBy("location_id"))
    smoothed_pickups = col("evidence") + _CITY_PRIOR_PICKUPS * col("city_rhythm")
    seasonality = smoothed_pickups / (location_total + _CITY_PRIOR_PICKUPS)
    return (
        slots.join(observed, ["location_id", "slot"], "left")
        .fillna(0)
        .select(
            "location_id",
            timestamp_add("HOUR", col("slot"), timestamp_ntz_literal(start)).alias(
                "hour_start"
            ),
            "actual_pickups",
            "last_week_pickups",
            (weekly_volume * location_total / city_total * seasonality).alias(
                "forecast_pickups"
            ),
        )
    )


def _cap_outliers(pickups: Column, factor: float | None) -> Column:
    """Cap pickups at ``factor`` times the location's third busiest hour, plus a noise margin."""
    if factor is None:
        return pickups
    location_window = (
        Window.partitionBy("location_id")
        .orderBy(pickups.desc())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    upper_bound = factor * nth_value(pickups, 3).over(location_window) + 2
    return when(pickups > upper_bound, upper_bound).otherwise(pickups)
