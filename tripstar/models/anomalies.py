"""Anomaly scoring of trips based on their deviation from peer groups."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log1p,
    rint,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripstar.functions.clock import is_weekend, time_of_day
from tripstar.months import LOAD_MONTH_COLUMNS
from tripstar.operators.grouping import exact_quantiles
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.plans.star import ROUTE_COLUMNS, read_enriched_facts
from tripstar.sources.scratch import materialize
from tripstar.sources.tables import Tables

_BOROUGHS = ("pickup_borough", "dropoff_borough")

# Peer group keys per metric: (primary, fallback used when the primary group is too small).
ANOMALY_METRICS = {
    "distance_for_route": (ROUTE_COLUMNS, _BOROUGHS),
    "duration_for_distance": (("length_band", "time_of_day", "is_weekend"), ()),
    "fare_for_distance": (("length_band", "ratecode_id"), ()),
    "total_for_fare": (("fare_band", "payment_type_id"), ()),
}

# Metrics are log-scaled in 1% steps. Flat fares have zero variance, so the spread needs a floor.
_MIN_SPREAD = 5.0

# Standard deviations between the 10th and 90th percentile of a normal distribution.
_INTERDECILE_RANGE_SIGMAS = 2.563


def score_trips(tables: Tables, min_peers: int = 15) -> DataFrame:
    """Compute an ``anomaly_score`` and its ``main_reason`` for every fact row.

    Each metric column holds the trip's robust z-score within its peer group, or null if it cannot
    be computed. The anomaly score is the L2 norm of the z-scores: about 2 for a typical trip.
    Baselines use medians and percentiles so that outliers do not distort them.

    If the primary peer group has fewer than ``min_peers`` trips, the fallback group is used. If
    that is also too small, the metric is null and does not contribute to the score. With
    ``min_peers=1``, the primary group is always used.
    """
    peer_groups = {metric: _peer_group_ids(metric) for metric in ANOMALY_METRICS}
    group_ids = {
        name: group_id
        for levels in peer_groups.values()
        for name, group_id in levels.items()
    }
    trips = materialize(_compute_metrics(tables)).withColumns(group_ids)

    group_values = (
        struct(col(group).alias("group"), col(metric).alias("value"))
        for metric in ANOMALY_METRICS
        for group in peer_groups[metric]
    )
    baselines = materialize(
        _compute_group_baselines(trips.select(inline(array(*group_values))), min_peers)
    )
    lookups = (
        Lookup(baselines.toDF(group, f"usual_{group}"), [group]) for group in group_ids
    )
    with_baselines = join_lookups(trips, *lookups, row_id="trip_id")

    def robust_z_score(metric: str) -> Column:
        baseline = coalesce(*(f"usual_{group}" for group in peer_groups[metric]))
        return (col(metric) - baseline["median"]) / baseline["spread"]

    def magnitude_struct(metric: str) -> Column:
        magnitude_and_name = struct(
            F.abs(metric).alias("size"), lit(metric).alias("name")
        )
        return when(isnotnull(metric), magnitude_and_name)

    return with_baselines.withColumns(
        {metric: robust_z_score(metric) for metric in ANOMALY_METRICS}
    ).select(
        "trip_id",
        *LOAD_MONTH_COLUMNS,
        sqrt(sum(zeroifnull(metric) ** 2 for metric in ANOMALY_METRICS)).alias(
            "anomaly_score"
        ),
        greatest(*map(magnitude_struct, ANOMALY_METRICS))["name"].alias("main_reason"),
        *ANOMALY_METRICS,
    )


def _compute_metrics(tables: Tables) -> DataFrame:
    """Return the metric values and peer group keys for each fact row."""
    log_miles, log_minutes, log_fare, log_total = (
        rint(100 * log1p(F.abs(name))).cast("int")
        for name in (
            "trip_distance",
            "trip_duration_minutes",
            "fare_amount",
            "total_amount",
        )
    )
    pickup = col("pickup_datetime")
    derived_cols = {
        "distance_for_route": log_miles,
        "duration_for_distance": log_minutes - log_miles,
        "fare_for_distance": log_fare - log_miles,
        "total_for_fare": log_total - log_fare,
        "length_band": floor(log_miles / 33),
        "fare_band": floor(log_fare / 50),
        "time_of_day": time_of_day(pickup),
        "is_weekend": is_weekend(pickup),
    }
    facts = read_enriched_facts(
        tables, "pickup_datetime", *ROUTE_COLUMNS, *_BOROUGHS
    ).withColumns(derived_cols)
    code_cols = ("ratecode_id", "payment_type_id")
    return facts.select(
        "trip_id",
        *LOAD_MONTH_COLUMNS,
        *ROUTE_COLUMNS,
        *_BOROUGHS,
        *code_cols,
        *derived_cols,
    )


def _peer_group_ids(metric: str) -> dict[str, Column]:
    """Build primary and fallback peer group IDs. xxhash64 skips nulls, so null flags are added."""
    return {
        f"{metric}_{level}": xxhash64(
            lit(f"{metric} {level}"), *key_cols, *map(isnull, key_cols)
        )
        for level, key_cols in zip(("close", "wide"), ANOMALY_METRICS[metric])
    }


def _compute_group_baselines(df: DataFrame, min_peers: int) -> DataFrame:
    """Return the median and spread of ``value`` per ``group`` with ``min_peers`` values or more."""
    quantiles = {
        "low": Fraction(1, 10),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    group_stats = exact_quantiles(df, ["group"], "value", quantiles)
    spread = greatest(
        (col("high") - col("low")) / _INTERDECILE_RANGE_SIGMAS, lit(_MIN_SPREAD)
    )
    eligible_groups = group_stats.where(col("value_count") >= min_peers)
    return eligible_groups.select(
        "group", struct("median", spread.alias("spread")).alias("usual")
    )
