"""Data profiling of the monthly source files before they are loaded."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    isnull,
    ln,
    when,
)

from tripstar.codes import STORE_AND_FORWARD_YES
from tripstar.functions import rules
from tripstar.functions.clock import month_number
from tripstar.functions.logic import first_failed_rule
from tripstar.functions.numbers import nan_to_null
from tripstar.months import LOAD_MONTH_COLUMNS, load_month_number
from tripstar.operators.grouping import exact_quantiles, share_of_group
from tripstar.plans.cleaning import filter_accepted_trips
from tripstar.schemas import AMOUNT_COLUMNS, PICKUP_TIME

NUMERIC_COLUMNS = ("passenger_count", "trip_distance", *AMOUNT_COLUMNS)
DRIFT_MEASURES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")


def profile_columns(trips: DataFrame) -> DataFrame:
    """Compute missing, negative, zero and distinct counts and min/max per month and numeric column."""
    # Pre-aggregating by value gives an exact distinct count at the cost of one small shuffle.
    group_columns = (*LOAD_MONTH_COLUMNS, "column_name")
    unpivoted = trips.unpivot(
        LOAD_MONTH_COLUMNS, NUMERIC_COLUMNS, "column_name", "value"
    )
    histogram = unpivoted.groupBy(*group_columns, "value").count()
    value = nan_to_null(col("value"))
    return histogram.groupBy(*group_columns).agg(
        F.sum("count").alias("row_count"),
        _weighted_count_if(isnull("value")).alias("null_count"),
        _weighted_count_if(isnan("value")).alias("nan_count"),
        _weighted_count_if(value < 0).alias("negative_count"),
        _weighted_count_if(value == 0).alias("zero_count"),
        count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def compute_rejection_funnel(trips: DataFrame) -> DataFrame:
    """Count each month's rows by their first failed cleaning rule, or 'kept' if all rules pass."""
    outcome = first_failed_rule(rules.fact_rules(), otherwise="kept")
    return (
        trips.groupBy(*LOAD_MONTH_COLUMNS, outcome.alias("outcome"))
        .agg(count("*").alias("trips"))
        .withColumn("share", share_of_group("trips", LOAD_MONTH_COLUMNS))
    )


def compute_rule_impact(trips: DataFrame) -> DataFrame:
    """Count, per month and rule, the rows that fail the rule and those that fail only that rule."""
    failure_flags = {
        name: ~rule.eqNullSafe(True) for name, rule in rules.fact_rules().items()
    }
    pattern_counts = (
        trips.withColumns(failure_flags)
        .groupBy(*LOAD_MONTH_COLUMNS, *failure_flags)
        .count()
    )
    fails_one_rule = sum(col(name).cast("int") for name in failure_flags) == 1
    by_rule = pattern_counts.withColumn("only_one", fails_one_rule).unpivot(
        [*LOAD_MONTH_COLUMNS, "count", "only_one"], list(failure_flags), "rule", "fails"
    )
    return by_rule.groupBy(*LOAD_MONTH_COLUMNS, "rule").agg(
        F.sum("count").alias("source_rows"),
        _weighted_count_if(col("fails")).alias("failing"),
        _weighted_count_if(col("fails") & col("only_one")).alias("failing_no_other"),
    )


def count_trips_by_lateness(trips: DataFrame) -> DataFrame:
    """Count each file's trips by the number of months from pickup month to load month."""
    pickup = col(PICKUP_TIME)
    return (
        trips.where(pickup.isNotNull())
        .groupBy(
            *LOAD_MONTH_COLUMNS,
            (load_month_number() - month_number(pickup)).alias("months_late"),
        )
        .agg(
            count("*").alias("trips"),
            count_if(col("store_and_fwd_flag") == STORE_AND_FORWARD_YES).alias(
                "forwarded"
            ),
            F.min(pickup).alias("first_pickup"),
            F.max(pickup).alias("last_pickup"),
        )
        .withColumn("share", share_of_group("trips", LOAD_MONTH_COLUMNS))
    )


def compute_drift(trips: DataFrame, facts: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the population stability index (PSI) per month and measure against the stored facts.

    Bin edges are exact quantiles of the stored values. Add-one smoothing prevents empty bins.
    """
    baseline = facts.unpivot([], DRIFT_MEASURES, "measure", "value").where(
        isnotnull("value")
    )
    incoming = filter_accepted_trips(trips).unpivot(
        LOAD_MONTH_COLUMNS, DRIFT_MEASURES, "measure", "value"
    )
    edge_probabilities = {
        f"edge_{index}": Fraction(index, num_bins) for index in range(1, num_bins)
    }
    quantiles = exact_quantiles(baseline, ["measure"], "value", edge_probabilities)
    # Broadcast the bin edges, which have only one row per measure.
    bin_edges = broadcast(
        quantiles.select(
            "measure", *(col(edge).cast("double") for edge in edge_probabilities)
        )
    )

    def count_by_bin(df: DataFrame, group_columns: list[str], name: str) -> DataFrame:
        value = col("value").cast("double")
        bin_index = sum((col(edge) < value).cast("int") for edge in edge_probabilities)
        histogram = df.groupBy(*group_columns, "value").count()
        binned = histogram.join(bin_edges, "measure").withColumn("bin", bin_index)
        counts = array(
            *(_weighted_count_if(col("bin") == index) for index in range(num_bins))
        )
        return binned.groupBy(*group_columns).agg(
            F.sum("count").alias(name), counts.alias(f"{name}_by_bin")
        )

    def smoothed_share(name: str, index: int) -> Column:
        return (col(f"{name}_by_bin")[index] + 1) / (col(name) + num_bins)

    shares = (
        (smoothed_share("trips", index), smoothed_share("stored", index))
        for index in range(num_bins)
    )
    psi = sum(
        (actual - expected) * ln(actual / expected) for actual, expected in shares
    )
    return (
        count_by_bin(incoming, [*LOAD_MONTH_COLUMNS, "measure"], "trips")
        .join(count_by_bin(baseline, ["measure"], "stored"), "measure")
        .select(*LOAD_MONTH_COLUMNS, "measure", "trips", psi.alias("psi"))
    )


def _weighted_count_if(condition: Column) -> Column:
    """Sum the ``count`` column over the histogram rows that match ``condition``."""
    return F.sum(when(condition, col("count")).otherwise(0))
