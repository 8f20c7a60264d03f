"""Approximate statistics on raw trips that need one scan and shuffle only small aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tripstar.functions.logic import all_not_null
from tripstar.functions.measures import duration_minutes
from tripstar.functions.numbers import finite_or_null
from tripstar.months import LOAD_MONTH_COLUMNS
from tripstar.schemas import DROPOFF_TIME, PICKUP_TIME

# A HyperLogLog sketch of 2**15 buckets has a standard error of 0.6%.
_SKETCH_BITS = 15

# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000


def estimate_distinct_timestamps(trips: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct timestamps."""
    pickup_sketch, dropoff_sketch = (
        hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS)
        for name in (PICKUP_TIME, DROPOFF_TIME)
    )
    monthly = trips.groupBy(*LOAD_MONTH_COLUMNS).agg(
        (count(PICKUP_TIME) + count(DROPOFF_TIME)).alias("timestamps"),
        hll_union(pickup_sketch, dropoff_sketch).alias("sketch"),
    )
    # The unpartitioned window is safe because its input is only one sketch per month.
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.orderBy(*LOAD_MONTH_COLUMNS)
    )
    return monthly.select(
        *LOAD_MONTH_COLUMNS,
        "timestamps",
        hll_sketch_estimate("sketch").alias("distinct_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
    )


def estimate_quantiles(
    trips: DataFrame, per_mille: Sequence[int] = (10, 500, 900, 990, 999)
) -> DataFrame:
    """Estimate monthly quantiles of distances, amounts and durations, using only finite values."""
    measures = {
        **{
            name: col(name) for name in ("trip_distance", "fare_amount", "total_amount")
        },
        "duration_minutes": duration_minutes(),
    }
    probabilities = [rank / 1000 for rank in per_mille]

    def summarize_measure(name: str) -> Column:
        return struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, _RANK_ACCURACY).alias("estimates"),
        )

    return (
        trips.withColumns(
            {name: finite_or_null(value) for name, value in measures.items()}
        )
        .groupBy(*LOAD_MONTH_COLUMNS)
        .agg(array(*map(summarize_measure, measures)).alias("summaries"))
        .select(*LOAD_MONTH_COLUMNS, inline("summaries"))
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .withColumn("per_mille", lit(list(per_mille))[col("position")])
        .select(*LOAD_MONTH_COLUMNS, "measure", "per_mille", "value_count", "estimate")
    )


def heavy_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    Route cardinality is low relative to trip volume, so each task's partial counts are as small as
    a frequent-items sketch. Using those counts instead of a sketch makes the result exact.
    """
    route_columns = ("pulocationid", "dolocationid")
    trips_with_route = trips.where(all_not_null(*route_columns))
    counts = trips_with_route.groupBy(*route_columns).agg(
        count("*").alias("trips_estimate")
    )
    with_total = counts.withColumn(
        "total_trips", counts.agg(F.sum("trips_estimate")).scalar()
    )
    return with_total.where(col("trips_estimate") >= min_share * col("total_trips"))
