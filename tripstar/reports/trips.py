"""Reports with one row per trip."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnotnull, isnull, when

from tripstar.functions.logic import all_not_null, or_unknown
from tripstar.months import LOAD_MONTH_COLUMNS
from tripstar.operators.grouping import exact_quantiles
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.operators.sampling import stratified_sample
from tripstar.plans.locations import LOCATION_SCD2
from tripstar.plans.star import read_enriched_facts
from tripstar.sources.scratch import materialize
from tripstar.sources.tables import Tables


def outlying_fares(
    tables: Tables, iqr_multiplier: int = 3, min_group_size: int = 8
) -> DataFrame:
    """Return fares over ``iqr_multiplier`` IQRs outside [Q1, Q3] for their rate code and distance."""
    group_keys = ["ratecode_id", "whole_miles"]
    fares = (
        tables["trips_fact"]
        .where(all_not_null("ratecode_id", "trip_distance", "fare_amount"))
        .withColumn("whole_miles", floor("trip_distance").cast("int"))
    )
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = exact_quantiles(fares, group_keys, "fare_amount", probabilities)
    eligible_quartiles = materialize(
        quartiles.where(col("value_count") >= min_group_size)
    )

    fare = col("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    outlier_side = when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
    return (
        join_lookups(fares, Lookup(eligible_quartiles, group_keys), row_id="trip_id")
        .select("trip_id", *group_keys, fare, q1, q3, outlier_side.alias("side"))
        .where(isnotnull("side"))
    )


def location_at_pickup_time(tables: Tables) -> DataFrame:
    """Compare each trip's location version as of pickup with the one assigned at load time."""
    location_versions = materialize(
        LOCATION_SCD2.timeline(tables["location_dim"]).select(
            col("location_id").alias("pickup_location_id"),
            col("location_sk").alias("as_of_sk"),
            col("zone").alias("as_of_zone"),
            "valid_from",
            "valid_to",
        )
    )
    pickup_time = col("pickup_datetime")
    valid_at_pickup = (col("valid_from") <= pickup_time) & (
        isnull("valid_to") | (pickup_time < col("valid_to"))
    )
    facts = read_enriched_facts(tables, "pickup_datetime", "pickup_location_id")
    joined = join_lookups(
        facts,
        Lookup(location_versions, ["pickup_location_id"], valid_at_pickup),
        row_id="trip_id",
    )

    loaded_sk = col("pickup_location_sk")
    as_of_sk = col("as_of_sk")
    match_status = (
        when(as_of_sk.isNull(), "none")
        .when(as_of_sk == loaded_sk, "same")
        .otherwise("different")
    )
    return joined.select(
        "trip_id",
        loaded_sk.alias("loaded_sk"),
        as_of_sk,
        "as_of_zone",
        match_status.alias("binding"),
    )


def sample(tables: Tables, downsample_factor: int = 100, seed: int = 0) -> DataFrame:
    """Return a weighted sample of facts, stratified by load month and pickup borough."""
    borough = or_unknown("pickup_borough").alias("borough")
    facts = read_enriched_facts(tables, "pickup_borough").select(
        "trip_id", *LOAD_MONTH_COLUMNS, borough
    )
    sampled = stratified_sample(
        facts, [*LOAD_MONTH_COLUMNS, "borough"], "trip_id", downsample_factor, seed
    )
    return sampled.withColumnRenamed("stratum_rows", "stratum_facts")
