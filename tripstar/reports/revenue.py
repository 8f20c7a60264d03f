"""Revenue reports by location, time, payment type, vendor and rate code."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lit,
    rank,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tripstar.codes import STORE_AND_FORWARD_YES
from tripstar.functions.clock import time_of_day
from tripstar.functions.logic import or_unknown
from tripstar.functions.measures import MAX_SPEED_MPH, trips_and_revenue
from tripstar.functions.numbers import exact_sum
from tripstar.months import LOAD_MONTH_COLUMNS, load_month_number
from tripstar.operators.grouping import share_of_group
from tripstar.plans import cleaning
from tripstar.plans.locations import (
    LOCATION_SCD2,
    with_pickup_attribute,
    deduplicate_zones,
)
from tripstar.plans.star import read_enriched_facts, read_resolved_facts
from tripstar.schemas import CHARGE_COLUMNS, PICKUP_TIME, TOTAL
from tripstar.sources.tables import Tables


def revenue_by_borough_and_time_of_day(
    trips: DataFrame, zone_lines: DataFrame
) -> DataFrame:
    """Clean raw trips, look up pickup boroughs, and aggregate trips, tipped trips and revenue."""
    facts = cleaning.conform_to_fact_schema(cleaning.filter_fact_trips(trips))
    enriched = with_pickup_attribute(facts, deduplicate_zones(zone_lines), "borough")
    trip_count, revenue = trips_and_revenue()
    return enriched.groupBy(
        "borough", time_of_day(col(PICKUP_TIME)).alias("time_of_day")
    ).agg(trip_count, count_if("is_tipped").alias("tipped_trips"), revenue)


def daily_trend(tables: Tables) -> DataFrame:
    """Compute daily pickup borough revenue with 7-day, month-to-date and week-over-week metrics."""
    facts = read_enriched_facts(tables, "pickup_datetime", "pickup_borough")
    pickup_date = col("pickup_datetime").cast("date").alias("pickup_date")
    daily = (
        facts.where(isnotnull("pickup_datetime"))
        .groupBy(or_unknown("pickup_borough").alias("borough"), pickup_date)
        .agg(*trips_and_revenue())
    )
    # Range frames over epoch days treat days without trips as 0, so no date spine is needed.
    epoch_day = unix_date("pickup_date")
    borough_window = Window.partitionBy("borough").orderBy(epoch_day)
    month_to_date_window = Window.partitionBy(
        "borough", trunc("pickup_date", "month")
    ).orderBy(epoch_day)
    revenue = F.sum("revenue")
    prior_week_revenue = zeroifnull(revenue.over(borough_window.rangeBetween(-7, -7)))
    return daily.withColumns(
        {
            "revenue_7d": revenue.over(borough_window.rangeBetween(-6, 0)).cast(TOTAL),
            "revenue_month_to_date": revenue.over(month_to_date_window).cast(TOTAL),
            "change_from_last_week": (col("revenue") - prior_week_revenue).cast(TOTAL),
        }
    )


def zone_growth(tables: Tables) -> DataFrame:
    """Rank pickup locations by revenue in each load month, with their trip share and growth."""
    monthly = (
        read_resolved_facts(tables, "pickup_location_id")
        .groupBy(*LOAD_MONTH_COLUMNS, col("pickup_location_id").alias("location_id"))
        .agg(*trips_and_revenue())
    )
    rank_window = Window.partitionBy(*LOAD_MONTH_COLUMNS).orderBy(desc("revenue"))
    location_window = Window.partitionBy("location_id").orderBy(load_month_number())
    ranked = monthly.withColumns(
        {
            "revenue_rank": rank().over(rank_window),
            "trip_share": share_of_group("trips", LOAD_MONTH_COLUMNS),
            "previous_trips": zeroifnull(
                F.sum("trips").over(location_window.rangeBetween(-1, -1))
            ),
        }
    )
    previous_trips = col("previous_trips")
    return ranked.withColumn(
        "growth", try_divide(col("trips") - previous_trips, previous_trips)
    )


def cube(tables: Tables) -> DataFrame:
    """Compute a cube of trips and revenue over pickup borough, time of day and payment type.

    ``rolled_up`` is the grouping ID bitmask, which distinguishes subtotals from nulls in the data.
    """
    # The cube expands each row into eight, so pre-aggregate the facts to its finest grain first.
    base_totals = (
        read_enriched_facts(tables, "pickup_borough", "pickup_time_of_day")
        .groupBy(
            col("pickup_borough").alias("borough"),
            col("pickup_time_of_day").alias("time_of_day"),
            "payment_type_id",
        )
        .agg(*trips_and_revenue())
    )
    dimensions = ("borough", "time_of_day", "payment_type_id")
    totals = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *_sum_trips_and_revenue()
    )
    return totals.select("rolled_up", *dimensions, "trips", "revenue")


def restated_by_current_borough(tables: Tables) -> DataFrame:
    """Aggregate monthly revenue by pickup borough at load time and current pickup borough."""
    location_dim = tables["location_dim"]
    loaded_boroughs = location_dim.select(
        "location_sk", "location_id", col("borough").alias("loaded_borough")
    )
    current_boroughs = LOCATION_SCD2.current(location_dim).select(
        "location_id", col("borough").alias("current_borough")
    )
    return (
        tables["trips_fact"]
        .groupBy(*LOAD_MONTH_COLUMNS, col("pickup_location_sk").alias("location_sk"))
        .agg(*trips_and_revenue())
        .join(loaded_boroughs, "location_sk", "left")
        .join(current_boroughs, "location_id", "left")
        .groupBy(
            *LOAD_MONTH_COLUMNS,
            or_unknown("loaded_borough"),
            or_unknown("current_borough"),
        )
        .agg(*_sum_trips_and_revenue())
    )


def tipping_summary(tables: Tables) -> DataFrame:
    """Aggregate tip frequency and amounts by payment type, weekend flag and time of day."""
    tip = col("tip_amount")
    fare = col("fare_amount")
    has_valid_amounts = tip.isNotNull() & (fare > 0)
    tip_total, fare_total = (
        F.sum(when(has_valid_amounts, amount)).cast("double") for amount in (tip, fare)
    )
    measures = {
        "trips": count("*"),
        "tipped_trips": count_if("is_tipped"),
        "tipped_share": count_if("is_tipped") / count("*"),
        "tips": exact_sum(tip),
        "tip_rate": tip_total / fare_total,
    }
    group_keys = ("payment_type_id", "is_weekend", "time_of_day")
    return (
        read_enriched_facts(
            tables, "pickup_datetime", "pickup_is_weekend", "pickup_time_of_day"
        )
        .where(isnotnull("pickup_datetime"))
        .withColumnRenamed("pickup_is_weekend", "is_weekend")
        .withColumnRenamed("pickup_time_of_day", "time_of_day")
        .groupBy(*group_keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(tables["payment_dim"], "payment_type_id", "left")
        .select(*group_keys, "payment_description", *measures)
    )


def vendor_scores(tables: Tables) -> DataFrame:
    """Compute each vendor's monthly market share, revenue and meter data quality metrics."""
    quality_flags = {
        "forwarded": col("store_and_fwd_flag") == STORE_AND_FORWARD_YES,
        "speed_capped": col("avg_speed_mph") >= MAX_SPEED_MPH,
        "no_passengers": col("passenger_count") == 0,
    }
    flag_counts = (
        count_if(condition).alias(name) for name, condition in quality_flags.items()
    )
    by_vendor = tables["trips_fact"].groupBy(*LOAD_MONTH_COLUMNS, "vendor_id")
    monthly = by_vendor.agg(*trips_and_revenue(), *flag_counts)
    return monthly.join(tables["vendor_dim"], "vendor_id", "left").select(
        *LOAD_MONTH_COLUMNS,
        "vendor_id",
        or_unknown("vendor_name"),
        "trips",
        share_of_group("trips", LOAD_MONTH_COLUMNS).alias("market_share"),
        "revenue",
        *quality_flags,
    )


def charge_totals(tables: Tables) -> DataFrame:
    """Sum the amounts collected per load month, rate code and charge type."""

    def aggregate_charge(charge_column: str) -> Column:
        return struct(
            lit(charge_column).alias("charge"),
            count_if(col(charge_column) != 0).alias("charged_trips"),
            count_if(isnull(charge_column)).alias("missing_trips"),
            exact_sum(charge_column).alias("amount"),
        )

    group_keys = (*LOAD_MONTH_COLUMNS, "ratecode_id")
    return (
        tables["trips_fact"]
        .groupBy(*group_keys)
        .agg(array(*map(aggregate_charge, CHARGE_COLUMNS)).alias("charges"))
        .select(*group_keys, inline("charges"))
        .join(tables["ratecode_dim"], "ratecode_id", "left")
        .select(
            *group_keys,
            "charge",
            "rate_description",
            "charged_trips",
            "missing_trips",
            "amount",
        )
    )


def _sum_trips_and_revenue() -> tuple[Column, Column]:
    """Return expressions that sum rows pre-aggregated with ``trips_and_revenue``."""
    return F.sum("trips").alias("trips"), exact_sum("revenue").alias("revenue")
