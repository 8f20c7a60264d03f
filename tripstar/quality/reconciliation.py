"""Reconciliation of source data against the warehouse, and of fare totals against their charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tripstar.functions.logic import all_not_null
from tripstar.functions.numbers import exact_sum
from tripstar.months import LOAD_MONTH_COLUMNS, in_months, count_rows_by_month
from tripstar.operators.grouping import count_by_either_column
from tripstar.plans import cleaning
from tripstar.plans.locations import deduplicate_zones
from tripstar.plans.star import TIME_COLUMNS, read_enriched_facts, prune_to_months
from tripstar.plans.warehouse import get_loaded_months
from tripstar.schemas import (
    CHARGE_COLUMNS,
    DROPOFF_TIME,
    INT,
    PICKUP_TIME,
    ZONE_ATTRIBUTES,
    build_schema,
)
from tripstar.sources.tables import Tables, create_literal_df

_MONTH_PAIRS_SCHEMA = build_schema(
    load_year=INT, load_month=INT, next_year=INT, next_month=INT
)


def reconcile_ledger(trips: DataFrame, tables: Tables) -> DataFrame:
    """Return each month's source and fact row counts, ledger timestamp and derived load state."""
    source_counts = trips.groupBy(*LOAD_MONTH_COLUMNS).agg(
        count("*").alias("source_rows")
    )
    fact_counts = (
        tables["trips_fact"]
        .groupBy(*LOAD_MONTH_COLUMNS)
        .agg(count("*").alias("stored_facts"))
    )
    ledger = tables["etl_metadata"].withColumnsRenamed(
        {"year": "load_year", "month": "load_month"}
    )
    months = (
        source_counts.join(fact_counts, list(LOAD_MONTH_COLUMNS), "full")
        .join(ledger, list(LOAD_MONTH_COLUMNS), "full")
        .fillna(0, ["source_rows", "stored_facts"])
    )
    in_ledger = isnotnull("loaded_at")
    has_facts = col("stored_facts") > 0
    state = (
        when(in_ledger & has_facts, "loaded")
        .when(in_ledger, "loaded_empty")
        .when(has_facts, "stopped")
        .otherwise("pending")
    )
    return months.withColumns(
        {"state": state, "to_load": (col("source_rows") > 0) & ~in_ledger}
    )


def diff_redelivered_trips(trips: DataFrame, tables: Tables) -> DataFrame:
    """Return the trips that reloading each redelivered month would add, remove or change."""
    redelivered_months = sorted(
        get_loaded_months(tables).keys() & count_rows_by_month(trips).keys()
    )
    key_columns = [*LOAD_MONTH_COLUMNS, "vendor_id", *TIME_COLUMNS]
    stored_facts = read_enriched_facts(
        prune_to_months(tables, redelivered_months), *TIME_COLUMNS
    )
    new_facts = cleaning.conform_to_fact_schema(
        cleaning.filter_fact_trips(trips.where(in_months(redelivered_months)))
    )
    new_facts = new_facts.withColumnsRenamed(
        dict(zip((PICKUP_TIME, DROPOFF_TIME), TIME_COLUMNS))
    )

    def tag_rows(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(*key_columns, "total_amount", lit(is_new).alias("is_new"))

    is_new = col("is_new")
    total = col("total_amount")
    measures = {
        "stored_trips": count_if(~is_new),
        "new_trips": count_if(is_new),
        "stored_total": exact_sum(when(~is_new, total)),
        "new_total": exact_sum(when(is_new, total)),
    }
    stored_trips, new_trips, stored_total, new_total = map(col, measures)
    change_type = (
        when(stored_trips == 0, "added")
        .when(new_trips == 0, "removed")
        .otherwise("changed")
    )
    return (
        tag_rows(stored_facts, False)
        .union(tag_rows(new_facts, True))
        .where(all_not_null(*key_columns))
        .groupBy(*key_columns)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .where((stored_trips != new_trips) | (stored_total != new_total))
        .select(*key_columns, change_type.alias("change_type"), *measures)
    )


def reconcile_fare_totals(facts: DataFrame) -> DataFrame:
    """Compare stored totals with the sum of their charges, per load month and vendor."""
    gap = col("gap")
    omits_surcharge = (gap != 0) & (gap == -col("congestion_surcharge"))
    return (
        facts.where(isnotnull("total_amount"))
        .withColumn("gap", col("total_amount") - sum(map(zeroifnull, CHARGE_COLUMNS)))
        .groupBy(*LOAD_MONTH_COLUMNS, "vendor_id")
        .agg(
            count("*").alias("facts"),
            count_if(gap != 0).alias("mismatched"),
            count_if(omits_surcharge).alias("surcharge_omitted"),
            exact_sum(gap).alias("net_gap"),
            exact_sum(F.abs(gap)).alias("absolute_gap"),
        )
    )


def diff_zone_snapshots(zone_lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Diff consecutive monthly zone snapshots and count the trips affected by each change."""
    months = list(count_rows_by_month(zone_lines))
    month_pairs = [(*earlier, *later) for earlier, later in zip(months, months[1:])]
    month_pairs_df = create_literal_df(
        zone_lines.sparkSession, month_pairs, _MONTH_PAIRS_SCHEMA
    )

    join_keys = [*LOAD_MONTH_COLUMNS, "location_id"]
    snapshots = deduplicate_zones(zone_lines)
    attributes = struct(*ZONE_ATTRIBUTES)
    new_zones = snapshots.where(in_months(months[1:])).select(
        *join_keys, attributes.alias("new")
    )
    old_zones = (
        snapshots.join(month_pairs_df, list(LOAD_MONTH_COLUMNS))
        .select("next_year", "next_month", "location_id", attributes)
        .toDF(*join_keys, "old")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    trip_counts = count_by_either_column(
        trips, "pulocationid", "dolocationid", "location_id", LOAD_MONTH_COLUMNS
    )
    return (
        new_zones.join(old_zones, join_keys, "full")
        .where(~old.eqNullSafe(new))
        .join(trip_counts, join_keys, "left")
        .select(
            *join_keys,
            change_type.alias("change_type"),
            old["zone"].alias("old_zone"),
            new["zone"].alias("new_zone"),
            zeroifnull("count").alias("trips"),
        )
    )
