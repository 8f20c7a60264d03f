"""Data quality checks, profiles and reconciliations that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripstar.functions.rules import REQUIRED_IDS
from tripstar.months import LOAD_MONTH_COLUMNS
from tripstar.plans.cleaning import filter_accepted_trips
from tripstar.plans.facts import SURROGATE_KEYS
from tripstar.plans.warehouse import open_tables
from tripstar.quality import (
    constraints,
    derived,
    estimates,
    profiles,
    reconciliation,
    repeats,
)


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls in required keys per month, for accepted trips and stored facts."""
    source = open_tables(spark, sf_dir)
    raw_nulls = constraints.count_nulls(
        filter_accepted_trips(source["trips_raw"]), REQUIRED_IDS, "src_row"
    )
    fact_nulls = constraints.count_nulls(
        source["trips_fact"], SURROGATE_KEYS, "trip_id"
    )
    return raw_nulls.select(lit("trips_raw").alias("table_name"), "*").union(
        fact_nulls.select(lit("trips_fact"), "*")
    )


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null and orphaned values per month for the fact table's seven foreign keys."""
    return constraints.count_orphaned_keys(open_tables(spark, sf_dir))


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that warehouse keys, current location versions and zone snapshot IDs are unique."""
    source = open_tables(spark, sf_dir)
    zone_keys = source["zone_lookup"].select(*LOAD_MONTH_COLUMNS, "locationid")
    keys = constraints.get_unique_keys(source) | {"zone_lookup.location": zone_keys}
    return constraints.check_uniqueness(keys)


def check_value_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incoming values that overflow their target type in the fact table."""
    return constraints.find_out_of_range_values(open_tables(spark, sf_dir)["trips_raw"])


def check_scd2_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find invalid SCD2 location versions and count the facts that reference each."""
    return constraints.find_invalid_versions(open_tables(spark, sf_dir))


def location_history_repairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List fixes for gaps and overlaps in the location history, with affected fact counts."""
    return constraints.plan_history_repairs(open_tables(spark, sf_dir))


def check_derived_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check stored calendar attributes and trip measures against recomputed values."""
    return derived.count_derived_mismatches(open_tables(spark, sf_dir))


def unused_dimension_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dimension rows that no fact references."""
    return constraints.find_unused_members(open_tables(spark, sf_dir))


def raw_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each file's numeric columns: missing, negative and zero counts, range and cardinality."""
    return profiles.profile_columns(open_tables(spark, sf_dir)["trips_raw"])


def reject_reason_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows rejected by each cleaning rule per month."""
    return profiles.compute_rejection_funnel(open_tables(spark, sf_dir)["trips_raw"])


def cleaning_rule_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows that fail each rule, regardless of rule order, and those that fail only that rule."""
    return profiles.compute_rule_impact(open_tables(spark, sf_dir)["trips_raw"])


def out_of_period_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips by the offset between their pickup month and load month."""
    return profiles.count_trips_by_lateness(open_tables(spark, sf_dir)["trips_raw"])


def monthly_distribution_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift in each incoming month's distances and amounts against the stored facts."""
    source = open_tables(spark, sf_dir)
    return profiles.compute_drift(source["trips_raw"], source["trips_fact"])


def approx_datetime_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct timestamps per month, for sizing the datetime dimension."""
    return estimates.estimate_distinct_timestamps(
        open_tables(spark, sf_dir)["trips_raw"]
    )


def approx_measure_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of each file's measures, for tuning cleaning thresholds."""
    return estimates.estimate_quantiles(open_tables(spark, sf_dir)["trips_raw"])


def approx_heavy_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find routes that account for a large share of all raw trips."""
    return estimates.heavy_routes(open_tables(spark, sf_dir)["trips_raw"])


def duplicate_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate trips within and across source files."""
    return repeats.find_duplicates(open_tables(spark, sf_dir)["trips_raw"])


def match_reversed_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each reversal to the charge it cancels, which would otherwise overstate revenue."""
    return repeats.match_reversals(open_tables(spark, sf_dir)["trips_raw"])


def revenue_net_of_reversals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how much reversed charges overstate each month's loaded revenue."""
    source = open_tables(spark, sf_dir)
    return repeats.compute_net_revenue(source["trips_raw"], source)


def ledger_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each month is loaded, pending or partially loaded."""
    source = open_tables(spark, sf_dir)
    return reconciliation.reconcile_ledger(source["trips_raw"], source)


def redelivery_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find trips added, removed or changed by a redelivery of a loaded month."""
    source = open_tables(spark, sf_dir)
    return reconciliation.diff_redelivered_trips(source["trips_raw"], source)


def fare_total_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report discrepancies between stored totals and their itemized charges, per month and vendor."""
    return reconciliation.reconcile_fare_totals(
        open_tables(spark, sf_dir)["trips_fact"]
    )


def zone_lookup_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff consecutive zone lookup snapshots and count the trips affected by each change."""
    source = open_tables(spark, sf_dir)
    return reconciliation.diff_zone_snapshots(
        source["zone_lookup"], source["trips_raw"]
    )
