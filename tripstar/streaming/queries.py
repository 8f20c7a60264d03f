"""Queries that run each streaming job against a table directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.numbers import exact_sum
from tripstar.months import LOAD_MONTH_COLUMNS
from tripstar.plans.star import read_enriched_facts
from tripstar.plans.warehouse import create_working_copy
from tripstar.sources.scratch import new_scratch_path
from tripstar.sources.tables import TableDirectory
from tripstar.streaming import totals
from tripstar.streaming.cleaning import TripDeduplicator, TripRouter
from tripstar.streaming.loading import StarSchemaLoader, ZoneHistory
from tripstar.streaming.running import run_available_now
from tripstar.streaming.spells import PickupSessionizer


def stream_clean_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route incoming trips to the clean or rejected table and return the clean trips."""
    source = TableDirectory(spark, sf_dir)
    folder = new_scratch_path(spark, "routed_trips")
    router = TripRouter(folder, source.stream("trips_raw"), source["zone_lookup"])
    run_available_now(*router.writers())
    metric_columns = ("trip_duration_minutes", "avg_speed_mph", "is_tipped")
    return router.read("clean").select(
        "src_row", "pickup_zone", "passenger_count", *metric_columns
    )


def stream_dedup_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate incoming trips, including duplicates that arrive in later files."""
    deduplicator = TripDeduplicator(spark, new_scratch_path(spark, "first_copies"))
    run_available_now(
        deduplicator.writer(TableDirectory(spark, sf_dir).stream("trips_raw"))
    )
    return deduplicator.table.read()


def stream_hourly_zone_pickups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate hourly pickups and passengers per location, including late-arriving trips."""
    trips = TableDirectory(spark, sf_dir).stream("trips_raw")
    hourly_pickups = totals.aggregate_hourly_pickups(
        new_scratch_path(spark, "hourly_pickups"), trips
    )
    run_available_now(hourly_pickups.writer())
    return hourly_pickups.table.read()


def stream_sliding_borough_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue per pickup borough over one-hour windows that slide every 15 minutes."""
    source = TableDirectory(spark, sf_dir)
    folder = new_scratch_path(spark, "sliding_revenue")
    revenue = totals.aggregate_sliding_revenue(
        folder, source.stream("trips_raw"), source["location_dim"]
    )
    run_available_now(revenue.writer())
    return revenue.table.read()


def stream_zone_busy_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize pickups per location, allowing at most ten minutes between pickups in a session."""
    sessionizer = PickupSessionizer(spark, new_scratch_path(spark, "busy_spells"))
    run_available_now(
        sessionizer.writer(TableDirectory(spark, sf_dir).stream("trips_raw"))
    )
    return sessionizer.read()


def stream_scd2_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of all zones from the stream of zone lookup records."""
    history = ZoneHistory(spark, new_scratch_path(spark, "zone_history"))
    run_available_now(
        history.writer(TableDirectory(spark, sf_dir).stream("zone_lookup"))
    )
    return history.table.read()
