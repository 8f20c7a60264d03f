"""End-to-end loads. Each runs on its own copy of a directory's warehouse and returns a report."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tripstar.functions.numbers import exact_sum
from tripstar.functions.rules import LOADED
from tripstar.months import LOAD_MONTH_COLUMNS, Month, in_months, count_rows_by_month
from tripstar.plans import load, rollback
from tripstar.plans.archive import archive_months
from tripstar.plans.dimensions import SEED_CODES
from tripstar.plans.load import LoadOptions, Status
from tripstar.plans.star import TIME_COLUMNS, read_enriched_facts
from tripstar.plans.warehouse import Warehouse, count_table_rows, create_working_copy
from tripstar.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from tripstar.sources.landing import LandedTables
from tripstar.sources.scratch import new_scratch_path
from tripstar.sources.tables import TableDirectory, create_literal_df

_RUN_REPORT_SCHEMA = build_schema(
    run_number=INT,
    load_year=INT,
    load_month=INT,
    status=STRING,
    source_rows=LONG,
    facts_written=LONG,
    loaded_at=TIMESTAMP_NTZ,
)
_BACKFILL_REPORT_SCHEMA = build_schema(
    load_year=INT,
    load_month=INT,
    facts=LONG,
    new_datetimes=LONG,
    new_vendors=LONG,
    new_location_versions=LONG,
)


def warehouse_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the warehouse and report table row counts before and after, plus the seeded codes."""
    warehouse = create_working_copy(TableDirectory(spark, sf_dir))
    before = count_table_rows(warehouse).withColumnRenamed("row_count", "rows_before")
    warehouse.rebuild()
    after = count_table_rows(warehouse).withColumnRenamed("row_count", "rows_after")

    def summarize_codes(name: str) -> DataFrame:
        codes = warehouse[name].toDF("code", "label")
        entries = sort_array(collect_list(struct("code", "label")))
        formatted = transform(
            entries, lambda entry: concat_ws("=", entry["code"], entry["label"])
        )
        return codes.agg(
            lit(name).alias("table_name"), array_join(formatted, "|").alias("seeded")
        )

    seeded = reduce(DataFrame.union, map(summarize_codes, SEED_CODES))
    return before.join(after, "table_name").join(seeded, "table_name", "left")


def monthly_star_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every pending month and return the new facts joined to their dimensions."""
    warehouse, landing = _open_warehouse_and_landing(spark, sf_dir)
    results = load.backfill(warehouse, landing)
    location_columns = (
        "pickup_location_id",
        "pickup_zone",
        "dropoff_location_id",
        "dropoff_zone",
    )
    new_facts = read_enriched_facts(
        load.newly_loaded(warehouse, results), *TIME_COLUMNS, *location_columns
    )
    return new_facts.select(
        "trip_id",
        *LOAD_MONTH_COLUMNS,
        *TIME_COLUMNS,
        *location_columns,
        "vendor_id",
        "payment_type_id",
        "ratecode_id",
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        "avg_speed_mph",
        "tip_amount",
        "total_amount",
        "is_tipped",
    )


def repeat_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all landed months twice and report the result per run and month."""
    warehouse, landing = _open_warehouse_and_landing(spark, sf_dir)
    source_counts = count_rows_by_month(landing.trips_raw)
    report = [
        (
            run,
            *result.month,
            result.status,
            source_counts[result.month],
            result.facts_written,
            result.loaded_at,
        )
        for run in (1, 2)
        for result in load.load_months(
            warehouse, landing, source_counts, LoadOptions(Month.end)
        )
    ]
    return create_literal_df(spark, report, _RUN_REPORT_SCHEMA)


def resume_stopped_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a failure before the first ledger write, restart, and report monthly fact totals."""
    interrupted, landing = _open_warehouse_and_landing(spark, sf_dir)
    months = landing.months()
    for month in months:
        if load.months_loaded(load.write_months(interrupted, landing, [month])):
            break

    restarted = Warehouse(spark, interrupted.path)
    load.load_months(restarted, landing, months)
    by_month = restarted["trips_fact"].groupBy(*LOAD_MONTH_COLUMNS)
    totals = by_month.agg(
        count("*").alias("facts"),
        count_distinct("trip_id").alias("distinct_trip_ids"),
        exact_sum("total_amount").alias("revenue"),
    )
    return totals.withColumn("in_ledger", in_months(restarted.ledger()))


def backfill_star_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all landed months into a new warehouse and count the rows each month added."""
    source = TableDirectory(spark, sf_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.rebuild()
    results = load.backfill(
        warehouse, LandedTables(source["trips_raw"], source["zone_lookup"])
    )
    report = [
        (
            *result.month,
            result.facts_written,
            result.new_datetimes,
            result.new_vendors,
            result.new_location_versions,
        )
        for result in results
        if result.status == Status.LOADED
    ]
    return create_literal_df(spark, report, _BACKFILL_REPORT_SCHEMA)


def reload_redelivered_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload loaded months that were redelivered and report monthly totals before and after."""
    warehouse, landing = _open_warehouse_and_landing(spark, sf_dir)
    ledger = warehouse.ledger()
    facts_before = warehouse["trips_fact"]
    redelivered = [month for month in landing.months() if month in ledger]
    results = load.load_months(
        warehouse, landing, redelivered, LoadOptions(reload=True)
    )
    reloaded = in_months(load.months_loaded(results)).alias("reloaded")
    return _compare_monthly_totals(facts_before, warehouse, reloaded)


def withdraw_stopped_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete facts left by incomplete loads and report monthly totals before and after."""
    warehouse = create_working_copy(TableDirectory(spark, sf_dir))
    facts_before = warehouse["trips_fact"]
    incomplete = sorted(
        count_rows_by_month(facts_before).keys() - warehouse.ledger().keys()
    )
    warehouse.withdraw(incomplete)
    return _compare_monthly_totals(
        facts_before, warehouse, in_months(incomplete).alias("withdrawn")
    )


def quarantine_star_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every pending month, quarantining unstorable rows, and report each row's outcome."""
    warehouse, landing = _open_warehouse_and_landing(spark, sf_dir)
    results = load.backfill(warehouse, landing, options=LoadOptions(quarantine=True))
    quarantined = warehouse.quarantine.read().select("src_row", "reason")
    source_trips = landing.trips(load.months_loaded(results)).join(
        quarantined, "src_row", "left"
    )
    outcome = coalesce("reason", lit(LOADED))
    return source_trips.select("src_row", *LOAD_MONTH_COLUMNS, outcome.alias("outcome"))


def rollback_loads(
    spark: SparkSession, sf_dir: str, cutoff: datetime = datetime(2024, 11, 15)
) -> DataFrame:
    """Roll back loads after ``cutoff`` and report the effect on each location version."""
    warehouse = create_working_copy(TableDirectory(spark, sf_dir))
    before = {name: warehouse[name] for name in warehouse.tables}
    rollback.roll_back(warehouse, cutoff)
    return rollback.diff_location_versions(before, warehouse)


def archive_old_months(spark: SparkSession, sf_dir: str, keep: int = 3) -> DataFrame:
    """Archive all but the latest months and report table row counts and key sums in both stores."""
    live = create_working_copy(TableDirectory(spark, sf_dir))
    archive = Warehouse(spark, new_scratch_path(spark, "archive"))
    archive_months(live, archive, keep)

    def summarize_table(store: str, df: DataFrame, name: str) -> DataFrame:
        key = df["year"] * 100 + df["month"] if name == "etl_metadata" else df[0]
        return df.agg(
            lit(store).alias("store"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(key.cast("decimal(38,0)"))).alias("key_sum"),
        )

    stores = {"live": live, "archive": archive}
    summaries = (
        summarize_table(store, stores[store][name], name)
        for store in stores
        for name in live.tables
    )
    return reduce(DataFrame.union, summaries)


def _compare_monthly_totals(
    facts_before: DataFrame, warehouse: Warehouse, flag: Column
) -> DataFrame:
    """Return before and after totals for each month that is in the ledger or has or had facts."""

    def tag_snapshot(df: DataFrame, label: str) -> DataFrame:
        return df.select(*LOAD_MONTH_COLUMNS, "total_amount", lit(label).alias("side"))

    ledger_months = (
        warehouse["etl_metadata"].select("year", "month").toDF(*LOAD_MONTH_COLUMNS)
    )
    snapshots = tag_snapshot(facts_before, "before").union(
        tag_snapshot(warehouse["trips_fact"], "after")
    )
    is_before = col("side") == "before"
    is_after = col("side") == "after"
    by_month = snapshots.unionByName(ledger_months, allowMissingColumns=True).groupBy(
        *LOAD_MONTH_COLUMNS
    )
    return by_month.agg(
        flag,
        count_if(is_before).alias("facts_before"),
        count_if(is_after).alias("facts_after"),
        exact_sum(when(is_before, col("total_amount"))).alias("revenue_before"),
        exact_sum(when(is_after, col("total_amount"))).alias("revenue_after"),
    )


def _open_warehouse_and_landing(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, LandedTables]:
    source = TableDirectory(spark, folder)
    return create_working_copy(source), LandedTables(
        source["trips_raw"], source["zone_lookup"]
    )
