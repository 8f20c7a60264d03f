"""Run individual load steps against a directory of tables. Steps that write use a copy."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tripstar import schemas
from tripstar.functions.clock import timestamp_ntz_literal
from tripstar.functions.logic import all_not_null
from tripstar.functions.rules import fits_fact_columns
from tripstar.months import LOAD_MONTH_COLUMNS, in_months, load_month_end
from tripstar.operators.scd2 import Scd2Dimension
from tripstar.plans import cleaning, dimensions, facts, locations
from tripstar.plans.locations import LOCATION_SCD2
from tripstar.plans.warehouse import Warehouse, get_loaded_months
from tripstar.schemas import DROPOFF_TIME, PICKUP_TIME
from tripstar.session import run_concurrently
from tripstar.sources.parquet_table import ParquetTable
from tripstar.sources.scratch import new_scratch_path
from tripstar.sources.tables import TableDirectory


def filter_valid_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trips with a positive distance and a dropoff after the pickup."""
    valid = cleaning.filter_valid(TableDirectory(spark, sf_dir)["trips_raw"])
    return valid.select("src_row", PICKUP_TIME, DROPOFF_TIME, "trip_distance")


def trip_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duration, clamped average speed and tip flag of every trip."""
    metrics = cleaning.with_metrics(TableDirectory(spark, sf_dir)["trips_raw"])
    return metrics.select(
        "src_row", "trip_duration_minutes", "avg_speed_mph", "is_tipped"
    )


def fill_null_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every trip with defaults applied and a count of the values filled."""
    trips = cleaning.without_nan(TableDirectory(spark, sf_dir)["trips_raw"])
    null_count = sum(isnull(name).cast("int") for name in cleaning.DEFAULTS)
    filled_trips = cleaning.with_defaults(trips.withColumn("filled", null_count))
    return filled_trips.select(
        "src_row", *cleaning.DEFAULTS, "cbd_congestion_fee", "filled"
    )


def business_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trips within the caps and duration limits that have no negative amounts."""
    plausible = cleaning.filter_plausible(TableDirectory(spark, sf_dir)["trips_raw"])
    return cleaning.with_metrics(plausible).select(
        "src_row",
        "trip_distance",
        "trip_duration_minutes",
        "avg_speed_mph",
        "total_amount",
    )


def conform_fact_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform cleaned trips to the fact table schema, flagging those whose values all fit."""
    trips = cleaning.filter_fact_trips(TableDirectory(spark, sf_dir)["trips_raw"])
    return cleaning.conform_to_fact_schema(
        trips.withColumn("fits", fits_fact_columns())
    ).select(
        "src_row",
        "vendor_id",
        "payment_type_id",
        "ratecode_id",
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        "avg_speed_mph",
        *schemas.AMOUNT_COLUMNS,
        "is_tipped",
        "store_and_fwd_flag",
        "fits",
    )


def seed_code_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both code tables after inserting any missing standard codes."""
    source = TableDirectory(spark, sf_dir)

    def seed_table(name: str) -> DataFrame:
        table = _copy_table(source, name)
        inserted = dimensions.seed_codes(table, dimensions.SEED_CODES[name])
        codes = _flag_inserted(table, inserted).toDF("code", "description", "inserted")
        return codes.select(lit(name).alias("table_name"), "*")

    jobs = (partial(seed_table, name) for name in dimensions.SEED_CODES)
    return reduce(DataFrame.union, run_concurrently(spark, *jobs))


def vendor_dim_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vendor dimension after appending new vendors from accepted trips."""
    source = TableDirectory(spark, sf_dir)
    table = _copy_table(source, "vendor_dim")
    inserted = dimensions.new_vendors(
        table, cleaning.filter_accepted_trips(source["trips_raw"])
    )
    table.append(inserted)
    return _flag_inserted(table, inserted)


def datetime_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a datetime dimension from scratch using all raw trips."""
    timestamps = dimensions.get_trip_timestamps(
        TableDirectory(spark, sf_dir)["trips_raw"]
    )
    datetimes = dimensions.build_datetime_rows(timestamps.select("full_datetime"))
    return datetimes.select(*schemas.DATETIME_DIM.names)


def datetime_dim_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new timestamps from accepted trips to the datetime dimension and return those rows."""
    source = TableDirectory(spark, sf_dir)
    table = _copy_table(source, "datetime_dim")
    inserted = dimensions.new_datetimes(
        table, cleaning.filter_accepted_trips(source["trips_raw"])
    )
    table.append(inserted)
    return inserted.select(*schemas.DATETIME_DIM.names)


def location_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the locations of each month's accepted trips using that month's zone snapshot."""
    source = TableDirectory(spark, sf_dir)
    accepted = cleaning.filter_accepted_trips(source["trips_raw"])
    return locations.stage_locations(accepted, source["zone_lookup"])


def scd2_detect_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect how merging the latest zone snapshot would change each referenced location."""
    source = TableDirectory(spark, sf_dir)
    return LOCATION_SCD2.detect_changes(
        source["location_dim"], _stage_from_latest_snapshot(source)
    )


def scd2_merge(
    spark: SparkSession, sf_dir: str, now: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Return the location history after merging the latest zone snapshot, effective at ``now``."""
    source = TableDirectory(spark, sf_dir)
    table = _copy_table(source, "location_dim")
    staged = _stage_from_latest_snapshot(source).withColumn(
        "valid_from", timestamp_ntz_literal(now)
    )
    locations.merge_locations(table, staged)
    return table.read()


def scd2_monthly_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the location history from scratch, with staged rows effective at their month's end."""
    table = ParquetTable(
        spark, new_scratch_path(spark, "location_dim"), schemas.LOCATION_DIM
    )
    staged = location_stage(spark, sf_dir).withColumn("valid_from", load_month_end())
    locations.merge_locations(table, staged)
    return table.read()


def scd2_backfill_many_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each customer's order status and priority history, treating orders as a change log."""
    customers = Scd2Dimension("o_custkey", ("o_orderstatus", "o_orderpriority"))
    orders = TableDirectory(spark, sf_dir)["orders"]
    change_log = orders.withColumn(
        "valid_from", col("o_orderdate").cast(schemas.TIMESTAMP_NTZ)
    )
    return customers.from_log(change_log, tie_breaker="o_orderkey")


def resolve_fact_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up every raw trip's four surrogate keys in the stored dimensions, null if unmatched."""
    source = TableDirectory(spark, sf_dir)
    current_locations = LOCATION_SCD2.current(source["location_dim"])
    keyed = facts.resolve_keys(
        source["trips_raw"], source["datetime_dim"], current_locations
    )
    is_resolved = all_not_null(*facts.SURROGATE_KEYS).alias("resolved")
    return keyed.select("src_row", *facts.SURROGATE_KEYS, is_resolved)


def assign_trip_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign dense ids to pending months' facts in file order, after the highest stored id."""
    source = TableDirectory(spark, sf_dir)
    pending = source["trips_raw"].where(~in_months(get_loaded_months(source)))
    last_id = source["trips_fact"].agg(F.max("trip_id")).first()[0] or 0
    new_facts = cleaning.filter_fact_trips(pending).select(
        "src_row", *LOAD_MONTH_COLUMNS
    )
    return facts.with_dense_ids(new_facts, after=last_id)


def _copy_table(source: TableDirectory, name: str) -> ParquetTable:
    table = Warehouse(source.spark, new_scratch_path(source.spark, "warehouse")).tables[
        name
    ]
    table.replace(source[name])
    return table


def _flag_inserted(table: ParquetTable, inserted: DataFrame) -> DataFrame:
    key = table.schema.names[0]
    flags = inserted.select(key, lit(True).alias("inserted"))
    return table.read().join(flags, key, "left").fillna({"inserted": False})


def _stage_from_latest_snapshot(source: TableDirectory) -> DataFrame:
    accepted = cleaning.filter_accepted_trips(source["trips_raw"]).drop(
        *LOAD_MONTH_COLUMNS
    )
    return locations.stage_locations(
        accepted, locations.get_latest_zone_snapshot(source["zone_lookup"])
    )
