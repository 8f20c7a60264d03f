"""A denormalized export of the fact table, for tools that do not support joins."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tripstar.months import in_months
from tripstar.plans.facts import SURROGATE_KEYS
from tripstar.plans.star import (
    ROUTE_COLUMNS,
    TIME_COLUMNS,
    read_enriched_facts,
    with_attributes,
)
from tripstar.plans.warehouse import get_loaded_months
from tripstar.sources import filesystem
from tripstar.sources.tables import Tables

LABEL_COLUMNS = (
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "vendor_name",
    "payment_description",
    "rate_description",
)

_MONTH_PARTITION_GLOB = "pickup_month=*"

# Parquet readers ignore files and directories whose names start with an underscore.
_STAGING, _REPLACED = "_staging-", "_replaced-"


def export_trips(tables: Tables, path: str) -> DataFrame:
    """Export the facts of fully loaded months to ``path`` as plain Parquet and read them back.

    All foreign keys are resolved. The output is partitioned by ``pickup_month`` and sorted by pickup
    time, so date range queries avoid a full scan. Facts without a pickup time are written to the
    null partition.

    The table is written to a staging directory and then swapped in one partition at a time. The
    previous export is kept in a hidden directory; see ``list_stale_exports``.
    """
    facts = read_enriched_facts(
        tables, *TIME_COLUMNS, where=in_months(get_loaded_months(tables))
    )
    pickup_month = trunc(col("pickup_datetime").cast("date"), "month")
    # trip_id prevents skew when many trips share a timestamp. Labels are joined after the shuffle.
    sort_columns = ("pickup_month", "pickup_datetime", "trip_id")
    partitioned = facts.withColumn("pickup_month", pickup_month).repartitionByRange(
        *sort_columns
    )
    denormalized = with_attributes(
        partitioned, tables, *ROUTE_COLUMNS, *LABEL_COLUMNS
    ).drop(*SURROGATE_KEYS)

    spark = denormalized.sparkSession
    run_id = uuid.uuid4().hex
    staging_path = f"{path}/{_STAGING}{run_id}"
    denormalized.sortWithinPartitions(*sort_columns).write.parquet(
        staging_path, partitionBy="pickup_month"
    )
    _move_month_partitions(spark, path, f"{path}/{_REPLACED}{run_id}")
    _move_month_partitions(spark, staging_path, path)
    filesystem.remove_directory(spark, staging_path)
    return spark.read.schema(denormalized.schema).parquet(filesystem.escape_glob(path))


def list_stale_exports(spark: SparkSession, path: str) -> list[str]:
    """List replaced and incomplete exports, which are safe to delete when no export is running."""
    names = filesystem.find(spark, path, f"{{{_STAGING},{_REPLACED}}}*")
    return [f"{path}/{name}" for name in names]


def _move_month_partitions(spark: SparkSession, source: str, target: str) -> None:
    for name in filesystem.find(spark, source, _MONTH_PARTITION_GLOB):
        filesystem.move(spark, f"{source}/{name}", f"{target}/{name}")
