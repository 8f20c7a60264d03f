"""Publishing jobs that run on a directory of tables and read back their published output."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.numbers import exact_sum
from tripstar.months import LOAD_MONTH_COLUMNS, Month
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.plans.star import TIME_COLUMNS
from tripstar.plans.warehouse import get_loaded_months, open_tables, create_working_copy
from tripstar.publishing.daily_summary import DailySummary
from tripstar.publishing.export import LABEL_COLUMNS, export_trips
from tripstar.sources.scratch import materialize, new_scratch_path
from tripstar.sources.tables import TableDirectory

# Spark config key for the JDBC URL used by database queries. Optional only in local sessions.
DATABASE_URL_SETTING = "spark.tripstar.database.url"


def wide_trip_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export fully loaded months as one denormalized table, partitioned by pickup month."""
    export = export_trips(open_tables(spark, sf_dir), new_scratch_path(spark, "export"))
    return export.select(
        "trip_id", "pickup_month", *TIME_COLUMNS, *LABEL_COLUMNS, "total_amount"
    )


def daily_summary_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each loaded month into a daily summary. Merging the last month again is a no-op."""
    source = open_tables(spark, sf_dir)
    months = list(get_loaded_months(source))
    summary = DailySummary(spark, new_scratch_path(spark, "daily_summary"))
    summary.merge(source, months)
    summary.merge(source, months[-1:])
    return summary.read()
