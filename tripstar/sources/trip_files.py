"""Read monthly trip files, handling schema drift in column case, types and presence."""

import re
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    convert_timezone,
    lit,
    timestamp_add,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    StructField,
    TimestampType,
)

from tripstar.functions.clock import timestamp_ntz_literal
from tripstar.functions.numbers import nan_to_null
from tripstar.functions.rules import REQUIRED_IDS
from tripstar.months import Month
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.schemas import (
    LONG,
    SOURCE_COLUMNS,
    STRING,
    TRIPS_RAW,
    TIMESTAMP_NTZ,
    build_schema,
)
from tripstar.sources import filesystem
from tripstar.sources.tables import create_literal_df

# Name of a monthly file or directory. The month is formatted as YYYY-MM.
FILE_NAME_TEMPLATE = "yellow_tripdata_{month}.parquet"

# Columns missing from older files, where they are read as null.
OPTIONAL_COLUMNS = (
    "payment_type",
    "mta_tax",
    "improvement_surcharge",
    "cbd_congestion_fee",
)

_FILE_GLOB = FILE_NAME_TEMPLATE.format(month="*")
_FILE_MONTH_PATTERN = re.compile(
    FILE_NAME_TEMPLATE.format(month=r"(\d{4}-(?:0[1-9]|1[0-2]))")
)
_MAX_ROWS_PER_FILE = 2**32
_MAX_LONG = 2**63 - 1
_FILE_ORDER_SCHEMA = build_schema(file_index=LONG, file_name=STRING)


def get_month_path(folder: str, month: Month) -> str:
    return f"{folder}/{FILE_NAME_TEMPLATE.format(month=month)}"


def list_available_months(spark: SparkSession, folder: str) -> list[Month]:
    """List the months that have a trip file in ``folder``, oldest first."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"there is no trip folder {folder}")
    file_names = filesystem.find(spark, folder, _FILE_GLOB)
    return [
        Month.parse(match[1])
        for match in map(_FILE_MONTH_PATTERN.fullmatch, file_names)
        if match
    ]


def read_months(spark: SparkSession, folder: str, months: Iterable[Month]) -> DataFrame:
    """Read the given months and union them into one DataFrame of raw trips."""
    empty_df = create_literal_df(spark, [], TRIPS_RAW)
    return reduce(
        DataFrame.union,
        (read_month(spark, folder, month) for month in months),
        empty_df,
    )


def read_month(spark: SparkSession, folder: str, month: Month) -> DataFrame:
    """Read one month's file and conform it to the declared schema.

    Column names are matched case-insensitively and undeclared columns are dropped. Each file is
    read with its own schema and then cast, because the Parquet reader cannot read doubles as
    integers.
    """
    path = get_month_path(folder, month)
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"no trip file for {month}: {path}")
    raw_df = spark.read.parquet(path)
    source_fields = {field.name.lower(): field for field in raw_df.schema}
    missing = [
        name
        for name in SOURCE_COLUMNS
        if name not in {*source_fields, *OPTIONAL_COLUMNS}
    ]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")

    columns = {
        field.name: _cast_to_declared_type(source_fields.get(field.name), field)
        for field in TRIPS_RAW
    }
    columns.update(load_year=lit(month.year), load_month=lit(month.month))
    if "src_row" not in source_fields:
        raw_df, columns["src_row"] = _add_row_numbers(raw_df), col("src_row")
    return raw_df.select([column.alias(name) for name, column in columns.items()])


def _cast_to_declared_type(
    source_field: StructField | None, target_field: StructField
) -> Column:
    if source_field is None:
        return lit(None).cast(target_field.dataType)
    value = col(source_field.name)
    if isinstance(source_field.dataType, FloatType | DoubleType):
        value = nan_to_null(value)
    if (
        isinstance(source_field.dataType, FractionalType)
        and target_field.dataType == LONG
    ):
        return _round_to_integer(value, target_field.name)
    if isinstance(source_field.dataType, TimestampType):
        # The file stores wall-clock times labeled as UTC; undo the shift to the session time zone.
        value = convert_timezone(None, lit("UTC"), value)
    elif source_field.dataType == LONG and target_field.dataType == TIMESTAMP_NTZ:
        # Spark has no nanosecond timestamp type and reads these values as epoch nanoseconds.
        microseconds = call_function("div", value, lit(1000))
        value = timestamp_add(
            "MICROSECOND", microseconds, timestamp_ntz_literal(datetime(1970, 1, 1))
        )
    return value.cast(target_field.dataType)


def _round_to_integer(value: Column, column_name: str) -> Column:
    """Round half away from zero, mapping long overflow to a value that fails validation."""
    rounded = F.round(value).try_cast(LONG)
    if column_name in REQUIRED_IDS:
        return rounded
    return coalesce(rounded, when(value.isNotNull(), _MAX_LONG))


def _add_row_numbers(raw_df: DataFrame) -> DataFrame:
    """Add ``src_row``, increasing by file name and row index regardless of input splits."""
    file_names = sorted(path.rpartition("/")[2] for path in raw_df.inputFiles())
    files_df = create_literal_df(
        raw_df.sparkSession, enumerate(file_names), _FILE_ORDER_SCHEMA
    )
    source_columns = (name for name in raw_df.columns if name.lower() in SOURCE_COLUMNS)
    with_metadata_df = raw_df.select(
        *source_columns, "_metadata.file_name", "_metadata.row_index"
    )
    indexed_df = join_lookups(
        with_metadata_df, Lookup(files_df, ["file_name"]), row_id="row_index"
    )
    position = col("file_index") * _MAX_ROWS_PER_FILE + col("row_index")
    return indexed_df.withColumn("src_row", position + 1)
