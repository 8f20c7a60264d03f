"""Read tables by name from a directory and build small DataFrames from literal values."""

from collections.abc import Iterable, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from tripstar.schemas import INPUT_TABLES, WAREHOUSE_TABLES
from tripstar.sources.filesystem import escape_glob, is_directory

_TABLE_SCHEMAS = INPUT_TABLES | WAREHOUSE_TABLES


class Tables(Protocol):
    """A lookup from table name to DataFrame, such as a directory, a warehouse or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class TableDirectory:
    """A directory that stores each table as a file or subdirectory named NAME.parquet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in _TABLE_SCHEMAS:
            reader = reader.schema(_TABLE_SCHEMAS[name])
        return reader.parquet(f"{self.path}/{name}.parquet")

    def stream(self, name: str, bytes_per_batch: int | None = 2**40) -> DataFrame:
        """Stream the table's existing and new files using its declared schema.

        A backlog is processed in micro-batches of ``bytes_per_batch``, so an interruption loses at
        most one batch of work.
        """
        reader = file_stream_reader(self.spark).schema(_TABLE_SCHEMAS[name])
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        path = f"{self.path}/{name}.parquet"
        if is_directory(self.spark, path):
            return reader.parquet(path)
        # The file stream source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{escape_glob(self.path)}/{{{name}.parquet}}")


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.option("maxFileAge", "36500d")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no Python worker and has a known size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
