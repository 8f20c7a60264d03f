"""Queries that run the file parsers against a table directory."""

from pyspark.sql import DataFrame, SparkSession

from tripstar.sources.tables import TableDirectory
from tripstar.sources.zone_files import parse_zone_files


def scan_zone_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all landed zone files into typed rows, converting missing-value tokens to null."""
    zones_df = parse_zone_files(TableDirectory(spark, sf_dir)["zone_csv"])
    return zones_df.drop("line_id").withColumnRenamed("locationid", "location_id")
