"""Parse zone lookup CSV files, resolving columns from each file's header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    col,
    concat,
    from_csv,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    transform,
    when,
)

from tripstar.functions.logic import all_of
from tripstar.schemas import LONG, ZONE_ATTRIBUTES

# Strings that spreadsheets and data tools write for a missing value.
NULL_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_REQUIRED_COLUMNS = ("locationid", *ZONE_ATTRIBUTES)
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = rf"\ufeff?({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def read_zone_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the zone CSVs at ``path``, which may be a file, directory or glob."""
    files_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_name", "value"
    )
    return parse_zone_files(files_df.toDF("file_name", "csv_text"))


def parse_zone_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``file_name`` and ``csv_text`` pair into zone records, numbered by ``line_id``.

    Header columns may be in any case and order; a file missing a required column yields no rows.
    Records with the wrong field count or without an integer ID are dropped. Missing-value tokens
    become null, and other text is left unchanged.

    Records are parsed with ``from_csv`` because ``spark.read.csv`` applies one column order to all
    files, and loses rows from a file that has both quoted line breaks and mixed line endings.
    """
    records = array_remove(regexp_extract_all("csv_text", lit(_RECORD_PATTERN)), "")
    records_df = files_df.withColumn("records", records)
    header = get("records", 0)
    max_fields = records_df.agg(F.max(_count_fields(header))).first()[0] or 1
    parsed_df = (
        records_df.withColumn("header", _parse_fields(lower(header), max_fields))
        .where(all_of(array_contains("header", name) for name in _REQUIRED_COLUMNS))
        .select("file_name", "header", posexplode("records").alias("line_id", "record"))
        .withColumn("fields", _parse_fields(col("record"), max_fields))
        .where((col("line_id") > 0) & (size("fields") == size("header")))
    )

    location_id, *attributes = (
        get("fields", array_position("header", name) - 1) for name in _REQUIRED_COLUMNS
    )
    typed_df = parsed_df.select(
        "file_name",
        col("line_id").cast(LONG),
        when(location_id.rlike(r"\A-?[0-9]+\z"), location_id.try_cast(LONG)),
        *(when(~value.isin(*NULL_TOKENS), value) for value in attributes),
    )
    return typed_df.toDF("file_name", "line_id", *_REQUIRED_COLUMNS).where(
        isnotnull("locationid")
    )


def _count_fields(record: Column) -> Column:
    return regexp_count(concat(lit(","), record), lit(f",{_FIELD_PATTERN}"))


def _parse_fields(record: Column, max_fields: int) -> Column:
    """Parse a record into an array, keeping up to ``max_fields + 1`` fields to detect extras."""
    names = [f"field_{position}" for position in range(max_fields + 1)]
    parsed = from_csv(
        record, ", ".join(f"{name} string" for name in names), {"escape": '"'}
    )
    padded = transform(
        array(parsed), lambda row: array(*(row[name] for name in names))
    )[0]
    return F.slice(padded, 1, _count_fields(record))
