"""Helpers for comparing a DataFrame with a DuckDB query over the same data directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstar.statements import expand_subqueries


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` with each table in ``data_dir`` as a view, expanding $name query references."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(expand_subqueries(sql)))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert equal columns, types and rows, ignoring row order and float rounding error."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    if actual.columns != expected.columns:
        for row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
            assert all(
                map(_values_match, row.values(), expected_row.values())
            ), f"{row} != {expected_row}"


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-12)
    return found == expected
