"""Load month helpers. A row's load month comes from its source file, not its timestamps."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, count_if, lit, make_date

from tripstar.functions.logic import any_of

LOAD_MONTH_COLUMNS = ("load_year", "load_month")


class Month(NamedTuple):
    """A calendar month. Months compare and sort chronologically."""

    year: int
    month: int

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a month in YYYY-MM format."""
        first_day = datetime.strptime(text, "%Y-%m")
        return cls(first_day.year, first_day.month)

    @classmethod
    def from_number(cls, number: int) -> "Month":
        year, month_offset = divmod(number - 1, 12)
        return cls(year, month_offset + 1)

    def number(self) -> int:
        """Return the month number counted from year 0, matching ``load_month_number``."""
        return self.year * 12 + self.month

    def end(self) -> datetime:
        """Return the exclusive end of the month, i.e. the start of the next one."""
        return datetime(*Month.from_number(self.number() + 1), 1)


def in_months(
    months: Iterable[Month], columns: Sequence[str] = LOAD_MONTH_COLUMNS
) -> Column:
    """Build a predicate for ``months`` that allows partition and Parquet row group pruning."""
    by_year: dict[int, list[int]] = {}
    for year, month in months:
        by_year.setdefault(year, []).append(month)
    year_col, month_col = map(col, columns)
    return any_of(
        (year_col == year) & month_col.isin(by_year[year]) for year in by_year
    )


def before_month(month: Month) -> Column:
    """Build a predicate for load months earlier than ``month``."""
    year_col, month_col = map(col, LOAD_MONTH_COLUMNS)
    return (year_col < month.year) | (
        (year_col == month.year) & (month_col < month.month)
    )


def load_month_number() -> Column:
    """Return the load month number counted from year 0, for month arithmetic."""
    return col("load_year") * 12 + col("load_month")


def load_month_end() -> Column:
    """Return the exclusive end of the load month, i.e. the start of the next one."""
    first_day = make_date("load_year", "load_month", lit(1))
    return add_months(first_day, 1).cast("timestamp_ntz")


def count_rows_by_month(
    df: DataFrame, columns: Sequence[str] = LOAD_MONTH_COLUMNS
) -> dict[Month, int]:
    """Count rows by month, oldest first. Collects one row per month to the driver."""
    counts = df.groupBy(*columns).count().collect()
    return {Month(year, month): count for year, month, count in sorted(counts)}


def month_count_metrics(
    months: Iterable[Month], month_number: Column
) -> dict[str, Column]:
    """Build monthly row count metrics for a write. Parse the values with ``parse_month_counts``."""
    return {
        f"rows_{month.number()}": count_if(month_number == month.number())
        for month in months
    }


def parse_month_counts(metrics: Mapping[str, int]) -> dict[Month, int]:
    return {
        Month.from_number(int(name.removeprefix("rows_"))): metrics[name]
        for name in metrics
    }


def get_month_columns(df: DataFrame) -> list[str]:
    """Return the load month columns present in ``df``. Data without them applies to all months."""
    return [name for name in LOAD_MONTH_COLUMNS if name in df.columns]
