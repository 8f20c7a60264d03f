"""A daily summary per pickup location, updated incrementally by load month."""

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count
from pyspark.sql.types import ArrayType

from tripstar.functions.clock import month_number
from tripstar.functions.measures import trips_and_revenue
from tripstar.functions.numbers import exact_sum
from tripstar.months import LOAD_MONTH_COLUMNS, Month, load_month_number
from tripstar.plans.star import prune_to_months, read_resolved_facts
from tripstar.plans.warehouse import get_load_versions
from tripstar.schemas import DATE, INT, LONG, STRING, TOTAL, build_schema
from tripstar.sources.parquet_table import MonthlyTable, ParquetTable
from tripstar.sources.scratch import materialize_with_metrics, own_scratch
from tripstar.sources.tables import Tables, create_literal_df

_KEY_COLUMNS = ["pickup_date", "location_id"]
_TOTALS_FIELDS = {
    "pickup_date": DATE,
    "location_id": LONG,
    "trips": LONG,
    "revenue": TOTAL,
}
_SUMMARY_SCHEMA = build_schema(**_TOTALS_FIELDS, load_months=LONG)
_PARTIAL_TOTALS_SCHEMA = build_schema(**_TOTALS_FIELDS, load_year=INT, load_month=INT)
_MERGE_STATE_SCHEMA = build_schema(
    load_year=INT, load_month=INT, version=STRING, reach=ArrayType(INT)
)


class _MergeState(NamedTuple):
    """A load month's merged version, if any, and the pickup months of its trips (``reach``)."""

    version: str | None = None
    reach: Collection[int] = ()


class DailySummary:
    """Trips and revenue per pickup date and location. Late-arriving trips update their pickup date.

    Daily totals are always recomputed from partial totals stored per load month. This avoids double
    counting after an interrupted run and lets a month be replaced without reading other months' facts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.days = MonthlyTable(
            spark, f"{path}/days", _SUMMARY_SCHEMA, dated_by="pickup_date"
        )
        self.shares = MonthlyTable(spark, f"{path}/shares", _PARTIAL_TOTALS_SCHEMA)
        self.merged = ParquetTable(spark, f"{path}/merged_months", _MERGE_STATE_SCHEMA)

    def read(self) -> DataFrame:
        """Read the summary, including the number of load months contributing to each row."""
        return self.days.read()

    def unused_folders(self) -> list[str]:
        tables = (self.days, self.shares, self.merged)
        return [folder for table in tables for folder in table.unused_folders()]

    def merge(self, tables: Tables, months: Iterable[Month]) -> list[Month]:
        """Merge any of ``months`` that are loaded but not yet merged, and return the changed months.

        Previously merged months are replaced if they were reloaded and removed if they were rolled
        back. No facts are read if the summary is up to date.
        """
        versions = get_load_versions(tables)
        states = {
            Month(year, month): _MergeState(version, pickup_months or ())
            for year, month, version, pickup_months in self.merged.read().collect()
        }
        states |= {
            month: _MergeState()
            for month in versions.keys() & set(months) - states.keys()
        }
        stale_months = sorted(
            month
            for month in states
            if states[month].version != versions.get(month, "")
        )
        if not stale_months:
            return []

        with own_scratch(self.spark):
            partial_totals, pickup_months = _compute_partial_totals(
                tables, [month for month in stale_months if month in versions]
            )
            # Record the affected pickup months first so a retry after a failure can find them all.
            for month in stale_months:
                states[month] = _MergeState(
                    None, {*states[month].reach, *pickup_months.get(month, ())}
                )
            self._record(states)
            self.shares.replace_months(partial_totals, stale_months)
        for month in stale_months:
            self._sum_days(month, states)
            states[month] = _MergeState(
                versions.get(month), pickup_months.get(month, ())
            )
        self._record({month: state for month, state in states.items() if state.version})
        return stale_months

    def _sum_days(self, month: Month, states: Mapping[Month, _MergeState]) -> None:
        """Recompute and overwrite daily totals for the pickup months affected by a load month."""
        affected_months = set(states[month].reach)
        if not affected_months:
            return
        merged_months = (other for other, state in states.items() if state.version)
        overlapping_months = [
            other
            for other in merged_months
            if not affected_months.isdisjoint(states[other].reach)
        ]
        partial_totals = self.shares.read([month, *overlapping_months])
        by_day = partial_totals.where(
            month_number(col("pickup_date")).isin(*affected_months)
        ).groupBy(*_KEY_COLUMNS)
        aggregates = F.sum("trips"), exact_sum("revenue"), count("*")
        summary = by_day.agg(*aggregates).toDF(*_SUMMARY_SCHEMA.names)
        self.days.replace_months(
            summary, [Month.from_number(number) for number in affected_months]
        )

    def _record(self, states: Mapping[Month, _MergeState]) -> None:
        rows = [
            (*month, version, sorted(pickup_months))
            for month, (version, pickup_months) in states.items()
        ]
        self.merged.replace(
            create_literal_df(self.spark, rows, _MERGE_STATE_SCHEMA).coalesce(1)
        )


def _compute_partial_totals(
    tables: Tables, months: list[Month]
) -> tuple[DataFrame, dict[Month, list[int]]]:
    """Return each load month's totals by date and location, and the pickup months it covers."""
    facts = read_resolved_facts(
        prune_to_months(tables, months), "pickup_datetime", "pickup_location_id"
    )
    by_day = facts.groupBy(
        *LOAD_MONTH_COLUMNS,
        col("pickup_datetime").cast("date").alias("pickup_date"),
        col("pickup_location_id").alias("location_id"),
    )
    month_pairs = collect_set(
        array(load_month_number(), month_number(col("pickup_date")))
    )
    partial_totals, metrics = materialize_with_metrics(
        by_day.agg(*trips_and_revenue()), pairs=month_pairs
    )
    pickup_months: dict[Month, list[int]] = {}
    for load_month, pickup_month in metrics["pairs"]:
        pickup_months.setdefault(Month.from_number(load_month), []).append(pickup_month)
    return partial_totals, pickup_months
