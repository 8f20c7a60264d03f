"""Test load scenarios: reruns, failures, interruptions, reloads and quarantine."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.made_up import MONDAY, create_df, make_trip, make_zone_row
from tripstar.months import Month
from tripstar.plans import facts
from tripstar.plans.rollback import roll_back
from tripstar.plans.star import TIME_COLUMNS, read_enriched_facts
from tripstar.schemas import WAREHOUSE_TABLES

JANUARY, FEBRUARY, MARCH = MONTHS = [Month(2025, month) for month in (1, 2, 3)]
TUESDAY = MONDAY + timedelta(days=1)

# Location 1 is renamed in February and reverts to its original name in March.
ZONES = [
    make_zone_row(1, name, month)
    for month, name in enumerate(["Park", "Garden", "Park"], 1)
]
TRIPS = [
    make_trip(),
    make_trip(),
    make_trip(month=2, vendorid=7),
    make_trip(TUESDAY, month=3, dolocationid=3),
]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def list_paths(table_or_warehouse):
    return set(Path(table_or_warehouse.path).rglob("*"))


def snapshot_warehouse(warehouse):
    """Return each warehouse table's sorted rows, excluding trip and datetime surrogate keys."""
    enriched_df = read_enriched_facts(warehouse, *TIME_COLUMNS).drop(
        "trip_id", *facts.DATETIME_KEYS
    )
    tables = {name: warehouse[name].drop("datetime_id") for name in WAREHOUSE_TABLES}
    return {
        name: sorted(df.collect())
        for name, df in {**tables, "trips_fact": enriched_df}.items()
    }


def test_unresolved_dimension_key_fails_fact_write(spark):
    trips_df = facts.with_dense_ids(
        create_df(spark, "trips_raw", [make_trip()]), after=0
    )
    dimensions = (
        create_df(spark, name, []) for name in ("datetime_dim", "location_dim")
    )
    with pytest.raises(PySparkException, match="no dimension row"):
        facts.build_fact_rows(trips_df, *dimensions).collect()


def test_sparse_ids_reject_oversized_row_number_range(spark):
    with pytest.raises(ValueError, match="too sparse"):
        facts.with_sparse_ids(
            create_df(spark, "trips_raw", []), 0, {JANUARY: range(2**63)}
        )
