"""Test audit queries on small synthetic inputs against hand-computed results."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.made_up import MONDAY, make_trip, write_tables
from tripstar.plans.load_queries import withdraw_stopped_loads
from tripstar.quality import queries
from tripstar.quality.repeats import compute_net_revenue

JANUARY_LEDGER_ROWS = [{"year": 2025, "month": 1, "loaded_at": datetime(2025, 2, 1)}]
DATETIME_ROWS = [
    {"full_datetime": MONDAY},
    {"full_datetime": MONDAY + timedelta(minutes=30)},
]


def make_fact(total="24.00", month=1, **overrides):
    """Build the fact row for the default synthetic trip, with optional column overrides."""
    foreign_keys = {"pickup_datetime_id": 1, "dropoff_datetime_id": 2, "vendor_id": 1}
    foreign_keys |= {"pickup_location_sk": 1, "dropoff_location_sk": 2}
    load_period = {"load_year": 2025, "load_month": month}
    return {**foreign_keys, **load_period, "total_amount": Decimal(total), **overrides}


def test_rolls_back_only_months_missing_from_ledger(spark, tmp_path):
    facts = [make_fact(), make_fact("1.50", month=2), make_fact("2.00", month=2)]
    folder = write_tables(tmp_path, trips_fact=facts, etl_metadata=JANUARY_LEDGER_ROWS)
    assert sorted(withdraw_stopped_loads(spark, folder).collect()) == [
        (2025, 1, False, 1, 1, 24, 24),
        (2025, 2, True, 2, 0, Decimal("3.50"), 0),
    ]


def test_row_failing_two_rules_is_not_recoverable_by_dropping_either(spark, tmp_path):
    trips = [make_trip(), make_trip(seconds=30), make_trip(seconds=30, ratecodeid=99)]
    impact_df = queries.cleaning_rule_impact(
        spark, write_tables(tmp_path, trips_raw=trips)
    )
    failed_rules_df = impact_df.where("failing > 0").drop("load_year", "load_month")
    assert sorted(failed_rules_df.collect()) == [
        ("duration", 3, 2, 1),
        ("ratecode", 3, 1, 0),
    ]


def test_closes_open_scd2_version_at_next_valid_from(spark, tmp_path):
    next_day = MONDAY + timedelta(days=1)
    versions = [
        {"location_id": 5, "valid_from": valid_from, "is_current": True}
        for valid_from in (MONDAY, next_day)
    ]
    folder = write_tables(tmp_path, location_dim=versions, trips_fact=[make_fact()])
    repairs_df = queries.location_history_repairs(spark, folder)
    assert repairs_df.collect() == [(1, 5, MONDAY, next_day, False, None, True, 1)]


def test_counts_mismatched_derived_values(spark, tmp_path):
    datetime_rows = [{**DATETIME_ROWS[0], "hour": 8}, {**DATETIME_ROWS[1], "hour": 9}]
    facts = [
        make_fact(trip_distance=Decimal(10), avg_speed_mph=Decimal(mph))
        for mph in (20, 20, 25)
    ]
    folder = write_tables(tmp_path, datetime_dim=datetime_rows, trips_fact=facts)
    result_df = queries.check_derived_values(spark, folder).where("checked > 0")
    assert sorted(result_df.collect()) == [
        ("datetime_dim", "hour", 0, 2, 1, 2),
        ("trips_fact", "avg_speed_mph", 0, 3, 1, 3),
    ]
