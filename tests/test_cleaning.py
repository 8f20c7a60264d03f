"""The cleaning rules and measures on both sides of every limit."""

from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from tests.made_up import DST_GAP_START, create_df, make_trip
from tripstar.functions import rules
from tripstar.functions.clock import (
    calendar_attributes,
    hour_start,
    timestamp_ntz_literal,
)
from tripstar.plans import cleaning

CASES_BY_OUTCOME = {
    "loaded": [
        {},
        {"seconds": 60},
        {"seconds": 18000},
        {"trip_distance": 1000.0, "fare_amount": 10000.0, "total_amount": 10000.0},
        {"tip_amount": -0.0, "payment_type": None, "mta_tax": nan},
        {
            "tip_amount": 999999.994,
            "passenger_count": -32768,
            "store_and_fwd_flag": "🚕",
        },
    ],
    "rejected": [
        *({"trip_distance": value} for value in (0.0, -1.0, None, nan, inf, 1000.01)),
        *({"seconds": value} for value in (0, -120, None, 59.999999, 18000.000001)),
        *(
            {name: value}
            for name in rules.NON_NEGATIVE_COLUMNS
            for value in (-0.01, None, nan)
        ),
        {"pickup": None},
        {"fare_amount": 10000.01},
        {"total_amount": 10000.01, "vendorid": None},
    ],
    "missing_key": [{name: None, "ratecodeid": 99} for name in rules.REQUIRED_IDS],
    "bad_ratecode": [
        {"ratecodeid": code, "payment_type": 9} for code in (None, 0, 7, 99)
    ],
    "bad_payment": [{"payment_type": -1}, {"payment_type": 7, "tip_amount": inf}],
    "overflow": [
        {"tip_amount": 999999.995},
        {"mta_tax": -inf, "airport_fee": nan},
        {"passenger_count": 32768},
        {"store_and_fwd_flag": "Y "},
    ],
}


@pytest.mark.parametrize("outcome", CASES_BY_OUTCOME)
def test_each_row_gets_the_first_outcome_that_applies(spark, outcome):
    cases = CASES_BY_OUTCOME[outcome]
    trips = create_df(spark, "trips_raw", [make_trip(**change) for change in cases])
    found = trips.select("src_row", rules.load_outcome()).collect()
    assert [(cases[row - 1], other) for row, other in found if other != outcome] == []


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({}, {"trip_duration_minutes": 30, "avg_speed_mph": 20, "is_tipped": True}),
        (
            {"seconds": 60, "tip_amount": 0.0},
            {"avg_speed_mph": 120, "is_tipped": False},
        ),
        (
            {"trip_distance": 0.004},
            {"trip_distance": 0, "avg_speed_mph": Decimal("0.01")},
        ),
        ({"trip_distance": 2.01, "seconds": 7200}, {"avg_speed_mph": Decimal("1.01")}),
        ({"mta_tax": -0.125}, {"mta_tax": Decimal("-0.13")}),
        ({"tip_amount": 0.004}, {"tip_amount": 0, "is_tipped": True}),
        (
            dict.fromkeys(cleaning.DEFAULTS),
            {"passenger_count": 1, "store_and_fwd_flag": "N"},
        ),
        ({"airport_fee": nan, "mta_tax": nan}, {"airport_fee": 0, "mta_tax": None}),
        ({"passenger_count": 0}, {"passenger_count": 0}),
        (
            {"extra": 1e6, "store_and_fwd_flag": "YY"},
            {"extra": None, "store_and_fwd_flag": None},
        ),
        (
            {"pickup": DST_GAP_START - timedelta(minutes=10)},
            {"trip_duration_minutes": 30},
        ),
    ],
)
def test_conformed_values(spark, change, expected):
    fact = cleaning.conform_to_fact_schema(
        create_df(spark, "trips_raw", [make_trip(**change)])
    )
    assert fact.select(*expected).first().asDict() == expected


@pytest.mark.parametrize(
    ("moment", "expected"),
    [
        ("2025-01-06 04:59:59.999999", (0, "Monday", False, "Night")),
        ("2025-01-06 05:00:00", (0, "Monday", False, "Morning")),
        ("2024-02-29 11:59:59", (3, "Thursday", False, "Morning")),
        ("2025-01-10 12:00:00", (4, "Friday", False, "Afternoon")),
        ("2025-01-11 16:59:59", (5, "Saturday", True, "Afternoon")),
        ("2025-01-11 17:00:00", (5, "Saturday", True, "Evening")),
        ("2025-01-12 20:59:59", (6, "Sunday", True, "Evening")),
        ("1969-12-31 21:00:00", (2, "Wednesday", False, "Night")),
        ("2025-03-09 02:30:00", (6, "Sunday", True, "Night")),
    ],
)
def test_calendar_attributes_follow_the_wall_clock(spark, moment, expected):
    when = datetime.fromisoformat(moment)
    columns = [
        hour_start(timestamp_ntz_literal(when)),
        *calendar_attributes(timestamp_ntz_literal(when)).values(),
    ]
    start, *attributes = spark.range(1).select(*columns).first()
    assert start == when.replace(minute=0, second=0, microsecond=0)
    assert attributes == [
        when.minute,
        when.hour,
        when.day,
        when.month,
        when.year,
        *expected,
    ]
