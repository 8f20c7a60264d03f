"""Validation rules that determine the load outcome of a raw trip.

A trip is *accepted* if it passes the cleaning rules. Accepted trips populate the dimensions, and
those with a known rate code become fact rows. A null or NaN fails a rule. The rules compare source
columns directly to allow predicate pushdown to the Parquet scan.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan
from pyspark.sql.types import CharType

from tripstar.codes import PAYMENT_TYPES, RATE_CODES
from tripstar.functions.logic import all_of, any_of, first_failed_rule, all_not_null
from tripstar.functions.numbers import overflows
from tripstar.schemas import (
    AMOUNT_COLUMNS,
    DROPOFF_TIME,
    MEASURE,
    MONEY,
    PICKUP_TIME,
    SHORT,
)

# Plausibility thresholds: upper bounds, minimum and maximum duration, and the amount columns that
# must be non-negative.
UPPER_BOUNDS = {"trip_distance": 1000, "fare_amount": 10000, "total_amount": 10000}
DURATION_LIMITS = (timedelta(minutes=1), timedelta(minutes=300))
NON_NEGATIVE_COLUMNS = (
    "fare_amount",
    "total_amount",
    "tip_amount",
    "tolls_amount",
    "extra",
)

# Natural keys required for dimension lookups.
REQUIRED_IDS = ("vendorid", "pulocationid", "dolocationid")

# The fact table's narrow types, and the raw columns that are stored in each.
FLAG_TYPE = CharType(1)
COLUMNS_BY_TARGET_TYPE = {
    SHORT: ("passenger_count",),
    MEASURE: ("trip_distance",),
    MONEY: AMOUNT_COLUMNS,
    FLAG_TYPE: ("store_and_fwd_flag",),
}

LOADED = "loaded"
REJECTED = "rejected"

# Outcomes of accepted trips that violate warehouse constraints. Any of them fails a strict load.
CONSTRAINT_VIOLATIONS = ("missing_key", "bad_payment", "overflow")


def validity_rules() -> dict[str, Column]:
    """Return the rules requiring a positive distance and a dropoff after the pickup."""
    distance = col("trip_distance")
    return {
        "distance_positive": (distance > 0) & ~isnan(distance),
        "time_order": col(DROPOFF_TIME) > col(PICKUP_TIME),
    }


def business_rules() -> dict[str, Column]:
    """Return the range checks for distance, duration and amounts."""
    return {
        "caps": all_of(
            col(name) <= upper_bound for name, upper_bound in UPPER_BOUNDS.items()
        ),
        "duration": (col(DROPOFF_TIME) - col(PICKUP_TIME)).between(*DURATION_LIMITS),
        "non_negative": all_of(
            (col(name) >= 0) & ~isnan(name) for name in NON_NEGATIVE_COLUMNS
        ),
    }


def cleaning_rules() -> dict[str, Column]:
    """Return all rules for accepting a trip, keyed by name in evaluation order."""
    return validity_rules() | business_rules()


def is_accepted() -> Column:
    return all_of(cleaning_rules().values())


def has_known_ratecode() -> Column:
    return col("ratecodeid").isin(*RATE_CODES)


def fact_rules() -> dict[str, Column]:
    """Return all fact table eligibility rules, keyed by name in evaluation order."""
    return cleaning_rules() | {"ratecode": has_known_ratecode()}


def passes_fact_rules() -> Column:
    return all_of(fact_rules().values())


def fits_fact_columns() -> Column:
    """Return true if no value overflows its fact table column type. Never null."""
    return ~any_of(
        overflows(target_type, *columns)
        for target_type, columns in COLUMNS_BY_TARGET_TYPE.items()
    )


def storage_rules() -> dict[str, Column]:
    """Return all rules a trip must pass to be stored, keyed by the load outcome on failure."""
    payment_type = col("payment_type")
    return {
        REJECTED: is_accepted(),
        "missing_key": all_not_null(*REQUIRED_IDS),
        "bad_ratecode": has_known_ratecode(),
        "bad_payment": payment_type.isNull() | payment_type.isin(*PAYMENT_TYPES),
        "overflow": fits_fact_columns(),
    }


def is_storable() -> Column:
    return all_of(storage_rules().values())


def load_outcome() -> Column:
    """Return the name of the first failed storage rule, or ``LOADED`` if all pass."""
    return first_failed_rule(storage_rules(), otherwise=LOADED)
