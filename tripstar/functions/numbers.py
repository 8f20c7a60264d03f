"""Numeric helpers for missing values, clamping, exact sums and overflow checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnan,
    least,
    length,
    lit,
    when,
)
from pyspark.sql.types import CharType, DataType, DecimalType

from tripstar.functions.logic import any_of
from tripstar.schemas import TOTAL


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. In meter data NaN means missing, but Spark sorts it above any number."""
    return when(~isnan(value), value)


def finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value.isNotNull(), least(greatest(lit(low), value), lit(high)))


def exact_sum(amount: Column | str) -> Column:
    """Sum decimals with a scale of 2, returning 0 if there are no values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def overflows(target_type: DataType, *columns: str) -> Column:
    """Return whether any column overflows the target type. Null and NaN never count as overflow."""
    values = map(col, columns)
    if isinstance(target_type, CharType):
        has_overflow = any_of(length(value) > target_type.length for value in values)
    elif isinstance(target_type, DecimalType):
        # The smallest magnitude that exceeds the type's precision after rounding.
        limit = (2 * 10**target_type.precision - 1) / (2 * 10**target_type.scale)
        # Negate the magnitudes because ``least`` skips NaN, whereas ``greatest`` would return it.
        has_overflow = least(lit(0.0), *(-F.abs(value) for value in values)) <= -limit
    else:
        has_overflow = any_of(
            value.isNotNull() & value.try_cast(target_type).isNull() for value in values
        )
    return has_overflow.eqNullSafe(True)
