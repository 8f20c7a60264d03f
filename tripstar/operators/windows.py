"""Running aggregates over ordered groups, with support for heavily skewed group keys.

A standard window sorts each group in one task. Here hot groups are first range-partitioned by their
sort order, the window runs per range, and one partial aggregate per range propagates the result
across range boundaries. Other groups are not split, so without skew this is a standard window.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from tripstar.operators.sequence import RANGE_ID, partition_by_range
from tripstar.operators.skew import SALT_BUCKETS, HotKeys

_UNSPLIT = -1


class RunningAggregate(NamedTuple):
    """An aggregate over the preceding or following rows, and how to combine its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]


def count_before() -> RunningAggregate:
    """Return an aggregate that counts the preceding rows."""
    return RunningAggregate(
        lit(1), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), asc
    )


def greatest_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the maximum non-null value in the preceding rows."""
    return RunningAggregate(value, F.max, greatest, asc)


def least_after(value: Column) -> RunningAggregate:
    """Return an aggregate for the minimum non-null value in the following rows."""
    return RunningAggregate(value, F.min, least, desc)


class OrderedGroups:
    """Grouping and sort columns for running aggregates. ``order`` must be unique within a group."""

    def __init__(self, group: Sequence[str], order: Sequence[str]):
        self.group = list(group)
        self.order = list(order)

    def cut(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Range-partition hot groups and add ``RANGE_ID``, which stays valid after filtering."""
        if not hot_keys:
            return df.withColumn(RANGE_ID, lit(_UNSPLIT))
        marked = hot_keys.mark(df, self.group)
        is_hot = col(SALT_BUCKETS) > 1
        partitioned = partition_by_range(marked.where(is_hot), self.group + self.order)
        unsplit = marked.where(~is_hot).withColumn(RANGE_ID, lit(_UNSPLIT))
        return unsplit.unionByName(partitioned).drop(SALT_BUCKETS)

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregate columns to a DataFrame prepared by ``cut``."""
        range_keys = [*self.group, RANGE_ID]
        carry_aggregates = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        partials = (
            df.where(col(RANGE_ID) != _UNSPLIT)
            .groupBy(*range_keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in carry_aggregates.items()
                )
            )
        )
        across_ranges = {
            name: agg.aggregate(col(name)).over(
                _one_sided_window(self.group, [RANGE_ID], agg)
            )
            for name, agg in carry_aggregates.items()
        }
        within_range = {
            name: agg.aggregate(agg.value).over(
                _one_sided_window(range_keys, self.order, agg)
            )
            for name, agg in aggregates.items()
        }
        combined = {
            name: agg.combine(col(name), col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: hot groups and ranges are both bounded by the shuffle partition count.
        carry_values = broadcast(
            partials.withColumns({**across_ranges, "_into": struct(*range_keys)}).drop(
                *range_keys
            )
        )
        return (
            df.withColumns(within_range)
            .join(carry_values, struct(*range_keys) == col("_into"), "left")
            .withColumns(combined)
            .drop("_into", *carry_aggregates)
        )


def _one_sided_window(
    partition_by: Sequence[str], order_by: Sequence[str], agg: RunningAggregate
) -> WindowSpec:
    """Build the window. Following rows use a reversed sort, as only a growing frame is O(n)."""
    window = Window.partitionBy(*partition_by).orderBy(*map(agg.direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
