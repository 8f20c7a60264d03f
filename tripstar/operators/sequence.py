"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned on the sort key into ranges of roughly equal size. Each range is
processed independently and then offset by the total of the preceding ranges.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tripstar.sources.scratch import materialize

RANGE_ID = "_slice"

_POSITION_IN_RANGE = "_position_in_slice"

# ``monotonically_increasing_id`` stores the row's index within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def partition_by_range(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add ``RANGE_ID``, which is non-decreasing along ``order_by``.

    Spark samples to choose range boundaries, so the result is materialized to keep them stable.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(RANGE_ID, spark_partition_id())
    )


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties.

    The numbers do not depend on the input's partitioning or row order.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {RANGE_ID: spark_partition_id(), _POSITION_IN_RANGE: position}
        )
    )
    (offsets,) = _compute_range_offsets(partitioned_df, count("*"))
    row_number = lit(offsets)[col(RANGE_ID)] + col(_POSITION_IN_RANGE) + after
    return partitioned_df.withColumn(output_col, row_number).drop(
        RANGE_ID, _POSITION_IN_RANGE
    )


def with_running_total(
    rows: DataFrame, value_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a running total of the non-null integer ``value_col``. ``order_by`` must have no ties."""
    return with_running_totals(rows, order_by, **{output_col: col(value_col)})


def with_running_totals(
    rows: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add running totals for several named expressions in one pass. See ``with_running_total``."""
    partitioned_df = partition_by_range(rows, order_by)
    cumulative_window = (
        Window.partitionBy(RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _compute_range_offsets(partitioned_df, *map(F.sum, values.values()))
    totals = {
        name: lit(range_offsets)[col(RANGE_ID)] + F.sum(value).over(cumulative_window)
        for (name, value), range_offsets in zip(values.items(), offsets, strict=True)
    }
    # Hash partitioning on the range ID would give some tasks several ranges and others none.
    return (
        partitioned_df.repartitionById(len(offsets[0]), RANGE_ID)
        .withColumns(totals)
        .drop(RANGE_ID)
    )


def _compute_range_offsets(partitioned_df: DataFrame, *aggs: Column) -> list[list[int]]:
    """Return each aggregate's exclusive prefix sums by range. Collects one row per partition."""
    totals_by_range = {
        range_id: totals
        for range_id, *totals in partitioned_df.groupBy(RANGE_ID).agg(*aggs).collect()
    }
    ordered_totals = [
        totals_by_range.get(range_id, [0] * len(aggs))
        for range_id in range(max(totals_by_range, default=0))
    ]
    return [
        [*accumulate((totals[i] for totals in ordered_totals), initial=0)]
        for i in range(len(aggs))
    ]
