"""Per-group deduplication, ranking and order statistics."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, max_by, struct, when


def latest_per_key(df: DataFrame, key_cols: Sequence[str], by: str) -> DataFrame:
    """Keep the row with the highest ``by`` per key, with partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(max_by(struct(*value_cols), by).alias("_latest"))
    return latest.select(*key_cols, "_latest.*")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their row number in the column ``rank``.

    Spark applies the limit in every task before the shuffle, so no group is shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(col(rank) <= limit)


def share_of_group(count_col: str, group_cols: Sequence[str]) -> Column:
    """Return an aggregated row's count as a fraction of its group total."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``value_count`` and each quantile q (the value at rank ceil(q * count)) per group.

    Nulls are ignored. Quantiles are computed from a histogram, so the cost per group scales with
    distinct values rather than rows. This suits fixed-point measures, whose cardinality is bounded.
    """
    histogram = df.where(isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = histogram.withColumns(
        {
            "_reached": F.sum("count").over(cumulative_window),
            "_all": F.sum("count").over(full_window),
        }
    )

    def quantile_value(quantile: Fraction) -> Column:
        meets_quantile = (
            col("_reached") * quantile.denominator >= col("_all") * quantile.numerator
        )
        return F.min(when(meets_quantile, col(value_col)))

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("value_count"),
        *(quantile_value(quantile).alias(name) for name, quantile in quantiles.items()),
    )


def count_by_either_column(
    df: DataFrame,
    first_col: str,
    second_col: str,
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count rows per non-null value in either column. A row with the value in both counts once."""
    values = array(
        first_col, when(~col(second_col).eqNullSafe(col(first_col)), col(second_col))
    )
    exploded = df.select(*group_cols, explode(values).alias(output_col))
    return (
        exploded.where(isnotnull(output_col)).groupBy(*group_cols, output_col).count()
    )
