"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.sources.scratch import materialize

_BUCKET_BITS = 20


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_id: str, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / downsample_factor) of each stratum's n rows.

    Selects the rows with the lowest hash of their unique ``row_id``, and adds ``stratum_rows`` and
    ``weight``. To avoid sorting each stratum, a histogram of the hashes locates a narrow cutoff
    bucket: lower buckets are included in full and the remainder comes from the cutoff bucket. The
    ``strata`` columns must not contain nulls.
    """
    # Hashes above twice the sampling rate share an overflow bucket, which only small strata reach.
    overflow_bucket = 2 * 2**_BUCKET_BITS // downsample_factor
    row_hash = shiftrightunsigned(xxhash64(lit(seed), row_id), 1)
    bucket = least(shiftright(row_hash, 63 - _BUCKET_BITS), lit(overflow_bucket))
    hashed_df = df.withColumns({"_ticket": row_hash, "_bucket": bucket})

    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = ceil(stratum_size / downsample_factor)
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    histogram = hashed_df.groupBy(*strata, "_bucket").count()
    cutoffs = (
        histogram.withColumns(
            {
                "stratum_rows": stratum_size,
                "weight": stratum_size / sample_size,
                "_still_wanted": sample_size - preceding_rows,
            }
        )
        .where(col("_still_wanted").between(1, col("count")))
        .select(
            *strata,
            "stratum_rows",
            "weight",
            "_still_wanted",
            col("_bucket").alias("_end")
        )
    )

    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_ticket", row_id)
    )
    return (
        join_lookups(hashed_df, Lookup(materialize(cutoffs), strata), row_id=row_id)
        .where(col("_bucket") <= col("_end"))
        .withColumn("_place", rank_in_bucket)
        .where((col("_bucket") < col("_end")) | (col("_place") <= col("_still_wanted")))
        .select(*df.columns, "stratum_rows", "weight")
    )
