"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    xxhash64,
)

from tripstar.schemas import INT, LONG, build_schema
from tripstar.sources.tables import create_literal_df

SALT_BUCKETS = "_pieces"

_HASH = "_key_hash"
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_SALT_BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, each mapped to its number of salt buckets.

    A bucket is one eighth of an average shuffle partition, and a key is hot if it fills at least
    two. This bounds the number of hot keys at four per partition, regardless of data size. Hot keys
    are detected by sampling, which affects only load balancing and never the results.
    """

    pieces: Mapping[int, int]
    other_keys: int = 1

    def __bool__(self) -> bool:
        return bool(self.pieces) or self.other_keys > 1

    @classmethod
    def find(cls, df: DataFrame, *keys: Sequence[str]) -> "HotKeys":
        """Detect hot values, including null, for one or more keys in a single pass."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        total_buckets = _SALT_BUCKETS_PER_PARTITION * num_partitions * len(keys)
        key_hashes = df.select(
            array(*(xxhash64(*key_cols) for key_cols in keys)).alias(_HASH)
        )
        top_keys = (
            key_hashes.sample(_SAMPLE_FRACTION, seed=0)
            .select(explode(_HASH).alias(_HASH))
            .rollup(_HASH)
            .count()
            .where(col("count") >= _MIN_SAMPLED_ROWS)
            .orderBy(desc("count"))
            .limit(total_buckets // 2 + 1)
        )
        counts = dict(top_keys.collect())
        total_count = counts.pop(None, 0)
        buckets_by_hash = {
            key_hash: count * total_buckets // total_count
            for key_hash, count in counts.items()
        }
        return cls(
            {
                key_hash: count
                for key_hash, count in buckets_by_hash.items()
                if count > 1
            }
        )

    def mark(self, df: DataFrame, key_cols: Sequence[Column | str]) -> DataFrame:
        """Add ``SALT_BUCKETS``, which defaults to ``other_keys`` for keys that are not hot.

        ``key_cols`` must have the same data types as the columns used to detect the hot keys.
        """
        schema = build_schema(**{_HASH: LONG, SALT_BUCKETS: INT})
        hot_keys_df = create_literal_df(df.sparkSession, self.pieces.items(), schema)
        return (
            df.join(broadcast(hot_keys_df), xxhash64(*key_cols) == col(_HASH), "left")
            .withColumn(SALT_BUCKETS, coalesce(SALT_BUCKETS, lit(self.other_keys)))
            .drop(_HASH)
        )
