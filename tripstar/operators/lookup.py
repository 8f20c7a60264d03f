"""Skew-aware joins between a large table and lookup tables of any size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from tripstar.operators.skew import SALT_BUCKETS, HotKeys

_SALT = "_salt"

# A stream cannot be sampled in advance, so all of its keys are treated as hot.
_SALT_ALL_KEYS = HotKeys({}, other_keys=16)


class Lookup(NamedTuple):
    """A lookup table with at most one row per join key, after applying ``where`` if it is set.

    The join keys ``on`` have the same names on both sides. The join adds all other lookup columns.
    """

    table: DataFrame
    on: Sequence[str]
    where: Column | None = None


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_lookups(df: DataFrame, *lookups: Lookup, row_id: str) -> DataFrame:
    """Left-join each lookup to ``df`` without dropping or duplicating rows.

    Lookups within the broadcast threshold are broadcast. The rest use a shuffle join in which hot
    keys are salted across several tasks and their lookup rows are replicated for each salt. The
    salt is derived from ``row_id`` rather than at random, so task retries are deterministic.
    """
    broadcast_lookups, shuffle_lookups = [], []
    for lookup in lookups:
        (broadcast_lookups if fits_broadcast(lookup.table) else shuffle_lookups).append(
            lookup
        )

    # Run shuffle joins first to avoid shuffling the columns that broadcast joins add.
    if shuffle_lookups:
        join_keys = [lookup.on for lookup in shuffle_lookups]
        hot_keys = _SALT_ALL_KEYS if df.isStreaming else HotKeys.find(df, *join_keys)
        for lookup in shuffle_lookups:
            df = (
                _salted_join(df, lookup, hot_keys, row_id)
                if hot_keys
                else _left_join_lookup(df, lookup)
            )
    for lookup in broadcast_lookups:
        df = _left_join_lookup(df, lookup._replace(table=broadcast(lookup.table)))
    return df


def _salted_join(
    df: DataFrame, lookup: Lookup, hot_keys: HotKeys, row_id: str
) -> DataFrame:
    num_buckets = col(SALT_BUCKETS)
    salted_df = hot_keys.mark(df, lookup.on).withColumn(
        _SALT, pmod(F.hash(row_id), num_buckets)
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    # Equal numbers of different types hash differently, so cast to get matching bucket counts.
    lookup_key = [col(name).try_cast(df.schema[name].dataType) for name in lookup.on]
    replicated_df = hot_keys.mark(lookup.table, lookup_key).withColumn(_SALT, all_salts)
    salted_lookup = Lookup(
        replicated_df.drop(SALT_BUCKETS), [*lookup.on, _SALT], lookup.where
    )
    return _left_join_lookup(salted_df.drop(SALT_BUCKETS), salted_lookup).drop(_SALT)


def _left_join_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    aliases = {name: f"_lookup_{name}" for name in lookup.on}
    conditions = [col(name) == col(alias) for name, alias in aliases.items()]
    if lookup.where is not None:
        conditions.append(lookup.where)
    lookup_df = lookup.table.withColumnsRenamed(aliases)
    return df.join(lookup_df, conditions, "left").drop(*aliases.values())
