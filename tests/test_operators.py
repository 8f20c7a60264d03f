"""Test skew-resistant operators against the standard joins and windows they replace."""

import threading
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, spark_partition_id, struct

from tripstar.operators.grouping import count_by_either_column, exact_quantiles
from tripstar.operators.lookup import Lookup, fits_broadcast, join_lookups
from tripstar.operators.sequence import RANGE_ID, with_row_numbers, with_running_total
from tripstar.operators.skew import SALT_BUCKETS, HotKeys
from tripstar.operators.windows import (
    OrderedGroups,
    count_before,
    greatest_before,
    least_after,
)
from tripstar.session import run_concurrently

NUM_ROWS = 30000


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a skewed DataFrame: one third key 7, one third null, the rest across many keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 2000 END AS key"
    df = spark.range(NUM_ROWS, numPartitions=4)
    return df.selectExpr("id", key_expr, "if(id % 11 = 0, hash(id), NULL) AS value")


def max_partition_fraction(df, partition_col):
    return df.groupBy(partition_col).count().agg(F.max("count")).first()[0] / NUM_ROWS


def test_hot_keys_include_null_and_exclude_infrequent_keys(skewed):
    marked_df = HotKeys.find(skewed, ["key"]).mark(skewed, ["key"])
    assert {row.key for row in marked_df.where(col(SALT_BUCKETS) > 1).collect()} == {
        7,
        None,
    }
    assert not HotKeys.find(skewed, ["id"])
    assert not HotKeys.find(skewed.limit(0), ["key"])


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_shuffle_lookup_matches_left_join_and_reduces_skew(spark, skewed, key_type):
    lookup_df = spark.range(1000).selectExpr(f"{key_type}(id) AS key", "-id AS label")
    joined_df = join_lookups(skewed, Lookup(lookup_df, ["key"]), row_id="id")
    baseline_df = skewed.join(lookup_df, "key", "left").select(joined_df.columns)
    assert sorted(joined_df.collect()) == sorted(baseline_df.collect())

    partition_id = spark_partition_id()
    assert (
        max_partition_fraction(baseline_df.withColumn("task", partition_id), "task")
        > 1 / 3
    )
    assert (
        max_partition_fraction(joined_df.withColumn("task", partition_id), "task")
        < 1 / 4
    )


def test_only_tables_within_the_threshold_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_regardless_of_partitioning(skewed, partitions):
    numbered_df = with_row_numbers(
        skewed.repartition(partitions), ["key", "id"], "number", after=2**40
    )
    row_numbers = [row.number for row in numbered_df.orderBy("key", "id").collect()]
    assert row_numbers == list(range(2**40 + 1, 2**40 + 1 + NUM_ROWS))


def test_running_total_accumulates_across_partitions(skewed):
    rows = with_running_total(skewed, "id", ["id"], "total").collect()
    assert len(rows) == NUM_ROWS and all(
        row.total == row.id * (row.id + 1) // 2 for row in rows
    )


def test_range_partitioned_scan_matches_standard_window(skewed):
    df = skewed
    groups = OrderedGroups(["key"], ["id"])
    value = col("value")
    partitioned_df = groups.cut(df, HotKeys.find(df, ["key"]))
    assert max_partition_fraction(partitioned_df, struct("key", RANGE_ID)) < 1 / 8

    actual_df = groups.scan(
        partitioned_df,
        n=count_before(),
        high=greatest_before(value),
        low=least_after(value),
    )
    preceding, following = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("id"), desc("id"))
    )
    expected_df = df.select(
        "id",
        count("*").over(preceding),
        F.max(value).over(preceding),
        F.min(value).over(following),
    )
    assert sorted(actual_df.select("id", "n", "high", "low").collect()) == sorted(
        expected_df.collect()
    )


def test_exact_quantiles_use_nearest_rank_method(spark):
    rows = [("a", value) for value in (5, 1, 1, None, 9, 3)] + [("b", 2), ("c", None)]
    quantiles = {"low": Fraction(2, 5), "median": Fraction(1, 2), "top": Fraction(1)}
    actual_df = exact_quantiles(
        spark.createDataFrame(rows, "g string, v int"), ["g"], "v", quantiles
    )
    assert sorted(actual_df.collect()) == [("a", 5, 1, 3, 9), ("b", 1, 2, 2, 2)]


def test_row_with_same_value_in_both_columns_is_counted_once(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 2), (None, 2), (None, None)], "a int, b int"
    )
    assert dict(count_by_either_column(df, "a", "b", "value").collect()) == {1: 2, 2: 2}


def test_concurrent_jobs_have_isolated_local_properties(spark):
    barrier = threading.Barrier(2)

    def set_and_read(value):
        spark.sparkContext.setLocalProperty("tripstar.test", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("tripstar.test")

    assert run_concurrently(
        spark, lambda: set_and_read("a"), lambda: set_and_read("b")
    ) == ["a", "b"]
