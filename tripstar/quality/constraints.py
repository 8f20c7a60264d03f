"""Reports on integrity constraints that a database would enforce but Parquet does not."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from tripstar.functions import rules
from tripstar.functions.logic import all_not_null
from tripstar.functions.numbers import overflows
from tripstar.months import LOAD_MONTH_COLUMNS
from tripstar.operators.grouping import count_by_either_column
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.operators.scd2 import VALIDITY_COLUMNS
from tripstar.plans.facts import SURROGATE_KEYS
from tripstar.plans.locations import LOCATION_SCD2
from tripstar.schemas import FOREIGN_KEYS
from tripstar.sources.tables import Tables


def count_nulls(
    df: DataFrame, required_columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return the row count, null count and lowest failing ID per load month and required column."""

    def build_null_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            F.count("*").alias("checked"),
            count_if(isnull(name)).alias("violations"),
            F.min(when(isnull(name), col(row_id))).alias("first_id"),
        )

    monthly = df.groupBy(*LOAD_MONTH_COLUMNS).agg(
        array(*map(build_null_stats, required_columns)).alias("findings")
    )
    return monthly.select(*LOAD_MONTH_COLUMNS, inline("findings"))


def count_orphaned_keys(tables: Tables) -> DataFrame:
    """Count null and orphaned values per load month and fact table foreign key."""

    def join_dimension(dimension: str) -> DataFrame:
        primary_key, foreign_keys = FOREIGN_KEYS[dimension]
        facts = tables["trips_fact"]
        fact_keys = facts.unpivot(
            ["trip_id", *LOAD_MONTH_COLUMNS], foreign_keys, "column_name", "key"
        )
        dimension_keys = tables[dimension].select(
            col(primary_key).alias("key"), lit(1).alias("found")
        )
        return join_lookups(
            fact_keys, Lookup(dimension_keys, ["key"]), row_id="trip_id"
        )

    # Valid keys collapse into one group per month and column, so only orphans are shuffled.
    group_columns = (*LOAD_MONTH_COLUMNS, "column_name")
    by_value = (
        reduce(DataFrame.union, map(join_dimension, FOREIGN_KEYS))
        .groupBy(*group_columns, when(isnull("found"), col("key")).alias("orphan"))
        .agg(
            F.count("*").alias("facts"),
            count_if(isnull("key")).alias("nulls"),
            F.min("trip_id").alias("trip_id"),
        )
    )
    is_orphan = isnotnull("orphan")
    return by_value.groupBy(*group_columns).agg(
        F.sum("nulls").alias("null_keys"),
        F.sum(when(is_orphan, col("facts")).otherwise(0)).alias("orphan_facts"),
        F.count("orphan").alias("orphan_values"),
        F.min(when(is_orphan, col("trip_id"))).alias("first_trip_id"),
    )


def get_unique_keys(tables: Tables) -> dict[str, DataFrame]:
    """Map each uniqueness check name to a DataFrame of the key columns that must be unique."""
    single_column_keys = [
        ("trips_fact", "trip_id"),
        ("datetime_dim", "full_datetime"),
        *((dimension, key) for dimension, (key, _) in FOREIGN_KEYS.items()),
    ]
    return {
        **{
            f"{table}.{key}": tables[table].select(key)
            for table, key in single_column_keys
        },
        "etl_metadata.period": tables["etl_metadata"].select("year", "month"),
        "location_dim.current": tables["location_dim"]
        .where("is_current")
        .select("location_id"),
    }


def check_uniqueness(keys: dict[str, DataFrame]) -> DataFrame:
    """Count rows, distinct keys and duplicated keys for each check, ignoring null keys."""

    def check_key(name: str) -> DataFrame:
        key_df = keys[name]
        duplicate_count = count_if(col("count") > 1)
        key_counts = (
            key_df.where(all_not_null(*key_df.columns)).groupBy(*key_df.columns).count()
        )
        return key_counts.agg(
            lit(name).alias("check_name"),
            zeroifnull(F.sum("count")).alias("keyed_rows"),
            F.count("*").alias("distinct_keys"),
            duplicate_count.alias("repeated_keys"),
            (duplicate_count == 0).alias("passed"),
        )

    return reduce(DataFrame.union, map(check_key, keys))


def find_out_of_range_values(trips: DataFrame) -> DataFrame:
    """Return one row per raw value that overflows its target type in the fact table."""
    violations = (
        when(
            overflows(target_type, name),
            struct(
                lit(name).alias("column_name"),
                lit(target_type.simpleString()).alias("target_type"),
            ),
        )
        for target_type, columns in rules.COLUMNS_BY_TARGET_TYPE.items()
        for name in columns
    )
    return (
        trips.where(~rules.fits_fact_columns())
        .select("src_row", *LOAD_MONTH_COLUMNS, inline(array(*violations)))
        .where(isnotnull("column_name"))
        .select("src_row", "column_name", *LOAD_MONTH_COLUMNS, "target_type")
    )


def find_invalid_versions(tables: Tables) -> DataFrame:
    """Return one row per location version and SCD2 violation, with the referencing fact count."""
    location_window = Window.partitionBy("location_id")
    versions = tables["location_dim"].withColumns(
        {
            "next_from": lead("valid_from").over(
                location_window.orderBy("valid_from", "location_sk")
            ),
            "current_versions": count_if("is_current").over(location_window),
        }
    )
    start = col("valid_from")
    end = col("valid_to")
    next_start = col("next_from")
    is_current = col("is_current")
    current_versions = col("current_versions")
    checks = {
        "reversed": end < start,
        "empty": end == start,
        "gap": end < next_start,
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "flag": ~is_current.eqNullSafe(end.isNull()),
        "many_current": is_current & (current_versions > 1),
        "no_current": next_start.isNull() & (current_versions == 0),
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    violations = versions.withColumn("problem", explode(array_compact(failed_checks)))
    return _with_fact_counts(
        violations.select("location_sk", "problem", "location_id"), tables
    )


def plan_history_repairs(tables: Tables) -> DataFrame:
    """Return the ``valid_to`` and ``is_current`` fixes that make each location's history contiguous.

    Keys, attributes and ``valid_from`` are unchanged, so no facts need to be rewritten.
    """
    old_columns = {"old_valid_to": col("valid_to"), "old_is_current": col("is_current")}
    repaired = LOCATION_SCD2.chained(tables["location_dim"].withColumns(old_columns))
    changed = repaired.where(struct(*old_columns) != struct("valid_to", "is_current"))
    repairs = changed.select(
        "location_sk", "location_id", *VALIDITY_COLUMNS, *old_columns
    )
    return _with_fact_counts(repairs, tables)


def _with_fact_counts(versions: DataFrame, tables: Tables) -> DataFrame:
    _, foreign_keys = FOREIGN_KEYS["location_dim"]
    fact_counts = count_by_either_column(
        tables["trips_fact"], *foreign_keys, "location_sk"
    )
    joined = versions.join(fact_counts, "location_sk", "left")
    return joined.select(*versions.columns, zeroifnull("count").alias("facts"))


def find_unused_members(tables: Tables) -> DataFrame:
    """Return the keys of dimension rows that no fact references."""

    def find_unused_keys(dimension: str) -> DataFrame:
        primary_key, foreign_keys = FOREIGN_KEYS[dimension]
        used_keys = (
            tables["trips_fact"]
            .select(explode(array(*foreign_keys)).alias(primary_key))
            .distinct()
        )
        unused_members = tables[dimension].join(used_keys, primary_key, "left_anti")
        return unused_members.select(
            lit(dimension).alias("table_name"), col(primary_key).alias("member_key")
        )

    return reduce(DataFrame.union, map(find_unused_keys, FOREIGN_KEYS))


def count_violations(tables: Tables) -> dict[str, int]:
    """Count violations by constraint type. All counts are 0 for a valid warehouse."""
    facts = tables["trips_fact"]
    checks = {
        "missing keys": (count_nulls(facts, SURROGATE_KEYS, "trip_id"), "violations"),
        "orphaned keys": (count_orphaned_keys(tables), "orphan_facts"),
        "repeated keys": (check_uniqueness(get_unique_keys(tables)), "repeated_keys"),
        "flaws in the location history": (find_invalid_versions(tables), lit(1)),
    }
    return {
        name: report.agg(F.sum(count)).first()[0] or 0
        for name, (report, count) in checks.items()
    }
