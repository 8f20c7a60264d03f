"""Duplicate and reversal detection. The load keeps both duplicates and reversed charges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    least,
    lit,
    xxhash64,
    zeroifnull,
)

from tripstar.functions.logic import all_not_null
from tripstar.functions.numbers import nan_to_null
from tripstar.functions.rules import CONSTRAINT_VIOLATIONS, load_outcome
from tripstar.months import LOAD_MONTH_COLUMNS, Month, in_months, load_month_number
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.operators.skew import HotKeys
from tripstar.operators.windows import OrderedGroups, count_before
from tripstar.plans.cleaning import filter_fact_trips, without_nan
from tripstar.plans.star import ROUTE_COLUMNS, TIME_COLUMNS, read_enriched_facts
from tripstar.plans.warehouse import get_loaded_months
from tripstar.schemas import (
    INT,
    MONEY,
    SOURCE_COLUMNS,
    STRING,
    TOTAL,
    TRIP_NATURAL_KEY,
    build_schema,
)
from tripstar.sources.scratch import materialize
from tripstar.sources.tables import Tables, create_literal_df

_MONTH_STATES_SCHEMA = build_schema(load_year=INT, load_month=INT, state=STRING)


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Return one row per group of duplicate trips that match on every source column."""
    # Duplicates are rare, so count key hashes first and group only the candidates by all columns.
    hashed = trips.withColumn("fingerprint", xxhash64(*TRIP_NATURAL_KEY))
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint").count().where(col("count") > 1)
    )
    with_hash_counts = join_lookups(
        hashed, Lookup(duplicate_hashes, ["fingerprint"]), row_id="src_row"
    )
    candidate_groups = without_nan(with_hash_counts.where(isnotnull("count"))).groupBy(
        *SOURCE_COLUMNS
    )
    group_stats = candidate_groups.agg(
        F.min("src_row").alias("first_src_row"),
        F.max("src_row").alias("last_src_row"),
        count("*").alias("copies"),
        count_distinct(load_month_number()).alias("months"),
    )
    return group_stats.where(col("copies") > 1).drop(*SOURCE_COLUMNS)


def match_reversals(trips: DataFrame) -> DataFrame:
    """Match each reversal (a row with a negative total) to the charge it cancels, if any.

    Within each natural key and absolute amount, the n-th reversal matches the n-th charge.
    """
    total = nan_to_null(col("total_amount"))
    join_keys = [*TRIP_NATURAL_KEY, "amount"]
    transactions = trips.where(total != 0).select(
        *TRIP_NATURAL_KEY,
        "src_row",
        F.abs(total).alias("amount"),
        (total < 0).alias("is_reversal"),
        load_month_number().alias("month"),
    )

    # Reversals are rare, so filter out charges without one before sorting.
    is_reversal = col("is_reversal")
    reversal_keys = (
        transactions.where(is_reversal & all_not_null(*join_keys))
        .select(*join_keys)
        .distinct()
    )
    reversal_flags = materialize(reversal_keys.withColumn("is_reversed", lit(True)))
    flagged = join_lookups(
        transactions, Lookup(reversal_flags, join_keys), row_id="src_row"
    )
    candidates = materialize(flagged.where(is_reversal | col("is_reversed")))

    ordered_groups = OrderedGroups([*join_keys, "is_reversal"], ["src_row"])
    partitioned = ordered_groups.cut(
        candidates, HotKeys.find(candidates, ordered_groups.group)
    )
    ranked = ordered_groups.scan(partitioned, turn=count_before())
    charges = ranked.where(~is_reversal).select(
        *join_keys,
        "turn",
        col("src_row").alias("charge_src_row"),
        col("month").alias("charged_in"),
    )
    pairs = ranked.where(is_reversal).join(charges, [*join_keys, "turn"], "left")
    return pairs.select(
        "src_row",
        (-col("amount")).alias("total_amount"),
        "charge_src_row",
        (col("month") - col("charged_in")).alias("months_apart"),
    )


def compute_net_revenue(trips: DataFrame, tables: Tables) -> DataFrame:
    """Compute each month's ``state`` and revenue, net of all reversals in the source data.

    A 'loaded' month uses its stored facts, regardless of later deliveries. A 'pending' month uses
    the facts that a load would store, and a 'would_fail' month has none. Each reversal cancels one
    fact with the same natural key and amount in cents, in the earliest month with one remaining.
    """
    month_states = dict.fromkeys(get_loaded_months(tables), "loaded")
    unloaded_by_month = trips.where(~in_months(month_states)).groupBy(
        *LOAD_MONTH_COLUMNS
    )
    for year, month, has_violations in unloaded_by_month.agg(
        bool_or(load_outcome().isin(*CONSTRAINT_VIOLATIONS))
    ).collect():
        month_states[Month(year, month)] = "would_fail" if has_violations else "pending"

    def month_has_state(target_state: str) -> Column:
        return in_months(
            month for month, state in month_states.items() if state == target_state
        )

    join_keys = [*TRIP_NATURAL_KEY, "total_amount"]
    stored = read_enriched_facts(
        tables, *TIME_COLUMNS, *ROUTE_COLUMNS, where=month_has_state("loaded")
    )
    stored = stored.select(
        *LOAD_MONTH_COLUMNS, "vendor_id", *TIME_COLUMNS, *ROUTE_COLUMNS, "total_amount"
    )
    rounded_total = col("total_amount").try_cast(MONEY)
    pending = filter_fact_trips(trips.where(month_has_state("pending")))
    pending = pending.withColumn("total_amount", rounded_total).select(
        *LOAD_MONTH_COLUMNS, *join_keys
    )
    charge_counts = (
        pending.union(stored)
        .groupBy(*LOAD_MONTH_COLUMNS, *join_keys)
        .agg(count("*").alias("facts"))
    )
    reversals = trips.where(col("total_amount") < 0).withColumn(
        "total_amount", -rounded_total
    )
    reversal_counts = reversals.groupBy(*join_keys).agg(count("*").alias("reversals"))

    fact_count = col("facts")
    total = col("total_amount")
    prior_count = (
        F.sum(fact_count).over(
            Window.partitionBy(*join_keys).orderBy(*LOAD_MONTH_COLUMNS)
        )
        - fact_count
    )
    cancelled_count = least(
        fact_count, greatest(zeroifnull("reversals") - prior_count, lit(0))
    )
    matched = charge_counts.join(reversal_counts, join_keys, "left").withColumn(
        "cancelled", cancelled_count
    )
    monthly_totals = matched.groupBy(*LOAD_MONTH_COLUMNS).agg(
        F.sum(fact_count).alias("facts"),
        F.sum("cancelled").alias("cancelled_facts"),
        F.sum(fact_count * total).alias("revenue"),
        F.sum(col("cancelled") * total).alias("cancelled_revenue"),
    )
    state_rows = [(*month, state) for month, state in month_states.items()]
    months = create_literal_df(trips.sparkSession, state_rows, _MONTH_STATES_SCHEMA)
    revenue = zeroifnull("revenue")
    cancelled_revenue = zeroifnull("cancelled_revenue")
    return months.join(monthly_totals, list(LOAD_MONTH_COLUMNS), "left").withColumns(
        {
            "facts": zeroifnull("facts"),
            "cancelled_facts": zeroifnull("cancelled_facts"),
            "revenue": revenue.cast(TOTAL),
            "cancelled_revenue": cancelled_revenue.cast(TOTAL),
            "net_revenue": (revenue - cancelled_revenue).cast(TOTAL),
        }
    )
