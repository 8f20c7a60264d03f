"""Type 2 slowly changing dimensions (SCD2): an attribute change creates a new version of a key.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Attributes are
compared with exact, null-safe equality.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    dense_rank,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    sequence,
    struct,
    when,
)

from tripstar.functions.logic import all_not_null
from tripstar.operators.grouping import latest_per_key
from tripstar.operators.sequence import with_row_numbers
from tripstar.operators.skew import HotKeys
from tripstar.operators.windows import (
    OrderedGroups,
    count_before,
    greatest_before,
    least_after,
)

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


class MergeResult(NamedTuple):
    """The full history after a merge, its new versions, and each staged row's surrogate key."""

    history: DataFrame
    opened: DataFrame
    keys: DataFrame


@dataclass(frozen=True)
class Scd2Dimension:
    """A dimension's natural key, tracked attributes and surrogate key."""

    key: str
    attributes: tuple[str, ...]
    surrogate_key: str = "version_sk"

    def current(self, history: DataFrame) -> DataFrame:
        """Return each key's current version, resolving duplicates by highest surrogate key."""
        return latest_per_key(
            history.where("is_current"), [self.key], self.surrogate_key
        )

    def detect_changes(self, history: DataFrame, staged: DataFrame) -> DataFrame:
        """Classify each staged key as new, changed or unchanged, and list the changed columns."""
        current_versions = self.current(history).select(
            self.key,
            col(self.surrogate_key).alias("current_sk"),
            self._state().alias("_stored"),
        )
        is_new = isnull("current_sk")
        changed_names = (
            when(~is_new & ~col(name).eqNullSafe(col("_stored")[name]), name)
            for name in self.attributes
        )
        changed_cols = concat_ws(",", *changed_names)
        action = (
            when(is_new, "new")
            .when(changed_cols != "", "changed")
            .otherwise("unchanged")
        )
        return staged.join(current_versions, self.key, "left").select(
            self.key,
            "current_sk",
            action.alias("action"),
            changed_cols.alias("changed_columns"),
        )

    def merge(
        self, history: DataFrame, staged: DataFrame, last_key: int | None = None
    ) -> MergeResult:
        """Merge staged snapshots, each timestamped by ``valid_from``, into the history.

        ``staged`` has one row per key and snapshot. The result is the same as merging the snapshots
        sequentially. Keys that are not staged are unchanged. New surrogate keys are assigned in
        timestamp and key order, starting after ``last_key`` (by default the highest existing one).
        """
        key, surrogate_key = self.key, self.surrogate_key
        key_window = Window.partitionBy(key).orderBy(asc_nulls_first("valid_from"))

        # The existing current version gets a null valid_from, so it sorts first for its key.
        current_versions = self.current(history).select(
            key, *self.attributes, col(surrogate_key).alias("_stored_sk")
        )
        is_new_version = ~self._state().eqNullSafe(lag(self._state()).over(key_window))
        flagged = (
            staged.unionByName(current_versions, allowMissingColumns=True)
            .withColumns(
                {
                    "_opens": is_new_version,
                    "_stored_sk": first("_stored_sk").over(key_window),
                }
            )
            .where(isnotnull("valid_from"))
        )
        if last_key is None:
            last_key = history.agg(F.max(surrogate_key)).first()[0] or 0
        new_rows_first = [desc("_opens"), "valid_from", key]
        numbered = with_row_numbers(
            flagged, new_rows_first, surrogate_key, after=last_key
        )

        changes = numbered.where("_opens")
        new_versions = self.chained(changes).drop("_opens", "_stored_sk")
        expirations = changes.groupBy(col("_stored_sk").alias(surrogate_key)).agg(
            F.min("valid_from").alias("_closed_at")
        )
        updated_history = history.join(expirations, surrogate_key, "left").withColumns(
            {
                "valid_to": coalesce("_closed_at", "valid_to"),
                "is_current": col("is_current") & isnull("_closed_at"),
            }
        )
        latest_new_sk = F.max(when(col("_opens"), col(surrogate_key))).over(key_window)
        keys = numbered.withColumn(surrogate_key, coalesce(latest_new_sk, "_stored_sk"))
        return MergeResult(
            history=updated_history.select(history.columns).union(
                new_versions.select(history.columns)
            ),
            opened=new_versions,
            keys=keys.select(*staged.columns, surrogate_key),
        )

    def recorded_keys(self, history: DataFrame, staged: DataFrame) -> DataFrame:
        """Look up each staged row's surrogate key with a point-in-time join on ``valid_from``.

        The key is null unless the version's attributes also match, so a result with no null keys
        means the staged data has already been merged.
        """
        intervals = self.timeline(history).select(
            self.key, self._state(), "valid_from", "valid_to", self.surrogate_key
        )
        versions = intervals.toDF(
            "_key", "_state", "_since", "_until", self.surrogate_key
        )
        snapshot_time = col("valid_from")
        conditions = [
            col(self.key) == col("_key"),
            self._state() == col("_state"),
            col("_since") <= snapshot_time,
            isnull("_until") | (snapshot_time < col("_until")),
        ]
        return staged.join(versions, conditions, "left").select(
            *staged.columns, self.surrogate_key
        )

    def chained(self, history: DataFrame) -> DataFrame:
        """End-date each version at the next ``valid_from`` and mark only the last as current."""
        key_window = Window.partitionBy(self.key).orderBy(
            "valid_from", self.surrogate_key
        )
        end_dated = history.withColumn("valid_to", lead("valid_from").over(key_window))
        return end_dated.withColumn("is_current", isnull("valid_to"))

    def timeline(self, history: DataFrame) -> DataFrame:
        """Split the history into non-overlapping intervals, so a timestamp matches at most one.

        Where stored versions overlap, the highest surrogate key takes precedence.
        """
        key = self.key
        boundary = explode(array("valid_from", "valid_to")).alias("_from")
        key_window = Window.partitionBy(key).orderBy(asc_nulls_last("_from"))
        # Rank each key's version boundaries; a null (open-ended) valid_to sorts last.
        boundaries = history.select("*", boundary).withColumn(
            "_span", dense_rank().over(key_window)
        )
        intervals = boundaries.select(key, "_span", "_from").distinct()
        intervals = intervals.withColumn("valid_to", lead("_from").over(key_window))

        version_cols = [key, self.surrogate_key, *self.attributes]
        version_intervals = (
            boundaries.where(isnull("valid_to") | (col("valid_from") < col("valid_to")))
            .groupBy(*version_cols)
            .agg(sequence(F.min("_span"), F.max("_span") - 1).alias("_spans"))
            .select(*version_cols, explode("_spans").alias("_span"))
        )
        deduplicated = latest_per_key(
            version_intervals, [key, "_span"], self.surrogate_key
        )
        return deduplicated.join(intervals, [key, "_span"]).select(
            *version_cols, col("_from").alias("valid_from"), "valid_to"
        )

    def from_log(self, change_log: DataFrame, tie_breaker: str) -> DataFrame:
        """Build all versions, numbered per key, from a change log timestamped by ``valid_from``.

        Entries with the same key and timestamp are deduplicated by highest ``tie_breaker``. Scales
        to both high key cardinality and heavily skewed keys.
        """
        key = self.key
        entries = change_log.where(all_not_null(key, "valid_from")).select(
            key, "valid_from", tie_breaker, *self.attributes
        )
        key_groups = OrderedGroups([key], ["valid_from"])
        deduplicated = latest_per_key(entries, [key, "valid_from"], tie_breaker)
        deduplicated = key_groups.cut(deduplicated, HotKeys.find(entries, [key]))

        timestamped_state = struct("valid_from", self._state().alias("state"))
        changes = key_groups.scan(
            deduplicated, _previous=greatest_before(timestamped_state)
        ).where(~self._state().eqNullSafe(col("_previous.state")))
        versions = key_groups.scan(
            changes, _earlier=count_before(), valid_to=least_after(col("valid_from"))
        )
        return versions.withColumn("is_current", isnull("valid_to")).select(
            key,
            (col("_earlier") + 1).cast("int").alias("version_number"),
            *self.attributes,
            *VALIDITY_COLUMNS,
        )

    def _state(self) -> Column:
        return struct(*self.attributes)
