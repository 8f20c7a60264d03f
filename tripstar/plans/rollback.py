"""Roll back loads to a point in time without rebuilding the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from tripstar.functions.clock import timestamp_ntz_literal
from tripstar.operators.grouping import count_by_either_column
from tripstar.plans.facts import LOCATION_KEYS
from tripstar.plans.warehouse import Warehouse
from tripstar.sources.tables import Tables


def roll_back(warehouse: Warehouse, cutoff: datetime) -> None:
    """Remove the ledger rows, facts and location versions of all loads after ``cutoff``.

    Facts from incomplete loads are also removed. A later version is retained if a remaining fact
    references it, and earlier versions closed after the cutoff are reopened. The ledger is updated
    first and every step is idempotent, so an interrupted rollback can be completed by rerunning it.
    Removed keys are never reused.
    """
    ledger = warehouse.ledger()
    retained_months = {
        month for month, loaded_at in ledger.items() if loaded_at <= cutoff
    }
    fact_months = warehouse.facts.writes_by_month().keys()
    warehouse.withdraw(sorted((ledger.keys() | fact_months) - retained_months))

    is_after_cutoff = col("valid_from") > timestamp_ntz_literal(cutoff)
    should_reopen = ~is_after_cutoff & (col("valid_to") > timestamp_ntz_literal(cutoff))
    versions = warehouse["location_dim"].join(
        count_version_references(warehouse), "location_sk", "left"
    )
    validity_updates = {
        "valid_to": when(should_reopen, None).otherwise(col("valid_to")),
        "is_current": when(should_reopen, True).otherwise(col("is_current")),
    }
    retained_versions = versions.where(~is_after_cutoff | isnotnull("count"))
    warehouse.tables["location_dim"].replace(
        retained_versions.withColumns(validity_updates)
    )


def count_version_references(tables: Tables) -> DataFrame:
    """Return the ``count`` of facts that reference each ``location_sk`` as pickup or dropoff."""
    return count_by_either_column(tables["trips_fact"], *LOCATION_KEYS, "location_sk")


def diff_location_versions(before: Tables, after: Tables) -> DataFrame:
    """Return each location version's rollback action and its fact counts before and after."""
    old_valid_to = col("valid_to").alias("end")
    old = before["location_dim"].select("location_sk", "location_id", old_valid_to)
    new = after["location_dim"].select(
        "location_sk", "valid_from", "valid_to", "is_current"
    )
    versions = old.join(new, "location_sk", "left")
    for name, tables in {"facts_before": before, "facts_after": after}.items():
        reference_counts = count_version_references(tables).withColumnRenamed(
            "count", name
        )
        versions = versions.join(reference_counts, "location_sk", "left").fillna(
            0, [name]
        )
    was_reopened = isnotnull("end") & isnull("valid_to")
    action = when(isnull("valid_from"), "removed").when(was_reopened, "reopened")
    return versions.select(
        "location_sk",
        "location_id",
        action.otherwise("kept").alias("action"),
        "valid_to",
        "is_current",
        "facts_before",
        "facts_after",
    )
