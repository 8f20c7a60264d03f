"""Read facts enriched with dimension attributes."""

from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit

from tripstar.functions.logic import any_of, all_not_null
from tripstar.months import Month, in_months
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.schemas import FOREIGN_KEYS, ZONE_ATTRIBUTES
from tripstar.sources.tables import Tables


class DimensionAttribute(NamedTuple):
    """A dimension column and the fact table foreign key used to join to it."""

    dimension: str
    fact_key: str
    column: str


def _build_endpoint_attributes(endpoint: str) -> dict[str, DimensionAttribute]:
    time_columns = {
        "datetime": "full_datetime",
        "is_weekend": "is_weekend",
        "time_of_day": "time_of_day",
    }
    attributes = {
        f"{endpoint}_{name}": DimensionAttribute(
            "datetime_dim", f"{endpoint}_datetime_id", column
        )
        for name, column in time_columns.items()
    }
    for column in ("location_id", *ZONE_ATTRIBUTES):
        attributes[f"{endpoint}_{column}"] = DimensionAttribute(
            "location_dim", f"{endpoint}_location_sk", column
        )
    return attributes


ATTRIBUTES = {
    **_build_endpoint_attributes("pickup"),
    **_build_endpoint_attributes("dropoff"),
    "vendor_name": DimensionAttribute("vendor_dim", "vendor_id", "vendor_name"),
    "payment_description": DimensionAttribute(
        "payment_dim", "payment_type_id", "payment_description"
    ),
    "rate_description": DimensionAttribute(
        "ratecode_dim", "ratecode_id", "rate_description"
    ),
}

ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")

_KEY_RANGES = 32


def with_attributes(facts: DataFrame, tables: Tables, *attributes: str) -> DataFrame:
    """Add the named ``ATTRIBUTES`` to facts.

    Only the required dimensions are joined. A null or unmatched key yields null attributes.
    """
    columns_by_join = defaultdict(list)
    for name in attributes:
        dimension, fact_key, column = ATTRIBUTES[name]
        columns_by_join[dimension, fact_key].append(col(column).alias(name))

    lookups = []
    for (dimension, fact_key), columns in columns_by_join.items():
        primary_key, _ = FOREIGN_KEYS[dimension]
        lookup_df = tables[dimension].select(col(primary_key).alias(fact_key), *columns)
        lookups.append(Lookup(lookup_df, [fact_key]))
    return join_lookups(facts, *lookups, row_id="trip_id")


def read_enriched_facts(
    tables: Tables, *attributes: str, where: Column | None = None
) -> DataFrame:
    """Return the stored facts matching ``where``, enriched with the named ``ATTRIBUTES``."""
    facts = tables["trips_fact"]
    return with_attributes(
        facts if where is None else facts.where(where), tables, *attributes
    )


def read_resolved_facts(
    tables: Tables, *attributes: str, where: Column | None = None
) -> DataFrame:
    """Like ``read_enriched_facts``, but drop facts where any requested attribute is null."""
    return read_enriched_facts(tables, *attributes, where=where).where(
        all_not_null(*attributes)
    )


def prune_to_months(
    tables: Tables, months: Collection[Month], datetimes: DataFrame | None = None
) -> Tables:
    """Return the given load months' facts and dimensions, at a cost independent of history size.

    The datetime dimension grows with every load. Unless ``datetimes`` is given, it is filtered to a
    few ranges covering the keys these facts reference, which lets the scan skip the rest.
    """
    facts = tables["trips_fact"].where(in_months(months))
    if datetimes is None:
        datetimes = tables["datetime_dim"].where(_datetime_key_range_filter(facts))
    small_dimensions = {
        name: tables[name] for name in FOREIGN_KEYS if name != "datetime_dim"
    }
    return {**small_dimensions, "trips_fact": facts, "datetime_dim": datetimes}


def _datetime_key_range_filter(facts: DataFrame) -> Column:
    key, foreign_keys = FOREIGN_KEYS["datetime_dim"]
    referenced_keys = facts.select(explode(array(*foreign_keys)).alias(key)).dropna()
    min_key, max_key = referenced_keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = floor(col(key) / ((max_key - min_key) / _KEY_RANGES + 1))
    ranges = referenced_keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return any_of(col(key).between(lower, upper) for _, lower, upper in ranges)
