"""Helpers for combining predicates and mapping values to labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, when

from tripstar.codes import UNKNOWN


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    return all_of(isnotnull(name) for name in columns)


def first_failed_rule(rules: Mapping[str, Column], otherwise: str) -> Column:
    """Return the name of the first rule that is false or null, or ``otherwise`` if all pass."""
    failures = (when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    return coalesce(*failures, lit(otherwise))


def decode(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, defaulting to 'Unknown'."""
    matches = (when(code == known_code, label) for known_code, label in labels.items())
    return coalesce(*matches, lit(UNKNOWN))


def or_unknown(name: str) -> Column:
    return coalesce(name, lit(UNKNOWN)).alias(name)
