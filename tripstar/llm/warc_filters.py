"""Evaluate Spark's pushed-down filters against parsed WARC record headers."""

import operator
from collections.abc import Collection, Mapping

from pyspark.sql import datasource as source

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_OTHER_FILTERS = (source.In, source.EqualNullSafe, source.IsNull, source.IsNotNull)


def is_supported_filter(condition: source.Filter, columns: Collection[str]) -> bool:
    if isinstance(condition, source.Not):
        return is_supported_filter(condition.child, columns)
    is_supported_type = isinstance(condition, (*_COMPARISONS, *_OTHER_FILTERS))
    return (
        is_supported_type
        and len(condition.attribute) == 1
        and condition.attribute[0] in columns
    )


def evaluate_filter(condition: source.Filter, row: Mapping[str, object]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning ``None`` for unknown."""
    if isinstance(condition, source.Not):
        child_result = evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    match condition:
        case source.IsNull():
            return value is None
        case source.IsNotNull():
            return value is not None
        case source.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case source.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return _COMPARISONS[type(condition)](value, condition.value)
