"""Array literals and aggregates over small arrays, such as an agency's monthly values. Aggregates ignore nulls."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    from_json,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
)


def constant_array(values: Iterable[object], element_type: str = "string") -> Column:
    """Build an array literal. Unlike ``lit``, it is typed even when empty and avoids a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_at(
    values: Iterable[object], index: Column | str, element_type: str = "string"
) -> Column:
    """Return the element of an array literal at a zero-based index."""
    return get(constant_array(values, element_type), index)


def array_count(values: Column | str) -> Column:
    """Count the non-null elements."""
    return size(array_compact(values))


def array_sum(values: Column | str) -> Column:
    """Return the sum of the non-null elements as a double, or 0 if there are none."""
    return aggregate(array_compact(values), lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return try_divide(array_sum(values), array_count(values))


def array_median(values: Column | str) -> Column:
    """Return the median as a double (the mean of the middle two for even counts), or null if there are no values."""

    def compute_median(sorted_values: Column) -> Column:
        lower, upper = (
            get(sorted_values, shiftright(size(sorted_values) - offset, 1))
            for offset in (1, 0)
        )
        return (lower.cast("double") + upper) / 2

    # Bind the sorted array to a lambda variable so it is sorted once instead of once per reference.
    return transform(array(sort_array(array_compact(values))), compute_median)[0]
