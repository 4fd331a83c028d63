"""Schema discovery and column naming for tables whose field names are only known from the data."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, map_keys, transform, try_element_at

from farebox.functions.arrays import constant_array
from farebox.operators.columns import evaluate_once, quoted

# Maps each field name to its column name.
Layout = Mapping[str, str]

_DIGEST_SUFFIX = r".*_[0-9a-f]{8}"


def identity_layout(names: Iterable[str]) -> Layout:
    """Map each field to a column of the same name."""
    return {name: name for name in names}


def discover_fields(df: DataFrame, names: Column) -> list[str]:
    """Collect the distinct field names in an array column."""
    return [name for (name,) in df.select(explode(names)).distinct().collect()]


def storage_names(
    names: Iterable[str], taken: Iterable[str] = (), reserved: str = ""
) -> Layout:
    """Map free-form names to unique snake_case column names that are valid in any catalog.

    A name that is already ``taken``, or that matches the regex ``reserved``, gets a numeric suffix.
    """
    used_names, layout = set(taken), {}
    normalized = {name: _normalize_name(name) for name in names}
    for name in sorted(normalized, key=lambda name: (name != normalized[name], name)):
        candidate, suffix = normalized[name], 1
        while candidate in used_names or re.fullmatch(reserved, candidate):
            suffix += 1
            candidate = f"{normalized[name]}_{suffix}"
        used_names.add(candidate)
        layout[name] = candidate
    return dict(sorted(layout.items()))


def lasting_storage_names(
    names: Iterable[str], taken: Iterable[str] = (), reserved: str = ""
) -> Layout:
    """Like ``storage_names``, but stable across batches: each name is mapped independently of the others.

    A name that cannot be used as is gets a hash of the original name as a suffix.
    """
    used = set(taken)

    def to_column_name(name: str) -> str:
        if (
            name == _normalize_name(name)
            and name not in used
            and not re.fullmatch(f"{reserved}|{_DIGEST_SUFFIX}", name)
        ):
            return name
        return (
            f"{_normalize_name(name)}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
        )

    return {name: to_column_name(name) for name in sorted(names)}


def build_layout(
    discovered: Iterable[str], expected: Sequence[str], taken: Iterable[str]
) -> Layout:
    """Build a layout of all ``expected`` fields, present or not, followed by any other ``discovered`` fields."""
    return {
        **identity_layout(expected),
        **storage_names(set(discovered).difference(expected), [*taken, *expected]),
    }


def records_to_table(records: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Flatten the map column ``fields`` into one column per key. Missing keys become null."""
    if layout is None:
        layout = storage_names(
            discover_fields(records, map_keys("fields")), records.columns
        )
    values = transform(
        constant_array(layout), lambda key: try_element_at("fields", key)
    )
    return (
        evaluate_once(records, fields=values)
        .selectExpr("*", *array_as_columns("fields", layout))
        .drop("fields")
    )


def array_as_columns(array_col: str, layout: Layout) -> list[str]:
    """Return SQL expressions that expand an array into columns. The elements must be in layout order."""
    return [
        f"{array_col}[{index}] AS {quoted(name)}"
        for index, name in enumerate(layout.values())
    ]


def _normalize_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_") or "field"
