"""Column expressions for cleaning, matching and labelling text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    substring,
    trim,
    upper,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Trim spaces (not tabs or non-breaking spaces) and convert to uppercase using full Unicode case mapping."""
    return upper(trim(text))


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def fill_blank(text: Column | str, default: str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return coalesce(blank_to_null(text), lit(default))


def prefix_code(text: Column | str, length: int = 1) -> Column:
    """Return the first ``length`` characters for use as a code."""
    return substring(text, 1, length)


def keep_chars(text: Column | str, allowed_chars: str) -> Column:
    """Remove all characters not in ``allowed_chars``, a regex character class without the brackets."""
    return regexp_replace(text, f"[^{allowed_chars}]+", "")


def matches_regex(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike with ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def match_priority(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Return a sort key that is 0 if the LIKE pattern matches and 1 otherwise, including for nulls."""
    is_match = text.ilike(pattern) if ignore_case else text.like(pattern)
    return when(is_match, 0).otherwise(1)


def label_by_pattern(text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label of the last matching LIKE pattern, or null if none matches."""
    label = lit(None).cast("string")
    for pattern, value in labels.items():
        label = when(text.like(pattern), value).otherwise(label)
    return label
