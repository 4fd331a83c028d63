"""Numeric parsing and arithmetic for spreadsheet cells.

Cells can be strings, floats or integers, so the parsers take the cell's Spark type name (as in
``DataFrame.dtypes``). None of them depends on the session's ANSI setting.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    concat,
    format_number,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    replace,
    rint,
    rtrim,
    trim,
    try_divide,
    when,
)

from farebox.functions.text import keep_chars, matches_regex

INTEGER_TYPES = frozenset({"tinyint", "smallint", "int", "bigint"})
FLOAT_TYPES = frozenset({"float", "double"})

# Characters to keep when stripping formatting, as regex character classes without the brackets.
DECIMAL_CHARS = "0-9.+-"
SIGNED_INTEGER_CHARS = "0-9+-"
COUNT_CHARS = "0-9-"

# Numeric patterns, strictest first. All match "12.5", the last two match ".5", and only the last matches "12.".
PLAIN_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
MEASURE_PATTERN = r"[+-]?[0-9]*\.?[0-9]+"
WELL_FORMED_NUMBER_PATTERN = r"[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)"

# Number format with enough fractional digits for the smallest double.
_FULL_PRECISION_FORMAT = "0." + "#" * 340

OnError = Literal["null", "fail"]


def to_plain_text(cell: Column, cell_type: str = "string") -> Column:
    """Convert a cell to a string. Numbers use their shortest form, without an exponent or trailing ``.0``.

    A plain cast would render 12345678.0 as ``1.2345678E7``, which stripping turns into 123456787.
    """
    if cell_type == "float":
        return to_plain_text(cell.cast("string").cast("double"), "double")
    if cell_type.startswith("decimal"):
        return _format_full_precision(cell)
    if cell_type != "double":
        return cell.cast("string")
    integer_text = when(_is_exact_integer(cell), cell.try_cast("bigint").cast("string"))
    # Java 17 prints extra digits for some large doubles, so use the shortest representation that round-trips.
    candidates = [format_string(f"%.{precision}e", cell) for precision in (14, 15, 16)]
    shortest = coalesce(
        *[when(text.try_cast("double") == cell, text) for text in candidates]
    )
    large_number_text = when(
        F.abs(cell) >= 2.0**53, shortest.try_cast("decimal(38,0)").cast("string")
    )
    return coalesce(integer_text, large_number_text, _format_full_precision(cell))


def _is_exact_integer(value: Column) -> Column:
    """Check whether a double is an integer small enough to cast to bigint exactly."""
    return (value == rint(value)) & (F.abs(value) < 1e15)


def _format_full_precision(number: Column) -> Column:
    return call_function("format_number", number, lit(_FULL_PRECISION_FORMAT))


@dataclass(frozen=True)
class NumberFormat:
    """Parsing rules for formatted numbers: keep only ``chars``, then cast to ``target``."""

    chars: str
    target: str

    @classmethod
    def decimal(cls, precision: int, scale: int) -> NumberFormat:
        """Create a format for amounts like ``$1,234.50``, rounded half away from zero. ``($20.00)`` is positive."""
        return cls(DECIMAL_CHARS, f"decimal({precision},{scale})")

    @classmethod
    def integer(cls, keep_plus: bool) -> NumberFormat:
        """Create a format for counts like ``1,200``. Decimal points are stripped too, so ``12.5`` parses as 125."""
        return cls(SIGNED_INTEGER_CHARS if keep_plus else COUNT_CHARS, "bigint")

    @property
    def is_integer(self) -> bool:
        """Whether the target is an integer type."""
        return self.target in INTEGER_TYPES

    def takes_unchanged(self, cell_type: str) -> bool:
        """Check whether cells of this type can be cast directly, without parsing."""
        return self.is_integer and cell_type in INTEGER_TYPES

    def parse(
        self, cell: Column, cell_type: str = "string", on_error: OnError = "null"
    ) -> Column:
        """Parse a cell as a number. Cells that are empty after stripping are null; invalid ones follow ``on_error``."""
        if on_error not in ("null", "fail"):
            raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
        parsed = self._parse_or_null(cell, cell_type)
        if on_error == "null":
            return parsed
        message = concat(
            lit(f"Not a valid {self.target}: "), to_plain_text(cell, cell_type)
        )
        return coalesce(
            parsed, when(self._strip(cell, cell_type) != "", raise_error(message))
        )

    def fault(self, cell: Column, cell_type: str = "string") -> Column:
        """Return the cell's parse error (``malformed`` or ``overflow``), or null if there is none."""
        return when(
            self._parse_or_null(cell, cell_type).isNull(),
            self.reason_for_null(cell, cell_type),
        )

    def reason_for_null(self, cell: Column, cell_type: str = "string") -> Column:
        """Return the parse error, as in ``fault``, for a cell already known to parse to null."""
        stripped = self._strip(cell, cell_type)
        return when(
            matches_regex(stripped, WELL_FORMED_NUMBER_PATTERN), "overflow"
        ).when(stripped != "", "malformed")

    def _strip(self, cell: Column, cell_type: str) -> Column:
        return keep_chars(to_plain_text(cell, cell_type), self.chars)

    def _parse_or_null(self, cell: Column, cell_type: str) -> Column:
        if self.takes_unchanged(cell_type):
            return cell.cast(self.target)
        # A failed try_cast throws and catches an exception in the JVM, so only cast well-formed strings.
        stripped = self._strip(cell, cell_type)
        parsed = when(
            matches_regex(stripped, WELL_FORMED_NUMBER_PATTERN),
            stripped.try_cast(self.target),
        )
        # Fast path: nearly all counts are integral doubles or comma-grouped digits, which need no regex stripping.
        if self.is_integer and cell_type == "double":
            return when(_is_exact_integer(cell), cell.try_cast(self.target)).otherwise(
                parsed
            )
        if self.is_integer and cell_type == "string":
            starts_with_digit = (cell >= "0") & (cell < ":")
            fast_path_value = replace(cell, lit(",")).try_cast(self.target)
            return coalesce(
                when(starts_with_digit & ~cell.contains("."), fast_path_value), parsed
            )
        return parsed


def parse_numeric_or_null(
    stripped: Column, target_type: str = "decimal(38,10)"
) -> Column:
    """Cast stripped text to a number, or null if invalid. Accepts ``.5`` but not ``12.`` or ``10-20``."""
    return when(
        matches_regex(stripped, MEASURE_PATTERN), stripped.try_cast(target_type)
    )


def is_plain_number(text: Column) -> Column:
    """Check whether the text is digits with an optional sign and fraction, ignoring surrounding spaces."""
    return matches_regex(text, f" *+{PLAIN_NUMBER_PATTERN} *+")


def drop_trailing_zeros(text: Column) -> Column:
    """Strip trailing fractional zeros from a plain number: ``40.0`` becomes ``40``, ``1.50`` becomes ``1.5``."""
    trimmed = rtrim(rtrim(rtrim(text), lit("0")), lit("."))
    return when(text.contains("."), trimmed).otherwise(text)


def to_int_key(cell: Column, cell_type: str = "string") -> Column:
    """Convert an id to bigint, rounding half to even. Return null if it is not a plain number or overflows."""
    if cell_type in INTEGER_TYPES:
        return cell.cast("bigint")
    text = to_plain_text(cell, cell_type)
    # Past the first decimal place, rounding depends only on whether any digit is non-zero, so two places suffice.
    truncated = regexp_replace(trim(text), r"(?<=\.[0-9])0*+[1-9][0-9]*+", "1")
    return when(
        is_plain_number(text),
        bround(truncated.try_cast("decimal(30,2)")).try_cast("bigint"),
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    operands = [
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    ]
    return try_divide(*[value.cast("double") for value in operands])


def format_currency(amount: Column | str) -> Column:
    """Format an amount as ``$1,234.50`` or ``$-1,234.50``, preserving nulls."""
    return concat(lit("$"), format_number(amount, 2))
