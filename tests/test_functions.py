"""Table-driven tests for the column expressions."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat_ws, lit, struct

from farebox.functions import arrays, numbers, periods, text
from farebox.functions.numbers import NumberFormat

AMOUNT = NumberFormat.decimal(10, 2)
MILES = NumberFormat.integer(True)
RIDERS = NumberFormat.integer(False)

# Each case is an input cell followed by its expected result as an amount, miles, riders and a service-area measure.
PARSE_CASES = [
    (None, None, None, None, None),
    ("", None, None, None, None),
    ("none", None, None, None, None),
    ("１２０", None, None, None, None),
    ("1,200", "1200.00", "1200", "1200", "1200"),
    ("1,200*", "1200.00", "1200", "1200", "1200"),
    ("$1,234.50", "1234.50", "123450", "123450", "1234.5"),
    ("($20.00)", "20.00", "2000", "2000", "20"),
    ("-1.005", "-1.01", "-1005", "-1005", "-1.005"),
    (".5", "0.50", "5", "5", "0.5"),
    ("12.", "12.00", "12", "12", None),
    ("+5", "5.00", "5", "5", "5"),
    ("1e3", "13.00", "13", "13", "13"),
    ("5+", "malformed", "malformed", "5", None),
    ("1.2.3", "malformed", "123", "123", None),
    ("-", "malformed", "malformed", "malformed", None),
    ("10-20", "malformed", "malformed", "malformed", None),
    ("99999999.995", "overflow", "99999999995", "99999999995", "99999999.995"),
    (str(2**63), "overflow", "overflow", "overflow", str(2**63)),
    (str(-(2**63)), "overflow", str(-(2**63)), str(-(2**63)), str(-(2**63))),
]


def evaluate(spark, values, dtype, expression):
    df = spark.createDataFrame([(value,) for value in values], f"cell {dtype}")
    return [row[0] for row in df.select(expression(col("cell"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_formats(spark, settings, ansi):
    def parse_all_formats(cell):
        formatted = [
            concat_ws("", fmt.parse(cell), fmt.fault(cell))
            for fmt in (AMOUNT, MILES, RIDERS)
        ]
        measure = numbers.parse_numeric_or_null(
            text.keep_chars(cell, numbers.DECIMAL_CHARS)
        )
        return struct(
            cell,
            *map(text.blank_to_null, formatted),
            numbers.to_plain_text(measure, "decimal(38,10)"),
        )

    settings("spark.sql.ansi.enabled", ansi)
    assert (
        evaluate(spark, [row[0] for row in PARSE_CASES], "string", parse_all_formats)
        == PARSE_CASES
    )


@pytest.mark.parametrize("cell", ["-", "10-20", "123456789"])
def test_strict_parsing_raises(spark, cell):
    with pytest.raises(Exception, match=rf"Not a valid decimal\(10,2\): {cell}"):
        evaluate(
            spark,
            [cell],
            "string",
            lambda column: AMOUNT.parse(column, on_error="fail"),
        )


def test_strict_parsing_allows_blanks(spark):
    assert evaluate(
        spark, ["none", None, "7"], "string", lambda c: RIDERS.parse(c, on_error="fail")
    ) == [None, None, 7]


def test_doubles_are_parsed_from_plain_decimal_notation(spark):
    cells = [
        1234.0,
        12345678.0,
        12.5,
        4e-7,
        2.82879384806159e17,
        2e23,
        float("nan"),
        float("-inf"),
    ]
    expected_strings = [
        "1234",
        "12345678",
        "12.5",
        "0.0000004",
        "282879384806159000",
        "2" + "0" * 23,
    ]
    assert (
        evaluate(
            spark,
            cells[:6],
            "double",
            lambda cell: numbers.to_plain_text(cell, "double"),
        )
        == expected_strings
    )
    expected_riders = [1234, 12345678, 125, 4, 282879384806159000, None, None, None]
    assert (
        evaluate(spark, cells, "double", lambda cell: RIDERS.parse(cell, "double"))
        == expected_riders
    )
    assert evaluate(
        spark, [1.005], "double", lambda cell: AMOUNT.parse(cell, "double")
    ) == [Decimal("1.01")]


def test_keys_round_half_to_even(spark):
    assert evaluate(
        spark,
        [6.5, 7.5, 1e30],
        "double",
        lambda cell: numbers.to_int_key(cell, "double"),
    ) == [6, 8, None]
    strings = ["007", " 6.50 ", "6.501", "A1", "7\n"]
    assert evaluate(spark, strings, "string", numbers.to_int_key) == [
        7,
        6,
        7,
        None,
        None,
    ]


def test_format_currency(spark):
    amounts = [Decimal("1234.5"), Decimal("0.5"), Decimal("-1234.5"), None]
    formatted = evaluate(spark, amounts, "decimal(14,2)", numbers.format_currency)
    assert formatted == ["$1,234.50", "$0.50", "$-1,234.50", None]


def test_safe_ratio_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(
        spark, [4, 0, None], "int", lambda cell: numbers.safe_ratio(lit(1), cell)
    ) == [0.25, None, None]


def test_normalize_text_trims_only_spaces(spark):
    normalized = evaluate(
        spark, [" straße ", "\té", "  ", None], "string", text.normalize_text
    )
    assert normalized == ["STRASSE", "\tÉ", "", None]


def test_label_by_pattern_uses_last_match(spark):
    labels = {"%O": "first", "%DO": "last"}
    labelled = evaluate(
        spark,
        ["XDO", "GO", "do", None],
        "string",
        lambda cell: text.label_by_pattern(cell, labels),
    )
    assert labelled == ["last", "first", None, None]


def test_parse_period_and_month_range(spark):
    parsed = evaluate(
        spark,
        ["01/2022", "13/2024"],
        "string",
        lambda cell: struct(*periods.parse_period(cell)),
    )
    assert parsed == [(1, 2022), (13, 2024)]
    assert periods.month_range((2024, 11), 3) == [(2024, 11), (2024, 12), (2025, 1)]


def test_timestamps_use_local_time_and_truncate_to_seconds(spark):
    ts = periods.utc_literal(datetime(2026, 6, 20, 12, 48, 44, 999999, UTC))
    assert (
        spark.range(1)
        .select(periods.format_local_timestamp(ts, "America/Chicago"))
        .first()[0]
        == "20260620_074844"
    )


def test_array_median(spark):
    values = [[3, None, 1, 2], [4, 1, 2, 9], [None], []]
    assert evaluate(spark, values, "array<bigint>", arrays.array_median) == [
        2.0,
        3.0,
        None,
        None,
    ]
