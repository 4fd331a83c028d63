"""Parse and serialize CSV stored in a string column, one file per row.

Spark's CSV reader applies one header to all files. Sheets and snapshots each have their own header, so
they are parsed with built-in functions instead.

Format: records end in LF or CRLF, and empty lines and a byte order mark are skipped. A leading quote starts
a quoted cell, ``""`` inside it is an escaped quote, and an unclosed quote runs to the end of the file. Cells
are not trimmed. Short records are padded with nulls; cells beyond the header are not mapped to a column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    forall,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    locate,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from farebox.functions.arrays import constant_array
from farebox.functions.text import matches_regex
from farebox.operators.columns import UNNAMED_PREFIX, evaluate_once
from farebox.operators.layout import Layout, array_as_columns

# Strings that spreadsheet and dataframe tools write for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# All quantifiers are possessive: matching takes linear time and constant stack space for any record length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"?+'
RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_CELL = rf",((?:{_QUOTED})?+[^,]*+)"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark, if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text starting at a record boundary ends inside a quoted cell."""
    return text.rlike(rf'\A(?:[^"]++|(?<![^,\n])"{_INSIDE_QUOTES}"|(?<=[^,\n])")*+"')


def null_if_token(cell: Column) -> Column:
    """Replace a cell with null if it exactly matches one of ``NULL_TOKENS``."""
    return when(~cell.isin(*NULL_TOKENS), cell)


def _unquote(cell: Column) -> Column:
    content, suffix = (
        regexp_extract(cell, rf'(?s)"({_INSIDE_QUOTES})"?(.*)', group)
        for group in (1, 2)
    )
    return (
        when(~cell.startswith('"'), cell)
        .when(
            locate('"', cell, 2) == length(cell), substr(cell, lit(2), length(cell) - 2)
        )
        .otherwise(concat(replace(content, lit('""'), lit('"')), suffix))
    )


def split_record(line: Column) -> Column:
    """Split a record into an array of unquoted cells."""
    unquoted_cells = transform(
        regexp_extract_all(concat(lit(","), line), lit(_CELL), 1), _unquote
    )
    return when(line.contains('"'), unquoted_cells).otherwise(split(line, ","))


def with_normalized_header(files_df: DataFrame) -> DataFrame:
    """Add ``header``, containing the names in ``raw_header`` trimmed and made unique.

    A blank name at position N becomes ``Unnamed: N``. Duplicate names get the suffixes ``.1``, ``.2`` and so on,
    skipping names already in the header: ``a,a,a.1`` gives ``a``, ``a.2`` and ``a.1``.
    """
    trimmed_header, unique_header = _header_normalization_expressions()
    return evaluate_once(
        evaluate_once(files_df, header=trimmed_header), header=unique_header
    )


# Cached because building these expressions takes a thousand JVM calls, which a stream would repeat in every batch.
@cache
def _header_normalization_expressions() -> tuple[Column, Column]:
    def normalize_name(raw_name: Column, position: Column) -> Column:
        name = regexp_replace(raw_name, r"(?U)\A\s++|\s++\z", "")
        return when(
            name == "", format_string(f"{UNNAMED_PREFIX} %d", position)
        ).otherwise(name)

    def deduplicate_name(name: Column, position: Column) -> Column:
        prior_count = position - size(
            array_remove(F.slice("header", 1, position), name)
        )
        candidates = transform("header", lambda _, i: concat_ws(".", name, i + 1))
        return when(prior_count == 0, name).otherwise(
            element_at(array_except(candidates, "header"), prior_count)
        )

    has_duplicates = size(array_distinct("header")) < size("header")
    unique_header = when(
        has_duplicates, transform("header", deduplicate_name)
    ).otherwise(col("header"))
    return transform("raw_header", normalize_name), unique_header


@cache
def _parsing_expressions() -> tuple[Column, Column, Column]:
    """Build expressions for the header line of ``csv_text``, its cells (from ``_line``), and the data records."""
    text = strip_byte_order_mark(col("csv_text"))
    line = col("_line")
    records = transform(
        F.filter(
            regexp_extract_all(text, lit(RECORD), 0), lambda _, position: position > 0
        ),
        lambda record: transform(split_record(record), null_if_token),
    )
    return (
        regexp_extract(text, RECORD, 0),
        when(line != "", split_record(line)).otherwise(array()),
        records,
    )


def parse_headers(files_df: DataFrame) -> DataFrame:
    """Add ``raw_header`` and ``header`` from the first record of ``csv_text``. Both are empty for an empty file."""
    line, cells, _ = _parsing_expressions()
    return with_normalized_header(
        evaluate_once(files_df, _line=line)
        .withColumn("raw_header", cells)
        .drop("_line")
    )


def parse_csv(files_df: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``raw_header``, ``header`` and ``records``, an array of arrays of cells."""
    return evaluate_once(
        parse_headers(files_df), records=_parsing_expressions()[2]
    ).drop("csv_text")


def count_records(text: Column) -> Column:
    """Count the ``records`` that ``parse_csv`` would return, without splitting them into cells."""
    return greatest(regexp_count(strip_byte_order_mark(text), lit(RECORD)) - 1, lit(0))


def explode_csv_columns(parsed_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per file and column: ``keep_cols``, ``position``, ``raw_name``, ``column_name`` and ``cells``."""

    def build_column_struct(name: Column, position: Column) -> Column:
        return struct(
            position.alias("position"),
            get("raw_header", position).alias("raw_name"),
            name.alias("column_name"),
            transform("records", lambda record: get(record, position)).alias("cells"),
        )

    return parsed_df.select(
        *keep_cols, inline(transform("header", build_column_struct))
    )


def explode_csv_records(
    parsed_df: DataFrame,
    keep_cols: Sequence[str],
    layout: Layout,
    place: str | None = None,
) -> DataFrame:
    """Return one row per record: ``keep_cols``, then the layout's columns, matched by name to each file's header.

    If set, ``place`` names an extra column holding the record's zero-based index within its ``parsed_df`` row.
    """
    positions = transform(
        constant_array(layout),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    aligned = transform(
        "records", lambda record: transform("_positions", lambda i: get(record, i))
    )
    df = evaluate_once(parsed_df, _positions=positions).select(
        *keep_cols, posexplode(aligned).alias("_place", "_cells")
    )
    return df.selectExpr(
        *keep_cols,
        *array_as_columns("_cells", layout),
        *([f"_place AS {place}"] if place else []),
    )


def build_type_checks(cell: Column) -> dict[str, Column]:
    """Build a predicate per non-string type that checks whether a cell is valid for it, in order of precedence.

    Only double accepts nulls, so an integer column with a missing value is inferred as double.
    """
    is_integer = (
        matches_regex(cell, " *+[+-]?[0-9]++ *+") & cell.try_cast("bigint").isNotNull()
    )
    is_numeric = matches_regex(
        cell, r" *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+"
    )
    return {
        "bigint": cell.isNotNull() & is_integer,
        "double": cell.isNull() | is_numeric,
        "boolean": cell.isNotNull() & matches_regex(cell, "(?i)true|false"),
    }


def infer_type(cells: Column) -> Column:
    """Return the name of the first type that is valid for every cell in the array."""

    def match_type(dtype: str) -> Column:
        return when(forall(cells, lambda cell: build_type_checks(cell)[dtype]), dtype)

    return coalesce(
        match_type("bigint"), match_type("double"), match_type("boolean"), lit("string")
    )


def common_type(types: Column) -> Column:
    """Aggregate the types inferred for parts of a column into one common type, ignoring nulls."""
    distinct_types = sort_array(collect_set(types))
    widened_type = when(
        distinct_types == lit(["bigint", "double"]), "double"
    ).otherwise("string")
    return when(size(distinct_types) > 1, widened_type).otherwise(
        get(distinct_types, 0)
    )


def to_csv_line(cells: Column) -> Column:
    """Serialize an array of cells as one CSV record, without a line terminator."""

    def quote_if_needed(cell: Column) -> Column:
        quoted_cell = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(f'[",\r\n{BYTE_ORDER_MARK}]'), quoted_cell).otherwise(
            cell
        )

    # Quote a single empty cell, or the record would be an empty line, which readers skip.
    is_blank = (size(cells) <= 1) & (array_join(cells, "") == "")
    return when(is_blank, '""').otherwise(
        array_join(transform(cells, quote_if_needed), ",", "")
    )
