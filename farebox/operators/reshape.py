"""Unpivot wide tables into long format.

Sheets gain a column every month, so these helpers avoid building one expression per column. Columns of the
same type are packed into an array and processed by a single lambda, which keeps query plans and generated code
small at any width. Parsing after the unpivot would be several times slower, because the generated method
grows too large for the JVM to compile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, get, lit, posexplode, transform, when

from farebox.functions.arrays import constant_at
from farebox.functions.numbers import to_plain_text
from farebox.operators.columns import (
    array_of,
    columns_matching,
    evaluate_once,
    quoted,
    text_columns,
)

CellParser = Callable[[Column, str], Column]


def _map_cells(
    df: DataFrame,
    names: Sequence[str],
    convert: Callable[[Column, str, Column], Column],
) -> tuple[Column, list[str]]:
    """Return an array of ``convert(cell, dtype, index)`` results and the column names in array order."""
    dtypes = dict(df.dtypes)
    cols_by_type = defaultdict(list)
    for name in names:
        cols_by_type[dtypes[name]].append(name)
    col_order = [name for group in cols_by_type.values() for name in group]

    def convert_group(dtype: str) -> Column:
        group = cols_by_type[dtype]
        cells = array_of(group).cast(f"array<{dtype}>")
        offset = col_order.index(group[0]) if group else 0
        return transform(
            cells, lambda cell, index: convert(cell, dtype, offset + index)
        )

    return concat(*map(convert_group, list(cols_by_type) or ["string"])), col_order


def _parse_into_array(
    df: DataFrame, names: Sequence[str], parser: CellParser
) -> tuple[DataFrame, list[str]]:
    """Add the array column ``_parsed``, and return the DataFrame and the column names in array order."""
    parsed_values, col_order = _map_cells(
        df, names, lambda cell, dtype, _: parser(cell, dtype)
    )
    return evaluate_once(df, _parsed=parsed_values), col_order


def parse_columns(df: DataFrame, names: Sequence[str], parser: CellParser) -> DataFrame:
    """Replace each named column with ``parser(cell, dtype)``."""
    parsed_df, col_order = _parse_into_array(df, names, parser)
    exprs = {
        name: f"_parsed[{index}] AS {quoted(name)}"
        for index, name in enumerate(col_order)
    }
    return parsed_df.selectExpr(*[exprs.get(name, quoted(name)) for name in df.columns])


def unpivot_parsed(
    df: DataFrame,
    ids: Sequence[Column | str],
    names: Sequence[str],
    parser: CellParser,
    describe_error: CellParser | None = None,
) -> tuple[DataFrame, list[str]]:
    """Parse and unpivot columns of any type into the ID columns, a ``slot`` index and the parsed ``val``.

    ``describe_error`` is applied only to non-null cells that parse to null, and populates the ``fault`` column.
    Also returns the column names in slot order, for callers to look up with ``constant_at``.
    """
    parsed_df, col_order = _parse_into_array(df, names, parser)
    cells = posexplode("_parsed").alias("slot", "val")
    if describe_error is None:
        return parsed_df.select(*ids, cells), col_order

    def get_parse_error(cell: Column, dtype: str, index: Column) -> Column:
        return when(
            get("_parsed", index).isNull() & cell.isNotNull(),
            describe_error(cell, dtype),
        )

    checked_df = parsed_df.withColumn(
        "_faults", _map_cells(df, names, get_parse_error)[0]
    )
    return (
        checked_df.select("*", cells).select(
            *ids, "slot", "val", get("_faults", "slot").alias("fault")
        ),
        col_order,
    )


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[Column | str],
    names: Sequence[str],
    template: str = "{}",
) -> DataFrame:
    """Unpivot the named columns into the ID columns, ``column_name`` and ``val``, keeping nulls.

    The columns must have the same type after the SQL ``template`` is applied.
    """
    if not names:
        null_string = lit(None).cast("string")
        return df.select(
            *ids, null_string.alias("column_name"), null_string.alias("val")
        ).limit(0)
    long_df = df.select(
        *ids, posexplode(array_of(names, template)).alias("column_name", "val")
    )
    return long_df.withColumn("column_name", constant_at(names, "column_name"))


def unpivot_matching(
    df: DataFrame, ids: Sequence[Column | str], pattern: str
) -> DataFrame:
    """Unpivot the columns whose names match a regex, converting values of any type to plain text."""
    long_df, col_order = unpivot_parsed(
        df, ids, columns_matching(df, pattern), to_plain_text
    )
    return long_df.withColumn("slot", constant_at(col_order, "slot")).withColumnRenamed(
        "slot", "column_name"
    )


def melt_text_columns(df: DataFrame, ids: Sequence[Column | str] = ()) -> DataFrame:
    """Unpivot all text columns into the ID columns, ``column_name`` and ``val``, dropping nulls."""
    return unpivot_columns(df, ids, text_columns(df)).filter(col("val").isNotNull())
