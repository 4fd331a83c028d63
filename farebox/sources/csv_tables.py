"""Combine parsed CSV files with different headers into one table, inferring the schema across all files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, exists, isnotnull, size, when
from pyspark.sql.types import StructField, StructType

from farebox.operators.columns import UNNAMED_PREFIX, quoted
from farebox.operators.layout import Layout
from farebox.sources.csv_text import (
    common_type,
    explode_csv_columns,
    explode_csv_records,
    infer_type,
)

# Column metadata key that stores the source CSV header.
HEADER_KEY = "header"

_NULLABLE_TYPE_PROMOTIONS = {"bigint": "double", "boolean": "string", None: "double"}


def infer_column_types(parsed_df: DataFrame) -> dict[str, str]:
    """Infer a type for each header across all files, excluding unnamed columns that are entirely null.

    A column missing from a file is treated as null for that file's records.
    """
    cell_count = size("cells")
    column_stats = (
        explode_csv_columns(parsed_df, [])
        .groupBy("column_name")
        .agg(
            common_type(when(cell_count > 0, infer_type(col("cells")))).alias("dtype"),
            bool_or(exists("cells", isnotnull)).alias("filled"),
            F.sum(cell_count).alias("cells"),
            F.sum(when(col("position") == 0, cell_count).otherwise(0)).alias(
                "first_cells"
            ),
        )
        .collect()
    )
    total_records = sum(stats.first_cells for stats in column_stats)
    return {
        name: (
            dtype
            if dtype and total_cells == total_records
            else _NULLABLE_TYPE_PROMOTIONS.get(dtype, dtype)
        )
        for name, dtype, has_values, total_cells, _ in column_stats
        if has_values or not name.startswith(UNNAMED_PREFIX)
    }


def build_typed_table(
    parsed_df: DataFrame,
    keep_cols: Sequence[str],
    layout: Layout,
    types: Mapping[str, str],
) -> DataFrame:
    """Select ``keep_cols`` and cast the layout columns found in ``types``, storing source headers as metadata."""
    typed_layout = {header: name for header, name in layout.items() if header in types}
    casts = [
        f"CAST({quoted(name)} AS {types[header]}) AS {quoted(name)}"
        for header, name in typed_layout.items()
    ]
    typed_df = explode_csv_records(parsed_df, keep_cols, typed_layout).selectExpr(
        *keep_cols, *casts
    )
    metadata = {name: {HEADER_KEY: header} for header, name in typed_layout.items()}
    fields = [
        StructField(field.name, field.dataType, metadata=metadata.get(field.name))
        for field in typed_df.schema
    ]
    return typed_df.to(StructType(fields))


def get_source_headers(df: DataFrame) -> dict[str, str]:
    """Map the columns of a stored ``build_typed_table`` result to their source CSV headers."""
    return {
        field.name: field.metadata[HEADER_KEY]
        for field in df.schema
        if HEADER_KEY in field.metadata
    }
