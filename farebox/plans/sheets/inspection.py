"""Profile and validate sheets before loading. Each sheet is validated independently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    expr,
    forall,
    get,
    isnull,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from farebox.functions.numbers import drop_trailing_zeros, is_plain_number
from farebox.operators.columns import UNNAMED_PREFIX, evaluate_once
from farebox.operators.joins import lookup_join
from farebox.operators.partitioning import broadcast_if_small
from farebox.plans.warehouse.master import REQUIRED_HEADERS
from farebox.sinks.scratch import materialize
from farebox.sources.csv_parts import parse_in_parts
from farebox.sources.csv_text import common_type, explode_csv_columns, infer_type

FILE_COLUMNS = ("file_id", "file_name")


def validate_parts(parts: DataFrame) -> DataFrame:
    """Add the ``missing`` headers, an ``overlong_records`` count and an ``accepted`` flag to each parsed part."""
    return evaluate_once(
        parts,
        missing=array_except(lit(sorted(REQUIRED_HEADERS)), "header"),
        overlong_records=size(
            F.filter("records", lambda record: size(record) > size("header"))
        ),
    ).withColumn("accepted", expr("size(missing) = 0 AND overlong_records = 0"))


def validate_sheets(
    files: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Parse the files once and materialize the validated parts, with a ``numeric`` flag for each column.

    A file is accepted, or a column flagged numeric, only if the check passes in every part of the file.
    """

    def is_numeric(_: Column, position: Column) -> Column:
        return forall(
            "records",
            lambda record: coalesce(is_plain_number(get(record, position)), lit(True)),
        )

    validated = validate_parts(parse_in_parts(files.select(*FILE_COLUMNS, "csv_text")))
    parts = store(validated.withColumn("numeric", transform("header", is_numeric)))
    split_files = parts.filter("cut_no = 1").select("file_id")
    if split_files.isEmpty():
        return parts

    # Aggregate flags without the records and join back by part, to avoid shuffling a whole file into one task.
    part_flags = lookup_join(
        parts.drop("records"), split_files, ["file_id"], "left_semi"
    )
    numeric_masks = collect_set("numeric")
    all_numeric = aggregate(
        numeric_masks,
        numeric_masks[0],
        lambda acc, mask: zip_with(acc, mask, lambda x, y: x & y),
    )
    file_flags = part_flags.groupBy("file_id").agg(
        bool_and("accepted").alias("_accepted"), all_numeric.alias("_numeric")
    )
    file_flags_by_part = store(
        lookup_join(part_flags.select("file_id", "cut_no"), file_flags, ["file_id"])
    )
    overrides = {name: coalesce(f"_{name}", name) for name in ("accepted", "numeric")}
    joined = parts.join(
        broadcast_if_small(file_flags_by_part), ["file_id", "cut_no"], "left"
    )
    return joined.withColumns(overrides).drop("_accepted", "_numeric")


def normalize_numeric_cells(sheets: DataFrame) -> DataFrame:
    """Strip trailing decimal zeros in a validated file's all-numeric columns, so ``40.0`` becomes ``40``.

    This is needed because counts are later parsed from their digits alone. A column that also contains values
    such as ``1,200`` is treated as text and left unchanged.
    """

    def normalize_cell(cell: Column, position: Column) -> Column:
        return when(get("numeric", position), drop_trailing_zeros(cell)).otherwise(cell)

    return evaluate_once(
        sheets,
        records=transform("records", lambda record: transform(record, normalize_cell)),
    )


def summarize_validation(sheets: DataFrame) -> DataFrame:
    """Aggregate validated parts to one row per sheet, with its ``accepted`` flag and any rejection reasons."""
    missing_cols = [
        array_join("missing", ", ").alias("missing_columns"),
        size("missing").alias("missing_count"),
    ]
    return sheets.groupBy(*FILE_COLUMNS, *missing_cols).agg(
        F.sum(size("records")).alias("records"),
        F.sum("overlong_records").alias("overlong_records"),
        bool_and("accepted").alias("accepted"),
    )


def report_header_changes(files: DataFrame) -> DataFrame:
    """Report the raw and normalized name of each column in each file, and whether the column is dropped."""
    columns = explode_csv_columns(
        parse_in_parts(files.select("file_id", "csv_text")), ["file_id"]
    )
    counts = columns.groupBy("file_id", "position", "raw_name", "column_name").agg(
        F.sum(size(array_compact("cells"))).alias("filled_cells")
    )
    return counts.withColumn(
        "dropped",
        col("column_name").startswith(UNNAMED_PREFIX) & (col("filled_cells") == 0),
    )


def profile_column_types(files: DataFrame) -> DataFrame:
    """Report the null count and inferred type of each column in each file that has records."""
    columns = explode_csv_columns(
        parse_in_parts(files.select("file_id", "csv_text")).filter("size(records) > 0"),
        ["file_id"],
    )
    return columns.groupBy("file_id", "position", "column_name").agg(
        F.sum(size(F.filter("cells", isnull))).alias("null_cells"),
        common_type(infer_type(col("cells"))).alias("inferred_type"),
    )
