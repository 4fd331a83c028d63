"""Load curated sheets into the master table."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, size, transform

from farebox.functions.periods import MONTH_HEADER_PATTERN
from farebox.operators.columns import (
    MissingColumnsError,
    drop_empty_unnamed,
    require_columns,
    trim_headers,
)
from farebox.operators.layout import Layout, storage_names
from farebox.plans.sheets.inspection import (
    FILE_COLUMNS,
    validate_parts,
    normalize_numeric_cells,
    validate_sheets,
    summarize_validation,
)
from farebox.plans.warehouse.master import MASTER_TABLE, MONTH_COLUMN, REQUIRED_HEADERS
from farebox.sinks.database import Database, StoredTable
from farebox.sinks.scratch import materialize
from farebox.sources.csv_files import OverlongRecordsError, list_files, read_csv
from farebox.sources.csv_pieces import align_chunks_to_records
from farebox.sources.csv_tables import infer_column_types, build_typed_table
from farebox.sources.csv_text import explode_csv_records, parse_csv

log = logging.getLogger(__name__)

REJECTED_TABLE = "rejected_sheets"


class NothingToLoadError(ValueError):
    """Raised when a load would overwrite the master with an empty table."""


@dataclass(frozen=True)
class LoadedMaster:
    """The result of a load: the new master, the rejected files with their reasons, and the parsed files."""

    master: StoredTable
    rejected: StoredTable
    sheets: DataFrame

    def as_written(self) -> DataFrame:
        """Return each loaded record's ``file_id``, required cells as raw strings, and ``extra_cells`` count."""
        accepted = self.sheets.filter("accepted")
        with_counts = accepted.withColumn(
            "filled", transform("records", lambda record: size(array_compact(record)))
        )
        records = explode_csv_records(
            with_counts, ["file_id", "filled"], REQUIRED_HEADERS, place="place"
        )
        required_count_sql = " + ".join(
            f"int({name} IS NOT NULL)" for name in REQUIRED_HEADERS.values()
        )
        return records.selectExpr(
            "file_id",
            *REQUIRED_HEADERS.values(),
            f"filled[place] - ({required_count_sql}) AS extra_cells",
        )


def map_headers_to_master_columns(
    headers: Collection[str], name_others: Callable[..., Layout] = storage_names
) -> Layout:
    """Map sheet headers to master column names: required columns, then months in date order, then the rest."""
    month_headers = sorted(
        (header for header in headers if re.fullmatch(MONTH_HEADER_PATTERN, header)),
        key=lambda header: (
            [int(part) for part in reversed(header.split("/"))],
            header,
        ),
    )
    known_cols = {
        **REQUIRED_HEADERS,
        **{header: "m_" + header.replace("/", "_") for header in month_headers},
    }
    extra_cols = name_others(
        set(headers).difference(known_cols),
        [*FILE_COLUMNS, *known_cols.values()],
        MONTH_COLUMN,
    )
    return {**known_cols, **extra_cols}


def conform_to_master(sheet: DataFrame) -> DataFrame:
    """Rename a typed sheet's columns to match the master schema, raising if required headers are missing."""
    cleaned = drop_empty_unnamed(trim_headers(sheet))
    require_columns(cleaned, REQUIRED_HEADERS, "The sheet")
    return cleaned.toDF(
        *map(map_headers_to_master_columns(cleaned.columns).get, cleaned.columns)
    )


def build_master_rows(
    sheets: DataFrame, typed: bool, name_others: Callable[..., Layout] = storage_names
) -> DataFrame:
    """Combine the accepted sheets' records into one DataFrame with the union of their retained columns.

    If ``typed``, column types are inferred across all sheets. Numeric values in string columns are normalized.
    """
    accepted = sheets.filter("accepted")
    inferred_types = dict.fromkeys(REQUIRED_HEADERS, "string") | infer_column_types(
        accepted
    )
    types = inferred_types if typed else dict.fromkeys(inferred_types, "string")
    return build_typed_table(
        normalize_numeric_cells(accepted),
        FILE_COLUMNS,
        map_headers_to_master_columns(types, name_others),
        types,
    )


def get_rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets that failed validation, with their sorted missing headers and overlong record counts."""
    return summarize_validation(sheets).filter("NOT accepted").drop("accepted")


def load_master(
    spark: SparkSession,
    source: str | DataFrame,
    target: Database,
    typed: bool = True,
    allow_empty: bool = False,
) -> LoadedMaster:
    """Overwrite the master with sheets from a path or from a DataFrame with the ``master_files`` schema.

    A sheet with a missing required header or an overlong record is rejected entirely, without blocking the others.
    If no records remain, the existing master is kept and ``NothingToLoadError`` is raised unless ``allow_empty``.
    """
    if isinstance(source, str):
        source = list_files(spark, source).selectExpr(
            "xxhash64(path) AS file_id", "path AS file_name", "csv_text"
        )
    sheets = validate_sheets(source)
    staged = target.stage_all(
        **{
            MASTER_TABLE: build_master_rows(sheets, typed),
            REJECTED_TABLE: get_rejected_sheets(sheets),
        }
    )
    master = staged[MASTER_TABLE]
    rejected = staged[REJECTED_TABLE]
    target.publish(staged if master.row_count else {REJECTED_TABLE: rejected})
    if not master.row_count and not allow_empty:
        raise NothingToLoadError(
            f"No accepted sheet has a record; see {target.qualified(REJECTED_TABLE)}"
        )
    log.info("Loaded %d rows into %s", master.row_count, target.qualified(MASTER_TABLE))
    return LoadedMaster(master, rejected, sheets)


def load_master_from_chunks(
    chunks: DataFrame, target: Database, allow_empty: bool = False
) -> StoredTable:
    """Overwrite the master with a single sheet of any size, supplied as text chunks, inferring types.

    Chunks are parsed in parallel and cells may contain line breaks. Missing headers or overlong records raise an error.
    If the sheet is empty, the existing master is kept and ``NothingToLoadError`` is raised unless ``allow_empty``.
    """
    parts = materialize(validate_parts(parse_csv(align_chunks_to_records(chunks))))
    missing_headers, overlong_count = parts.agg(
        F.max("missing"), F.sum("overlong_records")
    ).first()
    if missing_headers:
        raise MissingColumnsError("The sheet", missing_headers)
    if overlong_count:
        raise OverlongRecordsError(
            f"{overlong_count} records have more cells than the header"
        )
    types = dict.fromkeys(REQUIRED_HEADERS, "string") | infer_column_types(parts)
    return _replace_master(
        build_typed_table(parts, [], map_headers_to_master_columns(types), types),
        target,
        allow_empty,
    )


def load_uniform_master(
    spark: SparkSession, path: str, target: Database, multi_line: bool = False
) -> StoredTable:
    """Overwrite the master with a single sheet of any size, or with files that share a header, inferring types.

    Files are split across tasks on read, unless ``multi_line`` is set to allow line breaks in cells.
    """
    return _replace_master(
        conform_to_master(read_csv(spark, path, multi_line)), target, allow_empty=False
    )


def _replace_master(df: DataFrame, target: Database, allow_empty: bool) -> StoredTable:
    staged = target.stage(MASTER_TABLE, df)
    if staged.row_count:
        target.publish({MASTER_TABLE: staged})
    elif not allow_empty:
        raise NothingToLoadError("The sheet has no record")
    log.info("Loaded %d rows into %s", staged.row_count, target.qualified(MASTER_TABLE))
    return staged
