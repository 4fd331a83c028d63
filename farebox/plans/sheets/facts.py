"""Extract monthly values and agency ids directly from validated sheets, without an intermediate wide table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    count,
    format_string,
    get,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from farebox.functions.numbers import to_int_key
from farebox.functions.periods import MONTH_HEADER_PATTERN, parse_period
from farebox.functions.text import matches_regex
from farebox.operators.columns import evaluate_once
from farebox.operators.joins import lookup_join
from farebox.plans.sheets.inspection import normalize_numeric_cells
from farebox.plans.warehouse.master import RIDERS_FORMAT
from farebox.sources.csv_text import explode_csv_records

_ID_HEADER = "NTD ID"


def month_headers() -> Column:
    """Return a parsed sheet's month columns as an array of (``position``, ``name``, ``month``, ``year``) structs."""

    def parse_month_header(name: Column, position: Column) -> Column:
        header_struct = struct(
            position.alias("position"), name.alias("name"), *parse_period(name)
        )
        return when(matches_regex(name, MONTH_HEADER_PATTERN), header_struct)

    return array_compact(transform("header", parse_month_header))


def extract_record_months(sheets: DataFrame) -> DataFrame:
    """Return one row per accepted record with its ``file_id``, ``raw_id``, ``agency_id`` and monthly ``cells``."""
    accepted = evaluate_once(
        normalize_numeric_cells(sheets.filter("accepted")),
        months=month_headers(),
        id_position=array_position("header", _ID_HEADER).cast("int") - 1,
    )

    def build_row(record: Column) -> Column:
        def extract_cell(header: Column) -> Column:
            return struct(
                header.month, header.year, get(record, header.position).alias("text")
            )

        cells = transform("months", extract_cell).cast(
            "array<struct<month:int, year:int, text:string>>"
        )
        return struct(get(record, "id_position").alias("raw_id"), cells.alias("cells"))

    records = accepted.select("file_id", inline(transform("records", build_row)))
    return records.withColumn("agency_id", to_int_key(col("raw_id")))


def build_monthly_fact(records: DataFrame) -> DataFrame:
    """Unpivot the output of ``extract_record_months`` to one row per record and month in its source sheet."""
    cells = records.select("file_id", "agency_id", inline("cells"))
    return cells.select(
        "file_id",
        "agency_id",
        "month",
        "year",
        RIDERS_FORMAT.parse(col("text")).alias("rider"),
    )


def find_unparseable_cells(records: DataFrame) -> DataFrame:
    """Find non-empty ids and monthly cells from ``extract_record_months`` that cannot be parsed as numbers."""
    cells = records.select("file_id", inline("cells")).select(
        "file_id",
        format_string("%d/%04d", "month", "year").alias("column_name"),
        col("text").alias("raw_value"),
        RIDERS_FORMAT.fault(col("text")).alias("reason"),
    )
    malformed_ids = records.filter("raw_id IS NOT NULL AND agency_id IS NULL").select(
        "file_id",
        lit(_ID_HEADER).alias("column_name"),
        col("raw_id").alias("raw_value"),
        lit("malformed").alias("reason"),
    )
    return cells.filter("reason IS NOT NULL").unionByName(malformed_ids)


def map_raw_agency_ids(sheets: DataFrame, stored_agencies: DataFrame) -> DataFrame:
    """Map each distinct raw id in the accepted sheets to its integer key and the matching stored agency."""
    raw_ids = explode_csv_records(
        sheets.filter("accepted"), [], {_ID_HEADER: "raw_id"}
    ).filter("raw_id IS NOT NULL")
    outcome = (
        when(isnull("agency_id"), "invalid")
        .when(col("raw_id").rlike(r"\.0*[1-9]"), "rounded")
        .otherwise("exact")
    )
    id_mapping = (
        raw_ids.groupBy("raw_id")
        .agg(count("*").alias("records"))
        .withColumn("agency_id", to_int_key(col("raw_id")))
        .withColumn("outcome", outcome)
    )
    agency_names = stored_agencies.selectExpr("agency_id", "agency AS stored_agency")
    return lookup_join(id_mapping, agency_names, ["agency_id"], "left").select(
        *id_mapping.columns, "stored_agency"
    )
