"""Queries over the feed record log, which contains revised, duplicate and late-arriving reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    date_format,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    map_from_entries,
    struct,
    trunc,
    when,
)

from farebox.functions.periods import (
    YearMonth,
    month_from_index,
    year_from_index,
    month_index,
    month_start,
)
from farebox.functions.text import normalize_text
from farebox.operators.layout import records_to_table
from farebox.operators.ordering import BLOCK_COLUMN, with_running_totals, with_previous
from farebox.operators.profile import SKETCH_BITS
from farebox.operators.survivors import first_per_key
from farebox.plans.warehouse.master import SERVICE_KEY, state_label
from farebox.sinks.scratch import checkpoint

# Sort key for the versions of a report, from oldest to latest.
VERSION_ORDER = ("updated_at", "record_id")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest version of each report."""
    return first_per_key(records, ["report_id"], [desc(name) for name in VERSION_ORDER])


def _latest_records_with_period(records: DataFrame) -> DataFrame:
    valid_records = get_latest_records(records).filter(
        "ntd_id IS NOT NULL AND report_date IS NOT NULL"
    )
    return valid_records.withColumns(
        {"year": F.year("report_date"), "month": F.month("report_date")}
    )


def agency_month_totals(records: DataFrame) -> DataFrame:
    """Sum the current ``riders`` per ``agency_id``, ``year`` and ``month``, omitting all-null groups."""
    non_null = _latest_records_with_period(records).filter("riders IS NOT NULL")
    return non_null.groupBy(col("ntd_id").alias("agency_id"), "year", "month").agg(
        F.sum("riders").alias("riders")
    )


def service_month_totals(records: DataFrame) -> DataFrame:
    """Sum the current ``riders`` per service, ``year`` and ``month``. Totals may be null."""
    grouped = _latest_records_with_period(records).groupBy(
        *SERVICE_KEY, "year", "month"
    )
    return grouped.agg(F.sum("riders").alias("riders"))


def pivot_monthly_totals(
    totals: DataFrame, columns: Mapping[YearMonth, str]
) -> DataFrame:
    """Pivot ``service_month_totals`` to one column per given month, plus ``total_riders`` across all months."""
    by_month = map_from_entries(
        collect_list(struct(concat_ws("-", "year", "month"), "riders"))
    )
    services = totals.groupBy(*SERVICE_KEY).agg(
        by_month.alias("fields"), F.sum("riders").alias("total_riders")
    )
    wide = records_to_table(
        services, {f"{year}-{month}": name for (year, month), name in columns.items()}
    )
    return wide.selectExpr("* EXCEPT (total_riders)", "total_riders")


def build_name_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per agency and run of records with the same normalized name."""
    valid = records.filter(
        "ntd_id IS NOT NULL AND agency IS NOT NULL"
    ).withColumnRenamed("ntd_id", "agency_id")
    versions = valid.select(
        "agency_id", normalize_text("agency").alias("agency"), *VERSION_ORDER
    )
    lagged = with_previous(
        versions, ["agency_id"], VERSION_ORDER, ["record_id", "agency"]
    )
    lagged = lagged.filter("record_id IS DISTINCT FROM previous.record_id")

    # Pre-aggregate each block into partial runs, so only those need to be numbered across blocks.
    name_changed = expr("int(agency IS DISTINCT FROM previous.agency)")
    block_window = Window.partitionBy(BLOCK_COLUMN).orderBy("agency_id", *VERSION_ORDER)
    partial_runs = (
        lagged.withColumn(
            "fragment",
            F.sum(name_changed).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(BLOCK_COLUMN, "fragment", "agency_id", "agency")
        .agg(
            F.max(name_changed).alias("starts_run"),
            F.min("updated_at").alias("since"),
            count("*").alias("size"),
        )
    )
    numbered = with_running_totals(
        checkpoint(partial_runs),
        ["agency_id"],
        ["fragment"],
        col(BLOCK_COLUMN),
        version_no=col("starts_run"),
    )
    runs = checkpoint(
        numbered.groupBy(
            "agency_id", col("version_no").cast("int").alias("version_no"), "agency"
        ).agg(F.min("since").alias("valid_from"), F.sum("size").alias("records"))
    )
    next_versions = runs.selectExpr(
        "agency_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    history = runs.join(next_versions, ["agency_id", "version_no"], "left")
    return history.select(
        "agency_id", "version_no", "agency", "valid_from", "valid_to", "records"
    )


def point_in_time_totals(records: DataFrame) -> DataFrame:
    """Compute monthly totals as of the end of every month in which records arrived.

    To avoid duplicating reports per cutoff, each change to a report's latest version is emitted as a
    retraction and an addition. These deltas are aggregated and then accumulated over the cutoffs.
    """
    period = month_index(F.year("report_date"), F.month("report_date"))
    arrivals = records.select(
        "report_id",
        (month_index(F.year("received_at"), F.month("received_at")) + 1).alias(
            "cutoff"
        ),
        struct(*VERSION_ORDER, period.alias("period"), "riders").alias("version"),
    )
    # Deduplicate to one row per report and cutoff, regardless of the number of revisions.
    latest = arrivals.groupBy("report_id", "cutoff").agg(
        F.max("version").alias("version")
    )
    window = (
        Window.partitionBy("report_id")
        .orderBy("cutoff")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = latest.withColumn("old", F.max("version").over(window)).withColumn(
        "new", greatest("old", "version")
    )
    signed_changes = changes.selectExpr(
        "cutoff", "stack(2, 1, new, -1, old) AS (sign, version)"
    )
    deltas = checkpoint(
        signed_changes.groupBy("cutoff", "version.period").agg(
            F.sum("sign").alias("reports"),
            expr("sum(if(version.riders IS NULL, 0, sign)) AS filled"),
            expr("sum(sign * CAST(version.riders AS DECIMAL(20, 0))) AS riders"),
        )
    )

    cutoffs = deltas.agg(collect_set("cutoff")).scalar()
    exploded_deltas = deltas.withColumn("cutoffs", cutoffs).withColumn(
        "as_of", explode("cutoffs")
    )
    totals = (
        exploded_deltas.filter("period IS NOT NULL AND cutoff <= as_of")
        .groupBy("as_of", "period")
        .agg(
            F.sum("reports").alias("reports"),
            when(F.sum("filled") > 0, F.sum("riders")).alias("riders"),
        )
    )
    return totals.filter("reports > 0").select(
        month_start(col("as_of")).alias("as_of"),
        year_from_index(col("period")).alias("year"),
        month_from_index(col("period")).alias("month"),
        "reports",
        col("riders").cast("bigint"),
    )


def build_filing_summaries(records: DataFrame) -> DataFrame:
    """Return the delivery count and a mergeable HLL sketch of reporting agencies per state and month."""
    valid_records = records.filter("ntd_id IS NOT NULL AND report_date IS NOT NULL")
    # Sketches fall back to sort-based aggregation beyond 128 groups, so reduce the rows with a hash aggregate first.
    filings = valid_records.groupBy(
        "hq_state", trunc("report_date", "month").alias("month"), "ntd_id"
    ).count()
    return filings.groupBy(
        state_label().alias("state"), date_format("month", "yyyy-MM").alias("period")
    ).agg(
        F.sum("count").alias("deliveries"),
        hll_sketch_agg("ntd_id", SKETCH_BITS).alias("agencies"),
    )


def estimate_reporting_agencies(summaries: DataFrame) -> DataFrame:
    """Estimate distinct agencies from ``build_filing_summaries`` by state and month, by state, by month and overall."""
    return summaries.cube("state", "period").agg(
        F.sum("deliveries").alias("deliveries"),
        hll_sketch_estimate(hll_union_agg("agencies")).alias("agencies_estimate"),
    )
