"""Resolve the responses that make up each download and check whether the download is complete.

A *page* is the valid response with the highest ``page_id`` for its page number. A download is *complete*
if its pages are contiguous from 0 to the first partial page (one with fewer records than requested).
Both are computed from one narrow metadata row per page; the records are joined back only for the
selected pages.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_filter,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from farebox.functions.numbers import safe_ratio
from farebox.functions.periods import utc_literal
from farebox.operators.columns import evaluate_once
from farebox.operators.joins import lookup_join
from farebox.operators.layout import discover_fields, build_layout, records_to_table
from farebox.operators.ordering import with_running_totals
from farebox.operators.partitioning import broadcast_if_small
from farebox.sinks.database import Database
from farebox.sinks.scratch import checkpoint, materialize
from farebox.sources.json_pages import parse_pages, parse_responses
from farebox.sources.paged_feed import DOWNLOAD_KEY, PageSource

POSITIONS_TABLE = "restart_positions"
STAGED_TABLE = "staged_pages"

_PAGE_KEY = [*DOWNLOAD_KEY, "page_no", "page_id"]

# Known feed record fields. Feeds may return additional fields.
RECORD_FIELDS = (
    "report_id",
    "ntd_id",
    "agency",
    "mode_code",
    "tos",
    "report_date",
    "riders",
    "vehicle_miles",
    "vehicle_hours",
    "footnote",
)

PAGES_PER_BLOCK = 10_000


def _build_page_slots(responses: DataFrame) -> DataFrame:
    """Return one row per download and page number, with the metadata of its latest valid response, if any."""
    page = struct("page_id", "page_limit", "record_count", "byte_count", "keys")
    slots = responses.groupBy(*DOWNLOAD_KEY, "page_no").agg(
        count("*").alias("attempts"),
        F.max("fetched_at").alias("fetched_at"),
        F.max(when(expr("record_count IS NOT NULL AND page_no >= 0"), page)).alias(
            "page"
        ),
    )
    return slots.select("*", "page.*").drop("page")


def _mark_reachable_pages(slots: DataFrame, pages_per_block: int) -> DataFrame:
    """Flag the slots reachable from page 0 as valid (``kept``), final (``is_last``) or the first gap (``is_gap``)."""
    has_page = isnotnull("page_id")
    is_partial = has_page & (col("record_count") < col("page_limit"))
    full_page_flag = (has_page & ~is_partial).cast("int")
    running_totals = with_running_totals(
        slots,
        DOWNLOAD_KEY,
        ["page_no"],
        block=floor(col("page_no") / pages_per_block),
        full_pages=full_page_flag,
        records=coalesce("record_count", lit(0)),
        bytes=coalesce("byte_count", lit(0)),
    )
    # A page number is reachable if every preceding page is present and full.
    is_reachable = col("full_pages") - full_page_flag == col("page_no")
    return running_totals.select(
        *slots.columns,
        (col("records") - col("record_count")).alias("records_before"),
        (col("bytes") - col("byte_count")).alias("bytes_before"),
        (is_reachable & has_page).alias("kept"),
        (is_reachable & is_partial).alias("is_last"),
        (is_reachable & ~has_page).alias("is_gap"),
    )


class Downloads:
    """Download status, pages and records, derived from the materialized output of ``parse_pages``."""

    def __init__(self, responses: DataFrame, pages_per_block: int = PAGES_PER_BLOCK):
        self._responses = responses
        self._slots = materialize(
            _mark_reachable_pages(_build_page_slots(responses), pages_per_block)
        )
        self.kept_pages = self._slots.filter("kept")

    @classmethod
    def fetch(
        cls, source: PageSource, pages_per_block: int = PAGES_PER_BLOCK
    ) -> Downloads:
        """Fetch all of a source's downloads, starting from the first page."""
        return cls(source.page_from(source.positions()), pages_per_block)

    @classmethod
    def of_responses(cls, responses: DataFrame) -> Downloads:
        """Build downloads from a table of responses. No requests are needed, so each is parsed without a shuffle."""
        return cls(materialize(parse_pages(responses)))

    @cached_property
    def summary(self) -> DataFrame:
        """One row per download, with a ``complete`` flag and statistics for its pages up to the first gap."""

        def sum_if(value_col: str, flag_col: str) -> Column:
            return F.sum(when(col(flag_col), col(value_col)).otherwise(0))

        return self._slots.groupBy(*DOWNLOAD_KEY).agg(
            bool_or("is_last").alias("complete"),
            count_if("kept").cast("int").alias("pages_kept"),
            sum_if("record_count", "kept").alias("records_kept"),
            sum_if("page_limit", "kept").alias("next_offset"),
            sum_if("attempts", "is_gap").alias("failed_attempts"),
            F.max("fetched_at").alias("fetched_at"),
            array_distinct(flatten(collect_set(when(col("kept"), col("keys"))))).alias(
                "keys"
            ),
        )

    def pages(self, complete: bool) -> DataFrame:
        """Return the pages of either complete or incomplete downloads, up to the first gap or partial page."""
        complete_keys = self._slots.filter("is_last").select(*DOWNLOAD_KEY)
        join_type = "left_semi" if complete else "left_anti"
        return lookup_join(self.kept_pages, complete_keys, DOWNLOAD_KEY, join_type)

    def with_records(self, pages: DataFrame) -> DataFrame:
        """Join the ``records`` array onto the given pages."""
        return self._responses.select(*_PAGE_KEY, "records").join(
            broadcast_if_small(pages), _PAGE_KEY
        )

    def records(self, complete: bool) -> DataFrame:
        """Explode ``pages`` into one row per record, with its ``record_no`` in the download and its ``fields``."""
        pages = self.with_records(
            self.pages(complete).select(*_PAGE_KEY, "records_before")
        )
        records = pages.select("*", posexplode("records").alias("place", "fields"))
        return records.selectExpr(
            *DOWNLOAD_KEY, "records_before + place + 1 AS record_no", "fields"
        )

    def record_table(self) -> DataFrame:
        """Flatten the records of all complete downloads into a table with one column per distinct key.

        ``other_fields`` lists a record's fields outside ``RECORD_FIELDS`` as ``key=value`` pairs.
        """
        extra_fields = map_filter(
            "fields", lambda key, value: ~key.isin(*RECORD_FIELDS) & value.isNotNull()
        )
        pairs = transform(
            sort_array(map_entries(extra_fields)),
            lambda kv: concat_ws("=", kv.key, kv.value),
        )
        with_extras = evaluate_once(
            self.records(complete=True), other_fields=array_join(pairs, ";")
        )
        records = with_extras.withColumn(
            "other_fields", nullif("other_fields", lit(""))
        )
        keys = discover_fields(self.pages(complete=True), col("keys"))
        return records_to_table(
            records, build_layout(keys, RECORD_FIELDS, records.columns)
        )

    def restart_positions(self) -> DataFrame:
        """Return each incomplete download's resume position and the number of failed attempts at that page."""
        return self.summary.filter("NOT complete").selectExpr(
            *DOWNLOAD_KEY,
            "pages_kept AS resume_page",
            "next_offset AS resume_offset",
            "records_kept",
            "failed_attempts",
        )

    def stage_unfinished(self, target: Database, now: datetime) -> DataFrame:
        """Atomically stage the pages and ``restart_positions`` of incomplete downloads, and return the positions."""
        # Materialize so Spark knows this side is small and avoids shuffling the records of complete downloads.
        incomplete_keys = materialize(self.pages(complete=False).select(*_PAGE_KEY))
        pages = self._responses.join(incomplete_keys, _PAGE_KEY, "left_semi")
        tables = {STAGED_TABLE: pages, POSITIONS_TABLE: self.restart_positions()}
        timestamped = {
            name: df.withColumn("staged_at", utc_literal(now))
            for name, df in tables.items()
        }
        return target.replace_tables(**timestamped)[POSITIONS_TABLE].rows.drop(
            "staged_at"
        )


def build_field_inventory(responses: DataFrame) -> DataFrame:
    """Profile each field in the valid responses: record, non-null and feed counts, coverage, first and last seen."""
    records = parse_responses(responses, exact_numbers=False).select(
        "feed_id", "fetched_at", explode("records").alias("fields")
    )
    # Add a null-key sentinel entry to each record to get the total record count in the same pass.
    entries = concat(map_entries("fields"), array(lit(None)))
    per_feed_stats = (
        records.select(
            "feed_id", "fetched_at", inline(entries).alias("field_name", "value")
        )
        .groupBy("field_name", "feed_id")
        .agg(
            count("*").alias("records"),
            count("value").alias("filled"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    field_stats = checkpoint(
        per_feed_stats.groupBy("field_name").agg(
            F.sum("records").alias("records"),
            F.sum("filled").alias("filled"),
            count("*").alias("feeds"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    total_records = field_stats.filter("field_name IS NULL").select("records").scalar()
    return field_stats.filter("field_name IS NOT NULL").withColumn(
        "coverage", safe_ratio("records", total_records)
    )
