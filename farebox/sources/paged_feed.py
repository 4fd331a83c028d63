"""Limit/offset pagination of feeds, with page sources backed by HTTP, recorded responses, or a table.

A feed does not report its total size, so pages are requested in exponentially growing batches until a batch
contains a short or failed page. Requests and responses are DataFrames throughout, so neither feeds nor pages
are collected on a single machine.
"""

from __future__ import annotations

import json
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import groupby
from time import sleep
from urllib.error import HTTPError
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StringType, StructField, StructType

from farebox.functions.periods import utc_literal
from farebox.operators.columns import quoted, union_all
from farebox.operators.joins import lookup_join
from farebox.operators.ordering import with_row_numbers
from farebox.operators.partitioning import full_parallelism, partition_count_for
from farebox.sinks.scratch import materialize
from farebox.sources.json_pages import parse_pages

DOWNLOAD_KEY = ("feed_id", "download_id")
# Columns of a page request. ``page_no`` only labels the response; sources select rows by limit and offset.
REQUEST_COLUMNS = (*DOWNLOAD_KEY, "page_no", "page_limit", "page_offset")
FIRST_WAVE_PAGES = 256
REQUEST_BATCH_GROWTH_FACTOR = 4

Response = tuple[int | None, str | None]

_RESPONSES = (
    "feed_id bigint, download_id bigint, page_no int, page_limit int, "
    "page_id bigint, http_status int, fetched_at timestamp_ntz, response_text string"
)


class PageSource(ABC):
    """Base class for paginated feed sources."""

    page_size = 1000

    @abstractmethod
    def downloads(self) -> DataFrame:
        """Return the ``feed_id`` and ``download_id`` of every download that can be started now."""

    @abstractmethod
    def answer(self, requests: DataFrame) -> DataFrame:
        """Return responses with the ``feed_pages`` columns. Later responses to a request have a higher ``page_id``."""

    def positions(self, incomplete_downloads: DataFrame | None = None) -> DataFrame:
        """Return ``downloads`` with ``resume_page`` and ``resume_offset``, preferring a feed's incomplete download."""
        new_downloads = self.downloads().selectExpr(
            "*", "0 AS resume_page", "0L AS resume_offset"
        )
        if incomplete_downloads is None:
            return new_downloads
        resumed = self._resumable(incomplete_downloads.select(*new_downloads.columns))
        return resumed.unionByName(new_downloads.join(resumed, "feed_id", "left_anti"))

    def page_from(self, positions: DataFrame) -> DataFrame:
        """Paginate from each position to the feed's end or first failure. Return the materialized parsed pages."""
        batches = []
        pages_requested = 0
        batch_size = FIRST_WAVE_PAGES
        while not batches or not positions.isEmpty():
            steps = explode(
                sequence(lit(pages_requested), lit(pages_requested + batch_size - 1))
            )
            requests = positions.withColumn("step", steps).selectExpr(
                *DOWNLOAD_KEY,
                "resume_page + step AS page_no",
                f"{self.page_size} AS page_limit",
                f"resume_offset + step * {self.page_size}L AS page_offset",
            )
            # Materialize so that downstream steps all see the same responses without refetching them.
            batches.append(materialize(parse_pages(self.answer(requests))))
            full_pages = (
                batches[-1]
                .where("record_count >= page_limit")
                .select(*DOWNLOAD_KEY, "page_no")
                .distinct()
            )
            active_downloads = (
                full_pages.groupBy(*DOWNLOAD_KEY)
                .count()
                .where(col("count") == batch_size)
            )
            positions = materialize(
                positions.join(active_downloads, list(DOWNLOAD_KEY), "left_semi")
            )
            pages_requested = pages_requested + batch_size
            batch_size = batch_size * REQUEST_BATCH_GROWTH_FACTOR
        return union_all(batches)

    def _resumable(self, incomplete_downloads: DataFrame) -> DataFrame:
        return incomplete_downloads.join(self.downloads(), "feed_id", "left_semi")


@dataclass(frozen=True)
class RecordedPages(PageSource):
    """Replays recorded responses for all downloads, or only for each feed's latest download."""

    responses: DataFrame
    latest_only: bool = False

    def downloads(self) -> DataFrame:
        if self.latest_only:
            return self.responses.groupBy("feed_id").agg(
                F.max("download_id").alias("download_id")
            )
        return self.responses.select(*DOWNLOAD_KEY).distinct()

    def answer(self, requests: DataFrame) -> DataFrame:
        # Repartition responses by request so that parsing is spread across all tasks for any download size.
        partitions = full_parallelism(requests.sparkSession)
        recorded, requested = (
            df.repartition(partitions, *REQUEST_COLUMNS)
            for df in (self._recorded(), requests)
        )
        # Without the hint, Spark would broadcast a small request set and leave responses in their scan partitions.
        return recorded.join(
            requested.hint("shuffle_hash"), list(REQUEST_COLUMNS), "left_semi"
        )

    def page_from(self, positions: DataFrame) -> DataFrame:
        """Replay from each position in a single batch, since only the recorded requests have responses."""
        requests = lookup_join(
            self._recorded().select(*REQUEST_COLUMNS),
            materialize(positions),
            DOWNLOAD_KEY,
        )
        return materialize(
            parse_pages(
                self.answer(requests.where("page_no NOT BETWEEN 0 AND resume_page - 1"))
            )
        )

    def _resumable(self, incomplete_downloads: DataFrame) -> DataFrame:
        return incomplete_downloads.join(
            self.downloads(), list(DOWNLOAD_KEY), "left_semi"
        )

    def _recorded(self) -> DataFrame:
        return self.responses.withColumn(
            "page_offset", col("page_no").cast("bigint") * col("page_limit")
        )


class TablePages(PageSource):
    """Serves a table as one feed sorted by ``order``, in pages of JSON objects with string values and no null fields.

    Rows are only serialized in the task that serves their page, since JSON is several times larger than typed rows.
    """

    _ROWS_PER_TASK = 250_000

    def __init__(
        self,
        table: DataFrame,
        order: str,
        now: datetime,
        page_size: int = PageSource.page_size,
    ):
        if page_size < 1:
            raise ValueError("The page size must be at least 1")
        self.now, self.page_size = now, page_size
        self._as_texts = StructType(
            [StructField(name, StringType()) for name in table.columns]
        )
        self._row_count = table.count()
        rows = table.select(struct(*map(quoted, table.columns)).alias("row"))
        partitions = partition_count_for(
            table.sparkSession, self._row_count, self._ROWS_PER_TASK
        )
        self._rows = with_row_numbers(
            rows, [col(f"row.{order}")], "n", partitions
        ).selectExpr("n - 1 AS n", "row")

    def downloads(self) -> DataFrame:
        started_at_ms = round(self.now.timestamp() * 1000)
        return self._rows.sparkSession.range(1).selectExpr(
            "id AS feed_id", f"{started_at_ms}L AS download_id"
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        row_json = to_json(
            col("row").cast(self._as_texts), {"ignoreNullFields": "true"}
        )
        page_rows = self._rows_asked_for(requests).select(
            "block", *REQUEST_COLUMNS, "n", row_json.alias("object")
        )
        objects = array_join(
            sort_array(collect_list(struct("n", "object")))["object"], ","
        )
        pages = page_rows.groupBy("block", *REQUEST_COLUMNS).agg(
            concat(lit("["), objects, lit("]")).alias("response_text")
        )
        return pages.drop("block").withColumns(
            {
                "page_id": lit(0).cast("bigint"),
                "http_status": lit(200),
                "fetched_at": utc_literal(self.now),
            }
        )

    def _rows_asked_for(self, requests: DataFrame) -> DataFrame:
        """Left join each request to its rows, partitioned by the ``block`` of ``page_size`` rows where it starts.

        Only the row range spanned by the requests is shuffled. If pages cross a block boundary, the overlapping
        rows are replicated to the earlier block.
        """
        spark = requests.sparkSession
        page_size = self.page_size
        bounds = requests.selectExpr(
            "coalesce(min(page_offset), 0)",
            f"least(coalesce(max(page_offset + page_limit), 0), {self._row_count})",
            f"greatest(max(page_offset % {page_size} + page_limit - {page_size}), 0)",
        )
        start, end, overlap = bounds.first()
        blocks = expr(
            f"explode(sequence(greatest(n - {overlap}, 0) DIV {page_size}, n DIV {page_size}))"
        )
        rows = self._rows.where(f"n >= {start} AND n < {end}").withColumn(
            "row_block", blocks
        )
        requested = requests.withColumn("block", expr(f"page_offset DIV {page_size}"))
        on_page = expr(
            "block = row_block AND n >= page_offset AND n < page_offset + page_limit"
        )
        # With fewer partitions than the session setting, Spark may reshuffle both sides for the join.
        partitions = max(
            full_parallelism(spark),
            partition_count_for(spark, end - start, self._ROWS_PER_TASK),
        )
        return requested.repartition(partitions, "block").join(
            rows.repartition(partitions, "row_block"), on_page, "left"
        )


def http_get(url: str, timeout: float) -> Response:
    """Send a GET request and return its status and body. Both are None if no response was received."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Paging:
    """Pagination and retry settings. ``params`` should set a server-side sort order, or pages may overlap."""

    page_size: int = 1000
    timeout_seconds: float = 60
    attempts: int = 3
    backoff_seconds: float = 1
    connections_per_feed: int = 4
    params: Mapping[str, str] = field(default_factory=dict)
    get: Callable[[str, float], Response] = http_get

    def __post_init__(self) -> None:
        # With a stride or page size of zero, pagination would never reach a short page and terminate.
        if min(self.page_size, self.attempts, self.connections_per_feed) < 1:
            raise ValueError(
                "The page size, attempts and connections must each be at least 1"
            )

    def page_url(self, url: str, offset: int) -> str:
        """Build the URL of the page at ``offset``."""
        query = {**self.params, "$limit": self.page_size, "$offset": offset}
        return f"{url}{'&' if '?' in url else '?'}{urlencode(query, safe='$')}"

    def fetch_stripe(
        self, url: str, pages: Iterable[tuple[int, int]]
    ) -> Iterator[tuple]:
        """Fetch ``(page_no, offset)`` pages, yielding every attempt, until a page is short or exhausts its retries."""
        for page_no, offset in pages:
            record_count = None
            for attempt in range(self.attempts):
                sleep(self.backoff_seconds * (2**attempt - 1))
                status, text = self.get(
                    self.page_url(url, offset), self.timeout_seconds
                )
                yield page_no, self.page_size, attempt, status, datetime.now(
                    UTC
                ).replace(tzinfo=None), text
                if (record_count := _record_count(status, text)) is not None:
                    break
            if record_count is None or record_count < self.page_size:
                return


def _record_count(status: int | None, text: str | None) -> int | None:
    try:
        body = json.loads(text) if status == 200 and text else None
    except ValueError:
        return None
    return (
        len(body)
        if isinstance(body, list) and all(isinstance(record, dict) for record in body)
        else None
    )


@dataclass(frozen=True)
class HttpPages(PageSource):
    """Fetches the ``feeds`` (``feed_id``, ``url``) on the executors.

    A feed's pages are striped across connections: connection i of n fetches pages i, i + n, i + 2n and so on. Each
    connection skips the rest of its batch once it reaches the end of the feed, so few requests go past the last page.
    """

    feeds: DataFrame
    download_id: int
    paging: Paging = Paging()

    @property
    def page_size(self) -> int:
        return self.paging.page_size

    def downloads(self) -> DataFrame:
        return self.feeds.select(
            "feed_id", lit(self.download_id).cast("bigint").alias("download_id")
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        paging = self.paging
        stripe_key = [*DOWNLOAD_KEY, "url", "connection"]

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = (row for batch in batches for row in batch.itertuples(index=False))
            for (*download_key, url, _), stripe_rows in groupby(
                rows, lambda row: row[: len(stripe_key)]
            ):
                for response in paging.fetch_stripe(
                    url, (row[len(stripe_key) :] for row in stripe_rows)
                ):
                    yield pd.DataFrame([(*download_key, *response)])

        with_url = lookup_join(requests, self.feeds, ["feed_id"])
        with_connection = with_url.withColumn(
            "connection", col("page_no") % paging.connections_per_feed
        )
        stripes = with_connection.repartition(
            full_parallelism(requests.sparkSession), *stripe_key
        )
        sorted_requests = stripes.sortWithinPartitions(*stripe_key, "page_no")
        return sorted_requests.select(
            *stripe_key, "page_no", "page_offset"
        ).mapInPandas(fetch_partition, _RESPONSES)
