"""Tests for fetching feeds on the executors, using a stubbed HTTP client and fake URLs."""

import json
from datetime import UTC, datetime
from urllib.parse import parse_qs, urlsplit

import pytest

from farebox import cli
from farebox.plans.feed.raw_table import refresh_raw_table
from farebox.plans.feed.snapshot_folder import SnapshotFolder
from farebox.sources import paged_feed
from farebox.sources.paged_feed import HttpPages, Paging, http_get
from tests.compare import assert_same_rows

SIZES = (0, 999, 2000, 2500, 9001)


def paging(failing_offset=None):
    """Return a stubbed ``Paging`` that times out at ``failing_offset``. The URL path sets the feed's record count."""

    def fake_get(url, timeout):
        parsed_url = urlsplit(url)
        limit, offset = (
            int(parse_qs(parsed_url.query)[name][0]) for name in ("$limit", "$offset")
        )
        ids = range(int(parsed_url.path[1:]))[offset : offset + limit]
        return (
            (None, None)
            if offset == failing_offset
            else (200, json.dumps([{"report_id": n} for n in ids]))
        )

    return Paging(get=fake_get, backoff_seconds=0)


@pytest.fixture
def feeds(spark):
    return spark.createDataFrame(
        [(size, f"https://feed.invalid/{size}") for size in SIZES],
        "feed_id long, url string",
    )


def test_records_are_loaded_exactly_once_across_request_batches(
    spark, feeds, tmp_path, database, monkeypatch
):
    monkeypatch.setattr(paged_feed, "FIRST_WAVE_PAGES", 1)
    source = HttpPages(feeds, 1, paging())
    raw_table = refresh_raw_table(
        SnapshotFolder(spark, str(tmp_path)), source, datetime.now(UTC), database
    ).stored
    expected = [(size, n) for size in SIZES for n in range(size)]
    assert_same_rows(raw_table.rows.select("feed_id", "report_id").collect(), expected)
    assert (
        raw_table.row_count == sum(SIZES)
        and not (tmp_path / "downloads" / "feed_id=0").exists()
    )


def test_failed_download_is_not_published_and_resumes_on_next_refresh(
    spark, feeds, tmp_path, database
):
    def refresh(download_id, failing_offset):
        source = HttpPages(feeds, download_id, paging(failing_offset))
        return refresh_raw_table(
            SnapshotFolder(spark, str(tmp_path)), source, datetime.now(UTC), database
        ).stored

    assert refresh(1, failing_offset=1000).row_count == 999
    assert [folder.name for folder in tmp_path.glob("downloads/feed_id=*")] == [
        "feed_id=999"
    ]
    positions_df = database.table("restart_positions").drop("staged_at")
    assert_same_rows(
        positions_df.collect(), [(size, 1, 1, 1000, 1000, 3) for size in SIZES[2:]]
    )

    # Time out at offset 0 so that re-requesting a first page would fail.
    resumed_df = refresh(2, failing_offset=0).rows.select("feed_id", "report_id")
    assert_same_rows(
        resumed_df.collect(), [(size, n) for size in SIZES for n in range(size)]
    )
    assert database.table("staged_pages").isEmpty()


def test_page_url_appends_query_params():
    url = Paging(50, params={"$order": "id"}).page_url(
        "https://feed.invalid/q?format=json", 100
    )
    assert url == "https://feed.invalid/q?format=json&$order=id&$limit=50&$offset=100"


def test_non_record_array_response_is_retried():
    responses = iter([(200, '["busy"]'), (200, '[{"report_id": 1}]')])
    pager = Paging(get=lambda url, timeout: next(responses), backoff_seconds=0)
    assert [
        response[0]
        for response in pager.fetch_stripe(
            "https://feed.invalid/q", [(0, 0), (1, 1000)]
        )
    ] == [0, 0]


@pytest.mark.parametrize("setting", ["page_size", "attempts", "connections_per_feed"])
def test_paging_rejects_zero_valued_settings(setting):
    with pytest.raises(ValueError, match="at least 1"):
        Paging(**{setting: 0})


def test_cli_sets_order_and_connections(tmp_path, database, monkeypatch):
    sources = []
    monkeypatch.setattr(
        cli, "refresh_raw_table", lambda folder, source, *args: sources.append(source)
    )
    (tmp_path / "feeds.csv").write_text("feed_id,url\n1,https://feed.invalid/q\n")
    options = ["--order-by", "report_id", "--connections", "2", "--root", database.root]
    assert cli.main(["refresh-feed", str(tmp_path / "feeds.csv"), *options]) == 0
    assert sources[0].paging == Paging(
        connections_per_feed=2, params={"$order": "report_id"}
    )


def test_http_get(tmp_path):
    (tmp_path / "page.json").write_text("[]")
    assert http_get((tmp_path / "page.json").as_uri(), 1) == (200, "[]")
    assert http_get((tmp_path / "absent.json").as_uri(), 1) == (None, None)
