"""Tests for feed downloads, snapshots and the raw table."""

import json
import os
import re
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest
from pandas._libs.parsers import STR_NA_VALUES
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, input_file_name, when

from farebox.plans.feed import jobs
from farebox.plans.feed.downloads import RECORD_FIELDS, Downloads
from farebox.plans.feed.raw_table import (
    download_snapshots,
    parse_numbered_records,
    refresh_raw_table,
)
from farebox.plans.feed.snapshot_folder import SnapshotFolder
from farebox.plans.maintenance.jobs import analyze_typed_loads
from farebox.sinks.incremental import AppendTable
from farebox.sources.json_pages import parse_responses
from farebox.sources.paged_feed import RecordedPages, TablePages
from farebox.sources.tables import read_table
from tests.brute_force import (
    CsvFile,
    as_bigint,
    downloads,
    infer_type,
    parse_response_records,
    sheets,
    snapshots_by_feed,
    read_table_rows,
)
from tests.compare import assert_same_rows, run_sql
from tests.samples import write_table


def fresh_snapshots(data_dir):
    latest_by_feed = {
        feed: files[-1] for feed, files in snapshots_by_feed(data_dir).items()
    }
    return {
        feed: file
        for feed, file in latest_by_feed.items()
        if file["modified_at"] >= datetime(2025, 7, 3)
    }


def as_read_from_csv(record, columns):
    return tuple(
        None if record.get(name) in STR_NA_VALUES else record.get(name)
        for name in columns
    )


def test_flatten_feed_pages(spark, data_dir, database):
    def format_extra_fields(record):
        pairs = sorted(
            (key, value)
            for key, value in record.items()
            if key not in RECORD_FIELDS and value is not None
        )
        return ";".join(map("=".join, pairs)) or None

    records = {
        key: download.records
        for key, download in downloads(data_dir).items()
        if download.complete
    }
    expected = [
        (*key, record_no, *map(record.get, RECORD_FIELDS), format_extra_fields(record))
        for key in records
        for record_no, record in enumerate(records[key], start=1)
    ]
    assert_same_rows(
        jobs.flatten_feed_pages(spark, data_dir, database).collect(), expected
    )
    keys = {
        key for download in records.values() for record in download for key in record
    }
    assert len(database.table("downloaded_records").columns) == 4 + len(
        keys.union(RECORD_FIELDS)
    )


def test_download_feed_snapshots(spark, data_dir, database):
    outcomes = jobs.download_feed_snapshots(spark, data_dir, database).collect()
    expected = []
    root = Path(database.folder("snapshots"))
    for (feed, download_id), download in downloads(data_dir).items():
        parts = list(
            root.glob(f"downloads/feed_id={feed}/snapshot={download_id}-*/*/part-*")
        )
        if not download.complete or not download.records:
            expected.append(
                (
                    feed,
                    download_id,
                    *(("empty", 0, 0) if download.complete else ("failed", None, None)),
                    None,
                )
            )
            assert not parts
            continue
        completed_at = max(row["fetched_at"] for row in download.responses).replace(
            tzinfo=UTC
        )
        file_name = completed_at.astimezone(ZoneInfo("America/Chicago")).strftime(
            "monthly_ridership_%Y%m%d_%H%M%S.csv"
        )
        keys = {key for record in download.records for key in record}
        expected.append(
            (feed, download_id, "saved", len(download.records), len(keys), file_name)
        )

        (part,) = parts
        saved = CsvFile(part.read_bytes().decode())
        assert file_name in str(part) and set(saved.raw_header) == (keys or {""})
        assert saved.columns(saved.header) == [
            as_read_from_csv(record, saved.header) for record in download.records
        ]
    assert_same_rows(outcomes, expected)


def test_restart_positions_and_staged_records(spark, data_dir, database):
    incomplete = {
        key: download
        for key, download in downloads(data_dir).items()
        if not download.complete
    }
    expected = [
        (
            *key,
            d.next_page,
            d.offset,
            len(d.records),
            sum(row["page_no"] == d.next_page for row in d.responses),
        )
        for key, d in incomplete.items()
    ]
    for _ in range(2):
        assert_same_rows(
            jobs.resume_feed_download(spark, data_dir, database).collect(), expected
        )
        staged_df = database.table("staged_pages").select(explode("records"))
        assert staged_df.count() == sum(len(d.records) for d in incomplete.values())


def test_field_inventory(spark, data_dir):
    parsed = [
        (row, record)
        for row in read_table_rows(data_dir, "feed_pages")
        for record in parse_response_records(row) or []
    ]
    expected = []
    for key in {key for _, record in parsed for key in record}:
        rows = [row for row, record in parsed if key in record]
        non_null_count = sum(record.get(key) is not None for _, record in parsed)
        times = [row["fetched_at"] for row in rows]
        feeds = {row["feed_id"] for row in rows}
        expected.append(
            (
                key,
                len(rows),
                non_null_count,
                len(feeds),
                min(times),
                max(times),
                len(rows) / len(parsed),
            )
        )
    assert_same_rows(jobs.feed_field_inventory(spark, data_dir).collect(), expected)


def test_load_latest_snapshots(spark, csv_dir, database):
    def cast_cell(name, cell):
        if name == "report_date":
            try:
                parsed_date = datetime.strptime(cell or "", "%Y-%m-%d").date()
            except ValueError:
                return None
            return parsed_date if parsed_date.isoformat() == cell else None
        return (
            cell
            if name in ("agency", "mode_code", "tos", "footnote")
            else as_bigint(cell)
        )

    expected = [
        (feed, file["file_id"], *map(cast_cell, RECORD_FIELDS, record))
        for feed, file in fresh_snapshots(csv_dir).items()
        for record in CsvFile(file["csv_text"]).columns(RECORD_FIELDS)
    ]
    assert_same_rows(
        jobs.load_latest_snapshots(spark, csv_dir, database).collect(), expected
    )
    assert "fleet_size" in database.table("raw_feed").columns


def test_refresh_raw_feed(spark, csv_dir):
    result_df = jobs.refresh_raw_feed(spark, csv_dir)
    columns = result_df.columns[2:]
    fresh = fresh_snapshots(csv_dir)
    expected = [
        (feed, "reused", *row)
        for feed in fresh
        for row in CsvFile(fresh[feed]["csv_text"]).columns(columns)
    ]
    for feed, latest in {
        feed: download for (feed, _), download in downloads(csv_dir).items()
    }.items():
        if feed not in fresh and latest.complete:
            expected += [
                (feed, "downloaded", *as_read_from_csv(record, columns))
                for record in latest.records
            ]
    assert_same_rows(result_df.collect(), expected)


def test_diff_snapshots(spark, csv_dir):
    def group_by_report(file):
        rows_by_report = defaultdict(list)
        for report_id, *values in CsvFile(file["csv_text"]).columns(RECORD_FIELDS[:-1]):
            rows_by_report[report_id].append(tuple(values))
        return rows_by_report

    expected = []
    for feed, files in snapshots_by_feed(csv_dir).items():
        old, new = map(group_by_report, files[-2:]) if len(files) > 1 else ({}, {})
        for report_id in {*old, *new} - {None}:
            if set(old[report_id]) != set(new[report_id]):
                change_type = (
                    "added"
                    if not old[report_id]
                    else "removed" if not new[report_id] else "changed"
                )
                expected.append(
                    (
                        feed,
                        report_id,
                        change_type,
                        len(old[report_id]),
                        len(new[report_id]),
                    )
                )
    assert_same_rows(jobs.diff_snapshots(spark, csv_dir).collect(), expected)


def test_second_refresh_reuses_downloaded_snapshots(
    spark, odd_dir, tmp_path, database, as_on_a_cluster
):
    (tmp_path / "feed_id=1").mkdir()
    (tmp_path / "feed_id=1" / "by hand.csv").write_text(",report_id\n0,77\n")
    folder = SnapshotFolder(spark, str(tmp_path), bytes_per_part=10)
    source = RecordedPages(read_table(spark, odd_dir, "feed_pages"), latest_only=True)

    first_df = refresh_raw_table(folder, source, datetime.now(UTC), database).as_written
    part_files = sorted(tmp_path.glob("downloads/*/*/*/part-*"))
    second_df = refresh_raw_table(
        folder, source, datetime.now(UTC), database
    ).as_written

    assert first_df.where("origin = 'reused'").select(
        "feed_id", "report_id"
    ).collect() == [(1, "77")]
    assert first_df.where("feed_id = 4").count() == 4
    assert second_df.where("origin = 'downloaded'").isEmpty()
    assert_same_rows(
        second_df.drop("origin").collect(), first_df.drop("origin").collect()
    )
    assert part_files and sorted(tmp_path.glob("downloads/*/*/*/part-*")) == part_files


def make_recorded_source(spark, data_dir, pages):
    """Build a source that replays (feed ID, page number, records) tuples with a page size of two."""
    rows = [
        {
            "page_id": n,
            "feed_id": feed,
            "download_id": 1,
            "page_no": page_no,
            "response_text": json.dumps(records),
        }
        | {"page_limit": 2, "http_status": 200, "fetched_at": datetime(2025, 1, 1)}
        for n, (feed, page_no, records) in enumerate(pages)
    ]
    return RecordedPages(
        read_table(spark, write_table(data_dir, "feed_pages", rows), "feed_pages")
    )


def make_download_pages(feed, record_count):
    records = [{"report_id": str(n)} for n in range(record_count)]
    return [
        (feed, start // 2, records[start : start + 2])
        for start in range(0, record_count + 1, 2)
    ]


def test_multipart_snapshot_save_preserves_order_and_is_idempotent(spark, tmp_path):
    folder = SnapshotFolder(spark, str(tmp_path / "raw"), bytes_per_part=10)
    source = make_recorded_source(spark, tmp_path, make_download_pages(1, 27))
    folder.save(Downloads.fetch(source))
    parts = sorted(tmp_path.glob("raw/downloads/*/*/*/part-*"))
    assert len(parts) == 14
    assert [line for part in parts for line in part.read_text().split()[1:]] == [
        str(n) for n in range(27)
    ]

    paths_before = sorted(tmp_path.glob("raw/**/*"))
    second_save = folder.save(Downloads.fetch(source))
    assert (
        sorted(tmp_path.glob("raw/**/*")) == paths_before
        and second_save.outcomes.first().outcome == "saved"
    )
    records_df = parse_numbered_records(
        folder.open(second_save.snapshots), ["report_id"]
    )
    assert_same_rows(records_df.collect(), [(1, n + 1, str(n)) for n in range(27)])


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_skewed_download_is_parsed_across_all_tasks(
    spark, tmp_path, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.autoBroadcastJoinThreshold", broadcast_limit)
    source = make_recorded_source(
        spark, tmp_path, make_download_pages(1, 400) + make_download_pages(2, 3)
    )
    per_task_df = (
        source.page_from(source.positions())
        .where("feed_id = 1")
        .groupBy(input_file_name())
        .count()
    )
    assert per_task_df.count() == 8 and per_task_df.agg(F.max("count")).first()[0] < 50


def test_uncommitted_snapshot_is_not_selected(spark, tmp_path, monkeypatch):
    folder = SnapshotFolder(spark, str(tmp_path / "raw"))
    source = make_recorded_source(spark, tmp_path, make_download_pages(1, 3))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(AppendTable, "append")
        folder.save(Downloads.fetch(source))
    assert (
        list(tmp_path.glob("raw/downloads/*/*/*/part-*"))
        and folder.freshest(datetime.now(UTC)).parts.isEmpty()
    )
    folder.save(Downloads.fetch(source))
    assert folder.freshest(datetime.now(UTC)).parts.collect() == [
        (1, "report_id\n0\n1\n2\n")
    ]


def test_stale_files_are_not_opened(spark, tmp_path):
    (tmp_path / "feed_id=1").mkdir()
    stale_file = tmp_path / "feed_id=1" / "old.csv"
    boundary_file = tmp_path / "feed_id=1" / "edge.csv"
    cutoff = datetime(2025, 7, 3, tzinfo=UTC)
    for path, mtime in (
        (stale_file, cutoff.timestamp() - 1),
        (boundary_file, cutoff.timestamp()),
    ):
        path.write_text(path.name)
        os.utime(path, (mtime, mtime))
    fresh = SnapshotFolder(spark, str(tmp_path)).freshest(jobs.RECORDED_UNTIL)
    # Delete the stale file so that any attempt to open it fails.
    stale_file.unlink()
    assert [row.csv_text for row in fresh.parts.collect()] == ["edge.csv"]


def test_download_can_span_multiple_page_blocks(spark, sample_dir, as_on_a_cluster):
    source = RecordedPages(read_table(spark, sample_dir, "feed_pages"))
    record_dfs = [
        Downloads.fetch(source, pages_per_block).records(complete=True)
        for pages_per_block in (2, 1000)
    ]
    assert_same_rows(
        *[
            df.selectExpr("* EXCEPT (fields)", "fields.report_id").collect()
            for df in record_dfs
        ]
    )


@pytest.mark.parametrize(
    ("tables", "page_size"), [("sample_dir", 1000), ("odd_dir", 1), ("odd_dir", 7)]
)
def test_pagination_saves_every_record_in_order(spark, request, tables, page_size):
    data_dir = request.getfixturevalue(tables)
    source_rows = sorted(
        read_table_rows(data_dir, "feed_records"), key=lambda row: row["record_id"]
    )
    expected = [
        (record_no, *as_read_from_csv(row, row))
        for record_no, row in enumerate(source_rows, start=1)
    ]
    assert_same_rows(
        jobs.page_through_feed(spark, data_dir, page_size=page_size).collect(), expected
    )


def test_download_resumes_from_failed_page(spark, tmp_path, database):
    class FlakyTablePages(TablePages):
        failing_offset, least_offset = 20, None

        def answer(self, requests):
            self.least_offset = requests.agg(F.min("page_offset")).first()[0]
            status = when(col("page_offset") == self.failing_offset, 503).otherwise(200)
            return super().answer(requests).withColumn("http_status", status)

    now = datetime.now(UTC)
    folder = SnapshotFolder(spark, str(tmp_path))
    source = FlakyTablePages(spark.range(40), "id", now, page_size=10)
    assert (
        download_snapshots(folder, source, now, database).outcomes.first().outcome
        == "failed"
    )
    assert not list(tmp_path.iterdir())

    source.failing_offset, source.page_size = -1, 7
    saved = download_snapshots(folder, source, now, database)
    records_df = parse_numbered_records(folder.open(saved.snapshots), ["id"]).drop(
        "feed_id"
    )
    assert source.least_offset == 20 and sorted(records_df.collect()) == [
        (n + 1, str(n)) for n in range(40)
    ]


def test_nested_json_numbers_are_preserved_verbatim(spark):
    nested = '{"sum":12345678901234567890.5,"list":[1e400,-0,"2.50"]}'
    responses_df = spark.createDataFrame(
        [(200, f'[{{"a": {nested}, "b": [0.10], "c": "[1.0"}}]')],
        ["http_status", "response_text"],
    )
    assert parse_responses(responses_df).first().records == [
        {"a": nested, "b": "[0.10]", "c": "[1.0"}
    ]


def test_analyze_typed_loads_profiles_columns_by_header(spark, csv_dir, database):
    def profile_columns(table, files):
        for name in {
            name
            for file in files
            for name in file.header
            if not name.startswith("Unnamed:")
        }:
            cells = [cell for file in files for cell in file.column(name)]
            dtype, non_null = infer_type(cells), [
                cell for cell in cells if cell is not None
            ]
            numbers = (
                [float(cell) for cell in non_null]
                if dtype in ("bigint", "double")
                else []
            )
            non_numeric = sum(
                not re.fullmatch(r"(?a)\s*[+-]?\d+(\.\d+)?\s*", cell)
                for cell in non_null
            )
            min_max = min(numbers, default=None), max(numbers, default=None)
            yield table, name, dtype, len(cells), cells.count(None), *min_max, (
                non_numeric if dtype == "string" else None
            )

    result = analyze_typed_loads(spark, csv_dir, database).collect()
    downloaded = [
        path.read_bytes().decode()
        for path in Path(database.root).glob("snapshots/downloads/*/*/*/part-*")
    ]
    raw = [
        CsvFile(text)
        for text in [
            *downloaded,
            *(file["csv_text"] for file in fresh_snapshots(csv_dir).values()),
        ]
    ]
    master = [sheet for sheet in sheets(csv_dir).values() if sheet.accepted]
    assert_same_rows(
        result, [*profile_columns("master", master), *profile_columns("raw", raw)]
    )


def test_approx_reporting_agencies(spark, data_dir):
    exact = run_sql(
        """SELECT coalesce(nullif(upper(trim(hq_state, ' ')), ''), 'UNKNOWN') AS state,
                  strftime(report_date, '%Y-%m') AS period, count(*), count(DISTINCT ntd_id)
           FROM feed_records WHERE ntd_id IS NOT NULL AND report_date IS NOT NULL GROUP BY CUBE (state, period)""",
        data_dir,
    )
    estimates = {
        row[:3]: row.agencies_estimate
        for row in jobs.approx_reporting_agencies(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )
