"""Tests that streaming jobs produce the same result regardless of batching and recover after restarts."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from farebox.expected_sql import load_expected_sql
from farebox.sinks.commits import CommitStore
from farebox.sinks.incremental import AppendTable
from farebox.sources.tables import stream_table
from farebox.streaming import jobs, reports
from farebox.streaming.ingest import PageIngest, SheetLoader
from tests.brute_force import parse_response_records, sheets, read_table_rows
from tests.compare import assert_same_rows, run_sql
from tests.samples import HEADER, edge_case_tables, write_table

TABLES = edge_case_tables()
SOURCES = {
    jobs.stream_dedupe_feed: "feed_records",
    jobs.stream_upsert_reports: "feed_records",
    jobs.stream_monthly_totals: "feed_records",
    jobs.stream_daily_arrivals: "feed_records",
    jobs.stream_validate_feed: "feed_records",
    jobs.stream_revision_alerts: "feed_records",
    jobs.stream_ingest_feed_pages: "feed_pages",
    jobs.stream_load_sheets: "master_files",
}


def expected_records(data_dir):
    fields = ("report_id", "ntd_id", "report_date", "riders")
    return [
        (
            row["page_id"],
            record_no,
            row["feed_id"],
            row["download_id"],
            *map(record.get, fields),
        )
        for row in read_table_rows(data_dir, "feed_pages")
        for record_no, record in enumerate(parse_response_records(row) or [], start=1)
    ]


def expected_ledger(data_dir):
    def build_entry(sheet):
        months = sum(
            bool(re.fullmatch("[0-9]{1,2}/[0-9]{4}", name)) for name in sheet.header
        )
        return (
            ("loaded", len(sheet.records), len(sheet.records) * months)
            if sheet.accepted
            else ("rejected", 0, 0)
        )

    return [
        (file_id, *build_entry(sheet)) for file_id, sheet in sheets(data_dir).items()
    ]


def expected_rows(job, data_dir):
    reference_fns = {
        jobs.stream_ingest_feed_pages: expected_records,
        jobs.stream_load_sheets: expected_ledger,
    }
    return (
        reference_fns[job](data_dir)
        if job in reference_fns
        else run_sql(load_expected_sql(job), data_dir)
    )


def append_input_file(folder: Path, job, part: int, parts: int) -> str:
    """Append one file to the job's input table."""
    for name in ("stored_agencies", "stored_org_types"):
        write_table(folder, name, TABLES[name])
    return write_table(
        folder, SOURCES[job], TABLES[SOURCES[job]][part::parts], f"part-{part}"
    )


@pytest.mark.parametrize(
    "job", [jobs.stream_ingest_feed_pages, jobs.stream_load_sheets]
)
def test_single_batch_matches_reference(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir).collect(), expected_rows(job, data_dir))


@pytest.mark.parametrize("job", SOURCES)
def test_result_matches_reference_after_each_batch_across_restarts(
    spark, tmp_path, job
):
    for part in range(3):
        data_dir = append_input_file(tmp_path / "data", job, part, parts=3)
        assert_same_rows(
            job(spark, data_dir, str(tmp_path / "job")).collect(),
            expected_rows(job, data_dir),
        )


@pytest.mark.parametrize("job", SOURCES)
def test_recovers_from_failure_between_sink_write_and_checkpoint_commit(
    spark, tmp_path, monkeypatch, job
):
    root = str(tmp_path / "job")
    original_write = CommitStore.write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    job(spark, append_input_file(tmp_path / "data", job, 0, parts=3), root)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(CommitStore, "write", write_then_fail)
        job(spark, append_input_file(tmp_path / "data", job, 1, parts=3), root)
    data_dir = append_input_file(tmp_path / "data", job, 2, parts=3)
    assert_same_rows(job(spark, data_dir, root).collect(), expected_rows(job, data_dir))


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    jobs.stream_upsert_reports(spark, odd_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_bad_responses_are_quarantined_with_full_payload(spark, odd_dir, tmp_path):
    job = PageIngest(spark, str(tmp_path))
    job.catch_up(stream_table(spark, odd_dir, "feed_pages"))
    expected = [
        (row["page_id"], row["response_text"])
        for row in TABLES["feed_pages"]
        if parse_response_records(row) is None
    ]
    assert_same_rows(
        job.quarantine.read().select("page_id", "response_text").collect(), expected
    )


def test_streamed_master_schema_evolves_with_new_month_columns(spark, tmp_path):
    for part, file_id in enumerate([0, 8, 9]):
        data_dir = write_table(
            tmp_path / "data",
            "master_files",
            [TABLES["master_files"][file_id]],
            f"part-{part}",
        )
    job = SheetLoader(spark, str(tmp_path / "job"))
    job.catch_up(stream_table(spark, data_dir, "master_files", files_per_batch=1))
    assert job.master.read().selectExpr(
        "count(m_11_2022)", "count(m_13_2024)", "count(*)"
    ).first() == (4, 3, 10)
    assert job.quarantine.read().select("file_id", "missing_columns").collect() == [
        (8, "Agency, TOS")
    ]


def test_streamed_master_is_independent_of_batch_size(spark, tmp_path):
    for file_id, header in enumerate(["Subsidy $", "Subsidy %"]):
        sheet = {
            "file_id": file_id,
            "file_name": header,
            "csv_text": f"{header},{HEADER}\n{file_id}",
        }
        data_dir = write_table(
            tmp_path / "data", "master_files", [sheet], f"part-{file_id}"
        )

    def load_master(files_per_batch):
        job = SheetLoader(spark, str(tmp_path / f"job-{files_per_batch}"))
        job.catch_up(stream_table(spark, data_dir, "master_files", files_per_batch))
        return [row.asDict() for row in job.master.read().orderBy("file_id").collect()]

    assert load_master(1) == (single_batch_rows := load_master(2))
    assert sum(name.startswith("subsidy") for name in single_batch_rows[0]) == 2


def test_history_is_read_from_storage_only_on_state_overflow(
    spark, tmp_path, monkeypatch
):
    lookup_keys = set()
    original_look_up = AppendTable.look_up

    def spy_look_up(table, schema, keys, before):
        lookup_keys.update(key for (key,) in keys.collect())
        return original_look_up(table, schema, keys, before)

    monkeypatch.setattr(AppendTable, "look_up", spy_look_up)
    monkeypatch.setattr(reports, "REMEMBERED_VERSIONS", 10)
    job = jobs.stream_revision_alerts
    for part in range(3):
        data_dir = append_input_file(tmp_path / "data", job, part, parts=3)
        assert_same_rows(
            job(spark, data_dir, str(tmp_path / "job")).collect(),
            expected_rows(job, data_dir),
        )
    assert lookup_keys == {1}


def test_late_versions_retract_alert_and_remove_empty_group(spark, tmp_path):
    def make_version(record_id, day, riders, state):
        times = dict.fromkeys(("updated_at", "received_at"), datetime(2025, 1, day))
        report = {
            "report_id": 1,
            "report_date": date(2024, 7, 1),
            "riders": riders,
            "hq_state": state,
        }
        return {"record_id": record_id, **report, **times}

    def run_batch(part, *versions):
        data_dir = write_table(tmp_path / "data", "feed_records", list(versions), part)
        alerts = jobs.stream_revision_alerts(spark, data_dir, str(tmp_path / "alerts"))
        totals = jobs.stream_monthly_totals(spark, data_dir, str(tmp_path / "totals"))
        return (
            alerts.select("prior_record_id", "record_id").collect(),
            totals.select("state", "riders").collect(),
        )

    assert run_batch(
        "first", make_version(1, 1, 100, "TX"), make_version(3, 3, 200, "TX")
    ) == ([(1, 3)], [("TX", 200)])
    assert run_batch("late", make_version(2, 2, 150, "NV")) == ([], [("TX", 200)])
    assert run_batch("moved", make_version(4, 4, 0, "NV")) == ([(3, 4)], [("NV", 0)])
