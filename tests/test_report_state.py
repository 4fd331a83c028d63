"""Tests for state handling and execution cost of the report revision streams. All records are synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest

from farebox.expected_sql import load_expected_sql
from farebox.sinks.incremental import AppendTable
from farebox.sources.tables import stream_table
from farebox.streaming import jobs
from farebox.streaming.reports import REMEMBERED_VERSIONS, MonthlyTotals, RevisionAlerts
from tests.compare import assert_same_rows, run_sql
from tests.samples import write_table

JOBS = [jobs.stream_monthly_totals, jobs.stream_revision_alerts]
OVERFLOW_VERSION_COUNT = REMEMBERED_VERSIONS + 6


def version(record_id, report_id, **overrides):
    times = dict.fromkeys(
        ("updated_at", "received_at"),
        datetime(2025, 1, 1) + timedelta(microseconds=record_id // 2),
    )
    report = {
        "report_date": date(2024, 7, 1),
        "riders": 10 ** (record_id % 3),
        "hq_state": f"S{record_id % 5}",
    }
    return {
        "record_id": record_id,
        "report_id": report_id,
        **report,
        **times,
        **overrides,
    }


@pytest.fixture
def after(spark, tmp_path):
    """Return a function that appends an input batch, runs a job and collects its result."""
    part_numbers = iter(range(100))

    def run_batch(job, *records):
        data_dir = write_table(
            tmp_path / "data",
            "feed_records",
            list(records),
            f"part-{next(part_numbers)}",
        )
        return job(spark, data_dir, str(tmp_path / "job")).collect()

    return run_batch


@pytest.fixture
def assert_right_after(after, tmp_path):
    def check_batch(job, *records):
        assert_same_rows(
            after(job, *records),
            run_sql(load_expected_sql(job), str(tmp_path / "data")),
        )

    return check_batch


def test_totals_scan_and_shuffle_once_without_python_udfs(
    spark, odd_dir, tmp_path, capsys
):
    query = MonthlyTotals(spark, str(tmp_path)).start(
        stream_table(spark, odd_dir, "feed_records"), availableNow=True
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plan)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_alerts_reshuffle_only_revised_reports(spark, tmp_path):
    records = [version(n, n) for n in range(500)] + [version(1000, 3), version(7, 7)]
    job = RevisionAlerts(spark, str(tmp_path / "job"))
    data_dir = write_table(tmp_path, "feed_records", records)
    query = job.start(stream_table(spark, data_dir, "feed_records"), availableNow=True)
    query.awaitTermination()
    sc = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    stages = {
        sid
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        500
        <= sum(
            sc.statusStore().lastStageAttempt(sid).shuffleWriteRecords()
            for sid in stages
        )
        < 550
    )
    assert job.result().select("prior_record_id", "record_id").collect() == [(3, 1000)]


def test_single_version_is_compared_with_versions_from_later_batches(
    assert_right_after,
):
    assert_right_after(
        jobs.stream_revision_alerts,
        version(4, 1),
        version(5, 2),
        version(6, 3),
        version(7, 3),
    )
    assert_right_after(
        jobs.stream_revision_alerts, version(0, 1), version(9, 2), version(6, 3)
    )


@pytest.mark.parametrize("job", JOBS)
def test_report_versions_overflow_state_in_single_batch(
    assert_right_after, monkeypatch, job
):
    lookup_keys = set()
    original_look_up = AppendTable.look_up

    def spy_look_up(table, schema, keys, before):
        lookup_keys.update(key for (key,) in keys.collect())
        return original_look_up(table, schema, keys, before)

    monkeypatch.setattr(AppendTable, "look_up", spy_look_up)
    revisions = [version(10 + n, 1) for n in range(OVERFLOW_VERSION_COUNT)]
    assert_right_after(job, version(1, 1), version(2, 2))
    assert_right_after(job, *revisions, version(3, 2))
    assert_right_after(
        job,
        *[revisions[-1]] * OVERFLOW_VERSION_COUNT,
        version(5, 1),
        version(4, 2),
        version(3, 2),
    )
    assert lookup_keys <= {1}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("without_id", [3, OVERFLOW_VERSION_COUNT])
def test_handles_nulls_duplicates_and_empty_batch(assert_right_after, job, without_id):
    records = [version(10 + n, None) for n in range(without_id)]
    records += [
        version(1, 1),
        version(2, 1),
        version(3, -5),
        version(4, -5, report_date=None),
    ]
    records += [
        version(5, 2**40, hq_state=None),
        version(6, 2**40, hq_state=' "a,\n', riders=None),
    ]
    assert_right_after(job, *records, *records[::2])
    assert_right_after(job)


def test_null_report_ids_do_not_revise_earlier_batches(after):
    after(jobs.stream_monthly_totals, version(1, None), version(2, None))
    assert sorted(
        row.state for row in after(jobs.stream_monthly_totals, version(3, None))
    ) == ["S2", "S3"]


def test_null_updated_at_sorts_as_oldest_version(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "feed_records", [version(1, 1), version(2, 1, updated_at=None)]
    )
    assert jobs.stream_monthly_totals(spark, data_dir).select("state").collect() == [
        ("S1",)
    ]
    assert jobs.stream_revision_alerts(spark, data_dir).select(
        "prior_record_id", "record_id"
    ).collect() == [(2, 1)]
