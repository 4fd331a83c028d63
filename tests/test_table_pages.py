"""Tests for limit/offset pagination over a table."""

import json
from datetime import UTC, datetime

import pytest

from farebox.sources.paged_feed import REQUEST_COLUMNS, TablePages


@pytest.fixture
def source(spark, as_on_a_cluster):
    return TablePages(
        spark.range(1000).selectExpr("999 - id AS id"),
        "id",
        datetime.now(UTC),
        page_size=10,
    )


def make_requests(spark, pages):
    return spark.createDataFrame(
        [(0, 0, page_no, *page) for page_no, page in enumerate(pages)],
        list(REQUEST_COLUMNS),
    )


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    child_total = sum(
        count_shuffled_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_shuffles_only_requested_rows_once(spark, source, settings):
    settings("spark.sql.adaptive.enabled", "false")
    responses_df = source.answer(
        make_requests(spark, [(10, offset) for offset in range(500, 700, 10)])
    )
    assert (
        sum(len(json.loads(row.response_text)) for row in responses_df.collect()) == 200
    )
    assert count_shuffled_rows(responses_df._jdf.queryExecution().executedPlan()) < 250


@pytest.mark.parametrize(
    "pages", [[(10, 0), (10, 7), (35, 9), (1, 19), (10, 995), (10, 1000)], [(10, 5000)]]
)
def test_supports_arbitrary_limit_and_offset(spark, source, pages):
    result = {
        row.page_no: json.loads(row.response_text)
        for row in source.answer(make_requests(spark, pages)).collect()
    }
    records = [{"id": str(n)} for n in range(1000)]
    assert result == {
        page_no: records[offset : offset + limit]
        for page_no, (limit, offset) in enumerate(pages)
    }
