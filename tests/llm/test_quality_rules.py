"""Tests for quality counts and quantile sketches against exact reference values, and for adaptive thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from farebox.llm import jobs, quantiles
from farebox.llm.quality_rules import COUNT_COLUMNS, filter_documents, evaluate_quality
from farebox.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    edge_case_rows,
    make_corpus,
    make_document,
    generate_text,
    with_colliding_columns,
    split_words,
)


def expected_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab#𝔸\xa0    \n\n\r\x0b", k=rng.randint(0, 400)))
        for _ in range(300)
    ]
    rows = edge_case_rows() + [
        make_document(100 + n, text)
        for n, text in enumerate([*texts, "again " * 50_000])
    ]
    result = evaluate_quality(with_colliding_columns(make_corpus(spark, rows)))
    expected = [(row["doc_id"], *expected_quality_counts(row["text"])) for row in rows]
    assert_same_rows(
        result.select("doc_id", *COUNT_COLUMNS, "base_failed").collect(), expected
    )
    assert result.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 5000)
    df = spark.createDataFrame(
        [(n % 7, float(value)) for n, value in enumerate(values)],
        "part int, value double",
    )
    merged = quantiles.merge(quantiles.build_quantile_sketch(df, ["part"], "value"), [])
    estimated = quantiles.estimate_quantiles(
        merged, [], {"low": 0.01, "median": 0.5, "high": 0.99}
    ).first()
    exact = np.quantile(values, [0.01, 0.5, 0.99], method="inverted_cdf")
    assert list(estimated) == pytest.approx(
        [5000, *exact], rel=quantiles.RELATIVE_ERROR
    )


def test_outlier_thresholds_adapt_to_source(spark, as_on_a_cluster):
    def make_markup(seed):
        return generate_text(seed).replace(" ", "# ")

    rows = [make_document(n, generate_text(n)) for n in range(600)] + [
        make_document(n, make_markup(n), source="code") for n in range(600, 720)
    ]
    outliers = [
        make_document(1000, make_markup(0)),
        make_document(1001, make_markup(0), source="new"),
        make_document(1002, make_markup(0), "zz"),
    ]
    result = evaluate_quality(make_corpus(spark, rows + outliers))
    assert_same_rows(
        result.filter("NOT kept").select("doc_id", "outliers").collect(),
        [(n, ["symbols"]) for n in (1000, 1001, 1002)],
    )


def test_rules_agree_with_quality_labels_on_sample_data(spark, sample_dir):
    result = jobs.apply_quality_rules(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = result.filter("NOT base_failed").collect()
    assert sum(row.kept == (row.quality == 1) for row in rows) > 0.98 * len(rows)


def test_filter_returns_passing_rows_unchanged(awkward, nothing):
    filtered = filter_documents(awkward)
    assert filtered.columns == awkward.columns and filtered.exceptAll(awkward).isEmpty()
    assert Counter(row.doc_id for row in filtered.collect()) == {
        4: 1,
        5: 2,
        6: 2,
        None: 1,
    }
    assert filter_documents(nothing).collect() == []
