"""Tests for the domain classifier and for fitting sampling rates to target domain weights."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from farebox.llm import jobs
from farebox.llm.domains import DomainClassifier
from farebox.llm.mixing import fit_mixture
from farebox.sources.tables import read_table
from tests.llm.made_up import make_corpus, make_document, generate_text, split_words


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        make_document(n, generate_text(n, 200, lang), lang)
        for n in range(10)
        for lang in ("aa", "zz")
    ] + [make_document(1, "x", None)]
    return DomainClassifier.train(
        make_corpus(spark, rows).withColumnRenamed("lang", "domain")
    )


@pytest.fixture
def short_mixed_texts(spark):
    return make_corpus(
        spark,
        [
            make_document(
                n, f"{generate_text(n, 1 + n % 4)} {generate_text(n, n % 7 // 2, 'zz')}"
            )
            for n in range(2000)
        ],
    )


def domain_tokens(rows, weight_col):
    return sum(row[weight_col] * row.n_tokens * np.array(row.posterior) for row in rows)


def test_classifies_and_rebalances_unlabelled_documents_by_language(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rates = jobs.mix_domains(spark, sample_dir)
    held_out = rates.join(labels, "doc_id", "left_anti").join(docs, "doc_id")
    assert (
        held_out.agg(avg((col("domain") == col("lang")).cast("int"))).first()[0] > 0.95
    )
    rows = rates.withColumn("once", lit(1)).collect()
    counts = domain_tokens(rows, "once")
    assert domain_tokens(rows, "rate") == pytest.approx(
        counts.sum() * counts**0.5 / (counts**0.5).sum(), rel=2e-3
    )


def test_meets_token_targets_with_soft_domain_assignments(
    short_mixed_texts, classifier
):
    mixture = fit_mixture(short_mixed_texts, classifier, {"aa": 1, "zz": 2}, budget=0.5)
    rows = mixture.rates.collect()
    assert sum(0.1 < row.posterior[0] < 0.9 for row in rows) > 500
    assert (
        0 <= min(row.rate for row in rows) < 0.01 and max(row.rate for row in rows) <= 8
    )
    targets = sum(row.n_tokens for row in rows) * np.array([1, 2]) / 6
    assert domain_tokens(rows, "rate") == pytest.approx(targets, rel=1e-3)
    # Stochastic rounding adds Bernoulli variance p * (1 - p), where p is the fractional part of the rate.
    variance = sum(
        row.rate
        % 1
        * (1 - row.rate % 1)
        * (row.n_tokens * np.array(row.posterior)) ** 2
        for row in rows
    )
    assert np.all(
        np.abs(domain_tokens(rows, "copies") - targets) < 3 * np.sqrt(variance)
    )
    assert Counter(
        row.doc_id for row in mixture.resample(short_mixed_texts).collect()
    ) == +Counter({row.doc_id: row.copies for row in rows})


def test_unreachable_target_is_capped_by_max_rate(spark, classifier):
    docs = make_corpus(
        spark,
        [
            make_document(n, generate_text(n, 100, "aa" if n else "zz"))
            for n in range(20)
        ],
    )
    mixture = fit_mixture(docs, classifier, {"aa": 1, "zz": 1}, max_rate=3)
    assert mixture.expected_tokens == pytest.approx({"aa": 1000, "zz": 300}, rel=1e-3)
    with pytest.raises(ValueError, match="no examples"):
        fit_mixture(docs, classifier, {"other": 1})


def test_handles_edge_case_rows_and_empty_input(awkward, nothing, classifier):
    mixture = fit_mixture(awkward, classifier)
    assert sum(mixture.target_tokens.values()) == pytest.approx(
        sum(len(split_words(row.text)) for row in awkward.collect())
    )
    assert mixture.rates.filter("doc_id = 5").select("n_tokens").collect() == [(80,)]
    assert fit_mixture(nothing, classifier).resample(nothing).collect() == []


def test_sampling_rate_equals_budget_without_training_examples(awkward, nothing):
    untrained = DomainClassifier.train(nothing.withColumnRenamed("lang", "domain"))
    doubled = fit_mixture(awkward, untrained, budget=2).resample(awkward)
    assert Counter(doubled.collect()) == Counter(
        2 * [row for row in awkward.collect() if split_words(row.text)]
    )
