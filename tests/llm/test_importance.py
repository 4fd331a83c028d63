"""Tests for word hashing and the importance resampling built on it."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import jobs
from farebox.llm.hashing import hash_ngrams, hash_words
from farebox.llm.importance import importance_sample, filter_by_importance
from farebox.sources.tables import read_table
from tests.llm.made_up import make_corpus, make_document, generate_text, split_words


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aaaab\0é𝔸\xa0 \t\n", max_size=60), max_size=6),
    st.integers(1, 5),
)
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    word_lists = [split_words(text) for text in texts]
    ngrams = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))]
        for words in word_lists
    ]
    hashed = hash_ngrams(hash_words(pa.array(texts, pa.string())), n)
    assert hashed.counts.tolist() == [len(doc_ngrams) for doc_ngrams in ngrams]
    all_ngrams = [ngram for doc_ngrams in ngrams for ngram in doc_ngrams]
    assert (
        len(set(zip(all_ngrams, hashed.values)))
        == len(set(all_ngrams))
        == len(set(hashed.values))
    )


def test_predicts_held_out_quality_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    sample = jobs.sample_by_quality(docs, labels.filter("doc_id % 3 > 0"))
    held_out = sample.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert sample.count() == docs.count()
    assert sum(row.kept == (row.quality == 1) for row in held_out) > 0.95 * len(
        held_out
    )


def test_samples_documents_in_proportion_to_weight(spark, as_on_a_cluster):
    docs = make_corpus(spark, [make_document(n, "ab"[n % 2]) for n in range(40_000)])
    target = make_corpus(
        spark, [make_document(n, "aaab"[n % 4]) for n in range(40_000)]
    )
    rows = importance_sample(docs, target, 0.05, buckets=101, passage_words=1).collect()
    weights = {row.doc_id % 2: math.exp(row.log_weight) for row in rows}
    # A single-word text has two features: the unigram and the bigram starting with it.
    assert weights == pytest.approx({0: 1.5**2, 1: 0.5**2}, rel=0.01)
    sampled = [row for row in rows if row.kept]
    assert (
        len(sampled) == 2000
        and min(row.sampling_score for row in sampled)
        == sorted(row.sampling_score for row in rows)[-2000]
    )
    assert sum(row.doc_id % 2 == 0 for row in sampled) / 2000 == pytest.approx(
        2.25 / 2.5, abs=0.03
    )


def test_full_sample_drops_only_blank_texts(spark, awkward):
    filtered = filter_by_importance(
        awkward,
        make_corpus(
            spark, [make_document(1, generate_text(1)), make_document(2, None)]
        ),
        1.0,
    )
    assert filtered.columns == awkward.columns
    assert sorted(filtered.collect(), key=repr) == sorted(
        (row for row in awkward.collect() if split_words(row.text)), key=repr
    )


def test_empty_target_gives_uniform_weights_and_empty_corpus_gives_no_rows(
    awkward, nothing
):
    rows = importance_sample(awkward, nothing, 0.0).collect()
    assert not any(row.kept for row in rows) and all(
        abs(row.log_weight or 0) < 1e-6 for row in rows
    )
    assert importance_sample(nothing, awkward, 0.5).collect() == []
