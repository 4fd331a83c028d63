"""Document selection by importance resampling.

Two bag-of-n-grams models, fitted on the target text and on the full corpus, give each document a likelihood ratio.
Adding Gumbel noise to the log ratio and taking the top k is equivalent to sampling without replacement in proportion
to that ratio (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, log

from farebox.llm.corpus import (
    document_key,
    doc_id_from_key,
    filter_by_keys,
    deterministic_uniform,
)
from farebox.llm.hashing import Hashes, hash_ngrams, hash_words, split_text_batches
from farebox.operators.ordering import with_row_numbers
from farebox.sinks.scratch import materialize, run_concurrently

BUCKETS = 1 << 17
# Log ratios are summed over words, so a slight mismatch in a long text would outweigh a severe one in a short text.
# To normalize for length, each document's mean log ratio is scaled to a passage of this many words.
PASSAGE_WORDS = 256


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    sample_fraction: float,
    buckets: int = BUCKETS,
    passage_words: int = PASSAGE_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``log_weight``, ``sampling_score`` and ``kept`` for each row of ``docs``.

    ``target`` is any DataFrame with a ``text`` column. The top ``sample_fraction`` of all rows by score (rounded) is
    kept. Both models hash the unigrams and bigrams of the full texts into ``buckets`` buckets.
    Lowering ``passage_words`` flattens the weights, which makes the sample more diverse.

    A text with no words has a null weight and is never kept. Duplicate rows get the same score, and all rows tied
    at the cutoff are kept. If the target has no words, all log weights are 0 and the sample is uniform.
    """
    if not 0 <= sample_fraction <= 1:
        raise ValueError(f"keep_share must lie between 0 and 1, not {sample_fraction}")
    target_counts, corpus_counts = run_concurrently(
        docs.sparkSession,
        lambda: count_features(target, buckets),
        lambda: count_features(docs, buckets),
    )
    gumbel_noise = -log(-log(deterministic_uniform(seed, "importance", "key")))
    weighted = _compute_log_weights(
        docs, passage_words * compute_log_ratios(target_counts, corpus_counts)
    )
    scored = materialize(
        weighted.withColumn("sampling_score", col("log_weight") + gumbel_noise)
    )
    cutoff = _kth_largest(
        scored.select("sampling_score").dropna(),
        round(sample_fraction * scored.count()),
    )
    is_kept = coalesce(col("sampling_score") >= cutoff, lit(False))
    return scored.select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        "log_weight",
        "sampling_score",
        is_kept.alias("kept"),
    )


def filter_by_importance(
    docs: DataFrame, target: DataFrame, sample_fraction: float, **options: int
) -> DataFrame:
    """Return the rows of ``docs`` selected by ``importance_sample``, preserving all columns."""
    return filter_by_keys(
        docs, importance_sample(docs, target, sample_fraction, **options).filter("kept")
    )


def count_features(texts: DataFrame, buckets: int) -> np.ndarray:
    """Count unigrams and bigrams per hash bucket, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in split_text_batches(batches):
            for features in _hash_features(batch["text"], buckets):
                counts += np.bincount(features.values, minlength=buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), minlength=buckets
    )


def compute_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Compute the log ratio of target probability to corpus probability for each bucket.

    Additive smoothing of 0.5 makes the log counts nearly unbiased. Corpus counts also exclude the occurrence being
    scored (leave-one-out); otherwise every document outside a small target would appear dissimilar to it.
    """
    if not (target_counts.any() and corpus_counts.any()):
        return np.zeros(len(corpus_counts))
    return np.log((target_counts + 0.5) / target_counts.sum()) - np.log(
        np.maximum(corpus_counts - 0.5, 0.5) / corpus_counts.sum()
    )


def _hash_features(texts: pa.Array, buckets: int) -> list[Hashes]:
    unigrams = hash_words(texts)
    return [
        Hashes((ngrams.values % np.uint64(buckets)).astype(np.int64), ngrams.counts)
        for ngrams in (unigrams, hash_ngrams(unigrams, 2))
    ]


def _compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            unigrams, bigrams = _hash_features(batch["text"], len(log_ratios))
            total = sum(
                np.bincount(ngrams.owners(), log_ratios[ngrams.values], batch.num_rows)
                for ngrams in (unigrams, bigrams)
            )
            log_weights = pa.array(
                total / np.maximum(unigrams.counts, 1), mask=unigrams.counts == 0
            )
            yield pa.record_batch({"key": batch["key"], "log_weight": log_weights})

    keyed_docs = docs.select(document_key().alias("key"), "text")
    return keyed_docs.mapInArrow(
        score_partition,
        keyed_docs.select("key", lit(None).cast("double").alias("log_weight")).schema,
    )


def _kth_largest(scores: DataFrame, k: int) -> float:
    """Return the k-th largest score using a distributed sort, since k is far too large for ``limit``."""
    if k == 0:
        return float("inf")
    rows = (
        with_row_numbers(scores, [desc("sampling_score")], "place")
        .filter(col("place") == k)
        .collect()
    )
    return rows[0]["sampling_score"] if rows else float("-inf")
