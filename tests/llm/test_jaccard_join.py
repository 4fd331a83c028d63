"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from farebox.llm import jaccard_join, jobs
from farebox.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from farebox.llm.minhash import Banding, choose_banding
from tests.brute_force import read_table_rows
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    edge_case_rows,
    make_corpus,
    make_document,
    generate_text,
    with_colliding_columns,
    split_words,
)


def brute_force_jaccard_join(rows):
    word_lists = [split_words((row["text"] or "").lower()) for row in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    clusters = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for (a, left), (b, right) in combinations(enumerate(shingles), 2):
        if (
            left
            and 0.8 <= len(right) / len(left) <= 1.25
            and 9 * len(left & right) >= 4 * (len(left) + len(right))
        ):
            link_counts.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    ids = [row["doc_id"] for row in rows]
    cluster_ids = [
        min((ids[i] for i in cluster if ids[i] is not None), default=None)
        for cluster in clusters
    ]
    return [(ids[n], cluster_ids[n], link_counts[n]) for n in range(len(rows))]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_same_rows(
        jobs.join_similar_documents(spark, sample_dir).collect(),
        brute_force_jaccard_join(read_table_rows(sample_dir, "documents")),
    )


def test_handles_dense_clusters_chains_and_edge_cases_across_blocks(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text("crowd", 150), rng.randint(0, 3), rng)
        for _ in range(120)
    ] + [generate_text("chain", 150)]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    # The eight- and nine-word texts share four of five shingles, which is exactly the similarity threshold.
    texts += [
        "a b c d e f g h",
        "A  b c d e f g h i",
        "a b c d e f g",
        "one",
        "ONE\n",
        "one two",
        generate_text("no id"),
    ]
    rng.shuffle(texts)
    rows = edge_case_rows() + [
        make_document(100 + n, text) for n, text in enumerate(texts)
    ]
    clustered = cluster_near_duplicates(
        with_colliding_columns(make_corpus(spark, rows))
    )
    assert_same_rows(
        clustered.select("doc_id", "class_id", "n_links").collect(),
        brute_force_jaccard_join(rows),
    )


def test_keeps_one_row_per_cluster(awkward, nothing):
    deduplicated = drop_near_duplicates(
        awkward.unionByName(
            awkward.filter("doc_id = 7").withColumn("doc_id", awkward.doc_id + 10)
        )
    )
    assert Counter(deduplicated.collect()) == Counter(set(awkward.collect()))
    assert drop_near_duplicates(nothing).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_banding_uses_fewest_bands_that_meet_target_recall(threshold):
    bands, rows = banding = choose_banding(threshold, 0.999, 128)
    assert bands * rows <= 128 and Banding(bands - 1, rows).recall(
        threshold
    ) < 0.999 <= banding.recall(threshold)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(threshold, 0.999, 2)
