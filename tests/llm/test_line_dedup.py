"""Tests for patience diff and the removal of duplicate blocks from later documents."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import jobs
from farebox.llm.line_dedup import flag_duplicate_lines, remove_duplicate_blocks
from farebox.llm.patience import align
from tests.brute_force import read_table_rows
from tests.llm.made_up import make_corpus, make_document, generate_text

# Uppercase letters map to lines long enough to be a block on their own; lowercase letters map to 15-character lines.
LINES = {name: name * (60 if name.isupper() else 15) for name in "ABCDEFGHabcdefgh"} | {
    "_": " "
}


def text_of(names):
    return "\n".join(LINES[name] for name in names)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abcdefgh", max_size=14), st.text("abcdefgh", max_size=14))
def test_align_matches_equal_items_in_order(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(matches))
    assert len(align(left, left)) == len(left)


@settings(max_examples=200, deadline=None, database=None)
@given(st.permutations(range(9)))
def test_align_finds_longest_common_subsequence_of_unique_items(shuffled):
    lcs_lengths = {}
    for item in shuffled:
        lcs_lengths[item] = 1 + max(
            (length for previous, length in lcs_lengths.items() if previous < item),
            default=0,
        )
    assert len(align(range(9), shuffled)) == max(lcs_lengths.values())


def test_removes_duplicate_blocks(spark, as_on_a_cluster):
    cases = [
        ("ABabcCD", "ABabcCD"),
        ("ABabcCD", ""),
        ("EABF", "EF"),
        ("CDdAB", "d"),
        ("eabcf", "ef"),
        ("gabh", "gabh"),
        ("_A_B_G", "__G"),
        ("HHAAHA", "HHH"),
    ]
    docs = make_corpus(
        spark,
        [make_document(n, text_of(before)) for n, (before, _) in enumerate(cases)][
            ::-1
        ],
    )
    rows = (
        remove_duplicate_blocks(docs)
        .orderBy("doc_id")
        .select("text", "n_lines_removed")
        .collect()
    )
    assert rows == [
        (text_of(after), len(before) - len(after)) for before, after in cases
    ]


def test_keeps_only_first_occurrence_of_frequent_lines_and_passages(spark):
    texts = [f"{LINES['A']}\n{generate_text(n)}" for n in range(80)]
    texts += [
        f"{generate_text(n)}\n {LINES['B']}\r\n{LINES['C']}" for n in range(80, 160)
    ]
    rows = remove_duplicate_blocks(
        make_corpus(spark, [make_document(n, text) for n, text in enumerate(texts)])
    ).orderBy("doc_id")
    assert [row.text for row in rows.collect()] == [
        texts[n] if n in (0, 80) else generate_text(n) for n in range(160)
    ]


@pytest.mark.parametrize("holders", [40, 4000])
def test_removes_duplicate_line_regardless_of_document_frequency(spark, holders):
    texts = [f"{generate_text(n)}\n{LINES['A']}" for n in range(holders)]
    rows = remove_duplicate_blocks(
        make_corpus(spark, [make_document(n, text) for n, text in enumerate(texts)])
    ).orderBy("doc_id")
    assert [row.text for row in rows.collect()] == texts[:1] + [
        generate_text(n) for n in range(1, holders)
    ]


def test_removes_whole_block_when_its_lines_first_appear_in_different_documents(spark):
    before = ["A", "a", "b", "c", "Aa", "BAaC", "bA", "DbAE", "abc", "FabcG"]
    after = ["A", "a", "b", "c", "a", "BC", "b", "DE", "abc", "FG"]
    docs = make_corpus(
        spark, [make_document(n, text_of(names)) for n, names in enumerate(before)]
    )
    assert [
        row.text for row in remove_duplicate_blocks(docs).orderBy("doc_id").collect()
    ] == list(map(text_of, after))


def test_matches_brute_force_on_random_texts(spark, as_on_a_cluster):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ABCabcdefgh", k=rng.randint(1, 12))) for _ in range(400)
    ]
    seen, expected = set(), []
    for names in texts:
        shared = [
            (i, j)
            for i, j in combinations(range(len(names) + 1), 2)
            if names[i:j] in seen
        ]
        removed = {
            pos
            for i, j in shared
            if sum(len(LINES[name]) for name in names[i:j]) >= 40
            for pos in range(i, j)
        }
        expected.append(
            text_of(name for pos, name in enumerate(names) if pos not in removed)
        )
        seen |= {names[i:j] for i, j in combinations(range(len(names) + 1), 2)}
    docs = make_corpus(
        spark, [make_document(n, text_of(names)) for n, names in enumerate(texts)]
    )
    assert [
        row.text for row in remove_duplicate_blocks(docs).orderBy("doc_id").collect()
    ] == expected


def test_keeps_first_occurrences_and_deduplicates_long_lines_on_sample_data(
    spark, sample_dir
):
    def build_inverted_index(rows):
        doc_ids_by_line = {}
        for doc_id, text in sorted(rows):
            for line in {line.strip() for line in text.split("\n")} - {""}:
                doc_ids_by_line.setdefault(line, []).append(doc_id)
        return doc_ids_by_line

    before = build_inverted_index(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    after = build_inverted_index(
        jobs.deduplicate_lines(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert {line: ids[0] for line, ids in after.items()} == {
        line: ids[0] for line, ids in before.items()
    }
    assert (
        all(len(ids) == 1 for line, ids in after.items() if len(line) >= 100)
        and after != before
    )


def test_flags_heavily_repeated_line_in_one_pass():
    assert all(flag_duplicate_lines([7] * 200_000, [50] * 200_000, [[7]], 40))


def test_leaves_edge_case_rows_unchanged(awkward, nothing):
    assert Counter(
        remove_duplicate_blocks(awkward).drop("n_lines_removed").collect()
    ) == Counter(awkward.collect())
    assert remove_duplicate_blocks(nothing).collect() == []


def test_duplicate_rows_drop_only_blocks_from_earlier_documents(spark):
    shared, first, unique = (
        generate_text(name, 60) for name in ("shared", "first", "own")
    )
    rows = [make_document(1, f"{first}\n{shared}")] * 2 + [
        make_document(2, f"{shared}\n{unique}")
    ] * 3
    result = (
        remove_duplicate_blocks(make_corpus(spark, rows))
        .select("doc_id", "text", "n_lines_removed")
        .collect()
    )
    assert sorted(result) == [(1, f"{first}\n{shared}", 0)] * 2 + [(2, unique, 1)] * 3
