"""Tests for sequence packing against brute-force best fit, and for the text-to-sequence round trip."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farebox.llm import jobs
from farebox.llm.packing import best_fit, pack_documents, build_packed_sequences
from tests.llm.made_up import edge_case_rows, make_corpus, make_document, generate_text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 3), st.integers(0, 9)),
        min_size=1,
        max_size=40,
    )
)
def test_best_fit_assigns_each_chunk_to_fullest_compatible_bin(chunks):
    bins, expected = [], []
    for length, source, cluster in chunks:
        used = [sum(chunk[0] for chunk in items) for items in bins]
        compatible = [
            n
            for n, items in enumerate(bins)
            if all(source != x[1] and cluster != x[2] for x in items)
        ]
        best_bin = max(
            (n for n in compatible if used[n] + length <= 10),
            key=used.__getitem__,
            default=len(bins),
        )
        bins += [[]] * (best_bin == len(bins))
        expected.append((best_bin, [*used, 0][best_bin]))
        bins[best_bin].append((length, source, cluster))
    lengths, sources, clusters = zip(*chunks)
    assert (
        best_fit(lengths, [1 << n for n in sources], [1 << n for n in clusters], 10)
        == expected
    )


def test_bins_are_nearly_full_and_conflict_free_across_groups(spark):
    rng = random.Random(0)
    texts = [f"{n % 500}".ljust(3 + n % 500 % 150) for n in range(3000)]
    docs = make_corpus(
        spark,
        [
            make_document(n, text, source=f"s{max(rng.randint(-5, 10), 0)}")
            for n, text in enumerate(texts)
        ],
    )
    chunks = pack_documents(docs, F.length("text"), 100, group_pieces=1000).collect()
    assert sorted(
        pack_documents(
            docs.repartition(3), F.length("text"), 100, group_pieces=1000
        ).collect()
    ) == sorted(chunks)
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        assert (
            chunk.bin_offset
            == sum(other.n_tokens for other in bins[chunk.bin_id])
            <= 100 - chunk.n_tokens
        )
        assert all(
            other.source != chunk.source and texts[other.doc_id] != texts[chunk.doc_id]
            for other in bins[chunk.bin_id]
        )
        bins[chunk.bin_id].append(chunk)
    assert (
        sum(chunk.n_tokens for chunk in chunks)
        == sum(map(len, texts))
        > 0.98 * 100 * len(bins)
    )


def test_empty_texts_do_not_affect_bin_assignments(spark):
    texts = [
        ("a", "v" * 6),
        ("a", "w" * 5),
        ("a", ""),
        ("a", None),
        ("b", "x" * 4),
        ("b", ""),
        ("c", "y" * 3),
    ]
    docs = make_corpus(
        spark,
        [
            make_document(n, text, source=source)
            for n, (source, text) in enumerate(texts)
        ],
    )
    chunks = pack_documents(docs, F.length("text"), 10).collect()
    assignments = {chunk.doc_id: (chunk.bin_id, chunk.bin_offset) for chunk in chunks}
    assert assignments == {
        0: (0, 0),
        4: (0, 6),
        1: (1, 0),
        6: (1, 5),
        **dict.fromkeys([2, 3, 5], (None, None)),
    }


def test_packing_constraints_can_be_disabled(spark):
    docs = make_corpus(spark, [make_document(n, "same") for n in range(6)])
    assert (
        pack_documents(docs, lit(1), 8, lit(None), lit(None))
        .select("bin_id")
        .distinct()
        .count()
        == 1
    )
    assert (
        pack_documents(docs, lit(1), 8, lit(None), col("doc_id") % 2)
        .select("bin_id")
        .distinct()
        .count()
        == 3
    )


def test_near_duplicates_from_different_sources_are_packed_separately(
    spark, tmp_path, tokenizer
):
    near_duplicates = [(1, generate_text(1), "a"), (2, f"{generate_text(1)} end", "b")]
    without_ids = [
        (None, generate_text(2), "c"),
        (None, f"{generate_text(2)} end", "d"),
    ]
    blank = [(3, " \n", "e"), (4, " \n", "f")]
    docs = make_corpus(
        spark,
        [
            make_document(n, text, source=source)
            for n, text, source in near_duplicates + without_ids + blank
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    chunks = jobs.pack_sequences(spark, str(tmp_path)).collect()
    bins = {chunk.source: chunk.bin_id for chunk in chunks}
    assert bins["a"] != bins["b"] and bins["c"] != bins["d"] and bins["e"] != bins["f"]
    assert len(chunks) == 6 and len(set(bins.values())) == 2


def test_token_count_matches_encoded_length(spark, tokenizer):
    rng = random.Random(0)
    parts = [*"ab1.'é𝔸\xa0\n\t   ", "'s", "the"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(2000)]
    token_counts = make_corpus(
        spark, [make_document(0, text) for text in [None, *texts]]
    ).select("text", tokenizer.count("text"))
    encoding = tokenizer.encoding()
    assert all(
        count == len(encoding.encode_ordinary(text or ""))
        for text, count in token_counts.collect()
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    awkward, nothing, tokenizer
):
    plan = pack_documents(awkward, tokenizer.count("text"), 512)
    sequences = dict(
        build_packed_sequences(awkward, plan, tokenizer)
        .select("bin_id", "token_ids")
        .collect()
    )
    tokens = defaultdict(list)
    for chunk in plan.orderBy("token_start").collect():
        tokens[chunk.doc_id, chunk.key, chunk.copy_no] += sequences.get(
            chunk.bin_id, []
        )[chunk.bin_offset :][: chunk.n_tokens]
    encoding = tokenizer.encoding()
    decoded = Counter((key[0], encoding.decode(ids)) for key, ids in tokens.items())
    assert decoded == Counter(
        (row["doc_id"], row["text"] or "") for row in edge_case_rows()
    )
    assert pack_documents(nothing, tokenizer.count("text"), 512).collect() == []
