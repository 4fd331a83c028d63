"""Tests for each pipeline stage in isolation, using edge-case rows that upstream stages would normally remove."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import split_words


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write labels with no negative examples and a single language, so that no stage downsamples the corpus."""
    labels = [(1, 1), (4, 1), (5, 1), (5, 1), (7, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.select_quality, corpus_pipeline.mix_domains]
)
def test_sampling_drops_only_blank_texts(spark, awkward, data_dir, stage):
    result = stage(spark, awkward, data_dir)
    assert result.dtypes == awkward.dtypes
    assert Counter(result.collect()) == Counter(
        row for row in awkward.collect() if split_words(row.text)
    )


def test_line_dedup_keeps_blank_texts_and_recomputes_n_chars(spark, awkward, data_dir):
    result = corpus_pipeline.deduplicate_lines(spark, awkward, data_dir)
    expected = [
        row.asDict() | {"n_chars": None if row.text is None else len(row.text)}
        for row in awkward.collect()
    ]
    assert result.dtypes == awkward.dtypes
    assert Counter(map(tuple, result.collect())) == Counter(
        tuple(row.values()) for row in expected
    )


def test_document_dedup_keeps_blank_texts_and_removes_duplicate_rows(
    spark, awkward, data_dir
):
    result = corpus_pipeline.deduplicate_documents(
        spark, awkward.union(awkward), data_dir
    )
    assert result.dtypes == awkward.dtypes
    assert Counter(result.collect()) == Counter(set(awkward.collect()))


def test_packing_assigns_bin_to_every_row_with_tokens(
    spark, awkward, data_dir, tokenizer
):
    first_chunks = (
        corpus_pipeline.pack_sequences(spark, awkward, data_dir)
        .filter("token_start = 0")
        .collect()
    )
    actual = Counter(
        (chunk.doc_id, chunk.source, chunk.bin_id is not None) for chunk in first_chunks
    )
    assert actual == Counter(
        (row.doc_id, row.source, bool(row.text)) for row in awkward.collect()
    )
    duplicates = [chunk for chunk in first_chunks if chunk.doc_id == 5]
    assert {chunk.copy_no for chunk in duplicates} == {0, 1} and duplicates[
        0
    ].bin_id != duplicates[1].bin_id
