"""End-to-end pipeline tests and checks shared across corpus jobs."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from farebox.llm import jobs
from farebox.sinks.scratch import materialize
from tests.llm.made_up import (
    edge_case_rows,
    make_corpus,
    make_document,
    generate_text,
    with_colliding_columns,
    split_words,
)


def write_tables(spark, data_dir, docs, labels):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_every_stage_takes_effect(spark, tmp_path, tokenizer):
    langs = {n: "zz" if n % 5 == 0 else "aa" for n in range(100, 300)}
    good = [
        make_document(n, generate_text(n, 150, lang), lang, f"s{n % 7}")
        for n, lang in langs.items()
    ]
    spam = [make_document(n, f"BUY!! NOW!! {n} " * 40) for n in range(300, 340)]
    duplicate_texts = [
        generate_text(101, 150),
        f"{generate_text(401)}\n{generate_text(102, 150)}",
        generate_text(103, 149),
    ]
    duplicates = [
        make_document(n, text) for n, text in enumerate(duplicate_texts, start=400)
    ]
    docs = with_colliding_columns(
        make_corpus(spark, good + spam + duplicates + edge_case_rows())
    )
    data_dir = write_tables(
        spark,
        tmp_path,
        docs,
        [(n, int(n < 300)) for n in range(100, 340, 2)] + [(1, None), (None, 1)],
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns[5:] == with_colliding_columns(spark.range(0)).columns[1:]
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    selected, line_deduped, doc_deduped, mixed, packed = (
        {row.doc_id for row in rows} for rows in results
    )
    assert selected >= {*langs, 400, 401, 402} and selected.isdisjoint([1, 2, 3])
    # The sampling fraction is one standard error (nine documents here) above the positive label rate.
    assert len(selected.intersection(range(300, 340))) <= 12
    assert selected - line_deduped == {400} and (
        generate_text(401),
        len(generate_text(401)),
    ) in [(row.text, row.n_chars) for row in results[1]]
    assert (
        line_deduped - doc_deduped == {402}
        and sum(row.doc_id == 5 for row in results[2]) == 1
    )

    before, after = (
        sum(len(split_words(row.text)) for row in rows if row.lang == "zz")
        for rows in results[2:4]
    )
    assert after > 1.4 * before and mixed < doc_deduped and packed == mixed
    assert Counter(row.doc_id for row in results[4] if row.token_start == 0) == Counter(
        row.doc_id for row in results[3]
    )


def test_empty_tables(spark, tmp_path, nothing, tokenizer):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, nothing, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.mix_domains,
        jobs.apply_quality_rules,
        jobs.shard_documents,
        jobs.report_personal_data,
    ],
)
def test_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, capsys, monkeypatch, job
):
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write(writer, path),
    )
    job(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
