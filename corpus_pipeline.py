"""Five-stage pipeline of ``farebox.llm`` operators that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns, including extra columns with any name. Texts are never truncated, null ids
sort last, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from farebox.llm import jobs
from farebox.llm.corpus import filter_by_keys, unique_column_name
from farebox.llm.jaccard_join import drop_near_duplicates
from farebox.llm.line_dedup import remove_duplicate_blocks
from farebox.operators.partitioning import repartition_small_scan
from farebox.sinks.scratch import materialize
from farebox.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using highly rated documents as the target distribution.

    Null and blank texts are dropped; nulls in other columns do not exclude a row. Duplicate rows are kept or dropped
    together, and rows tied at the sampling cutoff are kept.
    """
    return filter_by_keys(
        docs,
        jobs.sample_by_quality(
            repartition_small_scan(docs), read_table(spark, sf_dir, "labels")
        ).filter("kept"),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and recompute ``n_chars``.

    Documents left blank by deduplication are dropped; those already null or blank are kept. Duplicate rows are not
    deduplicated against each other. Different texts with the same id are ordered by ascending hash.
    """
    removed_count_col = unique_column_name(docs, "removed")
    deduplicated_df = remove_duplicate_blocks(
        repartition_small_scan(docs), count_as=removed_count_col
    )
    filtered_df = deduplicated_df.filter(
        (col(removed_count_col) == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.drop(removed_count_col).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (word 5-gram Jaccard similarity of at least 0.8).

    Null and blank texts match no other document and are kept. Duplicate rows are reduced to one. Different texts
    with the same id are ordered by ascending hash.
    """
    return drop_near_duplicates(repartition_small_scan(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large domains and upsample small ones while preserving the total token count.

    Null and blank texts have no tokens and are dropped. Domains are inferred from the text, so a null ``lang`` has
    no effect. Duplicate rows are counted individually and get the same number of copies.
    """
    return jobs.fit_domain_mixture(
        repartition_small_scan(docs), read_table(spark, sf_dir, "labels")
    ).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences so that no two chunks in a sequence share a source or text.

    A null or empty text yields one empty chunk with no sequence, and null sources never conflict. Duplicate rows
    are all packed and distinguished by ``copy_no``. Length ties are broken by document order.
    """
    return jobs.build_packing_plan(repartition_small_scan(docs))


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("mixing", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
