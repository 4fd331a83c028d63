"""Jobs that run the corpus operators with production parameters on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) for a subset
of the documents, ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    least,
    length,
    lit,
    sha2,
    size,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
)

from farebox.llm import (
    jaccard_join,
    line_dedup,
    main_text,
    packing,
    pii,
    quality_rules,
    sharding,
)
from farebox.llm.corpus import sample_labelled_documents
from farebox.llm.domains import DomainClassifier
from farebox.llm.importance import importance_sample
from farebox.llm.mixing import DomainMixture, fit_mixture
from farebox.llm.neighbours import VectorIndex
from farebox.llm.pii_labelers import BASE_KINDS
from farebox.llm.tokenizer import Tokenizer
from farebox.sources.tables import read_for_parsing, read_table

# Maximum number of labelled documents used to train each classifier.
MAX_EXAMPLES = 15_000
SEQUENCE_TOKENS = 2048
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 16
NEIGHBOURS = 20
QUERY_EVERY = 20
TARGET_RECALL = 0.97


def mix_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain posterior, sampling rate and number of copies in the target mixture."""
    return fit_domain_mixture(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    ).rates.drop("key")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    deduplicated = line_dedup.remove_duplicate_blocks(_read_documents(spark, data_dir))
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def resample_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight and ``kept`` flag, with high-quality documents as the target."""
    return sample_by_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    ).drop("key")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    return quality_rules.evaluate_quality(_read_documents(spark, data_dir)).drop("key")


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a training sequence and offset. Near-duplicates never share a sequence."""
    docs = _read_documents(spark, data_dir)
    return build_packing_plan(
        docs,
        tokenizer_dir,
        jaccard_join.cluster_near_duplicates(docs).filter("n_links > 0"),
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        _read_documents(spark, data_dir)
    ).select("doc_id", "class_id", "n_links")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with a size and checksum for verifying the written shards."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII span count per base kind, a digest of those spans, and a list of all its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return pii.detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours of every 20th embedding, and the ``relaxation`` tuned for the target recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    index = VectorIndex.build(vectors)
    relaxation = index.tune(queries, NEIGHBOURS, TARGET_RECALL)
    return index.search(queries, NEIGHBOURS, relaxation).withColumn(
        "relaxation", lit(relaxation)
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    tree = main_text.train_block_tree(main_text.load_bundled_examples(spark))
    extracted = main_text.extract_main_text(
        read_for_parsing(spark, data_dir, "pages"), tree
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def sample_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run importance resampling with the documents labelled high quality as the target.

    The sample fraction is the fraction of positive labels. Since this is an estimate, one standard error is added
    to limit the loss of good documents to sampling error. If there are no labels, the fraction is 1.
    """
    is_positive = (col("quality") == 1).cast("int")
    upper_bound = avg(is_positive) + try_divide(
        stddev_pop(is_positive), sqrt(count(is_positive))
    )
    fraction = labels.agg(least(upper_bound, lit(1.0))).first()[0]
    return importance_sample(
        docs,
        sample_labelled_documents(docs, labels.filter("quality = 1"), MAX_EXAMPLES),
        fraction,
    )


def fit_domain_mixture(docs: DataFrame, labels: DataFrame) -> DomainMixture:
    """Upsample low-resource languages with square-root weights, using a classifier trained on labelled documents."""
    examples = sample_labelled_documents(docs, labels, MAX_EXAMPLES).select(
        "text", col("lang").alias("domain")
    )
    return fit_mixture(docs, DomainClassifier.train(examples))


def build_packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, clusters: DataFrame | None = None
) -> DataFrame:
    """Pack documents by BPE token count, loading the vocabulary from ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    tokenizer = Tokenizer.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return packing.pack_documents(
        docs, tokenizer.count("text"), SEQUENCE_TOKENS, classes=clusters
    ).drop("key")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "documents")
