"""Shared conventions and helpers for corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators compute results on narrow rows
that carry only the document key and then join them back, so text is shuffled at most once.

* Documents are ordered by id, with nulls last. Different texts with the same id are distinct documents.
* Rows with the same id and text are duplicates of one document.
* A word is a sequence of characters other than ASCII whitespace. A null text has no words.
* Other columns pass through regardless of name, unless an operator's output column overwrites them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

_MAX_DOC_ID = 2**63 - 1


def document_key(*extra_cols: str) -> Column:
    """Build a struct key that identifies and orders documents. ``extra_cols`` are appended to distinguish rows."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("text_hash"), *extra_cols)


def doc_id_from_key(key: Column | str) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return nullif((col(key) if isinstance(key, str) else key)["id"], lit(_MAX_DOC_ID))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    docs: DataFrame, results_df: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join the columns of ``results_df``, which must have one row per ``key``, onto the documents."""
    key_col = unique_column_name(docs, "key")
    struct_col = unique_column_name(docs, "results")
    result_cols = [name for name in results_df.columns if name != "key"]
    lookup_df = results_df.select(
        col("key").alias(key_col), struct(*result_cols).alias(struct_col)
    )
    joined_df = docs.withColumn(key_col, document_key() if key is None else key).join(
        lookup_df, key_col, how
    )
    return joined_df.withColumns(
        {name: col(struct_col)[name] for name in result_cols}
    ).drop(key_col, struct_col)


def filter_by_keys(
    docs: DataFrame, keys_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` whose key appears in the ``key`` column of ``keys_df``."""
    key_col = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(key_col, document_key() if key is None else key)
    return keyed_df.join(
        keys_df.select(col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def sample_labelled_documents(
    docs: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return documents for up to ``max_examples`` labelled ids, sampled by hash. The limit keeps the broadcast safe."""
    sampled_ids_df = (
        labels_df.select("doc_id")
        .dropna()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs.join(broadcast(sampled_ids_df), "doc_id", "left_semi")


def deterministic_uniform(seed: int, salt: str, *columns: Column | str) -> Column:
    """Return a deterministic uniform sample in the open interval (0, 1). Different salts give independent samples."""
    bits = shiftrightunsigned(xxhash64(lit(seed), lit(salt), *columns), 12)
    return (bits + 0.5) / 2.0**52


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into words on each ASCII whitespace character. Consecutive whitespace produces empty strings."""
    return split(regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " "), " ")
