"""Exact linking of texts within edit distance 2, without pairwise comparisons.

Two such texts have the form ``prefix + x + middle + y + suffix`` with the same prefix, middle and suffix, where
x and y are at most one character each. Grouping by these three segments therefore yields sets of mutual
matches. Trying every position for x and y would put each text in about a thousand groups. However, two texts
first differ at the end of their common prefix and last differ at the start of their common suffix, so only the
few *branch points* at which a text diverges from another text are tried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    explode,
    expr,
    left,
    length,
    lit,
    reverse,
    right,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from farebox.operators.joins import lookup_join
from farebox.operators.partitioning import repartition_small_scan
from farebox.sinks.scratch import materialize


def link_within_two_edits(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return edges (``left``, ``right``) between the ``id`` of rows whose ``text`` has Levenshtein distance 1 or 2.

    Every such pair is connected, though not necessarily by a direct edge. Only rows with the same blocking
    ``keys`` are linked, and texts must be unique within each block.
    """
    texts = df.select(
        "id",
        "text",
        struct(*keys).alias("scope"),
        xxhash64(*keys, "text").alias("spelling"),
    )
    texts = repartition_small_scan(materialize(texts))
    text_len = length("text")
    prefix_len = col("start")
    suffix_len = col("ending")
    # For pure insertions, the common suffix overlaps the common prefix and may have no branch point.
    insertion_suffix_lens = sequence(text_len - prefix_len - 2, text_len - prefix_len)
    variants = (
        texts.join(_forks(texts), ["id", "spelling"])
        .withColumn("start", explode("starts"))
        .withColumn("ending", explode(array_union("endings", insertion_suffix_lens)))
        .selectExpr("*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (x, y)")
        .withColumn("middle", text_len - prefix_len - suffix_len - col("x") - col("y"))
        .filter("ending >= 0 AND middle >= 0")
    )
    remaining_text = expr(
        "left(text, start) || substr(text, start + x + 1, middle) || right(text, ending)"
    )
    signature = ["scope", prefix_len, suffix_len, remaining_text]
    # Two hashes form a 128-bit key. Groups stay small, with at most one text per choice of x and y.
    hashed = variants.select(
        "id",
        xxhash64(*signature).alias("high"),
        xxhash64(lit(1), *signature).alias("low"),
    )
    min_id = F.min("id").over(Window.partitionBy("high", "low"))
    return hashed.select(col("id").alias("left"), min_id.alias("right")).filter(
        col("left") != col("right")
    )


def _forks(texts: DataFrame) -> DataFrame:
    """Return the shared prefix (``starts``) and suffix (``endings``) lengths where each text diverges from another."""
    affix_len = col("size")
    is_prefix = col("at_start")
    affix = when(is_prefix, left("text", affix_len)).otherwise(right("text", affix_len))
    next_char = substr(
        when(is_prefix, col("text")).otherwise(reverse("text")), affix_len + 1, lit(1)
    )
    affixes = (
        texts.withColumn("at_start", explode(lit([True, False])))
        .withColumn("size", explode(sequence(lit(0), length("text"))))
        .withColumns(
            {"place": xxhash64("scope", is_prefix, affix), "next": xxhash64(next_char)}
        )
        .drop("text", "scope")
    )
    branch_keys = (
        affixes.groupBy("place")
        .agg(expr("min(next) != max(next) AS forks"))
        .filter("forks")
        .select("place")
    )

    def collect_lengths(condition: Column) -> Column:
        return collect_set(when(condition, affix_len))

    branches = lookup_join(
        affixes.drop("next"), materialize(branch_keys), ["place"], "left_semi"
    )
    return branches.groupBy("id", "spelling").agg(
        collect_lengths(is_prefix).alias("starts"),
        collect_lengths(~is_prefix).alias("endings"),
    )
