"""Main text extraction from web pages using a decision tree over flat text blocks.

The features are the word count and link density of a block and of the blocks before and after it (Kohlschütter et al.,
"Boilerplate Detection using Shallow Text Features", 2010), plus four markup flags. The tree is trained with Spark ML
and then applied as a SQL expression to each page's array of blocks, so inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    exists,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from farebox.llm.corpus import unique_column_name
from farebox.llm.html_blocks import (
    ARTICLE,
    BLOCK_TYPE,
    CHROME,
    HEADING,
    LABELLED,
    extract_text_blocks,
)
from farebox.operators.columns import evaluate_once
from farebox.sinks.scratch import materialize

_PAGES_PER_CHUNK = 256
# Index of the feature that indicates whether a page has article markup.
_HAS_ARTICLE_FEATURE = 0


class SplitNode(NamedTuple):
    """An internal decision tree node. Leaves are booleans indicating whether the block is main text."""

    feature: int
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def load_bundled_examples(spark: SparkSession) -> DataFrame:
    """Load a small set of synthetic, hand-labelled pages with common layouts into an ``html`` column."""
    pages = (
        resources.files(__package__)
        .joinpath("labelled_pages.html")
        .read_text(encoding="utf-8")
        .split("\n\n")
    )
    return spark.range(1).select(explode(lit(pages)).alias("html"))


def train_block_tree(
    examples: DataFrame, max_depth: int = 5, n_layouts: int = 8
) -> SplitNode | bool:
    """Train the tree on pages whose ``html`` labels main text elements with the ``data-main`` attribute.

    Sites can arrange the same sections in any order, which a small training set cannot cover. Each page is therefore
    augmented to ``n_layouts`` layouts: the original, plus variants that permute the blocks around the main text.
    Article markup is also dropped from every second layout.
    """

    def augment_block(block: Column, idx: Column) -> Column:
        is_moved = (col("layout") > 0) & ~_has_flag(block, LABELLED)
        masked = block.withField(
            "context",
            block["context"].bitwiseAND(bitwise_not(col("layout") % 2 * ARTICLE)),
        )
        return struct(
            when(is_moved, xxhash64(block, "layout")).otherwise(0),
            idx,
            masked.alias("block"),
        )

    pages = examples.select(_extract_blocks("html").alias("blocks"))
    page_variants = pages.withColumn(
        "layout", explode(sequence(lit(0), lit(n_layouts - 1)))
    )
    blocks, idx = col("blocks"), col("at")
    block_rows = (
        page_variants.select(
            sort_array(transform(blocks, augment_block))["block"].alias("blocks")
        )
        .withColumn("marked", _has_article_markup(blocks))
        .select("*", posexplode(blocks).alias("at", "block"))
    )
    features = array(
        *[
            feature.cast("double")
            for feature in _block_features(blocks, idx, col("marked"))
        ]
    )
    label = _has_flag(col("block"), LABELLED).cast("int")
    training_data = materialize(
        block_rows.select(features.alias("features"), label.alias("label"))
    )
    if training_data.isEmpty():
        raise ValueError("The labelled pages hold no text")

    def fit_subtree(has_article: bool) -> SplitNode | bool:
        subset = training_data.filter(
            col("features")[_HAS_ARTICLE_FEATURE] == int(has_article)
        )
        vectorized = (training_data if subset.isEmpty() else subset).withColumn(
            "features", array_to_vector("features")
        )
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=128, minInstancesPerNode=4
        )
        return _read_node(classifier.fit(vectorized)._java_obj.rootNode())

    # The root split is fixed because the shallow features mean different things with and without article markup.
    return SplitNode(_HAS_ARTICLE_FEATURE, 0.5, fit_subtree(False), fit_subtree(True))


def extract_main_text(pages: DataFrame, tree: SplitNode | bool) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as main text, joined by single spaces in page order.

    Scripts, styles, comments and hidden elements are ignored. Null or empty pages, and pages with no main text,
    produce an empty string. Pages are processed independently, so duplicate rows get the same text.
    """
    blocks_col = unique_column_name(pages, "blocks")
    has_article_col = unique_column_name(pages, "marked")
    parsed = evaluate_once(
        pages.withColumn(blocks_col, _extract_blocks("html")),
        **{has_article_col: _has_article_markup(col(blocks_col))},
    )
    main_blocks = F.filter(
        blocks_col,
        lambda _, idx: _predict(
            tree, _block_features(col(blocks_col), idx, col(has_article_col))
        ),
    )
    return parsed.withColumn("text", array_join(main_blocks["text"], " ")).drop(
        blocks_col, has_article_col
    )


def _extract_blocks(html_col: str) -> Column:
    @arrow_udf(f"array<{BLOCK_TYPE}>")
    def parse_html(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {
            "text": pa.string(),
            "words": pa.int32(),
            "link_density": pa.float64(),
            "context": pa.int32(),
        }
        arrow_type = pa.list_(pa.struct(fields))
        for batch in batches:
            page_blocks = (extract_text_blocks(html.as_py() or "") for html in batch)
            yield pa.concat_arrays(
                [
                    pa.array(chunk, arrow_type)
                    for chunk in batched(page_blocks, _PAGES_PER_CHUNK)
                ]
            )

    return parse_html(html_col)


def _has_flag(block: Column, flag: int) -> Column:
    return block["context"].bitwiseAND(flag) != 0


def _has_article_markup(blocks: Column) -> Column:
    return exists(
        blocks, lambda block: _has_flag(block, ARTICLE) & ~_has_flag(block, CHROME)
    )


def _block_features(blocks: Column, idx: Column, has_article: Column) -> list[Column]:
    """Build the features for the block at ``idx``. Missing neighbours default to 0 words and a link density of 1."""
    block = get(blocks, idx)
    context_blocks = [block, get(blocks, idx - 1), get(blocks, idx + 1)]
    return [
        has_article,
        _has_flag(block, CHROME),
        _has_flag(block, ARTICLE),
        _has_flag(block, HEADING),
        *[
            coalesce(context_block["link_density"], lit(1.0))
            for context_block in context_blocks
        ],
        *[coalesce(context_block["words"], lit(0)) for context_block in context_blocks],
    ]


def _read_node(node: Any) -> SplitNode | bool:
    """Recursively convert a JVM tree node to Python, since Spark ML only exposes nodes on the JVM side."""
    if node.numDescendants() == 0:
        return node.prediction() == 1
    split = node.split()
    return SplitNode(
        split.featureIndex(),
        split.threshold(),
        _read_node(node.leftChild()),
        _read_node(node.rightChild()),
    )


def _predict(tree: SplitNode | bool, features: list[Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    is_left_branch = features[tree.feature].cast("double") <= tree.threshold
    return when(is_left_branch, _predict(tree.at_most, features)).otherwise(
        _predict(tree.above, features)
    )
