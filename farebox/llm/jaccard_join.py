"""Document self-join on the Jaccard similarity of word n-gram sets.

1. Deduplicate texts with identical word sequences, recording the number of copies.
2. Bucket the texts by MinHash band. If several buckets have the same members, keep only the first.
3. Split each bucket into blocks of bounded size. Each pair of its blocks is a *tile*, processed by one task.
4. Verify each tile's candidate pairs against their full n-gram sets. A pair is assigned to the first band in which
   it collides, so it is verified and counted exactly once.
5. Emit per-text link counts and a spanning forest for each tile instead of the pairs themselves. The connected
   components of those forests are the clusters.

Bucket size is not capped. Counting all links among m distinct near-duplicates takes on the order of (m / 500)**2
tiles per band, distributed across executors; exact duplicates only incur the cost of their signatures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from farebox.llm.corpus import document_key, doc_id_from_key, unique_column_name
from farebox.llm.hashing import Hashes, split_text_batches
from farebox.llm.minhash import Banding, band_hashes, choose_banding, shingles
from farebox.operators.graph import connected_components
from farebox.operators.joins import lookup_join
from farebox.operators.partitioning import full_parallelism
from farebox.sinks.scratch import materialize

BLOCK_TEXTS = 500
BLOCK_BYTES = 4 << 20
_MATRIX_CELLS = 4 << 20
_KEY_TYPE = "struct<id: long, text_hash: long>"


def cluster_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 192,
    seed: int = 0,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``class_id``, ``n_links`` and ``is_first`` for each row of ``docs``.

    Two rows are linked if their sets of lowercase ``n``-word shingles have a Jaccard similarity of at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, more similar pairs with
    higher probability, and there are no false positives. ``n_links`` counts the other rows linked to a row,
    including exact duplicates. A cluster is a connected component, and ``class_id`` is the ID of its first document.

    Texts with fewer than ``n`` words only match texts with the same words; null or blank texts match nothing.
    Repeated rows count as exact duplicates. ``class_id`` is null if no row in the cluster has an ID.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text")
    signatures = materialize(
        _compute_signatures(
            keyed_docs, n, choose_banding(threshold, recall, max_hashes), seed
        )
    )
    unique_texts = materialize(
        signatures.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            *[F.min(name).alias(name) for name in ("key", "size", "bands")],
            count("*").alias("copies"),
        )
    )
    matches = materialize(
        _verify_candidates(
            _build_candidate_blocks(keyed_docs, unique_texts), n, threshold
        )
    )
    link_counts = matches.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(
        matches.selectExpr("key AS left", "root AS right")
    )
    clusters = (
        unique_texts.join(link_counts, "key", "left")
        .join(components.withColumnRenamed("node", "key"), "key", "left")
        .selectExpr(
            "digest",
            "coalesce(component, key) AS first",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    canonical_key = coalesce("first", "key")
    return lookup_join(
        signatures.select("key", "digest"), clusters, ["digest"], "left"
    ).select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        doc_id_from_key(canonical_key).alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (canonical_key == col("key")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one full row for the first document in each cluster found by ``cluster_near_duplicates``."""
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "delivery")
    canonical_keys = (
        cluster_near_duplicates(docs, **options)
        .filter("is_first")
        .select(col("key").alias(key_col))
    )
    # Put the materialized key on the left so that the window reuses the join's partitioning.
    canonical_docs = canonical_keys.distinct().join(
        docs.withColumn(key_col, document_key()), key_col
    )
    ranked = canonical_docs.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return ranked.filter(col(row_num_col) == 1).drop(key_col, row_num_col)


def _compute_signatures(
    keyed_docs: DataFrame, n: int, banding: Banding, seed: int
) -> DataFrame:
    """Compute each row's band hashes, size in bytes and word digest (null if the text has no words)."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ngrams = shingles(batch["text"], n)
            ngrams_by_row = np.split(ngrams.values, ngrams.starts()[1:])
            digests = [
                hashlib.blake2b(row, digest_size=16).digest() if len(row) else None
                for row in ngrams_by_row
            ]
            bands = pa.FixedSizeListArray.from_arrays(
                band_hashes(ngrams, banding, seed).ravel(), banding.bands
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": pa.array(digests, pa.binary()),
                    "size": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "bands": bands.cast(pa.list_(pa.int64())),
                }
            )

    return keyed_docs.mapInArrow(
        hash_partition, f"key {_KEY_TYPE}, digest binary, size long, bands array<long>"
    )


def _build_candidate_blocks(
    keyed_docs: DataFrame, unique_texts: DataFrame
) -> DataFrame:
    """Return one row per ``block`` of each bucket with multiple members, fetching text only for those members."""
    members = unique_texts.select(
        "key", "size", posexplode("bands").alias("band", "bucket")
    )
    block_fraction = greatest(col("size") / BLOCK_BYTES, lit(1 / BLOCK_TEXTS))
    buckets = (
        members.groupBy("band", "bucket")
        .agg(
            count("*").alias("n"),
            bit_xor(xxhash64("key")).alias("roster"),
            F.sum(block_fraction).alias("load"),
        )
        .filter("n > 1")
        .groupBy("n", "roster")
        .agg(
            F.min(struct("band", "bucket", ceil("load").alias("blocks"))).alias("first")
        )
        .select("first.*")
    )
    assignments = (
        lookup_join(members.drop("size"), materialize(buckets), ["band", "bucket"])
        .groupBy("key")
        .agg(collect_list(struct("band", "bucket", "blocks")).alias("seats"))
    )
    member = struct("key", "copies", "bands", "text").alias("member")
    candidates = (
        assignments.join(unique_texts, "key")
        .join(keyed_docs, "key")
        .select(member, inline("seats"))
    )
    block_id = pmod(xxhash64("member.key", "bucket"), "blocks").alias("block")
    # Deduplicate with collect_set, because the join returns one match per duplicate input row.
    return candidates.groupBy("band", "bucket", "blocks", block_id).agg(
        collect_set("member").alias("members")
    )


def _verify_candidates(blocks: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return one row per tile and linked text, with its ``key``, tile-local ``links`` count and component ``root``."""
    block_pairs = blocks.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_cols = ["band", "bucket", "low", "high"]
    tiles = block_pairs.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )

    def verify(table: pa.Table) -> pa.Table:
        return _verify_tile(table, n, threshold)

    repartitioned = tiles.select(*tile_cols, "members").repartition(
        full_parallelism(blocks.sparkSession), *tile_cols
    )
    return repartitioned.groupBy(*tile_cols).applyInArrow(
        verify, f"key {_KEY_TYPE}, links long, root {_KEY_TYPE}"
    )


def _verify_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    blocks = tile["members"].combine_chunks()
    members, group_ids = blocks.flatten(), blocks.value_parent_indices().to_numpy()
    if tile["low"][0] == tile["high"][0]:
        group_ids = np.arange(len(members))
    candidate_mask = group_ids[:, None] != group_ids
    bands = members.field("bands").flatten().to_numpy().reshape(len(members), -1)
    for earlier_band in bands.T[: tile["band"][0].as_py()]:
        candidate_mask &= earlier_band[:, None] != earlier_band

    key_order = np.lexsort(
        [field.to_numpy() for field in reversed(members.field("key").flatten())]
    )
    candidate_idx = key_order[candidate_mask.any(axis=1)[key_order]]
    members, candidate_mask = (
        members.take(candidate_idx),
        candidate_mask[np.ix_(candidate_idx, candidate_idx)],
    )
    set_sizes, overlaps = _count_ngram_overlaps(shingles(members.field("text"), n))
    adjacency = candidate_mask & (
        overlaps / (set_sizes[:, None] + set_sizes - overlaps) >= threshold
    )

    keys = members.field("key")
    link_counts = adjacency @ members.field("copies").to_numpy()
    return pa.table(
        {
            "key": keys,
            "links": link_counts,
            "root": keys.take(_find_component_roots(adjacency)),
        }
    ).filter(link_counts > 0)


def _count_ngram_overlaps(ngrams: Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the intersection size for every pair of different texts."""
    n_docs = len(ngrams.counts)
    _, inverse = np.unique(ngrams.values, return_inverse=True)
    flat_idx = np.sort(inverse * n_docs + ngrams.owners())
    ngram_idx, doc_idx = np.divmod(
        flat_idx[np.diff(flat_idx, prepend=-1) > 0], max(n_docs, 1)
    )
    set_sizes = np.bincount(doc_idx, minlength=n_docs)

    is_shared = np.bincount(ngram_idx) > 1
    doc_idx = doc_idx[is_shared[ngram_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[ngram_idx[is_shared[ngram_idx]]]
    overlaps = np.zeros((n_docs, n_docs))
    chunk_size = _MATRIX_CELLS // max(n_docs, 1)
    n_cols = is_shared.sum()
    for start in range(0, n_cols, chunk_size):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_size]))
        incidence = np.zeros((n_docs, min(chunk_size, n_cols - start)), np.float32)
        incidence[doc_idx[chunk], col_idx[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return set_sizes, overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(adjacency)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
