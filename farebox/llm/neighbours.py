"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Queries are batched into
blocks, each (block, tree) pair is searched independently, and the top results from all shards are merged.
Nothing is broadcast, so neither side has a size limit.

Vector tables have the columns ``vec_id`` and ``embedding``. A row is ignored if its id is null, or if its vector
is null, empty, zero, or contains a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from farebox.llm.vantage_tree import VantageTree, build_tree, search_tree
from farebox.operators.partitioning import full_parallelism
from farebox.sinks.scratch import materialize

RELAXATIONS = (1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 12.0)
BLOCK_QUERIES = 4096
_QUERIES_PER_PASS = 512
_BRUTE_FORCE = 0.0
_TREE_SCHEMA = "shard long, dim int, ids array<long>, vectors array<double>, vantages array<double>, radii array<double>"


@dataclass(frozen=True)
class VectorIndex:
    """Sharded vector index. ``trees`` is a materialized table with one row per shard and vector dimension."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_size: int = 8192, leaf_size: int = 64
    ) -> VectorIndex:
        """Index all valid vectors in shards of about ``shard_size`` rows."""
        if leaf_size < 2:
            raise ValueError(f"A leaf must hold at least two vectors, not {leaf_size}")
        num_shards = max(math.ceil(vectors.count() / shard_size), 1)

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            matrix = (
                shard["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(shard), -1)
            )
            tree = build_tree(shard["id"].to_numpy(), matrix, leaf_size)
            arrays = {name: [array.ravel()] for name, array in tree._asdict().items()}
            return pa.table(
                {"shard": shard["shard"][:1], "dim": shard["dim"][:1], **arrays}
            )

        sharded = (
            _prepare_vectors(vectors)
            .withColumn("shard", _hash_partition_id(num_shards))
            .repartition(num_shards, "shard")
        )
        return cls(
            materialize(
                sharded.groupBy("shard", "dim").applyInArrow(
                    build_shard_tree, _TREE_SCHEMA
                )
            ),
            num_shards,
        )

    def search(self, queries: DataFrame, k: int, relaxation: float = 1.0) -> DataFrame:
        """Return each query's top ``k`` neighbours, excluding itself: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the inner product in double precision, and ties go to the smaller id. With ``relaxation`` 1 the
        result is exact. A larger factor prunes more and may miss true neighbours, but still returns ``k`` results.
        """
        if relaxation < 1:
            raise ValueError(f"The relaxation must be at least 1, not {relaxation}")
        return self._search(queries, k, [relaxation]).drop("relaxation")

    def measure_recall(
        self, queries: DataFrame, k: int, relaxations: Sequence[float]
    ) -> dict[float, float]:
        """Return the recall of each relaxation factor, using brute-force search as the ground truth."""
        results = self._search(queries, k, [_BRUTE_FORCE, *relaxations])
        factors_by_pair = results.groupBy("query_id", "vec_id").agg(
            collect_set("relaxation").alias("finders")
        )
        ground_truth = factors_by_pair.filter(array_contains("finders", _BRUTE_FORCE))
        hits = dict(
            ground_truth.select(explode("finders").alias("finder"))
            .groupBy("finder")
            .count()
            .collect()
        )
        return {
            factor: hits.get(factor, 0) / hits[_BRUTE_FORCE] if hits else 1.0
            for factor in relaxations
        }

    def tune(
        self, queries: DataFrame, k: int, recall: float, probes: int = 200
    ) -> float:
        """Return the largest of ``RELAXATIONS`` that meets ``recall`` on ``probes`` sampled queries, or 1 if none."""
        sample = materialize(
            queries.select("vec_id", "embedding")
            .orderBy(xxhash64("vec_id"))
            .limit(probes)
        )
        recalls = self.measure_recall(sample, k, RELAXATIONS)
        return max(
            [
                1.0,
                *(
                    factor
                    for factor, measured_recall in recalls.items()
                    if measured_recall >= recall
                ),
            ]
        )

    def _search(
        self, queries: DataFrame, k: int, relaxations: Sequence[float]
    ) -> DataFrame:
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        num_blocks = max(math.ceil(queries.count() / BLOCK_QUERIES), 1)
        query_blocks = (
            _prepare_vectors(queries)
            .groupBy(_hash_partition_id(num_blocks).alias("block"), "dim")
            .agg(collect_list(struct("id", "vector")).alias("rows"))
            .selectExpr(
                "block",
                "dim",
                "rows.id AS query_ids",
                "flatten(rows.vector) AS queries",
            )
        )
        join_keys = ["shard", "block", "dim"]
        num_partitions = full_parallelism(queries.sparkSession)
        trees = self.trees.withColumn(
            "block", _explode_partition_ids(num_blocks)
        ).repartition(num_partitions, *join_keys)
        pairs = trees.join(
            query_blocks.withColumn(
                "shard", _explode_partition_ids(self.shards)
            ).repartition(num_partitions, *join_keys),
            join_keys,
        )
        candidates = pairs.mapInArrow(
            lambda batches: _search_pairs(batches, k, relaxations),
            "query_id long, vec_id long, score double, relaxation double",
        )
        rank = row_number().over(
            Window.partitionBy("relaxation", "query_id").orderBy(
                desc("score"), "vec_id"
            )
        )
        return candidates.select(
            "relaxation", "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid = typed.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return (
        valid.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dim", size("vector"))
    )


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("id"), lit(parts))


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(parts - 1)))


def _search_pairs(
    batches: Iterator[pa.RecordBatch], k: int, relaxations: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, dim in enumerate(batch["dim"].to_pylist()):
            ids, vectors, vantages, radii, query_ids, queries = (
                batch[name][row].values.to_numpy()
                for name in (*VantageTree._fields, "query_ids", "queries")
            )
            tree = VantageTree(
                ids, vectors.reshape(-1, dim), vantages.reshape(-1, dim + 1), radii
            )
            for start in range(0, len(query_ids), _QUERIES_PER_PASS):
                chunk = slice(start, start + _QUERIES_PER_PASS)
                for relaxation in relaxations:
                    result = search_tree(
                        tree,
                        query_ids[chunk],
                        queries.reshape(-1, dim)[chunk],
                        k,
                        relaxation,
                    )
                    yield pa.record_batch(
                        {
                            **result,
                            "relaxation": np.full(
                                len(result["score"]), float(relaxation)
                            ),
                        }
                    )
