"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

from collections import Counter

import pyarrow.parquet as pq

from farebox.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import make_corpus, make_document

SIZES = {"hot": 1400, "middle": 333, None: 70, "rare": 17}


def assert_shards_balanced_and_contiguous(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (n, slot) for n in range(n_shards) for slot in range(sizes[n])
    ]


def test_shards_are_stratified_and_independent_of_partitioning(
    spark, settings, as_on_a_cluster
):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    docs = make_corpus(
        spark,
        [make_document(n, "same", source=source) for n, source in enumerate(sources)],
    )
    rows = assign_shards(docs, 16).collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    counts = Counter((row.shard, row.source) for row in rows)
    # Each of the other three sources can be off by one row per shard.
    assert all(
        abs(counts[shard, source] - size / 16) < 3
        for shard in range(16)
        for source, size in SIZES.items()
    )

    settings("spark.sql.shuffle.partitions", "3")
    assert sorted(assign_shards(docs.repartition(5), 16).collect()) == sorted(rows)
    assert len(set(assign_shards(docs, 16, seed=1).collect()) & set(rows)) < 20


def test_assigns_slot_to_every_edge_case_row(awkward, nothing):
    sharded = assign_shards(awkward.selectExpr("*", "'stale' AS shard"), 16)
    assert_shards_balanced_and_contiguous(sharded.collect(), 16)
    assert Counter(sharded.drop("shard", "slot").collect()) == Counter(
        awkward.collect()
    )
    assert assign_shards(nothing, 16).collect() == []


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    sharded = assign_shards(
        make_corpus(spark, [make_document(n, f"text {n}") for n in range(50)]), 2
    )
    write_shards(sharded, str(tmp_path / "out"), rows_per_file=10)
    texts = [
        text
        for path in sorted(tmp_path.glob("out/*/*/*.parquet"))
        for text in pq.read_table(path)["text"].to_pylist()
    ]
    assert texts == [row.text for row in sharded.orderBy("shard", "slot").collect()]
