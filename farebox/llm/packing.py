"""Best-fit packing of documents into training sequences, keeping related documents in separate bins.

A document is split only if it is longer than a sequence, into full-length pieces and one remainder (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024). Pieces are hash-partitioned into groups of a few thousand, so
each source and duplicate cluster is distributed across all tasks. A bin never spans groups, so enforcing the
constraints within each group enforces them for the whole corpus.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from statistics import mode

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from farebox.llm.corpus import document_key, doc_id_from_key
from farebox.llm.tokenizer import Tokenizer
from farebox.operators.partitioning import full_parallelism
from farebox.sinks.scratch import materialize

_BINS_PER_GROUP = 1 << 24


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    capacity: int,
    source: Column | str = "source",
    cluster: Column | str | None = None,
    group_pieces: int = 4096,
    classes: DataFrame | None = None,
) -> DataFrame:
    """Pack all tokens of every row into bins of ``capacity`` tokens.

    No bin contains two pieces from the same ``source`` or duplicate ``cluster`` (by default, the text hash). Null
    sources and clusters never conflict, so ``F.lit(None)`` disables either constraint. If a source has more pieces
    than the number of bins needed to hold all tokens, some capacity goes unused.

    ``classes`` maps a document ``key`` to a single ``class_id`` that overrides its cluster. It is joined after the
    tokens are counted to avoid shuffling text. All null class ids are treated as one class.

    The result has one row per piece: ``key``, ``doc_id``, ``copy_no`` (zero-based, for duplicate rows), ``source``,
    the ``token_start`` and ``n_tokens`` of the piece in its document, and its ``bin_id`` and ``bin_offset``. Bin
    ids are unique but not consecutive. A row without tokens yields one empty piece with a null bin. Ties in length
    go to the earlier document, and ties in remaining capacity to the bin opened first.
    """
    if capacity < 1:
        raise ValueError(f"The capacity must be positive, not {capacity}")
    metadata = docs.select(
        document_key().alias("key"),
        coalesce(source).cast("string").alias("source"),
        coalesce(xxhash64("text") if cluster is None else cluster)
        .cast("string")
        .alias("cluster"),
        greatest(n_tokens.cast("long"), lit(0)).alias("length"),
    )
    counts = metadata.groupBy(*metadata.columns).agg(count("*").alias("copies"))
    if classes is not None:
        labels = classes.select(
            "key", concat_ws(" ", lit("class"), "class_id").alias("class")
        ).distinct()
        counts = (
            counts.join(labels, "key", "left")
            .withColumn("cluster", coalesce("class", "cluster"))
            .drop("class")
        )
    doc_sizes = materialize(counts)
    num_pieces = doc_sizes.agg(
        F.sum(col("copies") * greatest(ceil(col("length") / capacity), lit(1)))
    ).first()[0]
    num_groups = math.ceil((num_pieces or 1) / group_pieces)

    token_starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    pieces = (
        doc_sizes.withColumn("copy_no", explode(sequence(lit(0), col("copies") - 1)))
        .withColumn("token_start", explode(token_starts))
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
        .withColumn(
            "group", pmod(xxhash64("key", "copy_no", "token_start"), lit(num_groups))
        )
        .drop("copies", "length")
    )
    schema = pieces.withColumns(
        {"bin_id": lit(None).cast("long"), "bin_offset": lit(None).cast("long")}
    ).schema
    partitioned = pieces.repartition(full_parallelism(docs.sparkSession), "group")
    packed = partitioned.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity), schema
    )
    return packed.select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        "copy_no",
        "source",
        "token_start",
        "n_tokens",
        "bin_id",
        "bin_offset",
    )


def build_packed_sequences(
    docs: DataFrame, pieces: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return one row per ``bin_id`` with its ``token_ids`` and its pieces' ``doc_ids`` and ``lengths``, in order."""
    piece_struct = struct("doc_id", "token_start", "n_tokens", "bin_id", "bin_offset")
    pieces_by_doc = (
        pieces.filter("n_tokens > 0")
        .groupBy("key")
        .agg(collect_list(piece_struct).alias("pieces"))
    )
    texts = (
        docs.select(document_key().alias("key"), "text")
        .join(pieces_by_doc, "key")
        .dropDuplicates(["key"])
    )
    exploded = texts.select(tokenizer.encode("text").alias("ids"), "pieces").select(
        "ids", inline("pieces")
    )
    piece_tokens = F.slice(
        "ids", col("token_start").cast("int") + 1, col("n_tokens").cast("int")
    ).alias("ids")
    # Slice before aggregating to avoid spilling a document's full token array once per piece.
    sliced = exploded.select(
        "bin_id", struct("bin_offset", "doc_id", "n_tokens", piece_tokens).alias("part")
    )
    return (
        sliced.groupBy("bin_id")
        .agg(sort_array(collect_list("part")).alias("parts"))
        .selectExpr(
            "bin_id",
            "flatten(parts.ids) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.n_tokens AS lengths",
        )
    )


def best_fit(
    lengths: Sequence[int],
    source_bits: Sequence[int],
    cluster_bits: Sequence[int],
    capacity: int,
) -> list[tuple[int, int]]:
    """Return each piece's (bin, offset), using the tightest bin with no source or cluster conflict, or a new bin."""
    # Entries are (remaining capacity, bin id, source bitmask, cluster bitmask), in ascending order.
    open_bins: list[tuple[int, int, int, int]] = []
    assignments, num_bins = [], 0
    for length, source_bit, cluster_bit in zip(lengths, source_bits, cluster_bits):
        for i in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        assignments.append((bin_id, capacity - remaining))
        if remaining > length:
            insort(
                open_bins,
                (
                    remaining - length,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
    return assignments


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack a group's pieces longest first, prioritizing the most frequent source as each of its pieces needs a bin.

    Empty pieces sort last regardless of source and are not assigned to a bin.
    """
    tiebreakers = ["key", "copy_no", "token_start", "source", "cluster"]
    by_length = group.sort_by(
        [("n_tokens", "descending"), *[(name, "ascending") for name in tiebreakers]]
    )
    sources = by_length["source"].to_pylist()
    sizes = by_length["n_tokens"].to_pylist()
    top_source = mode(sources)
    order = sorted(
        range(len(sources)), key=lambda i: (sizes[i] == 0, sources[i] != top_source)
    )
    pieces = by_length.take(order)
    lengths = [sizes[i] for i in order if sizes[i]]
    assignments = best_fit(
        lengths,
        _encode_bitmasks(pieces["source"]),
        _encode_bitmasks(pieces["cluster"]),
        capacity,
    )
    first_bin = pieces["group"][0].as_py() * _BINS_PER_GROUP
    null_padding = [None] * (len(pieces) - len(assignments))
    bin_ids = pa.array(
        [first_bin + local_id for local_id, _ in assignments] + null_padding, pa.int64()
    )
    offsets = pa.array([offset for _, offset in assignments] + null_padding, pa.int64())
    return pieces.append_column("bin_id", bin_ids).append_column("bin_offset", offsets)


def _encode_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in the group as a single-bit mask, and nulls as 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
