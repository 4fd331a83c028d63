"""Line-level deduplication: remove blocks of lines that already appear in an earlier document.

A *window* is the shortest run of lines that starts or ends at a given line and meets the minimum block length. Every
line of a duplicate block is covered by a window within that block. Each document containing a window is paired with
the first document that contains it, its *reference*. The two are aligned by patience diff on their line hashes, and
the shared blocks are removed from the later one. A document therefore has at most two references per line, regardless
of the number of duplicates, and a line is never removed from the first document that contains it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    col,
    count,
    explode,
    lit,
    split,
    transform,
    when,
    xxhash64,
)

from farebox.llm.corpus import document_key, unique_column_name, join_results
from farebox.llm.patience import align
from farebox.operators.joins import lookup_join
from farebox.operators.partitioning import full_parallelism
from farebox.sinks.scratch import materialize

_TRIM_CHARS = " \t\x0b\x0c\r"
# Each row carries all line hashes of a document, so hot keys are salted at a lower threshold than for narrow rows.
_PAIRS_PER_SALT = 10_000
_MASKS_PER_BATCH = 1000
_KEY_TYPE = "struct<id: long, text_hash: long>"


def remove_duplicate_blocks(
    docs: DataFrame, min_block_chars: int = 40, count_as: str = "n_lines_removed"
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and store the number of removed lines in the ``count_as`` column.

    Lines are split on line feeds and trimmed before comparison. A block is removed if it has at least
    ``min_block_chars`` characters, regardless of document frequency; shorter blocks may match by chance.

    Blank lines are ignored when matching and are removed with any block that encloses them. Null and empty texts are
    unchanged, and a fully duplicated text becomes blank. Duplicate rows count as one document and get the same text.
    """
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)))
    doc_lines = docs.filter(col("text").isNotNull()).select(
        document_key().alias("key"), lines.alias("lines")
    )
    # Deduplicate by key; otherwise a duplicate row would be aligned with the original and match on every line.
    fingerprints = materialize(
        doc_lines.select(
            "key",
            transform("lines", lambda line: xxhash64(line)).alias("hashes"),
            transform("lines", F.length).alias("lengths"),
        ).dropDuplicates(["key"])
    )
    pairs = materialize(_find_candidate_pairs(fingerprints, min_block_chars))
    mask_col = unique_column_name(docs, "deleted")
    flagged = join_results(
        docs,
        _compute_deletion_masks(fingerprints, pairs, min_block_chars).withColumnRenamed(
            "deleted", mask_col
        ),
    )
    is_unmatched = col(mask_col).isNull()
    remaining_lines = F.filter(split("text", "\n"), lambda _, idx: ~col(mask_col)[idx])
    n_removed = F.size(array_remove(mask_col, False))
    return flagged.withColumns(
        {
            "text": when(is_unmatched, col("text")).otherwise(
                array_join(remaining_lines, "\n")
            ),
            count_as: when(is_unmatched, 0).otherwise(n_removed).cast("long"),
        }
    ).drop(mask_col)


def _find_candidate_pairs(fingerprints: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the distinct (``key``, ``earlier``) document pairs that are candidates for alignment."""

    def hash_windows(hashes: list[int], lengths: list[int]) -> list[int]:
        lines = [line for line, length in zip(hashes, lengths) if length]
        spans = _line_windows([length for length in lengths if length], min_block_chars)
        # hash() is deterministic across processes for tuples of integers, unlike for strings.
        return list({hash(tuple(lines[start:end])) for start, end in spans})

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["hashes"], batch["lengths"])
            window_hashes = (
                hash_windows(*[field.values.to_numpy().tolist() for field in row])
                for row in rows
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "windows": pa.array(window_hashes, pa.list_(pa.int64())),
                }
            )

    doc_windows = materialize(
        fingerprints.mapInArrow(hash_partition, f"key {_KEY_TYPE}, windows array<long>")
    )
    windows = doc_windows.select("key", explode("windows").alias("hash"))
    window_stats = windows.groupBy("hash").agg(
        F.min("key").alias("earlier"), count("*").alias("holders")
    )
    shared_windows = lookup_join(
        windows,
        materialize(window_stats.filter("holders > 1").drop("holders")),
        ["hash"],
    )
    return shared_windows.filter("earlier < key").select("key", "earlier").distinct()


def _line_windows(lengths: Sequence[int], min_chars: int) -> set[tuple[int, int]]:
    """Return the shortest (start, end) spans of at least ``min_chars`` characters that start or end at each line."""
    prefix_sums = [0, *accumulate(lengths)]
    spans = set()
    for idx, length in enumerate(lengths):
        if length >= min_chars:
            spans.add((idx, idx + 1))
            continue
        if (end := bisect_left(prefix_sums, prefix_sums[idx] + min_chars)) <= len(
            lengths
        ):
            spans.add((idx, end))
        if (
            start := bisect_right(prefix_sums, prefix_sums[idx + 1] - min_chars) - 1
        ) >= 0:
            spans.add((start, idx + 1))
    return spans


def _compute_deletion_masks(
    fingerprints: DataFrame, pairs: DataFrame, min_block_chars: int
) -> DataFrame:
    """Compute the per-line ``deleted`` mask for each document that is paired with an earlier one.

    A document's fingerprint sorts first and its references are streamed, so a task holds two fingerprints at a time.
    """
    later_docs = fingerprints.join(pairs, "key", "left_semi")
    earlier_docs = fingerprints.selectExpr("key AS earlier", "hashes", "lengths")
    references = lookup_join(
        pairs, earlier_docs, ["earlier"], rows_per_salt=_PAIRS_PER_SALT
    )
    combined = later_docs.unionByName(references, allowMissingColumns=True)
    ordered = combined.repartition(
        full_parallelism(pairs.sparkSession), "key"
    ).sortWithinPartitions("key", "earlier")

    def iter_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["key"].to_pylist(), batch["hashes"], batch["lengths"])
        )
        for key, group in groupby(rows, itemgetter(0)):
            records = (
                [field.values.to_numpy().tolist() for field in row[1:]] for row in group
            )
            hashes, lengths = next(records)
            ref_hashes = (
                [line for line, length in zip(*record) if length] for record in records
            )
            yield {
                "key": key,
                "deleted": flag_duplicate_lines(
                    hashes, lengths, ref_hashes, min_block_chars
                ),
            }

    def iter_mask_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows)
            for rows in batched(iter_masks(batches), _MASKS_PER_BATCH)
        )

    return ordered.drop("earlier").mapInArrow(
        iter_mask_batches, f"key {_KEY_TYPE}, deleted array<boolean>"
    )


def flag_duplicate_lines(
    hashes: Sequence[int],
    lengths: Sequence[int],
    references: Iterable[Sequence[int]],
    min_block_chars: int,
) -> list[bool]:
    """Flag the lines in blocks that a document shares with the non-blank lines of any reference document.

    Alignment preserves order and so misses moved blocks; the remaining lines are realigned until nothing more is
    removed. Other occurrences of a removed block are flagged too, as is every window fully contained in the reference:
    alignment misses such a window if it is already partly removed, or if its lines repeat or cross other matches.
    """
    line_numbers = [line_no for line_no, length in enumerate(lengths) if length]
    lines = [hashes[line_no] for line_no in line_numbers]
    remaining_by_hash: dict[int, set[int]] = defaultdict(set)
    for idx, line in enumerate(lines):
        remaining_by_hash[line].add(idx)
    window_starts: dict[tuple[int, ...], list[int]] = defaultdict(list)
    window_sizes: dict[int, set[int]] = defaultdict(set)
    for start, end in _line_windows(
        [lengths[line_no] for line_no in line_numbers], min_block_chars
    ):
        window_starts[tuple(lines[start:end])].append(start)
        window_sizes[lines[start]].add(end - start)
    deletion_mask = [False] * len(hashes)

    def flag_span(start: int, size: int) -> None:
        first = line_numbers[start]
        last = line_numbers[start + size - 1]
        deletion_mask[first : last + 1] = [True] * (last + 1 - first)

    def remove_occurrences(block: list[int]) -> None:
        for start in sorted(remaining_by_hash[block[0]]):
            if (
                start in remaining_by_hash[block[0]]
                and lines[start : start + len(block)] == block
            ):
                flag_span(start, len(block))
                for idx, line in enumerate(block, start):
                    remaining_by_hash[line].discard(idx)

    for reference in references:
        while blocks := [
            block
            for block in _iter_aligned_blocks(lines, remaining_by_hash, reference)
            if sum(lengths[line_numbers[idx]] for idx in block) >= min_block_chars
        ]:
            for block in sorted(blocks, key=len, reverse=True):
                remove_occurrences([lines[idx] for idx in block])
        for idx, line in enumerate(reference):
            for size in window_sizes.get(line, ()):
                window = tuple(reference[idx : idx + size])
                for start in window_starts.pop(window, ()):
                    flag_span(start, len(window))
    return deletion_mask


def _iter_aligned_blocks(
    lines: list[int], remaining_by_hash: dict[int, set[int]], reference: Sequence[int]
) -> Iterator[list[int]]:
    """Yield the indices of each run of remaining lines that aligns with consecutive lines of the reference."""
    ref_indices = [
        idx for idx, line in enumerate(reference) if remaining_by_hash.get(line)
    ]
    doc_indices = sorted(
        idx
        for line in {reference[idx] for idx in ref_indices}
        for idx in remaining_by_hash[line]
    )
    matches = align(
        [lines[idx] for idx in doc_indices], [reference[idx] for idx in ref_indices]
    )
    offsets = [
        (doc_indices[i] - rank, ref_indices[j] - rank, doc_indices[i])
        for rank, (i, j) in enumerate(matches)
    ]
    return (
        [idx for _, _, idx in block] for _, block in groupby(offsets, itemgetter(0, 1))
    )
