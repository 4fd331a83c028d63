"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching items, in ascending order on both sides.

    The common prefix and suffix are matched first. In the remainder, the longest increasing subsequence of items
    that are unique on both sides anchors the alignment, and the ranges between anchors are aligned the same way.
    """
    matches: list[Match] = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        i, left_end, j, right_end = pending_ranges.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if i == left_end or j == right_end:
            continue
        unique_left, unique_right = _unique_positions(
            left, i, left_end
        ), _unique_positions(right, j, right_end)
        anchors = _longest_increasing_subsequence(
            [
                (pos, unique_right[item])
                for item, pos in unique_left.items()
                if item in unique_right
            ]
        )
        for left_pos, right_pos in [*anchors, (left_end, right_end)] if anchors else []:
            pending_ranges.append((i, left_pos, j, right_pos))
            i, j = left_pos + 1, right_pos + 1
        matches += anchors
    return sorted(matches)


def _unique_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for pos in range(start, end):
        positions[items[pos]] = -1 if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos >= 0}


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence of ``pairs`` with increasing right positions, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for index, (_, position) in enumerate(pairs):
        pile = bisect_left(pile_tops, position, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
