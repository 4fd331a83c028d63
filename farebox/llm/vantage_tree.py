"""A vantage-point tree for batched maximum inner product search over one shard of vectors.

Inner products do not satisfy the triangle inequality, so vectors are scaled into the unit ball and mapped onto a
sphere with one extra dimension (Bachrach et al., 2014). This reduces the problem to nearest-neighbor search.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Floating-point tolerances for distances (the square root halves their precision) and for relative inner products.
_DISTANCE_SLACK = 1e-6
_SCORE_SLACK = 1e-12
_VANTAGE_TRIALS = 8


class VantageTree(NamedTuple):
    """An array-backed complete binary tree. Node i has children 2i + 1 (inside its radius) and 2i + 2 (outside).

    Each node splits a range of ``ids`` and ``vectors`` in half, so every leaf is a contiguous matrix.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
    """Build a tree by splitting each node at the median distance from its vantage point.

    The vantage point is the sampled candidate whose distances have the highest variance.
    """
    scaled = vectors / _norms(vectors).max()
    points = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
    num_internal_nodes = 2 ** max(math.ceil(math.log2(len(ids) / leaf_size)), 0) - 1
    vantages = np.zeros((num_internal_nodes, points.shape[1]))
    radii = np.zeros(num_internal_nodes)
    order = np.argsort(ids)
    ranges = [(0, len(ids))]
    rng = np.random.default_rng(0)
    for node in range(num_internal_nodes):
        low, high = ranges[node]
        mid = (low + high) // 2
        node_points = points[order[low:high]]
        candidates = node_points[rng.integers(len(node_points), size=_VANTAGE_TRIALS)]
        distances = _chord_distance(candidates @ node_points.T)
        best_idx = distances.var(axis=1).argmax()
        distance_order = np.argsort(distances[best_idx], kind="stable")
        order[low:high] = order[low:high][distance_order]
        vantages[node], radii[node] = (
            candidates[best_idx],
            distances[best_idx, distance_order[mid - low]],
        )
        ranges += [(low, mid), (mid, high)]
    return VantageTree(ids[order], vectors[order], vantages, radii)


def search_tree(
    tree: VantageTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    relaxation: float,
) -> dict[str, np.ndarray]:
    """Return each query's top ``k`` matches, excluding itself, as the columns ``query_id``, ``vec_id`` and ``score``.

    A subtree is pruned if its triangle-inequality lower bound exceeds the current k-th best distance divided by
    ``relaxation``: 1 is exact, larger values prune more aggressively, and 0 is a full scan. The leaf that a query
    falls into is scanned first.
    """
    query_norms = _norms(queries)
    unit_queries = queries / query_norms[:, None]
    score_scale = query_norms * _norms(tree.vectors).max()
    top_k = np.full((len(queries), k), -np.inf)
    candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def scan_leaf(rows: np.ndarray, low: int, high: int) -> None:
        not_self = query_ids[rows, None] != tree.ids[low:high]
        scores = np.where(not_self, queries[rows] @ tree.vectors[low:high].T, -np.inf)
        # np.partition leaves the k-th best score in the first column.
        top_k[rows] = np.partition(
            np.hstack([top_k[rows], scores]), high - low, axis=1
        )[:, high - low :]
        row, column = np.nonzero(
            not_self
            & (scores >= (top_k[rows, 0] - _SCORE_SLACK * score_scale[rows])[:, None])
        )
        candidates.append((rows[row], low + column, scores[row, column]))

    def visit(
        node: int,
        low: int,
        high: int,
        rows: np.ndarray,
        bounds: np.ndarray,
        is_first_pass: bool,
    ) -> None:
        """Search a subtree. ``bounds`` are lower bounds on the distance to it, negative on a query's own path."""
        if is_first_pass:
            should_visit = bounds < 0
        else:
            radius = np.where(
                top_k[rows, 0] > -np.inf,
                _chord_distance(top_k[rows, 0] / score_scale[rows]),
                np.inf,
            )
            should_visit = (relaxation * (bounds - _DISTANCE_SLACK) <= radius) & (
                (bounds >= 0) | (node < len(tree.radii))
            )
        rows = rows[should_visit]
        bounds = bounds[should_visit]
        if len(rows) and node >= len(tree.radii):
            scan_leaf(rows, low, high)
        elif len(rows):
            signed_distance = (
                _chord_distance(unit_queries[rows] @ tree.vantages[node, :-1])
                - tree.radii[node]
            )
            signed_distance[signed_distance == 0] = np.finfo(float).tiny
            visit(
                2 * node + 1,
                low,
                (low + high) // 2,
                rows,
                np.maximum(bounds, signed_distance),
                is_first_pass,
            )
            visit(
                2 * node + 2,
                (low + high) // 2,
                high,
                rows,
                np.maximum(bounds, -signed_distance),
                is_first_pass,
            )

    for is_first_pass in (True, False):
        visit(
            0,
            0,
            len(tree.ids),
            np.arange(len(queries)),
            np.full(len(queries), -1.0),
            is_first_pass,
        )

    rows, vector_rows, scores = map(np.concatenate, zip(*candidates))
    meets_threshold = scores >= top_k[rows, 0] - _SCORE_SLACK * score_scale[rows]
    rows, vector_rows = rows[meets_threshold], vector_rows[meets_threshold]
    # Sum from left to right so that identical vectors get identical scores regardless of shard or leaf.
    scores = sum(
        queries[rows, dim] * tree.vectors[vector_rows, dim]
        for dim in range(queries.shape[1])
    )
    order = np.lexsort([tree.ids[vector_rows], -scores, rows])
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    return {
        "query_id": query_ids[rows[top_idx]],
        "vec_id": tree.ids[vector_rows[top_idx]],
        "score": scores[top_idx],
    }


def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
