"""Root finding and connected components, in a number of iterations logarithmic in path length.

Each iteration is materialized to a table in the shared folder, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, struct

from farebox.operators.joins import lookup_join
from farebox.sinks.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` and its distance in ``hops``, given one ``parent`` per node.

    Both are null for nodes that are on or lead to a cycle. Uses pointer jumping: each iteration doubles the distance
    covered by unresolved nodes. If an iteration resolves none, no chain is that long and the rest never resolve.
    """
    paths = materialize(
        edges.selectExpr("node", "parent AS reached", "1L AS hops", "false AS finished")
    )
    unresolved_count, prev_count = paths.count(), None
    while unresolved_count not in (0, prev_count):
        next_hops = paths.select(
            col("node").alias("reached"),
            struct("reached", "hops", "finished").alias("next"),
        )
        extended_paths = lookup_join(
            paths.filter("NOT finished"), next_hops, ["reached"], "left"
        ).selectExpr(
            "node",
            "coalesce(next.reached, reached) AS reached",
            "hops + coalesce(next.hops, 0) AS hops",
            "coalesce(next.finished, true) AS finished",
        )
        paths = materialize(paths.filter("finished").unionByName(extended_paths))
        unresolved_count, prev_count = (
            paths.filter("NOT finished").count(),
            unresolved_count,
        )
    return paths.selectExpr(
        "node",
        "if(finished, reached, NULL) AS root",
        "if(finished, hops, NULL) AS hops",
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``left``, ``right``) with the smallest node of its ``component``.

    The smallest nodes themselves are omitted. Implements the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    oriented = pairs.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges = materialize(oriented.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbors, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    joined = lookup_join(edges, _min_neighbors(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has no other neighbors."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
