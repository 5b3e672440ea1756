"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, root)`` for every vertex of ``edges (a, b)``; equal roots, same component.

    Every round points each vertex at the smallest vertex among itself and its
    neighbours and contracts the graph. Vertices should be hash values: in random
    order a round removes a constant share of the vertices, chains and stars
    included. Each round aggregates before it shuffles, so a vertex with very many
    edges is no burden to one task. Loops and null ends are ignored.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    parents = None
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(
            both.groupBy(F.col("a").alias("vertex")).agg(F.least(F.col("vertex"), F.min("b")).alias("root")),
            "component-step",
        )
        if parents is None:
            parents = step
        else:
            moved = step.select(F.col("vertex").alias("root"), F.col("root").alias("next"))
            parents = parents.join(moved, "root", "left").select("vertex", F.coalesce("next", "root").alias("root"))
        ends_a = step.select(F.col("vertex").alias("a"), F.col("root").alias("a_root"))
        ends_b = step.select(F.col("vertex").alias("b"), F.col("root").alias("b_root"))
        edges = stored(
            edges.join(ends_a, "a")
            .join(ends_b, "b")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
            .filter("a <> b")
            .distinct(),
            "edges",
        )
    if parents is None:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    return stored(parents, "components")


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` points linked by ``(a, b)``: the smallest point of each one's component."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root
