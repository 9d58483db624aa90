"""Connected components of an undirected graph, on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    `edges` has long columns `a` and `b`; direction, repeats and loops don't
    matter. Returns `node`, `component`. Alternates two steps until nothing
    changes: every larger neighbour of a node is linked to the node's smallest
    neighbour, then every smaller one is. Both keep components intact and turn
    each into a star around its smallest node, in a number of passes that grows
    with the logarithm of its diameter. The graph is never gathered in one
    task: smallest neighbours are partial aggregates, joined back to the edges.
    """
    links = stored(_ordered(edges), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the smallest one.
        links = stored(_ordered(_to_smallest(both).where("b > node").select(F.col("b").alias("a"), F.col("m").alias("b"))),
                       "links")
        # Smaller neighbours, and the node itself, move to the smallest one.
        down = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        small = _to_smallest(down)
        links = stored(_ordered(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                                .union(small.select(F.col("node").alias("a"), F.col("m").alias("b")))), "links")
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, as (smaller, larger)."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _to_smallest(directed: DataFrame) -> DataFrame:
    """Rows (node, b, m): each neighbour b of a node with the smallest of the node and its neighbours."""
    smallest = directed.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("m"))
    return directed.withColumnRenamed("a", "node").join(smallest, "node")


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
