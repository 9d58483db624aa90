"""A Merkle manifest of a table: one digest that vouches for every row, and a proof for each.

Rows are leaves, ranked within their group, and every few neighbouring nodes
are hashed into a parent. A node is labelled with the interval of leaf ranks
that it covers, so that ancestors are the nodes whose interval contains that of
a leaf. The nodes of one level have equal widths, which makes their containment
join an equi-join on the rank divided by the width. What a parent covers beside
a node's own interval are the node's siblings. Proofs are passed down from the
root, level by level: no leaf looks for more than its parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

NODE = ["g", "size", "lo", "hi", "digest"]


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: each as its length in UTF-8 bytes, a colon and its text, or a dash for null."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _ranked(leaves: DataFrame) -> DataFrame:
    """Labels the leaves of each group `g` with their rank by `order`: `lo` up to `hi`, of `size`.

    The table is range-partitioned. Only the number of rows of each group in
    each partition is summed up to find where a partition's ranks begin.
    """
    order = ["g", "order", "digest"]
    placed = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33)  # the id holds the partition above the row's number in it
    group = Window.partitionBy("g")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("g", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        F.col("g").alias("h"), "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(group).alias("size"))
    ranked = placed.join(starts, F.col("g").eqNullSafe(F.col("h")) & (part == F.col("part")))
    return ranked.withColumn("lo", F.col("at") + F.col("shift")).withColumn("hi", F.col("lo") + 1).select(*NODE, "row")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of every level above the leaves, with their `children`. A group stops when one node is left."""
    levels, nodes, width = [], leaves.select(*NODE), 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > width:
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))  # `fanout` at most
        parents = (nodes.where(F.col("size") > width).groupBy("g", "size", F.floor(F.col("lo") / (width * fanout)).alias("bucket"))
                   .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), children.alias("children")))
        nodes = stored(parents.withColumn("digest", F.sha2(_joined(F.col("children")), 256)), "nodes")
        levels.append(nodes)
        width *= fanout
    return levels


def _proven(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Passes `proof` and `roots` of each group's top node in `tops` down to the leaves, adding siblings on the way."""
    above = None
    for level in range(len(levels), -1, -1):
        width = fanout ** level
        nodes = levels[level - 1] if level else leaves
        kept = [F.col(c) for c in nodes.columns]
        top = nodes.where((F.col("size") <= width) & (F.col("size") > width // fanout))
        found = top.join(tops, F.col("g").eqNullSafe(F.col("top_g"))).select(*kept, "proof", "roots")
        if above is not None:
            parents = above.select(*[F.col(c).alias(f"up_{c}") for c in ("g", "lo", "hi", "bucket", "children", "proof", "roots")])
            inside = (F.col("g").eqNullSafe(F.col("up_g")) & (F.floor(F.col("lo") / (width * fanout)) == F.col("up_bucket"))
                      & (F.col("up_lo") <= F.col("lo")) & (F.col("hi") <= F.col("up_hi")))
            siblings = F.struct(_joined(F.filter("up_children", lambda c: c["hi"] <= F.col("lo"))).alias("left"),
                                _joined(F.filter("up_children", lambda c: c["lo"] >= F.col("hi"))).alias("right"))
            attached = nodes.where(F.col("size") > width).join(parents, inside)
            found = found.union(attached.select(*kept, F.concat(F.array(siblings), "up_proof"), "up_roots"))
        above = found
    return above


def with_proofs(rows: DataFrame, leaf: str, order: str, group: str | None = None, fanout: int = 8) -> DataFrame:
    """Adds the manifest's digests above each row, and the row's proof.

    The rows of each `group` are leaves by ascending `order` (nulls first, equal
    ones by digest). Of several nodes, every `fanout` in a row are hashed into
    one, until one is left: `subroot`. The subroots by ascending group, null
    first, lead to `root` in the same way. `proof` has for every level the
    digests of the siblings on the left and on the right, from the row up to the
    root. `leaf` names the column of row digests. Columns of `rows` named
    `subroot`, `root` or `proof` are replaced. An empty table gives no rows.
    """
    rows = rows.drop("subroot", "root", "proof")
    none = F.lit(None).cast("string")
    leaves = _ranked(rows.select(F.col(group).alias("g") if group else none.alias("g"), F.col(order).alias("order"),
                                 F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row")))
    levels = _levels(leaves, fanout)
    tops = [nodes.where(F.col("hi") - F.col("lo") == F.col("size")).select("g", "digest") for nodes in [leaves.where("size = 1"), *levels]]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.union(more)
    upper = _ranked(stored(subroots.select(none.alias("g"), F.col("g").alias("order"), "digest", F.struct("g").alias("row")), "subroots"))
    upper_levels = _levels(upper, fanout)
    root = upper_levels[-1] if upper_levels else upper
    siblings = "array<struct<left:string,right:string>>"
    whole = root.select(F.col("g").alias("top_g"), F.array().cast(siblings).alias("proof"), F.struct(F.col("digest").alias("root")).alias("roots"))
    proven = _proven(upper, upper_levels, whole, fanout).select(
        F.col("row.g").alias("top_g"), "proof", F.struct(F.col("digest").alias("subroot"), "roots.root").alias("roots"))
    found = _proven(leaves, levels, stored(proven, "subroot-proofs"), fanout)
    return found.select("row.*", "roots.subroot", "roots.root", "proof")


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the row up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest leads to. It is the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
