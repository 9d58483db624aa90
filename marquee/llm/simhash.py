"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles. Fingerprints are cut into segments of two bits, and each is
mapped to its vector of bits set per segment. The Manhattan distance between
two such vectors never exceeds the number of differing bits, so near
fingerprints are neighbours in the grid of these vectors.

The grid is searched by equality: the vector is cut into as many blocks as
there may be differing bits, plus three. Near fingerprints then agree in at
least three blocks, so each fingerprint is entered in one cell for every
choice of three blocks. Pairs in a cell are filtered by Manhattan distance,
then verified on all bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.components import connected_components
from marquee.llm.tables import stored, texts_as_bytes, with_arrow_columns

BITS = 64
SEGMENT_BITS = 2
AGREEING_BLOCKS = 3
# Cells with more fingerprints than this are linked through shared
# neighbours instead of pairs; for smaller cells pairs are cheaper.
PAIRS_UP_TO = 1000


def fingerprint_of(text: bytes, shingle: int = 3) -> int:
    """SimHash of the lower-cased words of a text, as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(votes, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, out: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of every whole text as a long. A null text counts as empty."""
    def compute(batch):
        return [pa.array([fingerprint_of(t, shingle) for t in texts_as_bytes(batch, text)], pa.int64())]

    return with_arrow_columns(docs, [T.StructField(out, T.LongType())], compute)


def near_fingerprints(prints: DataFrame, distance: int = 3, pairs_up_to: int = PAIRS_UP_TO) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `distance` bits of each other.

    `prints` has one row per distinct fingerprint, a long column `fp`. Every
    link joins two fingerprints within that distance, and any two such
    fingerprints are connected by links, directly or through others.
    """
    cells = prints.select("fp", F.explode(_cells(F.col("fp"), distance)).alias("cell"))
    cells = stored(cells, "cells")
    crowded = cells.groupBy("cell").count().where(F.col("count") > pairs_up_to).select("cell")
    crowded = stored(crowded, "crowded-cells")
    is_crowded = not crowded.isEmpty()
    left = cells.join(crowded, "cell", "left_anti") if is_crowded else cells
    right = left.select("cell", F.col("fp").alias("fp2"))
    pairs = (
        left.join(right, "cell")
        .where(F.col("fp") < F.col("fp2"))
        .where(_manhattan(F.col("fp"), F.col("fp2")) <= distance)
        .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= distance)
        .select(F.col("fp").alias("a"), F.col("fp2").alias("b"))
    )
    if not is_crowded:
        return pairs
    dense = cells.join(crowded, "cell", "left_semi").select("fp").distinct()
    return pairs.union(links_through_neighbours(dense, distance))


def links_through_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Links as `near_fingerprints`, in a number of rows that is linear in crowded regions too.

    Two fingerprints within `distance` share a neighbour: one of them reaches
    it by flipping up to half of those bits, the other by flipping the rest.
    All fingerprints that reach a neighbour within `distance` less the nearest
    one's flips are linked to that nearest one instead of to each other.
    """
    near, far = distance // 2, distance - distance // 2
    def reached(flips: int) -> DataFrame:
        masks = F.array(*[F.lit(m) for m in _masks(flips)])
        return prints.select("fp", F.explode(masks).alias("mask")).select(
            "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("at"))

    hubs = stored(reached(near).groupBy("at").agg(F.min("fp").alias("hub")), "hubs")
    return (reached(far).join(hubs, "at").where(F.col("fp") != F.col("hub"))
            .select(F.col("hub").alias("a"), F.col("fp").alias("b")).distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Returns one row per row of `docs`: the id, `fingerprint` (long) and
    `component_id`, the smallest id in the group. Texts without words share
    fingerprint 0 and are linked like any others. Rows that repeat an id are
    each fingerprinted. A null id is a document that has no group id of its own.
    """
    prints = stored(with_fingerprints(docs.select(doc_id, text), text, shingle).drop(text), "fingerprints")
    # Equal texts need no search: one node per distinct fingerprint.
    nodes = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(doc_id).alias("first")), "nodes")
    components = stored(connected_components(near_fingerprints(nodes.select("fp"), distance)), "components")
    # The component's name is the smallest id among its fingerprints.
    member = nodes.join(components.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("component"), "first")
    names = member.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = stored(member.join(names, "component").select(F.col("fp").alias("fingerprint"), "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(doc_id, "fingerprint", "component_id")


def _counts(fp: Column) -> Column:
    """The vector of bit counts, side by side, with counts 0, 1 and 2 written as 00, 01 and 11."""
    low = F.lit(0x5555555555555555)
    other = F.shiftrightunsigned(fp, 1)
    return fp.bitwiseOR(other).bitwiseAND(low).bitwiseOR(F.shiftleft(fp.bitwiseAND(other).bitwiseAND(low), 1))


def _manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two vectors of bit counts: written as above, they differ in that many bits."""
    return F.bit_count(_counts(a).bitwiseXOR(_counts(b)))


def _cells(fp: Column, distance: int) -> Column:
    """The grid cells of a fingerprint: for each choice of blocks, their bit counts."""
    segments = BITS // SEGMENT_BITS
    blocks = distance + AGREEING_BLOCKS
    edges = [segments * i // blocks * SEGMENT_BITS for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    counts = _counts(fp)
    cells = []
    for n, chosen in enumerate(combinations(masks, AGREEING_BLOCKS)):
        cells.append(F.struct(F.lit(n).alias("blocks"), counts.bitwiseAND(F.lit(_signed(sum(chosen)))).alias("counts")))
    return F.array(*cells)


def _masks(flips: int) -> list[int]:
    """Every 64-bit mask with up to `flips` bits set."""
    return [_signed(sum(1 << i for i in bits)) for k in range(flips + 1) for bits in combinations(range(BITS), k)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value
