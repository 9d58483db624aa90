"""Mixes sources to target weights by systematic sampling.

Every document has an expected number of copies. The running sum of these
numbers within a source, moved by one random offset, crosses an integer
boundary once for every copy that is emitted. A source thus gets its target
almost exactly, and no document strays a whole copy from its expectation.

A source can hold a large share of all rows, so its order is cut into slices:
documents of similar size, dealt by a hash. Slices are summed first, and the
running sum within a slice starts from the sum of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import WORD

# Expected copies are whole numbers of 2^-24, so that running sums are exact.
ONE_COPY = 1 << 24
ROWS_PER_SLICE = 20_000


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, total: Column, most_copies: float) -> DataFrame:
    """Adds `target`: each source's part of `total` by `weight`, at most `most_copies` times its `source_size`.

    What a source can't take is shared among the others by weight. Sources
    stop in the order of limit over weight; with the first k of them stopped,
    the others get a level of (total - their limits) / (remaining weights)
    per weight. The highest of these levels is the one at which all add up.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    order = Window.orderBy(limit / F.col("weight"), "source")
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sizes.withColumn("_level", (total - before) / weights)
    level = F.max("_level").over(Window.partitionBy())
    return levels.withColumn("target", F.least(limit, F.col("weight") * level)).drop("_level")


def mixed(docs: DataFrame, weights: list[float], share: float = 1.5, most_copies: float = 2.0, seed: int = 1,
          doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Decides how many copies of each document a mix takes.

    Sources in code-point order, null last, get the `weights` in turn. The mix
    takes `share` times the words of all documents. Returns the rows of `docs`
    with `size` (words), `source_size`, `target` (of the source, in words) and
    `copies` (0 to `most_copies`, rounded up). The same rows always give the
    same result; rows that repeat an id are drawn one by one. Texts without
    words are drawn like others. Without any words all targets are 0.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added).withColumn("size", word_count(F.col(text)))
    # Slices: a quarter of a power of two in size, then a hash of the id.
    parts = docs.select(F.ceil(F.count("*") / ROWS_PER_SLICE)).first()[0] or 1
    docs = (docs.withColumn("_source", F.coalesce(F.concat(F.lit("="), source), F.lit("")))
            .withColumn("_class", F.floor(F.log2(F.col("size") + 1) * 4).cast("int"))
            .withColumn("_part", F.pmod(F.xxhash64(doc_id, "size"), F.lit(parts)).cast("int")))
    key = ["_source", "_class", "_part"]
    slices = docs.groupBy(*key).agg(F.count("*").alias("_rows"), F.sum("size").alias("_size"),
                                    F.first(source).alias("source"))
    # One row per source from here on.
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = (slices.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_size").alias("source_size"))
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                (number % len(weights) + 1).cast("int"))))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    sizes = targets(sizes, total, most_copies).select(
        "_source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * ONE_COPY))
        .otherwise(0).cast("long").alias("_expected"),
        F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(ONE_COPY)).alias("_offset"))
    earlier = Window.partitionBy("_source").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.select(*key, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
              .join(sizes, "_source"))
    row = F.row_number().over(Window.partitionBy(*key).orderBy(doc_id, "size"))
    end = F.col("_offset") + (F.col("_start") + row) * F.col("_expected")
    return (docs.join(starts, key).withColumn("_end", end)
            .withColumn("copies", (F.shiftright("_end", 24) - F.shiftright(F.col("_end") - F.col("_expected"), 24)).cast("int"))
            .drop(*key, "_start", "_expected", "_offset", "_end"))


def emitted(mix: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it was taken."""
    return mix.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy")
