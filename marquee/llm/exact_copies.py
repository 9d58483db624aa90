"""Exact duplicates by progressive refinement, in built-in expressions only.

Texts are equal if they are identical without white space. They are grouped by
length, groups are split by a hash of a short prefix, and only what still
shares a group is hashed in full. Which groups those are reaches the scan as a
bitmap of fixed size, so no text is shuffled and most unique ones are never
hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import SPACE, stored

PREFIX_CHARS = 200
# The bitmap has 2^27 bits: 16 MB at most, whatever the number of documents.
# A bit set by another group only means a hash more.
BITMAP_BITS = 1 << 27


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    plain = F.coalesce(text, F.lit(""))
    for character in SPACE:
        plain = F.replace(plain, F.lit(character), F.lit(""))
    return plain


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     carried: list[Column] | None = None) -> DataFrame:
    """Finds equal texts and which one of each group stays.

    Returns one row per row of `docs`: the id, `keep_id` (of the equal texts,
    the one with most characters, white space included; then the smallest id),
    `group_size` (long), `kept`, and the `carried` columns. Null and empty
    texts are equal. Rows that repeat an id with equal text are kept or
    dropped together. A null id only stays where no other row of its group has one.
    """
    plain = without_space(F.col(text))
    level = docs.select(
        F.col(doc_id).alias("_id"), F.length(F.coalesce(text, F.lit(""))).alias("_chars"), plain.alias("_plain"),
        F.length(plain).alias("_length"), F.xxhash64(F.substring(plain, 1, PREFIX_CHARS)).alias("_prefix"),
        *(carried or []))
    names = level.columns[5:]
    shared = level.groupBy("_length", "_prefix").count().where("count > 1")
    position = F.pmod(F.xxhash64("_length", "_prefix"), F.lit(BITMAP_BITS))
    bitmap = (shared.select(position.alias("_at"))
              .groupBy(F.bitmap_bucket_number("_at").alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits")))
    at = F.bitmap_bit_position("_at")
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    hashed = stored(
        level.withColumn("_at", position).withColumn("_bucket", F.bitmap_bucket_number("_at"))
        .join(F.broadcast(bitmap), "_bucket", "left")
        .select("_id", "_chars", F.when(F.getbit(byte, (at % 8).cast("int")) == 1, F.sha2("_plain", 256)).alias("_full"),
                *names),
        "hashed")
    best = F.min(F.struct(-F.col("_chars"), F.col("_id").isNull(), F.col("_id").alias("id")))
    groups = stored(hashed.where("_full is not null").groupBy("_full")
                    .agg(best["id"].alias("keep_id"), F.count("*").alias("group_size")), "groups")
    copies = hashed.join(groups, "_full").select("_id", "keep_id", "group_size", *names)
    unique = hashed.where("_full is null").select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *names)
    return copies.union(unique).select(
        F.col("_id").alias(doc_id), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), *names)
