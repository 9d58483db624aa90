"""Prepares the documents table for training a language model, stage by stage.

Each stage takes the session, the documents that the stage before has left,
and the folder of the source tables. It returns the documents it keeps, with
the same columns, whatever their names; the last one adds `piece_ids`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import mixing, pieces, queries, repeated_lines, simhash, toxicity
from marquee.llm.tables import documents, stored


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """Keeps only the columns that an operator needs, and the others in one struct, so that it can't replace them."""
    others = [c for c in docs.columns if c not in columns] or [F.lit(None).cast("int").alias("none")]
    return docs.select(F.struct(*others).alias("document"), *columns)


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` again, as the operator left them."""
    inside = rows.schema["document"].dataType.names
    return rows.select(*[F.col("document")[c].alias(c) if c in inside else F.col(c) for c in docs.columns])


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that the toxicity model rejects."""
    scored = toxicity.with_toxicity(packed(docs, "text"), queries.toxicity_model(docs, folder))
    return unpacked(scored.where("score < 0.5"), docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that an earlier document has. A document may be left without text."""
    left = repeated_lines.drop_repeated_lines(packed(docs, "doc_id", "text"))
    return unpacked(left, docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, that with the smallest id.

    Ids may repeat or be null: rows are told apart by a number, which is stored
    so that it is the same in every reading. Rows without an id come last.
    """
    numbered = stored(packed(docs, "doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "numbered")
    keyed = numbered.select(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row").alias("key"), "text")
    found = simhash.near_duplicates(keyed, doc_id="key", shingle=3, distance=3)
    copies = found.where("key.row <> component_id.row").select("key.row")
    return unpacked(numbered.join(copies, "row", "left_anti"), docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for."""
    return unpacked(mixing.emitted(mixing.mixed(packed(docs, "doc_id", "text", "source"), weights=[5, 2, 1])), docs)


def with_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the SentencePiece ids of each text."""
    return pieces.with_piece_ids(docs, queries.vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("pieces", with_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table. Each result is stored before the next stage reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
