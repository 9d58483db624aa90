"""The corpus jobs over the documents table, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    credentials,
    edit_fingerprints,
    exact_copies,
    likelihood,
    mixing,
    personal_data,
    pieces,
    repeated_lines,
    simhash,
    token_files,
    toxicity,
)
from marquee.llm.spans import of_kinds, span_text
from marquee.llm.tables import documents, shared_path
from marquee.sources.archive import read_table


def vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id is kept from training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents that aren't held out."""
    labels = read_table(docs.sparkSession, folder, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit_on_sample(docs, labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic tokens of every document."""
    docs = documents(spark, folder, "doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(documents(spark, folder, "doc_id", "text"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts but for white space, and which of them stay."""
    digest = F.sha2(exact_copies.without_space(F.col("text")), 256).alias("text_sha256")
    return exact_copies.exact_duplicates(documents(spark, folder, "doc_id", "text"), carried=[digest])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of what is left."""
    left = repeated_lines.drop_repeated_lines(documents(spark, folder, "doc_id", "text"), least=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with source weights of 5, 2, 1 takes each document."""
    mix = mixing.mixed(documents(spark, folder, "doc_id", "text", "source"), weights=[5, 2, 1], share=1.5, most_copies=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def token_table(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to indexed files and describes each document from them.

    `tokenizers` is the folder of the vocabulary files, by default TOKENIZER_DIR.
    """
    path = shared_path(spark, "tokens")
    token_files.write_tokens(documents(spark, folder), path, vocabulary("byte_bpe_50k.json", tokenizers))
    return (token_files.with_checksums(token_files.read_tokens(spark, path))
            .select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32"))


def _span_columns(found: DataFrame, *kinds: str) -> DataFrame:
    """Per document the number of spans of each of the kinds, a digest of those, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(of_kinds(F.col("spans"), kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(span_text(of_kinds(F.col("spans"), *kinds)), 256)
                        .alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: assignments, access identifiers, hexadecimal keys and linked credentials."""
    return _span_columns(credentials.find_secrets(documents(spark, folder, "doc_id", "text")), *credentials.STRONG)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: mail, network and user addresses, card, phone and account numbers."""
    found = personal_data.find_personal_data(documents(spark, folder, "doc_id", "text")).drop("text")
    return _span_columns(found, "email", "ip", "card", "phone")


def edited_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How like every document's fingerprint is to that of an edited form, and of the next document."""
    return edit_fingerprints.edit_probe(documents(spark, folder, "doc_id", "text"))


def piece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = vocabulary("piece_bpe_32k.model", tokenizers)
    encoded = pieces.with_piece_ids(documents(spark, folder, "doc_id", "text"), model)
    decoded = pieces.with_decoded_text(encoded, model, out="decoded")
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"), "piece_ids")


def likelihoods(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Log-probability of every document, learnt from four in five of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = documents(spark, folder, "doc_id", "text").select("doc_id", held_out.alias("held_out"), "text", (~held_out).alias("learn"))
    return likelihood.with_likelihood(docs, vocabulary("piece_bpe_32k.model", tokenizers), learn="learn").drop("learn")
