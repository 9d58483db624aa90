"""Encoding typed rows as keyed JSON messages in the feed's wire format.

`to_json` over a struct of wire-named fields: null fields are omitted
(Spark's default `ignoreNullFields`), numbers stay JSON numbers, arrays keep
their order, and strings are written exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.topics import DATASET_TOPIC, TOPICS


def record_value(dataset: str) -> Column:
    """JSON text of one input record of `dataset` (ratings, title_basics, ...)."""
    _, fields = TOPICS[DATASET_TOPIC[dataset]]
    return F.to_json(F.struct(*[F.col(c).alias(w) for c, w, _ in fields]))


def encode_records(df: DataFrame, dataset: str, key: str) -> DataFrame:
    """Adds `record_key` (the record's id) and `value` (its JSON message)."""
    return df.withColumn("record_key", F.col(key)).withColumn("value", record_value(dataset))


def scores_value() -> Column:
    """JSON of a best-scores set version: entries in set order, then the counters."""
    entries = F.transform("movies", lambda m: F.struct(
        m["title_id"].alias("titleId"), m["primary_title"].alias("primaryTitle"),
        m["original_title"].alias("originalTitle"), m["title_type"].alias("titleType"),
        m["calculated_rating"].alias("calculatedRating")))
    return F.to_json(F.struct(entries.alias("movies"), F.col("total_movies_count").alias("totalMoviesCount"),
                              F.col("total_voting_sum").alias("totalVotingSum")))


def credits_value() -> Column:
    return F.to_json(F.struct(F.col("principal_primary_names").alias("principalPrimaryNames"),
                              F.col("title_id").alias("titleId")))


def movies_with_people_value() -> Column:
    return F.to_json(F.struct(F.col("title_id").alias("titleId"), F.col("titles").alias("titles"),
                              F.col("people").alias("people")))
