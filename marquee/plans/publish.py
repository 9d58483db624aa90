"""Publishing jobs: changelogs and records as keyed JSON messages.

Each job yields `record_key` (the title id) and `value` (JSON text), ready
for a Kafka sink (`key`/`value` columns) or a folder of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import params
from marquee.plans.combined import combine_changelogs
from marquee.plans.credits import credits_changelog
from marquee.plans.scores import score_changelog
from marquee.sources.archive import read_table
from marquee.sources.export import credits_value, encode_records, movies_with_people_value, scores_value
from marquee.sources.sinks import published


def scores_messages(score_log: DataFrame) -> DataFrame:
    """Score changelog as messages; a deletion is a message with a null value."""
    return score_log.select(F.col("title_id").alias("record_key"), "version", "ts",
                            F.when(~F.col("is_deleted"), scores_value()).alias("value"))


def export_rated_movies_json(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                             band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                             movie_type: str = params.MOVIE_TYPE, out: str | None = None) -> DataFrame:
    """The score changelog as keyed JSON messages, deletions as empty values."""
    log = score_changelog(read_table(spark, src_dir, "title_ratings"), read_table(spark, src_dir, "title_basics"),
                          min_votes, band_seconds, k, movie_type)
    return published(scores_messages(log), out, ["record_key", "version"], append=True)


def credits_messages(credits_log: DataFrame) -> DataFrame:
    return credits_log.select(F.col("title_id").alias("record_key"), "version", "ts", credits_value().alias("value"))


def export_credits_json(spark: SparkSession, src_dir: str, band_seconds: int = params.BAND_SECONDS,
                        out: str | None = None) -> DataFrame:
    """The credited-names changelog as keyed JSON messages."""
    log = credits_changelog(read_table(spark, src_dir, "title_principals"),
                            read_table(spark, src_dir, "name_basics"), band_seconds)
    return published(credits_messages(log), out, ["record_key", "version"], append=True)


def combined_messages(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("title_id").alias("record_key"), "movie_version", "credits_version", "ts",
                        movies_with_people_value().alias("value"))


def export_movies_with_people_json(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                                   band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                                   movie_type: str = params.MOVIE_TYPE, out: str | None = None) -> DataFrame:
    """The combined movies-with-people changelog as keyed JSON messages, repeats kept."""
    s = score_changelog(read_table(spark, src_dir, "title_ratings"), read_table(spark, src_dir, "title_basics"),
                        min_votes, band_seconds, k, movie_type)
    c = credits_changelog(read_table(spark, src_dir, "title_principals"),
                          read_table(spark, src_dir, "name_basics"), band_seconds)
    return published(combined_messages(combine_changelogs(s, c, band_seconds)), out, ["record_key"], append=True)


def export_title_basics_json(spark: SparkSession, src_dir: str, out: str | None = None) -> DataFrame:
    """Title records re-encoded as wire-format JSON keyed by title id, once per seq."""
    basics = read_table(spark, src_dir, "title_basics").dropDuplicates(["seq"])
    df = encode_records(basics, "title_basics", "title_id").select("seq", "ts", "record_key", "value")
    return published(df, out, ["record_key"], append=True)
