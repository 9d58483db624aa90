"""Streamed score, credits and combined jobs.

Each job is a chain of checkpointed queries that communicate through
folders, so each can stop and resume on its own:

    archive or topic stream --admission--> admitted/ --band join + keyed fold--> changelog
    score changelog + credits changelog --band join--> combined output

Outputs are folders of Parquet files, to which each micro-batch adds its own
once. The folds wait for the lateness allowance plus a minute before they take
a time as complete; the admission stage has already applied the feed's rule
exactly. `slices` has the work of a micro-batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import params, schemas
from marquee.functions.expressions import title_variants
from marquee.operators.band_join import band_join
from marquee.operators.latest import latest_by_key
from marquee.operators.score_fold import fold_scores
from marquee.plans import credits, scores
from marquee.sources.topics import decode
from marquee.streaming.admission import Admission, admitted_stream
from marquee.streaming.io import END_OF_INPUT, exists, launch, make_folder, trigger_options, write_batch_once
from marquee.streaming.slices import Output, fold_slices, join_changelogs, side_by_side

SCORE_UPDATES = (
    f"title_id string, version long, movies {schemas.MOVIES_DDL}, total_movies_count long, total_voting_sum long"
)
# The record time of the end of input, in microseconds.
LAST = int(END_OF_INPUT.timestamp()) * 1_000_000


@dataclass
class Layout:
    """Where a streamed job keeps its stages, sinks and checkpoints, and how often a continuous one looks for input."""

    root: str
    interval: str = "10 seconds"

    def stage(self, name: str) -> str:
        return os.path.join(self.root, "stages", name)

    def sink(self, name: str) -> str:
        return os.path.join(self.root, "outputs", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


def archive_source(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """An archive table (a folder of Parquet files, read in file order) as a stream."""
    r = spark.readStream.schema(schemas.archive_schema(table))
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


@dataclass(frozen=True)
class Transport:
    """How messages come in or go out: a format of Spark's streams and its options.

    Formats other than `kafka` are files with one message a row.
    """

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @property
    def in_files(self) -> bool:
        return self.format != "kafka"


RAW_MESSAGES = ("topic string, kafka_partition int, kafka_offset long, record_key string, payload string, "
                "record_ts timestamp")


def from_kafka(received: DataFrame) -> DataFrame:
    """Kafka's columns under the names that raw messages have here."""
    return received.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("record_key"), F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("record_ts"))


def topic_source(spark: SparkSession, path: str, max_files: int | None = None,
                 transport: Transport = Transport()) -> DataFrame:
    """Raw topic messages as a stream, from the files at `path` or from Kafka."""
    r = spark.readStream.format(transport.format).options(**transport.options)
    if not transport.in_files:
        return from_kafka(r.load())
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.schema(RAW_MESSAGES).load(path)


def start_admission(source: DataFrame, adm: Admission, layout: Layout, name: str, available_now: bool):
    """Starts stage 1: drop redelivered messages, then admit under the late-row rule."""
    checkpoint = layout.checkpoint(f"admit-{name}")
    if exists(adm.spark, f"{checkpoint}/state"):
        raise RuntimeError(f"{checkpoint} was written by an earlier version, which kept its state elsewhere; use a new work folder")
    return launch(adm.spark, source.writeStream
            .foreachBatch(adm.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now, layout.interval))
            .queryName(f"admit_{name}_{abs(hash(layout.root)) % 10**8}"))


def archive_admission(spark, layout: Layout, table: str, allowance: int) -> Admission:
    return Admission(spark, layout.stage(table), ("seq",), (), allowance)


def topic_admission(spark, layout: Layout, topic: str, allowance: int, rejects: str) -> Admission:
    """Admission of one topic: late rule per topic partition by offset, then decoding.

    Rejected messages go to `rejects/batch=<id>`.
    """

    def decoded(admitted: DataFrame, batch_id: int) -> DataFrame:
        raw = admitted.withColumnRenamed("ts", "record_ts")
        accepted, rejected = decode(raw, topic, "set_aside")
        write_batch_once(rejected, f"{rejects}/topic={topic}", batch_id)
        return accepted

    return Admission(spark, layout.stage(topic), ("kafka_offset",), ("kafka_partition",), allowance,
                     transform=decoded)


def _delay(allowance: int) -> int:
    return int(allowance) + 60


SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("title_id", T.StringType()), T.StructField("version", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("movies", schemas.MOVIES),
    T.StructField("total_movies_count", T.LongType()), T.StructField("total_voting_sum", T.LongType()),
    T.StructField("is_deleted", T.BooleanType()),
])
CREDITS_LOG_SCHEMA = T.StructType([
    T.StructField("title_id", T.StringType()), T.StructField("version", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("principal_primary_names", T.ArrayType(T.StringType())),
])
COMBINED_LOG_SCHEMA = T.StructType([
    T.StructField("title_id", T.StringType()), T.StructField("movie_version", T.LongType()),
    T.StructField("credits_version", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("titles", T.ArrayType(T.StringType())), T.StructField("people", T.ArrayType(T.StringType())),
])


def output_of(spark: SparkSession, layout: Layout, name: str) -> Output:
    """A job's output in the layout."""
    folder = make_folder(spark, layout.sink(name))
    if exists(spark, f"{folder}/_spark_metadata"):
        raise RuntimeError(f"{folder} was written by an earlier version, which kept its state elsewhere; use a new work folder")
    return Output(spark, name, folder, layout.stage(name))


def _start(spark: SparkSession, layout: Layout, name: str, left: DataFrame, right: DataFrame, process, available_now: bool):
    return launch(spark, side_by_side(left, right).writeStream.foreachBatch(process)
                  .option("checkpointLocation", layout.checkpoint(name))
                  .trigger(**trigger_options(available_now, layout.interval)))


def start_score_fold(spark: SparkSession, layout: Layout, ratings_stage: str, basics_stage: str,
                     rating_schema: T.StructType, basics_schema: T.StructType, pos: tuple[str, ...],
                     mode: str = "changelog", min_votes: int = params.MIN_VOTES,
                     band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                     movie_type: str = params.MOVIE_TYPE, allowance: int = params.LATENESS_SECONDS,
                     available_now: bool = True, sink: str = "scores"):
    """Stage 2 of the score job: band join, then the fold, which goes on from each title's state.

    `mode` is `changelog` or `snapshot`, which publishes the updated titles.
    """
    ratings = admitted_stream(spark, ratings_stage, rating_schema).where(F.col("num_votes") > F.lit(min_votes)).select(
        "title_id", "average_rating", "num_votes", "ts", *pos)
    basics = admitted_stream(spark, basics_stage, basics_schema).select(
        "title_id", "primary_title", "original_title", "title_type", "ts", *pos)
    order = tuple(scores.positions("rating", pos) + scores.positions("basics", pos))

    def fold(ratings: DataFrame, basics: DataFrame, complete: Column, known: DataFrame | None):
        pairs = scores.rating_title_pairs(ratings, basics, min_votes, band_seconds, distinct=False, pos=pos).where(complete)
        if known is not None:
            known = known.join(ratings, "title_id", "left_semi")
        state = fold_scores(pairs, "state", k, movie_type, order, known=known)
        if mode == "snapshot":
            return state.drop("passed"), lambda updates: updates.withColumn("passed", F.lit(False))
        log = fold_scores(pairs, "changelog", k, movie_type, order, known=known)
        return log.drop("first_title_type"), lambda _: state

    process = fold_slices(output_of(spark, layout, sink), _delay(allowance), band_seconds, LAST - _delay(allowance) * 1_000_000, fold)
    return _start(spark, layout, f"fold-{sink}", ratings, basics, process, available_now)


def start_names_fold(spark: SparkSession, layout: Layout, principals_stage: str, names_stage: str,
                     principal_schema: T.StructType, name_schema: T.StructType, pos: tuple[str, ...],
                     band_seconds: int = params.BAND_SECONDS, allowance: int = params.LATENESS_SECONDS,
                     available_now: bool = True, sink: str = "credits"):
    """Stage 2 of the credits job: band join, then the growing name sets, one version per resolved credit."""
    principals = admitted_stream(spark, principals_stage, principal_schema).select("title_id", "name_id", "job", "ts", *pos)
    names = admitted_stream(spark, names_stage, name_schema).select("name_id", "primary_name", "ts", *pos)
    order = tuple(scores.positions("principal", pos) + scores.positions("name", pos))

    def fold(principals: DataFrame, names: DataFrame, complete: Column, known: DataFrame | None):
        pairs = credits.person_credit_pairs(principals, names, band_seconds, distinct=False, pos=pos).where(complete)
        if known is not None:
            known = known.join(principals, "title_id", "left_semi")
        return (credits.credits_changelog_from(pairs, order, known),
                lambda versions: latest_by_key(versions, ["title_id"], ("version",)))

    process = fold_slices(output_of(spark, layout, sink), _delay(allowance), band_seconds, LAST - _delay(allowance) * 1_000_000, fold)
    return _start(spark, layout, f"fold-{sink}", principals, names, process, available_now)


def start_combined(spark: SparkSession, layout: Layout, scores_sink: str, credits_sink: str,
                   band_seconds: int = params.BAND_SECONDS, allowance: int = params.LATENESS_SECONDS,
                   available_now: bool = True, sink: str = "movies_with_people"):
    """Pairs the streamed score changelog with the streamed credits changelog.

    A score version meets the credits versions as one row, and only the pairs
    are split into its entries.
    """
    logs = [output_of(spark, layout, os.path.basename(s)) for s in (scores_sink, credits_sink)]
    process = join_changelogs(output_of(spark, layout, sink), *logs, band_seconds, LAST - _delay(allowance) * 1_000_000,
                              partial(_combined, band_seconds=band_seconds))
    versions = spark.readStream.schema(SCORE_LOG_SCHEMA).parquet(scores_sink).where(~F.col("is_deleted")).select(
        "title_id", F.col("version").alias("movie_version"), "ts",
        F.transform("movies", lambda m: title_variants(m["primary_title"], m["original_title"])).alias("entries"))
    people = spark.readStream.schema(CREDITS_LOG_SCHEMA).parquet(credits_sink)
    return _start(spark, layout, f"join-{sink}", versions, people, process, available_now)


def _combined(versions: DataFrame, people: DataFrame, band_seconds: int) -> DataFrame:
    a = versions.withColumnsRenamed({"ts": "a_ts", "fresh": "a_fresh"})
    c = people.select(F.col("title_id").alias("c_title_id"), F.col("version").alias("credits_version"), F.col("ts").alias("c_ts"),
                      F.col("principal_primary_names").alias("people"), F.col("fresh").alias("c_fresh"))
    pairs = band_join(a, c, [("title_id", "c_title_id")], "a_ts", "c_ts", band_seconds, fan="right")
    return pairs.where(F.col("a_fresh") | F.col("c_fresh")).select(
        "title_id", "movie_version", "credits_version", F.greatest("a_ts", "c_ts").alias("ts"), F.explode("entries").alias("titles"),
        "people")


# Payload layouts of the admitted archive tables (plus ts and seq).
def archive_schema(table: str) -> T.StructType:
    return schemas.archive_schema(table)


def topic_schema(topic: str) -> T.StructType:
    """Decoded rows of a topic: dataset columns, ts, kafka_partition, kafka_offset."""
    ds = {"title.ratings": schemas.RATINGS, "title.basics": schemas.TITLE_BASICS,
          "title.principals": schemas.PRINCIPALS, "name.basics": schemas.NAME_BASICS}[topic]
    return T.StructType(list(ds.fields) + [T.StructField("ts", T.TimestampType()),
                                           T.StructField("kafka_partition", T.IntegerType()),
                                           T.StructField("kafka_offset", T.LongType())])

