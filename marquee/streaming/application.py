"""The catalogue application: raw topics in, three topics of JSON messages out.

Ten streams work on it, each with its own checkpoint: one admits the messages
of each input topic, two fold them into the changelogs of scores and credits,
one combines these, and three publish the changelogs as messages.

`start_catalogue_topics` starts them together and returns their handles; they
take new input until they are stopped. `catalogue_topics_app` works off the
input that is there and returns. Both continue from the same `work` folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import params
from marquee.plans.publish import combined_messages, credits_messages, scores_messages
from marquee.streaming import jobs
from marquee.streaming.io import launch, make_folder, run, started_together, trigger_options
from marquee.streaming.pipelines import (
    COMBINED_LOG_SCHEMA, CREDITS_LOG_SCHEMA, SCORE_LOG_SCHEMA, Layout, Transport, start_combined, start_names_fold,
    start_score_fold, topic_schema,
)

SCORES, CREDITS, COMBINED = "top10.rated.movies", "principals.names.per.movie", "top10.rated.movies.with.people"
# Output topic: the changelog that it publishes, and how.
OUTPUTS = {
    SCORES: ("scores", SCORE_LOG_SCHEMA, scores_messages),
    CREDITS: ("credits", CREDITS_LOG_SCHEMA, credits_messages),
    COMBINED: ("movies_with_people", COMBINED_LOG_SCHEMA, combined_messages),
}
MESSAGES = "record_key string, ts timestamp, value string"


@dataclass
class RunningStreams:
    """Handles of streams that were started together, upstream ones first."""

    queries: list[StreamingQuery]

    def raise_failure(self) -> None:
        """Raises the error of a stream that has failed."""
        for query in self.queries:
            if (error := query.exception()) is not None:
                raise error

    def work_off(self) -> None:
        """Waits until all input that is there now has gone through every stream."""
        for query in self.queries:
            query.processAllAvailable()
        self.raise_failure()

    def stop(self, patience: float = 60) -> None:
        """Stops all streams, upstream ones first, each when its current batch is done.

        A batch that takes longer than `patience` seconds is broken off. It is
        done again after the next start, so that nothing is lost or repeated.
        """
        for query in self.queries:
            end = time.monotonic() + patience
            while query.isActive and query.status["isTriggerActive"] and time.monotonic() < end:
                time.sleep(0.05)
            query.stop()
        self.raise_failure()


def start_together(job: Callable[..., DataFrame], spark: SparkSession, src_dir: str | None, work: str,
                   **settings) -> RunningStreams:
    """Starts all streams of a job, which take new input until they are stopped, and returns their handles."""
    with started_together() as queries:
        job(spark, src_dir, work, available_now=False, **settings)
    return RunningStreams(queries)


def start_catalogue_streams(spark: SparkSession, src_dir: str, work: str, **settings) -> RunningStreams:
    """The application over decoded archive tables; settings are those of `jobs.catalogue_streams_app`."""
    return start_together(jobs.catalogue_streams_app, spark, src_dir, work, **settings)


def start_catalogue_topics(spark: SparkSession, src_dir: str | None, work: str, **settings) -> RunningStreams:
    """The application over raw topics; settings are those of `catalogue_topics_app`."""
    return start_together(catalogue_topics_app, spark, src_dir, work, **settings)


def _publish(spark: SparkSession, layout: Layout, topic: str, sink: Transport, available_now: bool) -> StreamingQuery:
    """Starts the stream that publishes one changelog as messages."""
    name, schema, encoded = OUTPUTS[topic]
    log = spark.readStream.schema(schema).parquet(make_folder(spark, layout.sink(name)))
    messages = encoded(log).select("record_key", "ts", "value")
    if not sink.in_files:
        messages = messages.select(F.lit(topic).alias("topic"), F.col("record_key").alias("key"), "value")
    writer = messages.writeStream.format(sink.format).options(**sink.options)
    if sink.in_files:
        writer = writer.option("path", layout.sink(f"messages/{topic}"))
    return launch(spark, writer.option("checkpointLocation", layout.checkpoint(f"publish-{name}"))
                  .trigger(**trigger_options(available_now, layout.interval)))


def published_messages(spark: SparkSession, layout: Layout, sink: Transport = Transport()) -> DataFrame:
    """All messages published so far. Those sent to Kafka are encoded again from the changelogs."""
    parts = []
    for topic, (name, schema, encoded) in OUTPUTS.items():
        if sink.in_files:
            messages = spark.read.format(sink.format).schema(MESSAGES).load(make_folder(spark, layout.sink(f"messages/{topic}")))
        else:
            messages = encoded(spark.read.schema(schema).parquet(make_folder(spark, layout.sink(name))))
        parts.append(messages.select(F.lit(topic).alias("topic"), "record_key", "ts", "value"))
    return parts[0].union(parts[1]).union(parts[2])


def catalogue_topics_app(spark: SparkSession, src_dir: str | None, work: str | None = None,
                         source: Transport = Transport(), sink: Transport = Transport(),
                         min_votes: int = params.MIN_VOTES, band_seconds: int = params.BAND_SECONDS,
                         k: int = params.TOP_K, movie_type: str = params.MOVIE_TYPE,
                         allowance: int = params.LATENESS_SECONDS, available_now: bool = True, finish: bool = False,
                         max_files: int | None = None, start: str = "latest", interval: str = "10 seconds") -> DataFrame:
    """Scores movies and collects their credits from raw topics, and publishes both, and their combination, as JSON.

    Returns the published messages: `topic`, `record_key` (the title's id),
    `ts` and `value` (JSON text, null for a deletion). Rejected input goes to
    `outputs/rejects` in the `work` folder. `source` and `sink` are the
    transport: files in any format of Spark's streams (input from the table
    `topic_records` in `src_dir`, output to `outputs/messages`) or Kafka, whose
    sink may repeat messages after a failure. `start` is where a new consumer
    begins (`"latest"` or `"earliest"`; with Kafka its own `startingOffsets`).
    `finish` marks the input as complete, which releases what waits for later
    rows. With `available_now=False` the streams take new input every
    `interval` until they are stopped.
    """
    layout = replace(jobs._layout(spark, work, "catalogue_topics_app"), interval=interval)
    topics = ["title.ratings", "title.basics", "title.principals", "name.basics"]
    jobs._topic_layout_job(spark, src_dir, layout, "", topics, allowance, available_now, finish, max_files, start, source)
    stages, schemas = [layout.stage(t) for t in topics], [topic_schema(t) for t in topics]
    position = ("kafka_partition", "kafka_offset")

    def begun(query: StreamingQuery) -> None:
        if available_now:
            run(query)

    begun(start_score_fold(spark, layout, *stages[:2], *schemas[:2], position, "changelog", min_votes, band_seconds, k,
                           movie_type, allowance, available_now, "scores"))
    begun(start_names_fold(spark, layout, *stages[2:], *schemas[2:], position, band_seconds, allowance, available_now, "credits"))
    begun(start_combined(spark, layout, layout.sink("scores"), layout.sink("credits"), band_seconds, allowance, available_now))
    for topic in OUTPUTS:
        begun(_publish(spark, layout, topic, sink, available_now))
    return published_messages(spark, layout, sink)
