"""Streamed catalogue jobs as callable units.

Every job takes the folder holding the input tables (each table may be a
single Parquet file or a folder of files in arrival order) and a `work`
folder for its stages, sinks and checkpoints. Calling a job again with the
same `work` folder resumes from the checkpoints: only new input is read,
and no output row repeats or goes missing.

With `available_now=True` (the default) each query processes what is there
and stops, and the job can be resumed when there is more input.
`finish=True` marks the input as complete, so that results still waiting for
the watermark are released; input that comes later is then an error.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import params
from marquee.operators.latest import latest_by_key, merge_latest
from marquee.plans import audit, combined, credits, scores
from marquee.plans.credits import current_names
from marquee.plans.leaderboard import top_movies_from
from marquee.session import work_dir
from marquee.sources.archive import read_table, resolve_table, stream_path
from marquee.sources.topics import MESSAGE_KEY, TOPICS, decode
from marquee.streaming.admission import finish_input
from marquee.streaming.io import exists, launch, make_folder, run, started_together, trigger_options, write_batch_once
from marquee.streaming.pipelines import (
    COMBINED_LOG_SCHEMA, CREDITS_LOG_SCHEMA, RAW_MESSAGES, SCORE_LOG_SCHEMA, SCORE_UPDATES, Layout, Transport,
    archive_admission, archive_schema, archive_source, start_admission, start_combined, start_names_fold,
    start_score_fold, topic_admission, topic_schema, topic_source,
)
from marquee.streaming.slices import watchers


def _layout(spark: SparkSession, work: Layout | str | None, name: str) -> Layout:
    return work if isinstance(work, Layout) else Layout(work or work_dir(spark, name))


def _output(spark: SparkSession, layout: Layout, name: str, schema) -> DataFrame:
    """What a job has published so far. A continuous one may have nothing yet."""
    return spark.read.schema(schema).parquet(make_folder(spark, layout.sink(name)))


def start_position(spark: SparkSession, src_dir: str, layout: Layout, table: str, start: str) -> int | None:
    """The seq after which a consumer reads `table`, or None to read from the first row.

    A new consumer (no checkpoint yet) starting at `"latest"` records the
    table's newest seq at its start; a known consumer reuses the recorded
    position and its checkpoint, so it continues where it stopped.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', got {start!r}")
    path = os.path.join(layout.root, "start", table)
    if exists(spark, path):
        return spark.read.parquet(path).first()["seq"]
    if start == "earliest" or exists(spark, layout.checkpoint(f"admit-{table}")):
        return None
    stored = spark.read.schema(archive_schema(table)).parquet(resolve_table(spark, src_dir, table))
    latest = stored.agg(F.max("seq").alias("seq"))
    latest.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).first()["seq"]


def admit_archive(spark: SparkSession, src_dir: str, layout: Layout, tables: list[str],
                  allowance: int = params.LATENESS_SECONDS, available_now: bool = True,
                  max_files: int | None = None, start: str = "earliest") -> list:
    """Runs stage 1 for archive tables: redeliveries dropped, late rows set aside."""
    queries = []
    for t in tables:
        adm = archive_admission(spark, layout, t, allowance)
        src = archive_source(spark, stream_path(spark, src_dir, t), t, max_files)
        pos = start_position(spark, src_dir, layout, t, start)
        if pos is not None:
            src = src.where(F.col("seq") > F.lit(pos))
        queries.append(start_admission(src, adm, layout, t, available_now))
    return [run(q) for q in queries] if available_now else queries


def _finish(spark, layout: Layout, tables: list[str], schema_of) -> None:
    for t in tables:
        finish_input(spark, layout.stage(t), schema_of(t))


def _scores(spark, src_dir, work, name, mode, min_votes, band_seconds, k, movie_type, allowance,
            available_now, finish, max_files, sink, start="earliest"):
    layout = _layout(spark, work, name)
    tables = ["title_ratings", "title_basics"]
    admit_archive(spark, src_dir, layout, tables, allowance, available_now, max_files, start)
    if finish and available_now:
        _finish(spark, layout, tables, archive_schema)
    q = start_score_fold(spark, layout, layout.stage("title_ratings"), layout.stage("title_basics"),
                         archive_schema("title_ratings"), archive_schema("title_basics"), ("seq",), mode,
                         min_votes, band_seconds, k, movie_type, allowance, available_now, sink)
    if available_now:
        run(q)
    return layout


def stream_rated_movies(spark: SparkSession, src_dir: str, work: str | None = None,
                        min_votes: int = params.MIN_VOTES, band_seconds: int = params.BAND_SECONDS,
                        k: int = params.TOP_K, movie_type: str = params.MOVIE_TYPE,
                        allowance: int = params.LATENESS_SECONDS, available_now: bool = True,
                        finish: bool = False, max_files: int | None = None, start: str = "earliest") -> DataFrame:
    """The score changelog kept current as ratings and title records stream in.

    `start` is where a new consumer begins: `"earliest"` (each table's first
    row) or `"latest"` (only rows arriving after it starts).
    """
    layout = _scores(spark, src_dir, work, "stream_rated_movies", "changelog", min_votes, band_seconds, k,
                     movie_type, allowance, available_now, finish, max_files, "scores", start)
    return _output(spark, layout, "scores", SCORE_LOG_SCHEMA)


def snapshot_of_scores(changelog: DataFrame) -> DataFrame:
    """Latest version per title, omitting titles whose latest version is a deletion."""
    latest = latest_by_key(changelog, ["title_id"], ("version",))
    return latest.where(~F.col("is_deleted")).drop("is_deleted")


def stream_top_scores(spark: SparkSession, src_dir: str, work: str | None = None,
                      min_votes: int = params.MIN_VOTES, band_seconds: int = params.BAND_SECONDS,
                      k: int = params.TOP_K, allowance: int = params.LATENESS_SECONDS,
                      available_now: bool = True, finish: bool = False, max_files: int | None = None) -> DataFrame:
    """Per-title fold state, every title type; each update appended, newest per title returned."""
    layout = _scores(spark, src_dir, work, "stream_top_scores", "snapshot", min_votes, band_seconds, k,
                     params.MOVIE_TYPE, allowance, available_now, finish, max_files, "top_scores")
    updates = _output(spark, layout, "top_scores", SCORE_UPDATES)
    return latest_by_key(updates, ["title_id"], ("version",)).drop("version")


def _credits(spark, src_dir, work, name, band_seconds, allowance, available_now, finish, max_files,
             start="earliest"):
    layout = _layout(spark, work, name)
    tables = ["title_principals", "name_basics"]
    admit_archive(spark, src_dir, layout, tables, allowance, available_now, max_files, start)
    if finish and available_now:
        _finish(spark, layout, tables, archive_schema)
    q = start_names_fold(spark, layout, layout.stage("title_principals"), layout.stage("name_basics"),
                         archive_schema("title_principals"), archive_schema("name_basics"), ("seq",),
                         band_seconds, allowance, available_now, "credits")
    if available_now:
        run(q)
    return layout


def stream_credits_per_title(spark: SparkSession, src_dir: str, work: str | None = None,
                             band_seconds: int = params.BAND_SECONDS, allowance: int = params.LATENESS_SECONDS,
                             available_now: bool = True, finish: bool = False,
                             max_files: int | None = None, start: str = "earliest") -> DataFrame:
    """The credited-names changelog kept current as credits and person records stream in."""
    layout = _credits(spark, src_dir, work, "stream_credits_per_title", band_seconds, allowance, available_now,
                      finish, max_files, start)
    return _output(spark, layout, "credits", CREDITS_LOG_SCHEMA)


def catalogue_streams_app(spark: SparkSession, src_dir: str, work: str | None = None,
                          min_votes: int = params.MIN_VOTES, band_seconds: int = params.BAND_SECONDS,
                          k: int = params.TOP_K, movie_type: str = params.MOVIE_TYPE,
                          allowance: int = params.LATENESS_SECONDS, available_now: bool = True,
                          finish: bool = False, max_files: int | None = None,
                          start: str = "latest", interval: str = "10 seconds") -> DataFrame:
    """The application: score, credits and combined streams with their three outputs.

    Outputs live under `work/outputs/` as `scores`, `credits` and
    `movies_with_people`; each query has its own checkpoint under
    `work/checkpoints/`. Returns the combined output. `start` applies to a
    fresh `work` folder: `"latest"` makes a new consumer read only rows that
    arrive after it starts; a resumed application continues from its
    checkpoints either way.
    """
    layout = replace(_layout(spark, work, "catalogue_streams_app"), interval=interval)
    _scores(spark, src_dir, layout, "", "changelog", min_votes, band_seconds, k, movie_type, allowance,
            available_now, finish, max_files, "scores", start)
    _credits(spark, src_dir, layout, "", band_seconds, allowance, available_now, finish, max_files, start)
    q = start_combined(spark, layout, layout.sink("scores"), layout.sink("credits"), band_seconds, allowance,
                       available_now)
    if available_now:
        run(q)
    return _output(spark, layout, "movies_with_people", COMBINED_LOG_SCHEMA)


def stream_movies_with_people(spark: SparkSession, src_dir: str, work: str | None = None,
                              band_seconds: int = params.BAND_SECONDS,
                              allowance: int = params.LATENESS_SECONDS, **kw) -> DataFrame:
    """Pairs the streamed score and credits changelogs into title variants with people.

    The two changelogs are produced by the score and credits streams under
    the same `work` folder (started here when not already present). A new
    consumer begins with each table's first row.
    """
    kw.setdefault("start", "earliest")
    return catalogue_streams_app(spark, src_dir, work, band_seconds=band_seconds, allowance=allowance, **kw)


def _pairs_job(spark, src_dir, work, name, tables, band_seconds, allowance, min_votes, available_now, max_files):
    layout = _layout(spark, work, name)
    admit_archive(spark, src_dir, layout, tables, allowance, available_now, max_files)
    from marquee.streaming.admission import admitted_stream

    delay = allowance + 60
    left = admitted_stream(spark, layout.stage(tables[0]), archive_schema(tables[0]), delay)
    right = admitted_stream(spark, layout.stage(tables[1]), archive_schema(tables[1]), delay)
    from marquee.operators.band_join import band_join

    if tables[0] == "title_ratings":
        left = left.where(F.col("num_votes") > F.lit(min_votes)).select(
            F.col("title_id").alias("r_title_id"), "average_rating", "num_votes", F.col("ts").alias("r_ts"),
            F.col("seq").alias("rating_seq"))
        right = right.select("title_id", "primary_title", "original_title", "title_type", F.col("ts").alias("b_ts"),
                             F.col("seq").alias("basics_seq"))
        j = band_join(left, right, [("r_title_id", "title_id")], "r_ts", "b_ts", band_seconds, fan="right")
        out = j.select("rating_seq", "basics_seq", "title_id", "primary_title", "original_title", "title_type",
                       "average_rating", "num_votes", F.greatest("r_ts", "b_ts").alias("ts"))
    else:
        left = left.select("title_id", F.col("name_id").alias("p_name_id"), "job", F.col("ts").alias("p_ts"),
                           F.col("seq").alias("principal_seq"))
        right = right.select("name_id", "primary_name", F.col("ts").alias("n_ts"), F.col("seq").alias("name_seq"))
        j = band_join(left, right, [("p_name_id", "name_id")], "p_ts", "n_ts", band_seconds, fan="right")
        out = j.select("principal_seq", "name_seq", "title_id", "name_id", "job", "primary_name",
                       F.greatest("p_ts", "n_ts").alias("ts"))
    q = launch(spark, out.writeStream.format("parquet").option("path", layout.sink("pairs"))
         .option("checkpointLocation", layout.checkpoint("pairs"))
         .trigger(**trigger_options(available_now, layout.interval)))
    if available_now:
        run(q)
    return _output(spark, layout, "pairs", out.schema)


def stream_join_ratings_titles(spark: SparkSession, src_dir: str, work: str | None = None,
                               min_votes: int = params.MIN_VOTES, band_seconds: int = params.BAND_SECONDS,
                               allowance: int = params.LATENESS_SECONDS, available_now: bool = True,
                               max_files: int | None = None) -> DataFrame:
    """The ratings-to-titles band join, run continuously with bounded lateness."""
    return _pairs_job(spark, src_dir, work, "stream_join_ratings_titles", ["title_ratings", "title_basics"],
                      band_seconds, allowance, min_votes, available_now, max_files)


def stream_join_principals_names(spark: SparkSession, src_dir: str, work: str | None = None,
                                 band_seconds: int = params.BAND_SECONDS, allowance: int = params.LATENESS_SECONDS,
                                 available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """The credits-to-persons band join, run continuously with bounded lateness."""
    return _pairs_job(spark, src_dir, work, "stream_join_principals_names", ["title_principals", "name_basics"],
                      band_seconds, allowance, 0, available_now, max_files)


def topic_start_offsets(spark: SparkSession, src_dir: str, layout: Layout, topic: str,
                        start: str) -> DataFrame | None:
    """Offsets per partition of `topic` after which a consumer reads, or None for the first message.

    Like `start_position`, per topic partition: a new consumer at
    `"latest"` records each partition's newest offset; a known consumer
    reuses what it recorded.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', got {start!r}")
    path = os.path.join(layout.root, "start", topic)
    if not exists(spark, path):
        if start == "earliest" or exists(spark, layout.checkpoint(f"admit-{topic.replace('.', '_')}")):
            return None
        stored = spark.read.schema(RAW_MESSAGES).parquet(resolve_table(spark, src_dir, "topic_records"))
        (stored.where(F.col("topic") == F.lit(topic))
         .groupBy("kafka_partition").agg(F.max("kafka_offset").alias("start_offset"))
         .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def _topic_layout_job(spark, src_dir, work, name, topics, allowance, available_now, finish, max_files,
                      start="earliest", source=Transport()):
    """Admits the messages of some topics. From Kafka a new consumer starts where `startingOffsets` says."""
    layout = _layout(spark, work, name)
    rejects = layout.sink("rejects")
    queries = []
    for topic in topics:
        adm = topic_admission(spark, layout, topic, allowance, rejects)
        path = stream_path(spark, src_dir, "topic_records") if source.in_files else ""
        src = topic_source(spark, path, max_files, source)
        src = src.where(F.col("topic") == F.lit(topic)).withColumnRenamed("record_ts", "ts")
        offsets = topic_start_offsets(spark, src_dir, layout, topic, start) if source.in_files else None
        if offsets is not None:
            # One row per topic partition: a bounded broadcast.
            src = (src.join(F.broadcast(offsets), "kafka_partition", "left")
                   .where(F.col("start_offset").isNull() | (F.col("kafka_offset") > F.col("start_offset")))
                   .drop("start_offset"))
        queries.append(start_admission(src, adm, layout, topic.replace(".", "_"), available_now))
    if available_now:
        for q in queries:
            run(q)
        if finish:
            _finish(spark, layout, topics, topic_schema)
    return layout


def stream_rated_movies_from_topics(spark: SparkSession, src_dir: str, work: str | None = None,
                                    min_votes: int = params.MIN_VOTES, band_seconds: int = params.BAND_SECONDS,
                                    k: int = params.TOP_K, movie_type: str = params.MOVIE_TYPE,
                                    allowance: int = params.LATENESS_SECONDS, available_now: bool = True,
                                    finish: bool = False, max_files: int | None = None,
                                    start: str = "earliest") -> DataFrame:
    """The deployed score job: raw messages decoded, admitted, joined and folded continuously.

    `start="latest"` makes a new consumer read only messages that arrive
    after it starts; a resumed one continues from its checkpoints.
    """
    topics = ["title.ratings", "title.basics"]
    layout = _topic_layout_job(spark, src_dir, work, "stream_rated_movies_from_topics", topics, allowance,
                               available_now, finish, max_files, start)
    q = start_score_fold(spark, layout, layout.stage(topics[0]), layout.stage(topics[1]),
                         topic_schema(topics[0]), topic_schema(topics[1]), ("kafka_partition", "kafka_offset"),
                         "changelog", min_votes, band_seconds, k, movie_type, allowance, available_now, "scores")
    if available_now:
        run(q)
    return _output(spark, layout, "scores", SCORE_LOG_SCHEMA)


def stream_credits_from_topics(spark: SparkSession, src_dir: str, work: str | None = None,
                               band_seconds: int = params.BAND_SECONDS, allowance: int = params.LATENESS_SECONDS,
                               available_now: bool = True, finish: bool = False,
                               max_files: int | None = None, start: str = "earliest") -> DataFrame:
    """The deployed credits job: raw messages decoded, admitted, joined and collected continuously."""
    topics = ["title.principals", "name.basics"]
    layout = _topic_layout_job(spark, src_dir, work, "stream_credits_from_topics", topics, allowance,
                               available_now, finish, max_files, start)
    q = start_names_fold(spark, layout, layout.stage(topics[0]), layout.stage(topics[1]),
                         topic_schema(topics[0]), topic_schema(topics[1]), ("kafka_partition", "kafka_offset"),
                         band_seconds, allowance, available_now, "credits")
    if available_now:
        run(q)
    return _output(spark, layout, "credits", CREDITS_LOG_SCHEMA)


def stream_names_per_title(spark: SparkSession, src_dir: str, work: str | None = None,
                           available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Name sets per title as credits stream in, resolved against the current person catalogue.

    Credits are joined to the current catalogue (a stream-static join) and
    collected with a streaming `collect_set` in update mode; each
    micro-batch's updated titles are written under its batch id, and the
    newest update per title is the current set. No credit is dropped as late.
    """
    layout = _layout(spark, work, "stream_names_per_title")
    # The catalogue is fixed for the query: derive it once and keep it (memory
    # and disk) instead of re-aggregating every person record per micro-batch.
    names = current_names(read_table(spark, src_dir, "name_basics")).select("name_id", "primary_name").persist()
    credits = archive_source(spark, stream_path(spark, src_dir, "title_principals"), "title_principals", max_files)
    sets = (credits.select("title_id", "name_id").join(names, "name_id")
            .where(F.col("primary_name").isNotNull())
            .groupBy("title_id").agg(F.collect_set("primary_name").alias("names")))
    updates = layout.sink("name_set_updates")

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch_once(df.select("title_id", F.array_sort("names").alias("principal_primary_names")),
                        updates, batch_id)

    q = launch(spark, sets.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", layout.checkpoint("name_sets"))
         .trigger(**trigger_options(available_now, layout.interval)))
    if available_now:
        run(q)
        names.unpersist()
    return latest_by_key(spark.read.parquet(updates), ["title_id"], ("batch",)).drop("batch")


def stream_top_movies(spark: SparkSession, src_dir: str, work: str | None = None, k: int = params.TOP_K,
                      min_votes: int = params.MIN_VOTES, movie_type: str = params.MOVIE_TYPE,
                      available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """The top movies leaderboard recomputed after every micro-batch.

    Each micro-batch is persisted under its batch id and merged into the
    current ratings and current records (versioned by batch id, newest
    `(ts, seq)` wins). The leaderboard only depends on those two keyed
    tables, so recomputing it costs one pass over current rows, not over
    the whole history. No row is dropped as late.
    """
    layout = _layout(spark, work, "stream_top_movies")
    ratings = archive_source(spark, stream_path(spark, src_dir, "title_ratings"), "title_ratings", max_files)
    basics = archive_source(spark, stream_path(spark, src_dir, "title_basics"), "title_basics", max_files)
    cols_r = ["title_id", "average_rating", "num_votes", "ts", "seq"]
    cols_b = ["title_id", "title_type", "primary_title", "original_title", "ts", "seq"]
    both = (ratings.select(F.lit("r").alias("kind"), *cols_r, *[F.lit(None).cast("string").alias(c)
                                                                for c in ["title_type", "primary_title", "original_title"]])
            .unionByName(basics.select(F.lit("b").alias("kind"), *cols_b, F.lit(None).cast("double").alias("average_rating"),
                                       F.lit(None).cast("long").alias("num_votes"))))
    root = layout.sink("top_movies")

    def current(kind: str, batch_id: int):
        folder = f"{root}/current_{kind}"
        if batch_id == 0 or not exists(spark, f"{folder}/batch={batch_id - 1}"):
            return None
        return spark.read.parquet(f"{folder}/batch={batch_id - 1}")

    def step(df: DataFrame, batch_id: int) -> None:
        write_batch_once(df, f"{root}/received", batch_id)
        got = spark.read.parquet(f"{root}/received/batch={batch_id}")
        cur_r = merge_latest(current("r", batch_id), got.where("kind = 'r'").select(*cols_r), ["title_id"])
        cur_b = merge_latest(current("b", batch_id), got.where("kind = 'b'").select(*cols_b), ["title_id"])
        write_batch_once(cur_r, f"{root}/current_r", batch_id)
        write_batch_once(cur_b, f"{root}/current_b", batch_id)
        cur_r = spark.read.parquet(f"{root}/current_r/batch={batch_id}")
        cur_b = spark.read.parquet(f"{root}/current_b/batch={batch_id}")
        write_batch_once(top_movies_from(cur_r, cur_b, k, min_votes, movie_type), f"{root}/leaderboard", batch_id)

    q = launch(spark, both.writeStream.foreachBatch(step).option("checkpointLocation", layout.checkpoint("top_movies"))
         .trigger(**trigger_options(available_now, layout.interval)))
    if available_now:
        run(q)
    boards = spark.read.parquet(f"{root}/leaderboard")
    last = boards.agg(F.max("batch")).first()[0]
    return boards.where(F.col("batch") == F.lit(last)).drop("batch")


def stream_ingest_topics(spark: SparkSession, src_dir: str, work: str | None = None,
                         available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Routes raw messages into seven typed outputs and a rejects output, exactly once.

    Redelivered messages are dropped by a streaming `dropDuplicates` on
    (topic, partition, offset); no message is dropped as late. Returns the
    ingest counts per topic, from a second query counting messages received.
    """
    layout = _layout(spark, work, "stream_ingest_topics")
    path = stream_path(spark, src_dir, "topic_records")
    typed, rejects = layout.sink("typed"), layout.sink("rejects")

    def route(df: DataFrame, batch_id: int) -> None:
        df = df.persist()  # every output reads it
        try:
            split(df, batch_id)
        finally:
            df.unpersist()

    def split(df: DataFrame, batch_id: int) -> None:
        for topic, (dataset, _) in TOPICS.items():
            accepted, rejected = decode(df, topic, "set_aside")
            write_batch_once(accepted, f"{typed}/{dataset}", batch_id)
            write_batch_once(rejected, f"{rejects}/{dataset}", batch_id)
        unknown = df.where(~F.col("topic").isin(list(TOPICS))).select(
            "topic", "kafka_partition", "kafka_offset", F.lit("unknown topic").alias("reason"), "payload")
        write_batch_once(unknown, f"{rejects}/unknown", batch_id)

    q1 = launch(spark, topic_source(spark, path, max_files).dropDuplicates(MESSAGE_KEY).writeStream.foreachBatch(route)
          .option("checkpointLocation", layout.checkpoint("route")).trigger(**trigger_options(available_now, layout.interval)))
    counts = layout.sink("received")

    def count(df: DataFrame, batch_id: int) -> None:
        write_batch_once(df, counts, batch_id)

    q2 = launch(spark, topic_source(spark, path, max_files).groupBy("topic").agg(F.count("*").alias("received"))
          .writeStream.outputMode("complete").foreachBatch(count)
          .option("checkpointLocation", layout.checkpoint("received")).trigger(**trigger_options(available_now, layout.interval)))
    if not available_now:
        return spark.createDataFrame([], "topic string, received long, distinct_messages long, accepted long, rejected long")
    run(q1)
    run(q2)
    return ingest_counts(spark, layout)


def ingest_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Per topic: received, distinct, accepted and rejected messages in the routed outputs."""
    typed, rejects = layout.sink("typed"), layout.sink("rejects")
    parts = []
    for topic, (dataset, _) in TOPICS.items():
        acc = spark.read.parquet(f"{typed}/{dataset}").select(F.lit(topic).alias("topic"), F.lit(1).alias("a"))
        rej = spark.read.parquet(f"{rejects}/{dataset}").select(F.lit(topic).alias("topic"), F.lit(0).alias("a"))
        parts += [acc, rej]
    parts.append(spark.read.parquet(f"{rejects}/unknown").select("topic", F.lit(0).alias("a")))
    routed = parts[0]
    for p in parts[1:]:
        routed = routed.unionByName(p)
    per_topic = routed.groupBy("topic").agg(F.count("*").alias("distinct_messages"), F.sum("a").alias("accepted"))
    received = spark.read.parquet(layout.sink("received"))
    last = received.agg(F.max("batch")).first()[0]
    received = received.where(F.col("batch") == F.lit(last)).drop("batch")
    return per_topic.join(received, "topic").select(
        "topic", F.col("received").cast("long"), F.col("distinct_messages").cast("long"),
        F.col("accepted").cast("long"), (F.col("distinct_messages") - F.col("accepted")).cast("long").alias("rejected"))



class UpdateCounts:
    """Collects how many rows each micro-batch adds to each output.

    The rows are counted in passing (`observe`) while they are written. One
    entry is kept per micro-batch and output, so memory grows with batches,
    not with rows.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.rows: list[tuple[str, str, int, int]] = []
        watchers.append(self._count)

    def _count(self, *counted) -> None:
        self.rows.append(counted)

    def close(self) -> None:
        watchers.remove(self._count)

    def frame(self, query_ids: set[str] | None = None) -> DataFrame:
        """The counts so far, of the given queries or of all."""
        rows = [r for r in self.rows if query_ids is None or r[1] in query_ids]
        return self.spark.createDataFrame(rows, "output string, query_id string, batch_id long, rows long")


def observe_updates(spark: SparkSession, src_dir: str, work: str | None = None, **kw) -> DataFrame:
    """Runs the application and reports each output's row count per micro-batch."""
    counts = UpdateCounts(spark)
    try:
        with started_together() as queries:
            catalogue_streams_app(spark, src_dir, work, **kw)
    finally:
        counts.close()
    return counts.frame({str(q.id) for q in queries})


# Reference SQL (DuckDB dialect, tables as views): each streamed job ends with
# its batch result over the rows the late-row rule admits.
_RATINGS = audit.admitted_sql("title_ratings", "seq, title_id, average_rating, num_votes, ts")
_BASICS = audit.admitted_sql("title_basics", "seq, title_id, primary_title, original_title, title_type, ts")
_CREDITS = audit.admitted_sql("title_principals", "seq, title_id, name_id, job, ts")
_PERSONS = audit.admitted_sql("name_basics", "seq, name_id, primary_name, ts")
_ADMITTED_FOLD = scores.fold_steps_cte(_RATINGS, _BASICS)

STREAM_SCORES_SQL = scores.score_changelog_sql(_ADMITTED_FOLD)
STREAM_TOP_SCORES_SQL = scores.top_scores_sql(_ADMITTED_FOLD)
STREAM_RATING_PAIRS_SQL = scores.rating_title_pairs_sql(_RATINGS, _BASICS)
STREAM_PERSON_PAIRS_SQL = credits.person_pairs_sql(_CREDITS, _PERSONS)
STREAM_CREDITS_SQL = credits.credits_changelog_sql(STREAM_PERSON_PAIRS_SQL)
STREAM_COMBINED_SQL = combined.combined_sql(combined.CHANGELOG_PAIRS, _ADMITTED_FOLD, STREAM_CREDITS_SQL)
