"""Jobs over raw topic messages: typed ingest, the ingest audit, and the
score, credits and combined jobs fed straight from the topics.

Within a topic a message's position `(kafka_partition, kafka_offset)` plays
the role the archive tables give to `seq`, and its message time `record_ts`
is the record time `ts`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import params
from marquee.operators.score_fold import fold_scores
from marquee.plans.combined import CHANGELOG_PAIRS, combine_changelogs, combined_sql
from marquee.plans.credits import (
    credits_changelog_from, credits_changelog_sql, names_per_title, names_per_title_sql, person_credit_pairs,
    person_pairs_sql,
)
from marquee.plans.scores import fold_steps_cte, positions, rated_movies_sql, rating_title_pairs, score_changelog_sql
from marquee.functions.expressions import is_movie
from marquee.sources.topics import MESSAGE_KEY, TOPICS, decode, rejection_reason
from marquee.sources.archive import read_table
from marquee.sources.sinks import published

POSITION = ("kafka_partition", "kafka_offset")


def read_topic_records(spark: SparkSession, src_dir: str) -> DataFrame:
    """The raw message archive (one row per message received)."""
    return read_table(spark, src_dir, "topic_records")


def ingest(spark: SparkSession, src_dir: str, topic: str, on_reject: str = "fail",
           out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """Decodes one topic's distinct messages into its typed table.

    `on_reject="fail"` stops the job at the first malformed message;
    `"set_aside"` writes rejected messages, with their reason, to
    `rejects_out` when given and keeps going.
    """
    accepted, rejected = decode(read_topic_records(spark, src_dir), topic, on_reject)
    if rejected is not None and rejects_out is not None:
        rejected.write.mode("append").parquet(rejects_out)
    return published(accepted, out, ["kafka_partition", "kafka_offset"])


def ingest_ratings(spark: SparkSession, src_dir: str, on_reject: str = "fail", out: str | None = None,
                   rejects_out: str | None = None) -> DataFrame:
    """Typed rating messages of `title.ratings`."""
    return ingest(spark, src_dir, "title.ratings", on_reject, out, rejects_out)


def ingest_title_basics(spark: SparkSession, src_dir: str, on_reject: str = "fail", out: str | None = None,
                        rejects_out: str | None = None) -> DataFrame:
    """Typed title records of `title.basics` (0/1 booleans and numeric strings accepted)."""
    return ingest(spark, src_dir, "title.basics", on_reject, out, rejects_out)


def ingest_principals(spark: SparkSession, src_dir: str, on_reject: str = "fail", out: str | None = None,
                      rejects_out: str | None = None) -> DataFrame:
    """Typed credit messages of `title.principals`."""
    return ingest(spark, src_dir, "title.principals", on_reject, out, rejects_out)


def ingest_name_basics(spark: SparkSession, src_dir: str, on_reject: str = "fail", out: str | None = None,
                       rejects_out: str | None = None) -> DataFrame:
    """Typed person messages of `name.basics`."""
    return ingest(spark, src_dir, "name.basics", on_reject, out, rejects_out)


def ingest_crew(spark: SparkSession, src_dir: str, on_reject: str = "fail", out: str | None = None,
                rejects_out: str | None = None) -> DataFrame:
    """Typed crew messages of `title.crew`."""
    return ingest(spark, src_dir, "title.crew", on_reject, out, rejects_out)


def ingest_episodes(spark: SparkSession, src_dir: str, on_reject: str = "fail", out: str | None = None,
                    rejects_out: str | None = None) -> DataFrame:
    """Typed episode messages of `title.episode`."""
    return ingest(spark, src_dir, "title.episode", on_reject, out, rejects_out)


def ingest_akas(spark: SparkSession, src_dir: str, on_reject: str = "fail", out: str | None = None,
                rejects_out: str | None = None) -> DataFrame:
    """Typed alternative-title messages of `title.akas`."""
    return ingest(spark, src_dir, "title.akas", on_reject, out, rejects_out)


def topic_audit(raw: DataFrame) -> DataFrame:
    """Per topic: messages received, distinct, accepted by the topic's decoder, rejected.

    Messages are collapsed to one row per (topic, partition, offset) with
    their copy count (a partial aggregate before the shuffle), judged once,
    then counted per topic.
    """
    msgs = raw.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("_copies"), F.min("payload").alias("payload"))
    judged = msgs.select("topic", "_copies", rejection_reason(F.col("topic"), F.col("payload")).alias("_reason"))
    return judged.groupBy("topic").agg(
        F.sum("_copies").cast("long").alias("received"),
        F.count("*").cast("long").alias("distinct_messages"),
        F.count_if(F.col("_reason").isNull()).cast("long").alias("accepted"),
    ).select("topic", "received", "distinct_messages", "accepted",
             (F.col("distinct_messages") - F.col("accepted")).alias("rejected"))


def ingest_topic_audit(spark: SparkSession, src_dir: str, out: str | None = None,
                       rejects_out: str | None = None) -> DataFrame:
    """Ingest audit of all topics; with `out`, also writes the seven typed tables and the rejects."""
    raw = read_topic_records(spark, src_dir)
    if out is not None:
        for topic, (dataset, _) in TOPICS.items():
            accepted, rejected = decode(raw, topic, "set_aside")
            accepted.write.mode("errorifexists").parquet(os.path.join(out, dataset))
            if rejects_out is not None:
                rejected.write.mode("append").parquet(rejects_out)
    return topic_audit(raw)


def late_messages(raw: DataFrame, allowance_seconds: int = params.LATENESS_SECONDS) -> DataFrame:
    """Distinct messages whose record time is more than the allowance before the
    newest record time of lower offsets in their topic partition.

    A topic partition is the unit of order, so the running maximum is a
    window per (topic, partition) ordered by offset; a partition's history
    streams through its task with the window's spillable buffer.
    """
    msgs = raw.dropDuplicates(MESSAGE_KEY).select(*MESSAGE_KEY, "record_ts")
    w = Window.partitionBy("topic", "kafka_partition").orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    late = F.col("record_ts") < F.col("max_prior_ts") - F.expr(f"INTERVAL {int(allowance_seconds)} SECONDS")
    return msgs.withColumn("max_prior_ts", F.max("record_ts").over(w)).where(late)


def _decoded(spark: SparkSession, src_dir: str, topic: str, rejects_out: str | None) -> DataFrame:
    accepted, rejected = decode(read_topic_records(spark, src_dir), topic, "set_aside")
    if rejects_out is not None:
        rejected.write.mode("append").parquet(rejects_out)
    return accepted


def rated_movies_from_topics(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                             band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                             movie_type: str = params.MOVIE_TYPE, out: str | None = None,
                             rejects_out: str | None = None) -> DataFrame:
    """The score job from raw rating and title messages."""
    ratings = _decoded(spark, src_dir, "title.ratings", rejects_out)
    basics = _decoded(spark, src_dir, "title.basics", rejects_out)
    pairs = rating_title_pairs(ratings, basics, min_votes, band_seconds, distinct=False, pos=POSITION)
    order = tuple(positions("rating", POSITION) + positions("basics", POSITION))
    df = fold_scores(pairs, "snapshot", k, movie_type, order).where(is_movie("movies", movie_type))
    return published(df, out, ["title_id"])


def _credit_pairs(spark, src_dir, band_seconds, rejects_out):
    principals = _decoded(spark, src_dir, "title.principals", rejects_out)
    names = _decoded(spark, src_dir, "name.basics", rejects_out)
    return person_credit_pairs(principals, names, band_seconds, distinct=False, pos=POSITION)


def credits_from_topics(spark: SparkSession, src_dir: str, band_seconds: int = params.BAND_SECONDS,
                        out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """The credits job from raw credit and person messages."""
    df = names_per_title(_credit_pairs(spark, src_dir, band_seconds, rejects_out))
    return published(df, out, ["title_id"])


def movies_with_people_from_topics(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                                   band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                                   movie_type: str = params.MOVIE_TYPE, out: str | None = None,
                                   rejects_out: str | None = None) -> DataFrame:
    """The whole application in batch from raw messages: scores, credits, combined pairs.

    With `out`, the score changelog, credits changelog and combined output
    are written under it as `scores`, `credits` and `movies_with_people`.
    """
    ratings = _decoded(spark, src_dir, "title.ratings", rejects_out)
    basics = _decoded(spark, src_dir, "title.basics", rejects_out)
    pairs = rating_title_pairs(ratings, basics, min_votes, band_seconds, distinct=False, pos=POSITION)
    order = tuple(positions("rating", POSITION) + positions("basics", POSITION))
    score_log = fold_scores(pairs, "changelog", k, movie_type, order)
    cpairs = _credit_pairs(spark, src_dir, band_seconds, rejects_out).distinct()
    corder = tuple([f"principal_{c}" for c in POSITION] + [f"name_{c}" for c in POSITION])
    credits_log = credits_changelog_from(cpairs, corder)
    combined = combine_changelogs(score_log, credits_log, band_seconds)
    if out is not None:
        published(score_log.drop("first_title_type"), os.path.join(out, "scores"), ["title_id", "version"], True)
        published(credits_log, os.path.join(out, "credits"), ["title_id", "version"], True)
        return published(combined, os.path.join(out, "movies_with_people"), ["title_id"], True)
    return combined


# Reference SQL (DuckDB dialect, raw messages as the view `topic_records`):
# the decoding rules restated with DuckDB's JSON functions.
def _field_sql(wire: str, kind: str) -> tuple[str, str]:
    """(condition, typed value) of one wire field."""
    path = f"'$.{wire}'"
    jt = f"json_type(payload, {path})"
    txt = f"json_extract_string(payload, {path})"
    present = f"({jt} IS NOT NULL AND {jt} <> 'NULL')"
    if kind == "text":
        return present, txt
    if kind in ("long", "int"):
        target = "BIGINT" if kind == "long" else "INTEGER"
        ok = (f"({jt} IN ('BIGINT', 'UBIGINT') OR ({jt} = 'VARCHAR' AND regexp_full_match({txt}, '-?[0-9]+')))"
              f" AND TRY_CAST({txt} AS {target}) IS NOT NULL")
        return f"({present} AND {ok})", f"TRY_CAST({txt} AS {target})"
    if kind == "double":
        number = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        ok = (f"({jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ({jt} = 'VARCHAR' AND regexp_full_match({txt}, '{number}')))"
              f" AND TRY_CAST({txt} AS DOUBLE) IS NOT NULL")
        return f"({present} AND {ok})", f"TRY_CAST({txt} AS DOUBLE)"
    if kind == "bool":
        return (f"({present} AND {txt} IN ('true', 'false', '1', '0'))",
                f"CASE WHEN {txt} IN ('true', '1') THEN true WHEN {txt} IN ('false', '0') THEN false END")
    if kind == "texts":
        return (f"({present} AND {jt} = 'ARRAY')",
                f"json_transform(json_extract(payload, {path}), '[\"VARCHAR\"]')")
    raise ValueError(kind)


def ingest_sql(topic: str, source: str = "topic_records") -> str:
    """SQL giving the accepted, typed rows of one topic of the raw messages in `source`."""
    _, fields = TOPICS[topic]
    conds, values = [], []
    for column, wire, kind in fields:
        cond, value = _field_sql(wire, kind)
        conds.append(cond)
        values.append(f"{value} AS {column}")
    return f"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM {source} WHERE topic = '{topic}'),
v AS (SELECT * FROM m WHERE regexp_full_match(payload, '\\s*\\{{[\\s\\S]*\\}}\\s*')
      AND json_valid(payload) AND json_type(payload) = 'OBJECT')
SELECT {", ".join(values)}, record_ts AS ts, kafka_partition, kafka_offset
FROM v WHERE {" AND ".join(conds)}
"""


INGEST_SQL = {topic: ingest_sql(topic) for topic in TOPICS}

TOPIC_AUDIT_SQL = f"""
WITH r AS (SELECT topic, count(*) AS received FROM topic_records GROUP BY topic),
d AS (SELECT topic, count(*) AS distinct_messages
      FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM topic_records) GROUP BY topic),
a AS ({" UNION ALL ".join(f"SELECT '{t}' AS topic, count(*) AS accepted FROM ({sql})" for t, sql in INGEST_SQL.items())})
SELECT r.topic, r.received, d.distinct_messages, coalesce(a.accepted, 0) AS accepted,
       d.distinct_messages - coalesce(a.accepted, 0) AS rejected
FROM r JOIN d ON r.topic = d.topic LEFT JOIN a ON r.topic = a.topic
"""


def admitted_messages_sql(allowance_seconds: int = params.LATENESS_SECONDS) -> str:
    """Distinct raw messages the late-row rule admits, per topic partition by offset."""
    return f"""(
SELECT * EXCLUDE (_max_prior) FROM (
  SELECT *, max(record_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _max_prior
  FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM topic_records))
WHERE _max_prior IS NULL OR record_ts >= _max_prior - INTERVAL {int(allowance_seconds)} SECOND)"""


def _topic_fold(source: str) -> str:
    return fold_steps_cte(ingest_sql("title.ratings", source), ingest_sql("title.basics", source), POSITION)


def _topic_credit_pairs(source: str) -> str:
    return person_pairs_sql(ingest_sql("title.principals", source), ingest_sql("name.basics", source), POSITION)


RATED_MOVIES_FROM_TOPICS_SQL = rated_movies_sql(_topic_fold("topic_records"))
CREDITS_FROM_TOPICS_SQL = names_per_title_sql(_topic_credit_pairs("topic_records"))
MOVIES_WITH_PEOPLE_FROM_TOPICS_SQL = combined_sql(
    CHANGELOG_PAIRS, _topic_fold("topic_records"),
    credits_changelog_sql(_topic_credit_pairs("topic_records"), POSITION))
# Streamed from the topics: the same over the messages the late-row rule admits.
STREAM_SCORES_FROM_TOPICS_SQL = score_changelog_sql(_topic_fold(admitted_messages_sql()))
STREAM_CREDITS_FROM_TOPICS_SQL = credits_changelog_sql(_topic_credit_pairs(admitted_messages_sql()), POSITION)
