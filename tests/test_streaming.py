"""Streamed jobs equal their batch forms over the admitted rows, across
micro-batches and a stop and restart."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import data_root, norm
from marquee.plans import audit, combined, credits, leaderboard, scores
from marquee.sources.archive import read_table
from marquee.streaming import jobs

TABLES = ["title_ratings", "title_basics", "title_principals", "name_basics", "topic_records"]


def split_by_arrival(src: str, dst: str, table: str, parts: int, start: int, stop: int) -> None:
    """Writes files `start..stop-1` of `table` cut into `parts` arrival-ordered slices."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    order = ["seq"] if table != "topic_records" else ["kafka_partition", "kafka_offset"]
    t = t.sort_by([(c, "ascending") for c in order])
    os.makedirs(os.path.join(dst, table), exist_ok=True)
    size = -(-t.num_rows // parts)
    for i in range(start, stop):
        pq.write_table(t.slice(i * size, size), os.path.join(dst, table, f"part-{i:04d}.parquet"))
        time.sleep(0.01)


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return os.path.join(data_root(), "sf0.001")


def admitted(spark, src, table, after=None):
    df = read_table(spark, src, table)
    if after is not None:
        df = df.where(F.col("seq") > after)
    late = audit.late_rows_of(df, table).select("seq")
    return df.join(late, "seq", "left_anti")


def rows(df):
    return sorted(norm(tuple(r)) for r in df.collect())


def test_scores_stream_equals_batch_across_restart(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for t in ["title_ratings", "title_basics"]:
        split_by_arrival(small, src, t, 6, 0, 3)
    jobs.stream_rated_movies(spark, src, work, finish=False, max_files=1)
    for t in ["title_ratings", "title_basics"]:
        split_by_arrival(small, src, t, 6, 3, 6)
    got = jobs.stream_rated_movies(spark, src, work, finish=True, max_files=1)
    ratings, basics = admitted(spark, small, "title_ratings"), admitted(spark, small, "title_basics")
    want = scores.score_changelog(ratings, basics).drop("first_title_type")
    assert rows(got) == rows(want.select(*got.columns))
    snapshot = jobs.snapshot_of_scores(got).drop("version", "ts")
    assert rows(snapshot) == rows(scores.rated_movies_from(ratings, basics))


def test_credits_stream_equals_batch_across_restart(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for t in ["title_principals", "name_basics"]:
        split_by_arrival(small, src, t, 5, 0, 2)
    jobs.stream_credits_per_title(spark, src, work, finish=False, max_files=1)
    for t in ["title_principals", "name_basics"]:
        split_by_arrival(small, src, t, 5, 2, 5)
    got = jobs.stream_credits_per_title(spark, src, work, finish=True, max_files=1)
    want = credits.credits_changelog(admitted(spark, small, "title_principals"), admitted(spark, small, "name_basics"))
    assert rows(got) == rows(want.select(*got.columns))


def test_application_outputs_equal_batch(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for t in ["title_ratings", "title_basics", "title_principals", "name_basics"]:
        split_by_arrival(small, src, t, 3, 0, 3)
    got = jobs.catalogue_streams_app(spark, src, work, max_files=1, finish=True, start="earliest")
    s = scores.score_changelog(admitted(spark, small, "title_ratings"), admitted(spark, small, "title_basics"))
    c = credits.credits_changelog(admitted(spark, small, "title_principals"), admitted(spark, small, "name_basics"))
    want = combined.combine_changelogs(s, c)
    assert rows(got) == rows(want.select(*got.columns))
    again = jobs.catalogue_streams_app(spark, src, work, max_files=1, finish=True, start="earliest")
    assert rows(again) == rows(got)


def test_join_stream_equals_batch(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for t in ["title_ratings", "title_basics"]:
        split_by_arrival(small, src, t, 4, 0, 4)
    got = jobs.stream_join_ratings_titles(spark, src, work, max_files=1)
    want = scores.rating_title_pairs(admitted(spark, small, "title_ratings"), admitted(spark, small, "title_basics"))
    assert rows(got) == rows(want.select(*got.columns))


def test_top_movies_stream_equals_batch(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for t in ["title_ratings", "title_basics"]:
        split_by_arrival(small, src, t, 3, 0, 3)
    got = jobs.stream_top_movies(spark, src, work, max_files=1)
    want = leaderboard.top_movies(spark, small)
    assert rows(got.select(*want.columns)) == rows(want)


def test_names_stream_equals_static(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    split_by_arrival(small, src, "title_principals", 3, 0, 3)
    split_by_arrival(small, src, "name_basics", 1, 0, 1)
    got = jobs.stream_names_per_title(spark, src, work, max_files=1)
    want = credits.names_per_title_static(spark, small)
    assert rows(got.select(*want.columns)) == rows(want)


def test_ingest_stream_counts_equal_audit(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    split_by_arrival(small, src, "topic_records", 2, 0, 2)
    got = jobs.stream_ingest_topics(spark, src, work, max_files=1)
    from marquee.plans import topics

    want = topics.ingest_topic_audit(spark, small)
    assert rows(got.select(*want.columns)) == rows(want)


def test_scores_from_topics_stream_equals_batch(spark, small, tmp_path):
    from marquee.operators.score_fold import fold_scores
    from marquee.plans import topics
    from marquee.sources.topics import decode

    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    split_by_arrival(small, src, "topic_records", 3, 0, 3)
    got = jobs.stream_rated_movies_from_topics(spark, src, work, max_files=1, finish=True)
    raw = read_table(spark, small, "topic_records")
    kept = raw.join(topics.late_messages(raw), ["topic", "kafka_partition", "kafka_offset"], "left_anti")
    pos = ("kafka_partition", "kafka_offset")
    ratings, _ = decode(kept, "title.ratings", "set_aside")
    basics, _ = decode(kept, "title.basics", "set_aside")
    pairs = scores.rating_title_pairs(ratings, basics, distinct=False, pos=pos)
    order = tuple(scores.positions("rating", pos) + scores.positions("basics", pos))
    want = fold_scores(pairs, "changelog", order=order).drop("first_title_type")
    assert rows(got) == rows(want.select(*got.columns))


def test_new_consumer_at_latest_reads_only_later_rows(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for t in ["title_ratings", "title_basics"]:
        split_by_arrival(small, src, t, 4, 0, 2)
    jobs.stream_rated_movies(spark, src, work, finish=False, max_files=1, start="latest")
    starts = {t: read_table(spark, src, t).agg(F.max("seq")).first()[0] for t in ["title_ratings", "title_basics"]}
    for t in ["title_ratings", "title_basics"]:
        split_by_arrival(small, src, t, 4, 2, 4)
    got = jobs.stream_rated_movies(spark, src, work, finish=True, max_files=1, start="latest")
    # The late-row rule only sees the rows this consumer reads.
    r = admitted(spark, small, "title_ratings", after=starts["title_ratings"])
    b = admitted(spark, small, "title_basics", after=starts["title_basics"])
    want = scores.score_changelog(r, b).drop("first_title_type")
    assert rows(got) == rows(want.select(*got.columns))


def test_topic_consumer_at_latest_reads_only_later_messages(spark, small, tmp_path):
    from marquee.operators.score_fold import fold_scores
    from marquee.plans import topics
    from marquee.sources.topics import decode

    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    split_by_arrival(small, src, "topic_records", 2, 0, 1)
    jobs.stream_rated_movies_from_topics(spark, src, work, finish=False, max_files=1, start="latest")
    seen = read_table(spark, src, "topic_records").select("topic", "kafka_partition", "kafka_offset")
    split_by_arrival(small, src, "topic_records", 2, 1, 2)
    got = jobs.stream_rated_movies_from_topics(spark, src, work, finish=True, max_files=1, start="latest")
    starts = seen.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset").alias("s"))
    raw = (read_table(spark, small, "topic_records").join(starts, ["topic", "kafka_partition"], "left")
           .where(F.col("s").isNull() | (F.col("kafka_offset") > F.col("s"))).drop("s"))
    kept = raw.join(topics.late_messages(raw), ["topic", "kafka_partition", "kafka_offset"], "left_anti")
    pos = ("kafka_partition", "kafka_offset")
    ratings, _ = decode(kept, "title.ratings", "set_aside")
    basics, _ = decode(kept, "title.basics", "set_aside")
    pairs = scores.rating_title_pairs(ratings, basics, distinct=False, pos=pos)
    order = tuple(scores.positions("rating", pos) + scores.positions("basics", pos))
    want = fold_scores(pairs, "changelog", order=order).drop("first_title_type")
    assert rows(got) == rows(want.select(*got.columns))


def test_streamed_folds_take_groups_in_many_chunks(spark, small, tmp_path):
    # Seven rows per Arrow batch: a title's pairs reach its state function in many chunks.
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        src, work = str(tmp_path / "in"), str(tmp_path / "work")
        for t in ["title_principals", "name_basics"]:
            split_by_arrival(small, src, t, 2, 0, 2)
        got = jobs.stream_credits_per_title(spark, src, work, max_files=2, finish=True)
        want = credits.credits_changelog(admitted(spark, small, "title_principals"),
                                         admitted(spark, small, "name_basics"))
        assert rows(got) == rows(want.select(*got.columns))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_application_resumes_without_loss(spark, small, tmp_path):
    """Stopped twice with more input to come, the three outputs still end as one run would have them."""
    src, work, whole = str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "whole")
    tables = ["title_ratings", "title_basics", "title_principals", "name_basics"]
    for first, last in [(0, 2), (2, 3), (3, 6)]:
        for t in tables:
            split_by_arrival(small, src, t, 6, first, last)
        jobs.catalogue_streams_app(spark, src, work, finish=last == 6, start="earliest")
    jobs.catalogue_streams_app(spark, src, whole, finish=True, start="earliest")
    for output in ["scores", "credits", "movies_with_people"]:
        got, want = (rows(spark.read.parquet(f"{w}/outputs/{output}")) for w in (work, whole))
        assert got == want and got


def test_input_after_the_end_is_an_error(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for t in ["title_principals", "name_basics"]:
        split_by_arrival(small, src, t, 4, 0, 2)
    jobs.stream_credits_per_title(spark, src, work, finish=True)
    for t in ["title_principals", "name_basics"]:
        split_by_arrival(small, src, t, 4, 2, 4)
    with pytest.raises(Exception, match="end of input"):
        jobs.stream_credits_per_title(spark, src, work)
