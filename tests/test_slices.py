"""Streamed folds and joins go on from slice to slice of record time, and no row waits in a state store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators.score_fold import fold_scores
from marquee.plans.credits import credits_changelog_from
from marquee.schemas import archive_schema
from marquee.streaming import jobs
from marquee.streaming.io import started_together

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def at(minute):
    return START + dt.timedelta(minutes=minute)


def put(spark, folder, table, rows):
    """Adds made-up rows, given as dicts, to an input table."""
    schema = archive_schema(table)
    full = [{f.name: r.get(f.name) for f in schema} for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def feed(spark, folder, minutes):
    """One message of each table a minute, for three titles in turn."""
    for table, extra in [
        ("title_ratings", lambda i: {"average_rating": 5 + i % 7 / 2, "num_votes": 600 + i * 37 % 5000}),
        ("title_basics", lambda i: {"primary_title": f"Title {i % 4}", "title_type": "movie" if i % 5 else "short"}),
        ("title_principals", lambda i: {"name_id": f"nm{i % 5}"}),
        ("name_basics", lambda i: {"name_id": f"nm{i % 5}", "primary_name": f"Person {i % 6}"}),
    ]:
        put(spark, folder, table, [{"seq": i, "title_id": f"tt{i % 3}", "ts": at(i)} | extra(i) for i in minutes])


def rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


@pytest.mark.parametrize("cut", [1, 40, 119])
def test_score_fold_goes_on_from_its_state(spark, cut):
    pairs = spark.range(120).select(
        F.concat(F.lit("tt"), F.col("id") % 2).alias("title_id"), F.timestamp_seconds("id").alias("ts"), F.col("id").alias("rating_seq"),
        F.col("id").alias("basics_seq"), F.concat(F.lit("Title "), F.col("id") % 9).alias("primary_title"),
        F.lit(None).cast("string").alias("original_title"), F.when(F.col("id") % 4 > 0, "movie").alias("title_type"),
        (F.col("id") * 7 % 10 + 0.5).alias("average_rating"), (F.col("id") * 911 % 7919 + 600).alias("num_votes"))
    first, rest = pairs.where(F.col("rating_seq") < cut), pairs.where(F.col("rating_seq") >= cut)
    state = fold_scores(first, "state")
    got = fold_scores(first, "changelog").union(fold_scores(rest, "changelog", known=state))
    assert rows(got) == rows(fold_scores(pairs, "changelog"))
    last = fold_scores(rest, "state", known=state).select("title_id", "movies", "total_movies_count", "total_voting_sum")
    assert set(rows(last)) <= set(rows(fold_scores(pairs, "snapshot")))


def test_name_sets_go_on_from_their_newest_version(spark):
    pairs = spark.range(60).select(
        F.concat(F.lit("tt"), F.col("id") % 2).alias("title_id"), F.timestamp_seconds(F.col("id") * 3600).alias("ts"),
        F.col("id").alias("principal_seq"), F.col("id").alias("name_seq"), F.concat(F.lit("Person "), F.col("id") % 13).alias("primary_name"))
    first, rest = pairs.where("principal_seq < 20"), pairs.where("principal_seq >= 20")
    versions = credits_changelog_from(first)
    newest = versions.groupBy("title_id").agg(
        F.max("version").alias("version"), F.max_by("principal_primary_names", "version").alias("principal_primary_names"))
    got = versions.union(credits_changelog_from(rest, known=newest))
    assert rows(got) == rows(credits_changelog_from(pairs))


def test_outputs_are_the_same_in_many_steps(spark, tmp_path):
    src, work, whole = (str(tmp_path / n) for n in ("in", "work", "whole"))
    for first, last in [(0, 55), (55, 120)]:
        feed(spark, src, range(first, last))
        jobs.catalogue_streams_app(spark, src, work, start="earliest", finish=last == 120)
    with started_together() as queries:
        jobs.catalogue_streams_app(spark, src, whole, start="earliest", finish=True)
    for output in ["scores", "credits", "movies_with_people"]:
        got, want = (rows(spark.read.parquet(f"{w}/outputs/{output}")) for w in (work, whole))
        assert got == want and got
    # Not even the admission of messages keeps keys in state stores.
    assert [any(p.stateOperators for p in q.recentProgress) for q in queries] == [False] * 7


def test_top_scores_wait_in_files(spark, tmp_path):
    src = str(tmp_path / "in")
    feed(spark, src, range(40))
    with started_together() as queries:
        got = jobs.stream_top_scores(spark, src, str(tmp_path / "work"), finish=True)
    assert got.count() == 3 and not any(p.stateOperators for p in queries[-1].recentProgress)


def test_counts_are_those_of_the_outputs(spark, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for first, last in [(0, 50), (50, 90)]:
        feed(spark, src, range(first, last))
        counts = jobs.observe_updates(spark, src, work, start="earliest", finish=last == 90)
        if last == 50:
            early = {r.output: r.rows for r in counts.collect()}
    for r in counts.groupBy("output").agg(F.sum("rows").alias("rows")).collect():
        assert r.rows + early[r.output] == spark.read.parquet(f"{work}/outputs/{r.output}").count() > early[r.output] > 0


def test_redelivered_messages_are_admitted_once(spark, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    layout = jobs.Layout(work)
    for seqs in [[0, 1, 1, 2, 5], [2, 3, 4, 5, 20_000], [0, 20_000, 20_001, 6, 6]]:
        put(spark, src, "title_ratings", [{"seq": i, "title_id": "tt1", "ts": at(0)} for i in seqs])
        jobs.admit_archive(spark, src, layout, ["title_ratings"])
    admitted = spark.read.parquet(f"{layout.stage('title_ratings')}/admitted")
    assert sorted(r.seq for r in admitted.collect()) == [0, 1, 2, 3, 4, 5, 6, 20_000, 20_001]
