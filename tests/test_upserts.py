"""Keyed tables merged batch by batch equal a one-shot merge; replays change nothing."""

from pyspark.sql import functions as F

from helpers import norm
from marquee.operators.latest import live_rows
from marquee.plans import catalogue, scores
from marquee.sources.archive import read_table


def rows(df):
    return sorted(norm(tuple(r)) for r in df.collect())


def test_latest_title_records_in_batches_with_replay(spark, sf001, tmp_path):
    basics = read_table(spark, sf001, "title_basics")
    target = str(tmp_path / "current")
    cuts = [F.col("seq") % 3 == i for i in range(3)]
    for cut in cuts + [cuts[1]]:
        catalogue.upsert_latest(spark, target, basics.where(cut), "title_basics")
    current, version = catalogue.read_current(spark, target)
    assert version == 4
    assert rows(current) == rows(catalogue.latest_title_basics(spark, sf001))


def test_score_changelog_applied_in_batches_with_replay(spark, sf001):
    log = scores.rated_movies_changelog(spark, sf001)
    batches = [log.where(F.col("version") % 4 == i) for i in range(4)]
    table = None
    for b in batches + [batches[2], batches[0]]:
        table = catalogue.upsert_scores(table, b)
    got = live_rows(table)
    assert rows(got.drop("version", "ts")) == rows(scores.rated_movies(spark, sf001))
    assert rows(got) == rows(catalogue.upsert_rated_movies(spark, sf001))


def test_score_changelog_merged_into_stored_target_with_replay(spark, sf001, tmp_path):
    target = str(tmp_path / "scores")
    log = scores.rated_movies_changelog(spark, sf001)
    for i in [0, 1, 2, 1]:
        catalogue.merge_into(spark, target, log.where(F.col("version") % 3 == i), catalogue.upsert_scores)
    current, _ = catalogue.read_current(spark, target)
    assert rows(live_rows(current).drop("version", "ts")) == rows(scores.rated_movies(spark, sf001))


def test_only_the_newest_version_of_a_title_leaves_its_fold(spark, tmp_path):
    # Made-up updates: one title has thousands of versions, in several Arrow batches; others have one.
    at = "timestamp_seconds(1700000000 + id % 60) AS ts"
    ratings = spark.range(30_000).selectExpr(
        "id AS seq", "IF(id % 3 > 0, 'hot', concat('t', id)) AS title_id", "7.5D AS average_rating", "id + 900 AS num_votes", at)
    basics = ratings.where("seq < 3 or seq % 3 = 0").selectExpr(
        "seq", "title_id", "'A' AS primary_title", "'A' AS original_title", "'movie' AS title_type", "ts").dropDuplicates(["title_id"])
    newest = scores.score_changelog(ratings, basics, newest=True)
    assert newest.count() == 10_001
    log = scores.score_changelog(ratings, basics)
    assert log.count() == 30_000
    assert rows(newest) == rows(log.where("title_id <> 'hot' or version = 20000"))
