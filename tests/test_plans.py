"""Plan checks over every batch job: no cartesian products or nested-loop
joins, no row-at-a-time Python UDFs, filters and projections reach the scans."""

import pytest

from marquee.plans import audit, catalogue, combined, credits, history, leaderboard, overview, publish, scores, topics

JOBS = [
    scores.rated_movies, scores.rated_movies_changelog, scores.top_scores_per_title, scores.score_fold_steps,
    scores.movie_retractions, scores.explode_top_scores, scores.filter_min_votes, scores.join_ratings_titles,
    scores.start_from_latest, credits.credits_per_title, credits.credits_per_title_changelog,
    credits.join_principals_names, credits.names_per_title_static, credits.unmatched_credits,
    combined.movies_with_people, combined.movies_with_people_changelog, leaderboard.top_movies,
    leaderboard.top_movies_banded, leaderboard.top_movies_with_people, leaderboard.title_variants,
    leaderboard.join_ratings_titles_static, audit.redelivery_audit, audit.unmatched_ratings,
    catalogue.latest_title_basics, catalogue.latest_ratings, catalogue.latest_name_basics,
    catalogue.upsert_rated_movies, catalogue.upsert_credits_per_title, topics.ingest_ratings,
    topics.ingest_topic_audit, topics.rated_movies_from_topics, topics.credits_from_topics,
    topics.movies_with_people_from_topics, publish.export_rated_movies_json, publish.export_credits_json,
    publish.export_movies_with_people_json, publish.export_title_basics_json,
    history.rating_velocity, history.title_cast_changes, history.title_history,
    overview.series_scores, overview.top_people, overview.title_documents, overview.catalogue_reference_audit,
]


@pytest.fixture(scope="module")
def no_broadcast(spark):
    # Plans as they look when no side is small enough to broadcast.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, no_broadcast, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scans_prune_columns_and_push_filters(spark, sf001):
    explain = scores.rated_movies(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThan(num_votes,500)" in explain
    assert "genres" not in explain and "runtime_minutes" not in explain


@pytest.fixture
def small_partitions(spark, no_broadcast):
    """Partitions of a few kilobytes already count as skewed."""
    conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    old = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_hot_keys_of_one_moment_are_split(spark, small_partitions):
    # Made-up updates and credits: half of them name one title and one person, within a minute.
    at = ["timestamp_seconds(1700000000 + id % 60) AS ts", "id AS seq"]
    key = "IF(id % 2 = 0, 'hot', concat('id', id))"
    ratings = spark.range(0, 40_000, 1, 6).selectExpr(f"{key} AS title_id", "7.5D AS average_rating", "id + 900 AS num_votes", *at)
    credited = spark.range(0, 40_000, 1, 6).selectExpr("concat('tt', id) AS title_id", f"{key} AS name_id", "'x' AS job", *at)
    titles = spark.range(0, 400, 1, 2).selectExpr(
        "IF(id = 0, 'hot', concat('id', id)) AS title_id", "'A' AS primary_title", "'A' AS original_title", "'movie' AS title_type", *at)
    people = titles.selectExpr("title_id AS name_id", "primary_title AS primary_name", "ts", "seq")
    for pairs in (scores.rating_title_pairs(ratings, titles), credits.person_credit_pairs(credited, people)):
        assert len(pairs.collect()) == 20_000 + 200  # every odd id below 400 has its own record
        assert "skew=true" in pairs._jdf.queryExecution().executedPlan().toString()


def operators(df, name):
    """The lines of the physical plan that have an operator of this name."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if name in line]


def test_ratings_of_one_title_stream_past_the_catalogue(spark, sf001, no_broadcast):
    joined = leaderboard.join_ratings_titles_static(spark, sf001)
    assert operators(joined, "ShuffledHashJoin") and not operators(joined, "SortMergeJoin")


def test_messages_of_one_id_stream_past_the_broken_ids(spark, sf001, no_broadcast):
    audited = overview.catalogue_reference_audit(spark, sf001)
    assert operators(audited, "ShuffledHashJoin") and all("LeftSemi" in line for line in operators(audited, "ShuffledHashJoin"))
    # Looking ids up takes one row an id, without the messages.
    assert not any("seq" in line for line in operators(audited, "LeftOuter"))
