"""Jobs whose results plain SQL can state, compared with DuckDB over the same tables."""

import pytest

from helpers import assert_same
from marquee.plans import audit, catalogue, combined, credits, history, leaderboard, overview, replays, scores, topics

CASES = [
    (replays.ingest_ratings, topics.INGEST_SQL["title.ratings"]),
    (replays.ingest_title_basics, topics.INGEST_SQL["title.basics"]),
    (replays.ingest_principals, topics.INGEST_SQL["title.principals"]),
    (replays.ingest_name_basics, topics.INGEST_SQL["name.basics"]),
    (replays.ingest_crew, topics.INGEST_SQL["title.crew"]),
    (replays.ingest_episodes, topics.INGEST_SQL["title.episode"]),
    (replays.ingest_akas, topics.INGEST_SQL["title.akas"]),
    (topics.ingest_topic_audit, topics.TOPIC_AUDIT_SQL),
    (combined.movies_with_people_changelog, combined.COMBINED_CHANGELOG_SQL),
    (combined.movies_with_people, combined.COMBINED_SNAPSHOT_SQL),
    (scores.score_fold_steps, scores.SCORE_FOLD_STEPS_SQL),
    (scores.top_scores_per_title, scores.TOP_SCORES_SQL),
    (scores.rated_movies, scores.RATED_MOVIES_SQL),
    (scores.rated_movies_changelog, scores.SCORE_CHANGELOG_SQL),
    (scores.movie_retractions, scores.RETRACTIONS_SQL),
    (scores.explode_top_scores, scores.EXPLODED_SCORES_SQL),
    (scores.start_from_latest, scores.RATED_MOVIES_SQL),
    (catalogue.upsert_rated_movies, scores.UPSERTED_SCORES_SQL),
    (scores.filter_min_votes, scores.QUALIFYING_RATINGS_SQL),
    (scores.join_ratings_titles, scores.RATING_TITLE_PAIRS_SQL),
    (credits.join_principals_names, credits.PERSON_CREDIT_PAIRS_SQL),
    (credits.credits_per_title, credits.NAMES_PER_TITLE_SQL),
    (credits.credits_per_title_changelog, credits.CREDITS_CHANGELOG_SQL),
    (credits.names_per_title_static, credits.CURRENT_NAMES_PER_TITLE_SQL),
    (credits.unmatched_credits, credits.UNMATCHED_CREDITS_SQL),
    (catalogue.upsert_credits_per_title, credits.NEWEST_CREDITS_VERSION_SQL),
    (leaderboard.top_movies, leaderboard.TOP_MOVIES_SQL),
    (leaderboard.top_movies_banded, leaderboard.TOP_MOVIES_BANDED_SQL),
    (leaderboard.top_movies_with_people, leaderboard.TOP_MOVIES_WITH_PEOPLE_SQL),
    (leaderboard.title_variants, leaderboard.TITLE_VARIANTS_SQL),
    (leaderboard.join_ratings_titles_static, leaderboard.STATIC_RATING_TITLES_SQL),
    (audit.redelivery_audit, audit.REDELIVERY_COUNTS_SQL),
    (audit.late_rows, audit.LATE_ROWS_SQL),
    (audit.unmatched_ratings, audit.UNMATCHED_RATINGS_SQL),
    (audit.running_mean_votes_global, audit.GLOBAL_RUNNING_MEAN_SQL),
    (history.rating_velocity, history.RATING_VELOCITY_SQL),
    (history.title_cast_changes, history.CAST_CHANGES_SQL),
    (history.title_history, history.TITLE_HISTORY_SQL),
    (overview.series_scores, overview.SERIES_SCORES_SQL),
    (overview.top_people, overview.TOP_PEOPLE_SQL),
    (overview.title_documents, overview.TITLE_DOCUMENTS_SQL),
    (overview.catalogue_reference_audit, overview.REFERENCE_AUDIT_SQL),
    (catalogue.latest_title_basics, catalogue.NEWEST_TITLE_RECORD_SQL),
    (catalogue.latest_ratings, catalogue.NEWEST_RATING_SQL),
    (catalogue.latest_name_basics, catalogue.NEWEST_PERSON_RECORD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    src = request.getfixturevalue(which)
    assert_same(job(spark, src), src, sql)


TOPIC_CASES = [
    (topics.rated_movies_from_topics, topics.RATED_MOVIES_FROM_TOPICS_SQL),
    (topics.credits_from_topics, topics.CREDITS_FROM_TOPICS_SQL),
    (topics.movies_with_people_from_topics, topics.MOVIES_WITH_PEOPLE_FROM_TOPICS_SQL),
]


@pytest.mark.parametrize("job,sql", TOPIC_CASES, ids=[c[0].__name__ for c in TOPIC_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_topic_jobs_match_reference_sql(spark, request, which, job, sql):
    src = request.getfixturevalue(which)
    assert_same(job(spark, src), src, sql)


def _stream_cases():
    from marquee.streaming import jobs

    return [
        (replays.stream_rated_movies, jobs.STREAM_SCORES_SQL),
        (replays.stream_top_scores, jobs.STREAM_TOP_SCORES_SQL),
        (jobs.stream_join_ratings_titles, jobs.STREAM_RATING_PAIRS_SQL),
        (jobs.stream_join_principals_names, jobs.STREAM_PERSON_PAIRS_SQL),
        (replays.stream_credits_per_title, jobs.STREAM_CREDITS_SQL),
        (replays.catalogue_streams_app, jobs.STREAM_COMBINED_SQL),
        (replays.stream_rated_movies_from_topics, topics.STREAM_SCORES_FROM_TOPICS_SQL),
        (replays.stream_credits_from_topics, topics.STREAM_CREDITS_FROM_TOPICS_SQL),
    ]


@pytest.mark.parametrize("case", range(len(_stream_cases())), ids=[c[0].__name__ for c in _stream_cases()])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_streamed_jobs_match_reference_sql(spark, request, which, case):
    src = request.getfixturevalue(which)
    job, sql = _stream_cases()[case]
    assert_same(job(spark, src), src, sql)
