"""Jobs over a feed that has ended and may hold malformed messages.

Streamed jobs expect more input, and decoding fails on a rejected message.
These forms are for tables that are complete: streams release every result at
the end, and rejected messages are set aside.
"""

from collections.abc import Callable
from functools import partial, update_wrapper

from marquee.plans import topics
from marquee.streaming import application, jobs


def _with(job: Callable, **settings) -> Callable:
    """The job with some of its settings given, under its own name."""
    return update_wrapper(partial(job, **settings), job)


stream_rated_movies = _with(jobs.stream_rated_movies, finish=True)
stream_top_scores = _with(jobs.stream_top_scores, finish=True)
stream_credits_per_title = _with(jobs.stream_credits_per_title, finish=True)
stream_movies_with_people = _with(jobs.stream_movies_with_people, finish=True)
catalogue_streams_app = _with(jobs.catalogue_streams_app, finish=True, start="earliest")
stream_rated_movies_from_topics = _with(jobs.stream_rated_movies_from_topics, finish=True)
stream_credits_from_topics = _with(jobs.stream_credits_from_topics, finish=True)
catalogue_topics_app = _with(application.catalogue_topics_app, finish=True, start="earliest")
observe_updates = _with(jobs.observe_updates, finish=True, start="earliest")

ingest_ratings = _with(topics.ingest_ratings, on_reject="set_aside")
ingest_title_basics = _with(topics.ingest_title_basics, on_reject="set_aside")
ingest_principals = _with(topics.ingest_principals, on_reject="set_aside")
ingest_name_basics = _with(topics.ingest_name_basics, on_reject="set_aside")
ingest_crew = _with(topics.ingest_crew, on_reject="set_aside")
ingest_episodes = _with(topics.ingest_episodes, on_reject="set_aside")
ingest_akas = _with(topics.ingest_akas, on_reject="set_aside")
