"""The application as it is deployed: started on an empty folder, fed while it runs, stopped and resumed."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import data_root, norm
from marquee.operators.score_fold import fold_scores
from marquee.plans import combined, credits, scores, topics
from marquee.plans.publish import combined_messages, credits_messages, scores_messages
from marquee.sources.archive import read_table
from marquee.sources.topics import decode
from marquee.streaming import application, jobs
from marquee.streaming.application import COMBINED, CREDITS, SCORES, catalogue_topics_app, start_catalogue_topics
from marquee.streaming.io import started_together
from marquee.streaming.pipelines import Transport, from_kafka
from test_streaming import split_by_arrival


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.01")


def counted(messages):
    """Messages with their JSON parsed, as a multiset."""
    return Counter((r.topic, r.record_key, norm(r.ts), json.dumps(json.loads(r.value), sort_keys=True) if r.value else None)
                   for r in messages.collect())


def expected(spark, folder):
    """The messages of the batch jobs over the messages that aren't late."""
    raw = read_table(spark, folder, "topic_records")
    kept = raw.join(topics.late_messages(raw), ["topic", "kafka_partition", "kafka_offset"], "left_anti")
    ratings, basics, principals, names = (
        decode(kept, t, "set_aside")[0] for t in ["title.ratings", "title.basics", "title.principals", "name.basics"])
    pos = ("kafka_partition", "kafka_offset")
    pairs = scores.rating_title_pairs(ratings, basics, distinct=False, pos=pos)
    score_log = fold_scores(pairs, "changelog", order=tuple(scores.positions("rating", pos) + scores.positions("basics", pos)))
    people = credits.person_credit_pairs(principals, names, distinct=False, pos=pos)
    credits_log = credits.credits_changelog_from(people, tuple(scores.positions("principal", pos) + scores.positions("name", pos)))
    parts = {SCORES: scores_messages(score_log), CREDITS: credits_messages(credits_log),
             COMBINED: combined_messages(combined.combine_changelogs(score_log, credits_log))}
    return sum((counted(m.select(F.lit(t).alias("topic"), "record_key", "ts", "value")) for t, m in parts.items()), Counter())


def test_application_takes_input_while_it_runs(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    os.makedirs(os.path.join(src, "topic_records"))
    settings = {"start": "latest", "sink": Transport("json"), "max_files": 1}
    app = start_catalogue_topics(spark, src, work, interval="1 second", **settings)
    assert len(app.queries) == 10 and all(q.isActive for q in app.queries)
    split_by_arrival(small, src, "topic_records", 4, 0, 2)
    app.work_off()
    early = application.published_messages(spark, jobs.Layout(work), settings["sink"]).count()
    app.stop()
    assert early and not any(q.isActive for q in app.queries)
    split_by_arrival(small, src, "topic_records", 4, 2, 4)
    got = counted(catalogue_topics_app(spark, src, work, finish=True, **settings))
    assert got == expected(spark, small) and {t for t, *_ in got} == {SCORES, CREDITS, COMBINED}
    assert spark.read.parquet(f"{work}/outputs/rejects").count()


def test_archive_application_runs_until_stopped(spark, small, tmp_path):
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for table in ["title_ratings", "title_basics", "title_principals", "name_basics"]:
        os.makedirs(os.path.join(src, table))
    app = application.start_catalogue_streams(spark, src, work, interval="1 second")
    for table in ["title_principals", "name_basics"]:
        split_by_arrival(small, src, table, 1, 0, 1)
    app.work_off()
    app.stop()
    assert len(app.queries) == 7 and spark.read.parquet(f"{work}/outputs/credits").count()


def test_streams_stop_if_a_later_one_fails(spark, tmp_path):
    before = {q.id for q in spark.streams.active}
    os.makedirs(tmp_path / "topic_records")
    with pytest.raises(Exception, match="no_such_format"), started_together() as queries:
        catalogue_topics_app(spark, str(tmp_path), str(tmp_path / "work"), available_now=False, sink=Transport("no_such_format"),
                             source=Transport("parquet"), start="earliest")
    assert queries and {q.id for q in spark.streams.active} == before


def test_kafka_columns_become_raw_messages(spark):
    received = spark.sql("SELECT cast('k' AS binary) AS key, cast('{}' AS binary) AS value, 'title.basics' AS topic, 3 AS partition, "
                         "7L AS offset, timestamp'2024-03-04 00:00:00' AS timestamp, 0 AS timestampType")
    row = from_kafka(received).first()
    assert row[:5] == ("title.basics", 3, 7, "k", "{}")
