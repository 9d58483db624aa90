"""Raw message ingest and JSON export: an independent decoder, round trips, bad input."""

import json

import pytest
from pyspark.sql import functions as F

import decode_model
from helpers import norm
from marquee.plans import combined, credits, publish, replays, scores, topics
from marquee.sources.topics import TOPICS, decode

INGEST = {
    "title.ratings": replays.ingest_ratings, "title.basics": replays.ingest_title_basics,
    "title.principals": replays.ingest_principals, "name.basics": replays.ingest_name_basics,
    "title.crew": replays.ingest_crew, "title.episode": replays.ingest_episodes, "title.akas": replays.ingest_akas,
}


@pytest.mark.parametrize("topic", list(INGEST))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_independent_decoder(spark, request, which, topic):
    src = request.getfixturevalue(which)
    want = decode_model.decoded(src, topic)
    got = INGEST[topic](spark, src).collect()
    got = {(r["kafka_partition"], r["kafka_offset"]): tuple(r)[:-2] for r in got}
    assert set(got) == set(want)
    for key, row in want.items():
        assert norm(list(got[key])) == norm(list(row)), key


def test_audit_counts_add_up(spark, sf001):
    rows = {r["topic"]: r for r in topics.ingest_topic_audit(spark, sf001).collect()}
    assert set(rows) == set(TOPICS)
    for topic, r in rows.items():
        assert r["accepted"] == len(decode_model.decoded(sf001, topic))
        assert r["accepted"] + r["rejected"] == r["distinct_messages"] <= r["received"]


def _raw(spark, payloads, topic="title.ratings"):
    # Messages made up for the tests, including deliberately malformed ones.
    rows = [(topic, 0, i, None, p, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, record_key string, payload string, "
              "record_ts timestamp")


def test_lenient_input_is_accepted(spark):
    raw = _raw(spark, [' {"tconst":"tt1","averageRating":"7.5","numVotes":"600","extra":{"a":1}}\n',
                       '{"tconst":"tt2","averageRating":7,"numVotes":601}'])
    acc, rej = decode(raw, "title.ratings", "set_aside")
    assert sorted((r[0], r[1], r[2]) for r in acc.collect()) == [("tt1", 7.5, 600), ("tt2", 7.0, 601)]
    assert rej.count() == 0
    basics = _raw(spark, ['{"tconst":"tt1","titleType":"movie","primaryTitle":" A ","originalTitle":"\\u00e9",'
                          '"isAdult":1,"startYear":"\\\\N","endYear":"\\\\N","runtimeMinutes":90,"genres":[]}'],
                  "title.basics")
    row = decode(basics, "title.basics", "fail")[0].first()
    assert (row["primary_title"], row["original_title"], row["is_adult"], row["start_year"]) == (" A ", "é", True, "\\N")


# Deliberately corrupted payloads, made up for this test.
@pytest.mark.parametrize("payload", [
    '{"tconst":"tt1","averageRating":7.5', "null", '{"averageRating":7.5,"numVotes":600}',
    '{"tconst":"tt1","averageRating":7.5,"numVotes":"\\\\N"}', '{"tconst":"tt1","averageRating":7.5,"numVotes":null}',
    '{"tconst":"tt1","averageRating":7.5,"numVotes":600} trailing', "[1, 2]",
    '{"tconst":"tt1","averageRating":7.5,"numVotes":6.5}',
    '{"tconst":"tt1","averageRating":7.5,"numVotes":600} {"x":1}', '{"tconst":"tt1","averageRating":7.5,"numVotes":600} garbage}',
    '{"tconst":"tt1","averageRating":7.5,"numVotes":600}] }', "{'tconst':'tt1','averageRating':7.5,'numVotes':600}",
    '{"tconst":"tt1","averageRating":7.5,"numVotes":600,"other":NaN}', '{"tconst":"tt1","averageRating":7.5,"numVotes":"600\\n"}',
    '{"tconst":"tt1","averageRating":"7.5\\n","numVotes":600}', '{"tconst":{"a":1},"averageRating":7.5,"numVotes":600}',
], ids=["truncated", "null-text", "missing-id", "N-for-integer", "null-field", "trailing-text", "array",
        "fraction-for-integer", "two-objects", "trailing-brace", "bracket-and-brace", "single-quotes", "bare-NaN", "integer-with-newline",
        "double-with-newline", "object-for-text"])
def test_bad_input_fails_by_default_and_is_set_aside_on_request(spark, payload):
    raw = _raw(spark, [payload])
    acc, rej = decode(raw, "title.ratings", "set_aside")
    assert acc.count() == 0
    assert rej.first()["reason"]
    with pytest.raises(Exception, match="rejected title.ratings message"):
        decode(raw, "title.ratings", "fail")[0].collect()


def test_title_basics_export_round_trips(spark, sf001):
    exported = publish.export_title_basics_json(spark, sf001)
    raw = exported.select(F.lit("title.basics").alias("topic"), F.lit(0).alias("kafka_partition"),
                          F.col("seq").alias("kafka_offset"), "record_key", F.col("value").alias("payload"),
                          F.col("ts").alias("record_ts"))
    back, _ = decode(raw, "title.basics", "set_aside")
    cols = [c for c, _, _ in TOPICS["title.basics"][1]]
    src = spark.read.parquet(f"{sf001}/title_basics.parquet").dropDuplicates(["seq"]).dropna(subset=cols)
    want = sorted(norm(tuple(r)) for r in src.select(*cols, F.col("seq")).collect())
    got = sorted(norm(tuple(r)) for r in back.select(*cols, F.col("kafka_offset")).collect())
    assert got == want


def test_score_messages_carry_the_changelog(spark, sf001):
    log = {(r["title_id"], r["version"]): r for r in scores.rated_movies_changelog(spark, sf001).collect()}
    msgs = publish.export_rated_movies_json(spark, sf001).collect()
    assert len(msgs) == len(log)
    for m in msgs:
        row = log[(m["record_key"], m["version"])]
        if row["is_deleted"]:
            assert m["value"] is None
            continue
        v = json.loads(m["value"])
        assert v["totalMoviesCount"] == row["total_movies_count"]
        assert [e["calculatedRating"] for e in v["movies"]] == [e["calculated_rating"] for e in row["movies"]]
        assert [e.get("primaryTitle") for e in v["movies"]] == [e["primary_title"] for e in row["movies"]]


def test_credit_messages_carry_the_changelog(spark, odd):
    log = {(r["title_id"], r["version"]): r for r in credits.credits_per_title_changelog(spark, odd).collect()}
    msgs = publish.export_credits_json(spark, odd).collect()
    assert log and len(msgs) == len(log)
    for m in msgs:
        row = log.pop((m["record_key"], m["version"]))
        assert m["ts"] == row["ts"]
        want = {"titleId": row["title_id"], "principalPrimaryNames": row["principal_primary_names"]}
        assert json.loads(m["value"]) == {k: v for k, v in want.items() if v is not None}


def test_combined_messages_carry_the_changelog(spark, odd):
    def versions(row, key):
        return row[key], row["movie_version"], row["credits_version"], row["ts"]

    log = combined.movies_with_people_changelog(spark, odd).collect()
    msgs = publish.export_movies_with_people_json(spark, odd).collect()
    want = [(*versions(r, "title_id"), {"titleId": r["title_id"], "titles": r["titles"], "people": r["people"]}) for r in log]
    got = [(*versions(m, "record_key"), json.loads(m["value"])) for m in msgs]
    assert log and sorted(got, key=str) == sorted(want, key=str)


def test_scores_from_topics_match_model(spark, sf001):
    import fold_model

    def rows(topic, names):
        out = []
        for key, vals in decode_model.decoded(sf001, topic).items():
            r = dict(zip(names, vals))
            r["ts"] = int(vals[-1].timestamp() * 1_000_000)
            r["seq"] = key
            out.append(r)
        return out

    ratings = rows("title.ratings", ["title_id", "average_rating", "num_votes"])
    basics = rows("title.basics", ["title_id", "title_type", "primary_title", "original_title"])
    snap, _, _ = fold_model.fold(fold_model.rating_pairs(ratings, basics))
    want = {tid: (norm([{"title_id": tid, "primary_title": p, "original_title": o, "title_type": t, "calculated_rating": r} for r, p, o, t in ms]), n, s)
            for tid, (ms, n, s) in snap.items() if ms[0][3] == "movie"}
    got = {r["title_id"]: (norm([m.asDict() for m in r["movies"]]), r["total_movies_count"], r["total_voting_sum"])
           for r in topics.rated_movies_from_topics(spark, sf001).collect()}
    assert got == want


# Deliberately corrupted fields, made up for this test.
@pytest.mark.parametrize("field", ['"types":["a",null]', '"types":[1,2]', '"types":"a"', '"isOriginalTitle":"1"', '"isOriginalTitle":2'])
def test_fields_keep_their_json_types(spark, field):
    good = {"titleId": '"tt1"', "ordering": "1", "title": '"A"', "region": '"US"', "language": '"en"', "types": "[]",
            "attributes": '["x"]', "isOriginalTitle": "0"}
    name = field.split(":")[0].strip('"')
    bad = ",".join([f'"{k}":{v}' for k, v in good.items() if k != name] + [field])
    raw = _raw(spark, ["{" + ",".join(f'"{k}":{v}' for k, v in good.items()) + "}", "{" + bad + "}"], "title.akas")
    accepted, rejected = decode(raw, "title.akas", "set_aside")
    assert accepted.count() == 1 and [r["kafka_offset"] for r in rejected.collect()] == [1]
    assert [decode_model.decode(r["payload"], "title.akas") is None for r in raw.collect()] == [False, True]
