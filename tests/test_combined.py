"""The combined job against the brute-force model, and the worked end-to-end case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fold_model
from helpers import duck
from marquee.plans import combined, credits, leaderboard, scores


@pytest.fixture(scope="module")
def model(sf001):
    ratings = fold_model.load(sf001, "title_ratings")
    basics = fold_model.load(sf001, "title_basics")
    _, log, _ = fold_model.fold(fold_model.rating_pairs(ratings, basics))
    con = duck(sf001)
    cv = [(t, v, int(ts.timestamp() * 1_000_000), names)
          for t, v, ts, names in con.execute(credits.CREDITS_CHANGELOG_SQL).fetchall()]
    return log, fold_model.combine(log, cv)


def test_explode_matches_model(spark, sf001, model):
    log, _ = model
    got = scores.explode_top_scores(spark, sf001).withColumn("ts", F.unix_micros("ts")).collect()
    assert sorted(tuple(r) for r in got) == sorted(fold_model.explode(log))


def test_changelog_pairs_match_model(spark, sf001, model):
    _, rows = model
    got = combined.movies_with_people_changelog(spark, sf001).withColumn("ts", F.unix_micros("ts")).collect()
    assert sorted((r[0], r[1], r[2], r[3], list(r[4]), list(r[5])) for r in got) == sorted(rows)


def test_snapshot_matches_model(spark, sf001, model):
    _, rows = model
    best = {}
    for tid, mv, cv, _, titles, people in rows:
        key = (tid, tuple(titles))
        if key not in best or (cv, mv) > best[key][0]:
            best[key] = ((cv, mv), people)
    want = sorted((k[0], list(k[1]), v[1]) for k, v in best.items())
    got = combined.movies_with_people(spark, sf001).collect()
    assert sorted((r[0], list(r[1]), list(r[2])) for r in got) == want


def _fixture_tables(tmp_path):
    """The worked end-to-end case: six titles, three people, seven credits.

    Titles, people and credits are made up for the test.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    t0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)

    def ms(x):
        return t0 + dt.timedelta(milliseconds=x)

    titles = [("t1", "movie", "Alpha", "Alpha"), ("t2", "movie", "Beta", "Bêta"), ("t3", "short", "Gamma", "Gamma"),
              ("t4", "movie", "Delta", "Delta"), ("t5", "movie", "Eta", "Eta"), ("t6", "movie", "Zeta", "Zeta")]
    basics = pa.table({
        "title_id": [t[0] for t in titles], "title_type": [t[1] for t in titles],
        "primary_title": [t[2] for t in titles], "original_title": [t[3] for t in titles],
        "is_adult": [False] * 6, "start_year": ["2000"] * 6, "end_year": ["\\N"] * 6,
        "runtime_minutes": [90] * 6, "genres": [["Drama"]] * 6,
        "ts": pa.array([ms(0)] * 6, pa.timestamp("us", tz="UTC")), "seq": list(range(1, 7)),
    })
    ratings = pa.table({
        "title_id": ["t1", "t2", "t3", "t4", "t5", "t6"], "average_rating": [8.0, 6.0, 9.0, 9.5, 7.0, 5.0],
        "num_votes": [1000, 3000, 2000, 500, 2000, 2000],
        "ts": pa.array([ms(0), ms(300_000), ms(0), ms(0), ms(300_001), ms(0)], pa.timestamp("us", tz="UTC")),
        "seq": list(range(1, 7)),
    })
    names = pa.table({
        "name_id": ["n1", "n2", "n3"], "primary_name": ["Ann", "Bo", "Ann"], "birth_year": ["1970"] * 3,
        "death_year": ["\\N"] * 3, "primary_profession": [[]] * 3, "known_for_titles": [[]] * 3,
        "ts": pa.array([ms(0)] * 3, pa.timestamp("us", tz="UTC")), "seq": [1, 2, 3],
    })
    cr = [("t1", "n1"), ("t1", "n1"), ("t1", "n2"), ("t2", "n1"), ("t2", "n3"), ("t2", "n9"), ("t3", "n2")]
    principals = pa.table({
        "title_id": [c[0] for c in cr], "ordering": pa.array(list(range(1, 8)), pa.int32()),
        "name_id": [c[1] for c in cr], "category": ["actor"] * 7, "job": ["\\N"] * 7, "characters": ["\\N"] * 7,
        "ts": pa.array([ms(0)] * 7, pa.timestamp("us", tz="UTC")), "seq": list(range(1, 8)),
    })
    for name, t in [("title_basics", basics), ("title_ratings", ratings), ("name_basics", names),
                    ("title_principals", principals)]:
        pq.write_table(t, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_worked_end_to_end_case(spark, tmp_path):
    src = _fixture_tables(tmp_path)
    rated = {r["title_id"]: [m["calculated_rating"] for m in r["movies"]]
             for r in scores.rated_movies(spark, src).collect()}
    assert rated == {"t1": [8.0], "t2": [6.0], "t6": [5.0]}
    cred = {r[0]: list(r[1]) for r in credits.credits_per_title(spark, src).collect()}
    assert cred == {"t1": ["Ann", "Bo"], "t2": ["Ann"], "t3": ["Bo"]}
    log = sorted((r[0], r[1], list(r[3])) for r in credits.credits_per_title_changelog(spark, src).collect())
    assert [x[2] for x in log if x[0] == "t1"] == [["Ann"], ["Ann"], ["Ann", "Bo"]]
    assert [x[2] for x in log if x[0] == "t2"] == [["Ann"], ["Ann"]]
    pairs = combined.movies_with_people_changelog(spark, src).collect()
    assert sorted(r[0] for r in pairs) == ["t1", "t1", "t1", "t2", "t2"]
    snap = sorted((r[0], list(r[1]), list(r[2])) for r in combined.movies_with_people(spark, src).collect())
    assert snap == [("t1", ["Alpha"], ["Ann", "Bo"]), ("t2", ["Beta", "Bêta"], ["Ann"])]
    top = [(r["title_id"], r["score"]) for r in leaderboard.top_movies(spark, src).orderBy("rank").collect()]
    assert top == [("t2", 9.0), ("t5", 7.0), ("t6", 5.0), ("t1", 4.0)]
    with_people = [r["title_id"] for r in leaderboard.top_movies_with_people(spark, src).orderBy("rank").collect()]
    assert with_people == ["t2", "t1"]
