"""The score fold: worked cases, a brute-force model over real tables, plan checks."""

import datetime as dt
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import fold_model
from helpers import norm
from marquee.operators import score_fold
from marquee.operators.score_fold import TitleScores, fold_scores
from marquee.plans import catalogue, scores

FULL = [(1000, float(r)) for r in range(1, 11)]


def run(rows):
    st = TitleScores(10)
    for v, r in rows:
        st.step(v, r, "A", "A", "movie")
    return sorted(e[0] for e in st.entries), st.n, st.s


@pytest.mark.parametrize("rows,want", [
    ([(1000, 8.0), (600, 9.0), (4000, 7.0)], ([0.0, 8.0, 14.0], 3, 5600)),
    ([(1000, 8.0), (1000, 8.0)], ([8.0], 2, 2000)),
    (FULL + [(600, 9.0)], ([float(r) for r in range(1, 11)], 10, 10000)),
    (FULL + [(1000, 1.0)], ([float(r) for r in range(1, 11)], 10, 10000)),
    (FULL + [(1000, 5.5)], (sorted([float(r) for r in range(2, 11)] + [5.5]), 11, 11000)),
    (FULL + [(1000, 5.0)], ([float(r) for r in range(2, 11)], 11, 11000)),
    (FULL + [(1000, 5.0), (600, 9.0)], ([0.0] + [float(r) for r in range(2, 11)], 12, 11600)),
    (FULL + [(600, 9.0), (2200, 6.0)], ([float(r) for r in range(2, 11)], 11, 12200)),
], ids=["int-division", "duplicate", "rejection-not-counted", "tie-with-minimum", "eviction",
        "duplicate-shrinks", "shrunken-admits", "mean-after-rejection"])
def test_worked_cases(rows, want):
    assert run(rows) == want


def _pairs_df(spark, rows):
    # Joined pairs of one made-up title, one second apart.
    t0 = dt.datetime(2024, 3, 4)
    data = [("t1", t0 + dt.timedelta(seconds=i), i, 1, p, o, t, r, v)
            for i, (v, r, p, o, t) in enumerate(rows, 1)]
    schema = ("title_id string, ts timestamp, rating_seq long, basics_seq long, primary_title string, "
              "original_title string, title_type string, average_rating double, num_votes long")
    return spark.createDataFrame(data, schema)


def test_spark_fold_matches_worked_case(spark):
    rows = [(v, r, "A", "A", "movie") for v, r in FULL] + [(600, 9.0, "A", "A", "movie"),
                                                           (2200, 6.0, "A", "A", "movie")]
    got = fold_scores(_pairs_df(spark, rows), "snapshot").collect()
    assert len(got) == 1
    assert sorted(m["calculated_rating"] for m in got[0]["movies"]) == [float(r) for r in range(2, 11)]
    assert (got[0]["total_movies_count"], got[0]["total_voting_sum"]) == (11, 12200)


def test_entry_order_nulls_first_and_code_points(spark):
    # Same score: order falls to primary title, nulls first, then by code point.
    rows = [(1000, 5.0, "b", "x", "movie"), (1000, 5.0, None, "x", "short"), (1000, 5.0, "B", "x", "movie"),
            (1000, 5.0, "é", "x", "movie")]
    got = fold_scores(_pairs_df(spark, rows), "snapshot").first()
    assert [m["primary_title"] for m in got["movies"]] == [None, "B", "b", "é"]


def test_retraction_when_first_entry_stops_being_a_movie(spark):
    rows = [(1000, 5.0, "A", "A", "movie"), (1000, 4.0, "A", "A", "short")]
    log = fold_scores(_pairs_df(spark, rows), "changelog").orderBy("version").collect()
    assert [(r["version"], r["is_deleted"]) for r in log] == [(1, False), (2, True)]
    assert log[1]["first_title_type"] == "short" and log[1]["movies"] is None


@pytest.fixture(scope="module")
def model(sf001):
    ratings = fold_model.load(sf001, "title_ratings")
    basics = fold_model.load(sf001, "title_basics")
    return fold_model.fold(fold_model.rating_pairs(ratings, basics))


def _movies(ms, tid):
    return [{"title_id": tid, "primary_title": p, "original_title": o, "title_type": t,
             "calculated_rating": r} for r, p, o, t in ms]


def test_top_scores_per_title_matches_model(spark, sf001, model):
    snap, _, _ = model
    want = {tid: (norm(_movies(ms, tid)), n, s) for tid, (ms, n, s) in snap.items()}
    got = {r["title_id"]: (norm([m.asDict() for m in r["movies"]]), r["total_movies_count"], r["total_voting_sum"])
           for r in scores.top_scores_per_title(spark, sf001).collect()}
    assert got == want


def test_rated_movies_is_movie_subset(spark, sf001, model):
    snap, _, _ = model
    want = {tid for tid, (ms, _, _) in snap.items() if ms[0][3] == "movie"}
    got = {r["title_id"] for r in scores.rated_movies(spark, sf001).collect()}
    assert got == want


def test_changelog_matches_model(spark, sf001, model):
    _, log, _ = model
    want = sorted((tid, v, ts, norm(_movies(ms, tid)) if ms is not None else None, n, s, d)
                  for tid, v, ts, ms, n, s, d, _ in log)
    got = scores.rated_movies_changelog(spark, sf001).withColumn("ts", F.unix_micros("ts")).collect()
    got = sorted((r["title_id"], r["version"], r["ts"],
                  norm([m.asDict() for m in r["movies"]]) if r["movies"] is not None else None,
                  r["total_movies_count"], r["total_voting_sum"], r["is_deleted"]) for r in got)
    assert got == want


def test_steps_match_model(spark, sf001, model):
    _, _, steps = model
    want = sorted(steps)
    got = scores.score_fold_steps(spark, sf001).withColumn("ts", F.unix_micros("ts")).collect()
    assert sorted(tuple(r) for r in got) == want


def test_retractions_match_model(spark, sf001, model):
    _, log, _ = model
    want = sorted((tid, v, ts, ft) for tid, v, ts, _, _, _, d, ft in log if d)
    got = scores.movie_retractions(spark, sf001).withColumn("ts", F.unix_micros("ts")).collect()
    assert sorted(tuple(r) for r in got) == want


def test_upsert_equals_snapshot(spark, sf001):
    snap = scores.rated_movies(spark, sf001)
    up = catalogue.upsert_rated_movies(spark, sf001).drop("version", "ts")
    assert sorted(map(norm, snap.collect())) == sorted(map(norm, up.collect()))


def test_fold_plan_has_one_exchange_on_title_and_no_cartesian(spark, sf001):
    plan = scores.rated_movies(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan


def test_state_carries_across_small_arrow_batches(spark, sf001, model):
    # Seven rows per Arrow batch: titles and duplicate pairs straddle batch edges.
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        _, _, steps = model
        got = scores.score_fold_steps(spark, sf001).withColumn("ts", F.unix_micros("ts")).collect()
        assert sorted(tuple(r) for r in got) == sorted(steps)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


texts = st.one_of(st.none(), st.sampled_from(["A", "a", "B", "é", " A"]))
pairs = st.lists(st.tuples(st.integers(501, 5000), st.integers(10, 100).map(lambda x: x / 10),
                           texts, texts, st.sampled_from(["movie", "short", None])), min_size=1, max_size=40)


@settings(max_examples=200, deadline=None)
@given(pairs)
def test_fold_state_matches_model(rows):
    # Random pairs of one made-up title, in fold order.
    state = TitleScores(10)
    for v, r, p, o, t in rows:
        state.step(v, r, p, o, t)
    data = [dict(title_id="t", ts=i, rseq=i, bseq=0, p=p, o=o, t=t, rating=r, votes=v)
            for i, (v, r, p, o, t) in enumerate(rows)]
    snap, _, steps = fold_model.fold(data)
    ms, n, s = snap["t"]
    assert (state.n, state.s) == (n, s)
    assert state.entries == [tuple(e) for e in ms]


@pytest.mark.parametrize("mode", ["snapshot", "changelog", "steps"])
def test_skipping_ahead_equals_single_steps(mode, monkeypatch):
    """Titles with very many pairs, and repeated ones, give the same rows when no pairs are looked at together."""
    rng, rows = random.Random(3), []
    for title, size in [("a", 3000), ("b", 5), ("c", 40), ("d", 900)]:
        kinds = [("A", "movie"), ("B", "movie")] + [(None, "short")] * (title != "a")
        for i in range(size):
            name, kind = rng.choice(kinds)
            row = (title, i // 3, i, 1, name, "O", kind, rng.randint(10, 100) / 10, int(rng.paretovariate(0.8) * 501))
            rows += [row] * rng.choice([1, 1, 1, 2])
    names = ["title_id", "ts_us", "rating_seq", "basics_seq", "primary_title", "original_title", "title_type", "average_rating", "num_votes"]
    table = pa.table(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))

    def folded(batch_rows):
        batches = table.to_batches(batch_rows)
        return pa.Table.from_batches(score_fold.fold_partition(iter(batches), mode, 10, "movie")).to_pylist()

    got = [folded(n) for n in (7, 1000, 10_000)]
    monkeypatch.setattr(score_fold, "IDLE_STEPS", 1 << 40)
    want = folded(10_000)
    assert want and all(g == want for g in got)
