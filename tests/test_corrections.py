"""Corrections for late rows: applied to what the streams publish, they give the batch results."""

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import data_root, duck_rows
from marquee.plans import credits, scores
from marquee.streaming import jobs
from marquee.streaming.corrections import late_row_corrections
from test_streaming import split_by_arrival


def as_message(columns, row):
    """A row of the scores or credits table as its exported message says it."""
    r = dict(zip(columns, row, strict=True))
    if "movies" in r:
        names = ["titleId", "primaryTitle", "originalTitle", "titleType", "calculatedRating"]
        movies = [{n: v[1] if isinstance(v, tuple) else v for n, v in zip(names, m, strict=True) if v is not None} for m in r["movies"][1:]]
        return {"movies": movies, "totalMoviesCount": r["total_movies_count"], "totalVotingSum": r["total_voting_sum"]}
    return {"titleId": r["title_id"], "principalPrimaryNames": list(r["principal_primary_names"][1:])}


def rounded(value):
    return json.loads(json.dumps(value), parse_float=lambda x: float(f"{float(x):.9g}"))


def tables(folder, sql):
    columns, rows = duck_rows(folder, sql)
    return {r[columns.index("title_id")]: rounded(as_message(columns, r)) for r in rows}


STREAMED = {"scores": scores.rated_movies_sql(jobs._ADMITTED_FOLD), "credits": credits.names_per_title_sql(jobs.STREAM_PERSON_PAIRS_SQL)}
CORRECT = {"scores": scores.RATED_MOVIES_SQL, "credits": credits.NAMES_PER_TITLE_SQL}


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_corrections_turn_published_into_correct(spark, size):
    folder = os.path.join(data_root(), size)
    got = late_row_corrections(spark, folder).collect()
    assert len({(r.output, r.title_id) for r in got}) == len(got) > 0
    for output in STREAMED:
        current, correct = tables(folder, STREAMED[output]), tables(folder, CORRECT[output])
        for r in got:
            if r.output == output:
                assert r.action == ("update" if r.title_id in current and r.title_id in correct else "insert" if r.title_id in correct else "delete")
                value = rounded(json.loads(r.value)) if r.value else None
                assert value != current.pop(r.title_id, None)
                if value:
                    current[r.title_id] = value
        assert current == correct


def test_nothing_to_correct_without_late_rows(spark, tmp_path):
    folder, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "in")
    for table in ["title_ratings", "title_basics", "title_principals", "name_basics"]:
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        df.withColumn("ts", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("seq") % 7)).write.parquet(f"{out}/{table}.parquet")
    assert late_row_corrections(spark, out).count() == 0


def test_corrections_of_a_stream_s_outputs(spark, tmp_path):
    folder, src, work, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "out")
    for table in ["title_ratings", "title_basics", "title_principals", "name_basics"]:
        split_by_arrival(folder, src, table, 1, 0, 1)
    jobs.catalogue_streams_app(spark, src, work, finish=True, start="earliest")
    got = {tuple(r) for r in late_row_corrections(spark, src, work, out=out).collect()}
    assert got == {tuple(r) for r in late_row_corrections(spark, folder).collect()}
    assert spark.read.parquet(f"{out}/scores").count() + spark.read.parquet(f"{out}/credits").count() == len(got)


def test_late_rows_are_not_looked_up_by_joins(spark):
    # Each such join would send whole tables over the network once more.
    plan = late_row_corrections(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "LeftSemi" not in plan and "LeftAnti" not in plan
