"""Repairs what the streams publish.

A stream drops rows that arrive too late, so the scores and credits of the
titles they belong to are wrong until someone corrects them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import params
from marquee.functions.expressions import is_movie
from marquee.operators.latest import latest_by_key
from marquee.operators.prefix_scan import highest_before_spans, running_max_before
from marquee.operators.score_fold import fold_scores
from marquee.plans.audit import is_late
from marquee.plans.credits import credits_from, names_per_title, person_credit_pairs
from marquee.plans.scores import rated_movies_from, rating_title_pairs
from marquee.sources.archive import read_table
from marquee.sources.export import credits_value, scores_value
from marquee.sources.sinks import published
from marquee.streaming.jobs import snapshot_of_scores


def corrections(current: DataFrame, correct: DataFrame, value: Column) -> DataFrame:
    """What has to change in `current` to make it `correct`: one row per title that differs.

    Both have one row per `title_id`. Only the columns of `correct` are
    compared, nulls as values. `action` is `insert`, `update` or `delete`;
    `value` is computed from the correct row and null for a deletion.
    """
    columns = [c for c in correct.columns if c != "title_id"]
    old = current.select("title_id", F.struct(*columns).alias("old"))
    new = correct.select("title_id", F.struct(*columns).alias("new"), value.alias("value"))
    return _changes(old.join(new, "title_id", "full"))


def _changes(titles: DataFrame) -> DataFrame:
    """Titles whose `old` row differs from the `new` one; either may be null."""
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return titles.where(~F.col("old").eqNullSafe(F.col("new"))).select("title_id", action.alias("action"), "value")


def _with_lateness(table: DataFrame, columns: list[str], allowance: int) -> DataFrame:
    """The table's rows with the column `late`: whether a stream drops them."""
    rows = table.select(*columns, "ts", "seq")
    earlier = highest_before_spans(table.select("ts", "seq"), "seq", "ts")
    scanned = running_max_before(rows, ["seq"], "ts", "max_prior_ts", earlier=earlier)
    return scanned.withColumn("late", is_late(allowance)).drop("max_prior_ts")


def _score_corrections(ratings: DataFrame, basics: DataFrame, min_votes: int, band_seconds: int, k: int, movie_type: str,
                       allowance: int) -> DataFrame:
    """Corrections of scores: only titles with a pair that the streams miss are folded, with and without such pairs."""
    pairs = rating_title_pairs(
        _with_lateness(ratings, ["title_id", "average_rating", "num_votes"], allowance),
        _with_lateness(basics, ["title_id", "primary_title", "original_title", "title_type"], allowance),
        min_votes, band_seconds, distinct=False, pos=("seq", "late"))
    pairs = pairs.withColumn("missed", F.col("rating_late") | F.col("basics_late")).drop("rating_late", "basics_late")
    touched = pairs.withColumn("touched", F.max("missed").over(Window.partitionBy("title_id"))).where("touched")
    published, correct = (fold_scores(p, "snapshot", k).where(is_movie("movies", movie_type))
                          for p in (touched.where(~F.col("missed")), touched))
    return corrections(published, correct, scores_value())


def _credit_corrections(principals: DataFrame, names: DataFrame, band_seconds: int, allowance: int) -> DataFrame:
    """Corrections of credits: both sets of names come from one pass over the pairs."""
    pairs = person_credit_pairs(
        _with_lateness(principals, ["title_id", "name_id", "job"], allowance),
        _with_lateness(names, ["name_id", "primary_name"], allowance), band_seconds, distinct=False, pos=("seq", "late"))
    met = ~(F.col("principal_late") | F.col("name_late"))
    sets = names_per_title(pairs, published=met)
    names_of = F.struct(F.col("published").alias("principal_primary_names"))
    return _changes(sets.select("title_id", F.when(F.size("published") > 0, names_of).alias("old"),
                                F.struct("principal_primary_names").alias("new"), credits_value().alias("value")))


def late_row_corrections(spark: SparkSession, src_dir: str, work: str | None = None, min_votes: int = params.MIN_VOTES,
                         band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                         movie_type: str = params.MOVIE_TYPE, allowance: int = params.LATENESS_SECONDS,
                         out: str | None = None) -> DataFrame:
    """Every title whose streamed scores or credits are wrong because rows came too late, with the right ones.

    `work` is the folder of an application that has worked off the tables; its
    whole outputs are compared. Without it, what the streams publish follows
    from the late-row rule: they miss the pairs in which a row is late. Returns `output` (`scores` or `credits`), `title_id`,
    `action` and `value`, a message as the exports have it. With `out`, the
    corrections of each output are appended to a table of its name there.
    """
    ratings, basics, principals, names = (
        read_table(spark, src_dir, t) for t in ["title_ratings", "title_basics", "title_principals", "name_basics"])
    if work is not None:
        scores_now = snapshot_of_scores(spark.read.parquet(f"{work}/outputs/scores"))
        credits_now = latest_by_key(spark.read.parquet(f"{work}/outputs/credits"), ["title_id"], ("version",))
        found = {"scores": corrections(scores_now, rated_movies_from(ratings, basics, min_votes, band_seconds, k, movie_type),
                                       scores_value()),
                 "credits": corrections(credits_now, credits_from(principals, names, band_seconds), credits_value())}
    else:
        found = {"scores": _score_corrections(ratings, basics, min_votes, band_seconds, k, movie_type, allowance),
                 "credits": _credit_corrections(principals, names, band_seconds, allowance)}
    rows = [published(df, f"{out}/{name}" if out else None, ["title_id"], append=True).select(F.lit(name).alias("output"), "*")
            for name, df in found.items()]
    return rows[0].union(rows[1])
