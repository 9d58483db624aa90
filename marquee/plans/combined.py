"""Combined job: score versions meet credits versions of the same title.

    score changelog --explode entries--+
                                       +-- band join on title id --> (title, variants, people)
    credits changelog -----------------+

Both changelogs are computed from the archive tables inside the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import params
from marquee.functions.expressions import later_ts, title_variants
from marquee.operators.band_join import band_join
from marquee.plans.credits import CREDITS_CHANGELOG_SQL, credits_changelog
from marquee.plans.scores import FOLD_STEPS_CTE, explode_changelog, score_changelog
from marquee.sources.archive import read_table
from marquee.sources.sinks import published


def score_entries(score_log: DataFrame) -> DataFrame:
    """Entries of live score versions, with their title variants."""
    return explode_changelog(score_log).select(
        "title_id", F.col("version").alias("movie_version"), F.col("ts").alias("a_ts"),
        title_variants().alias("titles"),
    )


def _credit_versions(credits_log: DataFrame) -> DataFrame:
    return credits_log.select(
        F.col("title_id").alias("c_title_id"), F.col("version").alias("credits_version"),
        F.col("ts").alias("c_ts"), F.col("principal_primary_names").alias("people"),
    )


def combine_changelogs(score_log: DataFrame, credits_log: DataFrame,
                       band_seconds: int = params.BAND_SECONDS) -> DataFrame:
    """Every pairing of a live score entry with a credits version in the band.

    Entries of one score version with equal variants give equal rows; all are
    kept, as each entry is its own message downstream.
    """
    entries = score_entries(score_log)
    j = band_join(entries, _credit_versions(credits_log), [("title_id", "c_title_id")],
                  "a_ts", "c_ts", band_seconds, fan="right")
    return j.select(
        "title_id", "movie_version", "credits_version",
        later_ts(F.col("a_ts"), F.col("c_ts")).alias("ts"), "titles", "people",
    )


def combine_snapshot(score_log: DataFrame, credits_log: DataFrame,
                     band_seconds: int = params.BAND_SECONDS) -> DataFrame:
    """One row per (title, variants): people of the newest credits version paired.

    Entries are first reduced to the newest score version per (title,
    variants, time), which is all the snapshot needs; a score version's ten
    entries usually share their variants, so this shrinks the join input by
    up to ten times before the shuffle.
    """
    entries = (
        score_entries(score_log)
        .groupBy("title_id", "titles", "a_ts")
        .agg(F.max("movie_version").alias("movie_version"))
    )
    j = band_join(entries, _credit_versions(credits_log), [("title_id", "c_title_id")],
                  "a_ts", "c_ts", band_seconds, fan="right")
    return (
        j.groupBy("title_id", "titles")
        .agg(F.max_by("people", F.struct("credits_version", "movie_version")).alias("people"))
    )


def _logs(spark: SparkSession, src_dir: str, min_votes: int, band_seconds: int, k: int, movie_type: str):
    ratings = read_table(spark, src_dir, "title_ratings")
    basics = read_table(spark, src_dir, "title_basics")
    principals = read_table(spark, src_dir, "title_principals")
    names = read_table(spark, src_dir, "name_basics")
    return (score_changelog(ratings, basics, min_votes, band_seconds, k, movie_type),
            credits_changelog(principals, names, band_seconds))


def movies_with_people(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                       band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                       movie_type: str = params.MOVIE_TYPE, out: str | None = None) -> DataFrame:
    """Title variants and credited names of every movie with credits near a score version."""
    s, c = _logs(spark, src_dir, min_votes, band_seconds, k, movie_type)
    return published(combine_snapshot(s, c, band_seconds), out, ["title_id"])


def movies_with_people_changelog(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                                 band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                                 movie_type: str = params.MOVIE_TYPE, out: str | None = None) -> DataFrame:
    """Every pairing of a movie's score-version entry with a nearby credits version."""
    s, c = _logs(spark, src_dir, min_votes, band_seconds, k, movie_type)
    return published(combine_changelogs(s, c, band_seconds), out, ["title_id"], append=True)


# Reference SQL (DuckDB dialect, archive tables as views): the score fold's
# recursive CTE, the credits changelog, and the band join of the two.
def combined_sql(select: str, score_cte: str = FOLD_STEPS_CTE, credits_log: str = CREDITS_CHANGELOG_SQL) -> str:
    """The score fold CTE and a credits changelog, band-joined into `j`, then `select`."""
    return score_cte + f""",
cv AS ({credits_log}),
a AS (SELECT title_id, i AS movie_version, ts AS a_ts, unnest(m) AS e FROM marked WHERE passes),
j AS (SELECT a.title_id, a.movie_version, c.version AS credits_version, greatest(a.a_ts, c.ts) AS ts,
             list_sort(list_distinct([CASE WHEN e.pk THEN e.p END, CASE WHEN e.ok THEN e.o END])) AS titles,
             c.principal_primary_names AS people
      FROM a JOIN cv c ON c.title_id = a.title_id
       AND c.ts BETWEEN a.a_ts - INTERVAL 5 MINUTE AND a.a_ts + INTERVAL 5 MINUTE)
{select}"""


CHANGELOG_PAIRS = "SELECT title_id, movie_version, credits_version, ts, titles, people FROM j"
SNAPSHOT_PAIRS = ("SELECT title_id, titles, arg_max(people, (credits_version, movie_version)) AS people "
                  "FROM j GROUP BY title_id, titles")
COMBINED_CHANGELOG_SQL = combined_sql(CHANGELOG_PAIRS)
COMBINED_SNAPSHOT_SQL = combined_sql(SNAPSHOT_PAIRS)
