"""Cross-title leaderboard: the k best movies by votes relative to the mean, times rating.

A title's current rating and record are its newest rows by (ts, seq). The
mean of votes over qualifying movies is a scalar subquery (one aggregate
value, broadcast as a literal), and the top k is a `TakeOrderedAndProject`:
each partition keeps its own k best and only those are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import params
from marquee.functions.expressions import title_variants as variants_of
from marquee.operators.latest import latest_by_key
from marquee.plans.credits import names_per_title
from marquee.plans.scores import check_min_votes, rating_title_pairs
from marquee.sources.archive import read_table
from marquee.sources.sinks import published

LEADERBOARD_COLUMNS = ["rank", "title_id", "primary_title", "original_title", "average_rating",
                       "num_votes", "score"]


def current_records(basics: DataFrame) -> DataFrame:
    """Each title's newest record."""
    return latest_by_key(basics, ["title_id"])


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each title's newest rating."""
    return latest_by_key(ratings.select("title_id", "average_rating", "num_votes", "ts", "seq"), ["title_id"])


def with_scores(kept: DataFrame) -> DataFrame:
    """Scores kept titles by their votes against the mean, times their rating."""
    mean = kept.agg(F.avg(F.col("num_votes").cast("double"))).scalar()
    return kept.withColumn("score", F.col("num_votes").cast("double") / mean * F.col("average_rating"))


def rank_by_score(kept: DataFrame, k: int) -> DataFrame:
    """Scores kept titles and returns ranks 1..k."""
    top = with_scores(kept).orderBy(F.col("score").desc(), F.col("title_id").asc()).limit(int(k))
    # At most k rows remain, so this ranking window is bounded by k.
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("title_id").asc()))
    return top.select(rank.cast("int").alias("rank"), *LEADERBOARD_COLUMNS[1:])


def qualifying_movies(ratings: DataFrame, basics: DataFrame, min_votes: int = params.MIN_VOTES,
                      movie_type: str = params.MOVIE_TYPE) -> DataFrame:
    """Movies by their current record whose current rating has enough votes."""
    # Only the columns the leaderboard reads enter the newest-row aggregate,
    # so the scan reads just those.
    basics = basics.select("title_id", "title_type", "primary_title", "original_title", "ts", "seq")
    rec = current_records(basics).where(F.col("title_type") == F.lit(movie_type)).select(
        "title_id", "primary_title", "original_title")
    rat = current_ratings(ratings).where(
        (F.col("num_votes") > F.lit(check_min_votes(min_votes))) & F.col("average_rating").isNotNull()
    ).select("title_id", "average_rating", "num_votes")
    return rat.join(rec, "title_id")


def top_movies_from(ratings: DataFrame, basics: DataFrame, k: int = params.TOP_K,
                    min_votes: int = params.MIN_VOTES, movie_type: str = params.MOVIE_TYPE) -> DataFrame:
    return rank_by_score(qualifying_movies(ratings, basics, min_votes, movie_type), k)


def top_movies(spark: SparkSession, src_dir: str, k: int = params.TOP_K,
               min_votes: int = params.MIN_VOTES, movie_type: str = params.MOVIE_TYPE,
               out: str | None = None) -> DataFrame:
    """The k best movies overall, by current rating and current record."""
    df = top_movies_from(read_table(spark, src_dir, "title_ratings"),
                         read_table(spark, src_dir, "title_basics"), k, min_votes, movie_type)
    return published(df, out, ["rank"])


def top_movies_banded(spark: SparkSession, src_dir: str, k: int = params.TOP_K,
                      min_votes: int = params.MIN_VOTES, band_seconds: int = params.BAND_SECONDS,
                      movie_type: str = params.MOVIE_TYPE, out: str | None = None) -> DataFrame:
    """The k best movies, using only ratings that met a title record within the band."""
    pairs = rating_title_pairs(read_table(spark, src_dir, "title_ratings"),
                               read_table(spark, src_dir, "title_basics"), min_votes, band_seconds,
                               distinct=False)
    current = latest_by_key(pairs, ["title_id"], ("ts", "rating_seq", "basics_seq"))
    kept = current.where(F.col("average_rating").isNotNull() & (F.col("title_type") == F.lit(movie_type)))
    df = rank_by_score(kept.select("title_id", "primary_title", "original_title", "average_rating",
                                   "num_votes"), k)
    return published(df, out, ["rank"])


def top_movies_with_people(spark: SparkSession, src_dir: str, k: int = params.TOP_K,
                           min_votes: int = params.MIN_VOTES, movie_type: str = params.MOVIE_TYPE,
                           out: str | None = None) -> DataFrame:
    """The leaderboard with title variants and the current names of credited people.

    The leaderboard has at most k rows, so it is broadcast and cuts the
    credits down to its titles before they meet the person catalogue.
    Leaderboard titles without named credits are dropped.
    """
    top = top_movies_from(read_table(spark, src_dir, "title_ratings"),
                          read_table(spark, src_dir, "title_basics"), k, min_votes, movie_type)
    top = top.select("rank", "title_id", "score",
                     variants_of("primary_title", "original_title").alias("titles"))
    credits = read_table(spark, src_dir, "title_principals").select("title_id", "name_id")
    credits = credits.join(F.broadcast(top.select("title_id")), "title_id", "left_semi")
    names = latest_by_key(read_table(spark, src_dir, "name_basics").select("name_id", "primary_name", "ts", "seq"),
                          ["name_id"]).select("name_id", "primary_name")
    people = names_per_title(credits.join(names, "name_id"))
    df = top.join(people, "title_id").select(
        "rank", "title_id", "score", "titles", F.col("principal_primary_names").alias("people"))
    return published(df, out, ["rank"])


def title_variants(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distinct spellings (primary and original) of each title's current record."""
    rec = current_records(read_table(spark, src_dir, "title_basics").select(
        "title_id", "primary_title", "original_title", "ts", "seq"))
    return rec.select("title_id", variants_of().alias("titles"))


def join_ratings_titles_static(spark: SparkSession, src_dir: str,
                               min_votes: int = params.MIN_VOTES) -> DataFrame:
    """Each qualifying rating with its title's current record, ignoring time.

    Redelivered ratings collapse first, spread by all their columns. The
    current catalogue has one row per title and is the side that the join
    keeps in memory; ratings stream past it, however many a title has.
    """
    rec = current_records(read_table(spark, src_dir, "title_basics").select(
        "title_id", "primary_title", "original_title", "title_type", "ts", "seq")).drop("ts", "seq")
    rat = read_table(spark, src_dir, "title_ratings").where(
        F.col("num_votes") > F.lit(check_min_votes(min_votes)))
    rat = rat.select("seq", "title_id", "average_rating", "num_votes", "ts").distinct()
    return rat.join(rec.hint("shuffle_hash"), "title_id").select(
        F.col("seq").alias("rating_seq"), "title_id", "primary_title", "original_title",
        "title_type", "average_rating", "num_votes", "ts")


# Reference SQL (DuckDB dialect, archive tables as views); tests compare the
# Spark jobs with them.
NEWEST_ROWS_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ts DESC, seq DESC) AS rn
  FROM {table}) WHERE rn = 1)"""

_SCORED = """scored AS (SELECT *, CAST(num_votes AS DOUBLE) / (SELECT avg(CAST(num_votes AS DOUBLE)) FROM kept)
                     * average_rating AS score FROM kept)"""

_TOP = """SELECT CAST(row_number() OVER (ORDER BY score DESC, title_id) AS INTEGER) AS rank, title_id,
       primary_title, original_title, average_rating, num_votes, score
FROM scored ORDER BY score DESC, title_id LIMIT 10"""

SCORED_MOVIES_SQL = f"""cr AS {NEWEST_ROWS_SQL.format(key="title_id", table="title_ratings")},
     cb AS {NEWEST_ROWS_SQL.format(key="title_id", table="title_basics")},
kept AS (SELECT cr.title_id, cb.primary_title, cb.original_title, cr.average_rating, cr.num_votes
         FROM cr JOIN cb ON cr.title_id = cb.title_id
         WHERE cr.num_votes > 500 AND cr.average_rating IS NOT NULL AND cb.title_type = 'movie'),
{_SCORED}"""

TOP_MOVIES_SQL = f"""
WITH {SCORED_MOVIES_SQL}
{_TOP}
"""

TOP_MOVIES_BANDED_SQL = f"""
WITH r AS (SELECT DISTINCT seq, title_id, average_rating, num_votes, ts FROM title_ratings WHERE num_votes > 500),
     b AS (SELECT DISTINCT seq, title_id, primary_title, original_title, title_type, ts FROM title_basics),
pairs AS (SELECT b.title_id, b.primary_title, b.original_title, b.title_type, r.average_rating, r.num_votes,
                 greatest(r.ts, b.ts) AS ts, r.seq AS rseq, b.seq AS bseq
          FROM r JOIN b ON r.title_id = b.title_id
           AND b.ts BETWEEN r.ts - INTERVAL 5 MINUTE AND r.ts + INTERVAL 5 MINUTE),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY ts DESC, rseq DESC, bseq DESC) AS rn
        FROM pairs) WHERE rn = 1),
kept AS (SELECT title_id, primary_title, original_title, average_rating, num_votes FROM cur
         WHERE average_rating IS NOT NULL AND title_type = 'movie'),
{_SCORED}
{_TOP}
"""

TOP_MOVIES_WITH_PEOPLE_SQL = f"""
WITH top AS ({TOP_MOVIES_SQL}),
cn AS {NEWEST_ROWS_SQL.format(key="name_id", table="name_basics")},
people AS (SELECT p.title_id, list_sort(list(DISTINCT cn.primary_name)) AS people
           FROM title_principals p JOIN cn ON p.name_id = cn.name_id
           WHERE cn.primary_name IS NOT NULL GROUP BY p.title_id)
SELECT top.rank, top.title_id, top.score,
       list_sort(list_distinct([top.primary_title, top.original_title])) AS titles, people.people
FROM top JOIN people ON top.title_id = people.title_id
"""

TITLE_VARIANTS_SQL = f"""
SELECT title_id, list_sort(list_distinct([primary_title, original_title])) AS titles
FROM {NEWEST_ROWS_SQL.format(key="title_id", table="title_basics")}
"""

STATIC_RATING_TITLES_SQL = f"""
WITH cb AS {NEWEST_ROWS_SQL.format(key="title_id", table="title_basics")},
r AS (SELECT DISTINCT seq, title_id, average_rating, num_votes, ts FROM title_ratings WHERE num_votes > 500)
SELECT r.seq AS rating_seq, r.title_id, cb.primary_title, cb.original_title, cb.title_type,
       r.average_rating, r.num_votes, r.ts
FROM r JOIN cb ON r.title_id = cb.title_id
"""
