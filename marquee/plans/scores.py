"""Score jobs: ratings meet title records, then the per-title best-scores fold.

    ratings (votes > min_votes) --+
                                  +-- band join on title id --> fold --> movie test
    title records ----------------+

Every job takes the folder holding the archive tables and returns a
DataFrame; `out`, when given, is where the result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import params
from marquee.functions.expressions import is_movie, later_ts
from marquee.operators.band_join import band_join
from marquee.operators.score_fold import fold_scores
from marquee.sources.archive import read_table
from marquee.sources.sinks import published


def check_min_votes(min_votes: int) -> int:
    if min_votes is None or int(min_votes) != min_votes or min_votes < 0:
        raise ValueError(f"min_votes must be a non-negative integer, got {min_votes!r}")
    return int(min_votes)


def qualifying_ratings(ratings: DataFrame, min_votes: int = params.MIN_VOTES) -> DataFrame:
    """Ratings with strictly more votes than `min_votes` (nulls fail)."""
    return ratings.where(F.col("num_votes") > F.lit(check_min_votes(min_votes)))


def positions(side: str, pos: tuple[str, ...] = ("seq",)) -> list[str]:
    """Names of a side's arrival-position columns in joined pairs."""
    return [f"{side}_{c}" for c in pos]


def rating_title_pairs(
    ratings: DataFrame,
    basics: DataFrame,
    min_votes: int = params.MIN_VOTES,
    band_seconds: int | None = params.BAND_SECONDS,
    distinct: bool = True,
    pos: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Each qualifying rating paired with every title record of its title in the band.

    Inputs are archive-shaped (`ts`, `seq`). With `distinct`, redelivered rows
    are dropped before the join, so that Spark can split a title that is hot
    in one bucket among tasks. The fold skips repeated pairs by itself and
    passes `distinct=False`. `pos` names the columns giving each row's arrival
    position (`seq` in the archives, partition and offset for raw topics);
    pairs carry them as `rating_<col>` and `basics_<col>`.
    """
    r = qualifying_ratings(ratings, min_votes).select(
        F.col("title_id").alias("r_title_id"), "average_rating", "num_votes",
        F.col("ts").alias("r_ts"), *[F.col(c).alias(f"rating_{c}") for c in pos],
    )
    b = basics.select(
        "title_id", "primary_title", "original_title", "title_type",
        F.col("ts").alias("b_ts"), *[F.col(c).alias(f"basics_{c}") for c in pos],
    )
    if distinct:
        r, b = r.distinct(), b.distinct()
    # Title records are the smaller side: they are the ones fanned out.
    j = band_join(r, b, [("r_title_id", "title_id")], "r_ts", "b_ts", band_seconds, fan="right")
    cols = [*positions("rating", pos), *positions("basics", pos), "title_id", "primary_title", "original_title",
            "title_type", "average_rating", "num_votes"]
    return j.select(*cols, later_ts(F.col("r_ts"), F.col("b_ts")).alias("ts"))


def _inputs(spark: SparkSession, src_dir: str):
    return read_table(spark, src_dir, "title_ratings"), read_table(spark, src_dir, "title_basics")


def filter_min_votes(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES) -> DataFrame:
    """Rating updates with strictly more votes than the threshold, one per message."""
    ratings = read_table(spark, src_dir, "title_ratings")
    return qualifying_ratings(ratings, min_votes).dropDuplicates(["seq"]).select(
        "seq", "title_id", "average_rating", "num_votes", "ts")


def join_ratings_titles(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                        band_seconds: int = params.BAND_SECONDS) -> DataFrame:
    """Qualifying ratings with the title records sent within the band."""
    ratings, basics = _inputs(spark, src_dir)
    return rating_title_pairs(ratings, basics, min_votes, band_seconds)


def top_scores(ratings: DataFrame, basics: DataFrame, min_votes: int = params.MIN_VOTES,
               band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K) -> DataFrame:
    """The fold's final state per title, every title type."""
    pairs = rating_title_pairs(ratings, basics, min_votes, band_seconds, distinct=False)
    return fold_scores(pairs, "snapshot", k)


def score_changelog(ratings: DataFrame, basics: DataFrame, min_votes: int = params.MIN_VOTES,
                    band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                    movie_type: str = params.MOVIE_TYPE, newest: bool = False) -> DataFrame:
    """Every fold step after which a title passes the movie test, plus deletions.

    Carries `first_title_type`, the type of the set's first entry after the
    step, which explains deletions. With `newest`, only each title's highest
    version is returned, for readers that would ignore the others.
    """
    pairs = rating_title_pairs(ratings, basics, min_votes, band_seconds, distinct=False)
    return fold_scores(pairs, "changelog", k, movie_type, newest=newest)


def top_scores_per_title(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                         band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K) -> DataFrame:
    """Best-scores set per title before the movie test."""
    return top_scores(*_inputs(spark, src_dir), min_votes, band_seconds, k)


def rated_movies_from(ratings: DataFrame, basics: DataFrame, min_votes: int = params.MIN_VOTES,
                      band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                      movie_type: str = params.MOVIE_TYPE) -> DataFrame:
    return top_scores(ratings, basics, min_votes, band_seconds, k).where(is_movie("movies", movie_type))


def rated_movies(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                 band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                 movie_type: str = params.MOVIE_TYPE, out: str | None = None) -> DataFrame:
    """Latest best-scores set of every title that passes the movie test."""
    df = rated_movies_from(*_inputs(spark, src_dir), min_votes, band_seconds, k, movie_type)
    return published(df, out, ["title_id"])


def rated_movies_changelog(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                           band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                           movie_type: str = params.MOVIE_TYPE, out: str | None = None) -> DataFrame:
    """Every version of each movie's best-scores set, with deletion markers."""
    df = score_changelog(*_inputs(spark, src_dir), min_votes, band_seconds, k, movie_type)
    return published(df.drop("first_title_type"), out, ["title_id", "version"], append=True)


def score_fold_steps(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                     band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K) -> DataFrame:
    """A trace row per fold step: mean votes, candidate score, outcome, counters."""
    ratings, basics = _inputs(spark, src_dir)
    pairs = rating_title_pairs(ratings, basics, min_votes, band_seconds, distinct=False)
    return fold_scores(pairs, "steps", k)


def movie_retractions(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                      band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                      movie_type: str = params.MOVIE_TYPE) -> DataFrame:
    """Steps at which a title stops passing the movie test, with the new first entry's type."""
    df = score_changelog(*_inputs(spark, src_dir), min_votes, band_seconds, k, movie_type)
    return df.where("is_deleted").select("title_id", "version", "ts", "first_title_type")


def explode_changelog(changelog: DataFrame) -> DataFrame:
    """One row per retained entry of each live score version, 1-based position."""
    return changelog.where(~F.col("is_deleted")).select(
        "version", "ts", F.posexplode("movies").alias("pos", "m")
    ).select(
        F.col("m.title_id").alias("title_id"), "version", (F.col("pos") + 1).cast("int").alias("position"),
        "ts", F.col("m.primary_title").alias("primary_title"),
        F.col("m.original_title").alias("original_title"), F.col("m.title_type").alias("title_type"),
        F.col("m.calculated_rating").alias("calculated_rating"),
    )


def explode_top_scores(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                       band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                       movie_type: str = params.MOVIE_TYPE) -> DataFrame:
    """The score changelog flattened to one row per retained entry."""
    return explode_changelog(score_changelog(*_inputs(spark, src_dir), min_votes, band_seconds, k, movie_type))


def latest_positions(spark: SparkSession, src_dir: str) -> tuple[int | None, int | None]:
    """Where a new consumer starts: the newest seq of each table right now."""
    ratings, basics = _inputs(spark, src_dir)
    return ratings.agg(F.max("seq")).first()[0], basics.agg(F.max("seq")).first()[0]


def start_from_latest(spark: SparkSession, src_dir: str, rating_start: int | None = None,
                      basics_start: int | None = None, min_votes: int = params.MIN_VOTES,
                      band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                      movie_type: str = params.MOVIE_TYPE) -> DataFrame:
    """Scores of a consumer that starts at given positions: only later messages count.

    `rating_start` and `basics_start` are seq positions; only rows with a
    greater seq are scored. A new consumer takes `latest_positions` at its
    start; a known consumer passes the positions it stopped at (the streaming
    jobs keep them in their checkpoints). `None` starts before the first row.
    The start filter is a seq predicate pushed into the Parquet scan.
    """
    ratings, basics = _inputs(spark, src_dir)
    if rating_start is not None:
        ratings = ratings.where(F.col("seq") > F.lit(int(rating_start)))
    if basics_start is not None:
        basics = basics.where(F.col("seq") > F.lit(int(basics_start)))
    return rated_movies_from(ratings, basics, min_votes, band_seconds, k, movie_type)


# Reference SQL (DuckDB dialect, archive tables as views) for the queries above
# that plain SQL can state; tests compare the Spark jobs with them.
QUALIFYING_RATINGS_SQL = """
SELECT DISTINCT seq, title_id, average_rating, num_votes, ts
FROM title_ratings WHERE num_votes > 500
"""

def rating_title_pairs_sql(
        ratings: str = "SELECT DISTINCT seq, title_id, average_rating, num_votes, ts FROM title_ratings",
        basics: str = "SELECT DISTINCT seq, title_id, primary_title, original_title, title_type, ts FROM title_basics",
) -> str:
    return f"""
SELECT r.seq AS rating_seq, b.seq AS basics_seq, b.title_id, b.primary_title, b.original_title,
       b.title_type, r.average_rating, r.num_votes, greatest(r.ts, b.ts) AS ts
FROM ({ratings}) r JOIN ({basics}) b ON r.title_id = b.title_id AND r.num_votes > 500
 AND b.ts BETWEEN r.ts - INTERVAL 5 MINUTE AND r.ts + INTERVAL 5 MINUTE
"""


RATING_TITLE_PAIRS_SQL = rating_title_pairs_sql()

# The fold as a recursive CTE: one recursion step per pair of a title, in
# (pair time, rating seq, basics seq) order. Entries carry a not-null flag
# before each text field, so sorting puts nulls first and equality treats
# nulls as equal, as the fold does.
_FOLD_ENTRY = "STRUCT(r DOUBLE, pk BOOLEAN, p VARCHAR, ok BOOLEAN, o VARCHAR, tk BOOLEAN, t VARCHAR)"


def fold_steps_cte(ratings: str = "SELECT DISTINCT seq, title_id, average_rating, num_votes, ts FROM title_ratings",
                   basics: str = ("SELECT DISTINCT seq, title_id, primary_title, original_title, title_type, ts "
                                  "FROM title_basics"),
                   pos: tuple[str, ...] = ("seq",)) -> str:
    """The fold's steps over rating and title-record relations whose rows carry
    the arrival-position columns `pos`."""
    order = ", ".join([f"r.{c}" for c in pos] + [f"b.{c}" for c in pos])
    rseq, bseq = (f"r.{pos[-1]}", f"b.{pos[-1]}")
    return f"""
WITH RECURSIVE
r AS (SELECT * FROM ({ratings}) WHERE num_votes > 500 AND average_rating IS NOT NULL),
b AS ({basics}),
s AS (SELECT b.title_id, greatest(r.ts, b.ts) AS ts, {rseq} AS rseq, {bseq} AS bseq, r.num_votes AS v,
             r.average_rating AS rating,
             {{'r': 0.0, 'pk': b.primary_title IS NOT NULL, 'p': coalesce(b.primary_title, ''),
               'ok': b.original_title IS NOT NULL, 'o': coalesce(b.original_title, ''),
               'tk': b.title_type IS NOT NULL, 't': coalesce(b.title_type, '')}} AS meta,
             row_number() OVER (PARTITION BY b.title_id ORDER BY greatest(r.ts, b.ts), {order}) AS i
      FROM r JOIN b ON r.title_id = b.title_id
       AND b.ts BETWEEN r.ts - INTERVAL 5 MINUTE AND r.ts + INTERVAL 5 MINUTE),
f(title_id, i, ts, rseq, bseq, mean_votes, cand, outcome, m, n, s) AS (
  SELECT DISTINCT title_id, 0::BIGINT, NULL::TIMESTAMPTZ, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE,
         NULL::VARCHAR, []::{_FOLD_ENTRY}[], 0::BIGINT, 0::BIGINT FROM s
  UNION ALL
  SELECT f.title_id, x.i, x.ts, x.rseq, x.bseq, x.mean, x.score,
         CASE WHEN len(f.m) < 10 THEN 'added' WHEN x.score > f.m[1].r THEN 'replaced' ELSE 'skipped' END,
         CASE WHEN len(f.m) < 10 THEN list_sort(list_distinct(list_append(f.m, x.e)))
              WHEN x.score > f.m[1].r THEN list_sort(list_distinct(list_append(f.m[2:], x.e)))
              ELSE f.m END,
         CASE WHEN len(f.m) < 10 OR x.score > f.m[1].r THEN f.n + 1 ELSE f.n END,
         CASE WHEN len(f.m) < 10 OR x.score > f.m[1].r THEN f.s + x.v ELSE f.s END
  FROM f JOIN (
    SELECT s.*, ff.title_id AS ftid, ff.i AS fi,
           (ff.s + s.v) // (ff.n + 1) AS mean,
           CAST(s.v // ((ff.s + s.v) // (ff.n + 1)) AS DOUBLE) * s.rating AS score,
           struct_insert(struct_pack(r := CAST(s.v // ((ff.s + s.v) // (ff.n + 1)) AS DOUBLE) * s.rating),
                         pk := s.meta.pk, p := s.meta.p, ok := s.meta.ok, o := s.meta.o, tk := s.meta.tk,
                         t := s.meta.t) AS e
    FROM f ff JOIN s ON s.title_id = ff.title_id AND s.i = ff.i + 1
  ) x ON x.ftid = f.title_id AND x.fi = f.i
),
steps AS (SELECT * FROM f WHERE i > 0),
marked AS (SELECT *, m[1].tk AND m[1].t = 'movie' AS passes,
                  coalesce(lag(m[1].tk AND m[1].t = 'movie') OVER (PARTITION BY title_id ORDER BY i), false) AS passed
           FROM steps)
"""


FOLD_STEPS_CTE = fold_steps_cte()

_MOVIES_OF = ("list_transform(m, lambda e: {'title_id': title_id, 'primary_title': CASE WHEN e.pk THEN e.p END, "
              "'original_title': CASE WHEN e.ok THEN e.o END, 'title_type': CASE WHEN e.tk THEN e.t END, "
              "'calculated_rating': e.r})")

_LAST_STEP = "(SELECT * FROM marked QUALIFY i = max(i) OVER (PARTITION BY title_id))"


def fold_steps_sql(cte: str = FOLD_STEPS_CTE) -> str:
    return cte + """
SELECT title_id, i AS version, ts, rseq AS rating_seq, bseq AS basics_seq, mean_votes, cand AS candidate_rating,
       outcome, n AS total_movies_count, s AS total_voting_sum, CAST(len(m) AS INTEGER) AS set_size
FROM steps
"""


def top_scores_sql(cte: str = FOLD_STEPS_CTE) -> str:
    return cte + f"""
SELECT title_id, {_MOVIES_OF} AS movies, n AS total_movies_count, s AS total_voting_sum
FROM steps QUALIFY i = max(i) OVER (PARTITION BY title_id)
"""


def rated_movies_sql(cte: str = FOLD_STEPS_CTE) -> str:
    return cte + f"""
SELECT title_id, {_MOVIES_OF} AS movies, n AS total_movies_count, s AS total_voting_sum
FROM {_LAST_STEP} WHERE passes
"""


def upserted_scores_sql(cte: str = FOLD_STEPS_CTE) -> str:
    return cte + f"""
SELECT title_id, i AS version, ts, {_MOVIES_OF} AS movies, n AS total_movies_count, s AS total_voting_sum
FROM {_LAST_STEP} WHERE passes
"""


def changelog_body(cte: str = FOLD_STEPS_CTE) -> str:
    """The fold CTE extended with `log`, the score changelog rows."""
    return cte + f""",
log AS (SELECT title_id, i AS version, ts,
        CASE WHEN passes THEN {_MOVIES_OF} END AS movies,
        CASE WHEN passes THEN n END AS total_movies_count, CASE WHEN passes THEN s END AS total_voting_sum,
        NOT passes AS is_deleted
        FROM marked WHERE passes OR passed)
"""


def score_changelog_sql(cte: str = FOLD_STEPS_CTE) -> str:
    return changelog_body(cte) + "SELECT * FROM log"


def retractions_sql(cte: str = FOLD_STEPS_CTE) -> str:
    return cte + """
SELECT title_id, i AS version, ts, CASE WHEN m[1].tk THEN m[1].t END AS first_title_type
FROM marked WHERE passed AND NOT passes
"""


def exploded_scores_sql(cte: str = FOLD_STEPS_CTE) -> str:
    return cte + """
SELECT title_id, i AS version, CAST(pos AS INTEGER) AS position, ts,
       CASE WHEN e.pk THEN e.p END AS primary_title, CASE WHEN e.ok THEN e.o END AS original_title,
       CASE WHEN e.tk THEN e.t END AS title_type, e.r AS calculated_rating
FROM (SELECT title_id, i, ts, unnest(m) AS e, unnest(range(1, len(m) + 1)) AS pos FROM marked WHERE passes)
"""


SCORE_FOLD_STEPS_SQL = fold_steps_sql()
TOP_SCORES_SQL = top_scores_sql()
RATED_MOVIES_SQL = rated_movies_sql()
UPSERTED_SCORES_SQL = upserted_scores_sql()
SCORE_CHANGELOG_SQL = score_changelog_sql()
RETRACTIONS_SQL = retractions_sql()
EXPLODED_SCORES_SQL = exploded_scores_sql()
