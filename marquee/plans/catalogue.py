"""Current catalogue tables and changelog upserts.

A keyed table absorbs batches in any number of steps: each merge is one
`max_by` aggregation over the current table and the batch, so replaying a
batch, or receiving rows late, never moves a key backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import params
from marquee.operators.latest import apply_changelog, live_rows, merge_latest
from marquee.plans.credits import credits_changelog
from marquee.plans.scores import score_changelog
from marquee.sources.archive import read_table

KEYS = {"title_basics": ["title_id"], "title_ratings": ["title_id"], "name_basics": ["name_id"]}
RATING_COLUMNS = ["title_id", "average_rating", "num_votes", "ts", "seq"]
BASICS_COLUMNS = ["title_id", "title_type", "primary_title", "original_title", "is_adult", "start_year",
                  "end_year", "runtime_minutes", "genres", "ts", "seq"]
NAME_COLUMNS = ["name_id", "primary_name", "birth_year", "death_year", "primary_profession",
                "known_for_titles", "ts", "seq"]
COLUMNS = {"title_basics": BASICS_COLUMNS, "title_ratings": RATING_COLUMNS, "name_basics": NAME_COLUMNS}


def merge_into(spark: SparkSession, target: str, batch: DataFrame, merge) -> DataFrame:
    """Merges `batch` into the keyed table stored at `target` with `merge(current, batch)`.

    Each merge writes a new version folder `target/v=<n>`, numbered past every
    folder already there; readers use the highest complete version. Nothing
    is overwritten: earlier versions, and any folder an interrupted merge
    left behind, stay in place for the caller's retention policy.
    """
    current, _ = read_current(spark, target)
    merged = merge(current, batch)
    version = max(_versions(spark, target, complete=False), default=0) + 1
    merged.write.mode("errorifexists").parquet(f"{target}/v={version}")
    return spark.read.parquet(f"{target}/v={version}")


def upsert_latest(spark: SparkSession, target: str | None, batch: DataFrame, table: str) -> DataFrame:
    """Merges `batch` into the current table of `table` stored at `target` (newest (ts, seq) wins)."""
    batch = batch.select(*COLUMNS[table])
    if target is None:
        return merge_latest(None, batch, KEYS[table])
    return merge_into(spark, target, batch, lambda cur, b: merge_latest(cur, b, KEYS[table]))


def _versions(spark: SparkSession, target: str, complete: bool = True) -> list[int]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    out = []
    for st in fs.listStatus(jvm_path):
        name = st.getPath().getName()
        if not name.startswith("v="):
            continue
        if complete and not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        out.append(int(name[2:]))
    return out


def read_current(spark: SparkSession, target: str):
    """The newest complete version of a versioned keyed table, and its number (0 when empty)."""
    versions = _versions(spark, target)
    if not versions:
        return None, 0
    v = max(versions)
    return spark.read.parquet(f"{target}/v={v}"), v


def _latest(spark: SparkSession, src_dir: str, table: str, target: str | None) -> DataFrame:
    return upsert_latest(spark, target, read_table(spark, src_dir, table), table)


def latest_title_basics(spark: SparkSession, src_dir: str, target: str | None = None) -> DataFrame:
    """Current title catalogue: each title's newest record by (ts, seq)."""
    return _latest(spark, src_dir, "title_basics", target)


def latest_ratings(spark: SparkSession, src_dir: str, target: str | None = None) -> DataFrame:
    """Current ratings: each title's newest rating by (ts, seq)."""
    return _latest(spark, src_dir, "title_ratings", target)


def latest_name_basics(spark: SparkSession, src_dir: str, target: str | None = None) -> DataFrame:
    """Current person catalogue: each person's newest record by (ts, seq)."""
    return _latest(spark, src_dir, "name_basics", target)


def upsert_scores(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Applies score changelog rows; deletions stay as tombstones in the keyed state."""
    cols = ["title_id", "version", "ts", "movies", "total_movies_count", "total_voting_sum", "is_deleted"]
    return apply_changelog(current, changes.select(*cols), ["title_id"])


def upsert_rated_movies(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                        band_seconds: int = params.BAND_SECONDS, k: int = params.TOP_K,
                        movie_type: str = params.MOVIE_TYPE, target: str | None = None) -> DataFrame:
    """Score changelog merged into a table keyed by title; deletions remove titles.

    With `target`, the changelog is merged into the keyed table stored there
    (deletions kept as tombstones so lower versions cannot bring a title
    back); the live rows are returned. Within a batch only a title's highest
    version counts, so the others never reach the merge: a title with very
    many versions would fill the memory of one task.
    """
    log = score_changelog(read_table(spark, src_dir, "title_ratings"),
                          read_table(spark, src_dir, "title_basics"), min_votes, band_seconds, k, movie_type, newest=True)
    if target is None:
        return live_rows(upsert_scores(None, log))
    return live_rows(merge_into(spark, target, log.drop("first_title_type"), upsert_scores))


def upsert_credits(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    cols = ["title_id", "version", "ts", "principal_primary_names"]
    return apply_changelog(current, changes.select(*cols), ["title_id"])


def upsert_credits_per_title(spark: SparkSession, src_dir: str, band_seconds: int = params.BAND_SECONDS,
                             target: str | None = None) -> DataFrame:
    """Credits changelog merged into a table keyed by title, newest version per title.

    With `target`, the changelog is merged into the keyed table stored there.
    """
    log = credits_changelog(read_table(spark, src_dir, "title_principals"),
                            read_table(spark, src_dir, "name_basics"), band_seconds)
    if target is None:
        return upsert_credits(None, log)
    return merge_into(spark, target, log, upsert_credits)




# Reference SQL (DuckDB dialect, archive tables as views); tests compare the
# Spark jobs with them.
def _newest_sql(table: str) -> str:
    cols = ", ".join(COLUMNS[table])
    key = KEYS[table][0]
    return f"""SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ts DESC, seq DESC) AS rn FROM {table})
WHERE rn = 1"""


NEWEST_TITLE_RECORD_SQL = _newest_sql("title_basics")
NEWEST_RATING_SQL = _newest_sql("title_ratings")
NEWEST_PERSON_RECORD_SQL = _newest_sql("name_basics")
