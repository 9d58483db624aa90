"""Feed audits: redeliveries, late rows, unmatched ratings and the global running mean."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import params
from marquee.operators.band_join import BUCKET, band_join
from marquee.operators.prefix_scan import running_max_before, running_mean
from marquee.plans.scores import qualifying_ratings
from marquee.sources.archive import TABLES, read_table
from marquee.sources.sinks import published

SCORED_TABLES = ("title_ratings", "title_basics", "title_principals", "name_basics")


def redelivery_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct messages, redeliveries and conflicting seqs of one archive table.

    Rows are first reduced to distinct full rows with their multiplicity
    (partial aggregation before the shuffle), then grouped by seq.
    """
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    per_seq = per_row.groupBy("seq").agg(F.sum("_n").alias("_rows"), F.count("*").alias("_variants"))
    return per_seq.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count("*").cast("long").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("_variants") > 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("conflicting"),
    ).select("table_name", "row_count", "messages",
             (F.col("row_count") - F.col("messages")).alias("redelivered"), "conflicting")


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per seq; the copy kept is the smallest full row, so conflicting seqs resolve deterministically."""
    return df.groupBy("seq").agg(F.min(F.struct(*df.columns)).alias("_r")).select("_r.*")


def redelivery_audit(spark: SparkSession, src_dir: str, out: str | None = None) -> DataFrame:
    """Redelivery counts per archive table; with `out`, also writes each table once per seq."""
    parts = []
    for t in TABLES:
        df = read_table(spark, src_dir, t)
        parts.append(redelivery_counts(df, t))
        if out is not None:
            distinct_messages(df).write.mode("errorifexists").parquet(f"{out}/{t}")
    return reduce(DataFrame.unionByName, parts)


def is_late(allowance_seconds: int = params.LATENESS_SECONDS) -> Column:
    """Whether a row's ts is more than the allowance before `max_prior_ts`."""
    late = F.col("ts") < F.col("max_prior_ts") - F.expr(f"INTERVAL {int(allowance_seconds)} SECONDS")
    return F.coalesce(late, F.lit(False))


def late_rows_of(df: DataFrame, table_name: str, allowance_seconds: int = params.LATENESS_SECONDS) -> DataFrame:
    """Rows whose ts is more than the allowance before the newest ts of lower seqs."""
    scanned = running_max_before(df.select(F.lit(table_name).alias("table_name"), "seq", "ts"), ["seq"], "ts", "max_prior_ts")
    return scanned.where(is_late(allowance_seconds)).distinct()


def late_rows(spark: SparkSession, src_dir: str, allowance_seconds: int = params.LATENESS_SECONDS) -> DataFrame:
    """Input rows a stream run drops as too late, per scored table.

    The four tables' (seq, ts) columns go through one scan, each table its own
    sequence. A redelivered row changes no maximum that makes a row late, so
    only late rows are reduced to distinct ones.
    """
    msgs = reduce(DataFrame.unionByName, [
        read_table(spark, src_dir, t).select(F.lit(t).alias("table_name"), "seq", "ts") for t in SCORED_TABLES])
    scanned = running_max_before(msgs, ["seq"], "ts", "max_prior_ts", group="table_name")
    return scanned.where(is_late(allowance_seconds)).distinct()


def unmatched_ratings(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES,
                      band_seconds: int = params.BAND_SECONDS, out: str | None = None) -> DataFrame:
    """Qualifying ratings with no title record in the band, flagged when the title exists at all."""
    ratings = qualifying_ratings(read_table(spark, src_dir, "title_ratings"), min_votes)
    basics = read_table(spark, src_dir, "title_basics")
    r = ratings.select("seq", "title_id", "num_votes", "ts")
    b = basics.select(F.col("title_id").alias("b_title_id"), F.col("ts").alias("b_ts"))
    lonely = band_join(r, b, [("title_id", "b_title_id")], "ts", "b_ts", band_seconds, how="left_anti")
    lonely = lonely.distinct().drop(BUCKET)
    known = basics.select(F.col("title_id").alias("k_title_id")).distinct()
    df = lonely.join(known, F.col("title_id") == F.col("k_title_id"), "left").select(
        "seq", "title_id", "num_votes", "ts", F.col("k_title_id").isNotNull().alias("has_title"))
    return published(df, out, ["seq"])


def running_mean_votes_global(spark: SparkSession, src_dir: str) -> DataFrame:
    """Real running mean of votes across all titles, one value per rating update in (ts, seq) order."""
    ratings = read_table(spark, src_dir, "title_ratings").where(F.col("num_votes").isNotNull())
    msgs = ratings.select("seq", "title_id", "num_votes", "ts").distinct()
    return running_mean(msgs, ["ts", "seq"], "num_votes", "running_mean").select(
        "seq", "title_id", "num_votes", "ts", "running_mean")


# Reference SQL (DuckDB dialect, archive tables as views); tests compare the
# Spark jobs with them.
REDELIVERY_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT seq) AS messages,
       count(*) - count(DISTINCT seq) AS redelivered,
       (SELECT count(*) FROM (SELECT seq FROM (SELECT DISTINCT * FROM {t}) GROUP BY seq HAVING count(*) > 1))
         AS conflicting
FROM {t}"""
    for t in TABLES
)

LATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, seq, ts, max_prior_ts FROM (
  SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM (SELECT DISTINCT seq, ts FROM {t}))
WHERE ts < max_prior_ts - INTERVAL 10 MINUTE"""
    for t in SCORED_TABLES
)

UNMATCHED_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT seq, title_id, num_votes, ts FROM title_ratings WHERE num_votes > 500)
SELECT r.seq, r.title_id, r.num_votes, r.ts,
       EXISTS (SELECT 1 FROM title_basics b WHERE b.title_id = r.title_id) AS has_title
FROM r WHERE NOT EXISTS (
  SELECT 1 FROM title_basics b WHERE b.title_id = r.title_id
   AND b.ts BETWEEN r.ts - INTERVAL 5 MINUTE AND r.ts + INTERVAL 5 MINUTE)
"""

GLOBAL_RUNNING_MEAN_SQL = """
WITH r AS (SELECT DISTINCT seq, title_id, num_votes, ts FROM title_ratings WHERE num_votes IS NOT NULL)
SELECT seq, title_id, num_votes, ts,
       CAST(sum(num_votes) OVER w AS DOUBLE) / CAST(count(*) OVER w AS DOUBLE) AS running_mean
FROM r WINDOW w AS (ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def admitted_sql(table: str, columns: str, allowance_seconds: int = params.LATENESS_SECONDS) -> str:
    """Distinct rows of an archive table that the late-row rule admits."""
    return f"""
SELECT {columns} FROM (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _max_prior
  FROM (SELECT DISTINCT * FROM {table}))
WHERE _max_prior IS NULL OR ts >= _max_prior - INTERVAL {int(allowance_seconds)} SECOND
"""
