"""Credits jobs: each credit is resolved to person records, names are collected per title.

    credits ----+
                +-- band join on person id --> distinct names per title
    persons ----+
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import params
from marquee.functions.expressions import later_ts
from marquee.operators.band_join import BUCKET, band_join
from marquee.operators.latest import latest_by_key
from marquee.sources.archive import read_table
from marquee.sources.sinks import published

# Credits of one title within such a slice of time are ordered in one task.
SLICE_SECONDS = 6 * 3600


def person_credit_pairs(principals: DataFrame, names: DataFrame,
                        band_seconds: int | None = params.BAND_SECONDS,
                        distinct: bool = True, pos: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Each credit paired with every person record of its person id in the band.

    `pos` names the arrival-position columns (`seq` in the archives); pairs
    carry them as `principal_<col>` and `name_<col>`. With `distinct`,
    redelivered rows are dropped before the join, so that Spark can split a
    person who is hot in one bucket among tasks.
    """
    p = principals.select(
        "title_id", F.col("name_id").alias("p_name_id"), "job",
        F.col("ts").alias("p_ts"), *[F.col(c).alias(f"principal_{c}") for c in pos],
    )
    n = names.select("name_id", "primary_name", F.col("ts").alias("n_ts"),
                     *[F.col(c).alias(f"name_{c}") for c in pos])
    if distinct:
        p, n = p.distinct(), n.distinct()
    # Person records are fewer than credits: fan them out.
    j = band_join(p, n, [("p_name_id", "name_id")], "p_ts", "n_ts", band_seconds, fan="right")
    cols = [*[f"principal_{c}" for c in pos], *[f"name_{c}" for c in pos], "title_id", "name_id", "job",
            "primary_name"]
    return j.select(*cols, later_ts(F.col("p_ts"), F.col("n_ts")).alias("ts"))


def _inputs(spark: SparkSession, src_dir: str):
    return read_table(spark, src_dir, "title_principals"), read_table(spark, src_dir, "name_basics")


def join_principals_names(spark: SparkSession, src_dir: str,
                          band_seconds: int = params.BAND_SECONDS) -> DataFrame:
    """Credits resolved to person records sent within the band; unmatched credits vanish."""
    return person_credit_pairs(*_inputs(spark, src_dir), band_seconds)


def names_per_title(pairs: DataFrame, **parts: Column) -> DataFrame:
    """Distinct exact names per title, sorted by code point (namesakes collapse).

    `collect_set` aggregates partially before the shuffle, so a title with
    many credits ships one set per map task. Each of `parts` is a condition
    on pairs and gives a column with the names of those that meet it.
    """
    return (
        pairs.where(F.col("primary_name").isNotNull())
        .groupBy("title_id")
        .agg(F.array_sort(F.collect_set("primary_name")).alias("principal_primary_names"),
             *[F.array_sort(F.collect_set(F.when(met, F.col("primary_name")))).alias(name) for name, met in parts.items()])
    )


def credits_from(principals: DataFrame, names: DataFrame,
                 band_seconds: int = params.BAND_SECONDS) -> DataFrame:
    return names_per_title(person_credit_pairs(principals, names, band_seconds, distinct=False))


def credits_per_title(spark: SparkSession, src_dir: str, band_seconds: int = params.BAND_SECONDS,
                      out: str | None = None) -> DataFrame:
    """Distinct names of the people credited on each title, resolved within the band."""
    return published(credits_from(*_inputs(spark, src_dir), band_seconds), out, ["title_id"])


def credits_changelog_from(pairs: DataFrame, order: tuple[str, ...] = ("principal_seq", "name_seq"),
                           known: DataFrame | None = None) -> DataFrame:
    """One version per resolved credit: the running set of names so far.

    Pairs are ordered per title by (pair time, credit seq, person seq), within
    slices of time. Each slice starts from the names and the number of versions
    of those before it, so a title with very many credits is spread over tasks.
    `known` has the newest versions that went before all pairs, one per title.
    """
    named = pairs.where(F.col("primary_name").isNotNull()).select(
        F.struct("title_id").alias("title"), F.floor(F.unix_micros("ts") / F.lit(SLICE_SECONDS * 1_000_000)).alias("slice"),
        "ts", *order, "primary_name")
    before = Window.partitionBy("title").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counted = named.groupBy("title", "slice").agg(F.count("*").alias("versions"), F.collect_set("primary_name").alias("names"))
    if known is not None:
        # Without a slice they are sorted before all others.
        counted = counted.unionByName(known.select(
            F.struct("title_id").alias("title"), F.lit(None).cast("long").alias("slice"), F.col("version").alias("versions"),
            F.col("principal_primary_names").alias("names")))
    carried = (counted.select("title", "slice", F.coalesce(F.sum("versions").over(before), F.lit(0)).alias("earlier"),
                       F.array_distinct(F.flatten(F.collect_list("names").over(before))).alias("known")))
    w = Window.partitionBy("title", "slice").orderBy("ts", *order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = named.select("*", F.row_number().over(w).alias("place"), F.collect_set("primary_name").over(running).alias("new"))
    return versions.join(carried, ["title", "slice"]).select(
        "title.title_id",
        (F.col("earlier") + F.col("place")).alias("version"),
        "ts",
        F.array_sort(F.array_union("known", "new")).alias("principal_primary_names"),
    )


def credits_changelog(principals: DataFrame, names: DataFrame,
                      band_seconds: int = params.BAND_SECONDS) -> DataFrame:
    return credits_changelog_from(person_credit_pairs(principals, names, band_seconds))


def credits_per_title_changelog(spark: SparkSession, src_dir: str, band_seconds: int = params.BAND_SECONDS,
                                out: str | None = None) -> DataFrame:
    """Every version of each title's growing set of credited names."""
    df = credits_changelog(*_inputs(spark, src_dir), band_seconds)
    return published(df, out, ["title_id", "version"], append=True)


def current_names(names: DataFrame) -> DataFrame:
    """The person catalogue: each person's newest record by (ts, seq)."""
    return latest_by_key(names.select("name_id", "primary_name", "ts", "seq"), ["name_id"])


def names_per_title_static_from(principals: DataFrame, names: DataFrame) -> DataFrame:
    cur = current_names(names).select("name_id", "primary_name")
    p = principals.select("title_id", "name_id")
    return names_per_title(p.join(cur, "name_id"))


def names_per_title_static(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distinct current names of the people credited on each title, ignoring time."""
    return names_per_title_static_from(*_inputs(spark, src_dir))


def unmatched_credits(spark: SparkSession, src_dir: str, band_seconds: int = params.BAND_SECONDS,
                      out: str | None = None) -> DataFrame:
    """Credits with no person record in the band, flagged when the person exists at all."""
    principals, names = _inputs(spark, src_dir)
    p = principals.select("seq", "title_id", "name_id", "ts")
    n = names.select(F.col("name_id").alias("n_name_id"), F.col("ts").alias("n_ts"))
    lonely = band_join(p, n, [("name_id", "n_name_id")], "ts", "n_ts", band_seconds, how="left_anti")
    # Redelivered credits are exact copies: collapse them inside the join's
    # (person, bucket) partitions.
    lonely = lonely.distinct().drop(BUCKET)
    known = names.select(F.col("name_id").alias("k_name_id")).distinct()
    df = (
        lonely
        .join(known, F.col("name_id") == F.col("k_name_id"), "left")
        .select("seq", "title_id", "name_id", "ts", F.col("k_name_id").isNotNull().alias("has_person"))
    )
    return published(df, out, ["seq"])


# Reference SQL (DuckDB dialect, archive tables as views); tests compare the
# Spark jobs with them.
def person_pairs_sql(principals: str = "SELECT DISTINCT seq, title_id, name_id, job, ts FROM title_principals",
                     names: str = "SELECT DISTINCT seq, name_id, primary_name, ts FROM name_basics",
                     pos: tuple[str, ...] = ("seq",)) -> str:
    """Credit/person pairs in the band over two relations carrying the position columns `pos`."""
    cols = ", ".join([f"p.{c} AS principal_{c}" for c in pos] + [f"n.{c} AS name_{c}" for c in pos])
    return f"""
SELECT {cols}, p.title_id, p.name_id, p.job, n.primary_name, greatest(p.ts, n.ts) AS ts
FROM ({principals}) p JOIN ({names}) n ON p.name_id = n.name_id
 AND n.ts BETWEEN p.ts - INTERVAL 5 MINUTE AND p.ts + INTERVAL 5 MINUTE
"""


def names_per_title_sql(pairs: str) -> str:
    return f"""
SELECT title_id, list_sort(list(DISTINCT primary_name)) AS principal_primary_names
FROM ({pairs}) WHERE primary_name IS NOT NULL GROUP BY title_id
"""


def credits_changelog_sql(pairs: str, pos: tuple[str, ...] = ("seq",)) -> str:
    order = ", ".join([f"principal_{c}" for c in pos] + [f"name_{c}" for c in pos])
    return f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY ts, {order}) AS version
           FROM ({pairs}) WHERE primary_name IS NOT NULL)
SELECT a.title_id, a.version, a.ts, list_sort(list(DISTINCT b.primary_name)) AS principal_primary_names
FROM v a JOIN v b ON a.title_id = b.title_id AND b.version <= a.version
GROUP BY a.title_id, a.version, a.ts
"""


PERSON_CREDIT_PAIRS_SQL = person_pairs_sql()
NAMES_PER_TITLE_SQL = names_per_title_sql(PERSON_CREDIT_PAIRS_SQL)
CREDITS_CHANGELOG_SQL = credits_changelog_sql(PERSON_CREDIT_PAIRS_SQL)

NEWEST_CREDITS_VERSION_SQL = f"""
WITH log AS ({CREDITS_CHANGELOG_SQL})
SELECT title_id, max(version) AS version, arg_max(ts, version) AS ts,
       arg_max(principal_primary_names, version) AS principal_primary_names
FROM log GROUP BY title_id
"""

CURRENT_NAMES_PER_TITLE_SQL = """
WITH cur AS (SELECT name_id, primary_name FROM (
    SELECT *, row_number() OVER (PARTITION BY name_id ORDER BY ts DESC, seq DESC) AS rn FROM name_basics)
  WHERE rn = 1)
SELECT p.title_id, list_sort(list(DISTINCT cur.primary_name)) AS principal_primary_names
FROM title_principals p JOIN cur ON p.name_id = cur.name_id
WHERE cur.primary_name IS NOT NULL GROUP BY p.title_id
"""

UNMATCHED_CREDITS_SQL = """
WITH p AS (SELECT DISTINCT seq, title_id, name_id, ts FROM title_principals)
SELECT p.seq, p.title_id, p.name_id, p.ts,
       EXISTS (SELECT 1 FROM name_basics n WHERE n.name_id = p.name_id) AS has_person
FROM p WHERE NOT EXISTS (
  SELECT 1 FROM name_basics n WHERE n.name_id = p.name_id
   AND n.ts BETWEEN p.ts - INTERVAL 5 MINUTE AND p.ts + INTERVAL 5 MINUTE)
"""
