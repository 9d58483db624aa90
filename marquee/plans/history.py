"""How titles change over time: their votes, their casts and what their records say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import params
from marquee.operators.band_join import band_join
from marquee.operators.latest import merge_latest
from marquee.operators.medians import exact_medians
from marquee.plans.catalogue import BASICS_COLUMNS, merge_into
from marquee.sources.archive import read_table
from marquee.sources.sinks import published

# Updates of one series within such a slice of time are ordered in one task.
SLICE_SECONDS = 6 * 3600
MICROS_PER_HOUR = 3.6e9


def _slot(ts: str, seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def rating_velocity(spark: SparkSession, src_dir: str, jump: float = 10.0, out: str | None = None) -> DataFrame:
    """Vote growth per hour between consecutive rating updates of a title, main and regional counts apart.

    An update is a jump if its growth is more than `jump` times the median of
    the absolute growth in its series. Updates are ordered within slices of
    time, and each slice starts from the last update of the one before, and the
    median comes from counts, so a title with very many updates is spread over
    tasks.
    """
    regions = read_table(spark, src_dir, "rating_regions").select("seq", "region").distinct()
    ratings = read_table(spark, src_dir, "title_ratings").where("num_votes is not null")
    updates = (ratings.select("seq", "title_id", "ts", "num_votes").join(regions, "seq", "left")
               .groupBy("title_id", "region", "ts").agg(F.max_by("num_votes", "seq").alias("num_votes"), F.max("seq").alias("seq"))
               .select("*", F.struct("title_id", "region").alias("series"), _slot("ts", SLICE_SECONDS).alias("slot")))
    slices = Window.partitionBy("series").orderBy("slot")
    carried = (updates.groupBy("series", "slot").agg(F.max(F.struct("ts", "num_votes")).alias("last"))
               .select("series", "slot", F.lag("last").over(slices).alias("carried")))
    in_slice = Window.partitionBy("series", "slot").orderBy("ts")
    before = F.coalesce(F.lag(F.struct("ts", "num_votes")).over(in_slice), F.col("carried"))
    hours = (F.unix_micros("ts") - F.unix_micros("previous_ts")) / MICROS_PER_HOUR
    growth = (updates.join(carried, ["series", "slot"]).withColumn("before", before).where("before is not null")
              .withColumn("previous_ts", F.col("before.ts"))
              .withColumn("votes_gained", F.col("num_votes") - F.col("before.num_votes"))
              .withColumn("votes_per_hour", F.col("votes_gained") / hours))
    usual = exact_medians(growth.select("series", F.abs("votes_per_hour").alias("pace")), "series", "pace", out="usual")
    df = growth.join(usual, "series").select(
        "seq", "title_id", "region", "ts", "previous_ts", "num_votes", "votes_gained", "votes_per_hour",
        (F.col("votes_per_hour") > jump * F.col("usual")).alias("is_jump"))
    return published(df, out, ["title_id", "ts"])


def cast_changes(credits: DataFrame, persons: DataFrame, gap_seconds: int = 30 * 60,
                 band_seconds: int = params.BAND_SECONDS) -> DataFrame:
    """Who appears in or drops out of a title's resolved cast from one sending of its credits to the next.

    A credit more than `gap_seconds` after the one before opens a new sending.
    Within a slot of that length none can, so sendings are told apart from the
    first and last credit of each slot.
    """
    credits = credits.select("title_id", "name_id", "ts").distinct()
    slots = (credits.groupBy("title_id", _slot("ts", gap_seconds).alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    by_slot = Window.partitionBy("title_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_slot))
    slots = slots.withColumn("opens", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    slots = slots.withColumn("sending", F.sum("opens").over(by_slot))
    sendings = slots.groupBy("title_id", "sending").agg(F.min("first").alias("sent_at")).where("sending > 1")

    known = persons.where("primary_name is not null").select(
        F.col("name_id").alias("known_id"), "primary_name", F.col("ts").alias("known_ts"))
    resolved = band_join(credits, known, [("name_id", "known_id")], "ts", "known_ts", band_seconds, fan="right")
    cast = (credits.withColumn("primary_name", F.lit(None).cast("string"))
            .unionByName(resolved.select("title_id", "name_id", "ts", "primary_name"))
            .withColumn("slot", _slot("ts", gap_seconds)).join(slots, ["title_id", "slot"])
            .groupBy("title_id", "sending", "name_id").agg(F.min("primary_name").alias("primary_name")))

    # Each member counts for its own sending, and as a former one for the next.
    roles = F.explode(F.array(F.struct(F.col("sending").alias("at"), F.lit(True).alias("now")),
                              F.struct((F.col("sending") + 1).alias("at"), F.lit(False).alias("now"))))
    both = (cast.select("title_id", "name_id", "primary_name", roles.alias("role"))
            .groupBy("title_id", F.col("role.at").alias("sending"), "name_id")
            .agg(F.max(F.when(F.col("role.now"), F.col("primary_name"))).alias("name_now"),
                 F.max(F.when(~F.col("role.now"), F.col("primary_name"))).alias("name_before"),
                 (F.count("*") == 2).alias("still_credited")))
    changed = both.where(F.col("name_now").isNull() != F.col("name_before").isNull())
    return changed.join(sendings, ["title_id", "sending"]).select(
        "title_id", "sent_at", "name_id",
        F.when(F.col("name_now").isNotNull(), "appeared").otherwise("dropped").alias("change"),
        F.coalesce("name_now", "name_before").alias("primary_name"), "still_credited")


def title_cast_changes(spark: SparkSession, src_dir: str, gap_seconds: int = 30 * 60,
                       band_seconds: int = params.BAND_SECONDS, out: str | None = None) -> DataFrame:
    """Cast changes between sendings, over the main feed and the slice of it whose casts are edited."""
    credits, persons = (
        read_table(spark, src_dir, main).select(*columns).unionByName(read_table(spark, src_dir, recast).select(*columns))
        for main, recast, columns in [("title_principals", "recast_principals", ["title_id", "name_id", "ts"]),
                                      ("name_basics", "recast_names", ["name_id", "primary_name", "ts"])])
    return published(cast_changes(credits, persons, gap_seconds, band_seconds), out, ["title_id", "sent_at"])


TRACKED = ("title_type", "primary_title", "original_title")


def merge_records(log: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Adds title records to a log with one row per title and time. Order and repeats of batches don't matter."""
    return merge_latest(log, batch.select(*BASICS_COLUMNS), ["title_id", "ts"], ("seq",))


def versions_of(log: DataFrame, tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """The versions of each title: runs of records that are equal in the tracked columns."""
    by_time = Window.partitionBy("title_id").orderBy("ts")
    says = F.struct(*tracked)
    runs = log.withColumn("opens", (~says.eqNullSafe(F.lag(says).over(by_time))).cast("int"))
    runs = runs.withColumn("version", F.sum("opens").over(by_time))
    kept = [c for c in BASICS_COLUMNS if c not in ("title_id", "ts", "seq")]
    versions = runs.groupBy("title_id", "version").agg(
        F.max_by(F.struct(*kept), "ts").alias("record"), F.min("ts").alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy("title_id").orderBy("version"))
    return versions.select("title_id", "version", "record.*", "valid_from", following.alias("valid_to"))


def title_history(spark: SparkSession, src_dir: str, tracked: tuple[str, ...] = TRACKED,
                  target: str | None = None) -> DataFrame:
    """What each title's record said, from when until when.

    With `target`, the records are merged into the log stored there, and the
    history is that of the whole log: late records split, extend or join
    versions, and replayed ones change nothing.
    """
    batch = read_table(spark, src_dir, "title_basics")
    return versions_of(merge_records(None, batch) if target is None else merge_into(spark, target, batch, merge_records), tracked)


# Reference SQL (DuckDB dialect, archive tables as views); tests compare the
# Spark jobs with them.
RATING_VELOCITY_SQL = """
WITH u AS (SELECT r.seq, r.title_id, g.region, r.ts, r.num_votes FROM title_ratings r
           LEFT JOIN rating_regions g ON g.seq = r.seq WHERE r.num_votes IS NOT NULL),
s AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY title_id, region, ts ORDER BY seq DESC) = 1),
p AS (SELECT *, lag(ts) OVER w AS previous_ts, num_votes - lag(num_votes) OVER w AS votes_gained
      FROM s WINDOW w AS (PARTITION BY title_id, region ORDER BY ts)),
v AS (SELECT *, votes_gained / ((epoch_us(ts) - epoch_us(previous_ts)) / 3.6e9) AS votes_per_hour
      FROM p WHERE previous_ts IS NOT NULL)
SELECT seq, title_id, region, ts, previous_ts, num_votes, votes_gained, votes_per_hour,
       votes_per_hour > 10 * median(abs(votes_per_hour)) OVER (PARTITION BY title_id, region) AS is_jump
FROM v
"""

CAST_CHANGES_SQL = """
WITH c AS (SELECT title_id, name_id, ts FROM title_principals UNION SELECT title_id, name_id, ts FROM recast_principals),
n AS (SELECT name_id, primary_name, ts FROM name_basics UNION SELECT name_id, primary_name, ts FROM recast_names),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY title_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END
      AS opens FROM c),
s AS (SELECT *, sum(opens) OVER (PARTITION BY title_id ORDER BY ts) AS sending FROM g),
sendings AS (SELECT title_id, sending, min(ts) AS sent_at FROM s GROUP BY ALL),
m AS (SELECT s.title_id, s.sending, s.name_id, min(n.primary_name) AS primary_name
      FROM s LEFT JOIN n ON n.name_id = s.name_id AND n.ts BETWEEN s.ts - INTERVAL 5 MINUTE AND s.ts + INTERVAL 5 MINUTE
      GROUP BY s.title_id, s.sending, s.name_id),
i AS (SELECT title_id, sending, name_id FROM m UNION SELECT title_id, sending + 1, name_id FROM m)
SELECT t.title_id, t.sent_at, i.name_id, CASE WHEN a.primary_name IS NULL THEN 'dropped' ELSE 'appeared' END AS change,
       coalesce(a.primary_name, b.primary_name) AS primary_name,
       a.name_id IS NOT NULL AND b.name_id IS NOT NULL AS still_credited
FROM sendings t JOIN i ON i.title_id = t.title_id AND i.sending = t.sending
LEFT JOIN m a ON a.title_id = i.title_id AND a.sending = i.sending AND a.name_id = i.name_id
LEFT JOIN m b ON b.title_id = i.title_id AND b.sending = i.sending - 1 AND b.name_id = i.name_id
WHERE t.sending > 1 AND (a.primary_name IS NULL) <> (b.primary_name IS NULL)
"""

TITLE_HISTORY_SQL = """
WITH r AS (SELECT * FROM title_basics QUALIFY row_number() OVER (PARTITION BY title_id, ts ORDER BY seq DESC) = 1),
o AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND title_type IS NOT DISTINCT FROM lag(title_type) OVER w
        AND primary_title IS NOT DISTINCT FROM lag(primary_title) OVER w
        AND original_title IS NOT DISTINCT FROM lag(original_title) OVER w THEN 0 ELSE 1 END AS opens
      FROM r WINDOW w AS (PARTITION BY title_id ORDER BY ts)),
v AS (SELECT *, CAST(sum(opens) OVER (PARTITION BY title_id ORDER BY ts) AS BIGINT) AS version FROM o),
f AS (SELECT *, min(ts) OVER (PARTITION BY title_id, version) AS valid_from FROM v
      QUALIFY row_number() OVER (PARTITION BY title_id, version ORDER BY ts DESC) = 1)
SELECT title_id, version, title_type, primary_title, original_title, is_adult, start_year, end_year, runtime_minutes,
       genres, valid_from, lead(valid_from) OVER (PARTITION BY title_id ORDER BY version) AS valid_to
FROM f
"""
