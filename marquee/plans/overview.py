"""Views over all datasets of the catalogue: title documents, series, people, and references between the datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import params
from marquee.operators.latest import latest_by_key
from marquee.plans.catalogue import BASICS_COLUMNS
from marquee.plans.credits import current_names
from marquee.plans.leaderboard import (
    NEWEST_ROWS_SQL,
    SCORED_MOVIES_SQL,
    current_ratings,
    current_records,
    qualifying_movies,
    with_scores,
)
from marquee.plans.scores import qualifying_ratings
from marquee.sources.archive import read_table
from marquee.sources.sinks import published


def current_episodes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each episode's newest record."""
    episodes = read_table(spark, src_dir, "title_episodes")
    return latest_by_key(episodes.select("episode_id", "parent_title_id", "season_number", "episode_number", "ts", "seq"),
                         ["episode_id"])


def series_scores(spark: SparkSession, src_dir: str, min_votes: int = params.MIN_VOTES, out: str | None = None) -> DataFrame:
    """Each series with the mean rating of its episodes, weighted by votes, and its best episode."""
    episodes = current_episodes(spark, src_dir).select("episode_id", "parent_title_id", "season_number")
    rated = qualifying_ratings(current_ratings(read_table(spark, src_dir, "title_ratings")), min_votes).where(
        "average_rating is not null").select(F.col("title_id").alias("episode_id"), "average_rating", "num_votes")
    titles = current_records(read_table(spark, src_dir, "title_basics").select("title_id", "primary_title", "ts", "seq"))
    # The smallest of these has the highest rating, then the most votes, then the least id.
    place = F.when(F.col("num_votes").isNotNull(), F.struct(-F.col("average_rating"), -F.col("num_votes"), "episode_id"))
    series = episodes.join(rated, "episode_id", "left").groupBy(F.col("parent_title_id").alias("title_id")).agg(
        F.size(F.collect_set("season_number")).cast("long").alias("seasons"),
        F.count("*").alias("episodes"),
        F.count("num_votes").alias("rated_episodes"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("long").alias("total_votes"),
        (F.sum(F.col("average_rating") * F.col("num_votes")) / F.sum("num_votes")).alias("mean_rating"),
        F.min(place)["episode_id"].alias("best_episode_id"))
    df = series.join(titles.select("title_id", "primary_title"), "title_id", "left").select(
        "title_id", "primary_title", "seasons", "episodes", "rated_episodes", "total_votes", "mean_rating", "best_episode_id")
    return published(df, out, ["title_id"])


def top_people(spark: SparkSession, src_dir: str, k: int = params.TOP_K, min_votes: int = params.MIN_VOTES,
               movie_type: str = params.MOVIE_TYPE, out: str | None = None) -> DataFrame:
    """The k people whose movies have the highest scores in sum. People are told apart by id, not by name."""
    movies = with_scores(qualifying_movies(read_table(spark, src_dir, "title_ratings"),
                                           read_table(spark, src_dir, "title_basics"), min_votes, movie_type))
    credits = read_table(spark, src_dir, "title_principals").select("title_id", "name_id").distinct()
    people = credits.join(movies.select("title_id", "score"), "title_id").groupBy("name_id").agg(
        F.count("*").alias("movies"), F.sum("score").alias("total_score"),
        F.min(F.struct(-F.col("score"), "title_id"))["title_id"].alias("best_title_id"))
    best_first = [F.col("total_score").desc(), F.col("name_id").asc()]
    top = people.orderBy(*best_first).limit(int(k))
    # At most k rows remain, so this ranking window is bounded by k, as is the broadcast.
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*best_first)))
    records = read_table(spark, src_dir, "name_basics").join(F.broadcast(top.select("name_id")), "name_id", "left_semi")
    df = top.join(current_names(records).select("name_id", "primary_name"), "name_id", "left").select(
        "rank", "name_id", "primary_name", "movies", "total_score", "best_title_id")
    return published(df, out, ["rank"])


def title_documents(spark: SparkSession, src_dir: str, out: str | None = None) -> DataFrame:
    """One document per title: its record, rating, credits, crew, alternative titles and episodes.

    Each list is aggregated by title before it meets the titles, so no join
    multiplies rows.
    """
    def table(name: str, *columns: str) -> DataFrame:
        return read_table(spark, src_dir, name).select(*columns, "ts", "seq")

    names = current_names(read_table(spark, src_dir, "name_basics")).select("name_id", "primary_name")
    credits = latest_by_key(table("title_principals", "title_id", "ordering", "name_id", "category", "job", "characters")
                            .where("ordering is not null"), ["title_id", "ordering"])
    credits = credits.join(names, "name_id", "left").groupBy("title_id").agg(F.array_sort(F.collect_list(
        F.struct("ordering", "name_id", "category", "job", "characters", "primary_name"))).alias("credits"))

    crew = latest_by_key(table("title_crew", "title_id", "directors", "writers"), ["title_id"])
    members = reduce(DataFrame.unionByName, [
        crew.select("title_id", F.lit(role).alias("role"), F.posexplode(role).alias("at", "name_id"))
        for role in ("directors", "writers")]).join(names.where("primary_name is not null"), "name_id")

    def named(role: str) -> Column:
        placed = F.array_sort(F.collect_list(F.when(F.col("role") == role, F.struct("at", "primary_name"))))
        return placed["primary_name"].alias(role)

    members = members.groupBy("title_id").agg(named("directors"), named("writers"))
    akas = latest_by_key(table("title_akas", "title_id", "ordering", "title").where("ordering is not null"),
                         ["title_id", "ordering"])
    akas = akas.groupBy("title_id").agg(F.array_sort(F.collect_set("title")).alias("alternative_titles"))
    episodes = current_episodes(spark, src_dir).groupBy(F.col("parent_title_id").alias("title_id")).agg(
        F.array_sort(F.collect_list(F.struct("season_number", "episode_number", "episode_id"))).alias("episodes"))

    docs = current_records(read_table(spark, src_dir, "title_basics").select(*BASICS_COLUMNS)).drop("ts", "seq")
    docs = docs.join(current_ratings(read_table(spark, src_dir, "title_ratings")).drop("ts", "seq"), "title_id", "left")
    for part in (credits, members, akas, episodes):
        docs = docs.join(part, "title_id", "left")
    lists = ["credits", "directors", "writers", "alternative_titles", "episodes"]
    docs = docs.withColumns({c: F.coalesce(c, F.array().cast(docs.schema[c].dataType)) for c in lists})
    return published(docs, out, ["title_id"])


# Which columns name titles and which name people.
REFERENCES = {
    "title_basics.title_id": ["title_ratings.title_id", "title_principals.title_id", "title_crew.title_id",
                              "title_akas.title_id", "title_episodes.episode_id", "title_episodes.parent_title_id",
                              "name_basics.known_for_titles"],
    "name_basics.name_id": ["title_principals.name_id", "title_crew.directors", "title_crew.writers"],
}


def catalogue_reference_audit(spark: SparkSession, src_dir: str, aside: str | None = None) -> DataFrame:
    """How many ids each referring column names, and how many of them no record describes.

    With `aside`, the broken ids are written there with the column that refers
    to them. Each id is looked up once, and messages stream past the broken
    ids, so an id that very many messages name doesn't fill a task's memory.
    """
    def mentions(reference: str) -> DataFrame:
        table, column = reference.split(".")
        rows = read_table(spark, src_dir, table)
        ids = F.explode(column) if rows.schema[column].dataType.typeName() == "array" else F.col(column)
        return rows.select(F.lit(reference).alias("reference"), ids.alias("id"), "seq").where(r"id <> r'\N'")

    parts, named = [], []
    for target, references in REFERENCES.items():
        table, column = target.split(".")
        known = read_table(spark, src_dir, table).select(F.col(column).alias("id")).distinct().withColumn("known", F.lit(True))
        named.append(reduce(DataFrame.unionByName, map(mentions, references)))
        ids = named[-1].select("reference", "id").distinct()
        parts.append(ids.join(known, "id", "left").select("reference", "id", F.col("known").isNull().alias("broken")))
    ids = reduce(DataFrame.unionByName, parts)
    broken = published(ids.where("broken").select("reference", "id"), aside, ["reference", "id"])
    counts = ids.groupBy("reference").agg(F.count("*").alias("ids"))
    broken_ids = broken.groupBy("reference").agg(F.count("*").alias("broken_ids"))
    messages = reduce(DataFrame.unionByName, named).join(broken.hint("shuffle_hash"), ["reference", "id"], "left_semi")
    # Dealt out by message first: else the task of an id would collect all its messages.
    messages = messages.select("reference", "seq").repartition("reference", "seq").distinct().groupBy("reference").agg(
        F.count("*").alias("broken_messages"))
    every = spark.createDataFrame([(r,) for references in REFERENCES.values() for r in references], "reference string")
    for part in (counts, broken_ids, messages):
        every = every.join(part, "reference", "left")
    return every.na.fill(0)


# Reference SQL (DuckDB dialect, archive tables as views); tests compare the
# Spark jobs with them.
def _newest(table: str, key: str) -> str:
    return NEWEST_ROWS_SQL.format(key=key, table=table)


SERIES_SCORES_SQL = f"""
WITH e AS {_newest("title_episodes", "episode_id")}, b AS {_newest("title_basics", "title_id")},
r AS (SELECT * FROM {_newest("title_ratings", "title_id")} WHERE num_votes > 500 AND average_rating IS NOT NULL)
SELECT e.parent_title_id AS title_id, any_value(b.primary_title) AS primary_title,
       count(DISTINCT e.season_number) AS seasons, count(*) AS episodes, count(r.num_votes) AS rated_episodes,
       CAST(coalesce(sum(r.num_votes), 0) AS BIGINT) AS total_votes,
       sum(r.average_rating * r.num_votes) / sum(r.num_votes) AS mean_rating,
       first(e.episode_id ORDER BY r.average_rating DESC, r.num_votes DESC, e.episode_id)
         FILTER (WHERE r.num_votes IS NOT NULL) AS best_episode_id
FROM e LEFT JOIN r ON r.title_id = e.episode_id LEFT JOIN b ON b.title_id = e.parent_title_id
GROUP BY e.parent_title_id
"""

TOP_PEOPLE_SQL = f"""
WITH {SCORED_MOVIES_SQL}, n AS {_newest("name_basics", "name_id")},
c AS (SELECT DISTINCT title_id, name_id FROM title_principals),
p AS (SELECT c.name_id, count(*) AS movies, sum(s.score) AS total_score,
             first(s.title_id ORDER BY s.score DESC, s.title_id) AS best_title_id
      FROM c JOIN scored s ON s.title_id = c.title_id GROUP BY c.name_id)
SELECT CAST(row_number() OVER (ORDER BY total_score DESC, p.name_id) AS INTEGER) AS rank, p.name_id, n.primary_name,
       movies, total_score, best_title_id
FROM p LEFT JOIN n ON n.name_id = p.name_id ORDER BY rank LIMIT 10
"""

TITLE_DOCUMENTS_SQL = f"""
WITH b AS {_newest("title_basics", "title_id")}, r AS {_newest("title_ratings", "title_id")},
n AS {_newest("name_basics", "name_id")}, w AS {_newest("title_crew", "title_id")},
e AS {_newest("title_episodes", "episode_id")},
p AS (SELECT * FROM {_newest("title_principals", "title_id, ordering")} WHERE ordering IS NOT NULL),
a AS (SELECT * FROM {_newest("title_akas", "title_id, ordering")} WHERE ordering IS NOT NULL),
credits AS (SELECT p.title_id, list({{'ordering': p.ordering, 'name_id': p.name_id, 'category': p.category, 'job': p.job,
                                     'characters': p.characters, 'primary_name': n.primary_name}} ORDER BY p.ordering) AS v
            FROM p LEFT JOIN n ON n.name_id = p.name_id GROUP BY p.title_id),
d AS (SELECT title_id, unnest(directors) AS name_id, generate_subscripts(directors, 1) AS i FROM w),
directors AS (SELECT title_id, list(primary_name ORDER BY i) AS v FROM d JOIN n USING (name_id)
              WHERE primary_name IS NOT NULL GROUP BY title_id),
t AS (SELECT title_id, unnest(writers) AS name_id, generate_subscripts(writers, 1) AS i FROM w),
writers AS (SELECT title_id, list(primary_name ORDER BY i) AS v FROM t JOIN n USING (name_id)
            WHERE primary_name IS NOT NULL GROUP BY title_id),
akas AS (SELECT title_id, list_sort(list(DISTINCT title)) AS v FROM a WHERE title IS NOT NULL GROUP BY title_id),
episodes AS (SELECT parent_title_id AS title_id,
                    list({{'season_number': season_number, 'episode_number': episode_number, 'episode_id': episode_id}}
                         ORDER BY season_number NULLS FIRST, episode_number NULLS FIRST, episode_id) AS v
             FROM e GROUP BY parent_title_id)
SELECT b.title_id, b.title_type, b.primary_title, b.original_title, b.is_adult, b.start_year, b.end_year,
       b.runtime_minutes, b.genres, r.average_rating, r.num_votes, coalesce(credits.v, []) AS credits,
       coalesce(directors.v, []) AS directors, coalesce(writers.v, []) AS writers,
       coalesce(akas.v, []) AS alternative_titles, coalesce(episodes.v, []) AS episodes
FROM b LEFT JOIN r ON r.title_id = b.title_id LEFT JOIN credits ON credits.title_id = b.title_id
LEFT JOIN directors ON directors.title_id = b.title_id LEFT JOIN writers ON writers.title_id = b.title_id
LEFT JOIN akas ON akas.title_id = b.title_id LEFT JOIN episodes ON episodes.title_id = b.title_id
"""


def _reference_sql(reference: str, target: str) -> str:
    (table, column), (known, key) = reference.split("."), target.split(".")
    value = f"unnest({column})" if column in ("known_for_titles", "directors", "writers") else column
    broken = f"id NOT IN (SELECT {key} FROM {known})"
    return f"""SELECT '{reference}' AS reference, count(DISTINCT id) AS ids,
       count(DISTINCT id) FILTER (WHERE {broken}) AS broken_ids, count(DISTINCT seq) FILTER (WHERE {broken}) AS broken_messages
FROM (SELECT {value} AS id, seq FROM {table}) WHERE id <> '\\N'"""


REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    _reference_sql(reference, target) for target, references in REFERENCES.items() for reference in references)
