"""Record layouts of the catalogue feed and of the published outputs.

Column names are snake_case; `marquee.sources.topics.TOPICS` maps them to the
camelCase field names of the feed's JSON messages.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()
_STRS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Payload fields of the seven input datasets, in wire order.
RATINGS = _struct(("title_id", _S), ("average_rating", _D), ("num_votes", _L))
TITLE_BASICS = _struct(
    ("title_id", _S), ("title_type", _S), ("primary_title", _S), ("original_title", _S),
    ("is_adult", _B), ("start_year", _S), ("end_year", _S), ("runtime_minutes", _L),
    ("genres", _STRS),
)
PRINCIPALS = _struct(
    ("title_id", _S), ("ordering", _I), ("name_id", _S), ("category", _S), ("job", _S),
    ("characters", _S),
)
NAME_BASICS = _struct(
    ("name_id", _S), ("primary_name", _S), ("birth_year", _S), ("death_year", _S),
    ("primary_profession", _STRS), ("known_for_titles", _STRS),
)
CREW = _struct(("title_id", _S), ("directors", _STRS), ("writers", _STRS))
EPISODES = _struct(
    ("episode_id", _S), ("parent_title_id", _S), ("season_number", _I), ("episode_number", _I),
)
AKAS = _struct(
    ("title_id", _S), ("ordering", _I), ("title", _S), ("region", _S), ("language", _S),
    ("types", _STRS), ("attributes", _STRS), ("is_original_title", _B),
)

# One retained entry of a title's best-scores set.
TOP_TITLE = _struct(
    ("title_id", _S), ("primary_title", _S), ("original_title", _S), ("title_type", _S),
    ("calculated_rating", _D),
)
MOVIES = T.ArrayType(TOP_TITLE)
MOVIES_DDL = (
    "array<struct<title_id:string,primary_title:string,original_title:string,"
    "title_type:string,calculated_rating:double>>"
)

# Archive table name -> payload layout. Every archive row also carries the
# record time `ts` and the arrival position `seq`.
ARCHIVE_TABLES: dict[str, T.StructType] = {
    "title_ratings": RATINGS,
    "title_basics": TITLE_BASICS,
    "title_principals": PRINCIPALS,
    "name_basics": NAME_BASICS,
    "title_crew": CREW,
    "title_episodes": EPISODES,
    "title_akas": AKAS,
}


def archive_schema(table: str) -> T.StructType:
    """Layout of an archive table: payload fields, then `ts` and `seq`."""
    base = ARCHIVE_TABLES[table]
    return T.StructType(list(base.fields) + [T.StructField("ts", _TS), T.StructField("seq", _L)])
