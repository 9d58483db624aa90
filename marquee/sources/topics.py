"""Decoding raw topic messages into typed rows.

A raw message table has `topic, kafka_partition, kafka_offset, record_key,
payload, record_ts` (the shape of a Kafka source, or of its archive). Each
topic carries one dataset as JSON objects with camelCase wire names.

Decoding is lenient the way the feed needs it and strict everywhere else:

* the payload must be one JSON object; blanks around it are allowed;
* unknown fields are ignored;
* every listed field is required and must not be null;
* integers take a JSON integer or a string of decimal digits; doubles take
  a JSON number or a numeric string; booleans take true, false, 0 or 1;
* strings are kept exactly as sent (escapes decoded, no trimming, `\\N` is a
  value); lists are arrays of strings in their order.

All of it is built-in column expressions: `from_json` with every scalar read
as text, then regex checks and `try_cast`. A message that breaks a rule gets
a `reason`; callers either fail the job on the first one or set rejected
messages aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# topic -> (dataset name, [(column, wire name, kind)]), in wire order.
# kinds: text, long, int, double, bool, texts (array of strings)
TOPICS: dict[str, tuple[str, list[tuple[str, str, str]]]] = {
    "title.ratings": ("ratings", [
        ("title_id", "tconst", "text"), ("average_rating", "averageRating", "double"),
        ("num_votes", "numVotes", "long")]),
    "title.basics": ("title_basics", [
        ("title_id", "tconst", "text"), ("title_type", "titleType", "text"),
        ("primary_title", "primaryTitle", "text"), ("original_title", "originalTitle", "text"),
        ("is_adult", "isAdult", "bool"), ("start_year", "startYear", "text"),
        ("end_year", "endYear", "text"), ("runtime_minutes", "runtimeMinutes", "long"),
        ("genres", "genres", "texts")]),
    "title.principals": ("principals", [
        ("title_id", "tconst", "text"), ("ordering", "ordering", "int"), ("name_id", "nconst", "text"),
        ("category", "category", "text"), ("job", "job", "text"), ("characters", "characters", "text")]),
    "name.basics": ("name_basics", [
        ("name_id", "nconst", "text"), ("primary_name", "primaryName", "text"),
        ("birth_year", "birthYear", "text"), ("death_year", "deathYear", "text"),
        ("primary_profession", "primaryProfession", "texts"), ("known_for_titles", "knownForTitles", "texts")]),
    "title.crew": ("crew", [
        ("title_id", "tconst", "text"), ("directors", "directors", "texts"), ("writers", "writers", "texts")]),
    "title.episode": ("episodes", [
        ("episode_id", "tconst", "text"), ("parent_title_id", "parentTconst", "text"),
        ("season_number", "seasonNumber", "int"), ("episode_number", "episodeNumber", "int")]),
    "title.akas": ("akas", [
        ("title_id", "titleId", "text"), ("ordering", "ordering", "int"), ("title", "title", "text"),
        ("region", "region", "text"), ("language", "language", "text"), ("types", "types", "texts"),
        ("attributes", "attributes", "texts"), ("is_original_title", "isOriginalTitle", "bool")]),
}

DATASET_TOPIC = {ds: topic for topic, (ds, _) in TOPICS.items()}
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

_SPARK_TYPE = {"text": T.StringType(), "long": T.LongType(), "int": T.IntegerType(),
               "double": T.DoubleType(), "bool": T.BooleanType(), "texts": T.ArrayType(T.StringType())}
_INTEGER = r"\A-?[0-9]+\z"
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The JSON types, as Spark names them, that a field of each kind may have.
_JSON_TYPES = {"text": r"\A(?!OBJECT|ARRAY)", "long": r"\A(BIGINT|STRING)\z", "int": r"\A(BIGINT|STRING)\z",
               "double": r"\A(BIGINT|DOUBLE|DECIMAL.*|STRING)\z", "bool": r"\A(BOOLEAN|BIGINT)\z",
               "texts": r"\AARRAY<(STRING|VOID)>\z"}
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT = "_corrupt_payload"


def _wire_schema(fields) -> T.StructType:
    cols = [T.StructField(w, T.ArrayType(T.StringType()) if k == "texts" else T.StringType()) for _, w, k in fields]
    return T.StructType(cols + [T.StructField(_CORRUPT, T.StringType())])


def _typed(raw: Column, kind: str) -> Column:
    if kind in ("text", "texts"):
        return raw
    if kind in ("long", "int"):
        target = "bigint" if kind == "long" else "int"
        return F.when(raw.rlike(_INTEGER), raw.try_cast(target))
    if kind == "double":
        return F.when(raw.rlike(_NUMBER), raw.try_cast("double"))
    if kind == "bool":
        return (F.when(raw.isin("true", "1"), F.lit(True))
                .when(raw.isin("false", "0"), F.lit(False)))
    raise ValueError(kind)


def decode_columns(payload: Column, topic: str) -> tuple[list[Column], Column]:
    """Typed columns of `topic`'s dataset and the rejection reason (null if accepted)."""
    _, fields = TOPICS[topic]
    j = F.from_json(payload, _wire_schema(fields), {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"} | _STRICT)
    typed = [_typed(j.getField(w), k).cast(_SPARK_TYPE[k]).alias(c) for c, w, k in fields]
    # Read as the first of two list elements, the payload can't be followed by anything.
    whole = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"end"]')))
    single = (F.schema_of_variant(F.variant_get(whole, "$[0]", "variant")).startswith("OBJECT")
              & (F.try_variant_get(whole, "$[1]", "string") == "end") & F.variant_get(whole, "$[2]", "variant").isNull())
    checks = [
        F.when(~F.coalesce(single, F.lit(False)) | j.isNull() | j.getField(_CORRUPT).isNotNull(),
               F.lit("not a single JSON object")),
    ]
    for (c, w, k), col in zip(fields, typed):
        checks.append(F.when(j.getField(w).isNull(), F.lit(f"missing or null field {w}")))
        json_type = F.schema_of_variant(F.variant_get(whole, f"$[0].{w}", "variant"))
        checks.append(F.when(~json_type.rlike(_JSON_TYPES[k]), F.lit(f"field {w} is not a valid {k}")))
        if k == "texts":
            checks.append(F.when(F.exists(col, lambda x: x.isNull()), F.lit(f"null in field {w}")))
        elif k != "text":
            checks.append(F.when(col.isNull(), F.lit(f"field {w} is not a valid {k}")))
    return typed, F.coalesce(*checks)


def decode(raw: DataFrame, topic: str, on_reject: str = "fail") -> tuple[DataFrame, DataFrame | None]:
    """Decodes the distinct messages of `topic` in a raw message table.

    Returns (accepted rows, rejected messages). Accepted rows carry the
    dataset's columns plus `ts` (the message time), `kafka_partition` and
    `kafka_offset`. With `on_reject="fail"` the first rejected message fails
    the job (the rejected frame is None); with `"set_aside"` rejected
    messages come back with topic, partition, offset, reason and payload.
    Redelivered messages (same topic, partition, offset) count once.
    """
    msgs = raw.where(F.col("topic") == F.lit(topic)).dropDuplicates(MESSAGE_KEY)
    typed, reason = decode_columns(F.col("payload"), topic)
    staged = msgs.select(*typed, F.col("record_ts").alias("ts"), "kafka_partition", "kafka_offset",
                         "topic", "payload", reason.alias("reason"))
    cols = [f[0] for f in TOPICS[topic][1]] + ["ts", "kafka_partition", "kafka_offset"]
    if on_reject == "fail":
        fail = F.raise_error(F.concat(F.lit(f"rejected {topic} message at partition "),
                                      F.col("kafka_partition").cast("string"), F.lit(" offset "),
                                      F.col("kafka_offset").cast("string"), F.lit(": "), F.col("reason")))
        accepted = staged.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(fail.cast("boolean")))
        return accepted.select(*cols), None
    if on_reject != "set_aside":
        raise ValueError(f"on_reject must be 'fail' or 'set_aside', got {on_reject!r}")
    accepted = staged.where(F.col("reason").isNull()).select(*cols)
    rejected = staged.where(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "reason", "payload")
    return accepted, rejected


def rejection_reason(topic: Column, payload: Column) -> Column:
    """Reason a message is rejected by its topic's decoder; unknown topics are rejected."""
    expr = None
    for t in TOPICS:
        _, reason = decode_columns(payload, t)
        expr = F.when(topic == F.lit(t), reason) if expr is None else expr.when(topic == F.lit(t), reason)
    return expr.otherwise(F.lit("unknown topic"))
