"""A plain-Python decoder of raw topic messages, written independently of the
Spark expressions, following the feed's decoding rules."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq

FIELDS = {
    "title.ratings": [("tconst", "text"), ("averageRating", "double"), ("numVotes", "long")],
    "title.basics": [("tconst", "text"), ("titleType", "text"), ("primaryTitle", "text"), ("originalTitle", "text"),
                     ("isAdult", "bool"), ("startYear", "text"), ("endYear", "text"), ("runtimeMinutes", "long"),
                     ("genres", "texts")],
    "title.principals": [("tconst", "text"), ("ordering", "int"), ("nconst", "text"), ("category", "text"),
                         ("job", "text"), ("characters", "text")],
    "name.basics": [("nconst", "text"), ("primaryName", "text"), ("birthYear", "text"), ("deathYear", "text"),
                    ("primaryProfession", "texts"), ("knownForTitles", "texts")],
    "title.crew": [("tconst", "text"), ("directors", "texts"), ("writers", "texts")],
    "title.episode": [("tconst", "text"), ("parentTconst", "text"), ("seasonNumber", "int"),
                      ("episodeNumber", "int")],
    "title.akas": [("titleId", "text"), ("ordering", "int"), ("title", "text"), ("region", "text"),
                   ("language", "text"), ("types", "texts"), ("attributes", "texts"), ("isOriginalTitle", "bool")],
}


def _value(v, kind):
    if v is None:
        raise ValueError("null")
    if kind == "text":
        if isinstance(v, (dict, list)):
            raise ValueError("not text")
        if isinstance(v, bool):
            return "true" if v else "false"
        return v if isinstance(v, str) else json.dumps(v)
    if kind in ("long", "int"):
        if isinstance(v, bool):
            raise ValueError("bool")
        if isinstance(v, int):
            out = v
        elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
            out = int(v)
        else:
            raise ValueError("not integer")
        limit = 2**63 if kind == "long" else 2**31
        if not -limit <= out < limit:
            raise ValueError("overflow")
        return out
    if kind == "double":
        if isinstance(v, bool):
            raise ValueError("bool")
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            return float(v)
        raise ValueError("not a number")
    if kind == "bool":
        if isinstance(v, (bool, int)) and v in (0, 1):
            return bool(v)
        raise ValueError("not bool")
    if kind == "texts":
        if not isinstance(v, list) or not all(isinstance(x, str) for x in v):
            raise ValueError("not a list of strings")
        return v
    raise AssertionError(kind)


def _no_constant(name):
    raise ValueError(f"{name} is not JSON")


def decode(payload: str, topic: str):
    """Typed tuple of a message, or None when it is rejected."""
    try:
        obj = json.loads(payload, parse_constant=_no_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    try:
        return tuple(_value(obj.get(w), k) for w, k in FIELDS[topic])
    except ValueError:
        return None


def decoded(src_dir: str, topic: str) -> dict:
    """(partition, offset) -> (typed values..., record_ts) for accepted distinct messages."""
    out, seen = {}, set()
    for r in pq.read_table(os.path.join(src_dir, "topic_records.parquet")).to_pylist():
        if r["topic"] != topic:
            continue
        key = (r["kafka_partition"], r["kafka_offset"])
        if key in seen:
            continue
        seen.add(key)
        row = decode(r["payload"], topic)
        if row is not None:
            out[key] = row + (r["record_ts"],)
    return out
