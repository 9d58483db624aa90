"""The per-title best-scores fold.

For each title, joined rating/title pairs are folded in order of (pair time,
rating seq, basics seq), starting from an empty set `M` and counters
`n = s = 0`. A pair with votes `v` and rating `r` gives
`mean = (s + v) div (n + 1)` and a candidate entry scored
`(v div mean) * r`. While `M` holds fewer than `k` entries the candidate is
added; once full it replaces `M`'s first entry only if it scores strictly
higher; otherwise the pair is skipped. Adding or replacing advances
`n += 1, s += v`; skipping leaves them unchanged. Entries equal in all five
fields are one, so adding a duplicate leaves `M` as it was (and a replacement
by a duplicate shrinks it). `M` is ordered by score, primary title, original
title and title type, ascending, nulls first, text by code point.

Each step depends on every earlier admission, so no window or associative
aggregate expresses it. The plan hash-partitions pairs by title, sorts within
partitions, and streams each partition through `mapInArrow`: a title's
history is never collected into memory, the state is at most `k` entries
plus two counters, and Spark's sort spills. Adjacent identical pairs (from
redelivered input rows) are folded once.

A title with very many pairs soon has a set that few of them enter. While pairs
are skipped, set and counters stay the same, so the scores of all that follow
are computed at once and the scan goes on at the first that enters.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import params
from marquee.operators.latest import last_of_runs

# After so many skipped pairs in a row, the next ones are looked at together.
IDLE_STEPS = 16

_ENTRY = pa.struct([
    ("title_id", pa.string()),
    ("primary_title", pa.string()),
    ("original_title", pa.string()),
    ("title_type", pa.string()),
    ("calculated_rating", pa.float64()),
])
_MOVIES = pa.list_(_ENTRY)
_MOVIES_DDL = (
    "array<struct<title_id:string,primary_title:string,original_title:string,"
    "title_type:string,calculated_rating:double>>"
)

PAIR_COLUMNS = [
    "title_id", "ts", "rating_seq", "basics_seq", "primary_title", "original_title",
    "title_type", "average_rating", "num_votes",
]

SNAPSHOT_DDL = (
    f"title_id string, movies {_MOVIES_DDL}, total_movies_count long, total_voting_sum long"
)
CHANGELOG_DDL = (
    f"title_id string, version long, ts_us long, movies {_MOVIES_DDL}, total_movies_count long, "
    "total_voting_sum long, is_deleted boolean, first_title_type string"
)
# What a later fold needs to go on with a title.
STATE_DDL = (
    f"title_id string, version long, movies {_MOVIES_DDL}, total_movies_count long, total_voting_sum long, "
    "passed boolean"
)
STEPS_DDL = (
    "title_id string, version long, ts_us long, rating_seq long, basics_seq long, mean_votes long, "
    "candidate_rating double, outcome string, total_movies_count long, total_voting_sum long, "
    "set_size int"
)

_SNAPSHOT_SCHEMA = pa.schema([
    ("title_id", pa.string()), ("movies", _MOVIES),
    ("total_movies_count", pa.int64()), ("total_voting_sum", pa.int64()),
])
_CHANGELOG_SCHEMA = pa.schema([
    ("title_id", pa.string()), ("version", pa.int64()), ("ts_us", pa.int64()), ("movies", _MOVIES),
    ("total_movies_count", pa.int64()), ("total_voting_sum", pa.int64()),
    ("is_deleted", pa.bool_()), ("first_title_type", pa.string()),
])
_STATE_SCHEMA = pa.schema([
    ("title_id", pa.string()), ("version", pa.int64()), ("movies", _MOVIES),
    ("total_movies_count", pa.int64()), ("total_voting_sum", pa.int64()), ("passed", pa.bool_()),
])
_STEPS_SCHEMA = pa.schema([
    ("title_id", pa.string()), ("version", pa.int64()), ("ts_us", pa.int64()),
    ("rating_seq", pa.int64()), ("basics_seq", pa.int64()), ("mean_votes", pa.int64()),
    ("candidate_rating", pa.float64()), ("outcome", pa.string()),
    ("total_movies_count", pa.int64()), ("total_voting_sum", pa.int64()), ("set_size", pa.int32()),
])


def _text_key(x):
    return (0, "") if x is None else (1, x)


class TitleScores:
    """Fold state of one title: the ordered entry set and its counters."""

    __slots__ = ("k", "entries", "n", "s")

    def __init__(self, k: int, entries=None, n: int = 0, s: int = 0):
        self.k = k
        # (rating, primary_title, original_title, title_type), kept in set order.
        self.entries: list[tuple] = list(entries or [])
        self.n = n
        self.s = s

    @staticmethod
    def order(entry: tuple):
        r, p, o, t = entry
        return (r, _text_key(p), _text_key(o), _text_key(t))

    def _insert(self, entry: tuple) -> None:
        if entry in self.entries:
            return
        self.entries.append(entry)
        self.entries.sort(key=TitleScores.order)

    def step(self, votes: int, rating: float, primary, original, ttype) -> tuple[str, int, float]:
        """Folds one pair; returns (outcome, mean votes, candidate score)."""
        mean = (self.s + votes) // (self.n + 1)
        score = float(votes // mean) * rating
        cand = (score, primary, original, ttype)
        if len(self.entries) < self.k:
            outcome = "added"
        elif score > self.entries[0][0]:
            outcome = "replaced"
            del self.entries[0]
        else:
            return "skipped", mean, score
        self._insert(cand)
        self.n += 1
        self.s += votes
        return outcome, mean, score

    def skips(self, votes: np.ndarray, ratings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean votes and scores of the next pairs up to the first that enters the set, which must be full."""
        means, scores, start, width = [], [], 0, 64
        while start < len(votes):
            v = votes[start:start + width]
            mean = (self.s + v) // (self.n + 1)
            score = (v // mean).astype(float) * ratings[start:start + width]
            enters = np.flatnonzero(score > self.entries[0][0])
            stop = enters[0] if len(enters) else len(v)
            means.append(mean[:stop])
            scores.append(score[:stop])
            if len(enters):
                break
            start += width
            width *= 2
        return np.concatenate(means), np.concatenate(scores)

    def first_type(self):
        return self.entries[0][3] if self.entries else None

    def movies(self, title_id: str) -> list[dict]:
        return [
            {"title_id": title_id, "primary_title": p, "original_title": o, "title_type": t,
             "calculated_rating": r}
            for r, p, o, t in self.entries
        ]


def _values(column: pa.Array) -> list:
    """The values of a column without nulls, or of a text column. Each distinct text is converted once."""
    if not pa.types.is_string(column.type):
        return column.to_numpy().tolist()
    texts = column.dictionary_encode()
    names = [*texts.dictionary.to_pylist(), None]
    return list(map(names.__getitem__, texts.indices.fill_null(len(names) - 1).to_numpy().tolist()))


def _encoded(values: list, kind: pa.DataType) -> pa.Array:
    """The values as a column. An object that stands in many places in a row, like an unchanged set, is encoded once."""
    if not pa.types.is_list(kind):
        return pa.array(values, type=kind)
    starts = [i for i, v in enumerate(values) if i == 0 or v is not values[i - 1]]
    places = np.repeat(np.arange(len(starts)), np.diff([*starts, len(values)]))
    return pa.array([values[i] for i in starts], type=kind).take(pa.array(places))


def _repeats(batch: pa.RecordBatch, key: list[str], last: tuple | None) -> np.ndarray:
    """Which rows have the same key as the row before them; `last` is the key before the first row."""
    same = np.ones(batch.num_rows, bool)
    for name in key:
        column = batch.column(name)
        same[1:] &= pc.equal(column[1:], column[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
    same[0] = tuple(batch.column(name)[0].as_py() for name in key) == last
    return same


def _restored(known: dict, k: int) -> tuple[TitleScores, int, bool]:
    """A title's fold, its version and whether it passed the movie test, from a row of the mode `state`."""
    entries = [(m["calculated_rating"], m["primary_title"], m["original_title"], m["title_type"]) for m in known["movies"]]
    return TitleScores(k, entries, known["total_movies_count"], known["total_voting_sum"]), known["version"], known["passed"]


def fold_partition(batches: Iterator[pa.RecordBatch], mode: str, k: int, movie_type: str,
                   order: tuple[str, ...] = ("rating_seq", "basics_seq")):
    """Streams sorted pairs of one partition through the fold.

    `mode` is `snapshot` (one row per title), `changelog` (a row per step that
    passes the movie test, plus deletion rows), `steps` (a trace row per step)
    or `state` (a row per title with new pairs, from which a later fold goes
    on). Input must be sorted by title, then time and both seqs. In the column
    `known`, if there is one, a title's first row may hold its earlier state.
    """
    cur = None
    state = None
    version = since = 0
    passed = False
    last = None
    schema = {"snapshot": _SNAPSHOT_SCHEMA, "changelog": _CHANGELOG_SCHEMA, "steps": _STEPS_SCHEMA, "state": _STATE_SCHEMA}[mode]
    out = {f.name: [] for f in schema}

    def flush():
        batch = pa.RecordBatch.from_arrays(
            [_encoded(out[f.name], f.type) for f in schema], schema=schema)
        for v in out.values():
            v.clear()
        return batch

    def close_title():
        if mode == "snapshot" and cur is not None:
            out["title_id"].append(cur)
            out["movies"].append(state.movies(cur))
            out["total_movies_count"].append(state.n)
            out["total_voting_sum"].append(state.s)
        elif mode == "state" and version > since:
            row = (cur, version, state.movies(cur), state.n, state.s, state.first_type() == movie_type)
            for name, value in zip(schema.names, row, strict=True):
                out[name].append(value)

    def skip(start: int, end: int) -> int:
        """Passes over the pairs that can't enter the full set, and returns where the next one is."""
        nonlocal version
        means, scores = state.skips(votes[start:end], ratings[start:end])
        count = len(means)
        if mode == "steps":
            out["mean_votes"] += means.tolist()
            out["candidate_rating"] += scores.tolist()
            out["rating_seq"] += rss[start:start + count]
            out["basics_seq"] += bss[start:start + count]
            rest = {"outcome": "skipped", "total_movies_count": state.n, "total_voting_sum": state.s, "set_size": len(state.entries)}
        elif mode == "changelog" and passed:
            rest = {"movies": state.movies(cur), "total_movies_count": state.n, "total_voting_sum": state.s,
                    "is_deleted": False, "first_title_type": state.first_type()}
        else:
            version += count
            return start + count
        out["version"] += range(version + 1, version + count + 1)
        out["ts_us"] += tss[start:start + count]
        for name, value in (rest | {"title_id": cur}).items():
            out[name] += [value] * count
        version += count
        return start + count

    key = ["title_id", "ts_us", *order]
    for batch in batches:
        if batch.num_rows == 0:
            continue
        repeated = _repeats(batch, key, last)
        last = tuple(batch.column(name)[-1].as_py() for name in key)
        if repeated.any():
            batch = batch.filter(pa.array(~repeated))
        known = batch.column("known").to_pylist() if "known" in batch.schema.names else None
        c = {name: _values(batch.column(name)) for name in batch.schema.names if name != "known"}
        tids, tss = c["title_id"], c["ts_us"]
        rss = c["rating_seq"] if mode == "steps" else None
        bss = c["basics_seq"] if mode == "steps" else None
        pts, ots, tts = c["primary_title"], c["original_title"], c["title_type"]
        avs, nvs = c["average_rating"], c["num_votes"]
        votes, ratings = (batch.column(name).to_numpy() for name in ("num_votes", "average_rating"))
        i, idle = -1, 0
        while (i := i + 1) < len(tids):
            if tids[i] != cur:
                close_title()
                cur = tids[i]
                state = TitleScores(k)
                version = since = 0
                passed = False
                idle = 0
                if known and known[i]:
                    state, version, passed = _restored(known[i], k)
                    since = version
                    continue
            elif idle >= IDLE_STEPS:
                idle = 0
                i = skip(i, bisect_right(tids, cur, i)) - 1
                continue
            version += 1
            outcome, mean, score = state.step(nvs[i], avs[i], pts[i], ots[i], tts[i])
            idle = idle + 1 if outcome == "skipped" else 0
            if mode == "steps":
                out["title_id"].append(cur)
                out["version"].append(version)
                out["ts_us"].append(tss[i])
                out["rating_seq"].append(rss[i])
                out["basics_seq"].append(bss[i])
                out["mean_votes"].append(mean)
                out["candidate_rating"].append(score)
                out["outcome"].append(outcome)
                out["total_movies_count"].append(state.n)
                out["total_voting_sum"].append(state.s)
                out["set_size"].append(len(state.entries))
            elif mode == "changelog":
                first = state.first_type()
                passes = first == movie_type
                if passes or passed:
                    out["title_id"].append(cur)
                    out["version"].append(version)
                    out["ts_us"].append(tss[i])
                    out["movies"].append(state.movies(cur) if passes else None)
                    out["total_movies_count"].append(state.n if passes else None)
                    out["total_voting_sum"].append(state.s if passes else None)
                    out["is_deleted"].append(not passes)
                    out["first_title_type"].append(first)
                passed = passes
        if out["title_id"]:
            yield flush()
    close_title()
    if out["title_id"]:
        yield flush()


def scored_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs eligible for the fold: a rating value is required to score."""
    return pairs.where(F.col("average_rating").isNotNull() & F.col("num_votes").isNotNull())


def fold_scores(pairs: DataFrame, mode: str = "snapshot", k: int = params.TOP_K,
                movie_type: str = params.MOVIE_TYPE,
                order: tuple[str, ...] = ("rating_seq", "basics_seq"), newest: bool = False,
                known: DataFrame | None = None) -> DataFrame:
    """Runs the fold over joined pairs (columns `PAIR_COLUMNS`).

    Pairs are folded by pair time, then the `order` columns (the arrival
    positions of the rating, then of the title record). The `steps` trace
    needs the default `rating_seq` and `basics_seq`. With `newest`, only the
    last row of each title leaves the task that folds it. `known` has rows of
    an earlier fold in the mode `state`, with which those titles go on.

    The shuffle is a single hash exchange on `title_id`; ordering is a
    within-partition sort, so no global sort or single-partition stage is
    involved.
    """
    ddl = {"snapshot": SNAPSHOT_DDL, "changelog": CHANGELOG_DDL, "steps": STEPS_DDL, "state": STATE_DDL}[mode]
    prepared = scored_pairs(pairs).select(
        "title_id", F.unix_micros("ts").alias("ts_us"), *order,
        "primary_title", "original_title", "title_type", "average_rating", "num_votes",
    )
    if known is not None:
        earlier = F.struct(*[c for c in known.columns if c != "title_id"])
        first = {"ts_us": F.lit(-2**62)} | {c: F.lit(0) for c in [*order, "average_rating", "num_votes"]}
        prepared = prepared.unionByName(known.select(
            "title_id", earlier.alias("known"), *[v.cast(prepared.schema[c].dataType).alias(c) for c, v in first.items()]),
            allowMissingColumns=True)
    prepared = prepared.repartition("title_id").sortWithinPartitions("title_id", "ts_us", *order)
    order = tuple(order)

    def run(batches):
        folded = fold_partition(batches, mode, k, movie_type, order)
        yield from last_of_runs(folded, "title_id") if newest else folded

    out = prepared.mapInArrow(run, ddl)
    if mode in ("snapshot", "state"):
        return out
    cols = [c for c in out.columns if c != "ts_us"]
    at = cols.index("version") + 1
    cols.insert(at, F.timestamp_micros("ts_us").alias("ts"))
    return out.select(*cols)
