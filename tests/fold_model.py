"""A plain-Python model of the score and credits jobs, written independently
of the Spark plans: nested-loop joins and a set-based fold."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq

BAND_US = 300_000_000


def _us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def load(src_dir: str, table: str) -> list[dict]:
    rows, seen = [], set()
    for r in pq.read_table(os.path.join(src_dir, f"{table}.parquet")).to_pylist():
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        r["ts"] = _us(r["ts"])
        rows.append(r)
    return rows


def rating_pairs(ratings, basics, min_votes=500):
    by_title = defaultdict(list)
    for b in basics:
        by_title[b["title_id"]].append(b)
    out = []
    for r in ratings:
        if r["num_votes"] is None or not r["num_votes"] > min_votes:
            continue
        for b in by_title.get(r["title_id"], []):
            if abs(b["ts"] - r["ts"]) <= BAND_US:
                out.append(dict(title_id=b["title_id"], ts=max(r["ts"], b["ts"]), rseq=r["seq"], bseq=b["seq"],
                                p=b["primary_title"], o=b["original_title"], t=b["title_type"],
                                rating=r["average_rating"], votes=r["num_votes"]))
    return out


def _key(e):
    r, p, o, t = e
    return (r, p is not None, p or "", o is not None, o or "", t is not None, t or "")


def fold(pairs, k=10, movie="movie"):
    """Returns (snapshot, changelog, steps) dicts keyed by title."""
    groups = defaultdict(list)
    for p in pairs:
        if p["rating"] is None:
            continue
        groups[p["title_id"]].append(p)
    snap, log, steps = {}, [], []
    for tid, ps in groups.items():
        ps.sort(key=lambda p: (p["ts"], p["rseq"], p["bseq"]))
        m, n, s, was = set(), 0, 0, False
        for i, p in enumerate(ps, 1):
            v = p["votes"]
            mean = (s + v) // (n + 1)
            score = (v // mean) * p["rating"]
            e = (score, p["p"], p["o"], p["t"])
            if len(m) < k:
                outcome = "added"
                m = m | {e}
                n, s = n + 1, s + v
            else:
                first = min(m, key=_key)
                if first[0] < score:
                    outcome = "replaced"
                    m = (m - {first}) | {e}
                    n, s = n + 1, s + v
                else:
                    outcome = "skipped"
            ordered = sorted(m, key=_key)
            steps.append((tid, i, p["ts"], p["rseq"], p["bseq"], mean, score, outcome, n, s, len(m)))
            passes = ordered[0][3] == movie
            if passes:
                log.append((tid, i, p["ts"], ordered, n, s, False, ordered[0][3]))
            elif was:
                log.append((tid, i, p["ts"], None, None, None, True, ordered[0][3]))
            was = passes
        snap[tid] = (sorted(m, key=_key), n, s)
    return snap, log, steps


def explode(log):
    """Entries of live score versions: (title, version, position, ts, p, o, t, rating)."""
    out = []
    for tid, v, ts, ms, _, _, d, _ in log:
        if d:
            continue
        for i, (r, p, o, t) in enumerate(ms, 1):
            out.append((tid, v, i, ts, p, o, t, r))
    return out


def combine(log, credit_versions):
    """Pairs of live entries with credits versions (title, version, ts_us, names) in the band."""
    by_title = defaultdict(list)
    for c in credit_versions:
        by_title[c[0]].append(c)
    rows = []
    for tid, v, _, ts, p, o, _, _ in explode(log):
        titles = sorted({x for x in (p, o) if x is not None})
        for _, cv, cts, names in by_title.get(tid, []):
            if abs(cts - ts) <= BAND_US:
                rows.append((tid, v, cv, max(ts, cts), titles, list(names)))
    return rows
