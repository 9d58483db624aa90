"""Columns over lists of found spans: arrays of (kind, start, end) structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_text(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    """Only the spans of some kinds, in the same order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
