"""Equi-join with a symmetric time band, split into time buckets.

A plain `l.key == r.key AND r.ts BETWEEN l.ts - W AND l.ts + W` makes a
sort-merge join compare every pair of rows sharing a key: a key holding a
third of the data turns into one task evaluating a cross product. Here both
sides carry a bucket `floor(ts / W)`. One side is offered to buckets
`b - 1`, `b` and `b + 1`, which hold every row of the other side that can
fall inside its band, and the join runs on `(key, bucket)`. Each matching
pair meets in exactly one bucket (the un-fanned row's), so no pair is lost
or repeated, and a hot key spreads over its time span. AQE's skew-join split
still covers a key that is hot inside a single bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_band_bucket"


def _slot(ts: str, band_seconds: int) -> Column:
    width = int(band_seconds) * 1_000_000
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(width)).cast("long")


def bucketed(df: DataFrame, ts: str, band_seconds: int, name: str = BUCKET) -> DataFrame:
    """Adds the band-width slot of `ts`."""
    return df.withColumn(name, _slot(ts, band_seconds))


def fanned_out(df: DataFrame, ts: str, band_seconds: int, name: str = BUCKET) -> DataFrame:
    """Adds the three slots a band around `ts` can reach, one row each."""
    b = _slot(ts, band_seconds)
    return df.withColumn(name, F.explode(F.array(b - 1, b, b + 1)))


def _band(inner_ts: Column, outer_ts: Column, band_seconds: int) -> Column:
    w = F.expr(f"INTERVAL {int(band_seconds)} SECONDS")
    return inner_ts.between(outer_ts - w, outer_ts + w)


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[tuple[str, str]],
    left_ts: str,
    right_ts: str,
    band_seconds: int | None,
    how: str = "inner",
    fan: str = "left",
) -> DataFrame:
    """Joins rows with equal keys whose times lie within `band_seconds`.

    `keys` pairs a left column with a right column; all other column names
    must differ between the sides. Both ends of the band are included. With
    `band_seconds=None` the band is dropped (static catalogue join).

    `how` is `inner`, `left_semi` or `left_anti`; semi and anti joins fan the
    right side so that each left row is judged once. For inner joins `fan`
    names the side to replicate three times (pick the smaller one). The
    result keeps the un-fanned side's bucket as `_band_bucket`, so an
    aggregation grouped by the key and that bucket reuses the join's
    partitioning; drop it when done.
    """
    if band_seconds is None:
        cond = [left[lk] == right[rk] for lk, rk in keys]
        return left.join(right, cond, how)
    if how in ("left_semi", "left_anti"):
        fan = "right"
    elif how != "inner":
        raise ValueError(f"unsupported band join type: {how}")
    if fan == "left":
        lb = fanned_out(left, left_ts, band_seconds, "_fan_bucket")
        rb = bucketed(right, right_ts, band_seconds)
        cond = [lb[lk] == rb[rk] for lk, rk in keys]
        cond += [lb["_fan_bucket"] == rb[BUCKET], _band(rb[right_ts], lb[left_ts], band_seconds)]
        return lb.join(rb, cond, how).drop("_fan_bucket")
    lb = bucketed(left, left_ts, band_seconds)
    rb = fanned_out(right, right_ts, band_seconds, "_fan_bucket")
    cond = [lb[lk] == rb[rk] for lk, rk in keys]
    cond += [lb[BUCKET] == rb["_fan_bucket"], _band(rb[right_ts], lb[left_ts], band_seconds)]
    out = lb.join(rb, cond, how)
    return out if how != "inner" else out.drop("_fan_bucket")
