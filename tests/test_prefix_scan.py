"""Global running values against brute force, across many range partitions."""

import datetime as dt
import random

import pytest

from marquee.operators.prefix_scan import running_max_before, running_mean


def _rows(seed, n, groups):
    # Random rows made up for the test: (group, seq, ts, value).
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 3, 4)
    return [(rnd.choice(groups), i, t0 + dt.timedelta(seconds=rnd.randint(0, 5000)), rnd.randint(0, 50))
            for i in rnd.sample(range(10 * n), n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grouped_running_max_before(spark, seed):
    data = _rows(seed, 300, ["a", "b", "c"])
    df = spark.createDataFrame(data, "g string, seq long, ts timestamp, v long")
    got = {(r["g"], r["seq"]): r["m"] for r in
           running_max_before(df, ["seq"], "ts", "m", partitions=7, group="g").collect()}
    want = {}
    for g in "abc":
        best = None
        for _, seq, ts, _ in sorted((x for x in data if x[0] == g), key=lambda x: x[1]):
            want[(g, seq)] = best
            best = ts if best is None else max(best, ts)
    assert got == want


@pytest.mark.parametrize("length", [1, 7, 10_000])
def test_running_max_goes_on_from_span_to_span(spark, length):
    data = _rows(8, 200, ["a"])
    df = spark.createDataFrame(data, "g string, seq long, ts timestamp, v long")
    got = {r["seq"]: r["m"] for r in running_max_before(df, ["seq"], "ts", "m", length=length).collect()}
    best = None
    for _, seq, ts, _ in sorted(data, key=lambda x: x[1]):
        assert got[seq] == best
        best = ts if best is None else max(best, ts)


def test_running_max_before_with_seed(spark):
    data = _rows(4, 100, ["a"])
    df = spark.createDataFrame(data, "g string, seq long, ts timestamp, v long")
    seed = dt.datetime(2024, 3, 4, 0, 30)
    micros = int(seed.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    got = {r["seq"]: r["m"] for r in running_max_before(df, ["seq"], "ts", "m", partitions=5,
                                                            seed_micros=micros).collect()}
    best = seed
    for _, seq, ts, _ in sorted(data, key=lambda x: x[1]):
        assert got[seq] == best
        best = max(best, ts)


def test_running_mean(spark):
    data = _rows(5, 250, ["a"])
    df = spark.createDataFrame(data, "g string, seq long, ts timestamp, v long")
    got = {r["seq"]: r["mean"] for r in running_mean(df, ["ts", "seq"], "v", "mean", partitions=6).collect()}
    total = count = 0
    for _, seq, _, v in sorted(data, key=lambda x: (x[2], x[1])):
        total, count = total + v, count + 1
        assert got[seq] == total / count


def test_scans_carry_across_small_arrow_batches(spark):
    # Five rows per Arrow batch: carries cross batch and group edges.
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        test_grouped_running_max_before(spark, 7)
        test_running_mean(spark)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
