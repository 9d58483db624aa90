"""Medians by counting equal those of sorted lists."""

import random
from statistics import median

from marquee.operators.medians import exact_medians


def test_medians_equal_sorted_lists(spark):
    rng = random.Random(3)
    groups = {
        "one": [7.5], "two": [1.0, 2.0], "zeros": [0.0] * 5 + [3.0], "between": [0.0, 0.0, 8.0, 8.0],
        "ties": [2.0] * 700 + [5.0] * 299, "close": [1 + i * 1e-6 for i in range(900)],
        "wide": [10 ** rng.uniform(-9, 9) for _ in range(1001)], "nulls": [None, 4.0, None, 6.0], "none": [None], None: [1.0, 3.0],
    }
    rows = [((name,), value) for name, values in groups.items() for value in values]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "who struct<name:string>, x double").repartition(7)
    got = {r.who.name: r["median"] for r in exact_medians(df, "who", "x").collect()}
    known = {name: [v for v in values if v is not None] for name, values in groups.items()}
    assert got == {name: median(values) for name, values in known.items() if values}


def test_medians_of_no_rows(spark):
    df = spark.createDataFrame([], "who string, x double")
    assert exact_medians(df, "who", "x").collect() == []
