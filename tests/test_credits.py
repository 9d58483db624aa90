"""Versions of a title's names equal those of one pass over its credits."""

import datetime as dt
import random

from marquee.plans.credits import credits_changelog_from


def test_versions_carry_over_slices_of_time(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = [(title, start + dt.timedelta(minutes=rng.randrange(minutes)), i, i % 3, rng.choice(["Ann", "Bo", "Cy", "Di", "", None]))
            for i, (title, minutes) in enumerate([("hot", 9000)] * 300 + [("short", 5)] * 20 + [(None, 3000)] * 20)]
    pairs = spark.createDataFrame(
        rows, "title_id string, ts timestamp, principal_seq long, name_seq long, primary_name string").repartition(5)
    names, versions, want = {}, {}, []
    for title, ts, _, _, name in sorted(rows, key=lambda r: r[1:4]):
        if name is not None:
            names.setdefault(title, set()).add(name)
            versions[title] = versions.get(title, 0) + 1
            want.append((title, versions[title], ts, sorted(names[title])))
    got = [tuple(r) for r in credits_changelog_from(pairs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
