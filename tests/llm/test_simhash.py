"""Fingerprints and groups against direct computations."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import simhash
from marquee.llm.components import connected_components


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(values, distance=3):
    """Smallest index reachable over links of at most `distance` bits."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if group[j] > group[i] and (a ^ b).bit_count() <= distance:
                    group[j], changed = group[i], True
    return group


TEXTS = ["", None, "   ", "One", "one TWO", "a b c d e", "A\tb\nc  d e", "É b c d", "é b c d", "x y z", "word " * 5000,
         "Größe ß İ 漢字 \U0001F600 ok", "a b c d e"]


def test_fingerprints_match_the_definition(table):
    rows = simhash.with_fingerprints(table(enumerate(TEXTS))).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}


def near_values(rng, n):
    """Fingerprints in clusters: chains and clouds of values a few bits apart."""
    out = []
    while len(out) < n:
        v = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 5, 15])):
            out.append(v)
            for _ in range(rng.choice([0, 1, 2, 3, 3, 4])):
                v ^= 1 << rng.randrange(64)
    return out[:n]


@pytest.mark.parametrize("pairs_up_to", [1000, 3])
def test_groups_match_all_pairs(spark, pairs_up_to):
    values = near_values(random.Random(5), 300)
    distinct = sorted(set(values))
    signed = [(v - 2**64 if v >> 63 else v,) for v in distinct]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "fp long"), 3, pairs_up_to).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 3 for r in links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r.node % 2**64: r.component for r in found.collect()}
    want = plain_components(distinct)
    same = {}
    for i, v in enumerate(distinct):
        same.setdefault(want[i], set()).add(got.get(v, ("alone", v)))
    assert all(len(s) == 1 for s in same.values())
    assert len(set.union(*same.values())) == len(same)


def test_long_chains_become_one_component(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(edges.union(edges.limit(3))).collect()
    assert {r.component for r in rows} == {1} and sorted(r.node for r in rows) == list(range(1, 201))


def test_documents_are_grouped_by_smallest_id(table):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(9, base), (4, base), (7, base + " tail"), (3, "something else entirely here"), (5, None), (6, ""), (6, "")]
    got = simhash.near_duplicates(table(rows).withColumn("fingerprint", F.lit("kept elsewhere"))).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (4, 4), (5, 5), (6, 5), (6, 5), (7, 4), (9, 4)]


def test_no_documents(table):
    assert simhash.near_duplicates(table([])).collect() == []


def test_one_row_of_each_group_stays_when_ids_repeat(spark, table):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcde")
    rows = [(1, a), (2, a), (2, b), (7, c), (7, c), (None, a), (None, d), (None, d), (None, e)]
    kept = corpus_pipeline.without_near_duplicates(spark, table(rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, d), (0, e), (1, a), (2, b), (7, c)]
