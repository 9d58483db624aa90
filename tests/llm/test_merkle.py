"""The Merkle manifest against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marquee.llm.merkle import folded, proof_digest, row_digest, with_proofs


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves, fanout):
    """The root of some digests, and the siblings of each on its way there."""
    nodes, proofs, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [hashed(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows, fanout):
    """{(doc_id, text): (leaf, subroot, root, proof)}; the group is a row's third value."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], hashed(*map(field, row)), row))
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in ordered:
        groups[g].sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
        trees[g] = tree([leaf for _, leaf, _ in groups[g]], fanout)
    root, above = tree([trees[g][0] for g in ordered], fanout)
    return sorted((leaf, trees[g][0], root, proof + above[n]) for n, g in enumerate(ordered)
                  for (_, leaf, _), proof in zip(groups[g], trees[g][1], strict=True))


SCHEMA = "doc_id long, text string, lang string, root string"


@pytest.mark.parametrize("fanout", [2, 8])
@pytest.mark.parametrize("sizes", [{"de": 1}, {"en": 9, "de": 64, None: 1, "": 65}, {f"g{i}": i % 4 + 1 for i in range(70)}])
def test_manifest_equals_plain_tree(spark, sizes, fanout):
    rows = [(i * 7 % 101, f"{g} é {i}", g, "x") for g, n in sizes.items() for i in range(n)]
    if len(rows) > 100:
        rows += [(None, None, "de", None), (3, "", "de", None), (3, "", "de", None), (5, "x" * 200_000, "en", "")]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest(*[F.col(c) for c in ["doc_id", "text", "lang", "root"]]))
    got = with_proofs(table, "leaf", "doc_id", "lang", fanout)
    assert got.columns == ["doc_id", "text", "lang", "leaf", "subroot", "root", "proof"]
    got = got.withColumn("sum", proof_digest(F.col("proof"))).withColumn("up", folded(F.col("leaf"), F.col("proof")))
    got = got.withColumn("wrong", folded(F.sha2("leaf", 256), F.col("proof"))).collect()
    want = expected(rows, fanout)
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == want
    for r in got:
        assert r.up == r.root != r.wrong and r.sum == hashed(*[a + b for a, b in r.proof])


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.col("text"))
    assert with_proofs(table, "leaf", "doc_id", "lang").collect() == []


def test_without_groups(spark):
    table = spark.range(20).withColumn("leaf", F.sha2(F.col("id").cast("string"), 256))
    root, _ = tree([hashed(str(i)) for i in range(20)], 8)
    assert {(r.subroot, r.root) for r in with_proofs(table, "leaf", "id").collect()} == {(root, root)}
