"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from marquee.llm.spelling import LETTERS, runs_of_letters, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(words, least_length=5, least_count=3, times=2):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if n >= least_count and len(w) >= least_length}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    out = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return out


def found(spark, words, **options):
    table = spark.createDataFrame([(w, 7) for w in words], "word string, form int")
    rows = [tuple(r) for r in spelling_variants(table, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    letters = "aabbcé"
    words = ["".join(rng.choices(letters, k=rng.randint(4, 7))) for _ in range(4000)]
    words += rng.choices(words[:40], k=2000) + [None, "", "a"] * 5
    want = expected(words)
    assert any(row[1] for row in want) and any(row[2] != row[0] and row[2] != row[1] for row in want)
    assert found(spark, words) == want


def test_long_words_and_repeated_letters(spark):
    long = "ab" * 33
    words = []
    for n, w in enumerate(["hello", "helo", "hellló", "helllo", "a" * 63, "a" * 64, "a" * 65, "a" * 66, "a" * 67, long, long[:-1],
                           long[:9] + "x" + long[10:], long + "a", long[:30] + "zz" + long[32:], "q" * 3000, "q" * 3001]):
        words += [w] * (n + 2)
    want = expected(words, 4, 2, 1.1)
    assert found(spark, words, least_length=4, least_count=2, times=1.1) == want


def test_ends_of_chains(spark):
    words = [w for n, w in enumerate(["abcdefgh", "abcdefgx", "abcdefyx", "abcdezyx", "abcdwzyx", "abcvwzyx"]) for _ in range(3 ** n * 3)]
    assert {row[2] for row in found(spark, words)} == {"abcvwzyx"}


def test_empty_tables(spark):
    assert found(spark, []) == set()
    assert found(spark, [None, "one"]) == set()


def test_runs_of_letters(spark):
    texts = [(1, "Ça VA-t-il? Été×ABC 12x"), (2, None), (3, ""), (4, "!?"), (None, "Straße ÀB Łódź"), (None, "Straße ÀB Łódź")]
    got = runs_of_letters(spark.createDataFrame([(*t, "w") for t in texts], "doc_id long, text string, word string"))
    upper = {c: c + 32 for c in range(65, 91)}
    want = Counter((i, w.translate(upper)) for i, t in texts for w in re.findall(LETTERS, t or ""))
    assert Counter(map(tuple, got.collect())) == want
