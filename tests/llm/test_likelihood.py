"""Likelihood over all segmentations against plain recursion, and word counts against plain Python."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from marquee.llm.likelihood import PieceModel, fit_pieces, with_likelihood


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(model, word):
    """(probability, pieces) of every way to cut a word."""
    if not word:
        return [(1.0, [])]
    out = []
    for end in range(1, len(word) + 1):
        piece = model.pieces.ids.get(word[:end])
        ids = [piece] if piece is not None else []
        if end == 1 and piece is None:
            ids = [int(model.pieces.bytes[b]) for b in word[0].encode()]
        if ids:
            p = math.exp(sum(model.log_p[i] for i in ids))
            out += [(p * q, ids + rest) for q, rest in segmentations(model, word[end:])]
    return out


WORDS = ["the", "there", "straße", "a", "łódź", "naïve", "x🦖y", "aaaaaa", "▁", "1234"]


def test_words_sum_over_all_segmentations(model_file):
    model, counts = PieceModel(model_file), np.arange(1, len(WORDS) + 1)
    got, expected = model.log_probabilities(WORDS, counts)
    want = np.zeros(len(model.log_p))
    for word, n, log_p in zip(WORDS, counts, got, strict=True):
        ways = segmentations(model, "▁" + word)
        total = sum(p for p, _ in ways)
        assert log_p == pytest.approx(math.log(total))
        for p, ids in ways:
            np.add.at(want, ids, n * p / total)
    assert expected == pytest.approx(want, abs=1e-9)


def test_fit_raises_the_training_words(spark, model_file):
    rows = [(w, 10 * n + 1) for n, w in enumerate(WORDS)] + [("", 5), ("unseen", 0)]
    before, once = PieceModel(model_file), fit_pieces(spark.createDataFrame(rows, "word string, n long"), model_file)
    weights = [n for _, n in rows[:-2]]
    assert once.log_probabilities(WORDS)[0] @ weights > before.log_probabilities(WORDS)[0] @ weights
    assert np.exp(once.log_p).sum() == pytest.approx(1)


TEXTS = ["The cat sat", "the\tCAT \n sat.", "", None, "   ", "É é x É", "z" * 50_000, "the end " * 3000, "the cat sat"]


def test_scores_equal_plain_counts(spark, model_file):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choices(["a", "The", "cat", "dog,", "ü"], k=rng.randint(0, 30))) for _ in range(60)]
    rows = [(i % 50, t, i % 3 != 0 if i else None, "old") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string").repartition(3)
    got = with_likelihood(table, model_file, "learn", block_bytes=300)
    assert got.columns == ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def split(text):
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]

    counts = Counter(w for _, t, learn, _ in rows if learn for w in split(t))
    total, model = sum(counts.values()), fit_pieces(spark.createDataFrame(list(counts.items()), "word string, n long"), model_file)
    every = sorted({w for t in texts for w in split(t)} - {""})
    word_score = dict(zip(every, model.log_probabilities(every)[0] / math.log(10), strict=True)) | {"": model.log_p[model.end] / math.log(10)}
    want = sorted((i, bool(learn), len(ws := split(t)), sum(w in counts for w in ws), total,
                   round(sum(math.log10((counts[w] + .5) / (total + .5 * (len(counts) + 1))) for w in ws), 5),
                   round(sum(word_score[w] for w in ws), 4)) for i, t, learn, _ in rows)
    assert sorted((r[0], bool(r[1]), *r[2:5], round(r[5], 5), round(r[6], 4)) for r in got.collect()) == want


def test_tables_without_rows_or_training(spark, model_file):
    schema = "doc_id long, text string, learn boolean"
    assert with_likelihood(spark.createDataFrame([], schema), model_file, "learn").collect() == []
    row, = with_likelihood(spark.createDataFrame([(1, "a b", False)], schema), model_file, "learn").collect()
    assert row[2:5] == (3, 0, 0) and row.base_score == 0 and row.score < 0
