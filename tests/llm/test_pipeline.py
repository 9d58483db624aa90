"""Each stage of the corpus pipeline, and all of them together, on small tables with odd rows."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, size string, target string, "
          "copies string, n_lines string, _row string, document string")
EXTRA = ("score", "size", "target", "copies", "n_lines", "_row", "document")
STAGES = dict(pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: random words, one text in several copies, nulls, empty and long texts, a repeated row."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    shared = "a line that many documents have"
    rows = [(i, f"{t}\n{shared}") for i, t in enumerate(texts)]
    rows += [(100 + i, texts[0]) for i in range(5)] + [(200, None), (201, ""), (202, " ".join(words * 40)), (None, texts[1] + " x"), (7, rows[7][1])]
    full = [(i, t, None if i == 3 else "en", None if i == 4 else f"s{(i or 0) % 3}", len(t or ""), *EXTRA) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for a made-up toxic word."""
    rng, path = random.Random(1), tmp_path_factory.mktemp("corpus")
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    labels = [(i, 1, i % 2) for i in range(10_000, 10_400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    docs = [(i, " ".join(rng.choices(words, k=40) + ["slurword"] * (3 * toxic)), "en", "s", 1) for i, _, toxic in labels]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(path / "documents.parquet"))
    return str(path)


def kept(rows):
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in rows)


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_keep_all_columns(spark, corpus, folder, name):
    got = STAGES[name](spark, corpus, folder)
    assert got.columns[:len(corpus.columns)] == corpus.columns
    assert [t for _, t in got.dtypes[:len(corpus.columns)]] == [t for _, t in corpus.dtypes]
    rows = got.collect()
    assert rows and all(tuple(r[5:12]) == EXTRA for r in rows)


def test_toxic_documents_go_and_others_stay(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    left = STAGES["toxicity"](spark, docs, folder).collect()
    assert {r.doc_id % 2 for r in left} == {0} and len(left) == 200


def test_lines_stay_in_the_first_document(spark, corpus, folder):
    rows = STAGES["repeated lines"](spark, corpus, folder).collect()
    assert len(rows) == corpus.count()
    assert [r.doc_id for r in rows if "many documents" in (r.text or "")] == [0]
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)


def test_one_of_each_group_of_copies_stays(spark, corpus, folder):
    before, after = kept(corpus.collect()), kept(STAGES["near duplicates"](spark, corpus, folder).collect())
    copies = {100, 101, 102, 103, 104}
    assert len([i for i, _ in after if i in copies]) == 1 and [i for i, _ in after].count(7) == 1
    assert {i for i, _ in before} - {i for i, _ in after} <= copies | {-1, 201, 200}


def test_the_mix_repeats_documents_at_most_twice(spark, corpus, folder):
    before, after = kept(corpus.collect()), kept(STAGES["source mix"](spark, corpus, folder).collect())
    assert set(after) <= set(before) and max(after.count(r) for r in set(after)) <= 4


def test_whole_pipeline(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    assert rows and all(r.piece_ids and "slurword" not in r.text for r in rows if r.text)
    assert rows[0].__fields__ == ["doc_id", "text", "lang", "source", "n_chars", "piece_ids"]
