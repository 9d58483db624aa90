"""Removes lines that an earlier document already has, batch by batch.

The hashes of all lines seen so far are kept in sorted runs, each with the
first document that holds it. A new batch is anti-joined with the runs, and
what is new becomes a run of its own. Whenever a level has enough runs, they
are merged into one run of the next level, so that a batch meets few runs and
every hash is rewritten only as often as there are levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import release_memory, stored, texts_as_bytes

HASH = ["h1", "h2"]


def line_key(line: bytes) -> bytes:
    """What lines are compared by: ASCII white space stripped, A-Z in lower case."""
    return line.strip().lower()


def key_hash(key: bytes) -> tuple[int, int]:
    """A 128-bit hash as two signed integers."""
    d = xxhash.xxh3_128_digest(key)
    return int.from_bytes(d[:8], "big", signed=True), int.from_bytes(d[8:], "big", signed=True)


def _long_enough(key: bytes, least: int) -> bool:
    return len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least)


def line_hashes(docs: DataFrame, doc_id: str, text: str, least: int) -> DataFrame:
    """The distinct line hashes of each document: doc, h1, h2. Rows without an id own no lines and are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first, second = [], [], []
            for i, t in zip(batch.column(0).to_pylist(), texts_as_bytes(batch, text), strict=True):
                for k in {k for k in map(line_key, t.split(b"\n")) if _long_enough(k, least)}:
                    a, b = key_hash(k)
                    ids.append(i), first.append(a), second.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, first, second)], names=["doc", *HASH])
        release_memory()

    owners = docs.where(F.col(doc_id).isNotNull())
    return owners.select(F.col(doc_id).cast("long").alias("doc"), text).mapInArrow(run, "doc long, h1 long, h2 long")


class SeenLines:
    """The line hashes of all batches so far, in levels of sorted runs."""

    def __init__(self, runs_per_level: int = 2):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> DataFrame | None:
        """All runs together. No hash is in two of them."""
        out = None
        for run in (r for level in self.levels for r in level):
            out = run if out is None else out.union(run)
        return out

    def add(self, run: DataFrame, level: int = 0) -> None:
        """Stores a run of new hashes, and merges the level into the next one when it is full."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.repartitionByRange(*HASH).sortWithinPartitions(*HASH), f"run-{level}"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            merged = full[0]
            for other in full[1:]:
                merged = merged.union(other)
            self.add(merged, level + 1)


def drop_seen_lines(batch: DataFrame, seen: SeenLines, doc_id: str = "doc_id", text: str = "text",
                    least: int = 10) -> DataFrame:
    """Removes from a batch the lines that belong to another document, and remembers the batch's own.

    A line belongs to the first document that holds it: one of an earlier
    batch, or else the smallest id in this one. That document keeps all its
    copies. Lines whose key has fewer than `least` characters always stay.
    Returns the batch with the remaining lines in `text`, and the columns
    `n_lines` (before) and `n_dropped`. A null or empty text is one empty
    line. Ids are integers; rows that repeat one count as one document, and
    rows without an id keep their lines.
    """
    hashes = stored(line_hashes(batch, doc_id, text, least), "line-hashes")
    own = hashes.groupBy(*HASH).agg(F.min("doc").alias("first"))
    runs = seen.runs()
    seen.add(own if runs is None else own.join(runs.hint("merge"), HASH, "left_anti"))
    repeated = (hashes.join(seen.runs(), HASH).where("doc <> first")
                .groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("h1").alias("_repeated")))
    batch = batch.drop("n_lines", "n_dropped")
    joined = batch.join(repeated, F.col(doc_id) == F.col("_doc"), "left").drop("_doc")
    names = batch.columns
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema] + ["n_lines long", "n_dropped long"])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept, before, dropped = [], [], []
            for t, gone in zip(texts_as_bytes(b, text), b.column("_repeated").to_pylist(), strict=True):
                lines = t.split(b"\n")
                left = lines
                if gone:
                    gone = set(gone)
                    left = [x for x in lines if not (_long_enough(k := line_key(x), least) and key_hash(k)[0] in gone)]
                kept.append(b"\n".join(left)), before.append(len(lines)), dropped.append(len(lines) - len(left))
            columns = [pa.array(kept, pa.binary()).cast(pa.string()) if n == text else b.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                                             names=[*names, "n_lines", "n_dropped"])
        release_memory()

    return joined.mapInArrow(rebuild, schema)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 10,
                        batches: int = 4) -> DataFrame:
    """Removes repeated lines from a whole table, in batches of ascending ids.

    Every line stays only in the document with the smallest id that holds it.
    See `drop_seen_lines` for the columns returned.
    """
    parts = [i / batches for i in range(1, batches)]
    cuts = sorted(set(docs.approxQuantile(doc_id, parts, 0.01))) if parts else []
    seen, out = SeenLines(), None
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        part = docs
        if low is not None:
            part = part.where(F.col(doc_id) > int(low))
        if high is not None:
            part = part.where((F.col(doc_id) <= int(high)) | F.col(doc_id).isNull() & F.lit(low is None))
        elif low is None:
            part = docs
        part = drop_seen_lines(part, seen, doc_id, text, least)
        out = part if out is None else out.union(part)
    return out
