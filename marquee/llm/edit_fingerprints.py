"""Document fingerprints that follow the edit distance.

Every text is read by the same random walk: at each output position, a random
table says for the character under the pointer whether the pointer moves on.
Texts a few edits apart fall back into step after each edit, so the output
strings differ in few places: edit distance becomes Hamming distance. A
fingerprint samples the output at random positions, one bit each.

A search for like texts samples some of those bits for each of many bands.
Fingerprints that agree in a band are compared on all bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import stored, texts, with_arrow_columns

BITS = 256
CLASSES = 64  # characters are told apart by a hash into so many classes
PERIOD = 4096  # the walk's random table repeats after so many output positions
TRIES = 24
# Characters that are walked over side by side; bounds memory.
CELLS = 4 << 20
# A search compares fingerprints that agree in all sampled bits of a band. Of pairs with a likeness
# of 0.8, which differ in a tenth of the bits, 98 of 100 do; of nearer ones almost all.
BANDS = 48
BAND_BITS = 24


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shared randomness: how long a character of a class stays when reached at a position, the bits
    of the classes in each of the samples, and the sampled positions by the output's length."""
    rng = np.random.default_rng(20)
    moves = rng.integers(0, 2, (CLASSES, 2 * PERIOD), np.uint8)
    moves[:, PERIOD:] = moves[:, :PERIOD]
    moves[:, -1] = 1
    at = np.where(moves == 1, np.arange(2 * PERIOD), 4 * PERIOD)
    stays = (np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1] - np.arange(2 * PERIOD) + 1)[:, :PERIOD]
    bits = rng.integers(0, 2, (CLASSES, BITS), np.uint8)
    # For outputs of up to 2^m positions: tries are points of the upper half,
    # or -1 for the sample of the lower half. Outputs of nearly the same
    # length then sample the same positions.
    full, tries = np.zeros((40, BITS), np.int64), np.zeros((40, BITS, TRIES), np.int64)
    for m in range(1, 40):
        half = 1 << (m - 1)
        tries[m] = np.where(rng.integers(0, 2, (BITS, TRIES)) == 1, half + rng.integers(0, half, (BITS, TRIES)), -1)
        tries[m, :, -1] = -1
        full[m] = np.where(tries[m, :, 0] < 0, full[m - 1], tries[m, :, 0])
    return stays.astype(np.int32).ravel(), bits, full, tries


def sampled_positions(length: int) -> np.ndarray:
    """One random position below `length` per bit."""
    _, _, full, tries = tables()
    m = (length - 1).bit_length()
    first = (tries[m] < length).argmax(axis=1)
    chosen = tries[m][np.arange(BITS), first]
    return np.where(chosen < 0, full[m - 1], chosen)


def fingerprints(batch: list[str]) -> np.ndarray:
    """The fingerprints of whole texts, one row of bytes each. An empty text has only zeros."""
    stays, bits, _, _ = tables()
    out = np.zeros((len(batch), BITS // 8), np.uint8)
    lengths = np.array([len(t) for t in batch], np.int64)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    while len(order):
        longest = lengths[order[0]]
        group, order = np.split(order, [min(len(order), max(1, CELLS // longest))])
        sizes = lengths[group]
        classes = np.zeros((len(group), longest), np.int32)
        for row, i in enumerate(group):
            points = np.frombuffer(batch[i].encode("utf-32-le", "surrogatepass"), np.uint32)
            classes[row, :len(points)] = (points * np.uint32(2654435761)) >> np.uint32(26)
        across = np.ascontiguousarray(classes.T) * PERIOD
        reached = np.zeros((longest + 1, len(group)), np.int32)
        # Longer texts come first, so those that still run are a prefix.
        running = np.searchsorted(-sizes, -np.arange(longest), side="left")
        for i in range(longest):
            n = running[i]
            now = reached[i, :n]
            np.add(now, stays[across[i, :n] + (now & (PERIOD - 1))], out=reached[i + 1, :n])
        reached = np.ascontiguousarray(reached.T)
        for row, i in enumerate(group):
            ends = reached[row, 1:sizes[row] + 1]
            at = np.searchsorted(ends, sampled_positions(int(ends[-1])), side="right")
            out[i] = np.packbits(bits[classes[row, at], np.arange(BITS)])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1: how much more often than by chance the bits agree."""
    differing = np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)
    return np.maximum(0.0, 1 - 2 * differing / BITS)


@cache
def band_positions() -> np.ndarray:
    """The bits that each band samples."""
    rng = np.random.default_rng(21)
    return np.array([rng.choice(BITS, BAND_BITS, replace=False) for _ in range(BANDS)])


def with_fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of every whole text as a list of longs. A null text counts as empty."""
    def compute(batch: pa.RecordBatch) -> list:
        words = fingerprints(texts(batch, text)).view(">i8").astype(np.int64)
        return [_lists(words, pa.int64())]

    return with_arrow_columns(docs, [T.StructField(out, T.ArrayType(T.LongType()))], compute)


def similar_fingerprints(wanted: DataFrame, prints: DataFrame, least: float = 0.8) -> DataFrame:
    """For each fingerprint wanted, those of `prints` with a likeness of at least `least`, itself included.

    Both tables have a column `fingerprint`, as `with_fingerprints` adds it;
    other columns aren't read. Returns each pair once, however many rows share
    the fingerprints: `wanted`, `fingerprint`, `likeness`. Rows are found by
    joining their fingerprint. A null fingerprint is like none.
    """
    def banded(table: DataFrame, name: str) -> DataFrame:
        unique = table.select("fingerprint").where("fingerprint is not null").distinct()
        in_bands = with_arrow_columns(unique, [T.StructField("bands", T.ArrayType(T.IntegerType()))], _bands)
        return in_bands.select(F.col("fingerprint").alias(name), F.explode("bands").alias("band"))

    a, b = F.col("wanted"), F.col("found")
    differing = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(BITS // 64)), F.lit(0))
    return (banded(wanted, "wanted").join(banded(prints, "found"), "band")
            .select("wanted", b.alias("fingerprint"), F.greatest(F.lit(0.0), 1 - 2 * differing / BITS).alias("likeness"))
            .where(F.col("likeness") >= least).distinct())


def _bands(batch: pa.RecordBatch) -> list:
    """For each fingerprint its sampled bits in every band, with the band's number above them."""
    words = np.array(batch.column("fingerprint").to_pylist(), np.int64).reshape(-1, BITS // 64)
    bits = np.unpackbits(words.astype(">i8").view(np.uint8), axis=1)
    sampled = bits[:, band_positions()].astype(np.int32) @ (1 << np.arange(BAND_BITS, dtype=np.int32))
    return [_lists(sampled + (np.arange(BANDS, dtype=np.int32) << BAND_BITS), pa.int32())]


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), kind))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the beginning of another."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


SCHEMA = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compared(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """One row per text: its fingerprint, and its likeness to its edited form and to the text that follows."""
    changed = [edited(t, f) for t, f in zip(texts, following, strict=True)]
    n = len(texts)
    # A text that follows is mostly the next one of the batch.
    others = [f for i, f in enumerate(following) if i + 1 == n or f is not texts[i + 1]]
    prints = fingerprints([*texts, *changed, *others])
    own, new, rest = prints[:n], prints[n:2 * n], iter(prints[2 * n:])
    after = np.array([own[i + 1] if i + 1 < n and f is texts[i + 1] else next(rest) for i, f in enumerate(following)])
    columns = [
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
        pa.array([p.tobytes().hex() for p in own]), pa.array([p.tobytes().hex() for p in new]),
        pa.array(likeness(own, new)), pa.array(likeness(own, after)),
    ]
    names = [f.split(" ")[0] for f in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", *names])


def edit_probe(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints every whole text and compares it with an edited form and with the next text.

    Texts follow each other by ascending id, and the first follows the last;
    rows that repeat an id are ordered by text. A null text counts as empty, a
    null id comes first. The table is range-partitioned, and each task reads
    its texts in order. Only the last text of a task lacks its successor:
    those few are looked up afterwards.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = dict(plain.dtypes)["doc_id"]

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            texts += batch.column("text").to_pylist()
            if len(texts) > 1:
                yield compared(pa.array(ids[:-1], id_type), texts[:-1], texts[1:])
                ids, texts = ids[-1:], texts[-1:]
        if texts:  # its successor is in another task
            last = compared(pa.array(ids, id_type), texts, [""])
            yield last.set_column(2, "edited_sha256", pa.nulls(1, pa.string()))

    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    rows = (plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(in_order, f"doc_id {kind}, {SCHEMA}").withColumn("part", F.spark_partition_id()))
    rows = stored(rows, "edit-fingerprints")
    # One row per task: its last id, and the first id of the next task with rows.
    order = Window.orderBy("part")
    edges = rows.groupBy("part").agg(F.min(F.struct("doc_id")).alias("first"), F.max(F.struct("doc_id")).alias("last"))
    edges = edges.select(F.col("last.doc_id").alias("last"), F.coalesce(
        F.lead("first").over(order), F.first("first").over(order))["doc_id"].alias("next"))
    edges = stored(edges, "edges")

    def looked_up(column: str, pick) -> DataFrame:
        wanted = edges.select(F.col(column).alias("wanted")).distinct()
        return (plain.join(F.broadcast(wanted), F.col("doc_id").eqNullSafe(F.col("wanted")))
                .groupBy(F.col("doc_id").alias(column)).agg(pick("text").alias(f"{column}_text")))

    last, first = looked_up("last", F.max), looked_up("next", F.min)
    pairs = (edges.join(last, edges["last"].eqNullSafe(last["last"])).drop(last["last"])
             .join(first, edges["next"].eqNullSafe(first["next"])).select(edges["last"], "last_text", "next_text"))

    def singly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield compared(b.column(0), b.column(1).to_pylist(), b.column(2).to_pylist())

    return rows.where("edited_sha256 is not null").drop("part").union(
        pairs.mapInArrow(singly, f"doc_id {kind}, {SCHEMA}"))
