"""Token ids of documents in Parquet files made for selective reads.

A file holds one row per document in ascending id order: `doc_id`, `part` (the
file's place in the order), `start` (ids before the document in its part),
`n_tokens`, and `ids`, a list column. Ids are dictionary- or delta-encoded;
row groups and pages are small and indexed, so that a reader that wants some
documents, or only the metadata, skips the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import cut_by_text, release_memory
from marquee.llm.word_ids import WordIds, in_a_row

# A blank with white space on both sides is encoded together with it, so such
# texts can't be cut at blanks.
WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
INNER_BLANK = rf"{WHITE} (?:{WHITE}|\z)"
# Text whose distinct words are looked up together. Bounds memory only.
CUT_BYTES = 2 << 20


class TextEncoder:
    """Encodes whole texts as a byte-level tokenizer does, each distinct word once.

    Such a tokenizer always cuts between an ASCII letter and an ASCII character
    that is none, and mostly before a blank. Texts that it may cut elsewhere,
    because of white space or a special token's name in them, are encoded as a
    whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Byte-level names of tokens write a blank as Ġ.
        self.begins = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.begins[[i for name, i in self.tokenizer.get_vocab().items() if name.startswith("Ġ")]] = True
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordIds(self._encode_words)

    def _encode_singly(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return in_a_row([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes plain words in a row, which takes half the time: each begins with its only token that has a blank."""
        plain = [w[0] == " " and w[1:].isalpha() for w in words]
        joined = [w for w, p in zip(words, plain, strict=True) if p]
        words[:] = joined + [w for w, p in zip(words, plain, strict=True) if not p]
        rows = ["".join(joined[i:i + 200]) for i in range(0, len(joined), 200)]
        found = [self._encode_singly(rows[i:i + 100])[0] for i in range(0, len(rows), 100)]
        ids, lengths = self._encode_singly(words[len(joined):])
        ids = np.concatenate([*found, ids])
        starts = np.flatnonzero(self.begins[ids[:len(ids) - lengths.sum()]])
        if len(starts) != len(joined):
            return self._encode_singly(words)
        return ids, np.concatenate([np.diff(starts, append=len(ids) - lengths.sum()), lengths])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has. A null text counts as empty."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, INNER_BLANK)
        for name in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, name))
        plain = pc.if_else(whole, "", texts)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(plain).to_numpy())])
        data = plain.buffers()[2] or pa.py_buffer(b"")
        chars = np.frombuffer(data, np.uint8)[:ends[-1]]
        letter = (chars | 32) - np.uint8(97) < 26
        cut = chars == 32
        cut[1:] |= letter[:-1] & ~letter[1:] & (chars[1:] < 128)
        cut[ends[:-1][np.diff(ends) > 0]] = True
        cuts = np.flatnonzero(cut)
        words = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(np.append(cuts, len(chars)).astype(np.int32)), data)
        words = words.dictionary_encode()
        ids, lengths = self.words.gather(self.words.find(words.dictionary.to_pylist())[words.indices.to_numpy()])
        counts = np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(cuts, ends)])
        if len(rows := np.flatnonzero(whole.to_numpy(zero_copy_only=False))):
            more, sizes = self._encode_singly(texts.take(pa.array(rows)).to_pylist())
            ids = np.insert(ids, np.repeat((np.cumsum(counts) - counts)[rows], sizes), more)
            counts[rows] = sizes
        return ids, counts


@cache
def encoder(tokenizer_file: str) -> TextEncoder:
    """This worker's encoder, which lasts over tasks."""
    return TextEncoder(tokenizer_file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = 0, encoding: str = "dictionary", row_group_bytes: int = 32 << 20,
                 page_bytes: int = 256 << 10, page_rows: int = 1000) -> None:
    """Encodes every whole text, appends `end_id` and writes the files to the new folder `path`.

    Ids are those that the tokenizer's own library gives with its default
    settings, so the name of a special token in a text becomes that token.
    `encoding` is "dictionary" or "delta". A null text counts as empty. Rows
    that repeat an id are all written, next to each other; null ids come first.
    """
    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = dict(ordered.dtypes)["doc_id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, start = encoder(tokenizer_file).encode, 0
        for batch in batches:
            for part in cut_by_text(batch, "text", CUT_BYTES):
                ids, counts = encode_texts(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                ends = np.concatenate([[0], np.cumsum(counts + 1)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(start + ends[:-1], pa.int64()), pa.array(counts + 1, pa.int32()), lists],
                    names=["doc_id", "start", "n_tokens", "ids"])
                start += int(ends[-1])
        release_memory()

    encoded = ordered.mapInArrow(encode, f"doc_id {kind}, start long, n_tokens int, ids array<int>")
    encoded.select("doc_id", F.spark_partition_id().alias("part"), "start", "n_tokens", "ids").write.options(**{
        "compression": "zstd",
        "parquet.writer.version": "PARQUET_2_0",  # delta encoding where a column has no dictionary
        "parquet.enable.dictionary": str(encoding == "dictionary").lower(),
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.row.count.limit": page_rows,
    }).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows, with `start` counted over all files.

    Selecting columns or filtering by `doc_id` reads only those columns and
    pages. Where a part begins comes from the metadata columns, one row a part.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
             .select("part", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("_before"))
            .select("doc_id", "start", "n_tokens", "ids"))


def with_checksums(tokens: DataFrame, out: str = "ids_crc32") -> DataFrame:
    """Replaces `ids` by their CRC-32 as little-endian unsigned 32-bit integers."""
    fields = [f for f in tokens.schema.fields if f.name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].data) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in fields], pa.array(sums, pa.int64())],
                                             names=[*[f.name for f in fields], out])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return tokens.mapInArrow(run, f"{schema}, {out} long")
