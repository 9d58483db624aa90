"""Scores texts by their probability under a unigram model of subword pieces.

A text can be cut into the pieces of a vocabulary in many ways; its probability
is the sum over all of them. Pieces don't cross words, so that the sum is a
product over words, and each distinct word needs its lattice only once. The
forward recursion runs over the lattices of many words together, one position
at a time, in logarithms.

The vocabulary's own scores give a prior for the pieces' probabilities. They
are fitted to the training words by how often each piece is expected in them.

Documents are gathered in blocks with a dictionary of their words. Only the
dictionaries are joined with the counts and probabilities of words, which keeps
frequent words to one row a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.pieces import BLANK, NOTHING, PieceLattice, lattice
from marquee.llm.tables import cut_by_text, stored

# Stands for the end of a text among its words.
END = ""
# What the vocabulary's scores count for, in pieces of training text.
PRIOR_PIECES = 10_000
LOG_10 = np.log(10)


def tokens(texts: pa.Array) -> pa.ListArray:
    """The words of each text, with A-Z lower-cased, and the end. A null text counts as empty."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    blank = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(trimmed, blank, ""))


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Replaces `text` and `learn` by word numbers; the first row of a block holds its words and their training counts."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in cut_by_text(batch, "text", block_bytes):
            lists = tokens(part.column("text"))
            found = lists.flatten().dictionary_encode()
            slots, lengths = found.indices.to_numpy(), lists.value_lengths().to_numpy()
            learn = np.repeat(part.column("learn").fill_null(False).to_numpy(zero_copy_only=False), lengths)
            counts = np.bincount(slots[learn], minlength=len(found.dictionary))
            once = pa.array([0] + [len(counts)] * len(lengths), pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(lengths), block)), part.column("row"),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(slots, pa.int32())),
                pa.ListArray.from_arrays(once, found.dictionary), pa.ListArray.from_arrays(once, pa.array(counts, pa.int64())),
            ], names=["block", "row", "slots", "words", "counts"])
            block += 1


class PieceModel:
    """Probabilities of the pieces of a vocabulary, and of whole words as the sum over their segmentations."""

    def __init__(self, model_file: str, expected: np.ndarray | None = None):
        """`expected` has how often each piece is expected in training text, the end of a text among them."""
        pieces = lattice(model_file)
        # The scores are ranks of merges. By Zipf's law a piece's frequency falls with its rank.
        ranks = np.ones(len(pieces.names))
        for name, rank in pieces.rank.items():
            ranks[pieces.ids[name]] = rank + 1
        weights = PRIOR_PIECES / ranks / (1 / ranks).sum()
        if expected is not None:
            weights = weights + expected
        self.model_file, self.log_p = model_file, np.log(weights / weights.sum())

    @property
    def pieces(self) -> PieceLattice:
        return lattice(self.model_file)

    @property
    def end(self) -> int:
        return end_piece(self.model_file)

    def log_probabilities(self, words: list[str], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The natural logarithm of each word's probability.

        With `counts` of the words, also how often each piece is expected in them.
        """
        marked = [BLANK + w for w in words]
        chars = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        word = np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes)
        begin = (ends - sizes)[word]
        first, last, piece = self.pieces.edges(chars, ends[word])
        score = self.log_p[piece]
        # A character that is no piece is spelt in bytes.
        known = np.zeros(len(chars), bool)
        known[first[first == last]] = True
        spelt = np.flatnonzero(~known)
        in_bytes = [self.pieces.bytes[list(chr(c).encode())] for c in chars[spelt]]
        first, last = np.concatenate([first, spelt]), np.concatenate([last, spelt])
        piece = np.concatenate([piece, np.full(len(spelt), NOTHING)])
        score = np.concatenate([score, [self.log_p[ids].sum() for ids in in_bytes]])
        # `before` is the node ahead of a character, `after` the one behind it. Words are a node longer than their text.
        before, after = first + word[first], last + word[last] + 1
        nodes = len(chars) + len(words)
        ahead = _summed(nodes, ends - sizes + np.arange(len(words)), before, after, score, last - begin[last])
        end_nodes = ends + np.arange(len(words))
        end_nodes_score = ahead[end_nodes]
        if counts is None:
            return end_nodes_score, None
        behind = _summed(nodes, end_nodes, after, before, score, ends[word[first]] - first)
        share = np.exp(ahead[before] + score + behind[after] - end_nodes_score[word[first]]) * counts[word[first]]
        whole = piece != NOTHING
        expected = np.bincount(piece[whole], share[whole], len(self.log_p))
        for ids, times in zip(in_bytes, share[~whole], strict=True):
            np.add.at(expected, ids, times)
        return end_nodes_score, expected


def _summed(nodes: int, starts: np.ndarray, source: np.ndarray, target: np.ndarray, score: np.ndarray,
            step: np.ndarray) -> np.ndarray:
    """For every node the logarithm of the sum over all paths that lead to it from a start.

    `step` orders the edges: all those into a source come in earlier steps.
    """
    total = np.full(nodes, -np.inf)
    total[starts] = 0
    order = np.lexsort((target, step))
    source, target, score, step = source[order], target[order], score[order], step[order]
    cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:], strict=False):
        paths = total[source[a:b]] + score[a:b]
        groups = np.flatnonzero(np.diff(target[a:b], prepend=-1))
        top = np.maximum.reduceat(paths, groups)
        paths = np.exp(paths - np.repeat(top, np.diff(groups, append=b - a)))
        total[target[a:b][groups]] = top + np.log(np.add.reduceat(paths, groups))
    return total


@cache
def end_piece(model_file: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file).eos_id()


def fit_pieces(words: DataFrame, model_file: str, rounds: int = 1) -> PieceModel:
    """Fits the pieces' probabilities to training text, given as `word` and its count `n`.

    In each round every word is spread over its segmentations by their
    probabilities so far. What reaches the driver is one number for each piece
    of the vocabulary.
    """
    model = PieceModel(model_file)
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: PieceModel = model) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(model.log_p))
            for batch in batches:
                counts, names = batch.column("n").to_numpy(), batch.column("word").to_pylist()
                expected[model.end] += sum(n for w, n in zip(names, counts, strict=True) if w == END)
                inner = np.array([w != END for w in names], bool)
                if inner.any():
                    expected += model.log_probabilities([w for w in names if w != END], counts[inner])[1]
            some = np.flatnonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(expected[some])], names=["piece", "times"])

        totals = words.where("n > 0").select("word", "n").mapInArrow(expect, "piece long, times double")
        expected = np.zeros(len(model.log_p))
        for row in totals.groupBy("piece").agg(F.sum("times").alias("times")).collect():
            expected[row["piece"]] = row["times"]
        model = PieceModel(model_file, expected)
    return model


def with_word_scores(words: DataFrame, model: PieceModel) -> DataFrame:
    """Adds `score` to each `word`: the decimal logarithm of its probability."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("word").to_pylist()
            inner = np.array([w != END for w in names], bool)
            scores = np.full(len(names), model.log_p[model.end])
            if inner.any():
                scores[inner] = model.log_probabilities([w for w in names if w != END])[0]
            yield batch.append_column("score", pa.array(scores / LOG_10))

    return words.mapInArrow(run, T.StructType([*words.schema.fields, T.StructField("score", T.DoubleType())]))


SCORES = "n_tokens long, n_known long, base_score double, score double"


def _scored(docs: pa.Table, words: pa.Table, total: float) -> pa.Table:
    """Sums up the values of each document's words, given count and score of the block's dictionary by `slot`."""
    order = np.argsort(words["slot"].to_numpy())
    counts, scores = words["n"].to_numpy()[order], words["score"].to_numpy()[order]
    slots = docs["slots"].combine_chunks()
    found, lengths = slots.flatten().to_numpy(), slots.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths  # every document has a token, its end
    columns = {"row": docs["row"], "n_tokens": pa.array(lengths, pa.int64())}
    for name, values in [("n_known", (counts > 0).astype(np.int64)), ("base_score", np.log10((counts + 0.5) / total)), ("score", scores)]:
        columns[name] = pa.array(np.add.reduceat(values[found], starts))
    return pa.table(columns)


def with_likelihood(docs: DataFrame, model_file: str, learn: str, text: str = "text", rounds: int = 1,
                    block_bytes: int = 8 << 20) -> DataFrame:
    """Scores every whole text, having learnt from the rows whose column `learn` is true.

    Tokens are the words between ASCII white space, with A-Z lower-cased, and the
    end of the text. Replaces `text` by: `n_tokens`, `n_known` (tokens that the
    training text has), `train_tokens` (its size), `base_score` (the decimal
    logarithm of the text's probability by word counts, to which half an
    occurrence is added) and `score` (that of the sum over all segmentations
    into the vocabulary's pieces). Other columns of these names are replaced. A
    null text counts as empty and a null `learn` as false. About `block_bytes`
    of text share a dictionary of words; a document is never cut.
    """
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in (text, *names)]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"), F.col(learn).alias("learn"))
    row = T.StructField("row", rows.schema["row"].dataType)
    blocks = stored(rows.mapInArrow(partial(_blocks, block_bytes=block_bytes), T.StructType([
        T.StructField("block", T.LongType()), row, T.StructField("slots", T.ArrayType(T.IntegerType())),
        T.StructField("words", T.ArrayType(T.StringType())), T.StructField("counts", T.ArrayType(T.LongType()))])), "blocks")
    entries = (blocks.where(F.size("words") > 0).select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("slot", "entry"))
               .select("block", "slot", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n")))
    words = stored(entries.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = with_word_scores(words, fit_pieces(words, model_file, rounds))
    found = entries.drop("n").join(values, "word").select(F.col("block").alias("of"), "slot", "n", "score")

    def sums(docs: pa.Table, words: pa.Table) -> pa.Table:
        return _scored(docs, words, total + 0.5 * (distinct + 1))

    scored = (blocks.select("block", "row", "slots").groupBy("block").cogroup(found.groupBy("of"))
              .applyInArrow(sums, T.StructType([row, *T._parse_datatype_string(SCORES).fields])))
    return scored.select("row.*", "n_tokens", "n_known", F.lit(total).alias("train_tokens"), "base_score", "score")
