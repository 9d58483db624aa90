"""SentencePiece encoding and decoding over a lattice of pieces.

Each distinct word is a lattice: an edge for every substring that is a piece
of the vocabulary. The vocabulary comes from byte-pair merges, so the right
path isn't the one with the highest sum of scores, but the only one on which
no merge across a border would have come before those inside its pieces.
A Viterbi fold from left to right keeps one last piece for every position,
and that rule decides which edge may follow which. The lattices of many words
are built and folded together, one position at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.tables import texts, with_arrow_columns
from marquee.llm.word_ids import WordIds, in_a_row

BLANK = "▁"
NEVER = math.inf
# In long runs of a character, equal merges overlap in ways that no lattice has.
# Up to 12 the lattice is right; the first errors come with 15 blanks.
RUN = re.compile(r"(.)\1{8}", re.DOTALL)
CHAR_BITS = 21
# In place of a piece's id: a character that is spelt in bytes, and no piece.
SPELT, NOTHING = -1, -2
# Pairs of pieces that a worker remembers. Bounds memory only.
KNOWN_PAIRS = 1 << 20
# Likewise for words. Encoding them again costs less than the memory of more.
KNOWN_WORDS = 200_000


class PieceLattice:
    """The pieces of a SentencePiece model with byte-pair merges and byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in every]
        self.byte_ids = {int(self.names[i][3:5], 16): i for i in every if model.is_byte(i)}
        special = {i for i in every if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.unknown = model.unk_id()
        self.ids = {self.names[i]: i for i in every if i not in special}
        # The merge that makes a piece comes the earlier, the higher its score.
        self.rank = {name: -model.get_score(i) for name, i in self.ids.items() if len(name) > 1}
        self.outputs = [name.replace(BLANK, " ").encode() for name in self.names]
        for value, i in self.byte_ids.items():
            self.outputs[i] = bytes([value])
        for i in special - set(self.byte_ids.values()):
            self.outputs[i] = b""
        self.spines = {i: s for name, i in self.ids.items() if (s := self._spines(name))}
        self.lengths = np.array([*map(len, self.names), 1])  # the last one is that of SPELT
        self.bytes = np.array([self.byte_ids.get(b, self.unknown) for b in range(256)], np.int32)
        # All beginnings of pieces are nodes. A branch leads from a node by one character to the next node.
        made = {self.names[i]: i for i in self.spines}
        nodes = {name: n for n, name in enumerate(dict.fromkeys(["", *(m[:n] for m in made for n in range(1, len(m) + 1))]))}
        self.piece_at = np.array([made.get(name, NOTHING) for name in nodes])
        branches = sorted((nodes[name[:-1]] << CHAR_BITS | ord(name[-1]), n) for name, n in nodes.items() if name)
        self.branches, self.targets = np.array(branches, np.int64).T.copy()
        # Answers of `_may_follow`, each with its question in the higher bits. New ones replace old ones.
        self.answers = np.full(KNOWN_PAIRS, -1, np.int64)

    def _spines(self, piece: str) -> tuple | None:
        """The parts on a piece's left and right border, or None if merges never make the piece.

        Each part comes with the rank of the merge that made it and of the one
        that ends it.
        """
        parts, merges = list(piece), []
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == NEVER:
                return None
            at = ranks.index(best)
            merges.append((best, at == 0, at == len(parts) - 2, parts[at], parts[at + 1]))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        left, right = [], []
        for rank, first, last, a, b in merges:
            if first:
                left.append((a, self.rank.get(a, -1), rank))
            if last:
                right.append((b, self.rank.get(b, -1), rank))
        whole = (piece, self.rank.get(piece, -1), NEVER)
        return [*left, whole], [*right, whole]

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether both stay apart: no merge across their border comes first.

        Of equal merges the left one comes first.
        """
        for a, made_a, ends_a in self.spines[before][1]:
            for b, made_b, ends_b in self.spines[piece][0]:
                across = self.rank.get(a + b)
                if across is not None and across < ends_a and across <= ends_b and made_a < ends_b and made_b < ends_a:
                    return False
        return True

    def may_follow(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Which of the pieces may follow the one before them. Anything may follow a character spelt in bytes."""
        asked = before * len(self.names) + pieces
        answers = self.answers[asked % KNOWN_PAIRS]
        new = np.flatnonzero((answers >> 1 != asked) & (before != SPELT))
        if len(new):
            pairs, which = np.unique(asked[new], return_inverse=True)
            found = pairs << 1 | [self._may_follow(*divmod(pair, len(self.names))) for pair in pairs.tolist()]
            self.answers[pairs % KNOWN_PAIRS] = found
            answers[new] = found[which]
        return (answers & 1 == 1) | (before == SPELT)

    def edges(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in a row of words: where each starts, its last character, and its id.

        `ends` has for every character where its word ends.
        """
        at, node, length, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0, []
        while len(at):
            branch = node << CHAR_BITS | chars[at + length]
            place = np.minimum(np.searchsorted(self.branches, branch), len(self.branches) - 1)
            known = self.branches[place] == branch
            at, node = at[known], self.targets[place[known]]
            whole = self.piece_at[node] != NOTHING
            found.append((at[whole], at[whole] + length, self.piece_at[node[whole]]))
            length += 1
            inside = at + length < ends[at]
            at, node = at[inside], node[inside]
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (at, at, at)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in a row, and how many each has. Puts words with long runs of a character last."""
        runs = [w for w in words if RUN.search(w)]
        if runs:
            words[:] = [*(w for w in words if not RUN.search(w)), *runs]
        ids, counts = self._folded(words[:len(words) - len(runs)])
        more, more_counts = in_a_row([self._ids(self._merged(w)) for w in runs])
        return np.concatenate([ids, more]), np.concatenate([counts, more_counts])

    def _folded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words by a fold over the positions of their lattices."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        first, last, piece = self.edges(chars, ends[word])
        position = first - starts[word[first]]
        order = np.argsort(position, kind="stable")
        first, last, piece = first[order], last[order], piece[order]
        # For every character the piece that ends there, if the word ended there too.
        ending = np.full(len(chars), SPELT)
        ending[last] = NOTHING
        steps = np.searchsorted(position[order], np.arange(sizes.max(initial=0) + 1))
        for start, (a, b) in enumerate(zip(steps, steps[1:], strict=False)):
            before = ending[first[a:b] - 1] if start else np.full(b - a, SPELT)
            free = np.flatnonzero((before != NOTHING) & (ending[last[a:b]] == NOTHING))
            free = free[self.may_follow(before[free], piece[a:b][free])] + a
            ending[last[free]] = piece[free]
        # From the end of each word back over its pieces.
        chosen, at, begin = np.zeros(len(chars), bool), ends[sizes > 0] - 1, starts[sizes > 0]
        while len(at):
            chosen[at] = True
            at = at - self.lengths[ending[at]]
            left = at >= begin
            at, begin = at[left], begin[left]
        ids, word, chars = ending[chosen], word[chosen], chars[chosen]
        spelt = ids == SPELT
        in_bytes = chars[spelt].astype("<u4").tobytes().decode("utf-32-le").encode()
        times = np.where(spelt, 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000), 1)
        out = np.repeat(ids, times).astype(np.int32)
        out[np.repeat(spelt, times)] = self.bytes[np.frombuffer(in_bytes, np.uint8)]
        return out, np.bincount(word, times, len(words)).astype(np.int64)

    def _merged(self, word: str) -> list[str]:
        """The pieces of a word by the merges themselves.

        In a long run of equal characters equal merges overlap, and which ones
        come about depends on where the run begins.
        """
        parts, rank = list(word), self.rank
        while True:
            ranks = [rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks, default=NEVER)
            if best == NEVER:
                return parts
            # Of equal merges the leftmost comes first. Stop where one makes a part whose next merge comes before them.
            out, at, sooner = [], 0, False
            while at < len(parts) and not sooner:
                out.append(parts[at])
                at += 1
                while len(out) > 1 and rank.get(out[-2] + out[-1]) == best and not sooner:
                    out[-2:] = [out[-2] + out[-1]]
                    sooner = min(rank.get("".join(out[-2:]), NEVER), rank.get(out[-1] + "".join(parts[at:at + 1]), NEVER)) < best
            parts = out + parts[at:]

    def _ids(self, parts: Iterable[str]) -> list[int]:
        out = []
        for piece in parts:
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.byte_ids.get(b, self.unknown) for b in piece.encode()]
        return out

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids, without the blank that encoding puts before it."""
        spelt = pa.array(self.outputs, pa.large_binary()).take(ids.flatten())
        # What the pieces stand for lies in a row, so each text is a slice of it.
        _, offsets, data = spelt.buffers()
        ends = np.frombuffer(offsets, np.int64)[spelt.offset:]
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        cuts = ends[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])].tolist()
        whole = memoryview(data or b"")
        return [str(whole[a:b], "utf-8", "replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:], strict=False)]


def words_of(text: str) -> list[str]:
    """Cuts a text before each run of blanks, with a blank put before the text. An empty text has no words."""
    if not text:
        return [""]
    words = text.replace(BLANK, " ").split(" ")
    if "" not in words[:-1]:
        return [BLANK + w for w in words]
    out, blanks = [], BLANK
    for word in words[:-1]:
        if word:
            out.append(blanks + word)
            blanks = ""
        blanks += BLANK
    return [*out, blanks + words[-1]]


@cache
def lattice(model_file: str) -> PieceLattice:
    return PieceLattice(model_file)


@cache
def encoder(model_file: str) -> WordIds:
    """This worker's encoder, which lasts over tasks."""
    return WordIds(lattice(model_file).encode_words, KNOWN_WORDS)


def with_piece_ids(docs: DataFrame, model_file: str, text: str = "text", out: str = "piece_ids") -> DataFrame:
    """Adds the piece ids of every whole text, as the model's own library gives them.

    A null or empty text has no ids.
    """
    def compute(batch: pa.RecordBatch) -> list:
        ids, counts = encoder(model_file).encode([words_of(t) for t in texts(batch, text)])
        return [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))]

    return with_arrow_columns(docs, [T.StructField(out, T.ArrayType(T.IntegerType()))], compute)


def with_decoded_text(encoded: DataFrame, model_file: str, ids: str = "piece_ids", out: str = "text") -> DataFrame:
    """Adds the text that the ids stand for; null ids give an empty text."""
    def compute(batch: pa.RecordBatch) -> list:
        return [pa.array(lattice(model_file).decode(batch.column(ids)), pa.string())]

    return with_arrow_columns(encoded, [T.StructField(out, T.StringType())], compute)
