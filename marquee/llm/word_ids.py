"""Token ids of texts whose words can be encoded one by one."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np

# Words that a worker remembers before it starts afresh. Bounds memory only.
KNOWN_WORDS = 700_000


class WordIds:
    """Remembers the ids of each distinct word, and puts those of texts together from them.

    `encode_words` gives the ids of some words in a row, and how many each has.
    It may put its list of words in another order first.
    """

    def __init__(self, encode_words: Callable[[list], tuple[np.ndarray, np.ndarray]], known_words: int = KNOWN_WORDS):
        self.encode_words = encode_words
        self.known_words = known_words
        self.forget()

    def forget(self) -> None:
        self.slots: dict = {}
        self.ids = np.empty(1 << 20, np.int32)
        self.ends = np.zeros(1, np.int64)

    def add(self, words: list) -> None:
        found, lengths = self.encode_words(words)
        ends = self.ends[-1] + np.cumsum(lengths)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(ends[-1], len(self.ids)), np.int32)])
        self.ids[self.ends[-1]:ends[-1]] = found
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, ends])

    def encode(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has. A text is its list of words, one at least."""
        ids, lengths = self.gather(self.find([w for text in texts for w in text]))
        counts = np.array([len(text) for text in texts])
        return ids, np.add.reduceat(lengths, np.cumsum(counts) - counts)

    def find(self, words: list) -> np.ndarray:
        """A number for each word, good until the next call. New words are encoded."""
        if len(self.slots) > self.known_words:
            self.forget()
        at = np.fromiter(map(self.slots.get, words, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(at < 0)):
            unknown = [words[i] for i in missing]
            self.add(list(dict.fromkeys(unknown)))
            at[missing] = np.fromiter(map(self.slots.__getitem__, unknown), np.int64, len(unknown))
        return at

    def gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words with the numbers `at` in a row, and how many each has."""
        begin, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        before = np.cumsum(lengths) - lengths
        ids = self.ids[np.repeat(begin - before, lengths) + np.arange(lengths.sum())]
        return ids, lengths


def in_a_row(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids one after another, and their lengths."""
    lengths = np.array([len(x) for x in found], np.int64)
    return np.fromiter((i for x in found for i in x), np.int32, lengths.sum()), lengths
