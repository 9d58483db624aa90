"""Toxic spans and document scores from a linear-chain conditional random field.

A chain is a line of a text, a state says whether a token is toxic. Evidence
for a token is the sum of weights of its features: the word, and how it begins
and ends. Two transition weights let neighbouring tokens support each other.
Forward and backward passes give each token's marginal probability; a
document's score is a logistic function of its highest marginals.

Labels are for documents, so tokens are labelled first: in toxic documents,
those that have a feature which toxic documents have and others lack.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import texts, with_arrow_columns

HASHED = 1 << 18
EDGES = ".,;:!?()[]{}<>\"'*_-…«»„“”"
TOKEN = re.compile(r"\S+")
# Tokens whose evidence a worker remembers. Bounds memory only.
KNOWN_TOKENS = 1_000_000
# A feature marks toxic tokens if it is so many times as frequent in toxic
# documents, with a log-likelihood ratio that chance doesn't give among many
# thousands of features.
TIMES_AS_FREQUENT = 12
LIKELIHOOD_RATIO = 16


def features(token: str) -> list[int]:
    """Hashed features of a token: the word in lower case, its first three to six letters and its last four."""
    word = token.strip(EDGES).lower()
    named = ["w" + word, *(f"{n}{word[:n]}" for n in range(3, 7) if len(word) >= n), "e" + word[-4:]]
    return [xxhash.xxh32_intdigest(n) % HASHED for n in named] if word else []


@dataclass
class ToxicityModel:
    """Weights of the features, log transition weights between states, and of the document score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(HASHED, np.float32))
    bias: float = -4.0
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    score: np.ndarray = field(default_factory=lambda: np.array([-4.0, 8.0, 0.0]))


def by_length(sizes: np.ndarray, most: int = 1 << 14) -> list[np.ndarray]:
    """The positions of lines in groups of similar length, longest first, so that padding at most doubles them."""
    order, groups = np.argsort(-sizes, kind="stable"), []
    while len(order):
        similar = int(np.searchsorted(-sizes[order], -sizes[order[0]] / 2, side="right"))
        groups.append(order[:min(similar, most)])
        order = order[len(groups[-1]):]
    return groups


def forward_backward(evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of the toxic state from the tokens up to each position, and from those after it.

    `evidence` has log odds by (position, line), lines by descending length.
    Their product is the odds of the marginal.
    """
    odds = np.exp(np.clip(evidence, -15, 15))
    (cc, ct), (tc, tt) = np.exp(transitions)
    forward, backward = odds.copy(), np.ones_like(odds)
    running = np.searchsorted(-lengths, -np.arange(len(odds)), side="left")
    for t in range(1, len(odds)):
        before = forward[t - 1, :running[t]]
        forward[t, :running[t]] *= (ct + tt * before) / (cc + tc * before)
    for t in range(len(odds) - 2, -1, -1):
        after = odds[t + 1, :running[t + 1]] * backward[t + 1, :running[t + 1]]
        backward[t, :running[t + 1]] = (tc + tt * after) / (cc + ct * after)
    return forward, backward


def marginals(evidence: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The probability that each token is toxic, for lines of evidence one after another, none empty."""
    out, starts = np.empty(len(evidence)), np.cumsum(sizes) - sizes
    for group in by_length(sizes):
        at, inside = places(starts[group], sizes[group])
        forward, backward = forward_backward(evidence[at], sizes[group], transitions)
        odds = (forward * backward)[inside]
        out[at[inside]] = odds / (1 + odds)
    return out


def places(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens of lines are, by (position, line), and which of these exist."""
    position = np.arange(sizes[0])[:, None]
    inside = position < sizes
    return np.where(inside, starts + position, 0), inside


def summary(probabilities: np.ndarray) -> tuple[float, float, float]:
    """What the document score sees: a constant, the highest marginal, and the expected number of toxic tokens."""
    if not len(probabilities):
        return 1.0, 0.0, 0.0
    return 1.0, float(probabilities.max()), float(np.log1p(probabilities[probabilities > 0.05].sum()))


def fit(documents: list[str], toxic: list[int], passes: int = 8, rate: float = 0.3) -> ToxicityModel:
    """Trains on whole documents; of near copies, on the first. Without both kinds the model finds nothing toxic."""
    single = without_copies(documents)
    # The document score is fitted on every fourth document, which the tokens' weights haven't seen.
    apart = [i for n, i in enumerate(single) if n % 4 == 3]
    single = [i for n, i in enumerate(single) if n % 4 != 3]
    score_texts, score_labels = [documents[i] for i in apart], np.array([toxic[i] for i in apart], int)
    documents, toxic = [documents[i] for i in single], np.array([toxic[i] for i in single], int)
    model = ToxicityModel()
    if not 0 < toxic.sum() < len(toxic):
        return model
    index: dict[str, int] = {}
    lines = [[[index.setdefault(t, len(index)) for t in found] for line in text.split("\n") if (found := line.split())]
             for text in documents]
    tokens = [features(t) for t in index]
    marked = toxic_tokens(lines, toxic, tokens)

    # All lines one after another, and the features of all distinct tokens likewise.
    sizes = np.array([len(line) for doc in lines for line in doc])
    token = np.array([t for doc in lines for line in doc for t in line])
    truth = marked[token] & np.repeat(toxic == 1, [sum(map(len, doc)) for doc in lines])
    owner = np.repeat(np.arange(len(tokens)), [len(f) for f in tokens])
    flat = np.array([f for fs in tokens for f in fs])
    starts = np.cumsum(sizes) - sizes
    weights, squares, moves, bias = np.zeros(HASHED), np.full(HASHED, 1e-2), np.zeros((2, 2)), model.bias
    for _ in range(passes):
        for group in by_length(sizes, 4000):
            evidence_of = bias + np.bincount(owner, weights[flat], len(tokens))
            at, inside = places(starts[group], sizes[group])
            evidence, labels = evidence_of[token[at]], truth[at].astype(float)
            forward, backward = forward_backward(evidence, sizes[group], moves)
            odds = forward * backward
            wrong = np.where(inside, labels - odds / (1 + odds), 0)
            moves = moves + 0.5 * pairs_slope(evidence, labels, forward, backward, inside, moves)
            per_token = np.bincount(token[at].ravel(), wrong.ravel(), len(tokens))
            slope = np.bincount(flat, per_token[owner], HASHED) - 1e-3 * weights
            squares += slope ** 2
            weights += rate * slope / np.sqrt(squares)
            bias += rate * wrong.sum() / inside.sum()
    model.weights, model.bias, model.transitions = weights.astype(np.float32), float(bias), moves

    if 0 < score_labels.sum() < len(score_labels):
        seen = [summary(p) for p in Tagger(model).token_probabilities(score_texts)]
        model.score = logistic_weights(np.array(seen), score_labels)
    return model


def without_copies(documents: list[str]) -> list[int]:
    """The positions of documents that aren't near copies of earlier ones.

    A text copied many times would make all of its words look telling. Near
    copies mostly share the smallest hash of their word triples, by one of
    three hash functions.
    """
    seen, out = set(), []
    for i, text in enumerate(documents):
        words = text.split()
        triples = {" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))}
        smallest = {(seed, min(xxhash.xxh32_intdigest(t, seed) for t in triples)) for seed in range(3)}
        if not smallest & seen:
            out.append(i)
        seen |= smallest
    return out


def toxic_tokens(lines: list[list[list[int]]], toxic: np.ndarray, tokens: list[list[int]]) -> np.ndarray:
    """Which distinct tokens have a feature that toxic documents have and others lack."""
    seen = Counter(), Counter()
    for doc, label in zip(lines, toxic, strict=True):
        seen[label].update({f for t in {t for line in doc for t in line} for f in tokens[t]})
    share = toxic.mean()
    marking = set()
    for f, n in seen[1].items():
        others = seen[0][f]
        ratio = n * np.log(n / ((n + others) * share)) + (others and others * np.log(others / ((n + others) * (1 - share))))
        if n > TIMES_AS_FREQUENT * share / (1 - share) * others and ratio > LIKELIHOOD_RATIO:
            marking.add(f)
    return np.array([bool(marking.intersection(f)) for f in tokens])


def pairs_slope(evidence: np.ndarray, labels: np.ndarray, forward: np.ndarray, backward: np.ndarray, inside: np.ndarray,
                moves: np.ndarray) -> np.ndarray:
    """Labelled less expected shares of the pairs of neighbouring states."""
    after = np.exp(np.clip(evidence[1:], -15, 15)) * backward[1:]
    pair = np.exp(moves)[:, :, None, None] * np.array([[np.ones_like(after), after], [forward[:-1], forward[:-1] * after]])
    a, b = labels[:-1], labels[1:]
    labelled = np.array([[(1 - a) * (1 - b), (1 - a) * b], [a * (1 - b), a * b]])
    return ((labelled - pair / pair.sum(axis=(0, 1))) * inside[1:]).sum(axis=(2, 3)) / max(1, inside[1:].sum())


def logistic_weights(x: np.ndarray, y: np.ndarray, passes: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps, with a light penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - 0.05 * w)
    return w


def fit_on_sample(docs: DataFrame, labels: DataFrame, per_label: int = 1500, doc_id: str = "doc_id",
                  text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Trains on at most `per_label` labelled documents of each kind, chosen by a hash of their ids.

    Only the chosen documents reach the driver. Rows without a label or id are
    left out; of rows that repeat an id, any may be taken.
    """
    order = F.xxhash64(doc_id), F.col(doc_id)
    known = labels.where(F.col(label).isin(0, 1)).select(doc_id, F.col(label).cast("int").alias("_label"))
    known = known.join(docs.select(doc_id), doc_id, "left_semi")
    chosen = known.where("_label = 1").orderBy(*order).limit(per_label).union(
        known.where("_label = 0").orderBy(*order).limit(per_label))
    rows = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select(doc_id, F.coalesce(text, F.lit("")), "_label").collect()
    rows = sorted({r[0]: r for r in rows}.values())
    return fit([r[1] for r in rows], [r[2] for r in rows])


class Tagger:
    """A model with the evidence of the tokens met so far."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.evidence: dict[str, float] = {}

    def evidence_of(self, tokens: list[str]) -> np.ndarray:
        known = self.evidence
        try:
            return np.fromiter(map(known.__getitem__, tokens), float, len(tokens))
        except KeyError:
            for token in tokens:
                if token not in known:
                    known[token] = self.model.bias + float(self.model.weights[features(token)].sum())
            return np.fromiter(map(known.__getitem__, tokens), float, len(tokens))

    def token_probabilities(self, batch: list[str]) -> list[np.ndarray]:
        """The marginals of the tokens of each text."""
        if len(self.evidence) > KNOWN_TOKENS:
            self.evidence.clear()
        tokens, sizes, ends = [], [], []
        for text in batch:
            for line in text.split("\n"):
                if found := line.split():
                    tokens += found
                    sizes.append(len(found))
            ends.append(len(tokens))
        return np.split(marginals(self.evidence_of(tokens), np.array(sizes, int), self.model.transitions), ends[:-1])

    def tag(self, batch: list[str], threshold: float = 0.5) -> tuple[list[float], list[list[dict]]]:
        """Scores of whole texts, and their toxic tokens as (start, end, probability), in code points."""
        scores, spans = [], []
        for text, p in zip(batch, self.token_probabilities(batch), strict=True):
            scores.append(float(1 / (1 + np.exp(-np.clip(np.dot(self.model.score, summary(p)), -30, 30)))))
            hits = {i: float(p[i]) for i in np.flatnonzero(p >= threshold)}
            spans.append([{"start": m.start(), "end": m.end(), "probability": hits[i]}
                          for i, m in enumerate(TOKEN.finditer(text)) if i in hits] if hits else [])
        return scores, spans


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Adds `score` (0 to 1) and `toxic_spans`, the tokens with a marginal of `threshold` or more.

    Every whole text is scored. A null text counts as empty; texts without
    tokens get the score of a document in which nothing is toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    span = [("start", T.IntegerType(), pa.int32()), ("end", T.IntegerType(), pa.int32()),
            ("probability", T.DoubleType(), pa.float64())]
    arrow = pa.list_(pa.struct([(n, a) for n, _, a in span]))
    taggers: list[Tagger] = []

    def compute(batch: pa.RecordBatch) -> list:
        if not taggers:
            taggers.append(Tagger(shared.value))
        scores, spans = taggers[0].tag(texts(batch, text), threshold)
        return [pa.array(scores, pa.float64()), pa.array(spans, arrow)]

    return with_arrow_columns(docs, [
        T.StructField("score", T.DoubleType()),
        T.StructField("toxic_spans", T.ArrayType(T.StructType([T.StructField(n, t) for n, t, _ in span])))], compute)
