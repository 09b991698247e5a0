"""Text quality from a logistic regression over hashed word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.llm.labelled import fit_on_sample, sigmoid
from funnelworks.llm.words import SPACE, hash_spans, mix, runs, slices, texts_of, windows, window_starts, with_text_columns

BITS = 18
#: A text's n-gram shares add up to this.
SCALE = 10.0
#: 0 white space, 1 letters and digits (every byte of a non-ASCII letter too), 2 other marks.
_KIND = np.full(256, 2, np.uint8)
_KIND[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1
_KIND[SPACE] = 0
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


class Weights(NamedTuple):
    """One weight for each hash slot, and the constant term."""

    slots: np.ndarray
    bias: float


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every n-gram.

    Words and runs of marks are tokens, as they stand in lower case. Beside
    the one- and two-token grams stand those of the tokens' shapes (capitals,
    repetition of the word before, or the marks themselves), which also fit
    texts whose words were never seen in training.
    """
    texts = texts_of(column)
    kinds = _KIND[texts.data]
    starts, ends = runs(kinds, texts.offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    told = kinds[starts] > 0
    starts, ends = starts[told], ends[told]
    upper = _UPPER[texts.data]
    tokens = hash_spans(texts.data | (upper << 5).astype(np.uint8), starts, ends)
    second = np.minimum(starts + 1, ends - 1)
    same = np.zeros(len(tokens), bool)
    same[1:] = tokens[1:] == tokens[:-1]
    shape = 1 + upper[starts] + 2 * upper[second].astype(np.uint64) + 4 * same
    shapes = np.where(kinds[starts] == 1, mix(shape.astype(np.uint64)), tokens)
    first = np.searchsorted(starts, texts.offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs = window_starts(first, 2)
    grams = [tokens, windows(tokens, 2)[pairs], mix(shapes), mix(windows(shapes, 2)[pairs])]
    return np.concatenate([owner, owner[pairs]] * 2), (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64)


def train(column: pa.Array, target: np.ndarray, epochs: int = 4, alpha: float = 0.5, beta: float = 0.05, l1: float = 0.002, l2: float = 0.001) -> Weights:
    """Follow-the-regularised-leader over the texts, one update for each text and epoch."""
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for lo, hi in slices(column):
        owner, slot = _ngrams(column.slice(lo, hi - lo))
        keys, times = np.unique(owner << BITS | slot, return_counts=True)
        cuts = np.searchsorted(keys >> BITS, np.arange(hi - lo + 1))
        totals = np.bincount(owner, minlength=hi - lo)
        rows += [(keys[a:b] & (1 << BITS) - 1, SCALE * times[a:b] / n) for a, b, n in zip(cuts[:-1], cuts[1:], totals, strict=True)]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = np.append(rows[i][0], 1 << BITS), np.append(rows[i][1], 1.0)
            w = weights(at)
            g = (sigmoid(w @ x) - target[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    return Weights(w[:-1].astype(np.float32), float(w[-1]))


def score(model: Weights, column: pa.Array) -> np.ndarray:
    """Sparse dot product of each text's n-gram shares with the weights, as a probability."""
    owner, slot = _ngrams(column)
    total = np.bincount(owner, minlength=len(column))
    return sigmoid(model.bias + SCALE * np.bincount(owner, weights=model.slots[slot], minlength=len(column)) / np.maximum(total, 1))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = 6000) -> Weights:
    """Learns from at most ``most`` labelled texts; without any, every text scores a half."""
    return Weights(*fit_on_sample(docs, labels, key, text, label, most, train))


def score_quality(docs: DataFrame, model: Weights, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Adds ``score`` (0 to 1, higher: better) and ``predicted`` (1 from the threshold on).

    Every row is scored by its whole text; null and empty texts get the score of
    a text without n-grams. Columns of these names are replaced.
    """

    def make(column: pa.Array) -> dict[str, object]:
        found = score(model, column)
        return {"score": found, "predicted": (found >= threshold).astype(np.int32)}

    return with_text_columns(docs, text, "score double, predicted int", make)
