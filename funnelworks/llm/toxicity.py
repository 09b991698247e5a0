"""Toxic texts found by a factorization machine over hashed terms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.llm.labelled import fit_on_sample, sigmoid
from funnelworks.llm.quality_model import _KIND, _UPPER
from funnelworks.llm.words import hash_spans, runs, slices, texts_of, with_text_columns

#: Beside each word, its first bytes count as terms, which joins inflected and compound forms.
STEMS = (4, 5, 6)


class Machine(NamedTuple):
    """Terms as sorted hashes, each with its weight and its factors."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term in lower case, repeats included."""
    texts = texts_of(column)
    kinds = _KIND[texts.data]
    starts, ends = runs(kinds, texts.offsets)
    word = kinds[starts] == 1 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[word], ends[word]
    data = texts.data | (_UPPER[texts.data] << 5).astype(np.uint8)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.offsets)))
    owners, hashes = [owner], [hash_spans(data, starts, ends)]
    for size in STEMS:
        longer = ends - starts > size
        owners.append(owner[longer])
        hashes.append(hash_spans(data, starts[longer], starts[longer] + size, seed=size))
    return np.concatenate(owners), np.concatenate(hashes)


def _present(terms: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The known terms that each text holds, once each: text numbers and term numbers."""
    owner, found = _terms(column)
    if not len(terms) or not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    near = np.zeros(1 << 20, bool)
    near[terms >> np.uint64(44)] = True
    maybe = np.flatnonzero(near[found >> np.uint64(44)])
    owner, found = owner[maybe], found[maybe]
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    hit = terms[at] == found
    keys = np.unique(owner[hit] * len(terms) + at[hit])
    return keys // len(terms), keys % len(terms)


def train(column: pa.Array, target: np.ndarray, n_terms: int = 1024, n_factors: int = 4, steps: int = 200, rate: float = 0.05, decay: float = 1e-5) -> Machine:
    """Picks the terms that the labels depend on most, then fits weights and factors by gradient steps (Adam)."""
    parts = []
    for lo, hi in slices(column):
        owner, found = _terms(column.slice(lo, hi - lo))
        order = np.lexsort((owner, found))
        owner, found = owner[order], found[order]
        new = np.ones(len(order), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
        parts.append((found[new], owner[new] + lo))
    term, text = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    known, where, times = np.unique(term, return_inverse=True, return_counts=True)
    share = target.mean() if len(target) else 0.5
    toxic = np.bincount(where, weights=target[text], minlength=len(known))
    # How far the toxic texts among a term's texts lie from their expected number.
    z = np.abs(toxic - share * times) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * times + 1)
    chosen = np.flatnonzero((times > 1) & (z > 2))
    chosen = np.sort(chosen[np.lexsort((known[chosen], -z[chosen]))][:n_terms])
    number = np.full(len(known), -1)
    number[chosen] = np.arange(len(chosen))
    use = number[where] >= 0
    held = np.zeros((len(target), len(chosen)), np.float32)
    held[text[use], number[where][use]] = 1

    bias = np.log((share * len(target) + 0.5) / ((1 - share) * len(target) + 0.5)) if len(target) else 0.0
    # One row of weights and factors for each term; the constant term stands last.
    model = np.random.default_rng(7).normal(0, 0.05, (len(chosen) + 1, 1 + n_factors)).astype(np.float32)
    model[:, 0] = 0
    model[-1] = [bias, *[0] * n_factors]
    mean, square = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, steps * (len(chosen) > 0) + 1):
        w, v = model[:-1, 0], model[:-1, 1:]
        together = held @ v
        error = (sigmoid(model[-1, 0] + held @ w + 0.5 * ((together**2).sum(1) - held @ (v * v).sum(1))) - target).astype(np.float32)
        grown = held.T @ np.column_stack([error, error[:, None] * together])
        grown[:, 1:] -= v * grown[:, :1]
        change = np.vstack([grown, [error.sum(), *[0] * n_factors]]) / len(target) + decay * np.vstack([model[:-1], 0 * model[-1:]])
        mean += 0.1 * (change - mean)
        square += 0.01 * (change * change - square)
        model -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Machine(known[chosen], model[:-1, 0].astype(float), model[:-1, 1:].astype(float), float(model[-1, 0]))


def score(model: Machine, column: pa.Array) -> np.ndarray:
    text, term = _present(model.terms, column)
    total = np.full(len(column), model.bias) + np.bincount(text, weights=model.weights[term], minlength=len(column))
    for factor in model.factors.T:
        value = factor[term]
        together = np.bincount(text, weights=value, minlength=len(column))
        total += 0.5 * (together**2 - np.bincount(text, weights=value * value, minlength=len(column)))
    return sigmoid(total)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = 8000) -> Machine:
    """Learns from at most ``most`` labelled texts; without any, every text scores a half."""
    return Machine(*fit_on_sample(docs, labels, key, text, label, most, train))


def score_toxicity(docs: DataFrame, model: Machine, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Adds ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from the threshold on).

    Every row is scored by its whole text; null and empty texts hold no term and
    get the model's base rate. Columns of these names are replaced.
    """

    def make(column: pa.Array) -> dict[str, object]:
        found = score(model, column)
        return {"score": found, "predicted": (found >= threshold).astype(np.int32)}

    return with_text_columns(docs, text, "score double, predicted int", make)
