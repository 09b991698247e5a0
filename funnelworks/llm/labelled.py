"""A bounded training set of labelled texts, and a model fitted to it in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str) -> Column:
    """Whether a document is kept from training: a fifth of all, by its key alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def fit_on_sample(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int, fit: Callable[[pa.Array, np.ndarray], tuple]
) -> tuple:
    """Fits a model to at most ``most`` labelled texts, chosen by a hash of their key.

    Only labels of 0 or 1 on documents that are not held out count. The sample
    is bounded, so one task holds it and only the fitted model reaches the
    driver. ``fit`` gets no rows when nothing is labelled.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(key))
        .groupBy(key)
        .agg(F.max(label).cast("double").alias("target"))
        .orderBy(F.xxhash64(key), key)
        .limit(most)
    )
    rows = docs.select(key, text).join(F.broadcast(chosen), key).groupBy(key).agg(F.min(text).alias("sample"), F.first("target").alias("target"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("sample", pa.string()), ("target", pa.float64())]))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(tuple(fit(table["sample"].combine_chunks(), table["target"].to_numpy())))]})

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64(key), key).select("sample", "target")
    fitted = ordered.mapInArrow(run, "model binary").first()
    return pickle.loads(fitted[0]) if fitted else tuple(fit(pa.array([], pa.string()), np.zeros(0)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
