"""Words, lines and word windows of many texts at once.

The functions work on the UTF-8 bytes of a whole Arrow column with numpy, so
a task's cost per word is a few vector operations and no Python object is made
per word. A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_M1, _M2, _M3 = (np.uint64(x) for x in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x9E3779B97F4A7C15))


class Texts(NamedTuple):
    """``data[offsets[i]:offsets[i + 1]]`` are the bytes of text i."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Word j lies at ``starts[j]:ends[j]``; text i has the words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The column's bytes; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each, or of one row."""
    offsets, lo = texts_of(column).offsets, 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield lo, hi
        lo = hi


def runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of one kind that stay within a text."""
    if not len(kinds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.empty(len(kinds), bool)
    new[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=new[1:])
    new[offsets[offsets < len(kinds)]] = True
    starts = np.flatnonzero(new)
    return starts, np.append(starts[1:], len(kinds))


def split_words(texts: Texts) -> Words:
    space = SPACE[texts.data]
    starts, ends = runs(space, texts.offsets)
    if len(starts):
        word = ~space[starts]
        starts, ends = starts[word], ends[word]
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits; one-to-one."""
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(29))) * _M2
    return x ^ (x >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) + np.uint64((seed * 2 + 1) * int(_M3) % 2**64))
    at = np.flatnonzero((length > 0) & (length <= 64))
    step = 0
    while len(at):
        left = length[at] - step
        out[at] = mix(out[at] * _M3 ^ (eight[starts[at] + step] & _LOW_BYTES[np.minimum(left, 8)]))
        step += 8
        at = at[left > 8]
    for i in np.flatnonzero(length > 64):
        out[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8, salt=seed.to_bytes(8, "little")).digest(), "little")
    return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive hashes from each position that has so many."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    if size == 1:
        return hashes
    half = size // 2
    left = windows(hashes, half)
    right = left if size == 2 * half else windows(hashes, size - half)
    n = len(hashes) - size + 1
    return mix(left[:n] * _M3 + right[half : half + n])


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Positions from which ``size`` words of one text follow."""
    n = int(first[-1])
    inside = np.zeros(n + 1, np.int64)
    has = np.diff(first) >= size
    np.add.at(inside, first[:-1][has], 1)
    np.add.at(inside, first[1:][has] - size + 1, -1)
    return np.flatnonzero(np.cumsum(inside[:n]) > 0)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window of ``size`` from one of the starts."""
    edges = np.zeros(n + size + 1, np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return np.cumsum(edges[:n]) > 0


def text_totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's positions."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def with_text_columns(docs: DataFrame, text: str, added: str, make: Callable[[pa.Array], dict[str, object]]) -> DataFrame:
    """Adds the columns that ``make`` derives from slices of the text column.

    ``added`` is their DDL. An input column of the same name is replaced.
    """
    new = StructType.fromDDL(added)
    if text in new.names:
        raise ValueError(f"the added columns must not be named {text!r}, as the text is")
    docs = docs.drop(*new.names)
    schema = StructType([*docs.schema.fields, *new.fields])
    names = new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for lo, hi in slices(column):
                made = make(column.slice(lo, hi - lo))
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(made[n]) for n in names)], [*part.schema.names, *names])

    return docs.mapInArrow(run, schema)
