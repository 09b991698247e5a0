"""Runs of periodically repeated words, found by catching squares over dyadic blocks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.llm.words import hash_spans, mix, split_words, texts_of, with_text_columns

_END = np.uint64(0x5851F42D4C957F2D)


class Runs(NamedTuple):
    """Run i covers ``lengths[i]`` words from ``starts[i]`` on, and repeats after ``periods[i]`` words."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def _equal_ahead(words: np.ndarray, first: np.ndarray, step: int, period: np.ndarray, most: int) -> np.ndarray:
    """From each first position on, in direction ``step``: how many words equal the one a period later, up to ``most``."""
    at = first[:, None] + step * np.arange(most)
    inside = (at >= 0) & (at + period[:, None] < len(words))
    at = np.where(inside, at, 0)
    equal = np.ones((len(first), most + 1), bool)
    equal[:, :most] = inside & (words[at] == words[np.where(inside, at + period[:, None], 0)])
    equal[:, most] = False
    return equal.argmin(1)


def catch_runs(words: np.ndarray, longest: int, least_words: int = 6, repeats: int = 4) -> Runs:
    """All maximal runs with their smallest period, of ``least_words`` words and ``repeats`` periods or more.

    ``words`` holds a number for each word of one text or of several with a unique
    number between them; ``longest`` is the number of words of the longest text.

    Every block of 2^k words that begins at a multiple of 2^k has a catcher once it
    is complete. The catcher compares the block with the words that end at each word appended
    later, while these begin 2^k to 2^(k+1) words after the block. If two neighbouring blocks
    recur at one distance, a square with this period is caught, and overlapping squares of
    one period merge into a run. The comparisons of a level only look back, so they are
    made for all its blocks and appended words at once, in time that grows with the words.

    Periods rise from level to level. A square inside a run of a smaller period
    repeats that period and is dropped, so a block has at most one square left.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four periods needn't hold two neighbouring blocks")
    found = [Runs(*np.zeros((3, 0), np.int64))]
    cover = np.zeros(len(words), np.int64)  # how far the runs that have begun by each word reach
    recent, size = words, 1
    while repeats * size <= longest:
        blocks = (len(recent) - 1) // size
        later = np.zeros(blocks * size, np.uint64)
        later[: len(recent) - size] = recent[size : size + len(later)]
        again = later.reshape(blocks, size) == recent[: blocks * size : size, None]
        block, shift = np.nonzero(again[:-1] & again[1:])
        period = size + shift
        new = cover[block * size] < (block + 2) * size + period
        order = np.lexsort((block[new], period[new]))
        block, period = block[new][order], period[new][order]
        if len(block):
            first = np.append(True, (np.diff(block) != 1) | (np.diff(period) != 0))
            last = np.append(first[1:], True)
            period = period[first]
            start, end = block[first] * size, (block[last] + 2) * size
            start = start - _equal_ahead(words, start - 1, -1, period, size)
            end = end + _equal_ahead(words, end, 1, period, size) + period
            enough = end - start >= np.maximum(least_words, repeats * period)
            found.append(Runs(start[enough], (end - start)[enough], period[enough]))
            np.maximum.at(cover, found[-1].starts, found[-1].starts + found[-1].lengths)
            cover = np.maximum.accumulate(cover)
        recent, size = mix(recent[:-size] * np.uint64(3) + recent[size:]), 2 * size
    starts, lengths, periods = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((periods, starts))
    return Runs(starts[order], lengths[order], periods[order])


def _collapse(column: pa.Array, least_words: int, repeats: int) -> dict[str, object]:
    texts = texts_of(column)
    words = split_words(texts)
    n_words, of_text = np.diff(words.first), words.text_of()
    # A number of its own after each text keeps runs from crossing into the next.
    place = np.arange(len(words.starts)) + of_text
    numbers = mix(np.arange(len(place) + len(texts), dtype=np.uint64) + _END)
    numbers[place] = hash_spans(texts.data, words.starts, words.ends)
    runs = catch_runs(numbers, int(n_words.max(initial=0)), least_words, repeats)

    begin = words.first[:-1] + np.arange(len(texts))
    owner = np.searchsorted(begin, runs.starts, "right") - 1
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, runs.starts + runs.periods, 1)
    np.add.at(edges, runs.starts + runs.lengths, -1)
    gone = (np.cumsum(edges) > 0)[place]

    ends = np.append(words.starts[1:], len(texts.data))
    last = words.first[1:][n_words > 0] - 1
    ends[last] = texts.offsets[1:][n_words > 0]
    bytes_gone = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(bytes_gone, words.starts[gone], 1)
    np.add.at(bytes_gone, ends[gone], -1)
    kept = np.cumsum(bytes_gone[:-1]) == 0
    sizes = np.concatenate([[0], np.cumsum(kept, dtype=np.int64)])[texts.offsets]
    text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes), pa.py_buffer(texts.data[kept])).cast(pa.string())
    fields = {"start": runs.starts - begin[owner], "length": runs.lengths, "period": runs.periods}
    items = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields.values()], list(fields))
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return {"n_words": n_words, "runs": pa.ListArray.from_arrays(offsets, items), "collapsed_text": text}


def collapse_runs(docs: DataFrame, text: str = "text", least_words: int = 6, repeats: int = 4) -> DataFrame:
    """Finds words that repeat periodically, and leaves only the first period of each such run.

    A run is a stretch of consecutive words in which words a period apart are equal
    and which no neighbouring word extends. Its period is the smallest that it has. Runs of
    at least ``least_words`` words and ``repeats`` periods (four or more) count.

    Returns all rows and columns with ``n_words``, ``runs`` (first word, length and
    period, by first word, then period) and ``collapsed_text``, the text without the words
    that a run holds after its first period and the white space after each. Columns of these names are
    replaced. A null text has no words, no runs and an empty ``collapsed_text``. Repeated
    rows are treated alike, and an empty table gives an empty result.
    """
    added = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
    return with_text_columns(docs, text, added, lambda column: _collapse(column, least_words, repeats))
