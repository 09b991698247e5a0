"""Quality rules that clean a text line by line before judging it whole."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.llm.words import SPACE, Texts, covered, hash_spans, mix, split_words, text_totals, texts_of, window_starts, windows, with_text_columns

SYMBOLS = b"#*$%&|<>"
#: Marks that prose seldom repeats; a line made of many is layout, shouting or noise.
NOISE = b"#*$%&|<>!~^=_{}[]\\@+"
SEPARATORS = b"|<>/*-+=_~#"
BOILERPLATE = (
    "all rights reserved", "cookie policy", "we use cookies", "accept cookies", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "subscribe to our newsletter", "click here to", "lorem ipsum",
)

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lost_words long, base_failed boolean, kept boolean, clean_text string"
)


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_SYMBOLS, _NOISE, _SEPARATORS = _table(SYMBOLS), _table(NOISE), _table(SEPARATORS)


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the lines, and their ends without the line feed; empty texts have none."""
    n = len(texts.data)
    starts = np.union1d(texts.offsets, np.flatnonzero(texts.data == 10) + 1)
    starts = starts[starts < n]
    ends = np.append(starts[1:], n)[: len(starts)]
    return starts, ends - (texts.data[ends - 1] == 10) if len(starts) else ends


def _judge(column: pa.Array, min_words: int, max_repeat: int, max_noise: float, max_lost: int) -> dict[str, object]:
    texts = texts_of(column)
    data, offsets = texts
    words = split_words(texts)
    n_words = np.diff(words.first)
    character = (data & 0xC0) != 0x80
    visible = character & ~SPACE[data]

    hashes = hash_spans(data, words.starts, words.ends)
    at = window_starts(words.first, 5)
    # A window counts within its own text only, so the text's number is part of its key.
    keys = mix(windows(hashes, 5)[at] + words.text_of()[at].astype(np.uint64)) if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(keys)
    twin = keys[order[1:]] == keys[order[:-1]]
    twice = np.union1d(order[1:][twin], order[:-1][twin])
    n_repeat = text_totals(covered(at[twice], 5, len(hashes)), words.first)

    starts, ends = _lines(texts)
    line = np.searchsorted(starts, words.starts, "right") - 1
    line_words = np.bincount(line, minlength=len(starts))
    owner = np.searchsorted(offsets, starts, "right") - 1
    used = np.flatnonzero(line_words > 0)
    line_keys = mix(hash_spans(data, starts[used], ends[used]) + owner[used].astype(np.uint64))
    _, earliest = np.unique(line_keys, return_index=True)
    repeated = np.zeros(len(starts), bool)
    repeated[used] = True
    repeated[used[earliest]] = False

    spans = np.append(starts, len(data))
    navigation = np.bincount(line, weights=(words.ends - words.starts <= 2) & _SEPARATORS[data[words.starts]], minlength=len(starts)) * 5 > line_words
    punctuation = text_totals(_NOISE[data], spans) > max_noise * text_totals(visible, spans)
    phrase_words = np.zeros(len(starts), np.int64)
    lower = data.tobytes().lower()
    for phrase in BOILERPLATE:
        found = lower.find(phrase.encode())
        while found >= 0:
            at = np.searchsorted(starts, found, "right") - 1
            if found + len(phrase) <= ends[at]:  # the texts lie next to each other, so a hit can reach into the next line
                phrase_words[at] += len(phrase.split())
            found = lower.find(phrase.encode(), found + 1)
    boilerplate = repeated | (phrase_words * 5 > line_words)
    echoes = np.flatnonzero((hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])) + 1
    stutter = np.bincount(line[echoes], minlength=len(starts)) * 5 > line_words
    failed = (navigation | punctuation | boilerplate | stutter) & (line_words > 0)

    lost = np.bincount(owner, weights=line_words * failed, minlength=len(texts)).astype(np.int64)
    base_failed = (n_words < min_words) | (100 * n_repeat > max_repeat * n_words)
    stays = np.repeat(~failed, np.diff(spans))
    sizes = np.concatenate([[0], np.cumsum(stays, dtype=np.int64)])[offsets]
    clean = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes), pa.py_buffer(data[stays])).cast(pa.string())
    return {
        "n_words": n_words,
        "word_chars": text_totals(visible, offsets),
        "n_symbols": text_totals(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(owner, weights=repeated, minlength=len(texts)).astype(np.int64),
        "n_repeat_words": n_repeat,
        "n_lost_words": lost,
        "base_failed": base_failed,
        "kept": ~base_failed & (100 * lost <= max_lost * n_words),
        "clean_text": clean if not column.null_count else pa.compute.if_else(column.is_valid(), clean, None),
    }


def clean_lines(
    docs: DataFrame, text: str = "text", min_words: int = 10, max_repeat: int = 20, max_noise: float = 0.1, max_lost: int = 50
) -> DataFrame:
    """Judges every line first, removes those that fail, then judges what the text lost.

    A line fails if over a fifth of its words are separators (navigation), if
    over ``max_noise`` of its visible characters are marks that prose seldom
    uses (punctuation), if over a fifth of its words repeat the word before or
    belong to boilerplate phrases, or if it equals an earlier line of the text.
    ``kept`` is false for texts with fewer than
    ``min_words`` words, with over ``max_repeat`` percent of the words in repeated
    five-word windows (both: ``base_failed``), or with over ``max_lost`` percent
    of the words in failed lines. ``clean_text`` is the text without those lines.

    Returns all rows and columns with the counts added; a column named like an
    added one is replaced. A null text counts as empty and stays null. Repeated
    rows are judged alike, and an empty table gives an empty result.
    """
    return with_text_columns(docs, text, COLUMNS, lambda column: _judge(column, min_words, max_repeat, max_noise, max_lost))
