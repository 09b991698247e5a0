"""Removal of long word sequences that an earlier place of the corpus holds too."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from funnelworks.llm.census import answer, by_part, grouped, joined, packed, short_keys, split
from funnelworks.llm.words import Texts, Words, covered, hash_spans, mix, split_words, text_totals, texts_of, window_starts, windows


class _Group(NamedTuple):
    """The texts of a group by rising key, and the hashes of their words."""

    table: pa.Table
    texts: Texts
    words: Words
    hashes: np.ndarray


def _read(table: pa.Table) -> _Group:
    table = table.sort_by("key")
    texts = texts_of(table["text"])
    words = split_words(texts)
    return _Group(table, texts, words, hash_spans(texts.data, words.starts, words.ends))


def _anchors(group: _Group, size: int, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and key of every rolling window, and whether it is one of the reference blocks that tile its text."""
    at = window_starts(group.words.first, size)
    keys = short_keys(windows(group.hashes, size)[at], parts) if len(at) else np.zeros(0, np.uint64)
    return at, keys, (at - group.words.first[group.words.text_of()[at]]) % size == 0


def _find_blocks(table: pa.Table) -> list[bytes]:
    """Which windows equal a reference block at another place."""
    keys, lengths = joined(table["keys"], "<u4")
    flags = joined(table["flags"], "u1")[0]
    found, where = np.unique(keys, return_inverse=True)
    times = np.bincount(where, weights=1 + (flags & 1), minlength=len(found))
    block = np.bincount(where, weights=flags >> 1, minlength=len(found))
    return [np.packbits(a).tobytes() for a in split(((times > 1) & (block > 0))[where], lengths)]


def _find_first(table: pa.Table) -> list[bytes]:
    """Which of the equal sequences is in the document with the smallest key."""
    hashes, lengths = joined(table["hashes"], "<u8")
    tables = [np.frombuffer(x.as_buffer(), "<i8") for x in table["documents"]]
    which = split(joined(table["document"], "<u4")[0], lengths)
    document = np.concatenate([t[w] for t, w in zip(tables, which, strict=True)])
    group = np.repeat(table["group"].to_numpy(), lengths)
    order = np.lexsort((group, document, hashes))
    first = np.ones(len(order), bool)
    first[order[1:]] = hashes[order[1:]] != hashes[order[:-1]]
    return [np.packbits(a).tobytes() for a in split(first, lengths)]


def _bits(answers: pa.Table, step: int, part_of: np.ndarray, parts: int) -> np.ndarray:
    """The answers of a step for keys sorted by part."""
    steps = answers["step"].to_pylist()
    held = {p: a for p, s, a in zip(answers["part"].to_pylist(), steps, answers["answer"], strict=True) if s == step}
    out = np.zeros(len(part_of), bool)
    for part, at in by_part(part_of, parts):
        out[at] = np.unpackbits(np.frombuffer(held[part].as_buffer(), "u1"), count=at.stop - at.start)
    return out


class _Sequences(NamedTuple):
    """Windows that an anchor makes candidates, and the distinct ones among them by part and hash."""

    at: np.ndarray
    where: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    part: np.ndarray


def _extend(group: _Group, answers: pa.Table, step: int, size: int, block: int, parts: int) -> _Sequences:
    """Extends the anchors found to all sequences of ``size`` words around them."""
    starts, keys, _ = _anchors(group, block, parts)
    distinct, where = np.unique(keys, return_inverse=True)
    hit = np.zeros(len(group.hashes) + size + 1, np.int64)
    hit[starts] = _bits(answers, step, distinct >> np.uint64(32), parts)[where]
    before = np.concatenate([[0], np.cumsum(hit)])
    at = window_starts(group.words.first, size)
    at = at[before[at + size - block + 1] > before[at]]
    if not len(at):
        return _Sequences(at, at, at, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    hashes = windows(group.hashes, size)[at]
    part = (windows(mix(group.hashes + np.uint64(1)), size)[at] >> np.uint64(32)) % np.uint64(parts)
    order = np.lexsort((at, hashes, part))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (part[order[1:]] != part[order[:-1]])
    where = np.empty(len(order), np.int64)
    where[order] = np.cumsum(new) - 1
    first = order[new]
    return _Sequences(at, where, at[first], hashes[first], part[first])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """Removes every word of a ``size``-word sequence that also begins earlier.

    Earlier is a smaller key, or the same text further up. Sequences are judged
    on the texts as given. Returns all rows and columns with ``n_words``,
    ``n_removed`` and ``kept_text``, the text without the removed words and the white
    space after each; columns of these names are replaced. Null texts have no
    words and an empty ``kept_text``. Keys are whole numbers; a null key counts as
    the largest, and of rows with one key any may come first.

    Blocks of half the size that tile each text are the reference. Any repeated
    sequence holds a whole block of its earlier place, so every rolling window of
    that length is looked up among the blocks. Around the windows found, all
    sequences of full length are compared, and those that repeat join into
    the longest exact repeats.
    """
    added = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*added)
    block = max(1, (size + 1) // 2)
    groups, parts = grouped(docs, key, text, carry=True)
    first_asked = "group int, part int, keys binary, flags binary"
    then_asked = "group int, part int, hashes binary, document binary, documents binary"

    def probe(table: pa.Table) -> pa.Table:
        _, keys, tiles = _anchors(_read(table), block, parts)
        distinct, where, times = np.unique(keys, return_inverse=True, return_counts=True)
        flags = ((times > 1) | (np.bincount(where, weights=tiles, minlength=len(distinct)) > 0).astype("u1") << 1).astype("u1")
        number = table["group"][0].as_py()
        return packed(((number, p, distinct[at].astype("<u4").tobytes(), flags[at].tobytes()) for p, at in by_part(distinct >> np.uint64(32), parts)), first_asked)

    def compare(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _read(table)
        found = _extend(group, answers, 1, size, block, parts)
        keys = _keys(group)[group.words.text_of()[found.first]]
        rows = []
        for part, at in by_part(found.part, parts):
            documents, which = np.unique(keys[at], return_inverse=True)
            rows.append((table["group"][0].as_py(), part, found.hashes[at].tobytes(), which.astype("<u4").tobytes(), documents.astype("<i8").tobytes()))
        return packed(rows, then_asked)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _read(table)
        found = _extend(group, answers, 1, size, block, parts)
        stays = _bits(answers, 2, found.part, parts)[found.where] & (found.at == found.first[found.where])
        gone = covered(found.at[~stays], size, len(group.hashes))
        data, offsets = group.texts
        ends = np.append(group.words.starts[1:], len(data))
        last = group.words.first[1:][np.diff(group.words.first) > 0] - 1
        ends[last] = offsets[1:][np.diff(group.words.first) > 0]
        edges = np.zeros(len(data) + 1, np.int8)
        np.add.at(edges, group.words.starts[gone], 1)
        np.add.at(edges, ends[gone], -1)
        kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
        sizes = np.concatenate([[0], np.cumsum(kept, dtype=np.int64)])[offsets]
        text = pa.LargeStringArray.from_buffers(len(group.texts), pa.py_buffer(sizes), pa.py_buffer(data[kept])).cast(pa.string())
        out = group.table.drop_columns("group")
        for name, values in zip(added, (np.diff(group.words.first), text_totals(gone, group.words.first), text), strict=True):
            out = out.append_column(name, pa.array(values) if isinstance(values, np.ndarray) else values)
        return out

    anchors = answer(groups.groupBy("group").applyInArrow(probe, first_asked), _find_blocks).withColumn("step", F.lit(1))
    sequences = answer(groups.groupBy("group").cogroup(anchors.groupBy("group")).applyInArrow(compare, then_asked), _find_first)
    both = anchors.union(sequences.withColumn("step", F.lit(2)))
    schema = StructType([*(StructField(f.name, f.dataType) for f in groups.schema.fields[1:]), *StructType.fromDDL("n_words long, n_removed long, kept_text string").fields])
    out = groups.groupBy("group").cogroup(both.groupBy("group")).applyInArrow(remove, schema)
    columns = {key: "key", text: "text"}
    return out.select(*(F.col(columns[c]).alias(c) if c in columns else F.col("rest").getField(c).alias(c) for c in docs.columns), *added)


def _keys(group: _Group) -> np.ndarray:
    """The texts' keys; null is the largest."""
    return group.table["key"].cast(pa.int64()).fill_null(2**63 - 1).to_numpy()
