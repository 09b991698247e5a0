"""Packing token sequences into training windows of a fixed length."""

from __future__ import annotations

import pickle
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelworks.llm.bpe import Codec, Vocabulary
from funnelworks.llm.words import slices


@lru_cache(maxsize=1)
def _codec(vocabulary: bytes) -> Codec:
    """The codec of a pickled vocabulary. A Python worker keeps it, with the words it has met, for its next tasks."""
    return Codec(pickle.loads(vocabulary), lambda ids: array("I", ids).tobytes())


def cut_documents(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", size: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """The pieces of every document's token ids, each followed by ``end_id``.

    Only documents longer than ``size`` are cut: what exceeds whole pieces
    comes first. A null text counts as empty, so it has one piece with the end
    id. A word's ids are kept as bytes, so a text's ids are joined without a
    Python object for each.
    """
    fields = StructType([docs.schema[key], *StructType.fromDDL("piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids).fields])

    held_vocabulary = pickle.dumps(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(held_vocabulary)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for lo, hi in slices(texts, 256 << 10):
                rows: list[tuple[int, int, int, int, int]] = []
                held: list[np.ndarray] = []
                for i, value in enumerate(texts.slice(lo, hi - lo).to_pylist(), lo):
                    ids = np.frombuffer(b"".join([*map(codec.__getitem__, codec.words(value or "")), end]), "<u4")
                    cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)] if len(ids) > size else [0, len(ids)]
                    for piece, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append((i, piece, start, stop - start, crc32(ids[start:stop])))
                    held.append(ids.view("<i4"))
                at, piece, start, length, digest = np.array(rows, np.int64).reshape(-1, 5).T
                columns = [keys.take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, digest))]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.array(np.concatenate(held))))
                yield pa.RecordBatch.from_arrays(columns, fields.names)

    return docs.select(key, text).mapInArrow(run, fields)


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length from 1 to ``size``.

    Each bin is filled greedily with the longest piece that still fits. If a
    gap remains, the bin's smallest piece makes way for the two unpacked pieces
    that fill the gap and its place best, if they fill more than it did, and the
    greedy filling goes on.
    """
    order = np.argsort(lengths, kind="stable")
    following = np.searchsorted(lengths[order], np.arange(size + 1)).tolist()
    left = np.bincount(lengths, minlength=size + 1).tolist()
    there = sum(1 << n for n, count in enumerate(left) if count)  # bit n: a piece of length n is left
    bins, offsets, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def longest(most: int) -> int:
        return (there & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    def fill(held: list[int], gap: int) -> int:
        nonlocal there
        while (n := longest(gap)) > 0:
            left[n] -= 1
            there ^= (not left[n]) << n
            held.append(n)
            gap -= n
        return gap

    def better_pair(room: int, than: int) -> tuple[int, int] | None:
        found, one = None, longest(room - 1)
        while one > 0 and 2 * one > than and than < room:
            two = longest(min(room - one, one if left[one] > 1 else one - 1))
            if two > 0 and one + two > than:
                than, found = one + two, (one, two)
            one = longest(one - 1)
        return found

    while there:
        held: list[int] = []
        gap = fill(held, size)
        if gap and len(held) > 1 and (pair := better_pair(gap + held[-1], held[-1])):
            out = held.pop()
            for n in pair:
                left[n] -= 1
                there ^= (not left[n]) << n
            left[out] += 1
            there |= 1 << out
            held += pair
            fill(held, gap + out - sum(pair))
        at = 0
        for n in held:
            piece = order[following[n]]
            following[n] += 1
            bins[piece], offsets[piece] = number, at
            at += n
        number += 1
    return bins, offsets


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", size: int = 1024, end_id: int = 2, cell_rows: int = 50_000,
    with_ids: bool = True,
) -> DataFrame:
    """Packs all documents into sequences of at most ``size`` tokens.

    Returns one row per piece (see ``cut_documents``) with its token ``ids``, its
    ``sequence_id`` and its ``offset`` there; a sequence's pieces follow each other
    without gaps. Without ``with_ids``, only the layout is returned.
    Pieces are dealt by hash to cells of at most about ``cell_rows`` pieces, which
    are packed side by side, so a cell costs at most one sequence that could be
    fuller. Repeated rows are packed as often as they occur; other columns are
    left out.
    """
    pieces = cut_documents(docs, vocabulary, key, text, size, end_id, with_ids)
    # A text has at most one id for each byte, and the end id.
    most = docs.agg(F.count("*") + F.coalesce(F.sum(F.octet_length(text)), F.lit(0)) / size).first()[0]
    cells = int(most // cell_rows) + 1
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def pack(table: pa.Table) -> pa.Table:
        bins, offsets = best_two_fit(table["length"].to_numpy(), size)
        numbers = (table["_cell"].to_numpy().astype(np.int64) << 40) + bins
        return table.drop_columns("_cell").append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets))

    cell = F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(cells)).cast("int")
    return pieces.withColumn("_cell", cell).groupBy("_cell").applyInArrow(pack, schema)
