"""Questions about hashes that must be counted over the whole corpus.

Documents are dealt to groups of a few megabytes. Each group sends its distinct
hashes, packed in arrays, to the tasks that own their part of the hash space,
and gets an answer for each. A frequent hash thus costs one entry per group, and
no task sees more than its part. Groups work out their hashes anew when the answers
come, so neither texts nor positions travel with the questions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20
PART_BYTES = 16 << 20
_LOW = np.uint64(0xFFFFFFFF)


def grouped(docs: DataFrame, key: str, text: str, carry: bool = False) -> tuple[DataFrame, int]:
    """The documents with their group, as (group, key, text), and the number of parts of the hash space.

    With ``carry``, the other columns come along in the struct ``rest``.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    group = F.pmod(F.xxhash64(key, F.length(text)), F.lit(size // GROUP_BYTES + 1)).cast("int")
    others = [c for c in docs.columns if c not in (key, text)] if carry else []
    rest = [F.struct(*others).alias("rest")] if others else []
    return docs.select(group.alias("group"), F.col(key).alias("key"), F.col(text).alias("text"), *rest), size // PART_BYTES + 1


def short_keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part of the hash space and 32 more bits of each hash. Rarely, different hashes share a key."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | (hashes & _LOW)


def by_part(part_of: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The part numbers that occur in sorted ``part_of``, each with its range."""
    cuts = np.searchsorted(part_of, np.arange(parts + 1))
    return ((p, slice(cuts[p], cuts[p + 1])) for p in np.flatnonzero(np.diff(cuts)).tolist())


def packed(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Rows as a table whose columns are ints, longs or binaries."""
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.table([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def answer(questions: DataFrame, reply: Callable[[pa.Table], list[bytes]]) -> DataFrame:
    """``reply`` gets all questions of one part of the hash space, and returns one answer for each."""

    def run(table: pa.Table) -> pa.Table:
        return table.select(["group", "part"]).append_column("answer", pa.array(reply(table), pa.binary()))

    return questions.groupBy("part").applyInArrow(run, "group int, part int, answer binary")


def joined(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The packed arrays of a column one after the other, and the length of each."""
    arrays = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return (np.concatenate(arrays) if arrays else np.zeros(0, kind)), np.array([len(a) for a in arrays], np.int64)


def split(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.cumsum(lengths)[:-1])


def in_order(answers: pa.Table) -> np.ndarray:
    """A group's answers, one byte each, in the order of its sorted keys."""
    return joined(answers.sort_by("part")["answer"], "u1")[0]
