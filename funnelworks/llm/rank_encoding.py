"""Byte-level byte-pair encoding by ranks, many words at once, and decoding."""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from funnelworks.llm.bpe import LATIN_SPLIT, SPLIT
from funnelworks.llm.words import mix, with_text_columns

#: Cells of a matrix of words at most; more words of one length take several matrices.
CELLS = 1 << 20
#: Bytes of the longest word that goes into a matrix. A longer one would need as many rounds over as wide a row.
LONGEST = 2048
#: Words whose ids a task remembers at most.
REMEMBERED = 400_000
_NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class PairTable(NamedTuple):
    """An open-addressed hash table from two neighbouring tokens to the rank of what they merge into."""

    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> PairTable:
        """Every split of a token into two other tokens is a pair that merges into it."""
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        slots = 1 << max(4, 2 * len(keys)).bit_length()
        table = cls(np.full(slots, -1, np.int64), np.full(slots, _NONE, np.int32))
        at = table._first(keys)
        while len(keys):
            free = table.keys[at] < 0
            table.keys[at[free]] = keys[free]  # of several keys for one slot the last stays
            placed = table.keys[at] == keys
            table.ranks[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) % slots
        return table

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) % np.uint64(len(self.keys))).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that each pair merges into; pairs that don't merge, or of padding, get the greatest number."""
        out = np.full(left.shape, _NONE, np.int32)
        asked = np.flatnonzero((left >= 0) & (right >= 0))
        keys = left.ravel()[asked].astype(np.int64) << 32 | right.ravel()[asked]
        at = self._first(keys)
        while len(asked):
            held = self.keys[at]
            hit = held == keys
            out.ravel()[asked[hit]] = self.ranks[at[hit]]
            go = ~hit & (held >= 0)
            asked, keys, at = asked[go], keys[go], (at[go] + 1) % len(self.keys)
        return out


class RankVocabulary(NamedTuple):
    """What encoding needs: pairs, the ranks of single bytes, and tokens that no merges lead to."""

    pairs: PairTable
    of_byte: np.ndarray
    whole: dict[bytes, int]

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> RankVocabulary:
        made = cls(PairTable.of(ranks), np.array([ranks[bytes([b])] for b in range(256)], np.int32), {})
        tokens = list(ranks)
        return made._replace(whole={t: ranks[t] for t, ids in zip(tokens, made.encode_words(tokens), strict=True) if len(ids) > 1})

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word. A word that is itself a token gets that one id."""
        out: list[np.ndarray] = [np.array([self.whole[w]], np.int32) if w in self.whole else np.zeros(0, np.int32) for w in words]
        sizes = np.array([0 if w in self.whole else len(w) for w in words], np.int64)
        for i in np.flatnonzero(sizes > LONGEST):
            out[i] = self._merge_one(words[i])
        width = 1
        while width <= LONGEST:
            bucket = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            for lo in range(0, len(bucket), max(1, CELLS // width)):
                chosen = bucket[lo : lo + max(1, CELLS // width)]
                for i, ids in self._merge_rows([words[i] for i in chosen], sizes[chosen], width):
                    out[chosen[i]] = ids
            width *= 2
        return out

    def _merge_rows(self, words: list[bytes], sizes: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Merges the leftmost pair of least rank in every row, round after round.

        A merge shortens its row by one, so after each round the rows that still
        merge close the gap and the matrix loses its last column.
        """
        ids = np.full((len(words), width), -1, np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        row, ranks = np.arange(len(words)), self.pairs.find(ids[:, :-1], ids[:, 1:])
        while True:
            n = len(row)
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(n, np.int64)
            rank = ranks[np.arange(n), best] if ranks.shape[1] else np.full(n, _NONE)
            done = rank == _NONE
            for i in np.flatnonzero(done):
                yield int(row[i]), ids[i, : sizes[i]].copy()
            if done.all():
                return
            row, best, rank, ids, ranks, sizes = (x[~done] for x in (row, best, rank, ids, ranks, sizes))
            n, sizes = np.arange(len(row)), sizes - 1
            ids[n, best] = rank
            stays = np.ones(ids.shape, bool)
            stays[n, best + 1] = False
            ids = ids[stays].reshape(len(row), ids.shape[1] - 1)
            stays = np.ones(ranks.shape, bool)
            stays[n, best] = False
            ranks = ranks[stays].reshape(len(row), ranks.shape[1] - 1)
            for at in (best - 1, best):  # the two pairs that hold the new token
                inside = (at >= 0) & (at < ranks.shape[1])
                r, c = n[inside], at[inside]
                ranks[r, c] = self.pairs.find(ids[r, c], ids[r, c + 1])

    def _merge_one(self, word: bytes) -> np.ndarray:
        """The same merges for one very long word, with a heap of its pairs."""
        ids = self.of_byte[np.frombuffer(word, np.uint8)].astype(np.int64)
        first = self.pairs.find(ids[:-1], ids[1:])
        heap = [(int(first[i]), int(i), i + 1) for i in np.flatnonzero(first != _NONE).tolist()]
        heapq.heapify(heap)
        held, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        find = dict(zip(self.pairs.keys.tolist(), self.pairs.ranks.tolist(), strict=True)).get
        rank_of = {i: r for r, i, _ in heap}
        while heap:
            rank, i, j = heapq.heappop(heap)
            if rank_of.get(i) != rank or after[i] != j:
                continue
            held[i], held[j] = rank, -1
            after[i] = after[j]
            if after[j] < len(held):
                before[after[j]] = i
            rank_of.pop(j, None)
            for left in (before[i], i):
                if left >= 0:
                    right = after[left]
                    new = find(held[left] << 32 | held[right]) if right < len(held) else None
                    rank_of[left] = new
                    if new is not None:
                        heapq.heappush(heap, (new, left, right))
        return np.array([x for x in held if x >= 0], np.int32)


class RankEncoder(dict):
    """Encodes texts; remembers the ids of the words it has met, as bytes."""

    def __init__(self, vocabulary: RankVocabulary):
        super().__init__()
        self._vocabulary = vocabulary
        self._any, self._latin = regex.compile(SPLIT), re.compile(LATIN_SPLIT)

    def _split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._any.findall(text)
        return self._latin.findall(text)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty. New words of all the texts are merged together."""
        split = [self._split(t or "") for t in texts]
        if len(self) > REMEMBERED:
            self.clear()
        new = list(set().union(*split) - self.keys())
        self.update(zip(new, (ids.tobytes() for ids in self._vocabulary.encode_words([w.encode() for w in new])), strict=True))
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32) for words in split]


def encode_ranked(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of each whole text, without special tokens.

    A text is first split into words, which no merge crosses. Words of about one
    length lie as rows in a padded matrix; in each round every row merges its
    leftmost pair of least rank. Null counts as empty and has no ids. A column named ``ids``
    is replaced; repeated rows are encoded alike and an empty table gives an empty result.
    """
    vocabulary, held = RankVocabulary.of(ranks), []

    def make(column: pa.Array) -> dict[str, object]:
        encoder = held[0] if held else held.append(RankEncoder(vocabulary)) or held[0]
        ids = encoder.encode(column.to_pylist())
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))}

    return with_text_columns(docs, text, "ids array<int>", make)


def decode_ranked(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the joined bytes of each row's token ids; null gives null.

    The bytes need not be valid UTF-8, as a token can hold a part of a character.
    A column named ``decoded`` is replaced. An id outside the vocabulary is an error.
    """
    labels = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        labels[rank] = token
    docs = docs.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(labels, pa.large_binary())
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            first = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            joined = tokens.take(column.flatten())
            _, starts, data = joined.buffers()
            starts = np.frombuffer(starts, np.int64)[first] if len(joined) else first
            whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(starts), data or pa.py_buffer(b"")])
            made = pa.compute.if_else(column.is_valid(), whole, None).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "decoded"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *StructType.fromDDL("decoded binary").fields]))
