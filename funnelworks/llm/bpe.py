"""Byte-pair encoding by an automaton over tokens, and decoding by its arc labels."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from hashlib import sha256
from itertools import chain
from typing import Any, NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from funnelworks.llm.words import with_text_columns

#: How byte-level vocabularies split a text into words, which merges never cross.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LETTER, _NUMBER, _BLANK = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\\t-\\r \\x85\\xa0"
#: The same for texts of Latin-1 characters, where plain classes do and match faster.
LATIN_SPLIT = (
    f" ?[{_LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"
)
#: Words whose ids a task remembers at most.
REMEMBERED = 200_000


class Vocabulary(NamedTuple):
    """Token bytes by id, merges in order as id triples (left, right, result), and whole-string tokens."""

    labels: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a byte-level BPE file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    # Byte-level files write the printable bytes as themselves and the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ids, special = held["model"]["vocab"], {t["content"]: t["id"] for t in held["added_tokens"]}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in held["model"]["merges"])
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
    labels = {i: bytes(byte_of[c] for c in word) for word, i in ids.items() if word not in special}
    return Vocabulary(labels | {i: word.encode() for word, i in special.items()}, merges, special)


class TokenAutomaton:
    """A deterministic automaton whose paths are the correct encodings, one for each byte string.

    It is never built whole, as it has an arc for nearly each pair of tokens. In
    full, it would begin as one state with an arc for each byte. Each merge of a
    and b into c would then add a gadget: arcs labelled a lead to a copy of their
    state that has no arc b, and every state with an arc a gets an arc c to where
    b led. So all arcs with one label lead to one state, and a state is named by
    the label that was read last. An arc's presence follows from the gadgets that
    made its label and its state; it is worked out when a word first needs it and
    is then remembered.
    """

    def __init__(self, vocabulary: Vocabulary):
        merged = {c for _, _, c in vocabulary.merges}
        self.labels = vocabulary.labels
        self._made = {c: (step, a, b) for step, (a, b, c) in enumerate(vocabulary.merges, 1)}
        self._removed = {(a, b): step for step, (a, b, _) in enumerate(vocabulary.merges, 1)}
        self._tables: dict[tuple[int, int], bool] = {}
        # A tree of labels by their bytes; -1 leads to the longest label that has ended so far.
        self._starts: dict[int, Any] = {}
        self._sizes: dict[int, int] = {}
        self._shorter: dict[int, int | None] = {}
        whole = set(vocabulary.special.values())
        usable = [(label, t) for t, label in vocabulary.labels.items() if t not in whole and (t in merged or len(label) == 1)]
        for label, token in sorted(usable):
            node, before = self._starts, None
            for byte in label:
                before = node.get(-1, before)
                node = node.setdefault(byte, {-1: before})
            node[-1] = token
            self._shorter[token] = before
            self._sizes[token] = len(label)

    def _has_arc(self, state: int, label: int) -> bool:
        time = len(self._removed)
        while True:
            if self._removed.get((state, label), time + 1) <= time:
                return False
            s, l = self._made.get(state), self._made.get(label)
            if s is None and l is None:
                return True
            if s is None or (l is not None and l[0] > s[0]):
                time, label = l[0], l[1]  # the label's gadget gave its arc to states with an arc for its left part
            elif l is None or s[0] > l[0]:
                time, state = s[0] - 1, s[2]  # the state began as that of its right part
            else:
                time, state, label = s[0] - 1, s[2], l[1]

    def encode(self, word: bytes) -> tuple[int, ...]:
        """The only path that spells the word.

        Long labels are tried first. Only one path spells each beginning of the
        word, so an end from which the rest can't be spelt is never tried again.
        """
        arcs, sizes, shorter = self._tables, self._sizes, self._shorter
        path: list[int] = []
        dead: set[int] = set()
        at, n, state = 0, len(word), None
        while at < n:
            node = self._starts
            for byte in word[at:]:
                longer = node.get(byte)
                if longer is None:
                    break
                node = longer
            label = node[-1]
            while True:
                while label is not None:
                    end = at + sizes[label]
                    if end not in dead:
                        if state is None:
                            break
                        arc = arcs.get((state, label))
                        if arc is None:
                            arc = arcs[state, label] = self._has_arc(state, label)
                        if arc:
                            break
                    label = shorter[label]
                if label is not None:
                    break
                dead.add(at)
                label = path.pop()
                at -= sizes[label]
                state, label = path[-1] if path else None, shorter[label]
            path.append(label)
            at, state = end, label
        return tuple(path)


class Codec(dict):
    """Encodes and decodes texts; remembers the ids of words it has met, as ``form`` makes them."""

    def __init__(self, vocabulary: Vocabulary, form: Callable[[tuple[int, ...]], Any] = tuple):
        super().__init__()
        self._form = form
        # Words met before the last clearing. Those met again come back from here, so frequent words are never forgotten.
        self._before: dict[str, Any] = {}
        self._automaton = TokenAutomaton(vocabulary)
        self._any, self._latin = regex.compile(SPLIT), re.compile(LATIN_SPLIT)
        self._special = vocabulary.special
        self._breaks = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")

    def __missing__(self, word: str) -> Any:
        ids = self._before.get(word)
        if ids is None:
            ids = self._form((self._special[word],) if word in self._special else self._automaton.encode(word.encode()))
        if 2 * len(self) >= REMEMBERED:
            self._before = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._any.findall(text)
        return self._latin.findall(text)

    def words(self, text: str) -> list[str]:
        """The text's words in order, special tokens among them."""
        if not any(word in text for word in self._special):
            return self._split(text)
        parts = self._breaks.split(text)
        return [word for part in parts for word in ([part] if part in self._special else self._split(part))]

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.words(text))))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._automaton.labels.__getitem__, ids)).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of each whole text; null counts as empty and has none.

    Texts that hold a special token's string get its id there. A column
    named ``ids`` is replaced.
    """
    held: list[Codec] = []

    def make(column: pa.Array) -> dict[str, object]:
        codec = held[0] if held else held.append(Codec(vocabulary)) or held[0]
        return {"ids": pa.array([codec.encode(t or "") for t in column.to_pylist()], pa.list_(pa.int32()))}

    return with_text_columns(docs, text, "ids array<int>", make)


def round_trip(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Encodes and decodes each whole text; adds ``n_tokens`` and digests of both results.

    ``ids_sha256`` is that of the decimal ids joined by commas and
    ``decoded_sha256`` that of the decoded text. Null counts as empty. Columns of
    these names are replaced.
    """
    held: list[Codec] = []
    names = {i: str(i) for i in vocabulary.labels}

    def make(column: pa.Array) -> dict[str, object]:
        codec = held[0] if held else held.append(Codec(vocabulary)) or held[0]
        n, ids_digest, text_digest = [], [], []
        for value in column:
            ids = codec.encode(value.as_py() or "")
            n.append(len(ids))
            ids_digest.append(sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
            text_digest.append(sha256(codec.decode(ids).encode()).hexdigest())
        return {"n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(ids_digest, pa.string()), "decoded_sha256": pa.array(text_digest, pa.string())}

    return with_text_columns(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", make)
