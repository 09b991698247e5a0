"""Which tokens of two tokenizers cover the same text, and how often two tokens are linked."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from funnelworks.llm.bpe import read_vocabulary
from funnelworks.llm.words import text_totals, with_text_columns

#: A space and what follows it, up to the next space after something visible (a last single space belongs to the segment before).
#: Both tokenizers begin a new word there and merge nothing across, so segments can be encoded alone.
SEGMENT = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*(?: \Z)?")
#: Segments aligned at once, those of them that are encoded as one text, and those that a Python worker remembers at most.
AT_ONCE, TOGETHER, REMEMBERED = 2_000, 100, 300_000
#: Characters of the longest segment that is remembered. Longer ones rarely come again, and would take much memory.
LONGEST = 40


class Tokens(NamedTuple):
    """One tokenizer's tokens of several texts: text i has those at ``first[i]:first[i + 1]``.

    ``ends`` are places in the joined bytes of all texts. ``right`` says which texts the tokens spell byte for byte.
    """

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    right: np.ndarray


def _place(ids: np.ndarray, first: np.ndarray, spans: np.ndarray, inside: np.ndarray, labels: pa.Array, texts: list[bytes]) -> Tokens:
    """Tokens end where their span does, but for those ``inside`` a character: they end after their bytes."""
    spelt = labels.take(pa.array(ids))
    _, at, data = spelt.buffers()
    at, data = np.frombuffer(at, np.int64)[: len(ids) + 1], bytes(data or b"")
    right = np.array([data[at[lo] : at[hi]] == t for t, lo, hi in zip(texts, first[:-1], first[1:], strict=True)], bool)
    begin = np.cumsum([0, *map(len, texts)])[:-1]
    shift = np.repeat(begin - at[first[:-1]], np.diff(first))
    return Tokens(ids, np.where(inside, at[1:] + shift, spans), first, right)


class Aligner:
    """Aligns the tokens of a byte-level tokenizer, a, with those of a sentencepiece model, b.

    Both are given as their files' contents; ``labels`` holds the bytes of the first one's tokens.
    """

    def __init__(self, tokenizer: str, labels: dict[int, bytes], model: bytes):
        self._a = Tokenizer.from_str(tokenizer)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model)
        self._a_labels = pa.array([labels.get(i, b"") for i in range(max(labels) + 1)], pa.large_binary())
        names = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self._b_labels = pa.array([bytes([int(n[3:5], 16)]) if self._b.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)], pa.large_binary())
        if any(re.search("[^\u2581]\u2581", name) for name in names):
            raise ValueError("the sentencepiece model has pieces that reach over the beginning of a word")
        # Each id as written inside a group and at its end, for both sides in turn.
        written = [f"{i}{mark}" for n, last in ((len(self._a_labels), "|"), (len(names), ";")) for i in range(n) for mark in (",", last)]
        self._written = pa.array(written, pa.large_string())

    def _by_characters(self, texts: list[str], held: list[bytes]) -> Tokens:
        """The first tokenizer's spans count characters. A token ends inside one if the next begins before its end."""
        # One by one, as a batch would start threads of its own in every task, each with its own memory.
        found = [self._a.encode(t, add_special_tokens=False) for t in texts]
        ids = [e.ids for e in found]
        first = np.cumsum([0, *map(len, ids)])
        n = int(first[-1])
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in found)), np.int64, 2 * n).reshape(n, 2)
        spans += np.repeat(np.cumsum([0, *map(len, texts)])[:-1], np.diff(first))[:, None]
        data = np.frombuffer(b"".join(held), np.uint8)
        byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        inside = np.append(spans[1:, 0] < spans[:-1, 1], False)
        return _place(np.fromiter(chain.from_iterable(ids), np.int32, n), first, byte[spans[:, 1]], inside, self._a_labels, held)

    def _by_bytes(self, texts: list[str], held: list[bytes]) -> Tokens:
        """The second tokenizer puts the space before a text itself, and its spans count bytes after it.

        The pieces of a character that is spelt by bytes have no text of their own, but for the last.
        """
        found = self._b.encode([t[1:].encode() for t in texts], return_type="offset_mapping", num_threads=1)
        ids = [e["ids"] for e in found]
        first = np.cumsum([0, *map(len, ids)])
        n = int(first[-1])
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(e["offsets"] for e in found)), np.int64, 2 * n).reshape(n, 2)
        ends = spans[:, 1] + 1 + np.repeat(np.cumsum([0, *map(len, held)])[:-1], np.diff(first))
        return _place(np.fromiter(chain.from_iterable(ids), np.int32, n), first, ends, spans[:, 0] == spans[:, 1], self._b_labels, held)

    def align(self, segments: list[str], together: int) -> dict[str, pa.Array]:
        """The ``groups`` that :func:`align_tokens` adds, for each segment; so many at a time are encoded as one text.

        Segments of a text that the tokens of one side don't spell have no tokens.
        """
        texts = ["".join(segments[i : i + together]) for i in range(0, len(segments), together)]
        held, n = [t.encode() for t in texts], len(segments)
        sides = [self._by_characters(texts, held), self._by_bytes(texts, held)]
        kept = [np.repeat(sides[0].right & sides[1].right, np.diff(s.first)) for s in sides]
        ids, ends = ([x[k] for x, k in zip(part, kept, strict=True)] for part in zip(*((s.ids, s.ends) for s in sides), strict=True))
        segment_ends = np.cumsum([len(s.encode()) for s in segments])
        cut = np.zeros((2, int(segment_ends[-1]) + 1), bool)
        cut[0, ends[0]] = cut[1, ends[1]] = True
        last = [cut.all(0)[e] for e in ends]  # tokens that end where one of the other side does
        sizes = np.array([np.bincount(np.searchsorted(segment_ends, e), minlength=n) for e in ends])
        places = [np.concatenate([[0], np.cumsum(x)]) for x in sizes]

        order = np.argsort(np.concatenate([2 * (np.cumsum(x) - x) + side for side, x in enumerate(last)]), kind="stable")
        codes = np.concatenate([2 * ids[0] + last[0], 2 * (len(self._a_labels) + ids[1]) + last[1]])[order]
        _, starts, data = self._written.take(pa.array(codes)).buffers()
        until = np.frombuffer(starts, np.int64)[places[0] + places[1]] if len(codes) else np.zeros(n + 1, np.int64)
        some = sizes[0] > 0
        data = np.delete(np.frombuffer(data, np.uint8)[: until[-1]], until[1:][some] - 1)  # no mark after a text's last group
        until = until - np.concatenate([[0], np.cumsum(some)])
        return {"groups": pa.LargeStringArray.from_buffers(n, pa.py_buffer(until), pa.py_buffer(data))}


def read_groups(groups: list[str]) -> dict[str, object]:
    """The numbers of tokens and groups, and the links, of texts whose groups are written out."""
    written = "".join([f"{g};" for g in groups if g]).encode()
    data = np.frombuffer(written, np.uint8)
    ends = np.flatnonzero((data < ord("0")) | (data > ord("9")))  # a mark follows each id
    ids = np.fromstring(written.translate(bytes.maketrans(b"|;", b",,")), np.int32, sep=",")
    last_a, last_b = (np.flatnonzero(data[ends] == ord(mark)) for mark in "|;")
    text_ends = np.cumsum([0, *(len(g) + 1 if g else 0 for g in groups)])
    offsets = np.searchsorted(ends[last_b], text_ends)
    n_b = text_totals(last_b - last_a, offsets)
    links = {name: pa.ListArray.from_arrays(offsets.astype(np.int32), ids[x]) for name, x in (("a_links", last_a), ("b_links", last_b))}
    return {"n_a": np.diff(np.searchsorted(ends, text_ends)) - n_b, "n_b": n_b, "n_groups": np.diff(offsets)} | links


class AlignedTexts(dict):
    """Puts the groups of texts together from those of their segments, and remembers those it has met.

    Only the written groups are held, as all else can be read from them. They are empty if the tokens of one side don't spell the segment.
    """

    def __init__(self, aligner: Aligner):
        super().__init__()
        self._aligner = aligner
        self._again: set[str] = set()  # those met again since room was last made

    def _make_room(self) -> None:
        """Forgets the segments that did not come again, or all if too many did."""
        kept = {s: self[s] for s in self._again} if len(self._again) <= REMEMBERED * 3 // 4 else {}
        self.clear()
        self.update(kept)
        self._again = set()

    def _learn(self, segments: list[str], together: int) -> None:
        self.update(zip(segments, self._aligner.align(segments, together)["groups"].to_pylist(), strict=True))
        wrong = [s for s in segments if not self[s]] if together > 1 else []
        if wrong:
            self._learn(wrong, 1)

    def align(self, texts: list[str | None]) -> dict[str, object]:
        """The columns that :func:`align_tokens` adds."""
        split = [SEGMENT.findall(f" {t}") if t else [] for t in texts]
        met = set().union(*split)
        new = met - self.keys()
        self._again |= met - new
        if len(self) + len(new) > REMEMBERED:
            self._make_room()
            new = met - self.keys()
        closing = {s for s in new if s[-1].isspace()}  # the end of a text: nothing may follow it
        for part, together in ((closing, 1), (new - closing, TOGETHER)):
            part = list(part)
            for lo in range(0, len(part), AT_ONCE):
                self._learn(part[lo : lo + AT_ONCE], together)
        groups = []
        for segments in split:
            parts = list(map(self.__getitem__, segments))
            groups.append(";".join(parts) if all(parts) else "")
        for segment in [s for s in new if len(s) > LONGEST]:
            del self[segment]
        return {"groups": groups} | read_groups(groups)


@lru_cache(maxsize=1)
def _aligned_texts(tokenizer: str, labels: tuple[tuple[int, bytes], ...], model: bytes) -> AlignedTexts:
    """A Python worker keeps it, so that its next task has the tokenizers and the segments met so far."""
    return AlignedTexts(Aligner(tokenizer, dict(labels), model))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """Encodes each whole text by two tokenizers and groups the tokens that cover the same bytes.

    ``byte_level`` is a byte-level BPE file of the ``tokenizers`` library and ``pieces`` a
    sentencepiece model with byte fallback. A space is put before each text. Strings of special tokens count as plain text.

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` and ``a_links`` and
    ``b_links``. A group ends at each byte where tokens of both end; ``groups`` lists their ids
    as ``a1,a2|b1;a3|b2,b3``, and the links are the last ids of each group, so two linked tokens
    end together. Texts that are null or empty, or which the tokens of one side don't spell byte for
    byte, have no tokens and an empty ``groups``. Columns of these names are replaced.
    """
    with open(byte_level, encoding="utf-8") as file:
        tokenizer = json.dumps(json.load(file) | {"truncation": None, "padding": None})
    with open(pieces, "rb") as file:
        model = file.read()
    labels = tuple(read_vocabulary(byte_level).labels.items())
    held: list[AlignedTexts] = []

    def make(column: pa.Array) -> dict[str, object]:
        aligner = held[0] if held else held.append(_aligned_texts(tokenizer, labels, model)) or held[0]
        return aligner.align(column.to_pylist())

    return with_text_columns(docs, text, "n_a long, n_b long, n_groups long, groups string, a_links array<int>, b_links array<int>", make)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each two tokens are linked in all texts: ``a``, ``b`` and ``links``.

    Two tokens that end together are linked only if one spells the end of the other. So
    the pairs are at most as many as the bytes of all tokens of both vocabularies together,
    however long the corpus is.
    """
    links = aligned.select(F.explode(F.arrays_zip("a_links", "b_links")).alias("l"))
    return links.groupBy(F.col("l.a_links").alias("a"), F.col("l.b_links").alias("b")).agg(F.count(F.lit(1)).alias("links"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Says how well each text's links agree with those of the whole corpus.

    ``n_best`` is the number of links to the token ``a`` that ``b`` is most often linked with
    (each of several, if they tie), and ``count_sum`` the sum of all links' counts. ``counts`` must
    hold every pair of ``aligned``, as :func:`count_links` gives them. They are broadcast, as the
    vocabularies bound their number. Returns every row, without its links; columns of the two names are replaced.
    """
    most = F.max("links").over(Window.partitionBy("b"))
    known = counts.select("a", "b", F.col("links").alias("_times"), (F.col("links") == most).cast("long").alias("_best"))
    others = [c for c in aligned.columns if c not in ("a_links", "b_links", "n_best", "count_sum")]
    # A row's links stay in its task, which sums them up before anything is shuffled.
    rows = aligned.withColumn("_row", F.monotonically_increasing_id())
    rows = rows.select(*others, "_row", F.explode_outer(F.arrays_zip("a_links", "b_links")).alias("_link"))
    links = rows.select(*others, "_row", F.col("_link.a_links").alias("a"), F.col("_link.b_links").alias("b"))
    sums = {"n_best": F.coalesce(F.sum("_best"), F.lit(0)), "count_sum": F.coalesce(F.sum("_times"), F.lit(0))}
    scored = links.join(F.broadcast(known), ["a", "b"], "left").groupBy("_row", *others)
    return scored.agg(*(total.alias(name) for name, total in sums.items())).drop("_row")
