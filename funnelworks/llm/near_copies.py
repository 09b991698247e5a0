"""Near-duplicate documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from funnelworks.llm.census import answer, by_part, grouped, in_order, joined, packed, short_keys, split
from funnelworks.llm.components import connected_components
from funnelworks.llm.words import Texts, hash_spans, mix, split_words, texts_of, window_starts, windows
from funnelworks.operators.skew import skew_join
from funnelworks.sources.tables import fresh_folder

#: Shingles that one task searches at most; larger candidate groups are searched in pairs of parts.
CELL_SHINGLES = 2_000_000


def shingle_sets(column: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and where each begins.

    A text with fewer words than ``size`` has one shingle of all its words, and
    one without words has none. Only A-Z are lower-cased.
    """
    data, offsets = texts_of(column)
    data = data | (((data >= 65) & (data <= 90)) << 5).astype(np.uint8)
    words = split_words(Texts(data, offsets))
    hashes = hash_spans(data, words.starts, words.ends)
    at = window_starts(words.first, size)
    owner, shingles = [words.text_of()[at]], [windows(hashes, size)[at] if len(at) else np.zeros(0, np.uint64)]
    count = np.diff(words.first)
    for n in range(1, size):
        few = np.flatnonzero(count == n)
        if len(few):
            owner.append(few)
            shingles.append(mix(windows(hashes, n)[words.first[few]] + np.uint64(n)))
    text, shingle = np.concatenate(owner), np.concatenate(shingles)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _count(table: pa.Table) -> list[bytes]:
    """For each hash, in how many documents it occurs, up to 255."""
    keys, lengths = joined(table["keys"], "<u4")
    found, where = np.unique(keys, return_inverse=True)
    total = np.bincount(where, weights=joined(table["counts"], "u1")[0], minlength=len(found))
    return [a.tobytes() for a in split(np.minimum(total, 255).astype("u1")[where], lengths)]


def similar_in_cell(sets: list[np.ndarray], threshold: float, side: np.ndarray | None = None) -> np.ndarray:
    """Links the sets of a group that are similar enough; returns each one's component number.

    Sets are taken by growing size, and each looks for smaller partners that
    share at least T of its shingles. Its T - 1 longest inverted lists are set
    aside, so a partner occurs in one of the short lists; those are merged, and the
    sets found are probed for the other shingles by binary search. Sets that are
    already connected aren't compared. With ``side``, only sets of different
    sides are.
    """
    n = len(sets)
    label = np.arange(n)
    size = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.lexsort((owner, shingles))
    known, begin, length = np.unique(shingles[order], return_index=True, return_counts=True)
    owner = owner[order]
    members = {i: [i] for i in range(n)}
    for x in np.argsort(size, kind="stable").tolist():
        mine = sets[x]
        at = np.searchsorted(known, mine)
        least = ceil(threshold * len(mine) - 1e-9)
        short = at[np.argsort(length[at], kind="stable")[: len(mine) - least + 1]]
        short = short[length[short] > 1]
        if not len(short):
            continue
        merged = np.unique(np.concatenate([owner[begin[i] : begin[i] + length[i]] for i in short]))
        fits = (label[merged] != label[x]) & (size[merged] >= least) & ((size[merged] < len(mine)) | ((size[merged] == len(mine)) & (merged < x)))
        if side is not None:
            fits &= side[merged] != side[x]
        rest = merged[fits]
        while len(rest):
            y, rest = rest[0], rest[1:]
            other = sets[y]
            place = np.minimum(np.searchsorted(mine, other), len(mine) - 1)
            both = int((mine[place] == other).sum())
            if both >= threshold * (len(mine) + len(other) - both) - 1e-9:
                keep, drop = sorted((label[x], label[y]), key=lambda i: -len(members[i]))
                label[members[drop]] = keep
                members[keep] += members.pop(drop)
                rest = rest[label[rest] != label[x]]
    return label


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups documents that are connected by a similarity of at least ``threshold``.

    Returns for each row its ``key``, ``n_shingles`` (distinct shingles of
    ``words`` words) and ``component_id``, the smallest key of its group. Texts
    that are null or without words have no shingles and stay alone.

    A similar pair shares one of each one's rarest shingles, as many as may
    differ, plus one. Only documents with such a shingle in common become
    candidates, and the search runs within their groups. Documents with equal sets
    are searched as one.
    """
    spark = docs.sparkSession
    groups, parts = grouped(docs, key, text)
    asked = "group int, part int, keys binary, counts binary"

    def question(table: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(table["text"], words)
        keys, times = np.unique(short_keys(shingles, parts), return_counts=True)
        group, times = table["group"][0].as_py(), np.minimum(times, 255).astype("u1")
        return packed(((group, part, keys[at].astype("<u4").tobytes(), times[at].tobytes()) for part, at in by_part(keys >> np.uint64(32), parts)), asked)

    def sketch(table: pa.Table, answers: pa.Table) -> pa.Table:
        shingles, first = shingle_sets(table["text"], words)
        keys = short_keys(shingles, parts)
        times = in_order(answers)[np.searchsorted(np.unique(keys), keys)] if len(keys) else np.zeros(0, "u1")
        size = np.diff(first)
        rarest = np.lexsort((shingles, times, np.repeat(np.arange(len(size)), size)))
        nodes, rare, held = [], [], []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            prefix = rarest[a : b - ceil(threshold * (b - a) - 1e-9) + 1] if b > a else rarest[:0]
            prefix = prefix[times[prefix] > 1]
            mine = shingles[a:b].tobytes()
            nodes.append(int.from_bytes(blake2b(mine, digest_size=8).digest(), "little", signed=True) if mine else None)
            rare.append(shingles[prefix].view(np.int64))
            held.append(mine if len(prefix) else None)
        columns = [table["key"], pa.array(size), pa.array(nodes, pa.int64()), pa.array(rare, pa.list_(pa.int64())), pa.array(held, pa.binary())]
        return pa.table(columns, ["key", "n_shingles", "node", "rare", "shingles"])

    answers = answer(groups.groupBy("group").applyInArrow(question, asked), _count)
    schema = StructType([StructField("key", docs.schema[key].dataType), *StructType.fromDDL("n_shingles long, node long, rare array<long>, shingles binary").fields])
    folder = fresh_folder(spark, "shingle-sketches")
    groups.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(sketch, schema).write.parquet(folder)
    sketches = spark.read.parquet(folder)

    links = connected_components(_search(sketches, threshold))
    placed = sketches.select("key", "n_shingles", "node").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("key").alias("component_id"))
    return skew_join(placed, least, "root", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def _search(sketches: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) that connect the similar nodes."""
    rare = sketches.select("node", F.explode("rare").alias("shingle")).distinct()
    least = rare.groupBy("shingle").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(rare.join(least, "shingle").select(F.col("node").alias("a"), "b"))

    sets = sketches.where("shingles is not null").groupBy("node").agg(F.first("shingles").alias("shingles"))
    members = candidates.join(sets, "node").withColumn("size", F.length("shingles") / 8)
    total = sketches.where("shingles is not null").agg(F.sum("n_shingles")).first()[0] or 0
    sizes = candidates.join(sketches.select("node", "n_shingles").distinct(), "node").groupBy("root")
    sizes = sizes.agg((F.floor(F.sum("n_shingles") / CELL_SHINGLES) + 1).alias("sides"))
    side, other = F.pmod(F.xxhash64("node"), "sides"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))
    cells = members.join(sizes, "root").select("node", "root", "shingles", "sides", side.alias("side"), other.alias("other"))
    alone = F.col("sides") == 1
    cells = cells.select(
        F.when(alone, F.pmod(F.xxhash64("root"), F.lit(total // CELL_SHINGLES + 1))).otherwise(F.col("root")).alias("cell"),
        F.when(alone, -1).otherwise(F.least("side", "other")).alias("low"),
        F.when(alone, -1).otherwise(F.greatest("side", "other")).alias("high"),
        "node", "side", "shingles",
    )

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")  # rows arrive in any order, but a repeated task must give the same edges
        node = table["node"].to_numpy()
        across = table["low"][0].as_py() != table["high"][0].as_py()
        label = similar_in_cell([np.frombuffer(s.as_buffer(), "<u8") for s in table["shingles"]], threshold, table["side"].to_numpy() if across else None)
        return pa.table({"a": node, "b": node[label]})

    return cells.groupBy("cell", "low", "high").applyInArrow(search, "a long, b long")
