"""Embeddings linked by cosine similarity, found by cover trees."""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelworks.llm.components import connected_components
from funnelworks.operators.skew import skew_join
from funnelworks.sources.tables import checkpoint_root

#: Vectors of one label for each routing centre, and the most centres.
CELL_VECTORS = 2048
MOST_CENTRES = 1024
#: Cells that a vector may visit on average.
MOST_VISITS = 4
#: Components of the vectors on each side of a task; larger cells are searched in pairs of sides.
SIDE_VALUES = 8_000_000
#: Vectors that are multiplied with as many others at a time.
BLOCK_VECTORS = 1024
#: Vectors below each finest centre of a tree, on average, at least.
LEAF_VECTORS = 256
#: Coordinates of a vector's sketch.
SKETCH_VALUES = 16
SLACK = 1e-7
#: Rounding that a sketch's single precision may cause.
SKETCH_SLACK = 1e-5


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = np.concatenate([np.asarray(c.flatten(), np.float64) for c in column.chunks])
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Nested sets of centres with halving radii over unit vectors.

    The centres of a level are further apart than its radius, and each is a
    centre of all finer levels too. Vectors hang from the nearest centre of the
    finest level, and each centre from the nearest one of the level above.
    ``reach`` is the true distance from a centre to the furthest vector below it.
    A level with a centre for fewer than ``LEAF_VECTORS`` vectors is left out, with
    all finer ones: comparing so many centres costs more than it saves.
    """

    def __init__(self, vectors: np.ndarray, finest: float):
        self.vectors = vectors
        centres, nearest, whose = [0], _distances(vectors, vectors[:1])[:, 0], np.zeros(len(vectors), np.int64)
        levels, radius = [(1, whose.copy())], 1.0
        most = max(1, len(vectors) // LEAF_VECTORS)
        while radius >= finest:
            while len(centres) <= most and len(open_ := np.flatnonzero(nearest > radius)[:64]):
                apart, chosen = _distances(vectors[open_], vectors[open_]) > radius, []
                free = np.ones(len(open_), bool)
                for i in range(len(open_)):
                    if free[i]:
                        chosen.append(i)
                        free &= apart[i]
                        free[i] = False
                far = _distances(vectors, vectors[open_[chosen]])
                best = far.argmin(1)
                closer = far[np.arange(len(vectors)), best] < nearest
                nearest[closer] = far[np.arange(len(vectors)), best][closer]
                whose[closer] = best[closer] + len(centres)
                nearest[open_[chosen]], whose[open_[chosen]] = 0, np.arange(len(chosen)) + len(centres)
                centres += open_[chosen].tolist()
            if len(centres) > most:
                break
            levels.append((len(centres), whose.copy()))
            radius /= 2
        centres = centres[: levels[-1][0]]
        self.centres = np.array(centres)
        self.members = _lists(levels[-1][1], len(centres))
        self.children: list[list[np.ndarray]] = []
        self.reach: list[np.ndarray] = []
        above = levels[-1][1]
        for depth in range(len(levels) - 1, -1, -1):
            size, parents = levels[depth]
            reach = np.zeros(size)
            np.maximum.at(reach, above, np.sqrt(((vectors - vectors[self.centres[above]]) ** 2).sum(1)))
            self.reach.insert(0, reach)
            if depth:
                parent = levels[depth - 1][1][self.centres[:size]]
                self.children.insert(0, _lists(parent, levels[depth - 1][0]))
                above = parent[above]

    def close_leaves(self, distance: float) -> Iterator[tuple[int, int]]:
        """Pairs of finest centres, each once, below which vectors may lie within the distance.

        Both sides descend together. A pair of centres is dropped with all below it
        when they are further apart than their reaches and the distance.
        """
        open_ = [(0, 0, 0)]
        while open_:
            depth, a, b = open_.pop()
            if depth == len(self.children):
                yield a, b
                continue
            left, right = self.children[depth][a], self.children[depth][b]
            reach = self.reach[depth + 1]
            for at in range(0, len(left), 512):
                part = left[at : at + 512]
                near = _distances(self.vectors[self.centres[part]], self.vectors[self.centres[right]]) <= reach[part][:, None] + reach[right] + distance + SLACK
                if a == b:
                    near &= part[:, None] <= right
                open_ += [(depth + 1, i, j) for i, j in zip(*(s[k].tolist() for s, k in zip((part, right), np.nonzero(near), strict=True)), strict=True)]


def _lists(owner: np.ndarray, n: int) -> list[np.ndarray]:
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.searchsorted(owner[order], np.arange(1, n)))


def sketched(vectors: np.ndarray) -> np.ndarray:
    """Short vectors whose products are never less than those of the unit vectors, but for rounding.

    They hold the coordinates along the main axes and the length of the rest.
    """
    some = vectors[:: len(vectors) // 4096 + 1]
    axes = np.linalg.eigh(some.T @ some)[1][:, : -SKETCH_VALUES : -1]
    main = vectors @ axes
    rest = np.sqrt(np.maximum(1 - (main * main).sum(1), 0))
    return np.column_stack([main, rest]).astype(np.float32)


def _blocks(
    vectors: np.ndarray, sketches: np.ndarray, rows: np.ndarray, columns: np.ndarray, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which rows and columns are linked, in blocks of bounded size; those without a link are left out.

    Only rows and columns whose sketches allow a link are multiplied in full.
    """
    across = sketches[columns].T
    for i in range(0, len(rows), BLOCK_VECTORS):
        part = sketches[rows[i : i + BLOCK_VECTORS]]
        for j in range(0, len(columns), BLOCK_VECTORS):
            maybe = part @ across[:, j : j + BLOCK_VECTORS] >= cosine - SKETCH_SLACK
            left = rows[i : i + BLOCK_VECTORS][maybe.any(1)]
            if len(left):
                right = columns[j : j + BLOCK_VECTORS][maybe.any(0)]
                near = (vectors[left] @ vectors[right].T >= cosine) & (left[:, None] != right)
                if near.any():
                    yield left, right, near


def link_vectors(vectors: np.ndarray, weights: np.ndarray, seeks: np.ndarray, sought: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links the vectors that seek with those that are sought.

    Returns for each that seeks the weight of the others linked to it, and for
    each vector one that stands for all connected with it.
    """
    tree = CoverTree(vectors, finest=sqrt(2 - 2 * cosine) / 2)
    seeking, wanted = ([m[flag[m]] for m in tree.members] for flag in (seeks, sought))
    linked, parent, sketches = np.zeros(len(vectors), np.int64), np.arange(len(vectors)), sketched(vectors)

    def root(at: np.ndarray) -> np.ndarray:
        top = parent[at]
        while (parent[top] != top).any():
            top = parent[top]
        parent[at] = top
        return top

    def join(left: np.ndarray, right: np.ndarray, near: np.ndarray) -> None:
        """Each row and column joins one that it is linked to, until all linked ones are together."""
        while True:
            a, b = root(left), root(right)
            apart = near & (a[:, None] != b)
            rows, columns = np.flatnonzero(apart.any(1)), np.flatnonzero(apart.any(0))
            if not len(rows):
                return
            one = np.concatenate([a[rows], a[apart[:, columns].argmax(0)]])
            other = np.concatenate([b[apart[rows].argmax(1)], b[columns]])
            np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))

    for a, b in tree.close_leaves(sqrt(2 - 2 * cosine)):
        for x, y in {(a, b), (b, a)}:
            for left, right, near in _blocks(vectors, sketches, seeking[x], wanted[y], cosine):
                linked[left] += near @ weights[right]
                join(left, right, near)
    return linked, root(np.arange(len(vectors)))


def useful_centres(centres: np.ndarray, reach: float) -> np.ndarray:
    """As many of the centres as pay, judged by where the others would go.

    Among n centres, a vector should visit the cells of at most the root of n, and of at most ``MOST_VISITS``.
    """
    far, useful, n = _distances(centres, centres), 1, 2
    while n <= len(centres) // 2:
        square = far[n:, :n] ** 2
        visited = square - square.min(1, keepdims=True) <= 2 * reach * far[square.argmin(1), :n] + SLACK
        if visited.sum(1).mean() <= min(sqrt(n), MOST_VISITS):
            useful = n
        n *= 2
    return centres[:useful]


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98) -> DataFrame:
    """Links all vectors of one label whose cosine similarity is at least ``cosine``.

    Returns for each row its ``key``, ``n_links`` (other vectors linked with it
    directly), ``component_id`` (the smallest key connected with it, itself
    included) and ``kept`` (whether that is its own). Vectors without a label,
    null or zero ones, and those with null or non-finite components link with
    nothing, nor do vectors of different lengths. Keys are whole numbers. A row
    without a key is linked like any other; its component is null, and it is
    kept, only if no row connected with it has a key.

    Equal vectors are taken as one. A label's vectors are dealt to the nearest
    of a few centres from a bounded sample, at most one for each ``CELL_VECTORS`` of
    the label, and only as many as keep most vectors in few cells. A vector also visits each other centre whose side of the dividing
    plane is near enough for a link, so each finds all its links at home. There,
    parts of the vectors at home meet parts of all that came, each pair of parts
    in a task of its own, so a large group of near vectors needs no large task.
    """
    value = F.col("vector")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    fit = F.coalesce(F.col("label").isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0), F.lit(False))
    usable = rows.where(fit)
    classes = usable.groupBy("label", "vector").agg(F.min("key").cast("long").alias("least"), F.count("*").alias("weight")).withColumn("length", F.size("vector"))
    sample = classes.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(MOST_CENTRES).toArrow()["vector"]
    lengths = sorted({len(v) for v in sample})
    reach = sqrt(2 - 2 * cosine)
    centres = {n: useful_centres(unit_vectors(sample.filter(pa.compute.equal(pa.compute.list_value_length(sample), n))), reach) for n in lengths}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for n in pa.compute.unique(table["length"]).to_pylist():
                part = table.filter(pa.compute.equal(table["length"], n))
                middle = centres.get(n, np.ones((1, n)) / sqrt(n))
                square = _distances(unit_vectors(part["vector"]), middle) ** 2
                square[np.arange(len(middle)) >= np.minimum(part["centres"].to_numpy(), len(middle))[:, None]] = np.inf
                home = square.argmin(1)
                least = square[np.arange(len(part)), home]
                row, cell = np.nonzero(square - least[:, None] <= 2 * reach * _distances(middle, middle)[home] + SLACK)
                first = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                part = part.drop_columns("centres").append_column("home", pa.array(home.astype(np.int32)))
                yield from part.append_column("cells", pa.ListArray.from_arrays(pa.array(first), pa.array(cell.astype(np.int32)))).to_batches()

    def link(table: pa.Table) -> pa.Table:
        node, weight = table["node"].to_numpy(), table["weight"].to_numpy()
        seeks, sought = table["seeks"].to_numpy(), table["sought"].to_numpy()
        linked, top = link_vectors(unit_vectors(table["vector"]), weight, seeks, sought, cosine)
        linked += np.where(seeks & sought, weight - 1, 0)  # equal vectors, counted in one task only
        told = seeks | (top != np.arange(len(top)))
        return pa.table({"node": node[told], "links": linked[told], "root": node[top[told]]})

    sizes = classes.groupBy("label", "length").agg((F.floor(F.count("*") / CELL_VECTORS) + 1).alias("centres"))
    routed = classes.join(sizes, ["label", "length"]).select(*classes.columns, "centres")
    schema = StructType([*classes.schema.fields, *StructType.fromDDL("home int, cells array<int>").fields])
    checkpoint_root(vectors.sparkSession)
    placed = routed.mapInArrow(route, schema).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    visits = placed.drop("least").withColumn("cell", F.explode("cells")).withColumn("at_home", F.col("cell") == F.col("home")).drop("cells", "home")
    cell = ["label", "length", "cell"]
    sides = lambda n: F.floor(n * F.greatest("length", F.lit(256)) / SIDE_VALUES) + 1
    parts = visits.groupBy(*cell).agg(F.count("*").alias("all"), F.count_if("at_home").alias("own"))
    parts = parts.select(*cell, sides(F.col("all")).alias("sides"), sides(F.col("own")).alias("own_sides"))
    own, side = F.pmod(F.xxhash64("node"), "own_sides"), F.pmod(F.xxhash64("node"), "sides")
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    met = F.transform(numbers("own_sides"), lambda i: F.struct(i.alias("own"), side.alias("side")))
    meets = F.transform(numbers("sides"), lambda i: F.struct(own.alias("own"), i.alias("side")))
    pairs = visits.join(parts, cell).withColumn("pair", F.explode(F.when(F.col("at_home"), F.array_union(met, meets)).otherwise(met)))
    pairs = pairs.select(
        *cell, "pair", "node", "vector", "weight", (F.col("at_home") & (F.col("pair.own") == own)).alias("seeks"), (F.col("pair.side") == side).alias("sought")
    )
    found = pairs.groupBy(*cell, "pair").applyInArrow(link, "node long, links long, root long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = placed.select("label", "vector", "node", "least").join(links, "node").join(component, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = classes.groupBy("root").agg(F.min("least").alias("least"))
    classes = skew_join(classes.drop("least"), least, "root").select("label", "vector", "links", "least")
    member = usable.join(classes, ["label", "vector"]).select("key", "links", "least")
    alone = rows.where(~fit).select("key", F.lit(0).cast("long").alias("links"), F.col("key").cast("long").alias("least"))
    out = member.union(alone)
    kept = F.col("key").eqNullSafe(F.col("least"))
    return out.select(F.col("key").alias(key), F.col("links").alias("n_links"), F.col("least").alias("component_id"), kept.alias("kept"))
