"""Allow and block rules for web addresses, looked up in cascades of Bloom filters.

A cascade answers exactly for every key it was built over. Its first filter
holds the listed keys, the next one the other keys that the first lets through,
the next one the listed keys that the second lets through, and so on until no
key is left. Its size follows the list, and it is a constant within the query,
so judging an address needs neither a join nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil, log, log2, sqrt
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.sources.tables import checkpoint_root


class Level(NamedTuple):
    """One Bloom filter: its bits in words of 64, and how many bits each key sets."""

    words: list[int]
    probes: int
    seed: int

    def bits(self, key: Column) -> list[Column]:
        return _bits(key, 64 * len(self.words), self.probes, self.seed)

    def holds(self, key: Column) -> Column:
        words = F.array(*(F.lit(w).cast("long") for w in self.words))
        return reduce(and_, (F.shiftright(F.get(words, F.shiftright(b, 6).cast("int")), 0).bitwiseAND(_one(b)) != 0 for b in self.bits(key)))


class Cascade(NamedTuple):
    levels: list[Level]

    def lists(self, key: Column) -> Column:
        """Whether the key is listed; exact for the keys of the cascade's universe."""
        found = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            found = F.when(level.holds(key), found).otherwise(F.lit(i % 2 == 1))
        return found


def _one(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))


def _bits(key: Column, size: int, probes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(size).cast("long")) for i in range(probes)]


def _level(keys: DataFrame, n: int, wrong: float, seed: int) -> Level:
    """A filter of the n keys that lets another key through with probability ``wrong``."""
    probes = max(1, round(-log2(wrong)))
    size = 64 * ceil(max(1, n) * probes / log(2) / 64)
    bit = F.explode(F.array(*_bits(F.col("key"), size, probes, seed)))
    words = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(_one(F.col("bit"))).alias("bits"))
    held = {r["word"]: r["bits"] for r in words.collect()}
    return Level([held.get(i, 0) for i in range(size // 64)], probes, seed)


def build_cascade(universe: DataFrame, listed: DataFrame, most_levels: int = 60) -> Cascade:
    """Compiles the listed keys into a cascade that is exact over the universe.

    Both tables have one string column ``key``; nulls and repeated keys don't
    count. The universe is read twice: for its size, and for the keys that the
    first filter lets through wrongly, of which there are fewer than listed keys.
    """
    checkpoint_root(universe.sparkSession)
    inside = listed.where("key is not null").distinct().checkpoint()
    n = inside.count()
    if not n:
        return Cascade([])
    others = max(1, universe.agg(F.approx_count_distinct("key")).first()[0] - n)
    levels = [_level(inside, n, min(0.5, n * sqrt(0.5) / others), 0)]
    passed = universe.where(F.col("key").isNotNull() & levels[0].holds(F.col("key"))).distinct()
    outside = passed.join(F.broadcast(inside), "key", "left_anti").checkpoint()
    while n := outside.count():
        if len(levels) == most_levels:
            raise RuntimeError("the cascade doesn't end; two keys seem to have equal hashes under every seed")
        levels.append(_level(outside, n, 0.5, len(levels)))
        inside, outside = outside, inside.where(levels[-1].holds(F.col("key"))).checkpoint()
    return Cascade(levels)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    A rule is a host followed by the beginning of a path, such as
    ``example.com/en/``. It fits the host and its subdomains where the
    address's path begins with the rule's. The longest fitting rule decides
    (of equally long ones, the last in order); without any, ``rule`` is null and
    the address is allowed. A rule in both lists blocks. Null and malformed
    addresses have an empty host and path. Columns of these names are replaced.
    """
    pages = pages.drop(*({"host", "path", "rule", "verdict"} - {url}))
    rules = [(r.partition("/")[0], "".join(r.partition("/")[1:])) for r in [*allow, *block]]
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path in rules})
    host, path = F.col("host"), F.col("path")
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    keys = F.array_compact(
        F.array(*(F.when((labels >= n) & (F.length(path) >= size), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size))) for n, size in shapes))
        if shapes
        else F.array(F.lit(None).cast("string"))
    )
    split = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    universe = split.select(F.explode(keys).alias("key"))
    spark = pages.sparkSession
    allowed, blocked = (build_cascade(universe, spark.createDataFrame([(r,) for r in x], "key string")) for x in (allow, block))
    fitting = F.filter(keys, lambda key: allowed.lists(key) | blocked.lists(key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("size"), key.alias("key"))))["key"]
    return split.withColumn("rule", longest).withColumn("verdict", F.when(blocked.lists(F.col("rule")), "block").otherwise("allow"))
