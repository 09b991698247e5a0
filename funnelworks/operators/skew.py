"""Joins of raw facts to a dimension when a few keys hold a large share of the rows.

A shuffle join sends every row of a key to one task, so a customer holding
a third of all events would make one task do a third of the work. Here the
hot keys are found from a sample of the fact, and their dimension rows are
broadcast. The other keys take a shuffle join, in which rows with a hot key or
none, which can't match there, are spread over all tasks. The fact is read
and shuffled once. The broadcast side is bounded by construction: a key is hot
only if it holds at least ``min_share`` of the sampled rows, so there are at
most ``1 / min_share`` hot keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_MIN_SHARE = 0.01


def hot_keys(
    fact: DataFrame, key: str, fraction: float = DEFAULT_SAMPLE_FRACTION, min_share: float = DEFAULT_MIN_SHARE
) -> list:
    """Non-null key values holding at least ``min_share`` of a sample of ``fact``'s rows."""
    return hot_keys_of(fact, [key], fraction, min_share)[key]


def hot_keys_of(
    fact: DataFrame, keys: list[str], fraction: float = DEFAULT_SAMPLE_FRACTION, min_share: float = DEFAULT_MIN_SHARE
) -> dict[str, list]:
    """The hot values of several keys, from one scan of ``fact``.

    One aggregate counts the sampled rows, which make its largest count, and the rows of each value.
    Fewer than ``2 / min_share`` values of a key can be hot, so only the largest counts come back to the driver.
    """
    sample = fact.select(*keys).sample(fraction=fraction, seed=7)
    counts = sample.groupingSets([[], *([k] for k in keys)], *keys).agg(F.count(F.lit(1)).alias("_n"))
    most = 1 + len(keys) * (1 + math.ceil(2 / min_share))  # the total, and the rows without each key
    top = counts.orderBy(F.desc("_n")).limit(most).collect()
    floor = max(1, int(top[0]["_n"] * min_share)) if top else 1
    return {k: [r[k] for r in top if r[k] is not None and r["_n"] >= floor] for k in keys}


def skew_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    min_share: float = DEFAULT_MIN_SHARE,
    hot: list | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)`` without a task that holds all rows of a hot key or of none.

    ``how`` is one the fact side drives: inner, left, left_semi or left_anti.
    The result has the same rows as the plain join. ``hot`` may be given
    (found once on the raw fact, whose key column alone is scanned);
    otherwise it is found from a sample of ``fact``.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a split join: {how}")
    if hot is None:
        hot = hot_keys(fact, key, fraction, min_share)
    exists = how in ("left_semi", "left_anti")
    members = dim.select(key).distinct() if exists else dim
    added = [c for c in members.columns if c != key]
    row = F.struct(F.lit(True).alias("_found"), *added)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)

    # Where a row goes in the shuffle: with its key, or anywhere if it can't match.
    place = F.when(F.col(key).isNull() | is_hot, F.xxhash64(*fact.columns)).otherwise(F.xxhash64(key))
    others = members.where(~is_hot).select(key, F.xxhash64(key).alias("_place"), row.alias("_other"))
    joined = fact.withColumn("_place", place).join(others, [key, "_place"], "left")
    match = F.col("_other")
    if hot:
        joined = joined.join(F.broadcast(members.where(is_hot).select(key, row.alias("_hot"))), key, "left")
        match = F.coalesce("_hot", "_other")
    joined = joined.withColumn("_match", match)
    if how in ("inner", "left_semi"):
        joined = joined.where("_match is not null")
    elif how == "left_anti":
        joined = joined.where("_match is null")
    return joined.select(key, *[c for c in fact.columns if c != key], *[F.col("_match").getField(c).alias(c) for c in added])
