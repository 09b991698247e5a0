"""Dimensions: first sighting, insert-only merge, surrogate keys, key resolution.

A natural key can arrive many times across load batches. The row that
counts is its *first sighting*: lowest ``batch_no``, then lowest
``line_no``. That choice is an aggregate (``min_by``) rather than a window,
so it combines map-side and never sorts a whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.text import trim_spaces
from funnelworks.operators.skew import hot_keys, skew_join

FIRST_SIGHTING_ORDER = ("batch_no", "line_no")


def first_sighting(df: DataFrame, key: str, order: tuple[str, ...] = FIRST_SIGHTING_ORDER) -> DataFrame:
    """One row per non-null ``key``: the values of its earliest row by ``order``.

    Exact repeated rows share their order values and their contents, so it
    does not matter which copy is taken.
    """
    others = [c for c in df.columns if c != key]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(first.alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in others])
    )


def sighting_key() -> F.Column:
    """The 64-bit surrogate key of a member, made from the batch and the feed line of its first sighting.

    A line is never delivered under two batches or keys, so members have distinct keys. They rise from batch to batch, and a
    member that is added later changes no other key. No table of keys handed out is needed.
    """
    return F.shiftleft(F.col("batch_no").cast("long"), 40) + F.col("line_no") + 1


def customer_dim(customers: DataFrame) -> DataFrame:
    """Customers at first sighting with name, segment and region trimmed of spaces."""
    first = first_sighting(customers, "customer_id")
    return first.withColumns({c: trim_spaces(F.col(c)) for c in ("customer_name", "segment", "region")})


def channel_dim(channels: DataFrame) -> DataFrame:
    """Channels by exact name at first sighting, category trimmed of spaces."""
    first = first_sighting(channels, "channel_name")
    return first.withColumn("channel_category", trim_spaces(F.col("channel_category")))


def product_dim(products: DataFrame) -> DataFrame:
    """Products at first sighting, trimmed, leaving out those whose first price is not above 0."""
    first = first_sighting(products, "product_id")
    return first.withColumns(
        {c: trim_spaces(F.col(c)) for c in ("product_name", "category")}
    ).where(F.col("unit_price") > 0)


def dim_insert_new(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Insert-only merge: the stored rows plus incoming rows whose key is unseen.

    Within the incoming rows the first sighting of each key wins. Running the
    merge again with the same incoming rows changes nothing, because every
    key it would add is then already stored.
    """
    fresh = first_sighting(incoming, key).join(existing.select(key), key, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


def assign_surrogate_keys(
    keyed: DataFrame | None,
    rows: DataFrame,
    key: str,
    group: str = "batch_no",
    key_column: str = "surrogate_key",
    buckets: int = 1024,
) -> DataFrame:
    """Give rows whose ``key`` is not yet keyed consecutive 64-bit surrogate keys.

    ``keyed`` holds existing ``(key, group, key_column)`` rows and keeps them
    unchanged. New keys start above the existing maximum and increase with
    ``group`` (a load batch), so a later batch always gets greater keys.

    No global ``row_number``: rows are hashed into ``buckets`` per group,
    numbered inside each (group, bucket) window partition, and offset by the
    sizes of all earlier (group, bucket) pairs. Only those per-bucket counts,
    a table of at most ``groups x buckets`` rows, meet in a single window;
    raise ``buckets`` with the data so each bucket fits one task.
    """
    new = rows.select(key, group).where(F.col(key).isNotNull())
    base = 0
    if keyed is not None:
        new = new.join(keyed.select(key), key, "left_anti")
        # One scalar, the largest key already handed out.
        base = keyed.agg(F.max(key_column)).first()[0] or 0
    bucketed = new.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    within = Window.partitionBy(group, "_bucket").orderBy(key)
    numbered = bucketed.withColumn("_n", F.row_number().over(within))
    sizes = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    order = Window.orderBy(group, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_size").over(order), F.lit(0)).alias("_offset"))
    # offsets has at most groups x buckets rows: a bounded broadcast.
    out = numbered.join(F.broadcast(offsets), [group, "_bucket"])
    assigned = out.select(
        key, group, (F.lit(base) + F.col("_offset") + F.col("_n")).cast("bigint").alias(key_column)
    )
    if keyed is None:
        return assigned
    return keyed.unionByName(assigned.select(*keyed.columns))


def resolve_fact_keys(
    fact: DataFrame, dims: list[tuple[DataFrame, str, str]]
) -> tuple[DataFrame, DataFrame]:
    """Swap natural keys for surrogate keys.

    ``dims`` lists ``(dimension, natural_key, surrogate_key)``. Returns
    ``(resolved, unresolved)``: resolved rows have every natural key non-null
    and found, replaced by its surrogate key; unresolved rows carry a
    non-null natural key that no dimension holds. Rows are never silently
    dropped: a caller that loads the resolved rows must first require the
    unresolved ones to be empty.
    """
    # A natural key can hold a large share of the fact (one marketplace
    # customer): each key's hot values are found on the raw fact, split off
    # and joined by broadcast.
    hot = {natural: hot_keys(fact, natural) for _dim, natural, _s in dims}
    joined = fact
    for dim, natural, surrogate in dims:
        joined = skew_join(joined, dim.select(natural, surrogate), natural, "left", hot=hot[natural])
    found = F.lit(True)
    broken = F.lit(False)
    for _dim, natural, surrogate in dims:
        found = found & F.col(surrogate).isNotNull()
        broken = broken | (F.col(natural).isNotNull() & F.col(surrogate).isNull())
    naturals = [natural for _d, natural, _s in dims]
    resolved = joined.where(found).drop(*naturals)
    unresolved = joined.where(broken)
    return resolved, unresolved


class UnresolvedKeysError(ValueError):
    """A fact references a natural key that no dimension holds."""
