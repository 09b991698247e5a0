"""Spreading records over weighted shards so that few move when the shards change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard that wins the key's draw, where shard i wins in proportion to ``weights[i]``.

    Every shard draws by a hash of the key and its own number. A further shard
    therefore takes over the keys whose draw it wins, and no other key moves.
    Null keys all go to one shard. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def draw(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 11) + 0.5) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / weight).alias("time"), shard.alias("shard"))

    return F.array_min(F.transform(F.array(*(F.lit(float(w)) for w in weights)), draw))["shard"]


def number_in_shards(rows: DataFrame, shard: str = "shard", slot: str = "slot", cells: int = 256) -> DataFrame:
    """Numbers each shard's rows from 0 without gaps, as the long column ``slot``.

    Rows are dealt to ``cells`` cells of a shard by a hash of all their columns
    and numbered there after the rows of the cells before, so no task sorts a
    whole shard. Equal rows are counted before they are shuffled and get
    neighbouring numbers. A column named like ``slot`` is replaced.
    """
    columns = [c for c in rows.columns if c != slot]
    cell = F.pmod(F.xxhash64(*columns), F.lit(cells))
    counted = rows.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("_cell", cell)
    before = Window.partitionBy(shard).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counted.groupBy(shard, "_cell").agg(F.sum("_copies").alias("_rows"))
    ahead = ahead.select(F.col(shard).alias("_shard"), F.col("_cell").alias("_in"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_ahead"))
    earlier = Window.partitionBy(shard, "_cell").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("_start", F.coalesce(F.sum("_copies").over(earlier), F.lit(0)))
    placed = placed.join(ahead, (F.col(shard) == F.col("_shard")) & (F.col("_cell") == F.col("_in")))
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)).alias("_copy")
    return placed.select(*columns, "_ahead", "_start", copy).select(*columns, (F.col("_ahead") + F.col("_start") + F.col("_copy")).alias(slot))
