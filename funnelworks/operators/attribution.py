"""Which marketing channels brought the customers whose orders were completed.

A customer's sales and touches are first summed up per day. All that follows works on
at most two rows per customer and day, so an account that holds a tenth of all
events is a few thousand rows, and no sale is ever joined with single touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.dates import date_from_key

NO_CHANNEL = "(none)"
MONEY = "decimal(22,2)"
MEASURES = {"recorded_revenue": MONEY, "first_touch_revenue": MONEY, "last_touch_revenue": MONEY, "linear_revenue": "double"}


def touches(web: DataFrame) -> DataFrame:
    """One row per customer, session and channel, at its earliest event; rows without any of them or a date key don't count."""
    known = web.where("customer_id is not null and channel_name is not null and date_key is not null")
    return known.groupBy("customer_id", "session_id", "channel_name").agg(F.min("event_timestamp").alias("touched_at"))


def _touch_days(touched: DataFrame) -> DataFrame:
    """One row per customer and day with touches: how many, per channel too, and the channels of the first and the last.

    All steps here share one shuffle, by customer and day.
    """
    placed = touched.withColumn("day", F.unix_date(F.to_date("touched_at"))).repartition("customer_id", "day")
    place = F.struct("touched_at", "session_id", "channel_name")
    per_channel = placed.groupBy("customer_id", "day", "channel_name").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), F.max(place).alias("last"))
    return per_channel.groupBy("customer_id", "day").agg(
        F.sum("n").alias("n"), F.min("first")["channel_name"].alias("first"), F.max("last")["channel_name"].alias("last"),
        F.collect_list(F.struct("channel_name", "n")).alias("channels"),
    )


def _credits(rows: DataFrame, channel: F.Column, measure: str, amount: F.Column) -> DataFrame:
    """``(channel_name, amount of each measure)`` with the amount in its measure's column."""
    amounts = {m: F.lit(None).cast(kind) for m, kind in MEASURES.items()} | {measure: amount.cast(MEASURES[measure])}
    return rows.select(F.coalesce(channel, F.lit(NO_CHANNEL)).alias("channel_name"), *(a.alias(m) for m, a in amounts.items()))


def channel_attribution(web: DataFrame, sales: DataFrame, days: int = 30) -> DataFrame:
    """Credits each sale's revenue to the channels that its customer came through before.

    ``sales`` are order lines with a revenue above zero on a real day. A sale's touches are those of its
    customer from ``days`` days before its day to that day, by time, session and channel. ``first_touch_revenue``
    goes to the first one's channel, ``last_touch_revenue`` to the last one's, and
    ``linear_revenue`` to all in equal shares; ``recorded_revenue`` goes to the channel on the order
    itself. What has no channel goes to ``(none)``, so each measure sums to the revenue of all sales.
    """
    dated_channel = lambda c: F.struct("day", F.col(c).alias("channel_name")).alias(c)
    touched = _touch_days(touches(web)).select("customer_id", "day", "n", dated_channel("first"), dated_channel("last"), "channels")
    sold = sales.groupBy("customer_id", F.unix_date(date_from_key(F.col("date_key"))).alias("day")).agg(F.sum("revenue").alias("revenue"))
    both = touched.unionByName(sold, allowMissingColumns=True)

    by_day = Window.partitionBy("customer_id").orderBy("day")
    before, after = by_day.rangeBetween(-days, 0), by_day.rangeBetween(0, days)
    seen = both.select(
        "customer_id", "day", "revenue", "channels", F.sum("n").over(before).alias("n"),
        F.min("first").over(before)["channel_name"].alias("first"), F.max("last").over(before)["channel_name"].alias("last"),
    )
    # Each touch earns its share of every sale in the days after it.
    share = F.coalesce(F.sum(F.col("revenue").cast("double") / F.col("n")).over(after), F.lit(0.0))
    earned = seen.withColumn("share", share).where("share > 0").select("share", F.inline("channels"))
    dated, revenue = seen.where("revenue is not null"), F.col("revenue")
    credits = [
        _credits(sales, F.col("channel_name"), "recorded_revenue", revenue),
        _credits(dated, F.col("first"), "first_touch_revenue", revenue),
        _credits(dated, F.col("last"), "last_touch_revenue", revenue),
        _credits(earned, F.col("channel_name"), "linear_revenue", F.col("share") * F.col("n")),
        _credits(dated.where("n is null"), F.lit(None).cast("string"), "linear_revenue", revenue),
    ]
    totals = {m: F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items()}
    return reduce(DataFrame.unionByName, credits).groupBy("channel_name").agg(*totals.values())
