"""Running totals and period-over-period revenue.

Every window here runs over a calendar-grained table (one row per day, week
or year), whose size is fixed by the date range, never by the fact volume.
The whole-history windows (running total, week over week) therefore sit in
one task on a few thousand rows; the per-year and per-week-number windows
are partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.dates import week_monday
from funnelworks.functions.numbers import pct_rounded

_UNBOUNDED = Window.unboundedPreceding


def running_revenue(daily: DataFrame) -> DataFrame:
    """Cumulative revenue over the whole calendar; never resets."""
    w = Window.orderBy("full_date").rowsBetween(_UNBOUNDED, Window.currentRow)
    return daily.select(
        "full_date",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum(F.coalesce("revenue", F.lit(0))).over(w).cast("decimal(32,2)").alias("running_revenue"),
    )


def ytd_revenue(daily_completed: DataFrame) -> DataFrame:
    """Year-to-date completed revenue over the days that had completed sales."""
    w = Window.partitionBy("year").orderBy("full_date").rowsBetween(_UNBOUNDED, Window.currentRow)
    return daily_completed.select(
        "full_date",
        "year",
        "daily_revenue",
        F.sum("daily_revenue").over(w).cast("decimal(32,2)").alias("running_total_revenue"),
    )


def _prior_difference(current: F.Column, prior: F.Column) -> F.Column:
    """current - prior, or current itself when there is no prior value."""
    return F.coalesce(current - prior, current)


def wow_revenue(daily: DataFrame) -> DataFrame:
    """Revenue per (calendar year, ISO week number) group against the previous group.

    Each group is labelled by its earliest day, so 30-31 December 2024 fall in
    (2024, 1) with the first days of January 2024. ``last_week`` is the
    previous group's revenue in (year, week) order; ``wow_difference`` is
    revenue minus it, or the revenue itself for the first group. ``year`` and
    ``week_of_year`` are kept so callers can look a group up.
    """
    weeks = daily.groupBy("year", "week_of_year").agg(
        F.min("full_date").alias("full_date"),
        F.sum("revenue").cast("decimal(32,2)").alias("revenue"),
    )
    w = Window.orderBy("year", "week_of_year")
    prior = F.lag("revenue").over(w).cast("decimal(32,2)")
    return weeks.select(
        "year",
        "week_of_year",
        "full_date",
        "revenue",
        prior.alias("last_week"),
    ).withColumn("wow_difference", _prior_difference(F.col("revenue"), F.col("last_week")).cast("decimal(33,2)"))


def wow_revenue_iso_weeks(daily: DataFrame) -> DataFrame:
    """Week-over-week revenue on true Monday-to-Sunday weeks.

    The calendar's partial first and last weeks count; a week's label is its
    Monday, which may precede the calendar.
    """
    weeks = daily.groupBy(week_monday(F.col("full_date")).alias("week_start")).agg(
        F.sum("revenue").cast("decimal(32,2)").alias("revenue")
    )
    w = Window.orderBy("week_start")
    return weeks.select(
        "week_start", "revenue", F.lag("revenue").over(w).cast("decimal(32,2)").alias("last_week")
    ).withColumn("wow_difference", _prior_difference(F.col("revenue"), F.col("last_week")).cast("decimal(33,2)"))


def yoy_daily_revenue(daily: DataFrame) -> DataFrame:
    """Each day's revenue against the previous occurrence of the same month and day.

    29 February compares with the previous 29 February, four years back. The
    window is partitioned by (month, day), 366 small partitions.
    """
    w = Window.partitionBy(F.month("full_date"), F.dayofmonth("full_date")).orderBy(F.year("full_date"))
    return daily.select(
        "full_date",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.lag("revenue").over(w).cast("decimal(22,2)").alias("last_year"),
    ).withColumn("yoy_difference", _prior_difference(F.col("revenue"), F.col("last_year")).cast("decimal(23,2)"))


def yoy_weekly_revenue(weekly: DataFrame) -> DataFrame:
    """Weekly completed revenue against the latest earlier year with the same week number."""
    w = Window.partitionBy("week_of_year").orderBy("year")
    prior = F.lag("weekly_revenue").over(w).cast("decimal(22,2)")
    out = weekly.select("year", "week_of_year", "week_start_date", "weekly_revenue", prior.alias("prior"))
    return out.select(
        "year",
        "week_of_year",
        "week_start_date",
        "weekly_revenue",
        F.col("prior").alias("prior_year_same_week_revenue"),
        (F.col("weekly_revenue") - F.col("prior")).cast("decimal(23,2)").alias("yoy_delta"),
        pct_rounded(F.col("weekly_revenue") - F.col("prior"), F.col("prior")).alias("yoy_pct_change"),
    )


def yoy_sums_by_year(yoy_daily: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Sum the daily year-over-year columns per calendar year.

    ``last_year`` is the sum of the daily priors, so it is not the previous
    year's total: a leap year gains the previous 29 February. Years with no
    calendar day give no row.
    """
    df = yoy_daily.withColumn("year", F.year("full_date"))
    if years is not None:
        ranges = [
            F.col("full_date").between(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in sorted(set(years))
        ]
        cond = ranges[0]
        for r in ranges[1:]:
            cond = cond | r
        df = df.where(cond)
    return df.groupBy("year").agg(
        F.sum("revenue").cast("decimal(32,2)").alias("revenue"),
        F.sum("last_year").cast("decimal(32,2)").alias("last_year"),
        F.sum("yoy_difference").cast("decimal(33,2)").alias("yoy_difference"),
    )


def wow_revenue_by(lines_with_calendar: DataFrame, member: str) -> DataFrame:
    """Per member (a channel, say), revenue per (calendar year, ISO week) against the member's previous row.

    Only weeks in which the member had revenue have a row, so the previous
    row can lie several weeks back. ``last_week`` is null for a member's
    first row and ``wow_difference`` is then the revenue itself. The window
    is partitioned by member over week-grained rows, never over lines.
    """
    weeks = lines_with_calendar.groupBy(member, "year", "week_of_year").agg(
        F.min("full_date").alias("week_start_date"),
        F.sum("revenue").cast("decimal(32,2)").alias("revenue"),
    )
    w = Window.partitionBy(member).orderBy("year", "week_of_year")
    prior = F.lag("revenue").over(w).cast("decimal(32,2)")
    out = weeks.select(member, "year", "week_of_year", "week_start_date", "revenue", prior.alias("last_week"))
    return out.withColumn(
        "wow_difference", _prior_difference(F.col("revenue"), F.col("last_week")).cast("decimal(33,2)")
    )
