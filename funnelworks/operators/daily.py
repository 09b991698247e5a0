"""Per-day aggregates and the zero-filled daily funnel mart.

Facts are aggregated by ``date_key`` *before* they meet the calendar, so the
join sees at most one row per day from each fact rather than every event, and
joining can never multiply revenue. Distinct counts are exact: Spark plans
them as a partial aggregate on (day, id) followed by a count, so even a day
or customer that holds a third of all rows is combined map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.dates import date_from_key
from funnelworks.operators.calendar import DIM_DATE_COLUMNS


def zero_money() -> F.Column:
    return F.lit(0).cast("decimal(22,2)")


def derive_event_date(fact: DataFrame, key: str = "date_key") -> DataFrame:
    """Add ``event_date``, the day the integer key names; null when it names none."""
    return fact.withColumn("event_date", date_from_key(F.col(key)))


def line_revenue(lines: DataFrame) -> DataFrame:
    """Each order line with ``line_revenue`` = quantity x unit price, exact, to two places."""
    exact = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return lines.select(
        "order_id",
        "quantity",
        "unit_price",
        "revenue",
        exact.cast("decimal(12,2)").alias("line_revenue"),
    )


def daily_sessions(web: DataFrame) -> DataFrame:
    """Distinct web sessions per date key."""
    return web.groupBy("date_key").agg(F.count_distinct("session_id").alias("sessions"))


def daily_leads(leads: DataFrame) -> DataFrame:
    """Distinct leads with a status change of any kind per date key."""
    return leads.groupBy("date_key").agg(F.count_distinct("lead_id").alias("leads"))


def with_statuses(lines: DataFrame, statuses: tuple[str, ...] | None) -> DataFrame:
    """Order lines whose status is one of ``statuses`` (exact match); all lines when None."""
    return lines if statuses is None else lines.where(F.col("order_status").isin(*statuses))


def daily_orders(lines: DataFrame, statuses: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct orders and summed revenue per date key; all statuses unless ``statuses`` narrows them."""
    return with_statuses(lines, statuses).groupBy("date_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


def daily_revenue(calendar: DataFrame, lines: DataFrame, statuses: tuple[str, ...] | None = None) -> DataFrame:
    """Calendar days with the revenue of their counted order lines, 0.00 when quiet.

    Revenue counts every status by default; ``statuses`` restricts it (for
    example to completed sales only).
    """
    per_day = with_statuses(lines, statuses).groupBy("date_key").agg(F.sum("revenue").alias("revenue"))
    return calendar.join(per_day, "date_key", "left").select(
        *DIM_DATE_COLUMNS,
        F.coalesce(F.col("revenue"), zero_money()).cast("decimal(22,2)").alias("revenue"),
    )


def daily_measures(
    calendar: DataFrame,
    web: DataFrame | None = None,
    leads: DataFrame | None = None,
    lines: DataFrame | None = None,
    statuses: tuple[str, ...] | None = None,
) -> DataFrame:
    """Calendar columns plus the zero-filled measures of the facts given.

    Passing only the facts a question needs keeps the other scans out of the
    plan (a leads-and-revenue question never reads the web feed).
    """
    joined = calendar
    measures = []
    if web is not None:
        joined = joined.join(daily_sessions(web), "date_key", "left")
        measures.append(F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
    if leads is not None:
        joined = joined.join(daily_leads(leads), "date_key", "left")
        measures.append(F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"))
    if lines is not None:
        joined = joined.join(daily_orders(lines, statuses), "date_key", "left")
        measures.append(F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
        measures.append(F.coalesce("revenue", zero_money()).cast("decimal(22,2)").alias("revenue"))
    return joined.select(*DIM_DATE_COLUMNS, *measures)


def daily_funnel(calendar: DataFrame, web: DataFrame, leads: DataFrame, lines: DataFrame) -> DataFrame:
    """The zero-filled daily funnel mart: every calendar column plus four measures.

    ``sessions`` distinct sessions, ``leads`` distinct leads with any status,
    ``orders`` distinct orders and ``revenue`` summed over all statuses. Facts
    whose key names no calendar day drop out at the join.
    """
    return daily_measures(calendar, web, leads, lines)


def daily_funnel_approx(
    calendar: DataFrame, web: DataFrame, leads: DataFrame, lines: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """The daily funnel with sketch-estimated distinct counts and exact revenue.

    HLL sketches merge map-side, so no id is shuffled: each task sends one
    sketch per day. With ``lg_config_k`` = 14 the relative standard error is
    about 0.8%, and small days are counted exactly (the sketch keeps a list
    of coupons until it fills).
    """

    def est(column: str) -> F.Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k))

    s = web.groupBy("date_key").agg(est("session_id").alias("approx_sessions"))
    ld = leads.groupBy("date_key").agg(est("lead_id").alias("approx_leads"))
    o = lines.groupBy("date_key").agg(
        est("order_id").alias("approx_orders"), F.sum("revenue").alias("revenue")
    )
    joined = calendar.join(s, "date_key", "left").join(ld, "date_key", "left").join(o, "date_key", "left")
    return joined.select(
        "full_date",
        F.coalesce("approx_sessions", F.lit(0)).cast("bigint").alias("approx_sessions"),
        F.coalesce("approx_leads", F.lit(0)).cast("bigint").alias("approx_leads"),
        F.coalesce("approx_orders", F.lit(0)).cast("bigint").alias("approx_orders"),
        F.coalesce("revenue", zero_money()).cast("decimal(22,2)").alias("revenue"),
    )


def fact_with_calendar(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Order lines with their day's calendar attributes; keys outside the calendar drop out.

    The calendar is bounded by its date range, so it is broadcast: the fact
    side is never shuffled.
    """
    cal = calendar.select("date_key", "full_date", "year", "quarter", "month", "week_of_year")
    return lines.join(F.broadcast(cal), "date_key", "inner").select(
        "order_id",
        "date_key",
        "customer_id",
        "channel_name",
        "product_id",
        "quantity",
        "revenue",
        "order_status",
        "full_date",
        "year",
        "quarter",
        "month",
        "week_of_year",
    )


COMPLETED = ("completed",)


def completed_lines(lines: DataFrame) -> DataFrame:
    """Order lines whose status is exactly ``completed``."""
    return lines.where(F.col("order_status") == "completed")


def daily_completed_revenue(
    lines: DataFrame, calendar: DataFrame, statuses: tuple[str, ...] | None = COMPLETED
) -> DataFrame:
    """Revenue per day of lines with ``statuses`` (completed by default), only for days with such sales."""
    per_day = with_statuses(lines, statuses).groupBy("date_key").agg(F.sum("revenue").alias("daily_revenue"))
    cal = calendar.select("date_key", "full_date", "year")
    return per_day.join(F.broadcast(cal), "date_key").select(
        "full_date", "year", F.col("daily_revenue").cast("decimal(22,2)").alias("daily_revenue")
    )


def weekly_completed_revenue(
    lines: DataFrame, calendar: DataFrame, statuses: tuple[str, ...] | None = COMPLETED
) -> DataFrame:
    """Revenue per (calendar year, ISO week number) of lines with ``statuses``, labelled by its first sale day."""
    daily = daily_completed_revenue(lines, calendar, statuses).withColumn("week_of_year", F.weekofyear("full_date"))
    return daily.groupBy("year", "week_of_year").agg(
        F.min("full_date").alias("week_start_date"),
        F.sum("daily_revenue").cast("decimal(22,2)").alias("weekly_revenue"),
    )


def order_headers(lines: DataFrame) -> DataFrame:
    """One header per (order_id, date_key, customer_id, channel_name).

    ``order_status`` is the greatest status in binary order, so an order with
    any refunded line reads as refunded.
    """
    return lines.groupBy("order_id", "date_key", "customer_id", "channel_name").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("order_total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_items"),
        F.max("order_status").alias("order_status"),
    )
