"""Point lookups and small answers over the calendar-grained marts.

These read tables with one row per day, week or year, so they are cheap at
any fact volume. Where a lookup table meets a table that grows with the data
(a table of requests), the lookup side is broadcast: its size is bounded by
the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.text import trim_blank
from funnelworks.operators.trends import yoy_sums_by_year


def total_revenue(daily: DataFrame) -> DataFrame:
    """All-time revenue and the last calendar date it covers (``snapshot``)."""
    return daily.agg(
        F.sum("revenue").cast("decimal(32,2)").alias("revenue"),
        F.max("full_date").alias("snapshot"),
    )


def revenue_for_year(daily: DataFrame, year: int) -> DataFrame:
    """One calendar year's revenue; no row when the year has no calendar day."""
    in_year = daily.where(F.col("full_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31)))
    return in_year.groupBy(F.year("full_date").cast("int").alias("year")).agg(
        F.sum("revenue").cast("decimal(32,2)").alias("revenue")
    )


def value_on_date(daily: DataFrame, day: dt.date, *columns: str) -> DataFrame:
    """``full_date`` and ``columns`` of one calendar day; no row outside the calendar."""
    return daily.where(F.col("full_date") == F.lit(day)).select("full_date", *columns)


def latest_row(df: DataFrame, order_column: str = "full_date") -> DataFrame:
    """The row with the greatest ``order_column`` (a distributed top-1)."""
    return df.orderBy(F.col(order_column).desc()).limit(1)


def wow_for_date(wow: DataFrame, day: dt.date) -> DataFrame:
    """The week-over-week group whose calendar year and ISO week number are the date's.

    For 2024-12-31 that is (2024, 1): the group that starts on 2024-01-01.
    """
    iso_week = day.isocalendar()[1]
    return wow.where((F.col("year") == day.year) & (F.col("week_of_year") == iso_week)).select(
        "full_date", "revenue", "last_week", "wow_difference"
    )


def yoy_two_dates(yoy: DataFrame, first: dt.date, second: dt.date) -> DataFrame:
    """Both dates' year-over-year rows side by side with the gaps; none if either is missing.

    One aggregate over the (at most two) matching calendar rows, so no join.
    """
    d = F.col("full_date")
    is_first, is_second = d == F.lit(first), d == F.lit(second)

    def of(cond: F.Column, column: str) -> F.Column:
        return F.max(F.when(cond, F.col(column)))

    both = yoy.where(is_first | is_second).agg(
        F.count_if(is_first).alias("_n1"),
        F.count_if(is_second).alias("_n2"),
        of(is_first, "revenue").alias("first_revenue"),
        of(is_second, "revenue").alias("second_revenue"),
        of(is_first, "yoy_difference").alias("first_yoy_difference"),
        of(is_second, "yoy_difference").alias("second_yoy_difference"),
    )
    return both.where((F.col("_n1") > 0) & (F.col("_n2") > 0)).select(
        F.lit(first).alias("first_date"),
        F.lit(second).alias("second_date"),
        "first_revenue",
        "second_revenue",
        "first_yoy_difference",
        "second_yoy_difference",
        (F.col("first_revenue") - F.col("second_revenue")).cast("decimal(23,2)").alias("revenue_gap"),
        (F.col("first_yoy_difference") - F.col("second_yoy_difference"))
        .cast("decimal(24,2)")
        .alias("difference_gap"),
    )


def week_ranges(day: dt.date, align_weekday: bool = False) -> tuple[dt.date, dt.date, dt.date, dt.date]:
    """The Monday-to-Sunday week of ``day`` and the range it is compared with.

    The prior range starts 365 days before ``day`` on whatever weekday that
    is; with ``align_weekday`` it starts 364 days before the current Monday so
    both ranges run Monday to Sunday.
    """
    monday = day - dt.timedelta(days=day.weekday())
    prior_start = monday - dt.timedelta(days=364) if align_weekday else day - dt.timedelta(days=365)
    return monday, monday + dt.timedelta(days=6), prior_start, prior_start + dt.timedelta(days=6)


def same_week_last_year(daily: DataFrame, day: dt.date, align_weekday: bool = False) -> DataFrame:
    """Leads, orders and revenue of the date's week against the same week a year earlier.

    ``daily`` has one row per calendar day with ``leads``, ``orders`` and
    ``revenue``; days outside the calendar count as zero.
    """
    cs, ce, ps, pe = week_ranges(day, align_weekday)
    in_cur = F.col("full_date").between(cs, ce)
    in_pri = F.col("full_date").between(ps, pe)

    def total(column: str, cond: F.Column, dtype: str) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col(column))), F.lit(0)).cast(dtype)

    sums = daily.where(in_cur | in_pri).agg(
        total("leads", in_cur, "bigint").alias("leads"),
        total("orders", in_cur, "bigint").alias("orders"),
        total("revenue", in_cur, "decimal(32,2)").alias("revenue"),
        total("leads", in_pri, "bigint").alias("prior_leads"),
        total("orders", in_pri, "bigint").alias("prior_orders"),
        total("revenue", in_pri, "decimal(32,2)").alias("prior_revenue"),
    )
    return sums.select(
        F.lit(cs).alias("current_start"),
        F.lit(ce).alias("current_end"),
        F.lit(ps).alias("prior_start"),
        F.lit(pe).alias("prior_end"),
        "leads",
        "orders",
        "revenue",
        "prior_leads",
        "prior_orders",
        "prior_revenue",
        (F.col("leads") - F.col("prior_leads")).alias("leads_diff"),
        (F.col("orders") - F.col("prior_orders")).alias("orders_diff"),
        (F.col("revenue") - F.col("prior_revenue")).cast("decimal(33,2)").alias("revenue_diff"),
    )


# Spellings accepted for each metric, after lower-casing and trimming spaces
# and tabs; a null or empty metric means the running total.
RUNNING_TOTAL_NAMES = ("running_total", "running-total", "running")
WOW_NAMES = ("wow", "week_over_week", "week-over-week")
YOY_NAMES = ("yoy", "year_over_year", "year-over-year")


def normalize_metric(metric: F.Column) -> F.Column:
    """``running_total``, ``wow``, ``yoy`` or ``unsupported``."""
    m = F.lower(trim_blank(metric))
    return (
        F.when(m.isNull() | (m == "") | m.isin(*RUNNING_TOTAL_NAMES), "running_total")
        .when(m.isin(*WOW_NAMES), "wow")
        .when(m.isin(*YOY_NAMES), "yoy")
        .otherwise("unsupported")
    )


def metric_requests(
    requests: DataFrame,
    running: DataFrame,
    wow: DataFrame,
    yoy_daily: DataFrame,
    default_date: dt.date,
) -> DataFrame:
    """Answer a whole table of typed metric requests in one plan.

    The requests may be many; the four lookup tables are calendar-grained
    (one row per day, week or year) and are broadcast, so the requests are
    never shuffled. A request that asks for no date uses ``default_date``.
    """
    d = F.coalesce(F.col("ask_date"), F.lit(default_date))
    req = requests.select(
        "request_id",
        normalize_metric(F.col("metric")).alias("metric"),
        d.alias("_day"),
        F.col("ask_year").alias("_ask_year"),
        F.year(d).alias("_day_year"),
        F.weekofyear(d).alias("_day_week"),
    )
    r = running.select(F.col("full_date").alias("_r_date"), F.col("running_revenue").alias("_r_running"))
    w = wow.select(
        F.col("year").alias("_w_year"),
        F.col("week_of_year").alias("_w_week"),
        F.col("full_date").alias("_w_date"),
        F.col("revenue").alias("_w_revenue"),
        F.col("last_week").alias("_w_prior"),
        F.col("wow_difference").alias("_w_diff"),
    )
    y = yoy_daily.select(
        F.col("full_date").alias("_y_date"),
        F.col("revenue").alias("_y_revenue"),
        F.col("last_year").alias("_y_prior"),
        F.col("yoy_difference").alias("_y_diff"),
    )
    yy = yoy_sums_by_year(yoy_daily).select(
        F.col("year").alias("_yy_year"),
        F.col("revenue").alias("_yy_revenue"),
        F.col("last_year").alias("_yy_prior"),
        F.col("yoy_difference").alias("_yy_diff"),
    )
    j = (
        req.join(F.broadcast(r), F.col("_day") == F.col("_r_date"), "left")
        .join(
            F.broadcast(w),
            (F.col("_day_year") == F.col("_w_year")) & (F.col("_day_week") == F.col("_w_week")),
            "left",
        )
        .join(F.broadcast(y), F.col("_day") == F.col("_y_date"), "left")
        .join(F.broadcast(yy), F.col("_ask_year") == F.col("_yy_year"), "left")
    )
    metric = F.col("metric")
    is_run = metric == "running_total"
    is_wow = metric == "wow"
    is_year = (metric == "yoy") & F.col("_ask_year").isNotNull()
    is_day = (metric == "yoy") & F.col("_ask_year").isNull()

    def pick(*cases: tuple[F.Column, str]) -> F.Column:
        expr = None
        for cond, col in cases:
            expr = F.when(cond, F.col(col)) if expr is None else expr.when(cond, F.col(col))
        return expr

    return j.select(
        "request_id",
        "metric",
        pick((is_run, "_r_date"), (is_wow, "_w_date"), (is_day, "_y_date")).alias("full_date"),
        pick((is_year, "_yy_year")).cast("int").alias("year"),
        pick((is_wow, "_w_revenue"), (is_year, "_yy_revenue"), (is_day, "_y_revenue"))
        .cast("decimal(32,2)")
        .alias("revenue"),
        pick((is_wow, "_w_prior"), (is_year, "_yy_prior"), (is_day, "_y_prior"))
        .cast("decimal(32,2)")
        .alias("prior"),
        pick((is_wow, "_w_diff"), (is_year, "_yy_diff"), (is_day, "_y_diff"))
        .cast("decimal(33,2)")
        .alias("difference"),
        pick((is_run, "_r_running")).cast("decimal(32,2)").alias("running_revenue"),
    )


def period_totals(mart: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Sessions, leads, orders and revenue of each period ``from_date`` to ``to_date``, both included.

    ``mart`` has one row per calendar day without gaps. A period's total is the
    running total at its last day minus that before its first, so a long period costs no
    more than a short one. The calendar bounds the mart's size, so it is
    broadcast. ``days`` counts the period's days in the mart; without any, it is 0
    and the totals are null.
    """
    names = ("sessions", "leads", "orders", "revenue")
    so_far = Window.orderBy("full_date")
    running = mart.select("full_date", *[F.sum(n).over(so_far).alias(f"to_{n}") for n in names],
                          *[(F.sum(n).over(so_far) - F.col(n)).alias(f"before_{n}") for n in names])
    start, end = mart.agg(F.min("full_date"), F.max("full_date")).first()
    inside = periods.select(key, "from_date", "to_date").withColumns(
        {"first_day": F.greatest("from_date", F.lit(start)), "last_day": F.least("to_date", F.lit(end))}
    )
    some = (F.col("first_day") <= F.col("last_day")) & F.col("to_sessions").isNotNull()
    last = running.select(F.col("full_date").alias("last_day"), *[f"to_{n}" for n in names])
    first = running.select(F.col("full_date").alias("first_day"), *[f"before_{n}" for n in names])
    joined = inside.join(F.broadcast(last), "last_day", "left").join(F.broadcast(first), "first_day", "left")
    kinds = {"revenue": "decimal(32,2)"}
    return joined.select(
        key, "from_date", "to_date",
        F.when(some, F.datediff("last_day", "first_day") + 1).otherwise(0).alias("days"),
        *[F.when(some, F.col(f"to_{n}") - F.col(f"before_{n}")).cast(kinds.get(n, "bigint")).alias(n) for n in names],
    )
