"""Report jobs: each reads the landed feeds of one source folder and returns a DataFrame.

Every job has the signature ``job(spark, source_dir) -> DataFrame`` and is a
single lazy plan; nothing is collected. Parameters that a caller would
normally pass (a date, a year, n) are keyword arguments with the defaults
the reports are usually run with.
"""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators import activity, attribution, cleaning, daily, dashboard, dims, funnel, marts, metrics, paths, seasonal, trends
from funnelworks.operators.calendar import FUNNEL_CALENDAR, Calendar, calendar_dim
from funnelworks.sources.feeds import Feeds

# The date a metric request without a date is answered for.
DEFAULT_ASK_DATE = dt.date(2024, 1, 15)


def _feeds(spark: SparkSession, source_dir: str) -> Feeds:
    return Feeds(spark, source_dir)


DayRange = tuple[dt.date, dt.date]


def _on_days(fact: DataFrame, *ranges: DayRange) -> DataFrame:
    """The fact's rows in any of the day ranges (all without one). The key ranges reach the Parquet scan."""
    if not ranges:
        return fact
    keys = [[d.year * 10000 + d.month * 100 + d.day for d in days] for days in ranges]
    return fact.where(reduce(or_, (F.col("date_key").between(*k) for k in keys)))


def _years(first: int, last: int) -> DayRange:
    return dt.date(first, 1, 1), dt.date(last, 12, 31)


def _with_year_before(day: dt.date) -> list[DayRange]:
    """The day and the last earlier one of the same month and day; for 29 February that is in the last leap year."""
    year = day.year - 1
    while (day.month, day.day) == (2, 29) and not calendar.isleap(year):
        year -= 1
    before = day.replace(year=year)
    return [(day, day), (before, before)]


def _year_with_year_before(year: int) -> list[DayRange]:
    return [_years(year - 1, year), *(_with_year_before(dt.date(year, 2, 29)) if calendar.isleap(year) else [])]


def _daily_revenue(spark: SparkSession, source_dir: str, *ranges: DayRange) -> DataFrame:
    """Revenue per calendar day. With day ranges, only their order lines are read and other days show zero."""
    lines = _on_days(_feeds(spark, source_dir).raw_order_lines, *ranges)
    return daily.daily_revenue(calendar_dim(spark), cleaning.counted_orders(lines))


def _counted(spark: SparkSession, source_dir: str, days: Calendar = FUNNEL_CALENDAR):
    f = _feeds(spark, source_dir)
    return (
        cleaning.counted_web(f.raw_web_events, days),
        cleaning.counted_leads(f.raw_lead_events, days),
        cleaning.counted_orders(f.raw_order_lines, days),
    )


# --- cleaning -----------------------------------------------------------------


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_customers(_feeds(spark, source_dir).raw_customers)


def clean_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_channels(_feeds(spark, source_dir).raw_channels)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_products(_feeds(spark, source_dir).raw_products)


def clean_web_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_web_events(_feeds(spark, source_dir).raw_web_events)


def clean_lead_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_lead_events(_feeds(spark, source_dir).raw_lead_events)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_orders(_feeds(spark, source_dir).raw_order_lines)


def derive_event_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.derive_event_date(_feeds(spark, source_dir).raw_web_events)


def line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.line_revenue(_feeds(spark, source_dir).raw_order_lines)


def order_lines_on_day(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2024, 11, 29)) -> DataFrame:
    """Order lines of one event date. The key equality reaches the Parquet scan."""
    key = day.year * 10000 + day.month * 100 + day.day
    lines = _feeds(spark, source_dir).raw_order_lines.where(F.col("date_key") == key)
    return daily.derive_event_date(lines).where(F.col("event_date") == F.lit(day))


def fact_with_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.fact_with_calendar(_feeds(spark, source_dir).raw_order_lines, calendar_dim(spark))


# --- daily aggregates -------------------------------------------------------------


def daily_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.daily_sessions(cleaning.clean_web_events(_feeds(spark, source_dir).raw_web_events))


def daily_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.daily_leads(cleaning.clean_lead_events(_feeds(spark, source_dir).raw_lead_events))


def daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.daily_orders(cleaning.clean_orders(_feeds(spark, source_dir).raw_order_lines))


def daily_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zero-filled daily funnel over the standard calendar."""
    web, leads, lines = _counted(spark, source_dir)
    mart = daily.daily_funnel(calendar_dim(spark), web, leads, lines)
    return mart.select("full_date", "date_key", "year", "week_of_year", "sessions", "leads", "orders", "revenue")


def daily_funnel_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    web, leads, lines = _counted(spark, source_dir)
    return daily.daily_funnel_approx(calendar_dim(spark), web, leads, lines)


def order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.order_headers(cleaning.clean_orders(_feeds(spark, source_dir).raw_order_lines))


def daily_completed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = cleaning.counted_orders(_feeds(spark, source_dir).raw_order_lines)
    return daily.daily_completed_revenue(lines, calendar_dim(spark))


def weekly_completed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = cleaning.counted_orders(_feeds(spark, source_dir).raw_order_lines)
    return daily.weekly_completed_revenue(lines, calendar_dim(spark))


# --- trends -----------------------------------------------------------------------


def running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.running_revenue(_daily_revenue(spark, source_dir))


def ytd_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.ytd_revenue(daily_completed_revenue(spark, source_dir))


def _wow(spark: SparkSession, source_dir: str, *ranges: DayRange) -> DataFrame:
    return trends.wow_revenue(_daily_revenue(spark, source_dir, *ranges))


def wow_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wow(spark, source_dir).drop("year", "week_of_year")


def wow_revenue_iso_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.wow_revenue_iso_weeks(_daily_revenue(spark, source_dir))


def _yoy(spark: SparkSession, source_dir: str, *ranges: DayRange) -> DataFrame:
    return trends.yoy_daily_revenue(_daily_revenue(spark, source_dir, *ranges))


def yoy_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _yoy(spark, source_dir)


def yoy_weekly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.yoy_weekly_revenue(weekly_completed_revenue(spark, source_dir))


# --- lookups ------------------------------------------------------------------------


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.total_revenue(_daily_revenue(spark, source_dir))


def revenue_for_year(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    return metrics.revenue_for_year(_daily_revenue(spark, source_dir, _years(year, year)), year)


def revenue_on_date(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2024, 11, 29)) -> DataFrame:
    return metrics.value_on_date(_daily_revenue(spark, source_dir, (day, day)), day, "revenue")


def orders_on_date(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2024, 11, 29)) -> DataFrame:
    lines = cleaning.counted_orders(_on_days(_feeds(spark, source_dir).raw_order_lines, (day, day)))
    per_day = daily.daily_measures(calendar_dim(spark), lines=lines)
    return metrics.value_on_date(per_day, day, "orders")


def running_revenue_on_date(
    spark: SparkSession, source_dir: str, day: dt.date = dt.date(2024, 11, 29)
) -> DataFrame:
    return metrics.value_on_date(
        trends.running_revenue(_daily_revenue(spark, source_dir, (FUNNEL_CALENDAR.start, day))), day, "running_revenue"
    )


def wow_for_date(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return metrics.wow_for_date(_wow(spark, source_dir, _years(day.year - 1, day.year)), day)


def yoy_on_date(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2024, 2, 29)) -> DataFrame:
    yoy = _yoy(spark, source_dir, *_with_year_before(day))
    return metrics.value_on_date(yoy, day, "revenue", "last_year", "yoy_difference")


def yoy_two_dates(
    spark: SparkSession,
    source_dir: str,
    first: dt.date = dt.date(2024, 11, 29),
    second: dt.date = dt.date(2023, 11, 24),
) -> DataFrame:
    return metrics.yoy_two_dates(
        _yoy(spark, source_dir, *_with_year_before(first), *_with_year_before(second)), first, second
    )


def yoy_for_year(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    return trends.yoy_sums_by_year(_yoy(spark, source_dir, *_year_with_year_before(year)), [year])


def yoy_two_years(spark: SparkSession, source_dir: str, years: tuple[int, int] = (2023, 2025)) -> DataFrame:
    """Each requested year against its own previous year, never against the other."""
    ranges = [days for year in years for days in _year_with_year_before(year)]
    return trends.yoy_sums_by_year(_yoy(spark, source_dir, *ranges), list(years))


def _week_inputs(spark: SparkSession, source_dir: str, day: dt.date, align_weekday: bool = False) -> DataFrame:
    f = _feeds(spark, source_dir)
    start, end, prior_start, prior_end = metrics.week_ranges(day, align_weekday)
    weeks = [(start, end), (prior_start, prior_end)]
    return daily.daily_measures(
        calendar_dim(spark),
        leads=cleaning.counted_leads(_on_days(f.raw_lead_events, *weeks)),
        lines=cleaning.counted_orders(_on_days(f.raw_order_lines, *weeks)),
    )


def same_week_last_year(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2024, 11, 27)) -> DataFrame:
    return metrics.same_week_last_year(_week_inputs(spark, source_dir, day), day)


def same_week_last_year_aligned(
    spark: SparkSession, source_dir: str, day: dt.date = dt.date(2024, 11, 27)
) -> DataFrame:
    return metrics.same_week_last_year(_week_inputs(spark, source_dir, day, align_weekday=True), day, align_weekday=True)


def latest_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.latest_row(running_revenue(spark, source_dir)).select("full_date", "running_revenue")


def latest_wow(spark: SparkSession, source_dir: str) -> DataFrame:
    last = FUNNEL_CALENDAR.end.year
    return metrics.latest_row(_wow(spark, source_dir, _years(last - 1, last)).drop("year", "week_of_year"))


def latest_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.latest_row(_yoy(spark, source_dir, *_with_year_before(FUNNEL_CALENDAR.end)))


def metric_requests(spark: SparkSession, source_dir: str, default_date: dt.date = DEFAULT_ASK_DATE) -> DataFrame:
    """Answer every row of the metric-request feed in one plan.

    The daily revenue behind the four lookup tables is one row per calendar
    day; it is checkpointed once, so the order lines are aggregated once
    rather than once per lookup.
    """
    daily_rev = _daily_revenue(spark, source_dir).checkpoint()
    return metrics.metric_requests(
        _feeds(spark, source_dir).metric_asks,
        trends.running_revenue(daily_rev),
        trends.wow_revenue(daily_rev),
        trends.yoy_daily_revenue(daily_rev),
        default_date,
    )


# --- funnel stages ------------------------------------------------------------------


def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _feeds(spark, source_dir)
    return funnel.stage_events(
        cleaning.clean_web_events(f.raw_web_events),
        cleaning.clean_lead_events(f.raw_lead_events),
        cleaning.clean_orders(f.raw_order_lines),
    )


def weekly_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.weekly_stage_counts(stage_events(spark, source_dir), calendar_dim(spark))


def weekly_stage_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.weekly_stage_customers_approx(stage_events(spark, source_dir), calendar_dim(spark))


def weekly_stage_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.weekly_stage_pivot(weekly_stage_counts(spark, source_dir))


def weekly_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.weekly_conversion(weekly_stage_counts(spark, source_dir))


def weekly_conversion_merged_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.weekly_conversion(weekly_stage_counts(spark, source_dir), merge_weeks=True)


def wow_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.wow_stage_counts(weekly_stage_counts(spark, source_dir))


def wow_stage_counts_gap_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.wow_stage_counts_gap_filled(weekly_stage_counts(spark, source_dir), calendar_dim(spark))


# --- marts -------------------------------------------------------------------------


def customer_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    web, leads, lines = _counted(spark, source_dir)
    customers = dims.customer_dim(_feeds(spark, source_dir).raw_customers)
    return marts.customer_funnel(customers, web, leads, lines)


def channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    web, leads, lines = _counted(spark, source_dir)
    channels = dims.channel_dim(_feeds(spark, source_dir).raw_channels)
    return marts.channel_performance(channels, web, leads, lines)


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _feeds(spark, source_dir)
    return marts.product_sales(dims.product_dim(f.raw_products), cleaning.counted_orders(f.raw_order_lines))


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return marts.top_customers(customer_funnel(spark, source_dir), n)


def top_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return marts.top_products(product_sales(spark, source_dir), n)


# --- dashboard -------------------------------------------------------------------------


def funnel_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.funnel_kpis(*_counted(spark, source_dir))


def funnel_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.funnel_progression(*_counted(spark, source_dir))


def running_revenue_vs_last_year(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Year-to-date revenue beside last year's; the comparison is a self-join of the checkpointed daily revenue."""
    return dashboard.running_revenue_vs_last_year(
        _daily_revenue(spark, source_dir, _years(year - 1, year)).checkpoint(), year
    )


def revenue_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.revenue_yoy_growth(_daily_revenue(spark, source_dir))


def monthly_revenue_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month against the same month a year earlier, from the checkpointed daily revenue (one fact scan)."""
    return dashboard.monthly_revenue_comparison(_daily_revenue(spark, source_dir).checkpoint())


def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _feeds(spark, source_dir)
    return dashboard.revenue_by_region(cleaning.counted_orders(f.raw_order_lines), dims.customer_dim(f.raw_customers))


def signup_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _feeds(spark, source_dir)
    web = cleaning.clean_web_events(f.raw_web_events)
    customers = dims.first_sighting(f.raw_customers, "customer_id")
    return dashboard.signup_cohort_activity(web, customers, calendar_dim(spark))


def slice_star(
    spark: SparkSession,
    source_dir: str,
    year: int | None = 2024,
    month: int | None = None,
    channel: str | None = "Search Ads",
    product: str | None = None,
    region: str | None = "Europe",
) -> DataFrame:
    f = _feeds(spark, source_dir)
    days = [] if year is None else [_years(year, year)]
    web, leads, lines = (_on_days(fact, *days) for fact in _counted(spark, source_dir))
    return dashboard.slice_star(
        web,
        leads,
        lines,
        dims.customer_dim(f.raw_customers),
        calendar_dim(spark),
        year=year,
        month=month,
        channel=channel,
        product=product,
        region=region,
    )


# --- seasonal analytics ------------------------------------------------------------------


def _history_end(daily_df: DataFrame, measure: str) -> dt.date:
    """The last day with a non-zero value (the calendar pads past the last sale)."""
    last = daily_df.where(F.col(measure) > 0).agg(F.max("full_date")).first()[0]
    return last or FUNNEL_CALENDAR.last_event_day


def revenue_anomaly_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days and months whose revenue or sessions fall far from the seasonal expectation.

    One row per flagged period and measure: grain (day or month),
    period_start, measure, actual, expected and a robust z-score.
    """
    web, leads, lines = _counted(spark, source_dir)
    mart = daily.daily_measures(calendar_dim(spark), web=web, lines=lines).cache()
    start = FUNNEL_CALENDAR.start
    flagged = [
        seasonal.flag_anomalies(mart, m, start, _history_end(mart, m)) for m in ("revenue", "sessions")
    ]
    return flagged[0].unionByName(flagged[1])


def daily_revenue_forecast(spark: SparkSession, source_dir: str, horizon_days: int = 28) -> DataFrame:
    """Daily revenue forecast for the ``horizon_days`` after the last sale, with a 10-90% band."""
    mart = _daily_revenue(spark, source_dir).cache()
    end = _history_end(mart, "revenue")
    return seasonal.forecast(mart, "revenue", FUNNEL_CALENDAR.start, end, horizon_days)


# --- activity and freshness -------------------------------------------------------------


def lead_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly lead progression: created, qualified, opportunity counts and average hours between stages."""
    return activity.lead_stage_durations(cleaning.clean_lead_events(_feeds(spark, source_dir).raw_lead_events))


def landing_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per fact feed, event month and landing delay bucket."""
    f = _feeds(spark, source_dir)
    return activity.landing_lag_profile(
        {"raw_web_events": f.raw_web_events, "raw_lead_events": f.raw_lead_events, "raw_order_lines": f.raw_order_lines}
    )


def session_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: sessions, page views, pages per session and single-page share of counted web events."""
    web = cleaning.counted_web(_feeds(spark, source_dir).raw_web_events)
    return activity.session_depth(web)


def channel_wow_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-over-week revenue per marketing channel on calendar-year ISO-week groups."""
    lines = cleaning.counted_orders(_feeds(spark, source_dir).raw_order_lines)
    with_cal = daily.fact_with_calendar(lines, calendar_dim(spark))
    return trends.wow_revenue_by(with_cal, "channel_name")


def channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue per channel that brought the customer in the 30 days before: first touch, last touch, equal shares."""
    sales = daily.completed_lines(cleaning.counted_orders(_feeds(spark, source_dir).raw_order_lines))
    return attribution.channel_attribution(_feeds(spark, source_dir).raw_web_events, sales)


def customer_path_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first visit, how many customers went on to a lead, an opportunity and an order, in that order."""
    return paths.path_conversion(paths.customer_paths(funnel.stage_events(*_counted(spark, source_dir))))
