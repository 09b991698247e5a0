"""Calendar rules on a hand-built fixture: year-end weeks, leap days, first rows, split weeks.

All rows below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelworks.operators import daily, funnel, metrics, trends
from funnelworks.operators.calendar import Calendar, calendar_dim
from funnelworks.sources.feeds import RAW_LEAD_EVENTS, RAW_ORDER_LINES, RAW_WEB_EVENTS

CAL = Calendar(dt.date(2020, 1, 1), dt.date(2025, 12, 31), buffer_days=0)
T0 = dt.datetime(2026, 1, 1)


def key(d: str) -> int:
    return int(d.replace("-", ""))


ORDERS = [
    ("O1", "2020-02-29", "1", "40.00", "completed"),
    ("O2", "2023-01-02", "1", "100.00", "completed"),
    ("O3", "2024-01-02", "1", "30.00", "completed"),
    ("O3", "2024-01-02", "1", "20.00", "completed"),
    ("O4", "2024-01-02", "2", "70.00", "cancelled"),
    ("O5", "2024-02-29", "2", "10.00", "completed"),
    ("O6", "2024-12-30", "3", "5.00", "completed"),
]
WEB = [("s1", "2024-01-01", "1"), ("s1", "2024-01-01", "1"), ("s2", "2024-01-01", "2"), ("s3", "2024-01-02", "3")]
LEADS = [("L1", "2024-01-01", "1", "created"), ("L1", "2024-01-02", "1", "qualified"),
         ("L1", "2024-01-02", "1", "opportunity")]


@pytest.fixture(scope="module")
def star(spark):
    lines = spark.createDataFrame(
        [(o, key(d), c, "Web", "P1", 1, Decimal(r), Decimal(r), s, T0) for o, d, c, r, s in ORDERS], RAW_ORDER_LINES
    )
    web = spark.createDataFrame(
        [(key(d), c, "Web", dt.datetime.fromisoformat(d), s, None, T0) for s, d, c in WEB], RAW_WEB_EVENTS
    )
    leads = spark.createDataFrame(
        [(lead, key(d), c, "Web", dt.datetime.fromisoformat(d), st, T0) for lead, d, c, st in LEADS], RAW_LEAD_EVENTS
    )
    cal = calendar_dim(spark, CAL)
    return cal, web, leads, lines


def one(df, **where):
    cond = F.lit(True)
    for k, v in where.items():
        cond = cond & (F.col(k) == F.lit(v))
    rows = df.where(cond).collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def test_daily_funnel_counts_distinct_ids_and_all_statuses(star):
    cal, web, leads, lines = star
    mart = daily.daily_funnel(cal, web, leads, lines)
    assert mart.count() == 2192
    r = one(mart, full_date=dt.date(2024, 1, 1))
    assert (r["sessions"], r["leads"], r["orders"], r["revenue"]) == (2, 1, 0, Decimal("0.00"))
    r = one(mart, full_date=dt.date(2024, 1, 2))
    assert (r["sessions"], r["leads"], r["orders"], r["revenue"]) == (1, 1, 2, Decimal("120.00"))


def test_running_total_never_resets_but_ytd_does(star):
    cal, _web, _leads, lines = star
    running = trends.running_revenue(daily.daily_revenue(cal, lines))
    assert one(running, full_date=dt.date(2024, 12, 30))["running_revenue"] == Decimal("275.00")
    ytd = trends.ytd_revenue(daily.daily_completed_revenue(lines, cal))
    assert one(ytd, full_date=dt.date(2024, 12, 30))["running_total_revenue"] == Decimal("65.00")


def test_week_groups_join_year_end_days_to_week_one(star):
    cal, _web, _leads, lines = star
    wow = trends.wow_revenue(daily.daily_revenue(cal, lines))
    r = one(wow, full_date=dt.date(2020, 1, 1))
    assert (r["revenue"], r["last_week"], r["wow_difference"]) == (Decimal("0.00"), None, Decimal("0.00"))
    r = one(wow, full_date=dt.date(2024, 1, 1))
    assert (r["revenue"], r["last_week"], r["wow_difference"]) == (Decimal("125.00"), Decimal("0.00"),
                                                                    Decimal("125.00"))
    r = one(metrics.wow_for_date(wow, dt.date(2024, 12, 31)))
    assert r["full_date"] == dt.date(2024, 1, 1)


def test_leap_day_compares_with_previous_leap_day(star):
    cal, _web, _leads, lines = star
    yoy = trends.yoy_daily_revenue(daily.daily_revenue(cal, lines))
    r = one(yoy, full_date=dt.date(2020, 2, 29))
    assert (r["revenue"], r["last_year"], r["yoy_difference"]) == (Decimal("40.00"), None, Decimal("40.00"))
    r = one(yoy, full_date=dt.date(2024, 2, 29))
    assert (r["revenue"], r["last_year"], r["yoy_difference"]) == (Decimal("10.00"), Decimal("40.00"),
                                                                    Decimal("-30.00"))
    sums = trends.yoy_sums_by_year(yoy, [2024, 2025])
    r = one(sums, year=2024)
    assert (r["revenue"], r["last_year"], r["yoy_difference"]) == (Decimal("135.00"), Decimal("140.00"),
                                                                    Decimal("-5.00"))
    r = one(sums, year=2025)
    assert (r["revenue"], r["last_year"], r["yoy_difference"]) == (Decimal("0.00"), Decimal("125.00"),
                                                                    Decimal("-125.00"))


def test_weekly_yoy_reaches_back_to_the_previous_row(star):
    cal, _web, _leads, lines = star
    w = trends.yoy_weekly_revenue(daily.weekly_completed_revenue(lines, cal))
    r = one(w, year=2024, week_of_year=1)
    assert (r["weekly_revenue"], r["prior_year_same_week_revenue"], r["yoy_pct_change"]) == (
        Decimal("55.00"), Decimal("100.00"), -45.0)
    r = one(w, year=2024, week_of_year=9)
    assert (r["weekly_revenue"], r["prior_year_same_week_revenue"], r["yoy_pct_change"]) == (
        Decimal("10.00"), Decimal("40.00"), -75.0)


def test_conversion_splits_a_week_by_stage_start_day(star):
    cal, web, leads, lines = star
    counts = funnel.weekly_stage_counts(funnel.stage_events(web, leads, lines), cal)
    conv = funnel.weekly_conversion(counts).where((F.col("year") == 2024) & (F.col("week_of_year") == 1))
    a = one(conv, week_start_date=dt.date(2024, 1, 1))
    assert (a["web_visits"], a["leads"], a["visit_to_lead_pct"]) == (3, 1, 33.3)
    assert a["opportunities"] is None and a["lead_to_opportunity_pct"] is None
    b = one(conv, week_start_date=dt.date(2024, 1, 2))
    assert (b["opportunities"], b["order_count"], b["opportunity_to_order_pct"]) == (1, 2, 200.0)
    merged = funnel.weekly_conversion(counts, merge_weeks=True)
    m = one(merged, year=2024, week_of_year=1)
    assert (m["web_visits"], m["leads"], m["opportunities"], m["order_count"]) == (3, 1, 1, 2)
    assert (m["visit_to_lead_pct"], m["lead_to_opportunity_pct"], m["opportunity_to_order_pct"]) == (33.3, 100.0, 200.0)


def test_same_week_last_year_starts_365_days_back(star):
    cal, _web, leads, lines = star
    per_day = daily.daily_measures(cal, leads=leads, lines=lines)
    r = one(metrics.same_week_last_year(per_day, dt.date(2024, 1, 3)))
    assert (r["leads"], r["orders"], r["revenue"]) == (2, 2, Decimal("120.00"))
    assert (r["prior_leads"], r["prior_orders"], r["prior_revenue"]) == (0, 0, Decimal("0.00"))
    assert r["prior_start"] == dt.date(2023, 1, 3)
    aligned = one(metrics.same_week_last_year(per_day, dt.date(2024, 1, 3), align_weekday=True))
    assert aligned["prior_start"] == dt.date(2023, 1, 2) and aligned["prior_revenue"] == Decimal("100.00")


def test_empty_facts_give_the_whole_calendar_with_zeros(star):
    cal, web, leads, lines = star
    mart = daily.daily_funnel(cal, web.limit(0), leads.limit(0), lines.limit(0))
    totals = mart.agg(F.count("*"), F.sum("sessions"), F.sum("revenue")).first()
    assert tuple(totals) == (2192, 0, Decimal("0.00"))


def test_rounding_is_half_away_from_zero(spark):
    from funnelworks.functions.numbers import pct_rounded

    df = spark.createDataFrame([(1, 8), (-1, 8), (49, 400), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(pct_rounded(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, -12.5, 12.3, 66.7]


def test_status_option_narrows_daily_revenue(star):
    cal, _web, _leads, lines = star
    everything = daily.daily_revenue(cal, lines)
    completed = daily.daily_revenue(cal, lines, statuses=("completed",))
    assert one(everything, full_date=dt.date(2024, 1, 2))["revenue"] == Decimal("120.00")
    assert one(completed, full_date=dt.date(2024, 1, 2))["revenue"] == Decimal("50.00")


def test_results_do_not_depend_on_input_partitioning(star):
    cal, web, leads, lines = star
    a = daily.daily_funnel(cal, web, leads, lines).collect()
    b = daily.daily_funnel(cal, web.repartition(7), leads.repartition(3), lines.repartition(5, "order_id")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
