"""Dashboard measures: slicers, headline KPIs, funnel steps and comparisons.

All measures follow the daily funnel's definitions so their totals reconcile
with the marts. Comparisons with an earlier period are computed on the full
history first; a year or month slicer is applied afterwards, because applying
it first would remove the earlier rows the comparison needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.dates import month_start
from funnelworks.functions.numbers import pct, ratio
from funnelworks.operators.skew import skew_join


def zero_money() -> F.Column:
    return F.lit(0).cast("decimal(22,2)")


def slice_star(
    web: DataFrame,
    leads: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
    year: int | None = None,
    month: int | None = None,
    channel: str | None = None,
    product: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Facts that pass the dimension slicers, stacked into one long table.

    A set slicer must match exactly. Product filters only order lines (the
    one fact with a product). The region slicer goes through the customer
    dimension with a semi-join, so facts are filtered in place and never
    widened; facts of unknown customers fail it.
    """
    facts = (
        web.select(F.lit("web").alias("fact"), "date_key", "customer_id", "channel_name",
                   F.col("session_id").alias("item_id"), F.lit(None).cast("string").alias("product_id"),
                   F.lit(None).cast("decimal(12,2)").alias("revenue"))
        .unionByName(
            leads.select(F.lit("lead").alias("fact"), "date_key", "customer_id", "channel_name",
                         F.col("lead_id").alias("item_id"), F.lit(None).cast("string").alias("product_id"),
                         F.lit(None).cast("decimal(12,2)").alias("revenue"))
        )
        .unionByName(
            lines.select(F.lit("order").alias("fact"), "date_key", "customer_id", "channel_name",
                         F.col("order_id").alias("item_id"), "product_id", "revenue")
        )
    )
    if year is not None or month is not None:
        days = calendar
        if year is not None:
            days = days.where(F.col("year") == year)
        if month is not None:
            days = days.where(F.col("month") == month)
        # A calendar slice is bounded by the date range: broadcast it.
        facts = facts.join(F.broadcast(days.select("date_key")), "date_key", "left_semi")
    if channel is not None:
        facts = facts.where(F.col("channel_name") == channel)
    if product is not None:
        facts = facts.where((F.col("fact") != "order") | (F.col("product_id") == product))
    if region is not None:
        members = customers.where(F.col("region") == region).select("customer_id")
        facts = skew_join(facts, members, "customer_id", "left_semi")
    return facts.select("fact", "date_key", "customer_id", "channel_name", "item_id", "product_id", "revenue")


def _totals(web: DataFrame, leads: DataFrame, lines: DataFrame) -> DataFrame:
    """One row of whole-period distinct counts and revenue, without joins.

    The facts are stacked as ``(kind, id, revenue)`` and counted with a
    single distinct aggregate grouped by kind, then folded into one row.
    """
    none_money = F.lit(None).cast("decimal(12,2)")

    def tagged(kind: str) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), F.col("lead_id").alias("id"))

    # One pass over the leads yields both the lead and the opportunity ids.
    lead_ids = (
        leads.select(
            F.explode(F.array(tagged("leads"), F.when(F.col("lead_status") == "opportunity", tagged("opportunities"))))
            .alias("x")
        )
        .where(F.col("x").isNotNull())
        .select("x.kind", "x.id", none_money.alias("revenue"))
    )
    ids = (
        web.select(F.lit("visits").alias("kind"), F.col("session_id").alias("id"), none_money.alias("revenue"))
        .unionByName(lead_ids)
        .unionByName(lines.select(F.lit("orders").alias("kind"), F.col("order_id").alias("id"), "revenue"))
    )
    per_kind = ids.groupBy("kind").agg(F.count_distinct("id").alias("n"), F.sum("revenue").alias("revenue"))

    def of(kind: str) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    return per_kind.agg(
        of("visits").alias("sessions"),
        of("leads").alias("leads"),
        of("opportunities").alias("opportunities"),
        of("orders").alias("orders"),
        F.max(F.when(F.col("kind") == "orders", F.col("revenue"))).alias("revenue"),
    )


def funnel_kpis(web: DataFrame, leads: DataFrame, lines: DataFrame) -> DataFrame:
    """Sessions, leads, orders, revenue and orders-per-session conversion over the period."""
    t = _totals(web, leads, lines)
    return t.select(
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("leads").cast("bigint").alias("leads"),
        F.col("orders").cast("bigint").alias("orders"),
        F.coalesce("revenue", zero_money()).cast("decimal(22,2)").alias("revenue"),
        ratio(F.col("orders"), F.col("sessions")).alias("conversion_rate"),
    )


FUNNEL_STEPS = ("visits", "leads", "opportunities", "orders")


def funnel_progression(web: DataFrame, leads: DataFrame, lines: DataFrame) -> DataFrame:
    """Visits, leads, opportunities and orders as ordered steps with their shares.

    ``pct_of_previous`` is 100 x count / previous step's count and
    ``pct_of_first`` 100 x count / visits, unrounded; null on a zero divisor.
    """
    t = _totals(web, leads, lines).select(
        F.col("sessions").alias("visits"), "leads", "opportunities", "orders"
    )
    steps = t.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), F.col(name).cast("bigint").alias("count"))
                    for i, name in enumerate(FUNNEL_STEPS)
                ]
            )
        ).alias("s")
    ).select("s.*")
    w = Window.orderBy("step")
    return steps.select(
        F.col("step").cast("int").alias("step"),
        "stage",
        "count",
        pct(F.col("count"), F.lag("count").over(w)).alias("pct_of_previous"),
        pct(F.col("count"), F.first("count").over(w)).alias("pct_of_first"),
    )


def running_revenue_vs_last_year(daily: DataFrame, year: int) -> DataFrame:
    """Year-to-date revenue for ``year`` beside the previous year's at the same date.

    The same date twelve months earlier comes from ``add_months``, which maps
    29 February to 28 February. Null when that date is outside the calendar.
    """
    w = Window.partitionBy(F.year("full_date")).orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    ytd = daily.select("full_date", F.sum("revenue").over(w).cast("decimal(32,2)").alias("ytd"))
    prev_year = ytd.where(F.year("full_date") == year - 1).select(
        F.col("full_date").alias("prior_date"), F.col("ytd").alias("last_year_running")
    )
    cur = ytd.where(F.year("full_date") == year).select(
        "full_date", F.col("ytd").alias("running_revenue"), F.add_months("full_date", -12).alias("prior_date")
    )
    return cur.join(prev_year, "prior_date", "left").select("full_date", "running_revenue", "last_year_running")


def revenue_yoy_growth(daily: DataFrame) -> DataFrame:
    """True calendar-year revenue totals against the previous year, with growth %."""
    years = daily.groupBy(F.year("full_date").cast("int").alias("year")).agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    w = Window.orderBy("year")
    out = years.select("year", "revenue", F.lag("revenue").over(w).alias("last_year"))
    change = (F.col("revenue") - F.col("last_year")).cast("decimal(23,2)")
    return out.select("year", "revenue", "last_year", change.alias("change"), pct(change, F.col("last_year")).alias("growth_pct"))


def monthly_revenue_comparison(daily: DataFrame) -> DataFrame:
    """Each calendar month's revenue against the same month a year earlier."""
    months = daily.groupBy(
        F.year("full_date").cast("int").alias("year"), F.month("full_date").cast("int").alias("month")
    ).agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    prior = months.select(
        (F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("last_year")
    )
    # Both sides are month-grained (a dozen rows a year).
    out = months.join(prior, ["year", "month"], "left")
    return out.select(
        "year", "month", "revenue", "last_year", (F.col("revenue") - F.col("last_year")).cast("decimal(23,2)").alias("change")
    )


def revenue_by_region(lines: DataFrame, customers: DataFrame, attribute: str = "region") -> DataFrame:
    """Revenue by a customer attribute (region by default, or segment) and each value's share.

    Lines are summed per customer before they meet the customer dimension,
    then per region; the total is a one-row aggregate of the region rows.
    """
    per_customer = lines.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    per_region = per_customer.join(customers.select("customer_id", attribute), "customer_id", "inner").groupBy(
        attribute
    ).agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    # Region rows are few (one per region value); the grand total is a
    # window over them, not a join.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_region.select(attribute, "revenue", ratio(F.col("revenue"), total).alias("share"))


def signup_cohort_activity(web: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each signup-month cohort, distinct customers active in each later month.

    Web events are reduced to distinct (customer, month) pairs before they
    meet the customer dimension, so a customer with millions of visits
    contributes one row per active month.
    """
    cal = calendar.select("date_key", month_start(F.col("full_date")).alias("activity_month"))
    active = web.join(F.broadcast(cal), "date_key", "inner").select("customer_id", "activity_month").distinct()
    cohorts = customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", month_start(F.col("signup_date")).alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohorts, "customer_id", "inner").where(F.col("activity_month") >= F.col("cohort_month"))
    counts = joined.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
    )
