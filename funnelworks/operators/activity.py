"""Lead progression, landing freshness and session depth.

Each is two aggregations: first to the natural unit (a lead, a session, a
row's lag bucket), then to a calendar grain. Both steps combine map-side,
so a hot customer or day is never gathered into one task; only sums and
counts are kept, never whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.dates import date_from_key, week_monday
from funnelworks.functions.numbers import ratio_rounded


HOUR_MICROS = 3_600_000_000


def _micros_between(later: F.Column, earlier: F.Column) -> F.Column:
    """Microseconds from ``earlier`` to ``later``; zoneless, so no daylight-saving shift applies."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def _avg_hours(micros: F.Column) -> F.Column:
    """Mean of non-negative microsecond spans in hours, rounded half up to two decimals.

    Sum and count are exact integers and the rounding is an integer
    division, so no binary fraction can tip a value across a rounding tie.
    """
    ok = F.when(micros >= 0, micros)
    total = F.sum(ok).cast("decimal(38,0)")
    n = F.count(ok).cast("decimal(38,0)")
    unit = F.lit(HOUR_MICROS).cast("decimal(38,0)")
    hundredths = F.call_function("div", total * F.lit(200) + n * unit, n * unit * F.lit(2))
    return F.when(n > 0, hundredths.cast("double") / F.lit(100.0))


def lead_stage_durations(leads: DataFrame) -> DataFrame:
    """Per Monday-to-Sunday week of lead creation: leads created, how many progressed, and how fast.

    A lead's stage time is its earliest row with that exact status. Leads
    without a ``created`` row are left out. Hours are averaged over the
    leads that reached the stage after creation.
    """
    s = F.col("lead_status")
    ts = F.col("event_timestamp")
    per_lead = leads.where(s.isin("created", "qualified", "opportunity")).groupBy("lead_id").agg(
        F.min(F.when(s == "created", ts)).alias("created_at"),
        F.min(F.when(s == "qualified", ts)).alias("qualified_at"),
        F.min(F.when(s == "opportunity", ts)).alias("opportunity_at"),
    )
    created = per_lead.where(F.col("created_at").isNotNull())
    to_q = _micros_between(F.col("qualified_at"), F.col("created_at"))
    to_o = _micros_between(F.col("opportunity_at"), F.col("qualified_at"))
    return created.groupBy(week_monday(F.to_date("created_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("leads_created"),
        F.count("qualified_at").alias("leads_qualified"),
        F.count("opportunity_at").alias("leads_opportunity"),
        _avg_hours(to_q).alias("avg_hours_to_qualified"),
        _avg_hours(to_o).alias("avg_hours_qualified_to_opportunity"),
    )


def duration_summaries(leads: DataFrame, k: int = 400) -> DataFrame:
    """Per week of lead creation and step between stages: leads, and a quantile sketch of their hours.

    A week is a calendar year and an ISO week number. A lead counts for a step
    if it was created and reached both of the step's stages in order. The
    sketches keep about ``k`` values however many leads there are; at 400, ranks
    are off by less than one percent.
    """
    stages = ("created", "qualified", "opportunity")
    times = [F.min(F.when(F.col("lead_status") == s, F.col("event_timestamp"))).alias(s) for s in stages]
    per_lead = leads.where(F.col("lead_status").isin(*stages)).groupBy("lead_id").agg(*times)
    steps = [
        F.struct(F.lit(f"{a}_to_{b}").alias("step"), (_micros_between(F.col(b), F.col(a)) / F.lit(float(HOUR_MICROS))).alias("hours"))
        for a, b in zip(stages, stages[1:])
    ]
    spans = per_lead.where(F.col("created").isNotNull()).select("created", F.explode(F.array(*steps)).alias("s"))
    return (
        spans.where(F.col("s.hours") >= 0)
        .groupBy(F.year("created").alias("year"), F.weekofyear("created").alias("week_of_year"), F.col("s.step").alias("step"))
        .agg(F.count(F.lit(1)).alias("leads"), F.kll_sketch_agg_double("s.hours", k).alias("hours"))
    )


def duration_quantiles(summaries: DataFrame, period: list[str]) -> DataFrame:
    """Leads, median and 90th percentile hours per ``period`` and step, from merged summaries."""
    merged = summaries.groupBy(*period, "step").agg(
        F.sum("leads").alias("leads"), F.kll_merge_agg_double("hours").alias("hours")
    )
    return merged.select(
        *period,
        "step",
        "leads",
        F.kll_sketch_get_quantile_double("hours", F.lit(0.5)).alias("median_hours"),
        F.kll_sketch_get_quantile_double("hours", F.lit(0.9)).alias("p90_hours"),
    )


LAG_BUCKETS = ("same_or_next_day", "2_to_30_days", "over_30_days")


def landing_lag_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed, event month and landing delay bucket.

    Delay is whole days from the event day (named by ``date_key``) to the
    landing day; rows whose key names no real day are left out.
    """
    parts = []
    for name, df in feeds.items():
        event_day = date_from_key(F.col("date_key"))
        lag = F.datediff(F.to_date("loaded_at"), event_day)
        bucket = F.when(lag <= 1, LAG_BUCKETS[0]).when(lag <= 30, LAG_BUCKETS[1]).otherwise(LAG_BUCKETS[2])
        parts.append(
            df.where(event_day.isNotNull())
            .groupBy(F.trunc(event_day, "month").alias("event_month"), bucket.alias("lag_bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max(lag).alias("max_lag_days"))
            .select(F.lit(name).alias("table_name"), "event_month", "lag_bucket", "rows", "max_lag_days")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def session_depth(web: DataFrame) -> DataFrame:
    """Per day: sessions, page views, pages per session and the share of single-page sessions.

    Rows of a session with the same time are copies of one page view.
    """
    views = web.select("date_key", "session_id", "event_timestamp").distinct()
    per_session = views.groupBy("date_key", "session_id").agg(F.count(F.lit(1)).alias("pages"))
    per_day = per_session.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pages").alias("page_views"),
        F.count_if(F.col("pages") == 1).alias("single_page_sessions"),
    )
    return per_day.select(
        "date_key",
        "sessions",
        "page_views",
        ratio_rounded(F.col("page_views"), F.col("sessions"), 4).alias("pages_per_session"),
        ratio_rounded(F.col("single_page_sessions"), F.col("sessions"), 4).alias("single_page_share"),
    )
