"""Funnel stages: tagging facts, weekly stage counts, pivot and conversion.

A week is the pair (calendar year, ISO week number) of a day, so the last
days of December can share a week with the first days of the same year.
Stages are counted independently (no id links a visit to a lead or a lead to
an order), so a conversion rate can exceed 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.numbers import pct_rounded

# Funnel stages in order, and the pivot column each one becomes.
STAGES = ("web_visit", "lead_created", "opportunity", "order")
STAGE_COLUMNS = {
    "web_visit": "web_visits",
    "lead_created": "leads",
    "opportunity": "opportunities",
    "order": "order_count",
}


def stage_events(web: DataFrame, leads: DataFrame, lines: DataFrame) -> DataFrame:
    """One long ``(date_key, customer_id, stage)`` table; duplicates stay.

    Every web event is a ``web_visit``; a lead row with status exactly
    ``created`` is ``lead_created`` and exactly ``opportunity`` is
    ``opportunity`` (other statuses are left out); an order line with status
    exactly ``completed`` is an ``order``. The lead feed is read once.
    """
    visits = web.select("date_key", "customer_id", F.lit("web_visit").alias("stage"))
    status = F.col("lead_status")
    lead_stages = leads.where(status.isin("created", "opportunity")).select(
        "date_key",
        "customer_id",
        F.when(status == "created", "lead_created").otherwise("opportunity").alias("stage"),
    )
    orders = lines.where(F.col("order_status") == "completed").select(
        "date_key", "customer_id", F.lit("order").alias("stage")
    )
    return visits.unionByName(lead_stages).unionByName(orders)


def _with_week(stages: DataFrame, calendar: DataFrame) -> DataFrame:
    cal = calendar.select("date_key", "full_date", "year", "week_of_year")
    # The calendar is bounded by its date range; broadcasting it keeps the
    # stage rows where they are (no shuffle) and drops keys outside it.
    return stages.join(F.broadcast(cal), "date_key", "inner")


def weekly_stage_counts(stages: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct customers per (year, week, stage) and the stage's first active day."""
    return _with_week(stages, calendar).groupBy("year", "week_of_year", "stage").agg(
        F.min("full_date").alias("week_start_date"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    ).select("year", "week_of_year", "stage", "week_start_date", "distinct_customers")


def weekly_stage_customers_approx(stages: DataFrame, calendar: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sketch-estimated distinct customers per (year, week, stage).

    Each task ships one HLL sketch per group instead of its customer ids.
    The sketch counts exactly while it is in list mode (small groups) and
    within about 0.8% relative standard error after that.
    """
    return _with_week(stages, calendar).groupBy("year", "week_of_year", "stage").agg(
        F.min("full_date").alias("week_start_date"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_customers"),
    ).select("year", "week_of_year", "stage", "week_start_date", "approx_customers")


def _stage_pivot(counts: DataFrame, keys: list[str], start: F.Column | None = None) -> DataFrame:
    aggs = [
        F.max(F.when(F.col("stage") == stage, F.col("distinct_customers"))).cast("bigint").alias(col)
        for stage, col in STAGE_COLUMNS.items()
    ]
    if start is not None:
        aggs.insert(0, start.alias("week_start_date"))
    return counts.groupBy(*keys).agg(*aggs)


def weekly_stage_pivot(counts: DataFrame) -> DataFrame:
    """One column per stage, keyed by (year, week, week_start_date).

    A week whose stages first appear on different days splits into several
    rows, each holding the stages that started that day (others null).
    """
    return _stage_pivot(counts, ["year", "week_of_year", "week_start_date"])


def with_conversion(pivot: DataFrame) -> DataFrame:
    """Add stage-to-stage conversion percentages, rounded to one decimal."""
    return pivot.select(
        "year",
        "week_of_year",
        "week_start_date",
        *STAGE_COLUMNS.values(),
        pct_rounded(F.col("leads"), F.col("web_visits")).alias("visit_to_lead_pct"),
        pct_rounded(F.col("opportunities"), F.col("leads")).alias("lead_to_opportunity_pct"),
        pct_rounded(F.col("order_count"), F.col("opportunities")).alias("opportunity_to_order_pct"),
    )


def weekly_conversion(counts: DataFrame, merge_weeks: bool = False) -> DataFrame:
    """Weekly conversion rates between consecutive stages.

    By default the week is split by each stage's first active day; with
    ``merge_weeks`` there is one row per (year, week) labelled by its
    earliest stage start.
    """
    if merge_weeks:
        pivot = _stage_pivot(counts, ["year", "week_of_year"], F.min("week_start_date"))
    else:
        pivot = weekly_stage_pivot(counts)
    return with_conversion(pivot)


def _stage_change(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("stage").orderBy("year", "week_of_year")
    prior = F.lag("distinct_customers").over(w).cast("bigint")
    out = df.withColumn("prior_week_customers", prior)
    delta = F.col("distinct_customers") - F.col("prior_week_customers")
    return out.withColumn("wow_delta", delta.cast("bigint")).withColumn(
        "wow_pct_change", pct_rounded(F.col("wow_delta"), F.col("prior_week_customers"))
    )


def wow_stage_counts(counts: DataFrame) -> DataFrame:
    """Each stage's change from its previous row, which may be several weeks back."""
    return _stage_change(counts).select(
        "year",
        "week_of_year",
        "stage",
        "week_start_date",
        "distinct_customers",
        "prior_week_customers",
        "wow_delta",
        "wow_pct_change",
    )


def wow_stage_counts_gap_filled(counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Week-over-week stage change where a quiet week counts as zero.

    Every (year, week) pair of the calendar gets every stage; the stage list
    is a fixed four-element array exploded per week, not a join.
    """
    weeks = calendar.select("year", "week_of_year").distinct()
    grid = weeks.select("year", "week_of_year", F.explode(F.array(*[F.lit(s) for s in STAGES])).alias("stage"))
    filled = grid.join(
        counts.select("year", "week_of_year", "stage", "distinct_customers"),
        ["year", "week_of_year", "stage"],
        "left",
    ).withColumn("distinct_customers", F.coalesce("distinct_customers", F.lit(0)).cast("bigint"))
    return _stage_change(filled).select(
        "year",
        "week_of_year",
        "stage",
        "distinct_customers",
        "prior_week_customers",
        "wow_delta",
        "wow_pct_change",
    )
