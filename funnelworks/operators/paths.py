"""Each customer's way from the first visit through lead and opportunity to an order.

Only the days on which a customer reached a stage matter. They are made distinct before
a customer's rows meet, so the largest account brings no more rows than the calendar has days, whatever it did on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.dates import date_from_key, month_start
from funnelworks.operators.funnel import STAGES

STEPS = ("first_visit", "lead_day", "opportunity_day", "order_day")


def customer_paths(stages: DataFrame) -> DataFrame:
    """``customer_id`` and the day of each step: the first visit, then the first lead on or after it, and so on.

    ``stages`` is the long table of :func:`funnelworks.operators.funnel.stage_events`. A path ends at the first
    step that is missing, and later ones are null. Customers without a visit have no path.
    """
    days = stages.select("customer_id", "stage", date_from_key(F.col("date_key")).alias("day")).distinct()
    reached = {s: F.collect_list(F.when(F.col("stage") == s, F.col("day"))).alias(f"{s}_days") for s in STAGES[1:]}
    first = F.min(F.when(F.col("stage") == STAGES[0], F.col("day"))).alias(STEPS[0])
    paths = days.groupBy("customer_id").agg(first, *reached.values()).where(F.col(STEPS[0]).isNotNull())
    for before, step, stage in zip(STEPS, STEPS[1:], STAGES[1:], strict=False):
        paths = paths.withColumn(step, F.expr(f"array_min(filter({stage}_days, day -> day >= {before}))"))
    return paths.select("customer_id", *STEPS)


def path_conversion(paths: DataFrame) -> DataFrame:
    """Per month of first visits, how many customers reached each step, and the mean days to the order."""
    visit, lead, opportunity, order = STEPS
    return paths.groupBy(month_start(F.col(visit)).alias("first_visit_month")).agg(
        F.count(visit).alias("visitors"),
        F.count(lead).alias("with_lead"),
        F.count(opportunity).alias("with_opportunity"),
        F.count(order).alias("with_order"),
        F.avg(F.datediff(order, visit)).alias("avg_days_to_order"),
    )
