"""The date dimension.

The calendar is generated from its bounds, not read from data, so its size is
fixed by the date range (about 366 rows a year) whatever the fact volume. That
bound is what makes it safe to broadcast into joins with facts of any size.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.functions.dates import iso_weekday, key_from_date


@dataclass(frozen=True)
class Calendar:
    """An inclusive day range: the first event day to the last, plus a buffer.

    The buffer keeps follow-up events (a lead qualified or an order placed a
    few days after the last visit) inside the calendar.
    """

    start: dt.date
    last_event_day: dt.date
    buffer_days: int = 20

    @property
    def end(self) -> dt.date:
        return self.last_event_day + dt.timedelta(days=self.buffer_days)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def start_key(self) -> int:
        return self.start.year * 10000 + self.start.month * 100 + self.start.day

    @property
    def end_key(self) -> int:
        return self.end.year * 10000 + self.end.month * 100 + self.end.day


# The funnel feeds hold events from 2019-01-01 to 2025-12-31; with the 20-day
# buffer the calendar runs to 2026-01-20.
FUNNEL_CALENDAR = Calendar(dt.date(2019, 1, 1), dt.date(2025, 12, 31), 20)

DIM_DATE_COLUMNS = (
    "date_key",
    "full_date",
    "day_of_week",
    "day_name",
    "week_of_year",
    "month",
    "month_name",
    "quarter",
    "year",
    "is_weekend",
)


def calendar_dim(spark: SparkSession, calendar: Calendar = FUNNEL_CALENDAR) -> DataFrame:
    """One row per day of ``calendar``, both ends included.

    Columns: ``date_key`` (yyyyMMdd), ``full_date``, ``day_of_week`` (Monday =
    1), English ``day_name`` and ``month_name``, ISO ``week_of_year``,
    ``month``, ``quarter``, calendar ``year`` and ``is_weekend``.
    """
    day = F.date_add(F.lit(calendar.start), F.col("id").cast("int"))
    days = spark.range(0, calendar.days, numPartitions=1).select(day.alias("full_date"))
    d = F.col("full_date")
    return days.select(
        key_from_date(d).cast("int").alias("date_key"),
        d,
        iso_weekday(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def in_calendar(df: DataFrame, calendar: Calendar = FUNNEL_CALENDAR, key: str = "date_key") -> DataFrame:
    """Rows whose integer date key names a day of ``calendar``.

    The range test on the raw key is pushed into the Parquet scan (row-group
    skipping); the round-trip test that the key is a real day is a narrow
    expression. No join is needed.
    """
    from funnelworks.functions.dates import date_from_key

    k = F.col(key)
    return df.where(
        k.between(calendar.start_key, calendar.end_key)
        & date_from_key(k).isNotNull()
    )
