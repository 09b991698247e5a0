"""Cleaning rules of the silver layer and the "counted facts" every mart uses.

Trimming removes space characters only; tabs and inner spaces are data. None
of the fact rules deduplicates: a row delivered twice is counted twice
wherever a measure adds (revenue) and once wherever it counts distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.text import trim_spaces
from funnelworks.operators.calendar import FUNNEL_CALENDAR, Calendar, in_calendar


def _trim_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.withColumns({c: trim_spaces(F.col(c)) for c in columns})


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trim spaces from customer name, segment and region; no row is dropped."""
    return _trim_columns(customers, ("customer_name", "segment", "region"))


def clean_channels(channels: DataFrame) -> DataFrame:
    """Trim spaces from channel name and category; no row is dropped or merged."""
    return _trim_columns(channels, ("channel_name", "channel_category"))


def clean_products(products: DataFrame) -> DataFrame:
    """Trim product name and category; keep only rows with a positive price."""
    return _trim_columns(products, ("product_name", "category")).where(F.col("unit_price") > 0)


def clean_web_events(web: DataFrame) -> DataFrame:
    """Drop web events with no customer or no date key."""
    return web.where(F.col("customer_id").isNotNull() & F.col("date_key").isNotNull())


def clean_lead_events(leads: DataFrame) -> DataFrame:
    """Drop lead events with no customer or no date key."""
    return leads.where(F.col("customer_id").isNotNull() & F.col("date_key").isNotNull())


def clean_orders(lines: DataFrame) -> DataFrame:
    """Drop order lines with no customer, no product or a revenue not above zero.

    A null date key is kept: the line is still a sale, only its day is unknown.
    """
    return lines.where(
        F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("revenue") > 0)
    )


def counted_web(web: DataFrame, calendar: Calendar = FUNNEL_CALENDAR) -> DataFrame:
    """Web events the funnel measures count: a known customer on a calendar day."""
    return in_calendar(clean_web_events(web), calendar)


def counted_leads(leads: DataFrame, calendar: Calendar = FUNNEL_CALENDAR) -> DataFrame:
    """Lead events the funnel measures count: a known customer on a calendar day."""
    return in_calendar(clean_lead_events(leads), calendar)


def counted_orders(lines: DataFrame, calendar: Calendar = FUNNEL_CALENDAR) -> DataFrame:
    """Order lines the revenue measures count: cleaned and dated on a calendar day."""
    return in_calendar(clean_orders(lines), calendar)
