"""Column expressions shared by the operators."""

from funnelworks.functions.dates import (
    date_from_key,
    iso_weekday,
    key_from_date,
    month_start,
    week_monday,
)
from funnelworks.functions.numbers import pct, pct_rounded, ratio, ratio_rounded
from funnelworks.functions.text import trim_blank, trim_spaces

__all__ = [
    "date_from_key",
    "iso_weekday",
    "key_from_date",
    "month_start",
    "pct",
    "pct_rounded",
    "ratio",
    "ratio_rounded",
    "trim_blank",
    "trim_spaces",
    "week_monday",
]
