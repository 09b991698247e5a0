"""Date-key and calendar expressions.

Facts carry their day as an integer ``yyyyMMdd`` key. Turning that key into a
date is a narrow, codegen-friendly expression, so a fact never has to be
joined to the calendar just to learn whether its key names a real day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_key(key: Column) -> Column:
    """The date an integer ``yyyyMMdd`` key names, or null.

    Null when the key is null, is not eight digits, or names no real day
    (``20230230``, ``20211301``, ``0``). Pure integer arithmetic: the key is
    split into year, month and day, the month is range-checked, and the day
    is checked against that month's length before the date is built, so no
    string is formatted or parsed per row.
    """
    year = (key / 10000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    first = F.make_date(F.when(key.between(10000101, 99991231), year), F.when(month.between(1, 12), month), F.lit(1))
    return F.when(day.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, (day - 1).cast("int")))


def key_from_date(day: Column) -> Column:
    """The ``yyyyMMdd`` integer key of a date (integer arithmetic, no formatting)."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def iso_weekday(day: Column) -> Column:
    """Weekday with Monday = 1 and Sunday = 7."""
    return F.weekday(day) + 1


def week_monday(day: Column) -> Column:
    """The Monday that starts the ISO week of ``day``."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    """The first day of the month of ``day``."""
    return F.trunc(day, "month")
