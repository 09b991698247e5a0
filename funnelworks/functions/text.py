"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(value: Column) -> Column:
    """Remove leading and trailing space characters (U+0020) only.

    Tabs, inner spaces and case survive; a value of only spaces becomes the
    empty string and null stays null.
    """
    return F.btrim(value, F.lit(" "))


def trim_blank(value: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(value, F.lit(" \t"))
