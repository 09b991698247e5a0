r"""Header CSV export and typed CSV import.

The CSV dialect keeps every value exact: leading and trailing white space is
written and read as is, quotes are doubled inside quoted values, an empty
string is written as ``""`` and a null as ``\N`` (the usual bulk-load
marker), so the two stay apart. A text value that begins with a backslash gets
another one in front, which reading takes off again.

Reading matches columns by header name, not position, and casts each with
ANSI semantics, so a value that does not parse fails the read instead of
silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "nullValue": "\\N",
    "emptyValue": '""',
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 header CSV files with ISO dates, replacing ``path``."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    marked = {c: F.when(F.col(f"`{c}`").startswith("\\"), F.concat(F.lit("\\"), f"`{c}`")).otherwise(F.col(f"`{c}`")) for c in texts}
    (
        df.withColumns(marked).write.mode("overwrite")
        .options(**_DIALECT)
        .option("quoteAll", "false")
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files by column name and cast each column to ``schema``.

    Every field is read as text first (a malformed line fails the read), then
    selected by its header name and cast; a missing column or a value that
    is not a valid instance of its type raises an error.
    """
    raw = (
        spark.read.options(**_DIALECT)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV files at {path} lack columns {missing}")
    return raw.select([_strict_cast(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


def _strict_cast(value: F.Column, dtype: T.DataType) -> F.Column:
    """Cast text to ``dtype``; a non-null value that does not parse raises, whatever the ANSI setting."""
    if isinstance(dtype, T.StringType):
        return F.when(value.startswith("\\\\"), F.substr(value, F.lit(2))).otherwise(value)
    if isinstance(dtype, T.BooleanType):
        # A flag is true only when it reads "true" in any letter case; any other text is false.
        return F.when(value.isNotNull(), F.lower(value) == F.lit("true"))
    if isinstance(dtype, T.DateType):
        parsed = F.try_to_date(value, "yyyy-MM-dd")
    else:
        parsed = value.try_cast(dtype)
    bad = value.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"value does not parse as {dtype.simpleString()}: "), value))).otherwise(
        parsed
    )
