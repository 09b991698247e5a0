"""The raw landing feeds: declared schemas and a reader.

Each feed is read by column name and cast to its declared type, so a file
that carries extra columns or a wider physical type still yields the same
logical table. Reading is lazy; Catalyst prunes the columns a query does not
use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_CHANNELS = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("channel_category", T.StringType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
    ]
)

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
    ]
)

RAW_WEB_EVENTS = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RAW_LEAD_EVENTS = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("lead_status", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RAW_ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("revenue", T.DecimalType(12, 2)),
        T.StructField("order_status", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

METRIC_ASKS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("ask_date", T.DateType()),
        T.StructField("ask_year", T.IntegerType()),
        T.StructField("asked_at", T.TimestampNTZType()),
    ]
)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "raw_channels": RAW_CHANNELS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_web_events": RAW_WEB_EVENTS,
    "raw_lead_events": RAW_LEAD_EVENTS,
    "raw_order_lines": RAW_ORDER_LINES,
    "metric_asks": METRIC_ASKS,
}

# The three landing columns that record where and when a row arrived; they
# are bookkeeping, not part of the star.
LANDING_COLUMNS = ("batch_no", "line_no", "loaded_at")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast each to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed feed, ``<source_dir>/<name>.parquet``, under its declared schema."""
    schema = FEED_SCHEMAS[name]
    return conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"), schema)


@dataclass(frozen=True)
class Feeds:
    """The landed feeds of one source folder, read lazily on first use."""

    spark: SparkSession
    source_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_SCHEMAS:
            return read_feed(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, name)
