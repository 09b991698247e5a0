"""Pipeline jobs over a source folder: layer loads, audits, regraining, round trips and refreshes.

Each job has the signature ``job(spark, source_dir, warehouse=None)`` and
returns a DataFrame describing what it did or read back. Without a
``warehouse`` argument a job writes under a fresh folder in the session's
``spark.checkpoint.dir``, so two runs never share tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators import activity, cleaning, daily, metrics
from funnelworks.operators.calendar import calendar_dim
from funnelworks.plans import loads
from funnelworks.sources import files, jdbc, tables
from funnelworks.sources.feeds import FEED_SCHEMAS, Feeds
from funnelworks.sources.tables import Warehouse


def _wh(spark: SparkSession, warehouse: str | None, purpose: str) -> Warehouse:
    return Warehouse(warehouse or tables.fresh_folder(spark, purpose))


def bronze_backfill_by_year(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the three facts into day-partitioned bronze tables year by year; rows per year."""
    return loads.bronze_backfill(spark, Feeds(spark, source_dir), _wh(spark, warehouse, "bronze"))


def load_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The audit rows of one bronze backfill, oldest first."""
    wh = _wh(spark, warehouse, "bronze")
    loads.bronze_backfill(spark, Feeds(spark, source_dir), wh)
    return tables.load_history(spark, wh)


def latest_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each bronze table's most recent load after one backfill."""
    wh = _wh(spark, warehouse, "bronze")
    loads.bronze_backfill(spark, Feeds(spark, source_dir), wh)
    return tables.latest_load(tables.load_history(spark, wh))


def with_provenance(spark: SparkSession, source_dir: str, warehouse: str | None = None, year: int = 2024) -> DataFrame:
    """A year's revenue read from the gold daily mart, stamped with that mart's latest load."""
    wh = _wh(spark, warehouse, "gold")
    mart = loads.daily_funnel_mart(spark, Feeds(spark, source_dir), wh)
    answer = metrics.revenue_for_year(mart, year).select(
        "year", F.col("revenue").cast("decimal(22,2)").alias("revenue")
    )
    return tables.with_provenance(answer, tables.load_history(spark, wh), "gold_daily_funnel")


def partition_profile(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows and files per month partition of the bronze web-event table."""
    wh = _wh(spark, warehouse, "bronze")
    path = wh.path("bronze", "web_events_monthly")
    loads.month_partitioned_bronze(Feeds(spark, source_dir).raw_web_events, path)
    return loads.partition_profile(spark, path)


def silver_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the seven silver tables; rows per table."""
    return loads.silver_refresh(spark, Feeds(spark, source_dir), _wh(spark, warehouse, "silver"))


def gold_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Silver, gold promotion and the daily funnel mart, which is returned as stored."""
    return loads.gold_build(spark, Feeds(spark, source_dir), _wh(spark, warehouse, "gold"))


def lakehouse_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bronze, silver and gold rebuilt, dimensions and marts included; rows and revenue of each stored table."""
    return loads.lakehouse_refresh(spark, Feeds(spark, source_dir), _wh(spark, warehouse, "lakehouse"))


def lead_stage_duration_quantiles(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Median and 90th percentile hours between lead stages per week, read from stored summaries."""
    path = _wh(spark, warehouse, "durations").path("gold", "gold_lead_stage_durations")
    leads = cleaning.counted_leads(Feeds(spark, source_dir).raw_lead_events)
    tables.replace_table(activity.duration_summaries(leads), path)
    return activity.duration_quantiles(spark.read.parquet(path), ["year", "week_of_year"])


def metric_tables_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the daily mart, then replace the three metric tables from it; rows per table."""
    wh = _wh(spark, warehouse, "metrics")
    mart = loads.daily_funnel_mart(spark, Feeds(spark, source_dir), wh)
    return loads.metric_tables_refresh(spark, mart, wh)


def append_slice(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    from_key: int = 20251201,
    to_key: int = 20251231,
    limit: int = 1000,
) -> DataFrame:
    """Append up to ``limit`` order lines of a date-key range to a bronze table; the rows appended."""
    wh = _wh(spark, warehouse, "slice")
    return loads.append_slice(
        Feeds(spark, source_dir).raw_order_lines, wh.path("bronze", "order_lines_slice"), from_key, to_key, limit
    )


REGRAIN_FROM = dt.date(2025, 12, 1)


def partition_regrain(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Old order lines stay day-partitioned; lines from December 2025 land by month, twice.

    Readers see both parts as one table; the second landing replaces the
    same month partitions and so changes nothing.
    """
    wh = _wh(spark, warehouse, "regrain")
    dated = daily.derive_event_date(Feeds(spark, source_dir).raw_order_lines).where(F.col("event_date").isNotNull())
    daily_path, monthly_path = wh.path("bronze", "order_lines_daily"), wh.path("bronze", "order_lines_monthly")
    tables.overwrite_partitions(dated.where(F.col("event_date") < F.lit(REGRAIN_FROM)), daily_path, "event_date")
    new_rows = dated.where(F.col("event_date") >= F.lit(REGRAIN_FROM))
    loads.land_monthly(new_rows, monthly_path)
    loads.land_monthly(new_rows, monthly_path)
    return loads.read_regrained(spark, daily_path, monthly_path)


FEED_NAMES = ("raw_channels", "raw_customers", "raw_products", "raw_web_events", "raw_lead_events",
              "raw_order_lines", "metric_asks")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each landed feed."""
    return loads.table_row_counts(Feeds(spark, source_dir), FEED_NAMES)


def table_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` customer-feed rows by customer_id, batch_no, line_no."""
    return loads.table_preview(Feeds(spark, source_dir).raw_customers, ["customer_id", "batch_no", "line_no"], n)


def raw_feed_csv_roundtrip(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Export the customer feed as header CSV and read it back by column name under its schema."""
    wh = _wh(spark, warehouse, "csv")
    path = wh.path("export", "raw_customers_csv")
    files.export_csv(Feeds(spark, source_dir).raw_customers, path)
    return files.read_csv_typed(spark, path, FEED_SCHEMAS["raw_customers"])


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def relational_export_roundtrip(
    spark: SparkSession, source_dir: str, url: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Append the product feed to a relational table in batches and read it back in parallel ranges.

    Without a connection, an in-memory database inside the Spark process is
    used (local runs and tests only: executors elsewhere cannot reach it).
    """
    name = f"fw_{uuid.uuid4().hex[:10]}"
    url = url or f"jdbc:derby:memory:{name};create=true"
    props = properties or {"driver": DERBY_DRIVER}
    table = f"RAW_PRODUCTS_{name.upper()}"
    jdbc.append_table(Feeds(spark, source_dir).raw_products, url, table, props)
    back = jdbc.read_table_ranges(spark, url, table, props, "line_no", partitions=4)
    schema = FEED_SCHEMAS["raw_products"]
    by_lower = {c.lower(): c for c in back.columns}
    return back.select([F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


REFRESH_CUTOFF = dt.datetime(2025, 7, 1)


def incremental_daily_refresh(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, cutoff: dt.datetime = REFRESH_CUTOFF
) -> DataFrame:
    """Build the daily mart from rows landed before ``cutoff``, then refresh it with the rest.

    The refresh recomputes only the days that rows landed at or after the
    cutoff touch; the result equals a full rebuild.
    """
    wh = _wh(spark, warehouse, "refresh")
    f = Feeds(spark, source_dir)
    cal = calendar_dim(spark)
    web = cleaning.counted_web(f.raw_web_events)
    leads = cleaning.counted_leads(f.raw_lead_events)
    lines = cleaning.counted_orders(f.raw_order_lines)
    before = F.col("loaded_at") < F.lit(cutoff)
    path = wh.path("gold", "gold_daily_funnel")
    first = daily.daily_funnel(cal, web.where(before), leads.where(before), lines.where(before))
    loads.write_daily_mart(first, path)
    loads.refresh_daily_mart(spark, path, 1, cal, web, leads, lines, web.where(~before), leads.where(~before),
                             lines.where(~before))
    return loads.read_daily_mart(spark, path)
