"""Layer loads: bronze backfill, silver refresh, gold build, metric tables and their audit.

Each job reads the landed feeds of a source folder and writes Parquet
tables under a warehouse root (by default a fresh folder under the
session's ``spark.checkpoint.dir``). Row counts are observed while a table
is written, never by scanning it again. Every load that commits appends a
row to the warehouse's audit table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.functions.text import trim_spaces
from funnelworks.operators import cleaning, daily, dims, marts, trends
from funnelworks.operators.calendar import DIM_DATE_COLUMNS, FUNNEL_CALENDAR, Calendar, calendar_dim
from funnelworks.operators.quality import union_all
from funnelworks.sources import tables
from funnelworks.sources.feeds import Feeds
from funnelworks.sources.tables import Warehouse

# Bronze fact tables and the raw feed each one loads.
BRONZE_FACTS = {
    "web_events": "raw_web_events",
    "lead_events": "raw_lead_events",
    "order_lines": "raw_order_lines",
}

SILVER_TABLES = (
    "dim_date",
    "dim_customer",
    "dim_channel",
    "dim_product",
    "fact_web_events",
    "fact_lead_events",
    "fact_orders",
)

COUNTS_SCHEMA = "table_name string, rows bigint"


def _year_range(df: DataFrame, year: int) -> DataFrame:
    """Rows of one calendar year: the integer key range reaches the Parquet scan."""
    return df.where(
        F.col("date_key").between(year * 10000 + 101, year * 10000 + 1231)
        & F.col("event_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31))
    )


def backfill_fact(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, table_name: str, years: list[int] | None = None
) -> list[tuple[str, int, int]]:
    """Load one fact into ``bronze/<table_name>`` by ``event_year`` and ``event_date``, one commit per year.

    Every year present in ``event_date`` is loaded unless ``years`` narrows
    it; rows without a real date are not loaded. A year's load replaces all
    that the table holds of the year. Rerunning a year, or the whole job after a
    stop part-way, thus never duplicates rows, and a day that a corrected feed
    no longer has goes. Returns (table, year, rows).
    """
    dated = daily.derive_event_date(raw).where(F.col("event_date").isNotNull())
    present = sorted(r[0] for r in dated.select(F.year("event_date")).distinct().collect())
    wanted = [y for y in present if years is None or y in years]
    path = warehouse.path("bronze", table_name)
    loaded = []
    for year in wanted:
        rows = tables.counted_write(
            _year_range(dated, year), lambda d: tables.replace_slice(d, path, "event_year", year, "event_date")
        )
        if rows == 0:
            continue
        tables.record_load(spark, warehouse, table_name, year, "overwrite", rows)
        loaded.append((table_name, year, rows))
    return loaded


def bronze_backfill(
    spark: SparkSession, feeds: Feeds, warehouse: Warehouse, years: list[int] | None = None
) -> DataFrame:
    """Backfill the three bronze facts year by year; ``(table_name, year, rows_loaded)``.

    The facts load concurrently, one driver thread each, so their year jobs
    share the cluster; within a fact the years still commit one by one.
    """
    with ThreadPoolExecutor(max_workers=len(BRONZE_FACTS)) as pool:
        futures = [
            pool.submit(backfill_fact, spark, feeds.table(feed), warehouse, table_name, years)
            for table_name, feed in BRONZE_FACTS.items()
        ]
        loaded = [row for f in futures for row in f.result()]
    return spark.createDataFrame(loaded, "table_name string, year int, rows_loaded bigint")


def silver_tables(spark: SparkSession, feeds: Feeds, calendar: Calendar = FUNNEL_CALENDAR) -> dict[str, DataFrame]:
    """The cleaned star, as lazily computed DataFrames keyed by silver table name."""
    return {
        "dim_date": calendar_dim(spark, calendar),
        "dim_customer": dims.customer_dim(feeds.raw_customers),
        "dim_channel": dims.channel_dim(feeds.raw_channels).withColumn("channel_name", trim_spaces(F.col("channel_name"))),
        "dim_product": dims.product_dim(feeds.raw_products),
        "fact_web_events": daily.derive_event_date(cleaning.clean_web_events(feeds.raw_web_events)),
        "fact_lead_events": daily.derive_event_date(cleaning.clean_lead_events(feeds.raw_lead_events)),
        "fact_orders": daily.derive_event_date(cleaning.clean_orders(feeds.raw_order_lines)),
    }


def _replace_all(
    spark: SparkSession, warehouse: Warehouse, layer: str, frames: dict[str, DataFrame], audit_prefix: str | None = None
) -> dict[str, int]:
    """Replace several independent tables concurrently; rows written per table.

    Each table is its own write job; running them from a few driver threads
    lets small tables share the cluster instead of queueing behind each other.
    Facts are written where their rows are, without a shuffle. Rows are counted in
    the tasks that write them: before a shuffle, a task that is repeated would count its rows twice.
    Each table's load is stamped when its write commits, and the step's
    audit rows are appended together once every table has committed.
    """

    def one(name: str, df: DataFrame) -> tuple[int, tuple]:
        path = warehouse.path(layer, name)
        placed = df if name.startswith("fact_") else df.hint("rebalance")
        rows = tables.counted_write(placed, lambda d: tables.replace_table(d, path, rebalance=False))
        prefix = f"{layer}_" if audit_prefix is None else audit_prefix
        return rows, tables.stamp_load(f"{prefix}{name}", None, "overwrite", rows)

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {name: pool.submit(one, name, df) for name, df in frames.items()}
        done = {name: f.result() for name, f in futures.items()}
    tables.append_audit(spark, warehouse, sorted((stamp for _rows, stamp in done.values()), key=lambda r: r[2]))
    return {name: rows for name, (rows, _stamp) in done.items()}


def silver_refresh(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Replace all seven silver tables; ``(table_name, rows)`` as written."""
    counts = _replace_all(spark, warehouse, "silver", silver_tables(spark, feeds))
    return spark.createDataFrame(list(counts.items()), COUNTS_SCHEMA)


def gold_promote(spark: SparkSession, warehouse: Warehouse) -> None:
    """Copy the seven silver tables to gold unchanged."""
    _replace_all(spark, warehouse, "gold", {name: warehouse.read(spark, "silver", name) for name in SILVER_TABLES})


def build_daily_mart(spark: SparkSession, warehouse: Warehouse, layer: str = "gold") -> DataFrame:
    """Write ``gold_daily_funnel`` from the star in ``layer`` and return it as stored."""
    def read(name: str) -> DataFrame:
        return warehouse.read(spark, layer, name)

    mart = daily.daily_funnel(read("dim_date"), read("fact_web_events"), read("fact_lead_events"), read("fact_orders"))
    path = warehouse.path("gold", "gold_daily_funnel")
    rows = tables.counted_write(mart.hint("rebalance"), lambda d: tables.replace_table(d, path, rebalance=False))
    tables.record_load(spark, warehouse, "gold_daily_funnel", None, "overwrite", rows)
    return spark.read.parquet(path)


def build_member_marts(spark: SparkSession, channels: DataFrame, warehouse: Warehouse) -> None:
    """Write the customer, channel and product marts from the star in gold.

    ``channels`` is the raw channel feed or its stored copy: facts name their
    channel exactly as it does, while the star's channel names are trimmed.
    """
    def read(name: str) -> DataFrame:
        return warehouse.read(spark, "gold", name)

    web, leads = cleaning.counted_web(read("fact_web_events")), cleaning.counted_leads(read("fact_lead_events"))
    lines = cleaning.counted_orders(read("fact_orders"))
    built = {
        "gold_customer_funnel": marts.customer_funnel(read("dim_customer"), web, leads, lines),
        "gold_channel_performance": marts.channel_performance(dims.channel_dim(channels), web, leads, lines),
        "gold_product_sales": marts.product_sales(read("dim_product"), lines),
    }
    _replace_all(spark, warehouse, "gold", built, audit_prefix="")


def gold_build(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Silver refresh, promotion to gold and all four marts; the daily funnel mart is returned."""
    silver_refresh(spark, feeds, warehouse)
    gold_promote(spark, warehouse)
    build_member_marts(spark, feeds.raw_channels, warehouse)
    return build_daily_mart(spark, warehouse).select(*DIM_DATE_COLUMNS, "sessions", "leads", "orders", "revenue")


MART_TABLES = ("gold_daily_funnel", "gold_customer_funnel", "gold_channel_performance", "gold_product_sales")


def bronze_refresh(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> None:
    """Replace the seven bronze tables: dimensions at first sighting, facts row for row, all unchanged."""
    frames = {
        "dim_date": calendar_dim(spark),
        "dim_customer": dims.first_sighting(feeds.raw_customers, "customer_id"),
        "dim_channel": dims.first_sighting(feeds.raw_channels, "channel_name"),
        "dim_product": dims.first_sighting(feeds.raw_products, "product_id"),
        "fact_web_events": feeds.raw_web_events,
        "fact_lead_events": feeds.raw_lead_events,
        "fact_orders": feeds.raw_order_lines,
    }
    _replace_all(spark, warehouse, "bronze", frames)


def bronze_feeds(spark: SparkSession, warehouse: Warehouse) -> SimpleNamespace:
    """The stored bronze tables under the names of the feeds they hold."""
    held = {"raw_customers": "dim_customer", "raw_channels": "dim_channel", "raw_products": "dim_product",
            "raw_web_events": "fact_web_events", "raw_lead_events": "fact_lead_events", "raw_order_lines": "fact_orders"}
    return SimpleNamespace(**{feed: warehouse.read(spark, "bronze", name) for feed, name in held.items()})


# Stored tables with revenue, and the column that holds it.
REVENUE_COLUMNS = {
    "fact_orders": "revenue",
    "gold_daily_funnel": "revenue",
    "gold_customer_funnel": "total_revenue",
    "gold_channel_performance": "revenue",
    "gold_product_sales": "revenue",
}


def table_report(spark: SparkSession, warehouse: Warehouse, stored: dict[str, tuple[str, ...]]) -> DataFrame:
    """``(layer, table_name, rows, revenue)`` of stored tables; revenue is null for tables without it.

    Rows were counted when each table was written, so only revenue columns are read.
    """
    written = tables.latest_rows(spark, warehouse)
    plain, parts = [], []
    for layer, name in ((layer, name) for layer, names in stored.items() for name in names):
        rows = written[name if name.startswith(f"{layer}_") else f"{layer}_{name}"]
        if name not in REVENUE_COLUMNS:
            plain.append((layer, name, rows, None))
            continue
        total = warehouse.read(spark, layer, name).agg(F.sum(REVENUE_COLUMNS[name]).cast("decimal(32,2)").alias("revenue"))
        parts.append(total.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(rows).cast("bigint").alias("rows"), "revenue"))
    schema = "layer string, table_name string, rows bigint, revenue decimal(32,2)"
    return union_all([spark.createDataFrame(plain, schema), *parts])


def lakehouse_refresh(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Rebuild bronze from the feeds, silver from bronze, gold from silver; a report of every table."""
    bronze_refresh(spark, feeds, warehouse)
    gold_build(spark, bronze_feeds(spark, warehouse), warehouse)
    return table_report(
        spark, warehouse, {"bronze": SILVER_TABLES, "silver": SILVER_TABLES, "gold": SILVER_TABLES + MART_TABLES}
    )


METRIC_TABLES = ("gold_running_total", "gold_week_over_week", "gold_year_over_year")


def metric_tables_refresh(spark: SparkSession, mart: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the running-total, week-over-week and year-over-year tables from the daily mart."""
    built = {
        "gold_running_total": trends.running_revenue(mart),
        "gold_week_over_week": trends.wow_revenue(mart).drop("year", "week_of_year"),
        "gold_year_over_year": trends.yoy_daily_revenue(mart),
    }
    counts = _replace_all(spark, warehouse, "gold", built, audit_prefix="")
    return spark.createDataFrame([(n, counts[n]) for n in METRIC_TABLES], COUNTS_SCHEMA)


def daily_funnel_mart(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Write the daily funnel mart straight from the landed feeds and return it as stored."""
    mart = daily.daily_funnel(
        calendar_dim(spark),
        cleaning.counted_web(feeds.raw_web_events),
        cleaning.counted_leads(feeds.raw_lead_events),
        cleaning.counted_orders(feeds.raw_order_lines),
    )
    path = warehouse.path("gold", "gold_daily_funnel")
    rows = tables.counted_write(mart, lambda d: tables.replace_table(d, path))
    tables.record_load(spark, warehouse, "gold_daily_funnel", None, "overwrite", rows)
    return spark.read.parquet(path)


def month_partitioned_bronze(raw: DataFrame, path: str) -> int:
    """Write dated rows partitioned by the month of ``event_date``; returns rows written."""
    dated = daily.derive_event_date(raw).where(F.col("event_date").isNotNull())
    monthly = dated.withColumn("event_month", F.trunc("event_date", "month"))
    return tables.counted_write(monthly, lambda d: tables.overwrite_partitions(d, path, "event_month"))


def partition_profile(spark: SparkSession, path: str, partition_column: str = "event_month") -> DataFrame:
    """Rows and data files per partition of a partitioned Parquet table."""
    df = spark.read.parquet(path)
    return df.groupBy(F.col(partition_column).cast("date").alias(partition_column)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).cast("bigint").alias("files"),
    )


def append_slice(lines: DataFrame, target: str, from_key: int, to_key: int, limit: int) -> DataFrame:
    """Append at most ``limit`` lines of ``from_key``..``to_key`` (inclusive), lowest date keys first.

    The chosen rows are a distributed top-k (each task keeps its ``limit``
    lowest keys), materialised once by a reliable checkpoint so the rows
    written and the rows returned are the same. When nothing matches, the
    target is not touched.
    """
    chosen = (
        lines.where(F.col("date_key").between(from_key, to_key)).orderBy("date_key").limit(max(0, int(limit))).checkpoint()
    )
    if chosen.isEmpty():
        return chosen
    tables.append_rows(chosen, target)
    return chosen


def land_monthly(new_rows: DataFrame, path: str) -> int:
    """Land order lines in ``event_month`` partitions; landing the same rows again changes nothing."""
    monthly = new_rows.withColumn("event_month", F.trunc("event_date", "month"))
    return tables.counted_write(monthly, lambda d: tables.overwrite_partitions(d, path, "event_month"))


def read_regrained(
    spark: SparkSession, daily_path: str, monthly_path: str, month: dt.date | None = None
) -> DataFrame:
    """The day-partitioned and month-partitioned parts read as one table.

    With ``month`` set, the day range prunes the daily part and the month
    value prunes the monthly part, so only that month's folders are listed.
    """
    old = spark.read.parquet(daily_path)
    # Declared rather than inferred, so a monthly part without files yet reads as empty.
    new = spark.read.schema(old.schema.add("event_month", "date")).parquet(monthly_path)
    if month is not None:
        start = month.replace(day=1)
        end = (start + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        old = old.where(F.col("event_date").between(start, end))
        new = new.where(F.col("event_month") == F.lit(start))
    return old.unionByName(new.drop("event_month"))


def table_row_counts(feeds: Feeds, names: tuple[str, ...]) -> DataFrame:
    """``(table_name, rows)`` for each named feed."""
    parts = [feeds.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(n).alias("table_name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a distributed top-k)."""
    return df.orderBy(*order).limit(max(0, int(n)))



# --- incremental refresh of the daily mart ------------------------------------------------

MART_COLUMNS = ("full_date", "date_key", "sessions", "leads", "orders", "revenue")


def write_daily_mart(mart: DataFrame, path: str, refresh_no: int = 0) -> None:
    """Store days of the mart as one refresh; 0 is the first build with every day. Earlier refreshes stay as they are."""
    tables.replace_table(mart.select(*MART_COLUMNS), f"{path}/refresh_no={refresh_no}")


def read_daily_mart(spark: SparkSession, path: str) -> DataFrame:
    """Every day of the mart as its latest refresh left it."""
    latest = F.max_by(F.struct(*MART_COLUMNS), "refresh_no").alias("day")
    return spark.read.parquet(path).groupBy("full_date").agg(latest).select("day.*")


def refresh_daily_mart(
    spark: SparkSession,
    path: str,
    refresh_no: int,
    calendar: DataFrame,
    web: DataFrame,
    leads: DataFrame,
    lines: DataFrame,
    new_web: DataFrame,
    new_leads: DataFrame,
    new_lines: DataFrame,
) -> int:
    """Recompute and store only the days that newly landed rows touch.

    ``web``, ``leads`` and ``lines`` are all counted rows landed so far (old
    and new); ``new_*`` are the newly landed ones. Distinct counts do not add
    up across loads, so each touched day is recomputed from all its rows.
    The touched days are calendar days, at most a few thousand keys, so they
    are fetched once and applied as an ``IN`` filter that reaches the
    Parquet scans (row groups and date partitions without those keys are
    skipped). Returns the number of days recomputed. Refreshes are numbered from 1 on;
    repeating one replaces its own days by the same rows.
    """
    touched = (
        new_web.select("date_key")
        .unionByName(new_leads.select("date_key"))
        .unionByName(new_lines.select("date_key"))
        .distinct()
        .join(F.broadcast(calendar.select("date_key")), "date_key", "left_semi")
    )
    keys = sorted(r[0] for r in touched.collect())
    if not keys:
        return 0
    on_days = F.col("date_key").isin(keys)
    recomputed = daily.daily_funnel(calendar.where(on_days), web.where(on_days), leads.where(on_days), lines.where(on_days))
    write_daily_mart(recomputed, path, refresh_no)
    return len(keys)
