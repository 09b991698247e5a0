"""A daily funnel maintained from the three fact feeds read as streams.

Distinct sessions, leads and orders are not additive, so each micro-batch
stores the distinct (measure, day, id) it holds, with the revenue of each order.
The mart counts every id once over all batches, however late its rows land; the
streams keep no state and need no watermark. A batch is written to its own
``batch_id`` partition with dynamic partition overwrite, so a batch replayed
after a failure replaces its own ids instead of adding them twice.
``compact_increments`` folds old batches into a snapshot with one row per id, so
reads stay small on a long-running stream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from funnelworks.operators.calendar import FUNNEL_CALENDAR, Calendar
from funnelworks.operators.quality import calendar_key_valid


def funnel_increments(web: DataFrame, leads: DataFrame, lines: DataFrame, calendar: Calendar = FUNNEL_CALENDAR) -> DataFrame:
    """The counted rows of the three feeds as (measure, date_key, item_id, revenue).

    Counted rows have a known customer (order lines also a product and positive
    revenue) on a calendar day.
    """
    counted = F.col("customer_id").isNotNull() & calendar_key_valid(F.col("date_key"), calendar)
    sold = counted & F.col("product_id").isNotNull() & (F.col("revenue") > 0)

    def items(df: DataFrame, measure: str, item: str, revenue: F.Column) -> DataFrame:
        return df.select(F.lit(measure).alias("measure"), "date_key", F.col(item).alias("item_id"), revenue.cast("decimal(22,2)").alias("revenue"))

    none = F.lit(None)
    return (
        items(web.where(counted), "sessions", "session_id", none)
        .unionByName(items(leads.where(counted), "leads", "lead_id", none))
        .unionByName(items(lines.where(sold), "orders", "order_id", F.col("revenue")))
    )


def _per_item(rows: DataFrame) -> DataFrame:
    return rows.groupBy("measure", "date_key", "item_id").agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def _per_day(rows: DataFrame) -> DataFrame:
    def count(measure: str) -> F.Column:
        return F.count_if((F.col("measure") == measure) & F.col("item_id").isNotNull()).alias(measure)

    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
    return _per_item(rows).groupBy("date_key").agg(count("sessions"), count("leads"), count("orders"), revenue)


def start_daily_funnel(
    spark: SparkSession,
    web: DataFrame,
    leads: DataFrame,
    lines: DataFrame,
    increments_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start storing each batch's distinct ids under ``increments_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            _per_item(batch)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(increments_path)
        )

    writer = (
        funnel_increments(web, leads, lines)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SNAPSHOT_SCHEMA = "measure string, date_key int, item_id string, revenue decimal(22,2), through_batch bigint"


def daily_funnel_from_increments(spark: SparkSession, increments_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The current mart: counts and revenue of all committed batches (days with counted rows only).

    With a ``snapshot_path`` written by :func:`compact_increments`, the
    snapshot stands in for every batch it covers and only later increments
    are read, so the read stays small however long the stream has run.
    """
    inc = spark.read.parquet(increments_path)
    if snapshot_path is None:
        return _per_day(inc)
    snap = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path)
    through = snap.agg(F.max("through_batch")).first()[0]
    if through is None:
        return _per_day(inc)
    later = inc.where(F.col("batch_id") > F.lit(through))
    return _per_day(snap.drop("through_batch").unionByName(later.drop("batch_id")))


def compact_increments(spark: SparkSession, increments_path: str, snapshot_path: str, through_batch: int) -> None:
    """Fold the increments of batches up to ``through_batch`` into a snapshot.

    The increments table gains one small partition per micro-batch; the
    snapshot replaces all of them by one row per id. Batches after
    ``through_batch`` (possibly still being written) are left alone, and the
    old increments stay in place, so a reader never sees a day twice or not
    at all. Compacting again up to the same batch changes nothing.
    """
    inc = spark.read.parquet(increments_path).where(F.col("batch_id") <= F.lit(through_batch))
    parts = inc.drop("batch_id")
    if _snapshot_exists(spark, snapshot_path):
        snap = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path)
        done = snap.agg(F.max("through_batch")).first()[0]
        if done is not None and done >= through_batch:
            return
        newer = inc if done is None else inc.where(F.col("batch_id") > F.lit(done))
        parts = snap.drop("through_batch").unionByName(newer.drop("batch_id"))
    folded = _per_item(parts).withColumn("through_batch", F.lit(through_batch).cast("bigint"))
    # The fold reads the snapshot it replaces: materialise it first.
    folded.checkpoint().write.mode("overwrite").parquet(snapshot_path)


def _snapshot_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).limit(1).collect()
        return True
    except AnalysisException:
        return False


def read_feed_stream(spark: SparkSession, schema: T.StructType, landing_dir: str, files_per_batch: int | None = None):
    """A landed feed folder read as a stream of new files, in landing order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
