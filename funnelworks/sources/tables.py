"""Table storage: a folder of Parquet tables per layer, partitioned writes and a load audit.

Tables live under a warehouse root as ``<root>/<layer>/<name>``. The root
is a shared folder every executor can reach; by default it is a fresh
folder per run under the session's ``spark.checkpoint.dir``, the place a
cluster names for durable intermediate data.

Partitioned writes replace exactly the partitions their rows fall in, or one
whole slice of a table such as a year, and leave all others alone: reloading
a day or a year is idempotent.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The session's durable scratch folder (``spark.checkpoint.dir``).

    On a cluster the setting must name a folder every executor can reach.
    Only a local-mode session without the setting gets a private temporary
    folder, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="funnelworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/funnelworks/{purpose}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables addressed by (layer, name) under one root folder."""

    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, name))

    @property
    def audit_path(self) -> str:
        return self.path("audit", "loads")


def replace_table(df: DataFrame, path: str, rebalance: bool = True) -> None:
    """Fully replace an unpartitioned table; the schema may change."""
    out = df.hint("rebalance") if rebalance else df
    out.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Write ``df`` partitioned by ``partition_column``, replacing only the partitions it touches.

    The rebalance hint lets adaptive execution split a hot partition value
    into several right-sized tasks and merge small ones, so a day holding a
    third of the rows does not become one task and quiet days do not become
    thousands of tiny files.
    """
    (
        df.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def replace_slice(df: DataFrame, path: str, slice_column: str, value: int, partition_column: str) -> None:
    """Replace everything a table holds under ``slice_column = value`` by ``df``, partitioned further.

    Unlike :func:`overwrite_partitions`, this also drops the slice's
    partitions that ``df`` has no rows for.
    """
    (
        df.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_column)
        .parquet(f"{path}/{slice_column}={value}")
    )


def append_rows(df: DataFrame, path: str, partition_column: str | None = None) -> None:
    w = df.write.mode("append")
    if partition_column:
        w = w.partitionBy(partition_column)
    w.parquet(path)


def counted_write(df: DataFrame, write) -> int:
    """Run ``write(df_observed)`` and return the rows it wrote, counted during the write itself."""
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    try:
        return int(obs.get.get("rows", 0) or 0)
    except Exception:
        # An input without rows reports no metrics row; confirm it was empty.
        if df.isEmpty():
            return 0
        raise


# --- load audit -----------------------------------------------------------------

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("rows_added", T.LongType()),
    ]
)

_clock_lock = threading.Lock()
_last_id = [0]
_audit_lock = threading.Lock()


def _next_load_id() -> int:
    """A strictly increasing id: microseconds since the epoch, bumped past the last one issued."""
    with _clock_lock:
        now = time.time_ns() // 1000
        _last_id[0] = max(now, _last_id[0] + 1)
        return _last_id[0]


def stamp_load(table_name: str, year: int | None, operation: str, rows: int) -> tuple:
    """An audit row for a load that has just committed: its id and commit time are taken now."""
    load_id = _next_load_id()
    committed = dt.datetime.fromtimestamp(load_id / 1_000_000, tz=dt.timezone.utc)
    return (table_name, year, load_id, committed, operation, int(rows))


def append_audit(spark: SparkSession, warehouse: Warehouse, stamped: list[tuple]) -> None:
    """Append audit rows made by :func:`stamp_load`, in one write.

    Appends are serialised: concurrent appends to one folder would share the
    committer's temporary folder.
    """
    if not stamped:
        return
    with _audit_lock:
        spark.createDataFrame(stamped, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(warehouse.audit_path)


def record_load(
    spark: SparkSession, warehouse: Warehouse, table_name: str, year: int | None, operation: str, rows: int
) -> None:
    """Append one audit row for a load that has just committed."""
    append_audit(spark, warehouse, [stamp_load(table_name, year, operation, rows)])


def load_history(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Every audited load, oldest first."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(warehouse.audit_path).orderBy("committed_at", "load_id")


def latest_load(audit: DataFrame) -> DataFrame:
    """Each table's most recent load: latest ``committed_at``, ties to the greater ``load_id``."""
    latest = F.max_by(F.struct("load_id", "committed_at"), F.struct("committed_at", "load_id"))
    return audit.groupBy("table_name").agg(latest.alias("l")).select(
        "table_name", F.col("l.load_id").alias("load_id"), F.col("l.committed_at").alias("committed_at")
    )


def latest_rows(spark: SparkSession, warehouse: Warehouse) -> dict[str, int]:
    """The rows that each audited table's most recent load wrote, by the table's name in the audit."""
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(warehouse.audit_path)
    latest = F.max_by("rows_added", F.struct("committed_at", "load_id"))
    return dict(map(tuple, audit.groupBy("table_name").agg(latest).collect()))


def with_provenance(answer: DataFrame, audit: DataFrame, source_table: str) -> DataFrame:
    """Stamp each answer row with the latest load of the table it was read from.

    The stamp is a single audit row, fetched once and added as literal
    columns; null columns when the table has no recorded load.
    """
    row = latest_load(audit.where(F.col("table_name") == source_table)).first()
    load_id = row["load_id"] if row else None
    committed = row["committed_at"] if row else None
    return answer.withColumns(
        {
            "source_table": F.lit(source_table),
            "load_id": F.lit(load_id).cast("bigint"),
            "committed_at": F.lit(committed).cast("timestamp"),
        }
    ).withColumn("as_of_date", F.to_date("committed_at"))
