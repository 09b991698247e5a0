"""Quality gates and dimension maintenance over the landed feeds.

``job(spark, source_dir) -> DataFrame`` like the reports. The checks scan
each feed once per check; the star load writes nothing unless every check
passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators import dims, quality
from funnelworks.operators.skew import hot_keys, skew_join
from funnelworks.sources import tables
from funnelworks.sources.feeds import Feeds
from funnelworks.sources.tables import Warehouse

STAR_FEEDS = ("raw_channels", "raw_customers", "raw_products", "raw_web_events", "raw_lead_events", "raw_order_lines")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every required column of the six feeds, zeros included."""
    f = Feeds(spark, source_dir)
    return quality.union_all(
        [quality.not_null_counts(t, f.table(t), quality.REQUIRED_COLUMNS[t]) for t in STAR_FEEDS]
    )


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each value rule (status sets, positive quantity, text lengths), per feed."""
    f = Feeds(spark, source_dir)
    return quality.union_all([quality.domain_counts(t, f.table(t)) for t in STAR_FEEDS])


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys held by more than one row of a dimension feed."""
    f = Feeds(spark, source_dir)
    return quality.union_all([quality.repeated_keys(t, f.table(t), k) for t, k in quality.NATURAL_KEYS.items()])


def _references(f: Feeds, fact: str) -> dict[str, DataFrame]:
    return {
        c: f.table(quality.REFERENCED_FEED[c]).select(c)
        for c in quality.FACT_REFERENCES[fact]
        if c in quality.REFERENCED_FEED
    }


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per fact reference whose non-null value is not in the calendar or dimension feed."""
    f = Feeds(spark, source_dir)
    return quality.union_all(
        [quality.orphan_counts(t, f.table(t), _references(f, t)) for t in quality.FACT_REFERENCES]
    )


def star_violations(f: Feeds) -> DataFrame:
    """Every violated load rule with its count: ``(table_name, rule, violations)``, counts > 0 only.

    Dimensions are checked at first sighting (one row per natural key), facts
    row by row. Rules: ``not_null:<column>``, the value rules of
    ``check_domains`` and ``fk:<column>`` (date keys against the calendar).
    """
    firsts = {t: dims.first_sighting(f.table(t), k) for t, k in quality.NATURAL_KEYS.items()}
    parts = []
    for t in STAR_FEEDS:
        df = firsts[t] if t in firsts else f.table(t)
        rules = {f"not_null:{c}": F.col(c).isNull() for c in quality.REQUIRED_COLUMNS[t]}
        rules.update(quality.domain_rules(df.columns))
        if t in quality.FACT_REFERENCES:
            rules["fk:date_key"] = quality.broken_date_key()
            refs = {f"fk:{c}": (c, allowed) for c, allowed in _references(f, t).items()}
            parts.append(quality.violation_counts(t, df, rules, refs))
        else:
            parts.append(quality.rule_counts(t, df, rules))
    return quality.union_all(parts).where(F.col("violations") > 0)


class StarLoadRejected(ValueError):
    """The raw feeds break at least one load rule; nothing was written."""


def validated_star_load(
    spark: SparkSession, feeds: Feeds, warehouse: Warehouse, raise_on_violation: bool = False
) -> DataFrame:
    """Gate the six feeds; load the keyed star only when no rule is violated.

    The violation table is small (one row per broken rule), so it is
    collected to decide; nothing is written before that decision. When it is
    empty, dimensions are written first, then facts with surrogate keys.
    """
    found = star_violations(feeds).collect()
    result = spark.createDataFrame(found, "table_name string, rule string, violations bigint")
    if found:
        if raise_on_violation:
            raise StarLoadRejected(f"{len(found)} load rules violated; nothing written")
        return result
    load_keyed_star(spark, feeds, warehouse)
    return result


def keyed_dimensions(feeds: Feeds) -> dict[str, tuple[DataFrame, str, str]]:
    """Dimensions at first sighting with surrogate keys: name -> (table, natural key, surrogate key)."""
    out = {}
    for name, feed, natural, surrogate in (
        ("dim_customer", "raw_customers", "customer_id", "customer_key"),
        ("dim_channel", "raw_channels", "channel_name", "channel_key"),
        ("dim_product", "raw_products", "product_id", "product_key"),
    ):
        first = dims.first_sighting(feeds.table(feed), natural)
        out[name] = (first.withColumn(surrogate, dims.sighting_key()), natural, surrogate)
    return out


def resolved_order_lines(feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    """Order lines with surrogate keys, and the lines whose natural keys do not resolve."""
    k = keyed_dimensions(feeds)
    resolved, unresolved = dims.resolve_fact_keys(feeds.raw_order_lines, list(k.values()))
    cols = ["order_id", "date_key", "customer_key", "channel_key", "product_key", "quantity", "unit_price",
            "revenue", "order_status"]
    return resolved.select(*cols), unresolved


def load_keyed_star(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> None:
    """Write the keyed dimensions, then the three facts with natural keys swapped for surrogate keys."""
    k = keyed_dimensions(feeds)
    for name, (df, _n, _s) in k.items():
        tables.replace_table(df.drop("batch_no", "line_no"), warehouse.path("star", name))
    stored = {name: warehouse.read(spark, "star", name) for name in k}
    refs = {
        "fact_web_events": ("raw_web_events", ["dim_customer", "dim_channel"]),
        "fact_lead_events": ("raw_lead_events", ["dim_customer", "dim_channel"]),
        "fact_orders": ("raw_order_lines", ["dim_customer", "dim_channel", "dim_product"]),
    }
    for name, (feed, used) in refs.items():
        dims_used = [(stored[d], k[d][1], k[d][2]) for d in used]
        resolved, unresolved = dims.resolve_fact_keys(feeds.table(feed), dims_used)
        reject_unresolved(unresolved, warehouse, feed.removeprefix("raw_"))
        tables.replace_table(resolved.drop("loaded_at"), warehouse.path("star", name))


# --- dimension maintenance jobs -------------------------------------------------------------

CUSTOMER_DIM_COLUMNS = ("customer_id", "customer_name", "segment", "region", "signup_date", "batch_no")


def merged_customer_dim(f: Feeds) -> DataFrame:
    """The customer dimension after merging later batches into the batch-1 load."""
    raw = f.raw_customers
    existing = dims.first_sighting(raw.where(F.col("batch_no") == 1), "customer_id")
    merged = dims.dim_insert_new(existing, raw.where(F.col("batch_no") > 1), "customer_id")
    return merged.select(*CUSTOMER_DIM_COLUMNS)


def dim_insert_new(spark: SparkSession, source_dir: str) -> DataFrame:
    return merged_customer_dim(Feeds(spark, source_dir))


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's surrogate key, the one that all stored stars use."""
    first = dims.first_sighting(Feeds(spark, source_dir).raw_customers, "customer_id")
    return first.select("customer_id", dims.sighting_key().alias("customer_key"), "batch_no")


def resolve_fact_keys(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, fail_on_unknown: bool = False
) -> DataFrame:
    """Order lines with surrogate keys; lines that name an unknown member are listed in a reject table.

    The reject table is ``star/rejected_order_lines`` of the warehouse. A load must set ``fail_on_unknown``:
    it then ends with an error that names the table, so that no such line goes missing unseen.
    """
    wh = Warehouse(warehouse or tables.fresh_folder(spark, "keys"))
    resolved, unresolved = resolved_order_lines(Feeds(spark, source_dir))
    reject_unresolved(unresolved, wh, "order_lines", fail_on_unknown)
    return resolved


def reject_unresolved(unresolved: DataFrame, warehouse: Warehouse, name: str, fail: bool = True) -> int:
    """Lists fact rows with unknown members in ``star/rejected_<name>``; raises if there are any, unless told not to."""
    path = warehouse.path("star", f"rejected_{name}")
    rows = tables.counted_write(unresolved, lambda df: tables.replace_table(df, path))
    if rows and fail:
        raise dims.UnresolvedKeysError(f"{rows} rows of {name} name unknown members; they are listed in {path}")
    return rows


def unresolved_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose customer, channel or product does not resolve; a load must refuse them.

    Each reference is matched against the distinct keys of its dimension
    feed; a null reference is a missing value, not an unknown key.
    """
    f = Feeds(spark, source_dir)
    lines = f.raw_order_lines
    flagged = lines
    broken = F.lit(False)
    for column, feed in (("customer_id", "raw_customers"), ("channel_name", "raw_channels"),
                         ("product_id", "raw_products")):
        found = f"_found_{column}"
        keys = f.table(feed).where(F.col(column).isNotNull()).select(column).distinct().withColumn(found, F.lit(True))
        flagged = skew_join(flagged, keys, column, "left", hot=hot_keys(lines, column))
        broken = broken | (F.col(column).isNotNull() & F.col(found).isNull())
    return flagged.where(broken).select(*lines.columns)


def validated_star_load_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = Warehouse(warehouse or tables.fresh_folder(spark, "star"))
    return validated_star_load(spark, Feeds(spark, source_dir), wh)
