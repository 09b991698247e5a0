"""Per-customer, per-channel and per-product marts and their top-n reports.

Each fact is aggregated to the mart's grain first and only then joined to
the dimension, so the join is between two tables of one row per member. A
hot customer that holds a third of all events is combined map-side by the
aggregate and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zero_money() -> F.Column:
    return F.lit(0).cast("decimal(22,2)")


def _measures(
    key: str, web: DataFrame | None, leads: DataFrame | None, lines: DataFrame | None, names: tuple[str, str, str, str]
) -> list[tuple[DataFrame, list[F.Column]]]:
    s_name, l_name, o_name, r_name = names
    parts = []
    if web is not None:
        parts.append(web.groupBy(key).agg(F.count_distinct("session_id").alias(s_name)))
    if leads is not None:
        parts.append(leads.groupBy(key).agg(F.count_distinct("lead_id").alias(l_name)))
    if lines is not None:
        parts.append(
            lines.groupBy(key).agg(
                F.count_distinct("order_id").alias(o_name), F.sum("revenue").alias(r_name)
            )
        )
    return parts


def funnel_by(
    dim: DataFrame,
    key: str,
    web: DataFrame,
    leads: DataFrame,
    lines: DataFrame,
    names: tuple[str, str, str, str] = ("sessions", "leads", "orders", "revenue"),
) -> DataFrame:
    """The dimension with zero-filled sessions, leads, orders and revenue per member.

    Facts match the dimension by exact ``key``; facts of unknown members are
    ignored.
    """
    out = dim
    for part in _measures(key, web, leads, lines, names):
        out = out.join(part, key, "left")
    s_name, l_name, o_name, r_name = names
    return out.select(
        *dim.columns,
        F.coalesce(s_name, F.lit(0)).cast("bigint").alias(s_name),
        F.coalesce(l_name, F.lit(0)).cast("bigint").alias(l_name),
        F.coalesce(o_name, F.lit(0)).cast("bigint").alias(o_name),
        F.coalesce(r_name, zero_money()).cast("decimal(22,2)").alias(r_name),
    )


def customer_funnel(customers: DataFrame, web: DataFrame, leads: DataFrame, lines: DataFrame) -> DataFrame:
    """Lifetime sessions, leads, orders and revenue per customer, zero-filled."""
    dim = customers.select("customer_id", "customer_name", "segment", "region", "signup_date")
    return funnel_by(
        dim, "customer_id", web, leads, lines, ("website_sessions", "total_leads", "total_orders", "total_revenue")
    )


def channel_performance(channels: DataFrame, web: DataFrame, leads: DataFrame, lines: DataFrame) -> DataFrame:
    """Sessions, leads, orders and revenue per marketing channel, zero-filled."""
    dim = channels.select("channel_name", "channel_category")
    return funnel_by(dim, "channel_name", web, leads, lines)


def product_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units sold, distinct orders and revenue per product, zero-filled."""
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    return products.select("product_id", "product_name", "category").join(per_product, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", zero_money()).cast("decimal(22,2)").alias("revenue"),
    )


def top_n(df: DataFrame, n: int, order: list[F.Column], low: int = 1, high: int = 100) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` 1..n; ``n`` is clamped to [low, high].

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its n
    best rows); only those n rows are ranked in a single window.
    """
    n = max(low, min(high, int(n)))
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns)


def top_customers(funnel: DataFrame, n: int = 10) -> DataFrame:
    """Customers with the highest lifetime revenue; ties go to the lower id."""
    cols = [
        "customer_id",
        "customer_name",
        "segment",
        "region",
        "website_sessions",
        "total_leads",
        "total_orders",
        "total_revenue",
    ]
    return top_n(funnel.select(*cols), n, [F.col("total_revenue").desc(), F.col("customer_id").asc()])


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Products with the most revenue; ties go to the lower id."""
    return top_n(sales, n, [F.col("revenue").desc(), F.col("product_id").asc()], high=max(n, 1))
