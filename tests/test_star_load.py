"""The star load on clean feeds writes keyed dimensions and facts; on dirty feeds it writes nothing.

All feed rows below are made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelworks.operators import dims
from funnelworks.plans import checks
from funnelworks.sources import tables
from funnelworks.sources.feeds import FEED_SCHEMAS, Feeds
from funnelworks.sources.tables import Warehouse

T = dt.datetime(2024, 3, 2, 9, 30)
L = dt.datetime(2024, 3, 3, 2, 15)

CLEAN = {
    "raw_channels": [("Search Ads", "Paid", 1, 1), ("Newsletter", "Owned", 1, 2)],
    "raw_customers": [
        ("CU1", "Åsa Berg", "SMB", "Europe", dt.date(2023, 5, 1), 1, 1),
        ("CU2", "Ken Ito", "Consumer", "Asia Pacific", dt.date(2023, 6, 1), 1, 2),
        ("CU1", "ÅSA BERG", "SMB", "Europe", dt.date(2023, 5, 1), 2, 3),
    ],
    "raw_products": [("P1", "Desk", "Office", Decimal("120.00"), 1, 1), ("P2", "Lamp", "Home", Decimal("30.50"), 1, 2)],
    "raw_web_events": [
        (20240302, "CU1", "Search Ads", T, "S1", "/home", L),
        (20240302, "CU2", "Newsletter", T, "S2", None, L),
    ],
    "raw_lead_events": [("LD1", 20240302, "CU1", "Search Ads", T, "created", L)],
    "raw_order_lines": [
        ("O1", 20240302, "CU1", "Search Ads", "P1", 1, Decimal("120.00"), Decimal("120.00"), "completed", L),
        ("O1", 20240302, "CU1", "Search Ads", "P2", 2, Decimal("30.50"), Decimal("61.00"), "completed", L),
    ],
}


def _write_feeds(spark, folder, rows_by_feed):
    for name, rows in rows_by_feed.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_clean_feeds_load_a_keyed_star(spark, tmp_path):
    source = str(tmp_path / "feeds")
    _write_feeds(spark, source, CLEAN)
    wh = Warehouse(tables.fresh_folder(spark, "star-test"))
    violations = checks.validated_star_load(spark, Feeds(spark, source), wh)
    assert violations.count() == 0
    customers = wh.read(spark, "star", "dim_customer")
    assert customers.count() == 2
    assert customers.where(F.col("customer_id") == "CU1").first().customer_name == "Åsa Berg"
    orders = wh.read(spark, "star", "fact_orders")
    assert orders.count() == 2
    assert set(orders.columns) >= {"customer_key", "channel_key", "product_key"}
    assert "customer_id" not in orders.columns
    keyed = orders.join(customers, "customer_key").select("customer_id").distinct().collect()
    assert [r.customer_id for r in keyed] == ["CU1"]
    web = wh.read(spark, "star", "fact_web_events")
    assert web.count() == 2 and web.where(F.col("customer_key").isNull()).count() == 0


def test_one_unknown_customer_blocks_every_write(spark, tmp_path):
    source = str(tmp_path / "feeds")
    dirty = dict(CLEAN)
    dirty["raw_web_events"] = CLEAN["raw_web_events"] + [(20240302, "CU9", "Search Ads", T, "S3", "/x", L)]
    _write_feeds(spark, source, dirty)
    wh = Warehouse(tables.fresh_folder(spark, "star-test"))
    found = {(r.table_name, r.rule): r.violations for r in checks.validated_star_load(spark, Feeds(spark, source), wh).collect()}
    assert found == {("raw_web_events", "fk:customer_id"): 1}
    assert not os.path.exists(wh.path("star", "dim_customer"))


def test_unknown_keys_are_listed_and_fail_the_load(spark, tmp_path):
    source = str(tmp_path / "feeds")
    line = ("O2", 20240302, "CU9", "Search Ads", "P1", 1, Decimal("5.00"), Decimal("5.00"), "completed", L)
    missing = ("O3", 20240302, None, "Search Ads", "P1", 1, Decimal("5.00"), Decimal("5.00"), "completed", L)
    _write_feeds(spark, source, CLEAN | {"raw_order_lines": [*CLEAN["raw_order_lines"], line, line, missing]})
    wh = Warehouse(tables.fresh_folder(spark, "star-test"))
    assert checks.resolve_fact_keys(spark, source, wh.root).count() == 2
    with pytest.raises(dims.UnresolvedKeysError, match="2 rows of order_lines"):
        checks.resolve_fact_keys(spark, source, wh.root, fail_on_unknown=True)
    assert [r.order_id for r in wh.read(spark, "star", "rejected_order_lines").collect()] == ["O2", "O2"]
