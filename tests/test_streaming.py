"""Streaming jobs over made-up landing files: restart without loss or duplicates, late rows counted.

Every feed row below is made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal
from urllib.parse import urlparse

from funnelworks.sources import tables
from funnelworks.sources.feeds import FEED_SCHEMAS
from funnelworks.streaming import funnel


def _local(uri: str) -> str:
    return urlparse(uri).path if uri.startswith("file:") else uri


def _land(spark, rows, schema, folder, name, mtime):
    """Write one landing file and give it a modification time, as a loader would."""
    staging = os.path.join(folder + "-staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name + ".parquet")
    os.replace(os.path.join(staging, part), target)
    os.utime(target, (mtime, mtime))


T = dt.datetime(2024, 5, 6, 10, 0)


def web(day, customer, session, loaded):
    return (int(day.strftime("%Y%m%d")), customer, "Search Ads", dt.datetime.combine(day, T.time()), session, "/p",
            loaded)


def test_stream_funnel_counts_late_rows_once(spark):
    root = _local(tables.fresh_folder(spark, "funnel-test"))
    feeds = {n: os.path.join(root, "landing", n) for n in ("raw_web_events", "raw_lead_events", "raw_order_lines")}
    inc, ckpt = os.path.join(root, "increments"), os.path.join(root, "checkpoint")
    d1, d2 = dt.date(2024, 5, 6), dt.date(2024, 5, 7)
    l1, l2 = dt.datetime(2024, 5, 8, 2), dt.datetime(2025, 1, 30, 2)
    _land(spark, [web(d1, "CU1", "S1", l1), web(d1, "CU1", "S1", l1), web(d2, "CU2", "S2", l1)],
          FEED_SCHEMAS["raw_web_events"], feeds["raw_web_events"], "w1", 1_700_000_000)
    _land(spark, [("L1", 20240506, "CU1", "Search Ads", T, "created", l1)],
          FEED_SCHEMAS["raw_lead_events"], feeds["raw_lead_events"], "l1", 1_700_000_000)
    line = ("O1", 20240506, "CU1", "Search Ads", "P1", 1, Decimal("10.00"), Decimal("10.00"), "completed", l1)
    _land(spark, [line, line], FEED_SCHEMAS["raw_order_lines"], feeds["raw_order_lines"], "o1", 1_700_000_000)

    def run():
        streams = [funnel.read_feed_stream(spark, FEED_SCHEMAS[n], p, files_per_batch=1) for n, p in feeds.items()]
        q = funnel.start_daily_funnel(spark, *streams, inc, ckpt)
        q.awaitTermination()
        assert q.exception() is None

    run()
    # Late rows for the first day: a repeated session (not new) and a new session and order line.
    # The streams have moved on by more than half a year when they land.
    _land(spark, [web(dt.date(2025, 1, 29), "CU1", "S7", l2)],
          FEED_SCHEMAS["raw_web_events"], feeds["raw_web_events"], "w1b", 1_700_000_050)
    run()
    _land(spark, [web(d1, "CU1", "S1", l2), web(d1, "CU3", "S9", l2)],
          FEED_SCHEMAS["raw_web_events"], feeds["raw_web_events"], "w2", 1_700_000_100)
    _land(spark, [("O2", 20240506, "CU3", "Search Ads", "P1", 2, Decimal("5.00"), Decimal("10.00"), "refunded", l2)],
          FEED_SCHEMAS["raw_order_lines"], feeds["raw_order_lines"], "o2", 1_700_000_100)
    run()
    run()
    got = {r.date_key: (r.sessions, r.leads, r.orders, r.revenue)
           for r in funnel.daily_funnel_from_increments(spark, inc).collect()}
    assert got == {20240506: (2, 1, 2, Decimal("30.00")), 20240507: (1, 0, 0, Decimal("0.00")),
                   20250129: (1, 0, 0, Decimal("0.00"))}
