"""Stored layers and marts: corrected feeds, one scan per check, marts equal to their queries, merged summaries."""

import datetime as dt
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelworks.operators import activity, metrics
from funnelworks.plans import checks, loads, pipeline, reports
from funnelworks.sources import tables
from funnelworks.sources.feeds import FEED_SCHEMAS, Feeds
from funnelworks.sources.tables import Warehouse
from tests.test_laws import plan_text


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_rerun_drops_a_day_that_the_corrected_feed_no_longer_has(spark):
    # Made-up events: the corrected feed loses one of its days.
    at = dt.datetime(2024, 5, 6, 10)
    rows = [(key, "CU1", "Search Ads", at, f"S{key}", None, at) for key in (20240506, 20240507, 20230101)]
    feed = spark.createDataFrame(rows, FEED_SCHEMAS["raw_web_events"])
    warehouse = Warehouse(tables.fresh_folder(spark, "corrected"))
    loads.backfill_fact(spark, feed, warehouse, "web_events")
    loads.backfill_fact(spark, feed.where("date_key <> 20240507"), warehouse, "web_events", [2024])
    stored = warehouse.read(spark, "bronze", "web_events")
    assert _rows(stored.select("date_key")) == [(20230101,), (20240506,)]


@pytest.mark.parametrize("check", [lambda spark, folder: checks.check_foreign_keys(spark, folder),
                                   lambda spark, folder: checks.star_violations(Feeds(spark, folder))])
def test_checks_read_each_fact_once(spark, small, check):
    plan = plan_text(check(spark, small))
    for fact in ("raw_web_events", "raw_lead_events", "raw_order_lines"):
        assert len(re.findall(rf"Location: \S+ \[[^\]]*{fact}", plan)) == 1


def test_stored_marts_hold_what_their_queries_return(spark, odd):
    root = tables.fresh_folder(spark, "marts")
    first = _rows(pipeline.lakehouse_refresh(spark, odd, root))
    for name in ("customer_funnel", "channel_performance", "product_sales"):
        want = getattr(reports, name)(spark, odd)
        assert _rows(Warehouse(root).read(spark, "gold", f"gold_{name}").select(*want.columns)) == _rows(want)
    assert _rows(pipeline.lakehouse_refresh(spark, odd, root)) == first


@pytest.mark.parametrize("feeds", ["odd", "empty"])
def test_the_table_report_states_what_is_stored_and_reads_only_revenue(spark, odd, tmp_path, feeds):
    if feeds == "empty":
        odd = str(tmp_path)
        for name, schema in FEED_SCHEMAS.items():
            spark.createDataFrame([], schema).write.parquet(f"{odd}/{name}.parquet")
    root = tables.fresh_folder(spark, "report")
    pipeline.lakehouse_refresh(spark, odd, root)
    report = pipeline.lakehouse_refresh(spark, odd, root)
    money = {"fact_orders": "revenue", "gold_customer_funnel": "total_revenue"}
    money |= dict.fromkeys(("gold_daily_funnel", "gold_channel_performance", "gold_product_sales"), "revenue")
    for r in report.collect():
        stored = Warehouse(root).read(spark, r.layer, r.table_name)
        revenue = stored.agg(F.sum(money[r.table_name])).first()[0] if r.table_name in money else None
        assert (r.rows, r.revenue) == (stored.count(), revenue), r
        assert (r.table_name in money) == bool({"revenue", "total_revenue"} & {*stored.columns})
    assert report.count() == 25
    scans = re.findall(r"Location: \S+ \[[^\]]*/(\w+)\]", plan_text(report))
    assert sorted(scans) == sorted(["fact_orders"] * 3 + [name for name in money if name != "fact_orders"])


def test_summaries_merge_into_longer_periods(spark):
    # Made-up leads: created through 2024, qualified after known hours; every tenth lead goes backwards.
    rng = np.random.default_rng(5)
    rows, hours = [], []
    for i in range(4000):
        created, h = dt.datetime(2024, 1, 1) + dt.timedelta(hours=2 * i), float(rng.integers(1, 5000)) * (-1 if i % 10 == 0 else 1)
        hours += [h] if h > 0 else []
        rows += [(f"L{i}", "created", created), (f"L{i}", "qualified", created + dt.timedelta(hours=h))]
    leads = spark.createDataFrame(rows, "lead_id string, lead_status string, event_timestamp timestamp_ntz")
    weekly = activity.duration_summaries(leads.union(leads.limit(500)))
    got = activity.duration_quantiles(weekly, ["year"]).collect()
    assert [(r.year, r.step, r.leads) for r in got] == [(2024, "created_to_qualified", len(hours))]
    for q, value in ((0.5, got[0].median_hours), (0.9, got[0].p90_hours)):
        assert np.mean(np.array(hours) < value) <= q + 0.03 and np.mean(np.array(hours) <= value) >= q - 0.03


def test_period_totals_add_up(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    mart = spark.createDataFrame([(d, i, 1, 2, Decimal(i)) for i, d in enumerate(days)],
                                 "full_date date, sessions long, leads long, orders long, revenue decimal(22,2)")
    asked = {1: (days[2], days[4]), 2: (days[5], days[5] + dt.timedelta(days=90)), 3: (dt.date(2020, 1, 1), dt.date(2020, 2, 1)),
             4: (days[4], days[2]), 5: (dt.date(2020, 1, 1), dt.date(2030, 1, 1))}
    periods = spark.createDataFrame([(k, *v) for k, v in asked.items()], "id int, from_date date, to_date date")
    got = {r.id: (r.days, r.sessions, r.orders, r.revenue) for r in metrics.period_totals(mart, periods, "id").collect()}
    none = (0, None, None, None)
    assert got == {1: (3, 9, 6, 9), 2: (5, 35, 10, 35), 3: none, 4: none, 5: (10, 45, 20, 45)}
    assert {r.days for r in metrics.period_totals(mart.where(F.lit(False)), periods, "id").collect()} == {0}
