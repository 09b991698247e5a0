"""Laws of the loads and jobs whose exact output is open: idempotence, key rules, audit order, bounds."""

import datetime as dt
import os
import re
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from funnelworks.operators import daily, dims
from funnelworks.plans import checks, loads, pipeline, reports
from funnelworks.sources import files, tables
from funnelworks.sources.feeds import FEED_SCHEMAS, Feeds
from funnelworks.sources.tables import Warehouse
from tests.conftest import data_dir


def plan_text(df) -> str:
    """The formatted physical plan, untruncated."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _wh(spark, purpose):
    return Warehouse(tables.fresh_folder(spark, purpose))


def test_backfill_twice_loads_each_row_once(spark, odd):
    wh = _wh(spark, "law-backfill")
    first = {(r.table_name, r.year): r.rows_loaded for r in loads.bronze_backfill(spark, Feeds(spark, odd), wh).collect()}
    second = {(r.table_name, r.year): r.rows_loaded for r in loads.bronze_backfill(spark, Feeds(spark, odd), wh).collect()}
    assert first == second
    stored = spark.read.parquet(wh.path("bronze", "order_lines")).count()
    assert stored == sum(v for (t, _y), v in first.items() if t == "order_lines")
    audit = tables.load_history(spark, wh).collect()
    assert len(audit) == 2 * len(first)
    ids = [r.load_id for r in audit]
    assert len(set(ids)) == len(ids) and ids == sorted(ids)
    assert all(r.operation == "overwrite" for r in audit)
    latest = {r.table_name: r.load_id for r in tables.latest_load(tables.load_history(spark, wh)).collect()}
    assert latest == {t: max(r.load_id for r in audit if r.table_name == t) for t in latest}


def test_dim_merge_rerun_changes_nothing(spark, odd):
    raw = Feeds(spark, odd).raw_customers
    merged = checks.merged_customer_dim(Feeds(spark, odd))
    again = dims.dim_insert_new(merged, raw.where(F.col("batch_no") > 1), "customer_id")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.select(*merged.columns).collect()))
    assert merged.count() == merged.select("customer_id").distinct().count()


def test_surrogate_keys_unique_ordered_and_stable(spark, small):
    merged = checks.merged_customer_dim(Feeds(spark, small))
    keyed = dims.assign_surrogate_keys(None, merged, "customer_id", key_column="customer_key", buckets=16)
    rows = keyed.collect()
    keys = [r.customer_key for r in rows]
    assert len(set(keys)) == len(keys) == merged.count() and min(keys) > 0
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_no, []).append(r.customer_key)
    batches = sorted(by_batch)
    for a, b in zip(batches, batches[1:]):
        assert max(by_batch[a]) < min(by_batch[b])
    # New customers (made up for the test) arrive in a later batch: old keys stay.
    extra = spark.createDataFrame([("CUNEW000001", 9), ("CUNEW000002", 9)], "customer_id string, batch_no int")
    rekeyed = dims.assign_surrogate_keys(keyed, extra, "customer_id", key_column="customer_key", buckets=16)
    old = {r.customer_id: r.customer_key for r in rows}
    new = {r.customer_id: r.customer_key for r in rekeyed.collect()}
    assert all(new[c] == k for c, k in old.items())
    assert min(new["CUNEW000001"], new["CUNEW000002"]) > max(keys)


def test_unknown_keys_are_listed_and_block_the_load(spark, odd):
    unresolved = checks.unresolved_order_lines(spark, odd)
    assert unresolved.count() > 0
    wh = _wh(spark, "law-star")
    violations = checks.validated_star_load(spark, Feeds(spark, odd), wh)
    assert violations.where(F.col("rule") == "fk:customer_id").count() == 3
    assert not os.path.exists(wh.path("star", "dim_customer"))


def test_append_slice_takes_lowest_keys_and_skips_empty_ranges(spark, small):
    wh = _wh(spark, "law-slice")
    target = wh.path("bronze", "slice")
    lines = Feeds(spark, small).raw_order_lines
    candidates = lines.where(F.col("date_key").between(20240101, 20241231))
    out = loads.append_slice(lines, target, 20240101, 20241231, 7)
    chosen = [r.date_key for r in out.collect()]
    assert len(chosen) == min(7, candidates.count())
    left = candidates.count() - len(chosen)
    assert left == 0 or candidates.where(F.col("date_key") < max(chosen)).count() <= len(chosen)
    assert spark.read.parquet(target).count() == len(chosen)
    empty_target = wh.path("bronze", "untouched")
    assert loads.append_slice(lines, empty_target, 30000101, 30001231, 10).count() == 0
    assert not os.path.exists(empty_target)


def _files(path):
    """Every file under a table folder (a ``file:`` URI or a path) with its modification time."""
    path = urlparse(path).path if path.startswith("file:") else path
    assert os.path.isdir(path), path
    out = {}
    for root, _dirs, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_regrain_leaves_daily_files_alone_and_prunes_months(spark):
    small = data_dir("sf0.01")
    wh = _wh(spark, "law-regrain")
    df = pipeline.partition_regrain(spark, small, wh.root)
    expected = df.count()
    daily_path, monthly_path = wh.path("bronze", "order_lines_daily"), wh.path("bronze", "order_lines_monthly")
    before = _files(daily_path)
    raw = daily.derive_event_date(Feeds(spark, small).raw_order_lines)
    loads.land_monthly(raw.where(F.col("event_date") >= F.lit(pipeline.REGRAIN_FROM)), monthly_path)
    assert _files(daily_path) == before
    plan = plan_text(loads.read_regrained(spark, daily_path, monthly_path, dt.date(2025, 12, 1)))
    assert re.search(r"PartitionFilters: \[[^\]]*event_month", plan)
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan)
    total = loads.read_regrained(spark, daily_path, monthly_path).count()
    assert total == expected


def test_csv_read_fails_on_a_value_that_does_not_parse(spark, tmp_path):
    path = str(tmp_path / "bad")
    os.makedirs(path)
    # A made-up customer row whose batch number is not a number.
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("customer_id,customer_name,segment,region,signup_date,batch_no,line_no\n")
        fh.write("CU1,Ann,SMB,Europe,2024-01-02,one,7\n")
    with pytest.raises(Exception):
        files.read_csv_typed(spark, path, FEED_SCHEMAS["raw_customers"]).collect()


def test_sketch_counts_stay_close_and_exact_when_small(spark):
    folder = data_dir("sf0.01")
    exact = reports.daily_funnel(spark, folder).select("full_date", "sessions", "leads", "orders")
    approx = reports.daily_funnel_approx(spark, folder)
    for r in exact.join(approx, "full_date").collect():
        for e, a in ((r.sessions, r.approx_sessions), (r.leads, r.approx_leads), (r.orders, r.approx_orders)):
            assert (a == e) if e < 100 else abs(a - e) <= 0.05 * e
    counts = reports.weekly_stage_counts(spark, folder)
    approx_w = reports.weekly_stage_customers_approx(spark, folder)
    keys = ["year", "week_of_year", "stage"]
    joined = counts.join(approx_w, keys, "full_outer").collect()
    for r in joined:
        e, a = r.distinct_customers, r.approx_customers
        assert e is not None and a is not None
        assert (a == e) if e < 100 else abs(a - e) <= 0.05 * e


def test_totals_reconcile_across_marts(spark, small):
    total = reports.total_revenue(spark, small).first().revenue
    assert reports.latest_running_revenue(spark, small).first().running_revenue == total
    assert reports.daily_funnel(spark, small).agg(F.sum("revenue")).first()[0] == total
    assert reports.funnel_kpis(spark, small).first().revenue == total
    by_year = reports.revenue_yoy_growth(spark, small).agg(F.sum("revenue")).first()[0]
    assert by_year == total


def test_provenance_stamp_is_the_marts_latest_load(spark, small):
    wh = _wh(spark, "law-provenance")
    stamped = pipeline.with_provenance(spark, small, wh.root).first()
    latest = tables.latest_load(tables.load_history(spark, wh)).where(F.col("table_name") == "gold_daily_funnel").first()
    assert (stamped.load_id, stamped.committed_at) == (latest.load_id, latest.committed_at)
    assert stamped.as_of_date == stamped.committed_at.date()


def test_partition_profile_counts_every_dated_row(spark, small):
    prof = pipeline.partition_profile(spark, small)
    dated = reports.derive_event_date(spark, small).where(F.col("event_date").isNotNull()).count()
    assert prof.agg(F.sum("rows")).first()[0] == dated
    assert prof.where(F.col("files") < 1).count() == 0


def test_filters_reach_the_scan_and_no_python_runs(spark, small):
    plan = plan_text(reports.order_lines_on_day(spark, small))
    assert "PushedFilters: [IsNotNull(date_key), EqualTo(date_key,20241129)]" in plan
    funnel_plan = plan_text(reports.daily_funnel(spark, small))
    assert "Python" not in funnel_plan and "ArrowEval" not in funnel_plan


def test_outage_month_is_flagged(spark):
    flagged = reports.revenue_anomaly_days(spark, data_dir("sf0.1"))
    months = {(r.measure, r.period_start) for r in flagged.where(F.col("grain") == "month").collect()}
    assert ("revenue", dt.date(2022, 6, 1)) in months and ("sessions", dt.date(2022, 6, 1)) in months


def test_forecast_beats_a_flat_average_on_held_out_months(spark):
    from funnelworks.operators import seasonal

    mart = reports._daily_revenue(spark, data_dir("sf0.1")).cache()
    end = dt.date(2025, 8, 31)
    fc = seasonal.forecast(mart, "revenue", dt.date(2019, 1, 1), end, 91)
    actual = mart.where(F.col("full_date").between(dt.date(2025, 9, 1), dt.date(2025, 11, 30)))
    j = fc.join(actual, "full_date")
    by_month = j.groupBy(F.month("full_date")).agg(F.sum("forecast").alias("f"), F.sum("revenue").alias("a")).collect()
    flat = mart.where(F.col("full_date").between(dt.date(2024, 9, 1), end)).agg(F.avg("revenue")).first()[0]
    err_model = sum(abs(float(r.f) - float(r.a)) for r in by_month)
    err_flat = sum(abs(float(flat) * 30 - float(r.a)) for r in by_month)
    assert err_model < err_flat
    assert all(abs(float(r.f) - float(r.a)) < 0.25 * float(r.a) for r in by_month)


def test_refresh_writes_only_touched_days_and_repeats_cleanly(spark, small):
    from funnelworks.operators import cleaning
    from funnelworks.operators.calendar import calendar_dim

    wh = _wh(spark, "law-refresh")
    f = Feeds(spark, small)
    cal = calendar_dim(spark)
    web, leads, lines = (cleaning.counted_web(f.raw_web_events), cleaning.counted_leads(f.raw_lead_events),
                         cleaning.counted_orders(f.raw_order_lines))
    cutoff = F.col("loaded_at") < F.lit(dt.datetime(2025, 7, 1))
    path = wh.path("gold", "mart")
    loads.write_daily_mart(daily.daily_funnel(cal, web.where(cutoff), leads.where(cutoff), lines.where(cutoff)), path)
    before = _files(path)
    new = [df.where(~cutoff) for df in (web, leads, lines)]
    touched = {r.date_key for df in new for r in df.select("date_key").distinct().collect()}
    results = []
    for _ in range(2):
        assert loads.refresh_daily_mart(spark, path, 1, cal, web, leads, lines, *new) == len(touched)
        after = _files(path)
        assert all(after.get(p) == before[p] for p in before if "refresh_no=0" in p)
        assert {r.date_key for r in spark.read.parquet(path).where("refresh_no = 1").collect()} == touched
        results.append(sorted(map(tuple, loads.read_daily_mart(spark, path).collect())))
    full = daily.daily_funnel(cal, web, leads, lines).select(*loads.MART_COLUMNS)
    assert results[0] == results[1] == sorted(map(tuple, full.collect()))


@pytest.mark.parametrize("job", ["daily_funnel", "customer_funnel", "weekly_stage_counts", "stage_events"])
def test_fact_work_never_funnels_into_one_partition(spark, small, job):
    plan = plan_text(getattr(reports, job)(spark, small))
    assert "SinglePartition" not in plan.split("\n\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_the_plain_join(spark, how):
    from funnelworks.operators.skew import hot_keys, skew_join

    # Made-up facts: one key holds most rows, some keys are null or unknown to the dimension.
    facts = spark.createDataFrame(
        [("hot", i) for i in range(3000)] + [(f"k{i % 50}", i) for i in range(500)] + [(None, 1), ("zz", 2)],
        "key string, v int",
    )
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(40)], "key string, name string")
    assert "hot" in hot_keys(facts, "key", fraction=0.2)
    got = sorted(map(tuple, skew_join(facts, dim, "key", how, fraction=0.2).collect()), key=repr)
    want = sorted(map(tuple, facts.join(dim, "key", how).collect()), key=repr)
    assert got == want


def test_resolved_keys_map_back_to_the_natural_keys(spark, odd):
    f = Feeds(spark, odd)
    keyed = checks.keyed_dimensions(f)
    resolved, unresolved = checks.resolved_order_lines(f)
    lines = f.raw_order_lines
    all_known = lines.where(F.col("customer_id").isNotNull() & F.col("channel_name").isNotNull()
                            & F.col("product_id").isNotNull())
    for _dim, natural, _s in keyed.values():
        all_known = all_known.join(_dim.select(natural), natural, "left_semi")
    assert resolved.count() == all_known.count()
    back = resolved
    for dim, natural, surrogate in keyed.values():
        back = back.join(dim.select(natural, surrogate), surrogate)
    cols = ["order_id", "date_key", "customer_id", "channel_name", "product_id", "quantity", "revenue", "order_status"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == sorted(
        map(tuple, all_known.select(*cols).collect()), key=repr)
    assert unresolved.count() > 0


def test_keys_resolve_in_one_scan_of_the_fact(spark, small):
    plan = plan_text(checks.unresolved_order_lines(spark, small))
    assert len(re.findall(r"Location: \S+ \[[^\]]*raw_order_lines", plan)) == 1


@pytest.mark.parametrize("name", """revenue_for_year revenue_on_date orders_on_date running_revenue_on_date wow_for_date
    yoy_on_date yoy_two_dates yoy_for_year yoy_two_years same_week_last_year latest_wow latest_yoy slice_star""".split())
def test_day_lookups_push_their_days_into_the_scan(spark, small, name):
    plan = plan_text(getattr(reports, name)(spark, small))
    scans = [part for part in plan.split("\n\n") if "raw_order_lines" in part and "PushedFilters" in part]
    assert scans
    for scan in scans:
        assert re.search(r"PushedFilters: .*(GreaterThanOrEqual|EqualTo)\(date_key,20", scan)
