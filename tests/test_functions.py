"""Column helpers against brute-force Python versions, on odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from funnelworks.functions.dates import date_from_key, iso_weekday, key_from_date, week_monday
from funnelworks.functions.text import trim_blank, trim_spaces


def _python_date(key):
    if key is None or not (10000101 <= key <= 99991231):
        return None
    try:
        return dt.date(key // 10000, key // 100 % 100, key % 100)
    except ValueError:
        return None


def test_date_keys_match_the_python_calendar(spark):
    start = dt.date(1999, 12, 25)
    keys = [int((start + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range(0, 10000, 7)]
    odd = [None, 0, -20240101, 2024011, 202401011, 20230229, 20240229, 20240230, 20241232, 20241301, 20240001,
           20240100, 19000101, 10000101, 99991231, 9991231, 2147483647, -2147483648]
    df = spark.createDataFrame([(k,) for k in keys + odd], "k int")
    got = {r.k: r.d for r in df.select("k", date_from_key(F.col("k")).alias("d")).collect()}
    for k in keys + odd:
        assert got[k] == _python_date(k), k


def test_key_weekday_and_monday_of_a_date(spark):
    days = [dt.date(2024, 12, 30), dt.date(2024, 2, 29), dt.date(2021, 1, 3), dt.date(2026, 1, 20)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select("d", key_from_date(F.col("d")).alias("k"), iso_weekday(F.col("d")).alias("w"),
                     week_monday(F.col("d")).alias("m")).collect()
    for r in rows:
        assert r.k == int(r.d.strftime("%Y%m%d"))
        assert r.w == r.d.isoweekday()
        assert r.m == r.d - dt.timedelta(days=r.d.weekday())


def test_trimming_removes_spaces_only_or_spaces_and_tabs(spark):
    values = ["  a  ", "\tb\t", " \tc\t ", "   ", "", None, " d ", "e f"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(trim_spaces(F.col("v")).alias("s"), trim_blank(F.col("v")).alias("b")).collect()
    assert [r.s for r in rows] == [None if v is None else v.strip(" ") for v in values]
    assert [r.b for r in rows] == [None if v is None else v.strip(" \t") for v in values]


def test_lead_stage_hours_ignore_daylight_saving(spark):
    from funnelworks.operators.activity import lead_stage_durations

    # A made-up lead created the day before the 2024 spring-forward switch in New York.
    rows = [("L1", 20240309, "C1", "Web", dt.datetime(2024, 3, 9, 12), "created", dt.datetime(2024, 3, 11)),
            ("L1", 20240310, "C1", "Web", dt.datetime(2024, 3, 10, 12), "qualified", dt.datetime(2024, 3, 11))]
    schema = ("lead_id string, date_key int, customer_id string, channel_name string, "
              "event_timestamp timestamp_ntz, lead_status string, loaded_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = lead_stage_durations(spark.createDataFrame(rows, schema)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.avg_hours_to_qualified == 24.0


def test_metric_names_normalise_to_three_metrics_or_unsupported(spark):
    from funnelworks.operators.metrics import normalize_metric

    # Made-up request spellings.
    cases = {
        None: "running_total", "": "running_total", "   ": "running_total", "\tRunning_Total ": "running_total",
        "running-total": "running_total", "RUNNING": "running_total", " wow": "wow", "Week_Over_Week": "wow",
        "week-over-week\t": "wow", "YoY": "yoy", "year_over_year": "yoy", "Year-Over-Year": "yoy",
        "mtd": "unsupported", "revenue": "unsupported", "yoy%": "unsupported", "week over week": "unsupported",
        "forecast": "unsupported",
    }
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r.m: r.n for r in df.select("m", normalize_metric(F.col("m")).alias("n")).collect()}
    assert got == cases
