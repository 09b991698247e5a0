"""Values that loads must carry over unchanged, and counts that copies must not raise."""

from pyspark.sql import functions as F

from funnelworks.operators import activity
from funnelworks.plans import checks, loads
from funnelworks.sources import files
from funnelworks.sources.feeds import Feeds


def test_csv_keeps_texts_that_look_like_the_null_marker(spark, tmp_path):
    rows = spark.createDataFrame([(1, "\\N"), (2, None), (3, "\\\\N"), (4, ""), (5, "\\x"), (6, "a\\b")], "id int, name string")
    files.export_csv(rows, str(tmp_path / "csv"))
    assert sorted(map(tuple, files.read_csv_typed(spark, str(tmp_path / "csv"), rows.schema).collect())) == sorted(map(tuple, rows.collect()))


def test_copies_of_a_page_view_count_once(spark):
    rows = [(20240101, "a", "09:00"), (20240101, "a", "09:00"), (20240101, "a", "09:05"), (20240101, "b", "10:00"), (20240101, "b", "10:00")]
    day = activity.session_depth(spark.createDataFrame(rows, "date_key int, session_id string, event_timestamp string")).first()
    assert (day.sessions, day.page_views, day.pages_per_session, day.single_page_share) == (2, 3, 1.5, 0.5)


def test_silver_channel_names_have_no_outer_spaces(spark, small):
    names = loads.silver_tables(spark, Feeds(spark, small))["dim_channel"]
    assert names.where(F.trim("channel_name") != F.col("channel_name")).count() == 0


def test_added_customers_change_no_key(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/raw_customers.parquet")
    # Made up for the test: one more customer of the first batch, on a line of its own.
    more = raw.limit(1).withColumns({"customer_id": F.lit("CU-added"), "batch_no": F.lit(1), "line_no": F.lit(10**9).cast("long")})
    raw.unionByName(more).write.parquet(str(tmp_path / "raw_customers.parquet"))
    before = {tuple(r) for r in checks.assign_surrogate_keys(spark, small).collect()}
    after = {tuple(r) for r in checks.assign_surrogate_keys(spark, str(tmp_path)).collect()}
    assert before < after and len(after) == len(before) + 1
    assert len({key for _, key, _ in after}) == len(after)
