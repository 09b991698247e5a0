import datetime as dt

from funnelworks.operators.attribution import channel_attribution


def test_touches_are_credited_without_being_joined_to_sales(spark):
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    visits = [("c", "s1", "mail", at(1, 9)), ("c", "s2", "ads", at(1, 10)), ("c", "s3", "ads", at(5, 8)), ("c", "s4", "web", at(9, 8))]
    web = spark.createDataFrame([(*v, 20240301) for v in visits], "customer_id string, session_id string, channel_name string, event_timestamp timestamp, date_key int")
    sales = spark.createDataFrame([("c", "web", 20240305, 30), ("d", None, 20240305, 7)], "customer_id string, channel_name string, date_key int, revenue int")
    sales = sales.withColumn("revenue", sales.revenue.cast("decimal(12,2)"))
    found = channel_attribution(web, sales)
    rows = {r[0]: tuple(round(float(x), 6) for x in r[1:]) for r in found.collect()}
    assert rows == {"mail": (0, 30, 0, 10), "ads": (0, 0, 30, 20), "web": (30, 0, 0, 0), "(none)": (7, 7, 7, 7)}
    # A join would send all touches over the network once more.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
