from pyspark.sql import functions as F

from funnelworks.operators.skew import hot_keys, hot_keys_of


def _actions(df, monkeypatch):
    """The plans that are run from now on to bring rows or counts to the driver."""
    seen = []
    for name in ("collect", "count"):
        run = getattr(type(df), name)
        monkeypatch.setattr(type(df), name, lambda self, run=run: seen.append(self._jdf.queryExecution().optimizedPlan().toString()) or run(self))
    return seen


def test_hot_values_of_each_key_hold_their_share_of_all_rows(spark):
    """Made-up rows: a customer with 30%, one with 0.5%, no customer in half of them; two even days; a date that is always missing."""
    customer = F.when(F.col("id") < 300, "CU1").when(F.col("id") < 305, "CU2").when(F.col("id") < 500, F.col("id").cast("string"))
    rows = spark.range(1000).select("id", customer.alias("customer"), (F.col("id") % 2).alias("day"), F.lit(None).cast("date").alias("none"))
    found = hot_keys_of(rows, ["customer", "day", "none"], fraction=1.0)
    assert {k: sorted(v) for k, v in found.items()} == {"customer": ["CU1"], "day": [0, 1], "none": []}
    assert hot_keys(rows, "customer", fraction=1.0) == ["CU1"]
    assert hot_keys_of(rows.limit(0), ["customer", "day"]) == {"customer": [], "day": []}
    few = rows.where("id >= 400 and id < 500").union(rows.where("id >= 300 and id < 350")).select("customer")
    assert len(hot_keys(few, "customer", fraction=1.0)) == 146
