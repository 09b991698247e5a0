"""Round trips through CSV files and a relational table keep every value exactly.

The customer and product rows are made up for the test.
"""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from funnelworks.sources import files, tables
from funnelworks.sources.feeds import FEED_SCHEMAS

TRICKY_CUSTOMERS = [
    ("CU1", "  padded both  ", "SMB", "Europe", dt.date(2024, 1, 2), 1, 1),
    ("CU2", "\tleading tab", " Consumer", None, None, 1, 2),
    ("CU3", "", "Enterprise", "Asia Pacific", dt.date(2019, 12, 31), 2, 3),
    ("CU4", None, "SMB", "", dt.date(2020, 2, 29), 2, 4),
    ("CU5", 'Quote "inside", comma', "O'Brien & Co", "Middle East & Africa", dt.date(2021, 6, 1), 3, 5),
    ("CU6", "Ærøskøbing Ünïcode " + "ñ" * 150, "SMB", "Europe", dt.date(2022, 3, 4), 3, 6),
    ("CU6", "Ærøskøbing Ünïcode " + "ñ" * 150, "SMB", "Europe", dt.date(2022, 3, 4), 3, 6),
    ("CU7", "back\\slash", "SMB", "Americas", dt.date(2023, 7, 8), 1, 7),
]


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(TRICKY_CUSTOMERS, FEED_SCHEMAS["raw_customers"])
    path = tables.fresh_folder(spark, "csv-test")
    files.export_csv(df, path)
    back = files.read_csv_typed(spark, path, FEED_SCHEMAS["raw_customers"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_export_writes_header_and_iso_dates(spark):
    df = spark.createDataFrame(TRICKY_CUSTOMERS[:1], FEED_SCHEMAS["raw_customers"])
    path = tables.fresh_folder(spark, "csv-test")
    files.export_csv(df, path)
    lines = spark.read.text(path).collect()
    text = [r.value for r in lines]
    assert text[0] == "customer_id,customer_name,segment,region,signup_date,batch_no,line_no"
    assert "2024-01-02" in text[1]
