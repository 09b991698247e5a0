"""funnelworks: sales-funnel and revenue analytics on Spark.

The package turns raw web, lead and order feeds into a cleaned star schema,
a zero-filled daily funnel mart and the period-over-period revenue metrics
built from it. Every operator is a plain function from DataFrames to a
DataFrame, so Catalyst sees one declarative plan per question:

* ``functions``  column expressions (date keys, ISO weeks, trimming, ratios)
* ``sources``    feed schemas and readers, CSV / JDBC / Parquet table I/O, audit log
* ``operators``  cleaning, quality checks, dimensions, marts, trends, funnel stages
* ``plans``      end-to-end jobs: reports over the feeds and the layer loads
* ``streaming``  Structured Streaming ingest and a continuously updated daily funnel

Importing the package starts no Spark session.
"""

__version__ = "0.1.0"
