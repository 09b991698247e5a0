"""Structured Streaming jobs: landed-file ingest into bronze and a continuously updated daily funnel."""
