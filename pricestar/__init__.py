"""Spark jobs for a daily food-price warehouse and a furniture order event stream.

The package turns raw price-API documents, catalog fetches and landed CSV extracts
into a star schema (date, area, commodity and alert-status dimensions around a
daily price fact), checks it, loads it repeatably, and analyses the price series.
It also decodes, validates, deduplicates and aggregates a JSON order topic, in
batch and with Structured Streaming.

Every transform takes and returns DataFrames; only ``sources`` and ``plans`` read
or write storage.  Query functions named after the tables they return take
``(spark, input_dir)``, where ``input_dir`` holds one Parquet file per raw table.
"""

__version__ = "0.1.0"
