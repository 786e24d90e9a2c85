"""Values that must not stop a job: zero prices and event times out of range."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pricestar.operators.orders import event_time


def test_an_event_time_out_of_range_is_null(spark):
    rows = spark.createDataFrame([(1.7e9,), (1.7e15,), (None,)], "ts double")
    got = rows.select(event_time(F.col("ts")).isNotNull().alias("known")).collect()
    assert [r.known for r in got] == [True, False, False]
