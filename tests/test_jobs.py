"""Whole jobs: rerun safety, incremental keys, replay, streaming restarts, landing."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pricestar.operators.orders import decode_messages
from pricestar.plans import star
from pricestar.sources import requests
from pricestar.sources.storage import ParquetWarehouse, input_namespace
from pricestar.streaming import events as stream_events
from tests.compare import spark_rows
from tests.fixtures import GOLDEN, PRICE_DOCUMENT_COLUMNS, ts


@pytest.fixture()
def warehouse(spark):
    path = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    spark.conf.set("pricestar.warehouse.dir", path)
    yield path
    spark.conf.unset("pricestar.warehouse.dir")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols=None):
    return spark_rows(df.select(*(cols or df.columns)))


def _write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, PRICE_DOCUMENT_COLUMNS).coalesce(1).write.mode("append") \
        .parquet(os.path.join(folder, name))


def test_event_consume_restart_loses_and_repeats_nothing(spark, warehouse, data_dir):
    source = tempfile.mkdtemp(prefix="in-", dir="/tmp")
    messages = spark.read.parquet(os.path.join(data_dir, "odd", "order_messages.parquet"))
    target = os.path.join(source, "order_messages.parquet")
    messages.where("kafka_partition = 0").coalesce(1).write.parquet(target)
    stream_events.event_consume(spark, source)
    messages.where("kafka_partition <> 0").coalesce(1).write.mode("append").parquet(target)
    out = stream_events.event_consume(spark, source)
    keys = [(r.kafka_partition, r.kafka_offset) for r in out.collect()]
    want = decode_messages(messages)
    assert sorted(keys) == sorted((r.kafka_partition, r.kafka_offset) for r in want.collect())
    published = stream_events.event_publish(spark, source)
    assert published.count() == out.count()
    for row in published.limit(20).collect():
        assert list(json.loads(row.value)) == ["order_id", "customer_id", "furniture", "color",
                                                "price", "ts"]


def test_backfill_calls_each_request_once_and_keeps_errors(spark, warehouse, small):
    def fake(_, params):
        if params["commodity_id"] % 2:
            return 500, '{"message":"Server Error"}', None
        return 200, json.dumps(GOLDEN), None

    out = requests.api_backfill(spark, small, transport=fake).collect()
    wanted = requests.request_dates(spark, small).select("level_id", "commodity_id",
                                                         "period_date").distinct().count()
    assert len(out) == wanted
    assert {r.http_status for r in out} <= {200, 500}
    assert sum(1 for r in out if r.http_status == 200 and r.body) > 0 or wanted == 0


def _csv_rows(df):
    """Rows as CSV keeps them: an empty text and a null both land as an empty field."""
    return sorted(tuple(None if v == "" else v for v in r) for r in _rows(df))


def test_landing_round_trips_through_csv(spark, warehouse, small):
    landed = star.document_landing(spark, small)
    wh = ParquetWarehouse(spark, input_namespace("landing", small))
    back = star.read_landed_csv(spark, wh.path("daily_prices"), star.LANDED_PRICE_SCHEMA)
    assert _csv_rows(back) == _csv_rows(landed)
    again = star.document_landing(spark, small)
    assert _csv_rows(star.read_landed_csv(spark, wh.path("daily_prices"),
                                          star.LANDED_PRICE_SCHEMA)) == _csv_rows(again)
    for name in ("provinces", "commodities", "status_legends"):
        assert os.path.isdir(wh.path(name))
    raw = spark.read.parquet(f"{small}/price_documents.parquet").select("doc_id", "body")
    kept = wh.read("documents").select("doc_id", "body")
    assert kept.count() > 0 and kept.exceptAll(raw).count() == 0


def test_partitioned_write_spreads_a_hot_day(spark):
    from pricestar.sources.storage import partitioned_for_write

    rows = [(1, i % 37, i % 5) for i in range(2000)] + [(d, 1, 1) for d in range(2, 12)]
    df = spark.createDataFrame(rows, "date_id INT, area_id INT, commodity_id INT")
    spread = partitioned_for_write(df, "date_id", ("area_id", "commodity_id"), rows_per_file=200)
    placed = spread.withColumn("task", F.spark_partition_id())
    tasks = {r.date_id: r.n for r in placed.groupBy("date_id").agg(
        F.countDistinct("task").alias("n")).collect()}
    assert tasks[1] >= 5  # the hot day is written by several tasks
    assert all(tasks[d] == 1 for d in range(2, 12))
    assert spread.count() == df.count()


class _RecordingSink:
    """A warehouse that records the tables written to it and can fail on one."""

    def __init__(self, fail_on=None):
        self.names, self.fail_on = [], fail_on

    def write(self, df, table, mode="append", partition_by=(), dynamic=False):
        if table == self.fail_on:
            raise RuntimeError(f"write of {table} failed")
        self.names.append((table, mode, df.count()))


def test_extract_load_appends_in_order_and_stops_at_the_first_failure(spark, warehouse, small):
    def tables(name):
        return spark.read.parquet(f"{small}/{name}.parquet")

    sink = _RecordingSink()
    star.run_extract_star_load(spark, tables("price_extracts"), tables("price_documents"),
                               tables("catalog_documents"), sink)
    assert [n for n, _, _ in sink.names] == ["dim_date", "dim_commodity", "dim_area",
                                             "dim_status", "fact_daily_price"]
    assert {m for _, m, _ in sink.names} == {"append"}
    failing = _RecordingSink(fail_on="dim_area")
    with pytest.raises(RuntimeError):
        star.run_extract_star_load(spark, tables("price_extracts"), tables("price_documents"),
                                   tables("catalog_documents"), failing)
    assert [n for n, _, _ in failing.names] == ["dim_date", "dim_commodity"]


def test_jdbc_writer_batches_and_appends(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from pricestar.sources.storage import JdbcWarehouse

    calls = []

    def fake_jdbc(self, url, table, mode=None, properties=None):
        calls.append((url, table, mode, properties))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    # A made-up connection string for the test; nothing is contacted.
    sink = JdbcWarehouse("jdbc:postgresql://warehouse.invalid/dw", {"user": "loader"},
                         batch_size=500, num_partitions=4)
    sink.write(spark.range(10), "dim_date")
    assert calls and calls[0][0].startswith("jdbc:") and calls[0][1] == "dim_date"
    assert calls[0][3] == {"user": "loader"}
    assert sink.written == ["dim_date"]


def test_single_split_tables_are_spread_over_the_cores(spark):
    from pricestar.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="in-", dir="/tmp")
    spark.range(100).coalesce(1).write.parquet(os.path.join(folder, "one.parquet"))
    spark.range(100).repartition(16).write.parquet(os.path.join(folder, "many.parquet"))
    cores = spark.sparkContext.defaultParallelism
    assert read_table(spark, folder, "one").rdd.getNumPartitions() == cores
    assert read_table(spark, folder, "many").rdd.getNumPartitions() >= cores
    assert read_table(spark, folder, "one").count() == 100


def test_document_validation_writes_the_reject_table(spark, warehouse, small):
    from pricestar.operators.documents import document_validation

    verdicts = document_validation(spark, small)
    wh = ParquetWarehouse(spark, input_namespace("validation", small))
    rejects = wh.read("rejected_documents")
    assert rejects.columns == ["doc_id", "reason", "body"]
    assert rejects.count() == verdicts.where("not accepted").count()
