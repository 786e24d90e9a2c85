"""Jobs of a cluster session that names a checkpoint folder but no warehouse, on invented rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from pricestar import session
from pricestar.cli import available
from tests.fixtures import (CATALOG_COLUMNS, EXTRACT_COLUMNS, GOLDEN, MESSAGE_COLUMNS, PRICE_DOCUMENT_COLUMNS,
                            commodities_body, document_row, provinces_body, ts)

REQUEST_COLUMNS = ("request_id BIGINT, level_id INT, commodity_id INT, start_date DATE, end_date DATE, "
                   "requested_at TIMESTAMP")


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """A folder with the five raw tables."""
    folder = str(tmp_path_factory.mktemp("raw"))
    order = {"customer_id": 1, "furniture": "chair", "color": "red", "price": 100}
    # When orders arrived and happened: the second is seven hours late, the third closes the first one's window.
    times = ((ts(4, 10), ts(4, 9)), (ts(4, 10), ts(4, 3)), (ts(4, 17), ts(4, 17)))
    tables = {
        "price_documents": ([document_row(1, GOLDEN), document_row(2, "{}")], PRICE_DOCUMENT_COLUMNS),
        "price_requests": ([(1, 3, 7, dt.date(2024, 3, 4), dt.date(2024, 3, 5), ts(3))], REQUEST_COLUMNS),
        "price_extracts": ([(1, 2, "2024-03-03,1,7,9000,10.000,-10.0,green", ts(4))], EXTRACT_COLUMNS),
        "catalog_documents": ([
            (1, "provinces", ts(1), 200, provinces_body([(1, "Aceh", "y"), (2, "Bali", "n"), (3, "Riau", "y")])),
            (2, "commodities", ts(1), 200, commodities_body([(7, "Rice", "Grain")]))], CATALOG_COLUMNS),
        "order_messages": ([(0, n, arrived, json.dumps(order | {"order_id": f"o{n}", "ts": happened.timestamp()}))
                            for n, (arrived, happened) in enumerate(times)], MESSAGE_COLUMNS),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def shared(spark, tmp_path, monkeypatch):
    """The checkpoint folder of a session that runs on a cluster and leaves the warehouse at its default."""
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(session, "_get", lambda _, key: settings.get(key))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    return tmp_path


def test_local_sessions_use_the_checkpoint_folder_too(spark, shared, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "local[4]")
    assert session.warehouse_root(spark) == str(shared / "warehouse")


def test_late_orders_are_kept_when_the_stream_resumes(spark, raw, shared):
    first, again = (available()["late_order_quarantine"](spark, raw).collect() for _ in range(2))
    assert len(first) == 1 and again == first


def test_late_orders_are_kept_when_the_stream_resumes_from_another_folder(spark, raw, shared, monkeypatch):
    late_orders = available()["late_order_quarantine"]
    first = late_orders(spark, raw).collect()
    monkeypatch.chdir(raw)
    again = late_orders(spark, raw)
    assert len(first) == 1 and again.collect() == first
    assert all(str(shared) in file for file in again.inputFiles())
