"""Loads that are repeated or get more input, and strict JSON judging, on invented rows."""

from __future__ import annotations

import json
import tempfile

import pytest

from pricestar.operators.documents import judge_documents
from pricestar.operators.orders import judge_messages
from pricestar.sources.storage import ParquetWarehouse
from tests.fixtures import ( GOLDEN, MESSAGE_COLUMNS,
                            document_row, documents_df, ts)


@pytest.fixture()
def wh(spark):
    return ParquetWarehouse(spark, "loads", root=tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def test_only_whole_json_objects_are_documents(spark):
    text = json.dumps(GOLDEN)
    wide = text.replace('"hargaratarata": 10600', '"hargaratarata": 12345678901234567890')
    pointed = text.replace('"hargaratarata": 10600', '"hargaratarata": 10600.0')
    bodies = {1: text, 2: f" {text}\n", 3: text + " x", 4: text + text, 5: text + "]", 6: text + "}",
              7: text.replace('"', "'"), 8: text.replace("10600", "NaN"), 9: wide, 10: pointed, 11: f"[{text}]"}
    assert wide != text != pointed
    rows = judge_documents(documents_df(spark, [document_row(i, b) for i, b in bodies.items()]))
    assert {r.doc_id: r.reason for r in rows.collect()} == {
        1: None, 2: None, 9: None, 10: "bad_number", **dict.fromkeys((3, 4, 5, 6, 7, 8, 11), "malformed_json")}


def test_only_whole_json_objects_are_messages(spark):
    # An order message made up for the test.
    text = json.dumps({"order_id": "a", "customer_id": 1, "furniture": "Desk", "color": "red", "price": 700, "ts": 1.5})
    values = [text, text + "!", text + text, text.replace('"', "'"), text.replace("1.5", "NaN"),
              text.replace("700", "12345678901234567890"), text.replace("700", "700.0"), text.replace("700", "null")]
    rows = judge_messages(spark.createDataFrame([(0, i, ts(1), v) for i, v in enumerate(values)], MESSAGE_COLUMNS))
    assert [r.reason for r in sorted(rows.collect(), key=lambda r: r.kafka_offset)] == [
        None, *["malformed_json"] * 4, None, "bad_type", None]


REQUESTS = "request_id BIGINT, level_id INT, commodity_id INT, start_date DATE, end_date DATE, requested_at TIMESTAMP"
