"""The order ledger against a count over all messages at once, whatever order they arrive in."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from collections import Counter

import pytest

from pricestar.sources.storage import ParquetWarehouse
from pricestar.streaming.events import MESSAGE_COLUMNS, kafka_options, read_topic
from pricestar.streaming.ledger import OrderLedger, load_topic
from tests.fixtures import UTC

T0 = dt.datetime(2025, 6, 1, tzinfo=UTC)


def _messages():
    """Made-up orders of three partitions over six days, with retries, late and broken messages."""
    draw, offsets, rows = random.Random(4), Counter(), []
    for i in range(240):
        sent = T0 + dt.timedelta(hours=draw.randrange(140), seconds=i)
        body = {"order_id": draw.choice([f"o{i}", f"o{i}", None]), "customer_id": i % 9, "furniture": "Desk",
                "color": "oak", "price": draw.choice([None, i + 100]),
                "ts": draw.choice([None, 1e300, *[(sent - dt.timedelta(minutes=m)).timestamp() for m in (5, 90, 150, 9000)]])}
        value = draw.choice([None, "[1]", json.dumps(body)[:20], *[json.dumps(body)] * 9])
        for again in range(draw.choice([1, 1, 2, 3])):
            rows.append([draw.randrange(3), sent + dt.timedelta(hours=again * 40), value])
    rows.sort(key=lambda r: r[1])
    for row in rows:
        offsets[row[0]] += 1
        row.insert(1, offsets[row[0]])
    return [tuple(r) for r in rows]


def _expected(rows):
    count, kept, orders = {}, set(), {"loaded": set(), "late": set(), "undated": set()}
    for part, offset, sent, value in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        own = count.setdefault((part, sent.date()), Counter())
        own["messages"] += 1
        try:
            body = json.loads(value or "")
        except ValueError:
            body = None
        if not isinstance(body, dict):
            own["undecodable"] += 1
            continue
        if body["order_id"] is not None and body["order_id"] in kept:
            own["repeated"] += 1
            continue
        kept.add(body["order_id"])
        ts = body["ts"]
        kind = "undated" if ts in (None, 1e300) else "late" if sent.timestamp() - ts > 7200 else "loaded"
        own[kind] += 1
        orders[kind].add((part, offset))
        if kind == "loaded" and body["price"] is not None:
            own["revenue"] += body["price"]
    classes = ("messages", "undecodable", "repeated", "undated", "late", "loaded")
    return {k: (*(c[x] for x in classes), c.get("revenue")) for k, c in count.items()}, orders


def _found(ledger):
    orders = {}
    for kind in ("loaded", "late", "undated"):
        rows = [(r.kafka_partition, r.kafka_offset) for r in ledger.orders(kind).collect()]
        orders[kind] = set(rows)
        assert len(rows) == len(orders[kind])
    return {(r[0], r[1]): tuple(r)[2:] for r in ledger.accounts().collect()}, orders


@pytest.mark.parametrize("arrival", ["by time", "one partition last", "newest first"])
def test_any_order_of_arrival_gives_the_same_accounts(spark, arrival):
    rows = _messages()
    key = {"by time": lambda r: r[2], "one partition last": lambda r: (r[0] == 1, r[2]),
           "newest first": lambda r: -r[2].timestamp()}[arrival]
    arriving = sorted(rows, key=key)
    folder = tempfile.mkdtemp(prefix="ledger-", dir="/tmp")
    warehouse = ParquetWarehouse(spark, "ledger", root=os.path.join(folder, "warehouse"))
    half = len(rows) // 2
    for n, (a, b) in enumerate([(0, half), (half, half + 90), (half + 90, len(rows))]):
        spark.createDataFrame(arriving[a:b], MESSAGE_COLUMNS).coalesce(1).write.parquet(f"{folder}/topic/part={n}")
        ledger = load_topic(spark, read_topic(spark, folder + "/topic/part=*"), warehouse)
    assert _found(ledger) == _expected(rows)
    # A batch that is repeated after a stop changes nothing.
    OrderLedger(warehouse).load(spark.createDataFrame(arriving[half + 90:], MESSAGE_COLUMNS), 2)
    assert _found(ledger) == _expected(rows)


def test_the_session_can_name_a_kafka_topic(spark):
    assert kafka_options(spark) is None
    spark.conf.set("pricestar.kafka.servers", "broker:9092")
    spark.conf.set("pricestar.kafka.topic", "orders")
    try:
        assert kafka_options(spark) == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "orders",
                                        "startingOffsets": "earliest"}
    finally:
        spark.conf.unset("pricestar.kafka.servers")
        spark.conf.unset("pricestar.kafka.topic")
