"""The order topic: validation, decoding round trips, dedup, sessions and sketches."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from pricestar.operators.orders import (decode_messages, dedup_orders, encode_events,
                                        hourly_customers, judge_messages, on_time_orders,
                                        sessions)
from tests.fixtures import MESSAGE_COLUMNS, UTC

T0 = dt.datetime(2025, 6, 1, tzinfo=UTC)


def _msg(partition, offset, minutes, value):
    text = value if (value is None or isinstance(value, str)) else json.dumps(value)
    return (partition, offset, T0 + dt.timedelta(minutes=minutes), text)


def _order(order_id, customer, minutes_ago_sent=10, price=100, ts_minutes=0, **extra):
    body = {"order_id": order_id, "customer_id": customer, "furniture": "Chair",
            "color": "black", "price": price,
            "ts": (T0 + dt.timedelta(minutes=ts_minutes)).timestamp()}
    body.update(extra)
    return body


def test_message_reasons(spark):
    rows = [
        _msg(0, 0, 0, _order("a", 1)),
        _msg(0, 1, 0, None),
        _msg(0, 2, 0, '{"order_id": "b", "customer_id": 1'),  # truncated, made up for the test
        _msg(0, 3, 0, {k: v for k, v in _order("c", 1).items() if k != "color"}),
        _msg(0, 4, 0, _order("d", 1, price="100")),
        _msg(0, 5, 0, _order("e", 1, price=100.0)),
        _msg(0, 6, 0, _order("f", None, color=None)),
        _msg(0, 7, 0, "[1, 2]"),
        _msg(0, 8, 0, _order("g", 1, ts=1748736000)),
    ]
    df = spark.createDataFrame(rows, MESSAGE_COLUMNS)
    got = {r.kafka_offset: (r.valid, r.reason) for r in judge_messages(df).collect()}
    assert got == {0: (True, None), 1: (False, "null_value"), 2: (False, "malformed_json"),
                   3: (False, "missing_field"), 4: (False, "bad_type"), 5: (False, "bad_type"),
                   6: (True, None), 7: (False, "malformed_json"), 8: (True, None)}


def test_encode_then_decode_gives_the_same_fields(spark):
    rows = [
        _msg(0, 0, 0, _order("a", 1, ts_minutes=0)),
        _msg(0, 1, 0, {"order_id": "b", "customer_id": None, "furniture": " Sofa ",
                       "color": "gün \"x\"", "price": None, "ts": 1748736000.123456}),
        _msg(1, 0, 0, {"order_id": None, "customer_id": 3, "furniture": None, "color": None,
                       "price": 5, "ts": None}),
    ]
    decoded = decode_messages(spark.createDataFrame(rows, MESSAGE_COLUMNS))
    again = decode_messages(encode_events(decoded).withColumn("kafka_ts", F.lit(T0))
                            .select("kafka_partition", "kafka_offset", "kafka_ts", "value"))
    fields = ["kafka_partition", "kafka_offset", "order_id", "customer_id", "furniture", "color",
              "price", "ts", "event_time"]
    first = sorted(tuple(r) for r in decoded.select(*fields).collect())
    second = sorted(tuple(r) for r in again.select(*fields).collect())
    assert first == second
    values = [json.loads(r.value) for r in encode_events(decoded).collect()]
    assert all(list(v) == ["order_id", "customer_id", "furniture", "color", "price", "ts"]
               for v in values)


def test_dedup_keeps_the_earliest_message(spark):
    rows = [_msg(1, 5, 3, _order("a", 1, price=1)), _msg(0, 9, 1, _order("a", 1, price=2)),
            _msg(2, 0, 1, _order("a", 1, price=3)), _msg(0, 1, 2, _order(None, 1)),
            _msg(0, 2, 2, _order(None, 1))]
    orders = dedup_orders(decode_messages(spark.createDataFrame(rows, MESSAGE_COLUMNS)))
    got = sorted((r.kafka_partition, r.kafka_offset, r.price) for r in orders.collect())
    assert got == [(0, 1, 100), (0, 2, 100), (0, 9, 2)]


def _brute_sessions(events, gap=1800):
    """Sessions by walking each customer's orders in time order."""
    by_customer = {}
    for c, t, p in sorted(events, key=lambda e: (e[0], e[1])):
        by_customer.setdefault(c, []).append((t, p))
    out = []
    for c, items in by_customer.items():
        start = last = rev = None
        n = 0
        for t, p in items:
            if last is not None and (t - last).total_seconds() > gap:
                out.append((c, start, last, n, rev))
                start = None
            if start is None:
                start, n, rev = t, 0, None
            n += 1
            if p is not None:
                rev = (rev or 0) + p
            last = t
        out.append((c, start, last, n, rev))
    return out


def _naive(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def test_sessions_match_brute_force_across_midnight(spark):
    rng = random.Random(3)
    rows, events = [], []
    for i in range(400):
        customer = 1 if i % 3 else rng.randint(2, 6)  # customer 1 is hot
        minutes = rng.randint(0, 3 * 24 * 60)
        price = rng.choice([None, rng.randint(100, 1000)])
        body = _order(f"o{i}", customer, price=price, ts_minutes=minutes)
        rows.append(_msg(0, i, minutes + 5, body))
        events.append((customer, T0 + dt.timedelta(minutes=minutes), price))
    orders = on_time_orders(dedup_orders(decode_messages(
        spark.createDataFrame(rows, MESSAGE_COLUMNS))))
    got = sorted((r.customer_id, _naive(r.session_start), _naive(r.session_end), r.orders,
                  r.revenue) for r in sessions(orders).collect())
    want = sorted((c, _naive(s), _naive(e), n, r) for c, s, e, n, r in _brute_sessions(events))
    assert got == want


def test_approximate_distinct_customers_within_ten_percent(spark):
    rows = []
    rng = random.Random(5)
    for i in range(3000):
        rows.append(_msg(0, i, 10, _order(f"o{i}", rng.randint(1, 2000), ts_minutes=0)))
    orders = on_time_orders(dedup_orders(decode_messages(
        spark.createDataFrame(rows, MESSAGE_COLUMNS))))
    exact = orders.select("customer_id").distinct().count()
    got = hourly_customers(orders).collect()
    assert len(got) == 1 and got[0].orders == 3000
    assert abs(got[0].customers_approx - exact) <= 0.1 * exact


def test_offset_gaps_match_brute_force_across_buckets(spark):
    from pricestar.operators.orders import offset_gaps

    rng = random.Random(23)
    present = {p: sorted(rng.sample(range(400), 300)) for p in range(3)}
    rows = [(p, o, T0, "{}") for p, offs in present.items() for o in offs]
    rows += rows[:20]  # repeated copies count once
    got = sorted(tuple(r) for r in offset_gaps(
        spark.createDataFrame(rows, MESSAGE_COLUMNS), bucket=50).collect())
    want = []
    for p, offs in present.items():
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.append((p, a + 1, b - 1, b - a - 1))
    assert got == sorted(want)
