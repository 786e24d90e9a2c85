"""Watermarked streaming forms of the order logic against the exact batch forms."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from pricestar.operators.orders import (decode_messages, dedup_orders, late_orders,
                                        on_time_orders, window_totals)
from pricestar.streaming.events import (MESSAGE_COLUMNS, dedup_stream, late_stream, read_topic,
                                        window_totals_stream)
from tests.compare import spark_rows
from tests.fixtures import UTC

T0 = dt.datetime(2025, 6, 1, tzinfo=UTC)


def _topic_files(spark, folder):
    """Six hourly files of messages in broker order; retries land in later files."""
    rng = random.Random(17)
    batches = [[] for _ in range(6)]
    offset = 0
    for i in range(300):
        hour = rng.randrange(4)
        sent = T0 + dt.timedelta(hours=hour, minutes=rng.randrange(60))
        lag = dt.timedelta(minutes=rng.choice([5, 30, 50, 130, 200, 900]))
        body = {"order_id": f"o{i}", "customer_id": rng.randrange(20), "furniture": "Desk",
                "color": "oak", "price": rng.choice([None, rng.randrange(100, 999)]),
                "ts": (sent - lag).timestamp()}
        batches[hour].append((0, offset, sent, json.dumps(body)))
        offset += 1
        if i % 7 == 0:  # a producer retry, one or two files later
            retry_at = sent + dt.timedelta(hours=1 + i % 2)
            batches[hour + 1 + i % 2].append((1, offset, retry_at, json.dumps(body)))
            offset += 1
    for n, rows in enumerate(batches):
        rows.sort(key=lambda r: r[2])
        spark.createDataFrame(rows, MESSAGE_COLUMNS).coalesce(1).write.parquet(
            os.path.join(folder, f"hour={n}"))
    return [r for rows in batches for r in rows]


def _run_to_memory(df, name, checkpoint, mode="append"):
    q = (df.writeStream.format("memory").queryName(name).outputMode(mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return df.sparkSession.table(name)


def test_streaming_forms_match_batch_forms(spark):
    folder = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    rows = _topic_files(spark, folder)
    batch = dedup_orders(decode_messages(spark.createDataFrame(rows, MESSAGE_COLUMNS)))
    stream = read_topic(spark, folder + "/hour=*", files_per_trigger=1)
    orders = dedup_stream(decode_messages(stream))
    ck = tempfile.mkdtemp(prefix="ck-", dir="/tmp")

    got = _run_to_memory(window_totals_stream(orders), "window_totals_stream",
                         os.path.join(ck, "totals"))
    # A window is final once the watermark (latest event time seen minus the
    # delay) passes its end; later windows are still open when the input ends.
    decoded = decode_messages(spark.createDataFrame(rows, MESSAGE_COLUMNS))
    watermark = decoded.agg(F.max("event_time")).first()[0] - dt.timedelta(hours=3)
    closed = window_totals(on_time_orders(batch)).where(F.col("window_end") <= F.lit(watermark))
    assert closed.count() > 0
    assert spark_rows(got) == spark_rows(closed)
    starts = [r.window_start for r in got.collect()]
    assert len(starts) == len(set(starts))  # each window emitted once

    late = _run_to_memory(late_stream(dedup_stream(decode_messages(
        read_topic(spark, folder + "/hour=*", files_per_trigger=1)), "kafka_ts", "1 day")), "late_stream",
        os.path.join(ck, "late"))
    assert spark_rows(late) == spark_rows(late_orders(batch))
