"""The order topic as a stream.

* :func:`consume` decodes the topic with the fixed message schema and stores the
  events by UTC event date, and messages that are not JSON objects in a quarantine
  folder.  Both belong to one file sink, so each message is parsed once and a restart
  loses and repeats none.
* :func:`publish` encodes stored events back into topic messages and writes them
  to Kafka when the connector and options are given, else to a file topic.
* :func:`dedup_stream`, :func:`late_stream` and :func:`window_totals_stream` are
  the watermarked streaming forms of the batch logic in
  :mod:`pricestar.operators.orders`.

The source is Kafka when ``kafka.bootstrap.servers`` is given; otherwise a
folder of Parquet files shaped like the broker's records (partition, offset,
timestamp, value), which is how the topic is replayed offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.timeparts import utc_day
from pricestar.operators.orders import (EVENT_COLUMNS, LATE_AFTER_SECONDS, decode_all_messages,
                                        decode_messages, encode_events, lateness_seconds)
from pricestar.session import stream_checkpoint
from pricestar.sources.storage import ParquetWarehouse, input_namespace
from pricestar.sources.tables import stream_table

MESSAGE_COLUMNS = "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, value STRING"
# Watermark delays: orders are sent up to an hour after they happen and counted
# as on time up to two hours, so windows are final three hours after they end.
EVENT_WATERMARK = "3 hours"


def read_topic(spark: SparkSession, path: str | None = None, kafka: dict | None = None,
               files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream with the broker's record columns."""
    if kafka:
        raw = spark.readStream.format("kafka").options(**kafka).load()
        return raw.select(F.col("partition").cast("int").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("kafka_ts"),
                          F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(MESSAGE_COLUMNS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def kafka_options(spark: SparkSession, topic_option: str = "subscribe") -> dict | None:
    """Broker options from the session, or none if it names no broker.

    ``pricestar.kafka.servers`` and ``pricestar.kafka.topic`` name the topic that is read;
    ``pricestar.kafka.output.topic`` the one that is written.
    """
    servers = spark.conf.get("pricestar.kafka.servers", None)
    if not servers:
        return None
    if topic_option == "topic":
        return {"kafka.bootstrap.servers": servers, "topic": spark.conf.get("pricestar.kafka.output.topic")}
    return {"kafka.bootstrap.servers": servers, topic_option: spark.conf.get("pricestar.kafka.topic"),
            "startingOffsets": "earliest"}


def read_topic_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The session's Kafka topic, or the ``order_messages`` table of an input folder replayed as one."""
    if options := kafka_options(spark):
        return read_topic(spark, kafka=options)
    return stream_table(spark, input_dir, "order_messages", MESSAGE_COLUMNS)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def consume(topic: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start the stream that decodes each message once and stores it; returns the streaming query.

    Events go to ``decoded=true``, by UTC event date; messages that are not JSON objects go to the
    quarantine folder ``decoded=false`` with their text.
    """
    rows = decode_all_messages(topic).withColumn("event_date", utc_day(F.col("event_time")))
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (rows.writeStream.format("parquet").partitionBy("decoded", "event_date")
            .option("checkpointLocation", checkpoint).trigger(**trigger).start(path))


def event_consume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Consume the order topic restartably; return the stored decoded events."""
    wh = ParquetWarehouse(spark, input_namespace("events", input_dir))
    path = wh.path("topic_messages")
    _run(consume(read_topic_table(spark, input_dir), path, stream_checkpoint(spark, "event_consume", path)))
    return wh.read("topic_messages").where("decoded = 'true'").select(*EVENT_COLUMNS)


def publish(spark: SparkSession, events: DataFrame, checkpoint: str, path: str | None = None,
            kafka: dict | None = None, available_now: bool = True):
    """Publish encoded events without a message key; the checkpoint prevents repeats."""
    messages = encode_events(events)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    if kafka:
        out = messages.select(F.col("value").cast("binary").alias("value"))
        writer = out.writeStream.format("kafka").options(**kafka)
        return (writer.option("checkpointLocation", checkpoint).trigger(**trigger).start())
    return (messages.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**trigger).start(path))


def event_publish(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the consumed events into topic messages and publish them."""
    stored = event_consume(spark, input_dir)
    wh = ParquetWarehouse(spark, input_namespace("events", input_dir))
    schema = stored.schema.add("decoded", "string")
    events = spark.readStream.schema(schema).parquet(wh.path("topic_messages")).where("decoded = 'true'").drop("decoded")
    checkpoint = stream_checkpoint(spark, "event_publish", wh.path("published"))
    kafka = kafka_options(spark, "topic") if spark.conf.get("pricestar.kafka.output.topic", None) else None
    _run(publish(spark, events, checkpoint, path=wh.path("published"), kafka=kafka))
    if kafka:
        return encode_events(stored)
    return wh.read("published").select("kafka_partition", "kafka_offset", "value")


def dedup_stream(events: DataFrame, clock: str = "event_time", delay: str = EVENT_WATERMARK) -> DataFrame:
    """Drop producer retries within the watermark of ``clock``; keeps the first arrival.

    Rows older than the watermark are dropped, so late orders need the broker's clock.

    Messages without an order id are all kept.
    """
    watermarked = events.withWatermark(clock, delay)
    keyed = watermarked.where(F.col("order_id").isNotNull()).dropDuplicatesWithinWatermark(
        ["order_id"])
    return keyed.unionByName(watermarked.where(F.col("order_id").isNull()))


def late_stream(orders: DataFrame) -> DataFrame:
    """Late orders as the stream runs (a stateless filter)."""
    out = orders.where(F.col("event_time").isNotNull()).withColumn(
        "lateness_seconds", lateness_seconds())
    return out.where(F.col("lateness_seconds") > LATE_AFTER_SECONDS).select(
        "kafka_partition", "kafka_offset", "order_id", "event_time", "kafka_ts",
        "lateness_seconds")


def window_totals_stream(orders: DataFrame) -> DataFrame:
    """Hourly totals of on-time orders, each window emitted once when final.

    ``orders`` comes from :func:`dedup_stream`, which defines the event-time
    watermark of ``EVENT_WATERMARK``.  The watermark bounds the window state and
    append mode emits a window only after the watermark passes its end.
    """
    on_time = orders.where(F.col("event_time").isNotNull()
                           & (lateness_seconds() <= LATE_AFTER_SECONDS))
    agg = (on_time.groupBy(F.window("event_time", "1 hour"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum(F.col("price").cast("bigint")).alias("revenue"),
                F.avg("price").alias("mean_price")))
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "orders", "revenue", "mean_price")


def order_window_totals_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hourly on-time order totals from the topic stream, each window written once.

    The event-time watermark (``EVENT_WATERMARK``) bounds the dedup and window
    state; a window is appended to the output table when the watermark passes
    its end, so windows of the last hours of the topic stay open.
    """
    wh = ParquetWarehouse(spark, input_namespace("events", input_dir))
    orders = dedup_stream(decode_messages(read_topic_table(spark, input_dir)))
    sink = wh.path("order_window_totals")
    q = (window_totals_stream(orders).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", stream_checkpoint(spark, "order_window_totals", sink))
         .trigger(availableNow=True).start(sink))
    _run(q)
    return wh.read("order_window_totals")
