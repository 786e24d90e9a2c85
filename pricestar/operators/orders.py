"""The furniture order topic: decode, validate, deduplicate and aggregate.

Messages are UTF-8 JSON objects with six fields.  They are parsed once with a
fixed schema whose fields are VARIANT, so a field's JSON type is known without a
second parse: text must be a JSON string, ids and prices JSON integers, ``ts`` a
JSON number.  The batch functions here give the exact results; the
``pricestar.streaming`` module runs the same logic incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestar.functions.json_values import (STRICT_JSON, is_json_integer, is_single_json_value,
                                            json_int)
from pricestar.functions.timeparts import utc_hour
from pricestar.sources.tables import read_table

MESSAGE_SCHEMA = ("order_id VARIANT, customer_id VARIANT, furniture VARIANT, color VARIANT, "
                  "price VARIANT, ts VARIANT, _corrupt_record STRING")
FIELDS = ("order_id", "customer_id", "furniture", "color", "price", "ts")
TEXT_FIELDS = ("order_id", "furniture", "color")
INT_FIELDS = ("customer_id", "price")
SOURCE = ("kafka_partition", "kafka_offset", "kafka_ts")
EVENT_COLUMNS = SOURCE + FIELDS + ("event_time",)

LATE_AFTER_SECONDS = 7200
SESSION_GAP_SECONDS = 1800
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_text(v: Column) -> Column:
    return _type(v) == "STRING"


def _is_number(v: Column) -> Column:
    return _type(v).isin(*_NUMBER_TYPES) | _type(v).startswith("DECIMAL")


def _is_json_null(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Source columns, ``_p`` (the parsed message) and ``is_object``."""
    parsed = messages.select(
        *SOURCE, "value",
        F.when(F.col("value").isNotNull(),
               F.from_json("value", MESSAGE_SCHEMA, STRICT_JSON)).alias("_p"))
    is_object = (F.col("_p").isNotNull() & F.col("value").rlike(r"^\s*\{")
                 & (F.col("_p._corrupt_record").isNull()
                    | F.try_parse_json(F.col("value")).isNotNull())
                 & is_single_json_value(F.col("value")))
    return parsed.withColumn("is_object", F.coalesce(is_object, F.lit(False)))


def _decoded_fields(p: Column) -> list[Column]:
    out = []
    for f in FIELDS:
        v = p[f]
        if f in TEXT_FIELDS:
            out.append(F.when(_is_text(v), F.variant_get(v, "$", "string")).alias(f))
        elif f in INT_FIELDS:
            out.append(json_int(v).alias(f))
        else:
            out.append(F.when(_is_number(v), F.try_variant_get(v, "$", "double")).alias(f))
    return out


def event_time(ts: Column) -> Column:
    """Epoch seconds to a timestamp, rounded to the microsecond; null if out of range."""
    return F.timestamp_micros(F.round(ts * F.lit(1_000_000)).try_cast("long"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decoded events of the messages that are JSON objects, retries included."""
    parsed = parse_messages(messages)
    rows = parsed.select(*SOURCE, F.explode(F.when(
        F.col("is_object"), F.array(F.struct(*_decoded_fields(F.col("_p")))))).alias("e"))
    out = rows.select(*SOURCE, *[F.col("e")[f].alias(f) for f in FIELDS])
    return out.withColumn("event_time", event_time(F.col("ts")))


def decode_all_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``decoded``: its fields if it is a JSON object, else its ``value``."""
    p, good = F.col("_p"), F.col("is_object")
    fields = [F.when(good, field).alias(name) for name, field in zip(FIELDS, _decoded_fields(p))]
    # The generator keeps later filters from being pushed below the parse, which would run it again.
    rows = parse_messages(messages).select(*SOURCE, F.explode(F.array(F.struct(
        good.alias("decoded"), F.when(~good, F.col("value")).alias("value"), *fields))).alias("e"))
    return rows.select(*SOURCE, "e.*").withColumn("event_time", event_time(F.col("ts")))


def order_key() -> Column:
    """What makes messages one order: their order id, or else the message itself."""
    return F.coalesce(
        F.concat(F.lit("o:"), F.col("order_id")),
        F.concat(F.lit("m:"), F.col("kafka_partition").cast("string"), F.lit(":"),
                 F.col("kafka_offset").cast("string")))


def judge_messages(messages: DataFrame) -> DataFrame:
    """``valid`` and the first failing ``reason`` for every message."""
    parsed = parse_messages(messages)
    p = F.col("_p")
    missing = F.lit(False)
    for f in FIELDS:
        missing = missing | p[f].isNull()
    bad = F.lit(False)
    for f in FIELDS:
        v = p[f]
        if f in TEXT_FIELDS:
            ok = _is_text(v)
        elif f in INT_FIELDS:
            ok = is_json_integer(v)
        else:
            ok = _is_number(v)
        bad = bad | (~_is_json_null(v) & ~ok)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("is_object"), F.lit("malformed_json"))
              .when(missing, F.lit("missing_field"))
              .when(bad, F.lit("bad_type")))
    return parsed.select("kafka_partition", "kafka_offset", reason.isNull().alias("valid"),
                         reason.alias("reason"))


def dedup_orders(events: DataFrame) -> DataFrame:
    """One message per non-null order id (earliest kafka_ts, partition, offset).

    A single window over the order id keeps the first message of each order.
    Messages without an order id are keyed by their own partition and offset, so
    each is kept and they never gather in one window partition.
    """
    first = Window.partitionBy(order_key()).orderBy("kafka_ts", "kafka_partition", "kafka_offset")
    ranked = events.withColumn("_rn", F.row_number().over(first))
    return ranked.where(F.col("_rn") == 1).select(*EVENT_COLUMNS)


def lateness_seconds() -> Column:
    """Seconds from event time to broker time (negative when the event is ahead)."""
    return (F.unix_micros("kafka_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)


def late_orders(orders: DataFrame) -> DataFrame:
    """Orders that reached the topic more than two hours after they happened."""
    out = orders.where(F.col("event_time").isNotNull()).withColumn(
        "lateness_seconds", lateness_seconds())
    return out.where(F.col("lateness_seconds") > LATE_AFTER_SECONDS).select(
        "kafka_partition", "kafka_offset", "order_id", "event_time", "kafka_ts",
        "lateness_seconds")


def on_time_orders(orders: DataFrame) -> DataFrame:
    """Orders with an event time that reached the topic within two hours."""
    return orders.where(F.col("event_time").isNotNull()
                        & (lateness_seconds() <= LATE_AFTER_SECONDS))


def window_totals(on_time: DataFrame) -> DataFrame:
    """Orders and revenue per one-hour event-time window aligned to UTC hours."""
    agg = on_time.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("price").cast("bigint")).alias("revenue"),
        F.avg("price").alias("mean_price"))
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "orders", "revenue",
                      "mean_price")


def sessions(on_time: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each customer's orders separated by more than ``gap_seconds``.

    Two orders in the same ``gap_seconds``-long time bucket are less than the gap
    apart, so every bucket lies inside one session.  Buckets are therefore built
    with a plain grouped aggregate (combined on the map side, so a customer
    holding a large share of all orders is never sent whole to one task), and
    the buckets of each customer, at most one per gap length of the calendar,
    are then chained where one starts within the gap after the previous ends.
    """
    gap_us = gap_seconds * 1_000_000
    rows = on_time.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "event_time", F.col("price").cast("bigint").alias("price"),
        F.floor(F.unix_micros("event_time") / F.lit(gap_us)).alias("_bucket"))
    buckets = rows.groupBy("customer_id", "_bucket").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"),
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue"))
    by_customer = Window.partitionBy("customer_id").orderBy("start")
    gap = F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_customer))
    buckets = buckets.withColumn(
        "_new", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0))
    buckets = buckets.withColumn("_sid", F.sum("_new").over(
        by_customer.rowsBetween(Window.unboundedPreceding, 0)))
    return buckets.groupBy("customer_id", "_sid").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast("bigint").alias("revenue")).drop("_sid")


def normalise_label(c: Column) -> Column:
    """Trim surrounding (Unicode) white space and lower-case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def revenue_by_kind(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean price per normalised furniture kind and colour."""
    return orders.groupBy(normalise_label(F.col("furniture")).alias("furniture"),
                          normalise_label(F.col("color")).alias("color")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("price").cast("bigint")).alias("revenue"),
        F.avg("price").alias("mean_price"))


def spend_summary(orders: DataFrame) -> DataFrame:
    """Per customer: orders, revenue and first and last order times."""
    return orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("price").cast("bigint")).alias("revenue"),
        F.min("event_time").alias("first_order_at"), F.max("event_time").alias("last_order_at"))


def top_by_revenue(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue (the limit is the report).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition.
    """
    top = (summary.where(F.col("revenue").isNotNull())
           .orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k))
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                      "orders", "revenue")


def lag_by_broker_hour(events: DataFrame) -> DataFrame:
    """How late events reach the topic, per hour of broker time."""
    rows = events.where(F.col("event_time").isNotNull()).withColumn("lag", lateness_seconds())
    return rows.groupBy(utc_hour(F.col("kafka_ts")).alias("broker_hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_messages"),
        F.count_if(F.col("lag") < 0).alias("ahead_messages"))


# Relative standard deviation of the HyperLogLog++ sketch; 2% keeps estimates
# well inside a 10% error bound.
DISTINCT_RSD = 0.02


def hourly_customers(on_time: DataFrame) -> DataFrame:
    """Exact orders and approximate distinct customers per event-time hour."""
    rows = on_time.where(F.col("customer_id").isNotNull())
    agg = rows.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
        .alias("customers_approx"))
    return agg.select(F.col("window.start").alias("window_start"), "orders", "customers_approx")


def encode_events(events: DataFrame) -> DataFrame:
    """Topic messages for decoded events: JSON with all six keys, nulls written."""
    value = F.to_json(F.struct(*[F.col(f) for f in FIELDS]), {"ignoreNullFields": "false"})
    return events.select("kafka_partition", "kafka_offset", value.alias("value"))


# Offsets per bucket when looking for missing offsets in a topic partition.
OFFSET_BUCKET = 1_000_000


def offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Runs of missing offsets strictly inside each topic partition's offset range.

    A topic partition can hold a large share of all messages, so it is never
    ordered as a whole: offsets are ordered inside buckets of ``bucket``
    offsets (a window per partition and bucket), and the gaps between buckets
    come from a table with one row per non-empty bucket.  Repeated copies of a
    message count once.
    """
    offsets = messages.select("kafka_partition", "kafka_offset").distinct().withColumn(
        "_b", F.floor(F.col("kafka_offset") / F.lit(bucket)))
    inside = Window.partitionBy("kafka_partition", "_b").orderBy("kafka_offset")
    local = offsets.withColumn("_prev", F.lag("kafka_offset").over(inside)).where(
        F.col("kafka_offset") - F.col("_prev") > 1).select(
        "kafka_partition", (F.col("_prev") + 1).alias("gap_start"),
        (F.col("kafka_offset") - 1).alias("gap_end"))
    spans = offsets.groupBy("kafka_partition", "_b").agg(
        F.min("kafka_offset").alias("_lo"), F.max("kafka_offset").alias("_hi"))
    across = Window.partitionBy("kafka_partition").orderBy("_b")
    between = spans.withColumn("_prev_hi", F.lag("_hi").over(across)).where(
        F.col("_lo") - F.col("_prev_hi") > 1).select(
        "kafka_partition", (F.col("_prev_hi") + 1).alias("gap_start"),
        (F.col("_lo") - 1).alias("gap_end"))
    gaps = local.unionByName(between)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


# ---------------------------------------------------------------- query entry points

def _messages(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "order_messages")


def _orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return dedup_orders(decode_messages(_messages(spark, input_dir)))


def order_message_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid or invalid, with the first failing reason, for every order message."""
    return judge_messages(_messages(spark, input_dir))


def order_events_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decoded orders with producer retries removed."""
    return _orders(spark, input_dir)


def order_window_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """On-time orders and revenue per hourly event-time window."""
    return window_totals(on_time_orders(_orders(spark, input_dir)))


def customer_order_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessions of each customer's on-time orders, split by 30 idle minutes."""
    return sessions(on_time_orders(_orders(spark, input_dir)))


def order_revenue_by_furniture_color(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders and revenue per furniture kind and colour, case and spaces ignored."""
    return revenue_by_kind(_orders(spark, input_dir))


def customer_spend_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders, revenue and first and last order time per customer."""
    return spend_summary(_orders(spark, input_dir))


def top_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return top_by_revenue(spend_summary(_orders(spark, input_dir)))


def event_time_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Event lateness per broker hour, for choosing watermarks."""
    return lag_by_broker_hour(decode_messages(_messages(spark, input_dir)))


def hourly_customers_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate distinct customers per hourly window of on-time orders."""
    return hourly_customers(on_time_orders(_orders(spark, input_dir)))


def order_topic_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Runs of missing offsets in each topic partition, to detect lost messages."""
    return offset_gaps(_messages(spark, input_dir))
