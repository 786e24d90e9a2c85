"""Loading the order topic with a stored ledger of orders.

An order counts once, by its earliest message on the broker, however late a partition is read and
however long after the order a retry comes.  No watermark can promise that, so every order's
message is kept in a ledger that later messages are compared with.

Each micro-batch writes its own folder ``batch=<n>`` of every table and reads only those of
earlier batches, so a batch that is repeated after a stop replaces what it left behind:

* ``messages``: every message, decoded once;
* ``ledger``: the orders whose message this batch brought, with the message it replaces, if any;
* ``loaded_orders``, ``late_orders``, ``undated_orders``, ``undecodable_messages``;
* ``accounts``: what the batch adds to the counts per topic partition and broker day.

The ledger only grows, and a batch reads of it the orders' keys and places.  Where a lagging
partition brings an earlier message of a stored order, the folder that held the order is written
again without it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.timeparts import utc_day
from pricestar.operators.orders import (EVENT_COLUMNS, FIELDS, LATE_AFTER_SECONDS, SOURCE, decode_all_messages,
                                        lateness_seconds, order_key)
from pricestar.session import stream_checkpoint
from pricestar.sources.storage import ParquetWarehouse, ensure_dir, input_namespace
from pricestar.streaming.events import read_topic_table

_PLACE = "kafka_ts TIMESTAMP, kafka_partition INT, kafka_offset BIGINT"
_KEPT = f"place STRUCT<{_PLACE}>, batch BIGINT, class STRING, price INT"
LEDGER = (f"order_key STRING, place STRUCT<{_PLACE}>, class STRING, order_id STRING, customer_id INT, "
          f"furniture STRING, color STRING, price INT, ts DOUBLE, event_time TIMESTAMP, old STRUCT<{_KEPT}>, "
          "batch BIGINT")
ACCOUNTS = ("kafka_partition INT, broker_day DATE, messages BIGINT, undecodable BIGINT, repeated BIGINT, "
            "undated BIGINT, late BIGINT, loaded BIGINT, priced BIGINT, revenue BIGINT, batch BIGINT")
ORDERS = (f"{_PLACE}, order_id STRING, customer_id INT, furniture STRING, color STRING, price INT, ts DOUBLE, "
          "event_time TIMESTAMP")
#: Table of each class of orders.
TABLES = {"loaded": "loaded_orders", "late": "late_orders", "undated": "undated_orders"}


def order_class() -> Column:
    """``undated``, ``late`` or ``loaded``, from event time and broker time."""
    return (F.when(F.col("event_time").isNull(), "undated")
            .when(lateness_seconds() > LATE_AFTER_SECONDS, "late").otherwise("loaded"))


class OrderLedger:
    """The tables of one topic under a warehouse namespace."""

    def __init__(self, warehouse: ParquetWarehouse):
        self.warehouse, self.spark = warehouse, warehouse.spark

    def read(self, table: str, schema: str) -> DataFrame:
        """All batches of a table; none before the first batch."""
        ensure_dir(self.spark, self.warehouse.path(table))
        return self.spark.read.schema(schema).parquet(self.warehouse.path(table))

    def _write(self, rows: DataFrame, table: str, batch: int) -> DataFrame:
        path = posixpath.join(self.warehouse.path(table), f"batch={batch}")
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def load(self, messages: DataFrame, batch: int) -> None:
        """Bring the tables up to date with one micro-batch of topic messages."""
        decoded = self._write(decode_all_messages(messages), "messages", batch)
        place = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
        first = (decoded.where("decoded").select(order_key().alias("order_key"), place.alias("place"),
                                                 order_class().alias("class"), *FIELDS, "event_time")
                 .groupBy("order_key").agg(F.min_by(F.struct("place", "class", *FIELDS, "event_time"), "place").alias("m"))
                 .select("order_key", "m.*"))
        known = self.read("ledger", LEDGER).where(F.col("batch") < batch)
        # Every entry of an order is earlier than the one before, so the earliest one counts.
        stored = (known.join(first.select("order_key"), "order_key", "left_semi").groupBy("order_key")
                  .agg(F.min_by(F.struct("place", "batch", "class", "price"), "place").alias("old")))
        fresh = (first.join(stored, "order_key", "left")
                 .where(F.col("old").isNull() | (F.col("place") < F.col("old.place"))))
        fresh = self._write(fresh, "ledger", batch)
        self._write(decoded.where("not decoded").select(*SOURCE, "value"), "undecodable_messages", batch)
        self._write(self._account(decoded, fresh), "accounts", batch)
        replaced = [r[0] for r in fresh.where("old is not null").select("old.batch").distinct().collect()]
        for number in {batch, *replaced}:
            self._store_orders(number, batch)

    def _store_orders(self, batch: int, until: int) -> None:
        """Write the orders that ``batch`` brought and no batch up to ``until`` replaced."""
        ledger = self.read("ledger", LEDGER).where(F.col("batch") <= until)
        gone = ledger.where(F.col("old.batch") == batch).select("order_key", F.col("old.place").alias("place"))
        own = ledger.where(F.col("batch") == batch).join(gone, ["order_key", "place"], "left_anti")
        orders = own.select("class", "place.*", *FIELDS, "event_time")
        for name, table in TABLES.items():
            self._write(orders.where(F.col("class") == name).select(*EVENT_COLUMNS), table, batch)

    @staticmethod
    def _account(decoded: DataFrame, fresh: DataFrame) -> DataFrame:
        """Changes of the counts: all messages, then orders that move out of the repeated ones or back."""
        def moved(place: str, kind: Column, price: Column, by: int) -> list[Column]:
            loaded = kind == "loaded"
            return [F.col(f"{place}.kafka_partition"), utc_day(F.col(f"{place}.kafka_ts")).alias("broker_day"),
                    F.lit(0).alias("messages"), F.lit(0).alias("undecodable"), F.lit(-by).alias("repeated"),
                    *(F.when(kind == x, by).otherwise(0).alias(x) for x in ("undated", "late", "loaded")),
                    F.when(loaded & price.isNotNull(), by).otherwise(0).alias("priced"),
                    F.when(loaded, price.cast("bigint") * by).alias("revenue")]

        counted = decoded.select(
            "kafka_partition", utc_day(F.col("kafka_ts")).alias("broker_day"), F.lit(1).alias("messages"),
            F.when(F.col("decoded"), 0).otherwise(1).alias("undecodable"),
            F.when(F.col("decoded"), 1).otherwise(0).alias("repeated"),
            *(F.lit(0).alias(x) for x in ("undated", "late", "loaded", "priced")),
            F.lit(None).cast("bigint").alias("revenue"))
        new = fresh.select(*moved("place", F.col("class"), F.col("price"), 1))
        old = fresh.where("old is not null").select(*moved("old.place", F.col("old.class"), F.col("old.price"), -1))
        return _summed(counted.unionByName(new).unionByName(old))

    def accounts(self) -> DataFrame:
        """Messages of each class per topic partition and broker day, and the loaded orders' revenue."""
        total = _summed(self.read("accounts", ACCOUNTS).drop("batch"))
        return total.withColumn("revenue", F.when(F.col("priced") > 0, F.col("revenue"))).drop("priced")

    def orders(self, kind: str) -> DataFrame:
        """Stored orders of one class: ``loaded``, ``late`` or ``undated``."""
        return self.read(TABLES[kind], ORDERS).select(*EVENT_COLUMNS)


def _summed(changes: DataFrame) -> DataFrame:
    counts = [x for x in changes.columns if x not in ("kafka_partition", "broker_day")]
    return changes.groupBy("kafka_partition", "broker_day").agg(*(F.sum(x).cast("bigint").alias(x) for x in counts))


def load_topic(spark: SparkSession, topic: DataFrame, warehouse: ParquetWarehouse) -> OrderLedger:
    """Load all messages that the topic holds by now; a later call goes on where this one ended."""
    ledger = OrderLedger(warehouse)
    query = (topic.writeStream.foreachBatch(ledger.load).trigger(availableNow=True)
             .option("checkpointLocation", stream_checkpoint(spark, "order_ledger", warehouse.path("ledger"))).start())
    query.awaitTermination()
    return ledger


def _loaded(spark: SparkSession, input_dir: str) -> OrderLedger:
    return load_topic(spark, read_topic_table(spark, input_dir),
                      ParquetWarehouse(spark, input_namespace("orders", input_dir)))


def order_topic_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the order topic; account for every message per topic partition and broker day."""
    return _loaded(spark, input_dir).accounts()


def late_order_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders that reached the topic more than two hours after they happened, from the quarantine table."""
    return (_loaded(spark, input_dir).orders("late").withColumn("lateness_seconds", lateness_seconds())
            .select("kafka_partition", "kafka_offset", "order_id", "event_time", "kafka_ts", "lateness_seconds"))
