"""Customers of the order topic over time: distinct counts of any period, and weekly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.timeparts import utc_day, utc_hour
from pricestar.operators.orders import decode_messages, dedup_orders, on_time_orders
from pricestar.sources.storage import ParquetWarehouse, input_namespace
from pricestar.sources.tables import read_table

#: Sketches have 2 ** 14 registers: a standard error of 0.8 %.
REGISTERS_LOG2 = 14


def hourly_sketches(on_time: DataFrame) -> DataFrame:
    """``hour, orders, customers``: a mergeable HyperLogLog sketch of each hour's customers."""
    return (on_time.where("customer_id is not null").groupBy(utc_hour(F.col("event_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_id", REGISTERS_LOG2).alias("customers")))


def rolling_customers(hours: DataFrame) -> DataFrame:
    """Distinct customers per day, over seven days and since the month began, from hourly sketches.

    Each day's sketch is sent to the days whose periods hold it, at most 31, and merged there.
    """
    days = hours.groupBy(utc_day(F.col("hour")).alias("order_day")).agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("customers").alias("customers"))
    month_end = F.last_day("order_day")
    until = F.greatest(month_end, F.date_add("order_day", 6))
    reached = days.select(F.col("order_day").alias("from_day"), "customers", month_end.alias("month_end"),
                          F.explode(F.sequence("order_day", until)).alias("order_day"))
    estimate = lambda held: F.hll_sketch_estimate(F.hll_union_agg(F.when(held, F.col("customers")))).cast("double")
    age = F.datediff("order_day", "from_day")
    periods = reached.groupBy("order_day").agg(
        estimate(age == 0).alias("customers_day"), estimate(age < 7).alias("customers_7d"),
        estimate(F.col("order_day") <= F.col("month_end")).alias("customers_month"))
    return days.select("order_day", "orders").join(periods, "order_day")


def weekly_retention(orders: DataFrame) -> DataFrame:
    """How many customers who first ordered in one week ordered in another, and how often."""
    week = F.date_sub(utc_day(F.col("event_time")), F.weekday(utc_day(F.col("event_time"))))
    # One row per customer and week, summed before the shuffle, so a busy customer is no burden.
    weeks = (orders.where("customer_id is not null and event_time is not null")
             .groupBy("customer_id", week.alias("order_week")).agg(F.count(F.lit(1)).alias("orders")))
    first = weeks.groupBy("customer_id").agg(F.min("order_week").alias("first_week"))
    active = weeks.join(first, "customer_id").groupBy("first_week", "order_week").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"))
    sizes = first.groupBy("first_week").agg(F.count(F.lit(1)).alias("customers"))
    return active.join(F.broadcast(sizes), "first_week").select(  # one row per week
        "first_week", "order_week", "customers", "active_customers", "orders",
        (F.col("active_customers") / F.col("customers")).alias("retention"))


def rolling_customers_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the hourly customer sketches; answer every day's periods from them alone."""
    orders = dedup_orders(decode_messages(read_table(spark, input_dir, "order_messages")))
    warehouse = ParquetWarehouse(spark, input_namespace("customers", input_dir))
    warehouse.write(hourly_sketches(on_time_orders(orders)), "hourly_customers")
    return rolling_customers(warehouse.read("hourly_customers"))


def customer_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly retention of the customers by the week of their first order."""
    return weekly_retention(dedup_orders(decode_messages(read_table(spark, input_dir, "order_messages"))))
