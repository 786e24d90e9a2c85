"""National retail prices over time: a chained index per sector, a weekly forecast, and comovement.

Both start from one price per commodity and request day, so their windows hold one
row per calendar day, whatever the number of fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestar.operators.dimensions import dim_commodity_frame
from pricestar.operators.documents import retail_documents
from pricestar.operators.series import commodity_sectors
from pricestar.sources.tables import read_table

FORECAST_DAYS = 7
#: Months in which both commodities of a pair must have a change.
COMMON_MONTHS = 12


def national_prices(raw_docs: DataFrame) -> DataFrame:
    """``commodity_id, obs_day, price``: positive national prices of the retail documents."""
    docs = retail_documents(raw_docs)
    price = F.col("doc.national.avg_price")
    rows = docs.select("commodity_id", "obs_day",
                       F.explode(F.when(price > 0, F.array(price))).alias("price"))
    return rows.where(F.col("obs_day").isNotNull())


def chained_index(prices: DataFrame, sectors: DataFrame) -> DataFrame:
    """Daily index per sector, 100 on its first day, every commodity weighing the same.

    Each price holds until the commodity's next observation.  A day's change is the geometric
    mean of the changes of the commodities priced on that day and the day before.
    """
    by_day = Window.partitionBy("commodity_id").orderBy("obs_day")
    priced = prices.join(F.broadcast(sectors), "commodity_id", "left").select(
        "sector_name", "obs_day", F.lag("obs_day").over(by_day).alias("before"),
        F.ln(F.col("price") / F.lag("price").over(by_day)).alias("change"))
    # A carried price changes only on the day of the next observation.
    held = priced.where(F.col("before").isNotNull()).select(
        "sector_name", "obs_day", "change",
        F.explode(F.sequence(F.date_add("before", 1), F.col("obs_day"))).alias("obs_date"))
    changes = held.select("sector_name", "obs_date", F.lit(1).alias("priced"), F.when(
        F.col("obs_date") == F.col("obs_day"), F.col("change")).otherwise(0.0).alias("change"))
    spans = priced.groupBy("sector_name").agg(F.min("obs_day").alias("a"), F.max("obs_day").alias("b"))
    calendar = spans.select("sector_name", F.explode(F.sequence("a", "b")).alias("obs_date"),
                            F.lit(0).alias("priced"), F.lit(0.0).alias("change"))
    days = calendar.unionByName(changes).groupBy("sector_name", "obs_date").agg(
        F.sum("priced").alias("commodities"), F.sum("change").alias("change"))
    mean = F.coalesce(F.try_divide("change", "commodities"), F.lit(0.0))
    so_far = Window.partitionBy("sector_name").orderBy("obs_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return days.select("sector_name", "obs_date", "commodities",
                       (100 * F.exp(F.sum(mean).over(so_far))).alias("index_value"))


def commodity_price_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Chained daily price index of every commodity sector."""
    sectors = commodity_sectors(dim_commodity_frame(read_table(spark, input_dir, "catalog_documents")))
    return chained_index(national_prices(read_table(spark, input_dir, "price_documents")), sectors)


def week_ahead(prices: DataFrame) -> DataFrame:
    """Forecast of each price ``FORECAST_DAYS`` ahead, with the actual price where it is known.

    The forecast is halfway between the latest price and the mean of the past week: single
    days swing around a level that moves slowly.  It uses no later day.
    """
    day = F.unix_date("obs_day")
    by_day = Window.partitionBy("commodity_id").orderBy(day)
    target = F.first("price").over(by_day.rangeBetween(FORECAST_DAYS, FORECAST_DAYS))
    week = F.avg("price").over(by_day.rangeBetween(-6, 0))
    return prices.select("commodity_id", "obs_day", F.col("price").alias("last_price"),
                         F.date_add("obs_day", FORECAST_DAYS).alias("target_day"),
                         target.alias("actual_price"),
                         ((F.col("price") + week) / 2).alias("forecast_price"))


def national_price_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """National retail price of every commodity one week after each observed day."""
    return week_ahead(national_prices(read_table(spark, input_dir, "price_documents")))


def monthly_changes(prices: DataFrame) -> DataFrame:
    """``commodity_id, month, change``: relative change of the price held at the month's end.

    A price holds until the next observation; months that end after the last one have none.
    """
    by_day = Window.partitionBy("commodity_id").orderBy("obs_day")
    until = F.coalesce(F.date_sub(F.lead("obs_day").over(by_day), 1), F.col("obs_day"))
    held = prices.select("commodity_id", "obs_day", "price", until.alias("until"))
    first_days = F.sequence(F.trunc("obs_day", "MM"), F.trunc("until", "MM"), F.expr("INTERVAL 1 MONTH"))
    ends = held.select("commodity_id", "price", F.explode(F.filter(
        F.transform(first_days, F.last_day), lambda d: d.between(F.col("obs_day"), F.col("until")))).alias("month"))
    before = F.lag("price").over(Window.partitionBy("commodity_id").orderBy("month"))
    return ends.select("commodity_id", "month", (F.col("price") / before - 1).alias("change")).where("change IS NOT NULL")


def comovement(changes: DataFrame, common_months: int = COMMON_MONTHS) -> DataFrame:
    """Correlation of the monthly changes of every two commodities with enough common months.

    Each month holds at most one row per commodity, so the join is bounded by the catalog
    and the calendar, whatever the number of documents.
    """
    a = changes.select(F.col("commodity_id").alias("commodity_a"), "month", F.col("change").alias("a"))
    b = changes.select(F.col("commodity_id").alias("commodity_b"), "month", F.col("change").alias("b"))
    pairs = a.join(b, "month").where("commodity_a < commodity_b").groupBy("commodity_a", "commodity_b").agg(
        F.count(F.lit(1)).alias("months"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("_r"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("_varies"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_r")))  # rounding may pass the limits
    return pairs.where(F.col("months") >= common_months).select(
        "commodity_a", "commodity_b", "months", F.when(F.col("_varies"), bounded).alias("correlation"))


def commodity_comovement(spark: SparkSession, input_dir: str) -> DataFrame:
    """How closely the national retail prices of every two commodities move together."""
    return comovement(monthly_changes(national_prices(read_table(spark, input_dir, "price_documents"))))
