"""Prices that the source restated: the first published figures against the latest ones.

Both warehouses are stored with a digest of each day's rows.  Two warehouses are compared by their
digests first, and only rows of days whose digests differ are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestar.functions.labels import status_id
from pricestar.operators.documents import REQUEST_KEY, RETAIL_LEVEL, accepted_documents
from pricestar.operators.flatten import price_rows
from pricestar.operators.prices import clean
from pricestar.sources.storage import ParquetWarehouse, Scratch, input_namespace
from pricestar.sources.tables import read_table

KEY = ("obs_date", "area_level", "area_id", "commodity_id")
VALUES = ("avg_price", "ceiling_price", "disparity_pct", "status_id")


def published_prices(accepted: DataFrame, first: bool) -> DataFrame:
    """Fact rows, with their date, of each request's first or latest accepted document."""
    order = [F.col(c).asc() if first else F.col(c).desc() for c in ("fetched_at", "doc_id")]
    ranked = accepted.withColumn("_rank", F.row_number().over(Window.partitionBy(*REQUEST_KEY).orderBy(*order)))
    rows = clean(price_rows(ranked.where("_rank = 1"))).withColumn("status_id", status_id(F.col("status")))
    return rows.select(*KEY, *VALUES)


def store_prices(warehouse: ParquetWarehouse, prices: DataFrame) -> None:
    """Replace the stored prices and the digests of their days.

    Rows are stored in the order of days, so a reader of a few days skips most of the files.
    """
    warehouse.write(prices.repartitionByRange(*KEY).sortWithinPartitions(*KEY), "prices")
    row = F.xxhash64(*KEY, *VALUES, *(F.col(c).isNull() for c in (*KEY, *VALUES)))
    # Sums keep repeated rows apart, which a bitwise sum would cancel out.
    digest = F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")), F.bit_xor(F.xxhash64(row)))
    warehouse.write(warehouse.read("prices").groupBy("obs_date").agg(digest.cast("string").alias("digest")), "digests")


def changed_days(old: ParquetWarehouse, new: ParquetWarehouse) -> DataFrame:
    """``obs_date`` of each day whose rows differ, once."""
    both = old.read("digests").union(new.read("digests"))
    return (both.groupBy("obs_date").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("digest").alias("kinds"))
            .where("n = 1 or kinds > 1").select("obs_date"))


def restatements(old: ParquetWarehouse, new: ParquetWarehouse) -> DataFrame:
    """Keys whose rows differ between two warehouses, with the number of rows and least price in each."""
    days = F.broadcast(changed_days(old, new).withColumnRenamed("obs_date", "_day"))  # bounded by the calendar

    def side(warehouse: ParquetWarehouse, is_new: int) -> DataFrame:
        rows = warehouse.read("prices").join(days, F.col("obs_date").eqNullSafe(F.col("_day")), "left_semi")
        return rows.withColumns({"_old": F.lit(1 - is_new), "_new": F.lit(is_new)})

    rows = side(old, 0).unionByName(side(new, 1)).groupBy(*KEY, *VALUES).agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    least = lambda count: F.min(F.when(F.col(count) > 0, F.col("avg_price")))
    keys = rows.groupBy(*KEY).agg(
        F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"), F.sum("_old").alias("old_rows"),
        F.sum("_new").alias("new_rows"), least("_old").alias("old_price"), least("_new").alias("new_price"))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return keys.where("_differs").select(*KEY, change.alias("change"), "old_rows", "new_rows", "old_price", "new_price")


def restated_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the first published and the latest prices, and list every price that differs."""
    old, new = (ParquetWarehouse(spark, input_namespace(n, input_dir)) for n in ("first_published", "latest_published"))
    raw = read_table(spark, input_dir, "price_documents").where(F.col("level_id") == RETAIL_LEVEL)
    with Scratch(spark) as scratch:
        accepted = scratch.keep(accepted_documents(raw))
        store_prices(old, published_prices(accepted, first=True))
        store_prices(new, published_prices(accepted, first=False))
    return restatements(old, new)
