"""Every province's retail price estimated from the other prices.

A province tends to stay above or below the others for the same commodity.  So its
estimate is the mean of the document's other provinces, times the province's usual ratio
to that mean in all other documents of the commodity.  Estimates fill gaps in the price
map; a stated price far from its estimate may be misreported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.operators.dimensions import area_catalog_frame
from pricestar.operators.documents import retail_documents
from pricestar.sources.storage import materialize
from pricestar.sources.tables import read_table

#: A province's ratio counts as if this many more documents had shown a ratio of 1.
PRIOR_DOCUMENTS = 2.0


def province_prices(docs: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per document and area of ``areas``: its smallest stated price, null if none.

    ``others`` is the mean positive price of the document's other areas, null if none.
    """
    ids = areas.where("area_id IS NOT NULL").agg(F.collect_set("area_id").alias("_areas"))  # the catalog's areas
    stated = F.transform("_areas", lambda a: F.struct(a.alias("area_id"), F.array_min(F.transform(
        F.filter("doc.provinces", lambda p: p["area_id"] == a), lambda p: p["avg_price"])).alias("actual_price")))
    priced = F.filter("_stated", lambda s: s["actual_price"] > 0)
    total = F.aggregate(priced, F.lit(0).cast("long"), lambda t, s: t + s["actual_price"])
    rows = docs.join(F.broadcast(ids)).select("doc_id", "commodity_id", "obs_day", stated.alias("_stated")).select(
        "doc_id", "commodity_id", "obs_day", total.alias("_total"), F.size(priced).alias("_n"), F.inline("_stated"))
    own = F.when(F.col("actual_price") > 0, F.col("actual_price")).otherwise(0)
    count = F.col("_n") - F.when(F.col("actual_price") > 0, 1).otherwise(0)
    return rows.select("doc_id", "area_id", "commodity_id", "obs_day", "actual_price",
                       F.try_divide(F.col("_total") - own, count).alias("others"))


def estimated_prices(prices: DataFrame) -> DataFrame:
    """``prices`` with ``estimated_price`` in place of ``others``.

    A document's own price of the province is taken out of every sum, so it never moves the
    estimate.  Documents without another province's price fall back to the commodity's mean
    price elsewhere.
    """
    ratio = F.when(F.col("actual_price") > 0, F.col("actual_price") / F.col("others"))
    rows = prices.withColumn("_ratio", ratio)
    usual = rows.groupBy("commodity_id", "area_id").agg(
        F.sum("_ratio").alias("_ratios"), F.count("_ratio").alias("_documents"))
    overall = rows.groupBy("commodity_id").agg(
        F.sum("actual_price").alias("_sum"), F.count("actual_price").alias("_prices"))
    known = (rows.join(usual.withColumnsRenamed({"commodity_id": "_c", "area_id": "_a"}),
                       F.col("commodity_id").eqNullSafe(F.col("_c")) & (F.col("area_id") == F.col("_a")))
             .join(overall.withColumnRenamed("commodity_id", "_o"), F.col("commodity_id").eqNullSafe(F.col("_o"))))
    seen = F.col("_documents") - F.col("_ratio").isNotNull().cast("int")
    level = ((F.coalesce("_ratios", F.lit(0.0)) - F.coalesce("_ratio", F.lit(0.0)) + PRIOR_DOCUMENTS)
             / (seen + PRIOR_DOCUMENTS))
    elsewhere = F.try_divide(F.col("_sum") - F.coalesce("actual_price", F.lit(0)),
                             F.col("_prices") - F.col("actual_price").isNotNull().cast("int"))
    return known.select("doc_id", "area_id", "commodity_id", "obs_day", "actual_price",
                        F.coalesce(F.col("others") * level, elsewhere).alias("estimated_price"))


def province_price_estimates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stated and estimated price of every province in every current retail document."""
    areas = area_catalog_frame(read_table(spark, input_dir, "catalog_documents"))
    docs = retail_documents(read_table(spark, input_dir, "price_documents"))
    return estimated_prices(materialize(province_prices(docs, areas)))
