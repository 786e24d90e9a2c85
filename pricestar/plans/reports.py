"""The wide price table that dashboards read, built from the star and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.labels import UNKNOWN_STATUS
from pricestar.operators.documents import retail_documents
from pricestar.operators.quality import Star, star_from_documents
from pricestar.sources.storage import ParquetWarehouse, Scratch, input_namespace
from pricestar.sources.tables import read_table

REPORT_COLUMNS = ("obs_date", "area_level", "area_id", "area_name", "is_producer", "commodity_id",
                  "commodity_name", "sector_name", "avg_price", "ceiling_price", "disparity_pct",
                  "status", "status_description")
LOOKUPS = (("dim_date", "date_id", ("obs_date",)), ("dim_area", "area_id", ("area_name", "is_producer")),
           ("dim_commodity", "commodity_id", ("commodity_name", "sector_name")),
           ("dim_status", "status_id", ("status", "status_description")))


def wide_prices(star: Star) -> DataFrame:
    """The fact with its dimensions' texts; every fact row appears exactly once.

    An id that a dimension lists more than once gets the smallest text of each column.  The
    broadcast lookups are bounded by the calendar and the catalogs.
    """
    out = star.fact_daily_price
    for table, key, columns in LOOKUPS:
        unique = (star.tables()[table].where(F.col(key).isNotNull()).groupBy(key)
                  .agg(*[F.min(c).alias(c) for c in columns]))
        out = out.join(F.broadcast(unique), key, "left")
    return out.withColumn("status", F.coalesce("status", F.lit(UNKNOWN_STATUS))).select(*REPORT_COLUMNS)


def price_report_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the stored price report with one built from the current documents."""
    wh = ParquetWarehouse(spark, input_namespace("reports", input_dir))
    with Scratch(spark) as scratch:
        docs = scratch.keep(retail_documents(read_table(spark, input_dir, "price_documents")))
        star = star_from_documents(spark, docs, read_table(spark, input_dir, "catalog_documents"))
        wh.write(wide_prices(star), "price_report")
    return wh.read("price_report")
