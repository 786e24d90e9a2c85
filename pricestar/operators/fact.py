"""The daily price fact and its stable row key.

The date key comes from a broadcast lookup in ``dim_date``: the dimension holds
one row per observed calendar day, so its size is bounded by the calendar (a few
thousand rows for a decade) whatever the number of prices.  The status key is a
fixed mapping of the label and needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.labels import status_id
from pricestar.operators.dimensions import build_dim_date
from pricestar.operators.prices import retail_clean_frame
from pricestar.sources.storage import materialize
from pricestar.sources.tables import read_table

FACT_COLUMNS = ("area_level", "area_id", "commodity_id", "avg_price", "ceiling_price",
                "disparity_pct", "date_id", "status_id")
NATURAL_KEY = ("date_id", "area_id", "commodity_id")


def attach_keys(clean_rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Replace date and label by their keys; every row is kept (left lookup)."""
    lookup = F.broadcast(dates.select("obs_date", "date_id"))
    return (clean_rows.join(lookup, "obs_date", "left")
            .withColumn("status_id", status_id(F.col("status"))))


def fact_with_dates(raw_docs: DataFrame, extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Fact rows (plus ``obs_date``, ``obs_day``, ``doc_id`` and ``extra``) and dim_date.

    The clean rows are stored once for both, so each body is parsed once.
    """
    clean_rows = materialize(retail_clean_frame(raw_docs, extra))
    dates = build_dim_date(clean_rows)
    return attach_keys(clean_rows, dates), dates


def fact_without_dates(raw_docs: DataFrame) -> DataFrame:
    """Fact rows with ``obs_date`` in place of the date key, so each body is parsed once."""
    return retail_clean_frame(raw_docs).withColumn("status_id", status_id(F.col("status")))


def fact_daily_price_frame(raw_docs: DataFrame) -> DataFrame:
    """The fact columns of the retail documents in ``raw_docs``."""
    fact, _ = fact_with_dates(raw_docs)
    return fact.select(*FACT_COLUMNS)


def fact_daily_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily price fact: clean retail rows with date and status replaced by keys."""
    return fact_daily_price_frame(read_table(spark, input_dir, "price_documents"))


def row_key(date_id, area_id, commodity_id):
    """SHA-256 hex of ``date_id|area_id|commodity_id``; a null part is empty text."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit("")) for c in (date_id, area_id, commodity_id)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def fact_row_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Natural key and stable row id of every fact row."""
    fact = fact_daily_price_frame(read_table(spark, input_dir, "price_documents"))
    return fact.select(*NATURAL_KEY, row_key("date_id", "area_id", "commodity_id")
                       .alias("row_key"))
