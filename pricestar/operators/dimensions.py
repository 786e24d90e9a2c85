"""The four dimensions of the price star schema.

* ``dim_date``: observed dates with calendar parts and a dense key in date order.
* ``dim_commodity``: the latest successful commodities catalog, as given.
* ``dim_area``: the latest provinces catalog plus the country and zone roll-ups.
* ``dim_status``: the three alert labels with legends attached by source key.

Global orderings (the date key) only ever rank distinct dimension values, whose
number is bounded by the calendar, never fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestar.functions.labels import (COUNTRY_AREA_ID, COUNTRY_AREA_NAME, STATUS_IDS,
                                        ZONE_AREA_NAME)
from pricestar.operators.documents import retail_documents
from pricestar.operators.flatten import (commodity_catalog_rows, legend_rows,
                                         province_catalog_rows)
from pricestar.operators.prices import retail_clean_frame
from pricestar.sources.tables import read_table

DIM_DATE_COLUMNS = ("date_id", "obs_date", "month", "day_of_month", "day_of_week")


# ---------------------------------------------------------------- dim_date

def calendar_parts(dates: DataFrame) -> DataFrame:
    """Month, day of month and day of week (Sunday 1 .. Saturday 7) of ``obs_date``."""
    return dates.withColumns({
        "month": F.month("obs_date").cast("int"),
        "day_of_month": F.dayofmonth("obs_date").cast("int"),
        "day_of_week": F.dayofweek("obs_date").cast("int"),
    })


def build_dim_date(rows: DataFrame, first_key: int = 1) -> DataFrame:
    """Dense keys from ``first_key`` for the distinct non-null ``obs_date`` of ``rows``.

    The distinct dates are aggregated first (partial, then final), so the single
    ordered window only sees one row per calendar day.
    """
    dates = rows.where(F.col("obs_date").isNotNull()).select("obs_date").distinct()
    keyed = dates.withColumn(
        "date_id",
        (F.dense_rank().over(Window.orderBy("obs_date")) + (first_key - 1)).cast("int"),
    )
    return calendar_parts(keyed).select(*DIM_DATE_COLUMNS)


def dim_date_frame(raw_docs: DataFrame) -> DataFrame:
    """dim_date over the clean rows of the retail documents in ``raw_docs``."""
    return build_dim_date(retail_clean_frame(raw_docs))


def dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Date dimension over the observed dates of the retail documents."""
    return dim_date_frame(read_table(spark, input_dir, "price_documents"))


# ---------------------------------------------------------------- catalogs

def latest_catalog_rows(rows: DataFrame) -> DataFrame:
    """Rows of the latest fetch that gives rows (greatest fetched_at, then doc_id)."""
    latest = rows.agg(F.max(F.struct("fetched_at", "doc_id")).alias("_w")).select(
        F.col("_w.doc_id").alias("doc_id"))
    return rows.join(F.broadcast(latest), "doc_id", "left_semi")  # a single row


def dim_commodity_frame(catalogs: DataFrame) -> DataFrame:
    """dim_commodity: the latest commodities catalog fetch that lists rows, as given."""
    rows = latest_catalog_rows(commodity_catalog_rows(catalogs))
    return rows.select("commodity_id", "commodity_name", "sector_name")


def dim_commodity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Commodity dimension: the latest successful commodities catalog, as given."""
    return dim_commodity_frame(read_table(spark, input_dir, "catalog_documents"))


def area_catalog_frame(catalogs: DataFrame) -> DataFrame:
    """The catalog part of dim_area: latest provinces fetch, flagged as provinces."""
    rows = latest_catalog_rows(province_catalog_rows(catalogs))
    return rows.select("area_id", "area_name", "is_producer",
                       F.lit("y").alias("is_province"))


def max_zone_count(retail_docs: DataFrame) -> DataFrame:
    """One row: the larger of 3 and the most zones any retail document has."""
    return retail_docs.agg(
        F.greatest(F.lit(3), F.coalesce(F.max(F.size("doc.zones")), F.lit(3)))
        .cast("int").alias("zones"))


def rollup_areas(zone_count: DataFrame) -> DataFrame:
    """Country row 1006 and zone rows 1006 + n for n in 1..zones."""
    return rollup_rows(zone_count.select(F.explode(F.sequence(F.lit(0), F.col("zones"))).alias("n")))


def rollup_rows(numbers: DataFrame) -> DataFrame:
    """One row per ``n``: the country for 0, else the zone of that number."""
    return numbers.select(
        (F.lit(COUNTRY_AREA_ID) + F.col("n")).cast("int").alias("area_id"),
        F.when(F.col("n") == 0, F.lit(COUNTRY_AREA_NAME))
        .otherwise(F.format_string(ZONE_AREA_NAME.replace("{n}", "%d"), F.col("n")))
        .alias("area_name"),
        F.lit(None).cast("string").alias("is_producer"),
        F.lit("n").alias("is_province"),
    )


def dim_area_frame(catalogs: DataFrame, raw_docs: DataFrame) -> DataFrame:
    """dim_area: latest provinces catalog rows plus the country and zone roll-up rows."""
    return area_catalog_frame(catalogs).unionByName(
        rollup_areas(max_zone_count(retail_documents(raw_docs))))


def dim_area(spark: SparkSession, input_dir: str) -> DataFrame:
    """Area dimension: catalog provinces plus the country and zone roll-up areas."""
    return dim_area_frame(read_table(spark, input_dir, "catalog_documents"),
                          read_table(spark, input_dir, "price_documents"))


# ---------------------------------------------------------------- dim_status

def status_labels(spark: SparkSession) -> DataFrame:
    """The fixed label vocabulary: key and label of the three alert levels."""
    return spark.createDataFrame(list((k, n) for n, k in STATUS_IDS.items()),
                                 "status_id INT, status STRING")


def status_from_legends(spark: SparkSession, legends: DataFrame) -> DataFrame:
    """Three label rows, each with the newest non-null legend of its key."""
    latest = (legends.where(F.col("legend").isNotNull()).groupBy("status_id")
              .agg(F.max_by("legend", F.struct("fetched_at", "doc_id"))
                   .alias("status_description")))
    return (status_labels(spark).join(F.broadcast(latest), "status_id", "left")
            .select("status_id", "status", "status_description"))


def dim_status_frame(spark: SparkSession, raw_docs: DataFrame) -> DataFrame:
    """dim_status from the legends of the retail documents in ``raw_docs``."""
    legends = legend_rows(retail_documents(raw_docs), extra=("fetched_at",))
    return status_from_legends(spark, legends)


def dim_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Status dimension: key 1 Aman, 2 Waspada, 3 Intervensi with their legends."""
    return dim_status_frame(spark, read_table(spark, input_dir, "price_documents"))


def dim_status_legacy_frame(spark: SparkSession, raw_docs: DataFrame) -> DataFrame:
    """The original numbering: legends of the newest retail document ranked by text."""
    docs = retail_documents(raw_docs)
    newest = docs.agg(F.max(F.struct("fetched_at", "doc_id")).alias("_w")).select(
        F.col("_w.doc_id").alias("doc_id"))
    legends = legend_rows(docs.join(F.broadcast(newest), "doc_id", "left_semi"))  # one row
    ranked = legends.select(
        F.row_number().over(Window.orderBy(F.col("legend").asc_nulls_first(),
                                           F.col("status_id"))).cast("int").alias("status_id"),
        F.col("legend").alias("status_description"),
    )
    return (ranked.join(F.broadcast(status_labels(spark)), "status_id", "inner")
            .select("status_id", "status", "status_description"))


def dim_status_legacy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Status dimension numbered as the original loader did (legends swapped)."""
    return dim_status_legacy_frame(spark, read_table(spark, input_dir, "price_documents"))
