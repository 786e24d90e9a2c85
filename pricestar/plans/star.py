"""Whole warehouse jobs: from raw documents or landed extracts to stored star tables.

The document job parses every body once into a staged table (typed document
struct plus verdict), writes rejects with their reasons, builds the five tables
from the staged rows, first the four dimensions and then the fact, partitioned by
date, and writes a check report.  All of this forms a new version that readers see
only once it is complete, so a rerun on the same input stores the same rows again,
never twice, and a load that stops midway changes nothing for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.labels import COUNTRY_AREA_ID, status_id
from pricestar.operators.dimensions import (area_catalog_frame, build_dim_date,
                                            dim_commodity_frame, max_zone_count,
                                            rollup_areas, status_from_legends)
from pricestar.operators.documents import (RETAIL_LEVEL, current_documents,
                                           latest_from_judged, parse_documents)
from pricestar.operators.fact import FACT_COLUMNS
from pricestar.operators.flatten import legend_rows, price_rows
from pricestar.operators.prices import clean
from pricestar.operators.quality import (Star, column_bounds_report, foreign_key_report,
                                         primary_key_report, star_from_documents)
from pricestar.session import JDBC_URL_CONF
from pricestar.sources.extracts import scan_lines
from pricestar.sources.storage import (JdbcWarehouse, ParquetWarehouse, input_namespace, materialize, partitioned_for_write,
                                      write_in_order)
from pricestar.sources.tables import read_table
from pricestar.sources.versions import VersionedWarehouse

STAR_NAMESPACE = "price_dw"
STAR_ORDER = ("dim_date", "dim_commodity", "dim_area", "dim_status", "fact_daily_price")
LANDING_COLUMNS = ("obs_date", "area_id", "commodity_id", "avg_price", "ceiling_text",
                   "disparity_pct", "color")


def stage_documents(spark: SparkSession, raw: DataFrame, wh: ParquetWarehouse) -> DataFrame:
    """Parse every fetch once and store the verdict and typed document.

    Rejected fetches keep their body (for the reject table); accepted ones keep
    only the typed struct, so the staged table stays columnar and prunable.
    """
    parsed = parse_documents(raw, keep_body=True)
    staged = parsed.select(
        "doc_id", "level_id", "commodity_id", "period_date", "fetched_at", "http_status",
        "accepted", "reason",
        F.when(F.col("accepted"), F.col("doc")).alias("doc"),
        F.when(~F.col("accepted"), F.col("body")).alias("body"))
    wh.write(staged, "staged_documents")
    return wh.read("staged_documents")


def write_rejects(staged: DataFrame, wh: ParquetWarehouse) -> None:
    """Store rejected documents with their reason and body."""
    rejects = staged.where(~F.col("accepted")).select("doc_id", "reason", "body")
    wh.write(rejects, "rejected_documents")


def star_from_staged(spark: SparkSession, staged: DataFrame, catalogs: DataFrame) -> Star:
    """The five tables from staged documents (only retail rows are loaded)."""
    latest = latest_from_judged(staged.select("doc_id", "level_id", "commodity_id",
                                              "period_date", "fetched_at", "accepted"))
    retail_latest = latest.where(F.col("level_id") == RETAIL_LEVEL).select("doc_id", "obs_day")
    docs = (staged.where(F.col("accepted") & (F.col("level_id") == RETAIL_LEVEL))
            .join(retail_latest, "doc_id", "inner"))
    return star_from_documents(spark, docs, catalogs)


def write_checks(spark: SparkSession, star: Star, wh: ParquetWarehouse) -> None:
    """Store the three constraint reports before anything is loaded."""
    wh.write(primary_key_report(star), "check_primary_key")
    wh.write(foreign_key_report(star), "check_foreign_key")
    wh.write(column_bounds_report(spark, star), "check_column_bounds")


def load_star(star: Star, wh, mode: str = "overwrite") -> None:
    """Dimensions first, the fact last, partitioned by date key.

    Each date folder is written by tasks sized by that date's row count (see
    :func:`partitioned_for_write`), so small dates give one file and a date
    holding a large share of the rows is spread over many tasks.
    """
    tables = dict(star.tables())
    tables["fact_daily_price"] = partitioned_for_write(
        tables["fact_daily_price"], "date_id", ("area_id", "commodity_id", "area_level"))
    write_in_order(wh, [(name, tables[name]) for name in STAR_ORDER], mode,
                   partition_by={"fact_daily_price": ("date_id",)})


def _read_stored_fact(wh: ParquetWarehouse) -> DataFrame:
    return wh.read("fact_daily_price").select(*FACT_COLUMNS)


def run_document_star_load(spark: SparkSession, raw: DataFrame, catalogs: DataFrame,
                           wh: VersionedWarehouse) -> None:
    """Stage, reject, build and check a new version of the star, and publish it as a whole.

    The tables are written once.  Readers see none of them before the check report is stored.
    """
    wh.begin()
    staged = stage_documents(spark, raw, wh)
    write_rejects(staged, wh)
    load_star(star_from_staged(spark, staged, catalogs), wh)
    write_checks(spark, Star(*(wh.read(name) for name in STAR_ORDER)), wh)
    wh.publish()


def document_star_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate, flatten, clean, build, check and load the star; return the stored fact."""
    wh = VersionedWarehouse(spark, input_namespace(STAR_NAMESPACE, input_dir))
    run_document_star_load(spark, read_table(spark, input_dir, "price_documents"),
                           read_table(spark, input_dir, "catalog_documents"), wh)
    return _read_stored_fact(wh)


def star_full_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop and rebuild all five tables; report the stored row counts."""
    wh = VersionedWarehouse(spark, input_namespace(STAR_NAMESPACE, input_dir))
    run_document_star_load(spark, read_table(spark, input_dir, "price_documents"),
                           read_table(spark, input_dir, "catalog_documents"), wh)
    counts = None
    for name in STAR_ORDER:
        part = wh.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


# ---------------------------------------------------------------- extracts

def area_level_of_id(area_id: Column) -> Column:
    """Level that an area id alone tells: the country's, a zone's above it, else a province's."""
    return (F.when(area_id == COUNTRY_AREA_ID, "country").when(area_id > COUNTRY_AREA_ID, "zone")
            .otherwise("province"))


def extract_fact(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fact rows of landed extracts (one per CSV row) and their date dimension.

    The area level comes from the id alone, so zone rows carrying source ids
    count as provinces.
    """
    rows = clean(scan_lines(lines))
    rows = rows.withColumn("area_level", area_level_of_id(F.col("area_id")))
    dates = build_dim_date(rows)
    # dim_date holds one row per observed day: bounded by the calendar.
    keyed = (rows.join(F.broadcast(dates.select("obs_date", "date_id")), "obs_date", "left")
             .withColumn("status_id", status_id(F.col("status"))))
    return keyed, dates


EXTRACT_FACT_COLUMNS = ("extract_id", "line_no") + FACT_COLUMNS


JDBC_PROPERTIES = ("user", "password", "driver")


def warehouse_sink(spark: SparkSession, namespace: str):
    """JDBC when ``pricestar.jdbc.url`` is set, else Parquet tables in the warehouse.

    Connection properties come from ``pricestar.jdbc.user``, ``.password`` and
    ``.driver``.
    """
    url = spark.conf.get(JDBC_URL_CONF, None)
    if url:
        props = {}
        for name in JDBC_PROPERTIES:
            value = spark.conf.get(f"pricestar.jdbc.{name}", None)
            if value:
                props[name] = value
        return JdbcWarehouse(url, props)
    return ParquetWarehouse(spark, namespace)


def run_extract_star_load(spark: SparkSession, lines: DataFrame, raw_docs: DataFrame,
                          catalogs: DataFrame, sink) -> DataFrame:
    """Append dim_date, dim_commodity, dim_area, dim_status, then the fact."""
    keyed, dates = extract_fact(lines)
    fact = materialize(keyed.select(*EXTRACT_FACT_COLUMNS, "obs_date"))
    dates = build_dim_date(fact)
    docs = current_documents(raw_docs, RETAIL_LEVEL)
    areas = area_catalog_frame(catalogs).unionByName(rollup_areas(max_zone_count(docs)))
    statuses = status_from_legends(spark, legend_rows(docs, extra=("fetched_at",)))
    tables = [("dim_date", dates), ("dim_commodity", dim_commodity_frame(catalogs)),
              ("dim_area", areas), ("dim_status", statuses),
              ("fact_daily_price", fact.select(*EXTRACT_FACT_COLUMNS))]
    write_in_order(sink, tables, mode="append")
    return fact.select(*EXTRACT_FACT_COLUMNS)


def extract_star_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """The original job: landed CSV extracts to five appended warehouse tables."""
    sink = warehouse_sink(spark, input_namespace("extract_dw", input_dir))
    if isinstance(sink, ParquetWarehouse):
        sink.create_namespace()
    return run_extract_star_load(
        spark, read_table(spark, input_dir, "price_extracts"),
        read_table(spark, input_dir, "price_documents"),
        read_table(spark, input_dir, "catalog_documents"), sink)


# ---------------------------------------------------------------- landing

#: Text passes a CSV folder unchanged: quotes are doubled, line breaks stay inside quotes.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "lineSep": "\n",
               "ignoreTrailingWhiteSpace": "false", "escape": '"'}

def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV folder replacing the previous one; text is written unchanged."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, quoteAll="true").csv(path)


def read_landed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a landed CSV folder with a fixed schema, text kept unchanged."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)


LANDED_PRICE_SCHEMA = ("obs_date DATE, area_id INT, commodity_id INT, avg_price INT, "
                       "ceiling_text STRING, disparity_pct DOUBLE, color STRING")


def run_document_landing(spark: SparkSession, raw: DataFrame, catalogs: DataFrame,
                         wh: ParquetWarehouse) -> DataFrame:
    """Land prices, provinces, commodities and legends as four CSV folders.

    The current retail documents are read and parsed once and stored with their raw
    bodies in the table ``documents``; all four landings derive from it.
    """
    wh.write(current_documents(raw, RETAIL_LEVEL, keep_body=True), "documents")
    docs = wh.read("documents")
    prices = price_rows(docs).select(*LANDING_COLUMNS)
    statuses = status_from_legends(spark, legend_rows(docs, extra=("fetched_at",)))
    write_csv(prices, wh.path("daily_prices"))
    write_csv(area_catalog_frame(catalogs).drop("is_province"), wh.path("provinces"))
    write_csv(dim_commodity_frame(catalogs), wh.path("commodities"))
    write_csv(statuses.orderBy("status_id").select("status_description").coalesce(1),
              wh.path("status_legends"))
    return prices


def document_landing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract stage: land the four CSV folders; return the landed daily prices."""
    wh = ParquetWarehouse(spark, input_namespace("landing", input_dir))
    wh.create_namespace()
    return run_document_landing(spark, read_table(spark, input_dir, "price_documents"),
                                read_table(spark, input_dir, "catalog_documents"), wh)
