"""Warehouse constraints run as data jobs before loading.

Spark's catalog enforces neither primary keys, foreign keys nor column widths,
so each guarantee of the warehouse schema becomes a report:

* ``check_primary_key``: null or repeated keys per table;
* ``check_foreign_key``: fact keys with no dimension row;
* ``check_column_bounds``: text longer than its declared width, all columns in
  one aggregation pass per table;
* ``disparity_recompute_check`` and ``status_rule_check``: fact rows whose stated
  gap or status disagrees with price, ceiling and the published status rule.

Each check parses the documents once into a table of its own, stores its report in the
input's ``checks`` namespace, where the next run replaces it, and removes that table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.labels import rule_status_id
from pricestar.operators.dimensions import (area_catalog_frame, build_dim_date,
                                            dim_commodity_frame, max_zone_count, rollup_areas,
                                            status_from_legends)
from pricestar.operators.documents import retail_documents
from pricestar.operators.fact import FACT_COLUMNS, NATURAL_KEY, attach_keys
from pricestar.operators.flatten import legend_rows, price_rows
from pricestar.operators.prices import clean, retail_clean_frame
from pricestar.sources.storage import ParquetWarehouse, Scratch, input_namespace, materialize
from pricestar.sources.tables import read_table

# Declared widths of the bounded text columns of the warehouse.
COLUMN_WIDTHS = (
    ("dim_status", "status", 50),
    ("dim_status", "status_description", 255),
    ("dim_area", "area_name", 255),
    ("dim_area", "is_province", 10),
    ("dim_area", "is_producer", 10),
    ("dim_commodity", "commodity_name", 255),
    ("dim_commodity", "sector_name", 255),
)


@dataclass
class Star:
    """The five tables of the price star schema."""

    dim_date: DataFrame
    dim_commodity: DataFrame
    dim_area: DataFrame
    dim_status: DataFrame
    fact_daily_price: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_commodity": self.dim_commodity,
                "dim_area": self.dim_area, "dim_status": self.dim_status,
                "fact_daily_price": self.fact_daily_price}


def star_from_documents(spark: SparkSession, docs: DataFrame, catalogs: DataFrame,
                        fact_columns: tuple[str, ...] = FACT_COLUMNS) -> Star:
    """The five tables from the current retail documents and the catalog fetches."""
    clean_rows = clean(price_rows(docs, extra=("obs_day",)))
    dates = build_dim_date(clean_rows)
    fact = attach_keys(clean_rows, dates).select(*fact_columns)
    areas = area_catalog_frame(catalogs).unionByName(rollup_areas(max_zone_count(docs)))
    legends = legend_rows(docs, extra=("fetched_at",))
    statuses = status_from_legends(spark, legends)
    return Star(dates, dim_commodity_frame(catalogs), areas, statuses, fact)


def build_star(spark: SparkSession, raw_docs: DataFrame, catalogs: DataFrame) -> Star:
    """All five tables from raw price documents and catalog fetches.

    The current documents are parsed and stored once; every table derives from them.
    """
    return star_from_documents(spark, materialize(retail_documents(raw_docs)), catalogs)


def read_star(spark: SparkSession, input_dir: str) -> Star:
    """The five star tables built from the raw tables of ``input_dir``."""
    return build_star(spark, read_table(spark, input_dir, "price_documents"),
                      read_table(spark, input_dir, "catalog_documents"))


def stored_report(spark: SparkSession, input_dir: str, table: str, report: DataFrame) -> DataFrame:
    """``report`` as the stored table of one check, replacing that of the last run."""
    warehouse = ParquetWarehouse(spark, input_namespace("checks", input_dir))
    warehouse.write(report, table)
    return warehouse.read(table)


def star_check(spark: SparkSession, input_dir: str, table: str,
               report: Callable[[Star], DataFrame]) -> DataFrame:
    """Stored report on the five tables built from the raw tables of ``input_dir``."""
    with Scratch(spark) as scratch:
        docs = scratch.keep(retail_documents(read_table(spark, input_dir, "price_documents")))
        star = star_from_documents(spark, docs, read_table(spark, input_dir, "catalog_documents"))
        return stored_report(spark, input_dir, table, report(star))


def fact_check(spark: SparkSession, input_dir: str, table: str,
               report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stored report on the fact rows built from the documents of ``input_dir``."""
    with Scratch(spark) as scratch:
        rows = scratch.keep(retail_clean_frame(read_table(spark, input_dir, "price_documents")))
        return stored_report(spark, input_dir, table, report(attach_keys(rows, build_dim_date(rows))))


PRIMARY_KEYS = (("dim_date", ("date_id",)), ("dim_commodity", ("commodity_id",)),
                ("dim_area", ("area_id",)), ("dim_status", ("status_id",)),
                ("fact_daily_price", NATURAL_KEY))


def primary_key_report(star: Star) -> DataFrame:
    """Key values that are null somewhere or occur on more than one row."""
    tables = star.tables()
    parts = []
    for name, cols in PRIMARY_KEYS:
        df = tables[name]
        key_text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        has_null = F.lit(False)
        for c in cols:
            has_null = has_null | F.col(c).isNull()
        parts.append(df.select(F.lit(name).alias("table_name"), key_text.alias("key_value"),
                               has_null.alias("_null")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counted = union.groupBy("table_name", "key_value").agg(
        F.count(F.lit(1)).alias("occurrences"), F.max("_null").alias("_null"))
    return (counted.where((F.col("occurrences") > 1) | F.col("_null"))
            .select("table_name", "key_value", "occurrences"))


FOREIGN_KEYS = (("date_id", "dim_date"), ("commodity_id", "dim_commodity"),
                ("area_id", "dim_area"), ("status_id", "dim_status"))


def foreign_key_report(star: Star) -> DataFrame:
    """Non-null fact keys that no dimension row carries, with their fact row counts.

    Each fact column is pre-aggregated to its distinct values first, so the
    anti-join only sees one row per key value.
    """
    tables = star.tables()
    fact = star.fact_daily_price
    parts = []
    for col, dim in FOREIGN_KEYS:
        counts = (fact.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value"))
                  .agg(F.count(F.lit(1)).alias("fact_rows")))
        ids = tables[dim].select(F.col(col).alias("key_value")).where(
            F.col("key_value").isNotNull()).distinct()
        orphans = counts.join(ids, "key_value", "left_anti")
        parts.append(orphans.select(F.lit(col).alias("column_name"),
                                    F.col("key_value").cast("int"), "fact_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_bounds_report(spark: SparkSession, star: Star) -> DataFrame:
    """Exactly one row per bounded column: width, violations and longest value."""
    tables = star.tables()
    rows = []
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, col, width in COLUMN_WIDTHS:
        by_table.setdefault(table, []).append((col, width))
    for table, cols in by_table.items():
        aggs = []
        for col, width in cols:
            n = F.length(F.col(col))
            aggs.append(F.count_if(n > width).alias(f"{col}__v"))
            aggs.append(F.coalesce(F.max(n), F.lit(0)).alias(f"{col}__m"))
        agg = tables[table].agg(*aggs)
        structs = [F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                            F.lit(width).cast("int").alias("max_length"),
                            F.col(f"{col}__v").alias("violations"),
                            F.col(f"{col}__m").cast("int").alias("longest"))
                   for col, width in cols]
        rows.append(agg.select(F.inline(F.array(*structs))))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def check_primary_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Null or repeated keys in the four dimensions and the fact's natural key."""
    return star_check(spark, input_dir, "primary_keys", primary_key_report)


def check_foreign_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact keys that point to no dimension row."""
    return star_check(spark, input_dir, "foreign_keys", foreign_key_report)


def check_column_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Text longer than the declared widths, for every bounded column."""
    return star_check(spark, input_dir, "column_bounds",
                      lambda star: column_bounds_report(spark, star))


def disparity_mismatches(fact: DataFrame) -> DataFrame:
    """Rows whose stated gap differs from 100 * (price - ceiling) / ceiling by > 0.01."""
    valid = fact.where(F.col("avg_price").isNotNull() & F.col("disparity_pct").isNotNull()
                       & (F.col("ceiling_price") > 0))
    recomputed = (F.lit(100.0) * (F.col("avg_price") - F.col("ceiling_price"))
                  / F.col("ceiling_price"))
    out = valid.withColumn("recomputed", recomputed.cast("double"))
    return (out.where(F.abs(F.col("disparity_pct") - F.col("recomputed")) > 0.01)
            .select("area_level", "area_id", "commodity_id", "date_id", "avg_price",
                    "ceiling_price", "disparity_pct", "recomputed"))


def disparity_recompute_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows whose stated percent gap disagrees with price and ceiling."""
    return fact_check(spark, input_dir, "disparities", disparity_mismatches)


def status_rule_mismatches(fact: DataFrame) -> DataFrame:
    """Rows whose status differs from the rule applied to their stated gap."""
    out = fact.where(F.col("disparity_pct").isNotNull()).withColumn(
        "expected_status_id", rule_status_id(F.col("disparity_pct")))
    return (out.where(~F.col("status_id").eqNullSafe(F.col("expected_status_id")))
            .select("area_level", "area_id", "commodity_id", "date_id", "disparity_pct",
                    "status_id", "expected_status_id"))


def status_rule_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows whose alert status disagrees with the status rule."""
    return fact_check(spark, input_dir, "status_rule", status_rule_mismatches)
