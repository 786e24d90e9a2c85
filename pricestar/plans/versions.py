"""Closing the warehouse at the end of every year as one complete version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.operators.documents import parse_documents
from pricestar.plans.star import STAR_ORDER, star_from_staged
from pricestar.sources.storage import Scratch, input_namespace
from pricestar.sources.tables import read_table
from pricestar.sources.versions import VersionedWarehouse


def dated(warehouse: VersionedWarehouse, table: str) -> DataFrame:
    """A stored table with the date itself in place of its key, which later loads may change."""
    rows = warehouse.read(table)
    if table == "fact_daily_price":
        days = warehouse.read("dim_date").select("date_id", "obs_date")
        return rows.join(F.broadcast(days), "date_id", "left").drop("date_id")  # bounded by the calendar
    return rows.drop("date_id")


def table_changes(table: str, new: DataFrame, old: DataFrame | None) -> DataFrame:
    """``table_name, row_count, new_rows, gone_rows``: how the rows of two versions differ.

    Rows are counted on all columns, nulls being equal, so repeated rows count as often as they occur.
    """
    rows = new.withColumns({"_new": F.lit(1), "_old": F.lit(0)})
    if old is not None:
        rows = rows.unionByName(old.withColumns({"_new": F.lit(0), "_old": F.lit(1)}))
    counts = rows.groupBy(*new.columns).agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    change = F.col("_new") - F.col("_old")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    return counts.agg(total(F.col("_new")).alias("row_count"),
                      total(F.greatest(change, F.lit(0))).alias("new_rows"),
                      total(F.greatest(-change, F.lit(0))).alias("gone_rows")).select(
        F.lit(table).alias("table_name"), "row_count", "new_rows", "gone_rows")


def close_years(spark: SparkSession, raw: DataFrame, catalogs: DataFrame, warehouse: VersionedWarehouse) -> None:
    """Publish one version per year with fetches; years that are published already stay as they are.

    Every price document is parsed once, whatever the number of years.
    """
    fetched = lambda rows: rows.select(F.year(F.to_utc_timestamp("fetched_at", F.current_timezone())).alias("year"))
    years = [r.year for r in fetched(raw).union(fetched(catalogs)).distinct().orderBy("year").collect()]
    done = set(warehouse.published())
    if all(str(year) in done for year in years):
        return
    with Scratch(spark) as scratch:
        staged = scratch.keep(parse_documents(raw).select(
            "doc_id", "level_id", "commodity_id", "period_date", "fetched_at", "http_status", "accepted",
            F.when(F.col("accepted"), F.col("doc")).alias("doc")))
        before = None
        for year in years:
            if str(year) not in done:
                end = F.timestamp_seconds(F.unix_date(F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))) * F.lit(86400))
                star = star_from_staged(spark, staged.where(F.col("fetched_at") < end),
                                        catalogs.where(F.col("fetched_at") < end))
                warehouse.begin(str(year))
                for table in STAR_ORDER:
                    warehouse.write(star.tables()[table], table)
                own = warehouse.at(str(year))
                changes = [table_changes(t, dated(own, t), before and dated(before, t)) for t in STAR_ORDER]
                warehouse.write(reduce(DataFrame.union, changes).coalesce(1), "changes")
                warehouse.publish()
            before = warehouse.at(str(year))


def star_yearly_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Close every year of the input; report each version's tables and how they changed."""
    warehouse = VersionedWarehouse(spark, input_namespace("yearly_dw", input_dir))
    close_years(spark, read_table(spark, input_dir, "price_documents"),
                read_table(spark, input_dir, "catalog_documents"), warehouse)
    versions = [warehouse.at(v).read("changes").select(F.lit(int(v)).alias("version_year"), "*")
                for v in warehouse.published()]
    return reduce(DataFrame.union, versions)
