"""How stated prices changed between fetches, and whether they agree with their provinces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestar.functions.ceilings import lenient_ceiling
from pricestar.operators.documents import REQUEST_KEY, accepted_documents, retail_documents
from pricestar.sources.tables import read_table

#: Percent by which a stated average may differ from its provinces' mean.
DRIFT_PCT = 1


def price_versions(documents: DataFrame) -> DataFrame:
    """Every version of each province price with the time span in which it was current.

    ``documents`` are accepted fetches.  A version ends with the first later fetch of the
    request that gives the area another price or none.  Of fetches made at the same time the
    one with the largest ``doc_id`` counts.
    """
    same_time = Window.partitionBy(*REQUEST_KEY, "fetched_at").orderBy(F.col("doc_id").desc())
    by_time = Window.partitionBy(*REQUEST_KEY).orderBy("fetched_at")
    fetches = (documents.withColumn("_rn", F.row_number().over(same_time)).where("_rn = 1")
               .select(*REQUEST_KEY, "fetched_at", F.col("doc.provinces").alias("provinces"),
                       F.row_number().over(by_time).alias("turn"),
                       F.lead("fetched_at").over(by_time).alias("next_fetch")))
    area = (*REQUEST_KEY, "area_id")
    prices = (fetches.select(*REQUEST_KEY, "fetched_at", "turn", "next_fetch", F.inline(F.transform(
                  "provinces", lambda p: F.struct(p["area_id"].alias("area_id"),
                                                  p["avg_price"].alias("avg_price")))))
              .where("area_id is not null and avg_price is not null")
              .groupBy(*area, "turn", "fetched_at", "next_fetch").agg(F.min("avg_price").alias("avg_price")))
    # Consecutive fetches with one price share the difference of turn and rank.
    run = F.col("turn") - F.row_number().over(Window.partitionBy(*area, "avg_price").orderBy("turn"))
    return (prices.withColumn("run", run).groupBy(*area, "avg_price", "run")
            .agg(F.min("fetched_at").alias("known_from"), F.max_by("next_fetch", "turn").alias("known_to"),
                 F.count(F.lit(1)).alias("fetches")).drop("run"))


def price_revision_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every version of each province price, to reproduce reports as of any past time."""
    return price_versions(accepted_documents(read_table(spark, input_dir, "price_documents")))


def rollup_drift(documents: DataFrame) -> DataFrame:
    """Stated zone and country averages against the mean of the document's own provinces.

    A zone's provinces are those with its ceiling; zone 0 is the country and takes all.  Each
    document is checked within its own row, without a shuffle.
    """
    doc = F.col("doc")
    provinces = F.transform(doc["provinces"], lambda p: F.struct(
        p["avg_price"].alias("price"), lenient_ceiling(p["ceiling_text"]).alias("ceiling")))
    zones = F.transform(doc["zones"], lambda z, i: F.struct(
        (i + 1).cast("int").alias("zone"), z["avg_price"].alias("stated"),
        lenient_ceiling(F.get(doc["settings"], i)["ceiling_text"]).alias("ceiling")))
    country = F.array(F.struct(F.lit(0).alias("zone"), doc["national"]["avg_price"].alias("stated"),
                               F.lit(None).cast("int").alias("ceiling")))
    rows = documents.select("doc_id", "commodity_id", "obs_day", provinces.alias("provinces"),
                            F.concat(country, F.coalesce(zones, F.array())).alias("rollups"))

    def summed(r):
        members = F.filter("provinces", lambda p: p["price"].isNotNull() & (
            (r["zone"] == 0) | (p["ceiling"] == r["ceiling"])))
        return F.struct(r["zone"].alias("zone"), r["stated"].alias("stated"),
                        F.size(members).cast("long").alias("provinces"),
                        F.aggregate(members, F.lit(0).cast("long"), lambda s, p: s + p["price"]).alias("total"))

    def judged(r):
        mean = F.try_divide(r["total"], r["provinces"])
        gap = F.try_divide(100 * (r["stated"] - mean), mean)
        return F.struct(r["zone"].alias("zone"), r["stated"].alias("stated_price"),
                        r["provinces"].alias("provinces"), mean.alias("province_mean"), gap.alias("diff_pct"),
                        F.coalesce(F.abs(gap) > DRIFT_PCT, F.lit(False)).alias("drifts"))

    checked = rows.select("doc_id", "commodity_id", "obs_day",
                          F.transform(F.transform("rollups", summed), judged).alias("checks"))
    return checked.select("doc_id", "commodity_id", "obs_day",
                          F.exists("checks", lambda c: c["drifts"]).alias("document_drifts"),
                          F.inline("checks")).select(
        "doc_id", "zone", "commodity_id", "obs_day", "stated_price", "provinces", "province_mean",
        "diff_pct", "drifts", "document_drifts")


def price_zone_rollup_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Retail documents whose zone or country averages drift from their province prices."""
    return rollup_drift(retail_documents(read_table(spark, input_dir, "price_documents")))
