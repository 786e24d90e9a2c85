"""Document-level and fact-level price analytics.

Figures that belong to one document (means over its province prices, coverage
of the catalog) are computed with higher-order array functions on the document
row itself, so they need no shuffle.  Cross-document figures are grouped
aggregates with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestar.functions.ceilings import lenient_ceiling, strict_ceiling
from pricestar.functions.labels import status_name
from pricestar.operators.dimensions import area_catalog_frame
from pricestar.operators.documents import (REQUEST_KEY, accepted_documents, current_documents,
                                           parse_documents, retail_documents)
from pricestar.operators.fact import fact_without_dates
from pricestar.operators.flatten import national_struct, price_rows
from pricestar.operators.prices import clean, retail_clean_frame
from pricestar.session import checkpoint_root
from pricestar.sources.extracts import scan_lines
from pricestar.sources.tables import read_table


def _docs(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "price_documents")


# ---------------------------------------------------------------- fact summaries

def status_summary(fact: DataFrame) -> DataFrame:
    """Rows and mean price per area and alert label (unknown for a null key)."""
    return (fact.withColumn("status", status_name(F.col("status_id")))
            .groupBy("area_level", "area_id", "status")
            .agg(F.count(F.lit(1)).alias("price_rows"), F.avg("avg_price").alias("mean_price")))


def status_summary_by_area(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count of daily prices per alert status and their mean price, per area."""
    return status_summary(fact_without_dates(_docs(spark, input_dir)))


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Rows, minimum, maximum and mean price per area, commodity and month."""
    rows = fact.where(F.col("obs_date").isNotNull() & F.col("avg_price").isNotNull())
    return rows.groupBy("area_level", "area_id", "commodity_id",
                        F.trunc("obs_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("price_rows"), F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"), F.avg("avg_price").alias("mean_price"))


def monthly_price_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly price summary per area and commodity, all area levels."""
    return monthly_summary(fact_without_dates(_docs(spark, input_dir)))


# ---------------------------------------------------------------- per document

def national_series(raw_docs: DataFrame) -> DataFrame:
    """The country row of every retail document, dated by its request day."""
    docs = retail_documents(raw_docs)
    rows = clean(docs.select("doc_id", "obs_day", F.inline(F.array(national_struct(F.col("doc"))))))
    return rows.select("doc_id", "commodity_id", "obs_day",
                       F.col("avg_price").alias("national_price"), "ceiling_price",
                       "disparity_pct", "status")


def national_daily_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily national price per commodity with ceiling, gap and alert status."""
    return national_series(_docs(spark, input_dir))


def _province_prices(doc_col: str = "doc"):
    return F.transform(F.col(doc_col)["provinces"], lambda p: p["avg_price"])


def document_means(raw_docs: DataFrame) -> DataFrame:
    """Geometric and arithmetic means of each retail document's positive province prices."""
    docs = retail_documents(raw_docs)
    positive = F.filter(_province_prices(), lambda p: p > 0)
    n = F.size(positive)
    log_sum = F.aggregate(positive, F.lit(0.0), lambda acc, p: acc + F.ln(p))
    total = F.aggregate(positive, F.lit(0).cast("bigint"), lambda acc, p: acc + p)
    return docs.select(
        "doc_id", "commodity_id", "obs_day", n.cast("bigint").alias("provinces"),
        F.when(n > 0, F.exp(log_sum / n)).alias("geo_mean"),
        F.when(n > 0, total / n).alias("arith_mean"),
        F.col("doc.national.avg_price").alias("stated_price"))


def geometric_mean_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Geometric and arithmetic means of province prices beside the national figure."""
    return document_means(_docs(spark, input_dir))


def reconciliation(raw_docs: DataFrame) -> DataFrame:
    """Stated national average against the mean of each document's province prices."""
    docs = retail_documents(raw_docs)
    prices = F.filter(_province_prices(), lambda p: p.isNotNull())
    n = F.size(prices)
    total = F.aggregate(prices, F.lit(0).cast("bigint"), lambda acc, p: acc + p)
    out = docs.select("doc_id", "commodity_id", "obs_day",
                      F.col("doc.national.avg_price").alias("stated_price"),
                      F.when(n > 0, total / n).alias("province_mean"),
                      n.cast("bigint").alias("provinces"))
    return out.withColumn("diff_pct", F.try_divide(
        F.lit(100.0) * (F.col("stated_price") - F.col("province_mean")), F.col("province_mean")))


def national_price_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stated national average against the mean of the province averages."""
    return reconciliation(_docs(spark, input_dir))


def coverage(raw_docs: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Catalog provinces each retail document reports, and how many it misses.

    Reported ids are made distinct on the document row; their overlap with the
    catalog is an equi-join against the catalog ids (one row per catalog area,
    broadcast), and the catalog size is a scalar subquery.
    """
    docs = retail_documents(raw_docs)
    reported = F.array_distinct(F.filter(
        F.transform(F.filter(F.col("doc.provinces"), lambda p: p["avg_price"].isNotNull()),
                    lambda p: p["area_id"]),
        lambda a: a.isNotNull()))
    base = docs.select("doc_id", "commodity_id", "obs_day", reported.alias("_ids"))
    catalog_ids = (area_catalog_frame(catalogs).where(F.col("area_id").isNotNull())
                   .select("area_id").distinct())
    catalog_size = catalog_ids.agg(F.count(F.lit(1))).scalar()
    matched = (base.select("doc_id", F.explode("_ids").alias("area_id"))
               .join(F.broadcast(catalog_ids), "area_id", "inner")
               .groupBy("doc_id").agg(F.count(F.lit(1)).alias("_matched")))
    out = base.join(matched, "doc_id", "left")
    return out.select("doc_id", "commodity_id", "obs_day",
                      F.size("_ids").cast("bigint").alias("reported"),
                      catalog_size.cast("bigint").alias("catalog_areas"),
                      (catalog_size - F.coalesce(F.col("_matched"), F.lit(0))).cast("bigint")
                      .alias("missing"))


def commodity_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many catalog provinces each retail price document reports."""
    return coverage(_docs(spark, input_dir), read_table(spark, input_dir, "catalog_documents"))


def margins(raw_docs: DataFrame) -> DataFrame:
    """National producer, wholesale and retail prices of a commodity on one day."""
    docs = current_documents(raw_docs)
    nat = docs.select("level_id", "commodity_id", "obs_day", "fetched_at", "doc_id",
                      F.col("doc.national.avg_price").alias("price"))
    order = F.struct("fetched_at", "doc_id")

    def level(n: int):
        return F.max_by(F.when(F.col("level_id") == n, F.col("price")),
                        F.when(F.col("level_id") == n, order))

    agg = nat.groupBy("commodity_id", "obs_day").agg(
        F.count_if(F.col("level_id") == 1).alias("_l1"),
        F.count_if(F.col("level_id") == 3).alias("_l3"),
        level(1).alias("producer_price"), level(2).alias("wholesale_price"),
        level(3).alias("retail_price"))
    agg = agg.where((F.col("_l1") > 0) & (F.col("_l3") > 0))
    return agg.select("commodity_id", "obs_day", "producer_price", "wholesale_price",
                      "retail_price",
                      F.try_divide(F.lit(100.0) * (F.col("retail_price") - F.col("producer_price")),
                                   F.col("producer_price")).alias("margin_pct"))


def level_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Margin from producer to retail national price per commodity and day."""
    return margins(_docs(spark, input_dir))


def ceiling_periods(raw_docs: DataFrame) -> DataFrame:
    """Periods of constant ceiling per commodity and zone (zone 0 is the country)."""
    docs = retail_documents(raw_docs)
    rows = price_rows(docs, ("zone", "country"), extra=("obs_day",))
    obs = rows.select(
        "commodity_id", F.coalesce(F.col("zone"), F.lit(0)).cast("int").alias("zone"),
        F.col("obs_day").alias("day"), "doc_id",
        lenient_ceiling(F.col("ceiling_text")).alias("ceiling_price"),
    ).where(F.col("ceiling_price").isNotNull())
    series = Window.partitionBy("commodity_id", "zone").orderBy("day", "doc_id")
    same = Window.partitionBy("commodity_id", "zone", "ceiling_price").orderBy("day", "doc_id")
    islands = obs.withColumn("_grp", F.row_number().over(series) - F.row_number().over(same))
    return islands.groupBy("commodity_id", "zone", "ceiling_price", "_grp").agg(
        F.min("day").alias("valid_from"), F.max("day").alias("valid_to"),
        F.count(F.lit(1)).alias("observations")).select(
        "commodity_id", "zone", "ceiling_price", "valid_from", "valid_to", "observations")


def ceiling_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each commodity's ceiling per zone and for the country as constant periods."""
    return ceiling_periods(_docs(spark, input_dir))


def refetches(raw_docs: DataFrame) -> DataFrame:
    """Requests fetched successfully more than once, and whether the answer changed.

    Bodies are compared through their SHA-256 digest, computed before the
    shuffle, so only 32 bytes per fetch move instead of the whole body.
    """
    judged = parse_documents(raw_docs, keep_body=True)
    ok = F.col("accepted")
    agg = judged.groupBy(*REQUEST_KEY).agg(
        F.count_if(ok).alias("accepted_fetches"),
        F.count_distinct(F.when(ok, F.sha2(F.col("body"), 256))).alias("distinct_bodies"),
        F.min(F.when(ok, F.col("fetched_at"))).alias("first_fetched_at"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_fetched_at"))
    agg = agg.where(F.col("accepted_fetches") >= 2)
    return agg.withColumn("changed", F.col("distinct_bodies") > 1)


def refetch_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Requests fetched successfully more than once and whether the source revised them."""
    return refetches(_docs(spark, input_dir))


def threshold_fit(training: DataFrame) -> DataFrame:
    """Cut points t1 <= t2 on the percent gap that best reproduce the colours.

    With A_k(t) the number of label-k rows at or below t, the errors of (t1, t2)
    are N1 + N2 + (A2(t1) - A1(t1)) + (A3(t2) - A2(t2)).  For each candidate t2
    the best t1 is the running minimum of f(t) = A2(t) - A1(t) over t <= t2, so
    every pair is scored without enumerating pairs.

    Rows are first counted per distinct gap value (partial aggregation).  The
    prefix counts and the running minimum are then computed distributed: the
    values are range-partitioned, each partition runs its own ordered window,
    and per-partition totals (one row per partition) carry the offsets from the
    partitions before it.  No task ever holds all distinct values.
    """
    counts = training.groupBy(F.col("disparity_pct").alias("v")).agg(
        F.count_if(F.col("label") == 1).alias("n1"),
        F.count_if(F.col("label") == 2).alias("n2"),
        F.count_if(F.col("label") == 3).alias("n3"))
    parts = int(training.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, "v").withColumn("pid", F.spark_partition_id())
    inside = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(
        "pid", "v",
        F.sum("n1").over(inside).alias("a1"), F.sum("n2").over(inside).alias("a2"),
        F.sum("n3").over(inside).alias("a3"))
    local = local.withColumn("f", F.col("a2") - F.col("a1")).withColumn(
        "best_local", F.min(F.struct("f", "v")).over(inside))
    # Both uses below must see the same ranges, whose borders come from random samples.
    checkpoint_root(local.sparkSession)
    local = local.checkpoint()
    # One row per partition: its totals and its best (f, v); the prefix over
    # earlier partitions gives each partition its offsets.
    per_part = local.groupBy("pid").agg(
        F.max("a1").alias("t1"), F.max("a2").alias("t2"), F.max("a3").alias("t3"),
        F.min(F.struct("f", "v")).alias("pbest"))
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "pid",
        F.coalesce(F.sum("t1").over(before), F.lit(0)).alias("o1"),
        F.coalesce(F.sum("t2").over(before), F.lit(0)).alias("o2"),
        F.coalesce(F.sum("t3").over(before), F.lit(0)).alias("o3"),
        F.min(F.struct((F.col("pbest.f") + F.coalesce(F.sum("t2").over(before), F.lit(0))
                        - F.coalesce(F.sum("t1").over(before), F.lit(0))).alias("f"),
                       F.col("pbest.v").alias("v"))).over(before).alias("carry"))
    totals = per_part.agg(F.sum("t1").alias("N1"), F.sum("t2").alias("N2"),
                          F.sum("t3").alias("N3"))
    scored = local.join(F.broadcast(offsets), "pid")
    own_best = F.struct((F.col("best_local.f") + F.col("o2") - F.col("o1")).alias("f"),
                        F.col("best_local.v").alias("v"))
    best_t1 = F.when(F.col("carry").isNull(), own_best).otherwise(
        F.least(F.col("carry"), own_best))
    n12 = totals.select(F.col("N1") + F.col("N2")).scalar()
    n_all = totals.select(F.col("N1") + F.col("N2") + F.col("N3")).scalar()
    g = (F.col("a3") + F.col("o3")) - (F.col("a2") + F.col("o2"))
    candidates = scored.select(
        (n12 + best_t1["f"] + g).alias("errors"), best_t1["v"].alias("t1"),
        F.col("v").alias("t2"))
    best = candidates.agg(F.min(F.struct("errors", "t1", "t2")).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.t1").alias("green_max"), F.col("b.t2").alias("yellow_max"),
        n_all.cast("bigint").alias("training_rows"),
        F.col("b.errors").cast("bigint").alias("errors"))


def threshold_training_rows(raw_docs: DataFrame) -> DataFrame:
    """Province rows of retail documents with a stated gap and an exact green, yellow or red colour."""
    rows = retail_clean_frame(raw_docs).where(
        (F.col("area_level") == "province") & F.col("disparity_pct").isNotNull())
    label = (F.when(F.col("color") == "green", 1).when(F.col("color") == "yellow", 2)
             .when(F.col("color") == "red", 3))
    return rows.select("disparity_pct", label.alias("label")).where(F.col("label").isNotNull())


def status_threshold_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """The two gap cut points that best reproduce the source's colours."""
    return threshold_fit(threshold_training_rows(_docs(spark, input_dir)))


def ceiling_texts(raw_docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct ceiling text with its count and both parses."""
    docs = accepted_documents(raw_docs)
    doc_texts = price_rows(docs).select("ceiling_text")
    csv_texts = scan_lines(lines).select("ceiling_text")
    texts = doc_texts.unionByName(csv_texts).where(F.col("ceiling_text").isNotNull())
    agg = texts.groupBy("ceiling_text").agg(F.count(F.lit(1)).alias("occurrences"))
    return agg.select("ceiling_text", "occurrences",
                      lenient_ceiling(F.col("ceiling_text")).alias("lenient_price"),
                      strict_ceiling(F.col("ceiling_text")).alias("strict_price"))


def ceiling_parse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lenient and strict parses of every distinct ceiling text, with counts."""
    return ceiling_texts(_docs(spark, input_dir), read_table(spark, input_dir, "price_extracts"))


def extract_vs_documents(raw_docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed extract prices against retail document prices per day, area, commodity."""
    key = ("obs_date", "area_id", "commodity_id")
    nonnull = F.col("obs_date").isNotNull() & F.col("area_id").isNotNull() & \
        F.col("commodity_id").isNotNull()
    ext = (scan_lines(lines).where(nonnull & F.col("avg_price").isNotNull())
           .groupBy(*key).agg(F.min("avg_price").alias("extract_price")))
    docs = retail_documents(raw_docs)
    doc = (price_rows(docs, ("province",)).where(nonnull & F.col("avg_price").isNotNull())
           .groupBy(*key).agg(F.min("avg_price").alias("document_price")))
    out = ext.join(doc, list(key), "inner")
    return out.withColumn("equal", F.col("extract_price") == F.col("document_price"))


def extract_document_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Prices of the old CSV extracts against prices of the retail documents."""
    return extract_vs_documents(_docs(spark, input_dir),
                                read_table(spark, input_dir, "price_extracts"))
