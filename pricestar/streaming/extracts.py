"""Loading CSV price extracts continuously as they land.

Every micro-batch keeps its usable rows in ``landed_rows``, the landing times of its files in
``landed_files`` and its unusable or malformed lines in ``bad_lines``.  Each of these is keyed by
the batch, so a repeated batch replaces itself.  ``extract_prices`` holds, for each day and
commodity, the rows of the file that landed last.  It is derived from the kept rows, so the order in
which files arrive does not matter, and only months that a batch touches are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.labels import status_id
from pricestar.operators.prices import clean
from pricestar.plans.star import area_level_of_id
from pricestar.session import stream_checkpoint
from pricestar.sources.extracts import scan_lines
from pricestar.sources.storage import ParquetWarehouse, Scratch, ensure_dir, input_namespace
from pricestar.sources.tables import stream_table

LINE_SCHEMA = "extract_id BIGINT, line_no INT, line STRING, landed_at TIMESTAMP"
PRICE_SCHEMA = ("extract_id BIGINT, line_no INT, obs_date DATE, area_level STRING, area_id INT, "
                "commodity_id INT, avg_price INT, ceiling_price INT, disparity_pct DOUBLE, status_id INT")
#: Stored tables.  Readers name the columns, as a table without rows has no files.
SCHEMAS = {
    "landed_rows": f"{PRICE_SCHEMA}, obs_month DATE, batch_id BIGINT",
    "landed_files": "extract_id BIGINT, landed_at TIMESTAMP, batch_id BIGINT",
    "bad_lines": "extract_id BIGINT, line_no INT, line STRING, loaded BOOLEAN, batch_id BIGINT",
    "extract_prices": f"{PRICE_SCHEMA}, obs_month DATE",
}
#: A row without one of these says nothing about a price.
NEEDED = ("obs_date", "area_id", "commodity_id", "avg_price")
#: One price list: the unit that a newer file replaces.
PRICE_LIST = ["obs_date", "commodity_id"]


def stored(wh: ParquetWarehouse, table: str) -> DataFrame:
    """A stored table of the extract stream, also before its first row."""
    return wh.spark.read.schema(SCHEMAS[table]).parquet(wh.path(table))


def priced_rows(lines: DataFrame) -> DataFrame:
    """Typed price rows of extract lines, with their text and whether they are ``loaded``."""
    usable = F.lit(True)
    for column in NEEDED:
        usable = usable & F.col(column).isNotNull()
    return clean(scan_lines(lines, extra=("line",))).withColumns({
        "loaded": usable, "area_level": area_level_of_id(F.col("area_id")),
        "status_id": status_id(F.col("status")), "obs_month": F.trunc("obs_date", "month")})


def newest_lists(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of the file that landed last, for every day and commodity."""
    landed = files.groupBy("extract_id").agg(F.max("landed_at").alias("landed_at"))
    offered = rows.select(*PRICE_LIST, "extract_id").distinct().join(landed, "extract_id")
    chosen = offered.groupBy(*PRICE_LIST).agg(
        F.max(F.struct("landed_at", "extract_id"))["extract_id"].alias("extract_id"))
    return rows.join(chosen, [*PRICE_LIST, "extract_id"], "left_semi")


def load_batch(wh: ParquetWarehouse, lines: DataFrame, batch_id: int) -> None:
    """Keep one micro-batch of lines and renew the price lists of the months it touches."""
    with Scratch(wh.spark) as scratch:
        lines = scratch.keep(lines)
        rows = scratch.keep(priced_rows(lines).withColumn("batch_id", F.lit(batch_id).cast("long")))
        files = lines.groupBy("extract_id").agg(F.max("landed_at").alias("landed_at"))
        before = stored(wh, "landed_files").where(F.col("batch_id") != batch_id)
        continued = scratch.keep(files.join(before, "extract_id", "left_semi"))

        def keep(df: DataFrame, table: str, *partitions: str) -> None:
            wh.write(df, table, partition_by=partitions, dynamic=True)

        keep(files.withColumn("batch_id", F.lit(batch_id).cast("long")), "landed_files", "batch_id")
        keep(rows.where(~F.col("loaded") | F.col("malformed"))
             .select("extract_id", "line_no", "line", "loaded", "batch_id"), "bad_lines", "batch_id")
        columns = stored(wh, "landed_rows").columns
        keep(rows.where("loaded").select(*columns).repartition("obs_month"),
             "landed_rows", "obs_month", "batch_id")

        # A file whose lines go on in this batch may have landed later than known so far.
        touched = rows.where("loaded").select("obs_month")
        if not continued.isEmpty():
            touched = touched.union(stored(wh, "landed_rows").join(continued, "extract_id", "left_semi")
                                    .select("obs_month"))
        months = [r.obs_month for r in touched.distinct().collect()]  # bounded by the calendar
        if months:
            kept = stored(wh, "landed_rows").where(F.col("obs_month").isin(months)).drop("batch_id")
            renewed = newest_lists(kept, stored(wh, "landed_files"))
            keep(renewed.repartition("obs_month", F.pmod("extract_id", F.lit(8))), "extract_prices", "obs_month")


def load_extract_stream(stream: DataFrame, wh: ParquetWarehouse, checkpoint: str) -> DataFrame:
    """Load what has landed since the last run; returns the stored prices."""
    for table in SCHEMAS:
        ensure_dir(wh.spark, wh.path(table))
    query = (stream.writeStream.foreachBatch(lambda lines, batch_id: load_batch(wh, lines, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return stored(wh, "extract_prices").drop("obs_month")


def extract_stream_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load landed extract files once each; newer files replace the prices of older ones."""
    wh = ParquetWarehouse(spark, input_namespace("extract_stream_dw", input_dir))
    stream = stream_table(spark, input_dir, "price_extracts", LINE_SCHEMA)
    return load_extract_stream(stream, wh, stream_checkpoint(spark, "extract_stream_load",
                                                             wh.path("extract_prices")))
