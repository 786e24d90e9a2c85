"""Reading the raw input tables, one Parquet file or folder per table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

#: Scans of at most this many splits are spread over the cores before parsing.
FEW_SPLITS = 8

RAW_TABLES = (
    "price_documents",
    "price_requests",
    "price_extracts",
    "catalog_documents",
    "order_messages",
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``input_dir`` (``<input_dir>/<name>.parquet``).

    Raw rows carry JSON bodies whose parsing dominates the work.  A small table
    stored as one file with one row group gives a single scan split, which would
    parse everything in one task; such a scan is spread over the cluster's cores
    first.  At most ``FEW_SPLITS`` splits are ever moved, whatever the cluster's size;
    larger inputs are read as they are.
    """
    df = spark.read.parquet(table_location(input_dir, name))
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) read as they are
        return df
    if splits < cores and splits <= FEW_SPLITS:
        df = df.repartition(cores)
    return df


def table_location(input_dir: str, name: str) -> str:
    """Path of raw table ``name`` in ``input_dir``."""
    return posixpath.join(input_dir, f"{name}.parquet")


def stream_table(spark: SparkSession, input_dir: str, name: str, schema: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Raw table ``name`` as a file stream with a fixed schema.

    A stream source must name a folder or a pattern, so a single-file table is
    addressed through a one-character class that matches only its own name.
    """
    from pricestar.sources.storage import is_dir

    path = table_location(input_dir, name)
    if not is_dir(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
