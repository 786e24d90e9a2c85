"""Reading corpus tables and small helpers that several text operators share."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricestar.session import checkpoint_root

#: A key with more rows than ``HOT_ROWS`` and than one in ``HOT_KEYS`` of all rows is hot, so there
#: are never more than ``HOT_KEYS`` hot keys.
HOT_ROWS, HOT_KEYS = 1_000, 1_000_000


def read(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``input_dir``, one Parquet file or folder."""
    return spark.read.parquet(posixpath.join(input_dir, f"{name}.parquet"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later readers use the stored rows, also after executors were lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``table``, with the table's other columns.

    ``table`` has one row per key, of fixed-size columns, and counts the key's rows in ``uses``.
    Hot keys are broadcast, so their rows stay where they are instead of meeting in one task.
    """
    table = saved(table)
    total, most = table.agg(F.sum("uses"), F.max("uses")).first()
    limit = max(HOT_ROWS, (total or 0) // HOT_KEYS)
    if (most or 0) <= limit:
        return rows.join(table.drop("uses"), key)
    hot = F.broadcast(table.where(F.col("uses") > limit).drop("uses"))
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(table.drop("uses"), key))


def crc_bucket(column: Column | str, buckets: int) -> Column:
    """CRC-32 of the value as text, modulo ``buckets``: a split that never changes."""
    column = F.col(column) if isinstance(column, str) else column
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(buckets))


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """``text`` and ``target`` of at most ``rows`` labelled documents.

    The sample takes the labels with the smallest hashes of their ids, so it keeps the classes'
    proportions and is the same in every run.  ``rows`` also bounds what is broadcast.
    """
    chosen = (labels.select("doc_id", F.col(target).cast("int").alias("target"))
              .where(F.col("doc_id").isNotNull() & F.col("target").isin(0, 1))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
