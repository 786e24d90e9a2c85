"""Writing warehouse tables: Parquet folders, catalog tables or a JDBC database.

A warehouse is a namespace of tables.  :class:`ParquetWarehouse` keeps each table
as a Parquet folder under the session's warehouse directory; the JDBC writer
appends to a database given by URL and connection properties.  Reading a table
while overwriting it is done through a reliable checkpoint of the new rows, so
lineage is cut and the old files can be replaced safely.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.session import checkpoint_root, table_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` (and its parents) if it is absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def input_namespace(namespace: str, input_dir: str) -> str:
    """Namespace of the tables a job derives from one input folder.

    Jobs that keep state between runs (date keys, ledgers, stream checkpoints)
    must never mix two inputs, so the namespace carries a digest of the input.
    """
    digest = hashlib.sha1(input_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{namespace}_{digest}"


def _new_table_path(spark: SparkSession) -> str:
    return posixpath.join(checkpoint_root(spark), "tables", uuid.uuid4().hex)


class Scratch:
    """Tables a job materializes for its own use, removed when it is done with them.

    Use as a context manager; only folders written through :meth:`keep` in this
    run are removed, so nothing the caller named is ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once to a new folder under the checkpoint folder and read it."""
        path = _new_table_path(self.spark)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)
        self.paths = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it.

    This cuts lineage (before a table that was read is replaced, or before a
    result is used several times) and computes the input only once, where
    ``DataFrame.checkpoint`` would compute it twice.  The folder is new for
    every call, under ``<spark.checkpoint.dir>/tables``.  The returned DataFrame reads
    it, so it stays until the application ends and is removed then; jobs use
    :class:`Scratch` for their own steps.
    """
    spark = df.sparkSession
    path = _new_table_path(spark)
    df.write.parquet(path)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hpath)
    return spark.read.parquet(path)


# Target rows per file when a table is written partitioned by a key.
ROWS_PER_FILE = 1_000_000


def partitioned_for_write(df: DataFrame, key: str, spread_by: tuple[str, ...],
                          rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Arrange rows so each key folder is written by tasks sized by its row count.

    A key with ``n`` rows is spread over ``ceil(n / rows_per_file)`` tasks by a
    hash of ``spread_by``; a key holding a large share of the rows therefore
    gets many tasks and small keys one file each.  The count table has one row
    per key (days of a calendar), so it is broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).select(
        key, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_file))).alias("_b"))
    salted = df.join(F.broadcast(counts), df[key].eqNullSafe(counts[key]), "left") \
        .drop(counts[key])
    salt = F.pmod(F.xxhash64(*spread_by), F.coalesce(F.col("_b"), F.lit(1)))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted.repartition(parts, key, salt).drop("_b")


@dataclass
class ParquetWarehouse:
    """Tables stored as Parquet folders ``<warehouse>/<namespace>.db/<table>``."""

    spark: SparkSession
    namespace: str
    root: str | None = None
    written: list[str] = field(default_factory=list)

    def path(self, table: str) -> str:
        if self.root is not None:
            return posixpath.join(self.root, table)
        return table_path(self.spark, self.namespace, table)

    def create_namespace(self) -> None:
        base = self.root if self.root is not None else posixpath.dirname(self.path("x"))
        ensure_dir(self.spark, base)

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def write(self, df: DataFrame, table: str, mode: str = "overwrite",
              partition_by: tuple[str, ...] = (), dynamic: bool = False) -> None:
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(table))
        self.written.append(table)


@dataclass
class JdbcWarehouse:
    """Tables in a database reached through JDBC, appended in batches."""

    url: str
    properties: dict
    batch_size: int = 10_000
    num_partitions: int = 8
    written: list[str] = field(default_factory=list)

    def write(self, df: DataFrame, table: str, mode: str = "append",
              partition_by: tuple[str, ...] = (), dynamic: bool = False) -> None:
        # The shuffle keeps the work before it parallel; only the connections are few.
        (df.repartition(self.num_partitions).write.mode(mode)
         .option("batchsize", self.batch_size).option("numPartitions", self.num_partitions)
         .option("truncate", "true")
         .jdbc(self.url, table, properties=self.properties))
        self.written.append(table)


def write_in_order(sink, tables: list[tuple[str, DataFrame]], mode: str,
                   partition_by: dict[str, tuple[str, ...]] | None = None) -> None:
    """Write tables one after another; the first failure stops the rest."""
    partition_by = partition_by or {}
    for name, df in tables:
        sink.write(df, name, mode=mode, partition_by=partition_by.get(name, ()))
