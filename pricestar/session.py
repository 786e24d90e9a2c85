"""Locations a job writes to, taken from the caller's Spark session.

A cluster names its shared storage in the session: ``spark.checkpoint.dir`` for
lineage checkpoints and streaming progress, ``spark.sql.warehouse.dir`` (or the
more specific ``pricestar.warehouse.dir``) for stored tables.  Jobs never invent
machine-local folders; when only one of the two is configured, the other is a folder
inside it, which the session already treats as shared.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "pricestar.warehouse.dir"
JDBC_URL_CONF = "pricestar.jdbc.url"


def _get(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def _default_warehouse(spark: SparkSession) -> str:
    """The warehouse of a session that names none: a folder where Spark was started.

    The application may have changed its working folder since, so Spark is asked for its own.
    """
    folder = spark.sparkContext._jvm.java.io.File("spark-warehouse").getCanonicalFile()
    return folder.toURI().toString().rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding stored tables: ``pricestar.warehouse.dir`` or the SQL warehouse.

    Spark's default warehouse is a folder of the machine that started the session.  It may not be
    writable, and executors on other machines may not reach it, so tables of a session that names no
    warehouse are stored under ``spark.checkpoint.dir``, which all of them share.  Only a local
    session without either setting uses the default.
    """
    if named := _get(spark, WAREHOUSE_CONF):
        return named.rstrip("/")
    root = _get(spark, "spark.sql.warehouse.dir")
    if root is None:
        raise RuntimeError("set spark.sql.warehouse.dir or pricestar.warehouse.dir")
    if root.rstrip("/") == _default_warehouse(spark):
        if shared := _get(spark, "spark.checkpoint.dir"):
            root = posixpath.join(shared, "warehouse")
        elif spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("executors may not share the default warehouse folder; set "
                               "spark.sql.warehouse.dir, pricestar.warehouse.dir or spark.checkpoint.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is used.  The
    folder is also registered for ``DataFrame.checkpoint`` (Spark adds a
    per-application subfolder for those files); streaming checkpoints live
    directly under the named folder so that a restarted application finds them.
    """
    sc = spark.sparkContext
    root = _get(spark, "spark.checkpoint.dir")
    if root is None:
        root = posixpath.join(warehouse_root(spark), "_checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def table_path(spark: SparkSession, namespace: str, table: str) -> str:
    """Path of a stored table ``namespace.table`` under the warehouse folder."""
    return posixpath.join(warehouse_root(spark), f"{namespace}.db", table)


def stream_checkpoint(spark: SparkSession, name: str, sink: str) -> str:
    """Stable checkpoint of the named streaming query writing to ``sink``.

    Progress belongs to one sink: the location carries a digest of the sink path,
    so a query writing somewhere new starts from the beginning of its source.
    """
    digest = hashlib.sha1(sink.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return posixpath.join(checkpoint_root(spark), "streams", f"{name}-{digest}")


def run_scratch(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint root, unique to this run."""
    return posixpath.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex}")
