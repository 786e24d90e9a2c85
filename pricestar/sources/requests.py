"""Backfill requests: expand them to days, fetch the price API, resume after a stop.

The API is asked for one price level, commodity and day per request.  A backfill
table lists ranges of days; :func:`expand_requests` turns them into fetch
requests, and :func:`fetch_documents` runs the HTTP calls inside
``mapInPandas``.  Concurrency is bounded by the number of partitions, and every
response is stored as a row (body or error) before anything is derived from it.
"""

from __future__ import annotations

import datetime as _dt
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.operators.documents import REQUEST_KEY, judge_documents
from pricestar.sources.storage import ParquetWarehouse, input_namespace
from pricestar.sources.tables import read_table

API_URL_CONF = "pricestar.api.url"
API_PARALLELISM_CONF = "pricestar.api.parallelism"
API_TIMEOUT_SECONDS = 30
CATALOGS = ("provinces", "commodities")
# Query parameter names of the price API: price level, commodity and day.
API_PARAMS = {"level_id": "level_harga_id", "commodity_id": "komoditas_id",
              "period_date": "period_date"}

FETCH_SCHEMA = ("level_id INT, commodity_id INT, period_date STRING, fetched_at TIMESTAMP, "
                "http_status INT, body STRING, error STRING")

Transport = Callable[[str, dict], tuple[int | None, str | None, str | None]]


def expand_requests(requests: DataFrame) -> DataFrame:
    """One row per request and day; none when the end precedes the start."""
    last = F.coalesce(F.col("end_date"), F.col("start_date"))
    days = F.when(last >= F.col("start_date"), F.sequence("start_date", last))
    out = requests.select("request_id", "level_id", "commodity_id", "requested_at",
                          F.explode(days).alias("obs_day"))
    return out.withColumn("period_date", F.date_format("obs_day", "dd/MM/yyyy"))


def request_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill requests expanded to one fetch request per day."""
    out = expand_requests(read_table(spark, input_dir, "price_requests"))
    return out.select("request_id", "level_id", "commodity_id", "obs_day", "period_date")


def http_transport(url: str, catalog_urls: dict[str, str] | None = None) -> Transport:
    """GET ``url``, or a catalog's own address; errors are returned, not raised."""

    def call(endpoint: str, params: dict) -> tuple[int | None, str | None, str | None]:
        query = urllib.parse.urlencode({API_PARAMS[k]: v for k, v in params.items()})
        try:
            with urllib.request.urlopen(f"{(catalog_urls or {}).get(endpoint, url)}?{query}", timeout=API_TIMEOUT_SECONDS) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), None
        except Exception as exc:  # network failures become error rows
            return None, None, f"{type(exc).__name__}: {exc}"

    return call


def unconfigured_transport(_: str, __: dict) -> tuple[None, None, str]:
    """Transport used when no endpoint is configured: every call is an error row."""
    return None, None, f"no price API endpoint configured ({API_URL_CONF})"


def fetch_documents(wanted: DataFrame, transport: Transport, parallelism: int = 8) -> DataFrame:
    """Fetch every distinct request once; one row per fetch with body or error.

    ``parallelism`` partitions bound the number of concurrent calls.
    """
    keys = wanted.select(*REQUEST_KEY).distinct().repartition(parallelism, *REQUEST_KEY)
    # Ship this module's code with the task, so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                params = {"level_id": int(row.level_id), "commodity_id": int(row.commodity_id),
                          "period_date": row.period_date}
                # One response at a time, so a task never holds more than one body.
                yield pd.DataFrame([(*row, *_answer(transport, "price", params))],
                                   columns=[*pdf.columns, *RESPONSE])

    return keys.mapInPandas(run, FETCH_SCHEMA)


RESPONSE = ("fetched_at", "http_status", "body", "error")


def _answer(transport: Transport, endpoint: str, params: dict) -> tuple:
    """Time, status, body and error of one call."""
    return pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)), *transport(endpoint, params)


def fetch_catalogs(spark: SparkSession, transport: Transport) -> DataFrame:
    """One fetch of each catalog, in the layout of ``catalog_documents``."""
    rows = []
    for catalog in CATALOGS:
        fetched_at, status, body, _ = _answer(transport, catalog, {})
        rows.append((catalog, fetched_at.to_pydatetime(), status, body))
    fetched = spark.createDataFrame(rows, "catalog STRING, fetched_at TIMESTAMP, http_status INT, body STRING")
    return fetched.withColumn("doc_id", F.abs(F.xxhash64("catalog", "fetched_at")))


def session_transport(spark: SparkSession) -> Transport | None:
    """Calls to the API whose address the session names; None without one."""
    url = spark.conf.get(API_URL_CONF, None)
    return http_transport(url, {c: spark.conf.get(f"pricestar.api.{c}.url", None) or f"{url}/{c}"
                                for c in CATALOGS}) if url else None


def fetch_parallelism(spark: SparkSession) -> int:
    """Concurrent calls that the session allows."""
    return int(spark.conf.get(API_PARALLELISM_CONF, "8"))


def with_fetch_id(fetched: DataFrame) -> DataFrame:
    """Responses with a ``doc_id`` derived from the request and the fetch time."""
    return fetched.withColumn("doc_id", F.abs(F.xxhash64(*REQUEST_KEY, "fetched_at")))


def unanswered(wanted: DataFrame, responses: DataFrame) -> DataFrame:
    """Wanted requests without an accepted response."""
    done = judge_documents(responses).where("accepted").select(*REQUEST_KEY)
    return wanted.join(done, list(REQUEST_KEY), "left_anti")


def api_backfill(spark: SparkSession, input_dir: str,
                 transport: Transport | None = None) -> DataFrame:
    """Fetch every requested day from the price API and store the raw responses.

    The endpoint comes from the session setting ``pricestar.api.url``; without it
    every request is stored as an error row.  Output columns: ``doc_id, level_id,
    commodity_id, period_date, fetched_at, http_status, body, error``.  Responses are
    appended to the ``api_fetches`` table of the input's raw namespace, and the stored rows
    are returned, so nothing downstream repeats the calls.  A rerun fetches only the
    requests that have no accepted response yet.
    """
    transport = transport or session_transport(spark) or unconfigured_transport
    wh = ParquetWarehouse(spark, input_namespace("raw", input_dir))
    wanted = expand_requests(read_table(spark, input_dir, "price_requests"))
    if wh.exists("api_fetches"):
        wanted = unanswered(wanted, wh.read("api_fetches"))
    fetched = with_fetch_id(fetch_documents(wanted, transport, fetch_parallelism(spark)))
    wh.write(fetched.select("doc_id", *REQUEST_KEY, *RESPONSE), "api_fetches", mode="append")
    return wh.read("api_fetches")


def resume_list(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Requested days with no accepted document yet, with their fetch attempts."""
    wanted = expand_requests(requests).groupBy(*REQUEST_KEY).agg(
        F.min("obs_day").alias("obs_day"), F.min("requested_at").alias("first_requested_at"))
    judged = judge_documents(documents)
    attempts = judged.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("accepted")).alias("_ok"))
    out = wanted.join(attempts, list(REQUEST_KEY), "left")
    out = out.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return out.select(*REQUEST_KEY, "obs_day",
                      F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                      "first_requested_at")


def backfill_resume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Requested days that still lack an accepted document, to fetch next."""
    return resume_list(read_table(spark, input_dir, "price_requests"),
                       read_table(spark, input_dir, "price_documents"))
