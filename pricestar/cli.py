"""Command line: run one query or job and write its result.

    spark-submit --py-files pricestar.zip pricestar/__main__.py fact_daily_price \
        s3a://bucket/raw --output s3a://bucket/out/fact_daily_price
    python -m pricestar dim_status /data/raw --show 5

Without ``--output`` the first rows are shown.  The session comes from
``spark-submit``; its settings (warehouse, checkpoint folder, JDBC and API
options) are read as described in the README.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricestar.operators import (analytics, customers, dimensions, documents, estimates, fact, flatten, national,
                                 orders, prices, quality, revisions, series)
from pricestar.plans import (history, incremental, landed, load_checks, recovery, reports, requested, restated,
                             star, versions)
from pricestar.sources import extracts, price_api, requests
from pricestar.streaming import documents as stream_documents
from pricestar.streaming import events as stream_events
from pricestar.streaming import extracts as stream_extracts
from pricestar.streaming import ledger

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (documents, flatten, prices, dimensions, fact, quality, series, analytics, orders,
           extracts, requests, star, incremental, national, revisions, landed, reports, requested,
           history, versions, restated, customers, estimates,
           load_checks, recovery, price_api, stream_documents, stream_events, stream_extracts, ledger)


def available() -> dict[str, Query]:
    """Every query or job function: takes ``(spark, input_dir)``, returns a DataFrame."""
    found: dict[str, Query] = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") \
                    != module.__name__:
                continue
            hints = getattr(fn, "__annotations__", {})
            params = [k for k in hints if k != "return"]
            if (params[:2] == ["spark", "input_dir"] and hints.get("return") == "DataFrame"
                    and not name.startswith("read_")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the named query on the input folder, write or show it."""
    queries = available()
    parser = argparse.ArgumentParser(prog="pricestar", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("input_dir", help="folder holding one Parquet table per raw input")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pricestar-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.input_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
