"""The price API read as a table: one final answer per requested level, commodity and day.

An item is asked for until an answer is accepted.  Items without one are asked for again in later
rounds, after waits that grow.  No task sleeps, every answer is stored before the next round, and a
failed call is an answer like any other, so neither a failure nor a stop loses the other items.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.operators.documents import REQUEST_KEY, judge_documents
from pricestar.sources.requests import (RESPONSE, Transport, expand_requests, fetch_documents,
                                        fetch_parallelism, session_transport, unanswered, with_fetch_id)
from pricestar.sources.storage import ParquetWarehouse, Scratch, input_namespace
from pricestar.sources.tables import read_table

#: Seconds before each further round of questions.
WAITS = (300, 600, 1200, 2400)
KEY = list(REQUEST_KEY)


def final_answers(wanted: DataFrame, answers: DataFrame, scratch: Scratch) -> DataFrame:
    """For each wanted item the first accepted answer, else the last one, and the answers used."""
    keys = wanted.select(*KEY).distinct()
    judged = scratch.keep(judge_documents(answers.join(keys, KEY, "left_semi")).select(
        *KEY, "doc_id", "fetched_at", "http_status", "accepted", "reason"))
    turn = F.struct("fetched_at", "doc_id")
    ends = judged.groupBy(*KEY).agg(
        F.coalesce(F.min(F.when(F.col("accepted"), turn)), F.max(turn)).alias("end"))
    used = (judged.join(ends, KEY).where(turn <= F.col("end")).groupBy(*KEY)
            .agg(F.count("*").alias("attempts"),
                 F.max_by(F.struct("doc_id", "http_status", "accepted", "reason"), turn).alias("answer")))
    found = keys.join(used, KEY, "left").select(
        *KEY, F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "answer.*")
    return found.join(answers.select("doc_id", "body"), "doc_id", "left").select(
        *KEY, "attempts", "doc_id", "http_status", "body",
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        F.when(F.col("attempts") == 0, "no_answer").otherwise(F.col("reason")).alias("reason"))


def ask_until_accepted(wanted: DataFrame, wh: ParquetWarehouse, transport: Transport,
                       waits: tuple[float, ...] = WAITS,
                       sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Ask the remote API for every item without an accepted answer; returns all stored answers."""
    spark = wanted.sparkSession
    for wait in (0, *waits):
        still = wanted
        if wh.exists("api_answers"):
            still = unanswered(wanted, wh.read("api_answers"))
            if still.isEmpty():
                break
        sleep(wait)
        fetched = with_fetch_id(fetch_documents(still, transport, fetch_parallelism(spark)))
        wh.write(fetched.select("doc_id", *KEY, *RESPONSE), "api_answers", mode="append")
    return wh.read("api_answers")


def price_api_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """One final answer per requested item: from the remote API that the session names, else from
    the stored documents, taken as its successive answers."""
    wh = ParquetWarehouse(spark, input_namespace("price_api", input_dir))
    wanted = expand_requests(read_table(spark, input_dir, "price_requests"))
    transport = session_transport(spark)
    answers = (ask_until_accepted(wanted, wh, transport) if transport
               else read_table(spark, input_dir, "price_documents"))
    with Scratch(spark) as scratch:
        wh.write(final_answers(wanted, answers, scratch), "final_answers")
    return wh.read("final_answers")
