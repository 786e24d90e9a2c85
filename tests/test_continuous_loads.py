"""Landed files as a stream, final answers of the price API, and key checks after every load."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import Window, functions as F
from pricestar.operators.documents import judge_documents
from pricestar.sources.extracts import scan_lines
from pricestar.sources.price_api import ask_until_accepted, final_answers
from pricestar.sources.requests import expand_requests
from pricestar.sources.storage import ParquetWarehouse, Scratch
from pricestar.streaming.extracts import LINE_SCHEMA, load_extract_stream, stored
from tests.fixtures import golden


@pytest.fixture(params=["sf0.001", "odd"])
def source(spark, data_dir, request):
    return lambda name: spark.read.parquet(os.path.join(data_dir, request.param, f"{name}.parquet"))


def test_newest_file_gives_each_price_list_in_any_order(spark, source, tmp_path):
    lines = source("price_extracts")
    landed = {r.extract_id: r.at for r in lines.groupBy("extract_id").agg(F.max("landed_at").alias("at")).collect()}
    scanned = scan_lines(lines, extra=("line",)).collect()
    usable = [r for r in scanned if None not in (r.obs_date, r.area_id, r.commodity_id, r.avg_price)]
    newest = {}
    for r in usable:
        key = (r.obs_date, r.commodity_id)
        newest[key] = max(newest.get(key, (landed[r.extract_id], r.extract_id)), (landed[r.extract_id], r.extract_id))
    want = Counter((r.extract_id, r.line_no, r.avg_price) for r in usable
                   if newest[r.obs_date, r.commodity_id][1] == r.extract_id)

    inbox, wh = str(tmp_path / "inbox"), ParquetWarehouse(spark, "x", str(tmp_path / "dw"))
    stream = lambda: spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
    newest_first = F.percent_rank().over(Window.orderBy(F.desc("landed_at"), "line_no"))
    placed = lines.withColumn("turn", newest_first).cache()
    for low, high in ((0, 0.5), (0.5, 2)):  # the second half arrives after a stop
        part = placed.where((F.col("turn") >= low) & (F.col("turn") < high)).drop("turn")
        part.coalesce(1).write.mode("append").parquet(inbox)
        got = load_extract_stream(stream(), wh, str(tmp_path / "progress"))
    assert want and Counter((r.extract_id, r.line_no, r.avg_price) for r in got.collect()) == want
    load_extract_stream(stream(), wh, str(tmp_path / "progress"))
    assert stored(wh, "extract_prices").count() == sum(want.values())
    bad = Counter((r.extract_id, r.line_no, r.line) for r in scanned if r.malformed or r not in usable)
    assert Counter((r.extract_id, r.line_no, r.line) for r in stored(wh, "bad_lines").collect()) == bad


def test_final_answer_is_the_first_accepted_else_the_last(spark, source):
    wanted, documents = expand_requests(source("price_requests")), source("price_documents")
    answers = {}
    for r in sorted(judge_documents(documents).collect(), key=lambda r: (r.fetched_at, r.doc_id)):
        answers.setdefault((r.level_id, r.commodity_id, r.period_date), []).append(r)
    want = {}
    for r in wanted.collect():
        key, used = (r.level_id, r.commodity_id, r.period_date), []
        for answer in answers.get(key, []):
            used.append(answer)
            if answer.accepted:
                break
        want[key] = (len(used), used[-1].doc_id, used[-1].reason) if used else (0, None, "no_answer")
    with Scratch(spark) as scratch:
        got = final_answers(wanted, documents, scratch).collect()
    assert {(r.level_id, r.commodity_id, r.period_date): (r.attempts, r.doc_id, r.reason) for r in got} == want
    assert len(got) == len(want)


def test_remote_api_is_asked_again_after_growing_waits(spark, tmp_path):
    wanted = spark.createDataFrame([(3, 7, "04/03/2024"), (3, 8, "04/03/2024")],
                                   "level_id INT, commodity_id INT, period_date STRING")
    calls, body = str(tmp_path), json.dumps(golden())

    def transport(_, params):  # commodity 7 fails twice, commodity 8 always
        name = os.path.join(calls, f"asked-{params['commodity_id']}")
        with open(name, "a") as file:
            file.write("x")
        if params["commodity_id"] == 7 and os.path.getsize(name) > 2:
            return 200, body, None
        return None, None, "made-up failure"

    waits = []
    wh = ParquetWarehouse(spark, "x", str(tmp_path / "dw"))
    answers = ask_until_accepted(wanted, wh, transport, waits=(5, 10, 20), sleep=waits.append)
    with Scratch(spark) as scratch:
        got = {r.commodity_id: r for r in final_answers(wanted, answers, scratch).collect()}
    assert waits == [0, 5, 10, 20]
    assert (got[7].attempts, got[7].accepted, got[7].body) == (3, True, body)
    assert (got[8].attempts, got[8].accepted, got[8].reason) == (4, False, "fetch_error")
