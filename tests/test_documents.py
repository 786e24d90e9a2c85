"""Judging, flattening and cleaning price documents on invented rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pricestar.functions.ceilings import lenient_ceiling, strict_ceiling
from pricestar.functions.labels import status_label
from pricestar.operators.documents import (accepted_documents, judge_documents,
                                           latest_from_judged)
from pricestar.operators.fact import fact_with_dates
from pricestar.operators.flatten import price_rows
from tests.fixtures import DELETE, GOLDEN, document_row, documents_df, golden, ts


def _reasons(spark, rows):
    out = judge_documents(documents_df(spark, rows)).select("doc_id", "reason").collect()
    return {r.doc_id: r.reason for r in out}


def test_golden_document_gives_the_expected_fact(spark):
    raw = documents_df(spark, [document_row(1, GOLDEN)])
    fact, dates = fact_with_dates(raw)
    assert [tuple(r) for r in dates.collect()] == [(1, dt.date(2024, 3, 4), 3, 4, 2)]
    got = sorted(
        (r.area_level, r.area_id, r.avg_price, r.ceiling_price, r.disparity_pct, r.status_id,
         r.date_id, r.commodity_id)
        for r in fact.collect())
    want = sorted([
        ("province", 1, 9800, 10000, -2.0, 1, 1, 7),
        ("province", 2, 10660, 10400, 2.5, 2, 1, 7),
        ("province", 3, 11340, 10800, 5.0, None, 1, 7),
        ("zone", 1007, 9800, 10000, -2.0, 1, 1, 7),
        ("zone", 1008, 10660, 10400, 2.5, 2, 1, 7),
        ("zone", 1009, 11340, 10800, 5.0, 2, 1, 7),
        ("country", 1006, 10600, 10000, 6.0, 3, 1, 7),
    ], key=lambda r: (r[0], r[1]))
    assert sorted(got, key=lambda r: (r[0], r[1])) == want


def test_zone_source_ids_are_kept_beside_the_roll_up_ids(spark):
    docs = accepted_documents(documents_df(spark, [document_row(1, GOLDEN)]))
    zones = price_rows(docs, ("zone",)).select("zone", "source_id", "area_id").collect()
    assert sorted(tuple(r) for r in zones) == [(1, 2, 1007), (2, 3, 1008), (3, 4, 1009)]


def test_rejection_reasons_in_order(spark):
    two_zones = golden(detail__zona=GOLDEN["detail"]["zona"][:2],
                       request_data__setting_harga=GOLDEN["request_data"]["setting_harga"][1:])
    unequal = golden(detail__zona=GOLDEN["detail"]["zona"][:2])
    text_price = golden(data__0__rata_rata_geometrik="9800")
    decimal_price = golden(data__0__rata_rata_geometrik=9800.0)
    decimal_country = golden(detail__hargaratarata=10600.5)
    rows = [
        document_row(1, GOLDEN),
        document_row(2, None, http_status=429),
        document_row(3, '{"message":"Server Error"}', http_status=500),
        document_row(4, json.dumps(GOLDEN)[:80]),  # truncated body, made up for the test
        document_row(5, "[1, 2]"),
        document_row(6, golden(data=[])),
        document_row(7, golden(data=DELETE)),
        document_row(8, unequal),
        document_row(9, text_price),
        document_row(10, decimal_price),
        document_row(11, decimal_country),
        document_row(12, two_zones),
        document_row(13, golden(data__0__province_id=None)),
        document_row(14, golden(request_data__setting_harga=[])),
    ]
    assert _reasons(spark, rows) == {
        1: None, 2: "fetch_error", 3: "fetch_error", 4: "malformed_json", 5: "malformed_json",
        6: "no_data", 7: "no_data", 8: "zone_mismatch", 9: "bad_number", 10: "bad_number",
        11: "bad_number", 12: None, 13: None, 14: "zone_mismatch",
    }


def test_any_number_of_zones(spark):
    four = golden(
        detail__zona=GOLDEN["detail"]["zona"] + [GOLDEN["detail"]["zona"][0]],
        request_data__setting_harga=(GOLDEN["request_data"]["setting_harga"][:3]
                                     + [{"id": 9, "komoditas_id": 7, "harga_provinsi": "9.000"}]
                                     + GOLDEN["request_data"]["setting_harga"][3:]))
    docs = accepted_documents(documents_df(spark, [document_row(1, four)]))
    zones = price_rows(docs, ("zone",)).orderBy("zone").collect()
    assert [r.area_id for r in zones] == [1007, 1008, 1009, 1010]
    assert zones[3].ceiling_text == "9.000" and zones[3].source_id == 9


def test_rejected_refetch_never_displaces_an_accepted_one(spark):
    rows = [
        document_row(1, GOLDEN, fetched_at=ts(5, 1)),
        document_row(2, golden(detail__hargaratarata=10700), fetched_at=ts(5, 2)),
        document_row(3, None, http_status=500, fetched_at=ts(6, 1)),
        document_row(4, GOLDEN, fetched_at=ts(5, 2)),
    ]
    latest = latest_from_judged(judge_documents(documents_df(spark, rows))).collect()
    assert len(latest) == 1
    assert latest[0].doc_id == 4  # equal fetched_at: the larger doc_id wins
    assert (latest[0].fetches, latest[0].accepted_fetches) == (4, 3)


def test_ceiling_text_rules(spark):
    cases = [("14.200", 14200, 14200), ("14200", 14200, 14200), ("  14.200  ", 14200, 14200),
             ("1.250.000", 1250000, 1250000), ("14200.0", 142000, None), ("14.2", 142, None),
             ("14.200,50", None, None), ("Rp 14.200", None, None), ("-", None, None),
             ("", None, None), (None, None, None), ("9.999.999.999", None, None),
             ("14200\n", None, None), ("+14200", 14200, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t STRING")
    got = df.select("t", lenient_ceiling(F.col("t")).alias("l"),
                    strict_ceiling(F.col("t")).alias("s")).collect()
    assert [(r.t, r.l, r.s) for r in got] == cases


def test_colour_labels_are_exact(spark):
    colours = ["green", "yellow", "red", "GREEN", "grey", "", None, " green"]
    df = spark.createDataFrame([(c,) for c in colours], "c STRING")
    got = [r.s for r in df.select(status_label(F.col("c")).alias("s")).collect()]
    assert got == ["Aman", "Waspada", "Intervensi"] + ["tidak diketahui"] * 5


def test_dates_unsorted_repeated_with_gap_and_null(spark):
    docs = []
    for i, day in enumerate(["2024-03-09", "2024-03-04", "2024-03-09", "2024-03-06", None]):
        body = golden(data__0__date=day, data__1__date=day, data__2__date=day)
        docs.append(document_row(i + 1, body, period_date=f"0{i + 1}/03/2024"))
    _, dates = fact_with_dates(documents_df(spark, docs))
    got = [(r.date_id, r.obs_date.isoformat()) for r in dates.orderBy("date_id").collect()]
    assert got == [(1, "2024-03-04"), (2, "2024-03-06"), (3, "2024-03-09")]
