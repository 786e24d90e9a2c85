"""Index, forecast, revisions, roll-up check and wide report against hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricestar.operators import national, revisions
from pricestar.operators.documents import accepted_documents, retail_documents
from pricestar.operators.fact import fact_daily_price
from pricestar.operators.quality import Star
from pricestar.plans.reports import wide_prices
from pricestar.plans.star import read_landed_csv, write_csv
from tests.compare import spark_rows
from tests.fixtures import GOLDEN, document_row, documents_df, golden, ts


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def test_index_chains_equal_weighted_changes(spark):
    prices = spark.createDataFrame(
        [(1, day(1), 100), (1, day(3), 400), (2, day(2), 50), (2, day(3), 50), (3, day(6), 9), (4, day(1), 7)],
        "commodity_id INT, obs_day DATE, price INT")
    sectors = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a")], "commodity_id INT, sector_name STRING")
    assert spark_rows(national.chained_index(prices, sectors)) == [
        ("a", "2024-03-01", 0, 100.0), ("a", "2024-03-02", 1, 100.0), ("a", "2024-03-03", 2, 200.0),
        ("a", "2024-03-04", 0, 200.0), ("a", "2024-03-05", 0, 200.0), ("a", "2024-03-06", 0, 200.0),
        (None, "2024-03-01", 0, 100.0)]


def test_forecast_uses_the_past_week_only(spark):
    prices = spark.createDataFrame([(1, day(1), 100), (1, day(7), 200), (1, day(8), 400)],
                                   "commodity_id INT, obs_day DATE, price INT")
    assert spark_rows(national.week_ahead(prices)) == [
        (1, "2024-03-01", 100, "2024-03-08", 400, 100.0), (1, "2024-03-07", 200, "2024-03-14", None, 175.0),
        (1, "2024-03-08", 400, "2024-03-15", None, 350.0)]


def test_price_versions_end_with_a_change_or_a_gap(spark):
    changed, without = golden(data__0__rata_rata_geometrik=9900), golden(data__0__rata_rata_geometrik=None)
    bodies = [GOLDEN, GOLDEN, changed, GOLDEN, without, GOLDEN]
    rows = [document_row(i + 1, b, fetched_at=ts(5, i)) for i, b in enumerate(bodies)]
    rows.append(document_row(0, changed, fetched_at=ts(5, 0)))  # same time, smaller id: ignored
    found = revisions.price_versions(accepted_documents(documents_df(spark, rows)))
    versions = found.where("area_id = 1").orderBy("known_from").select(
        "avg_price", F.hour("known_from"), F.hour("known_to"), "fetches")
    assert [tuple(r) for r in versions.collect()] == [
        (9800, 0, 2, 2), (9900, 2, 3, 1), (9800, 3, 4, 1), (9800, 5, None, 1)]
    assert [tuple(r) for r in found.where("area_id = 2").select("fetches", "known_to").collect()] == [(6, None)]


def test_rollups_are_checked_against_their_provinces(spark):
    docs = retail_documents(documents_df(spark, [document_row(1, golden(detail__zona__1__rata_rata=11000))]))
    rows = revisions.rollup_drift(docs).orderBy("zone").collect()
    assert [(r.zone, r.stated_price, r.provinces, r.drifts, r.document_drifts) for r in rows] == [
        (0, 10600, 3, False, True), (1, 9800, 1, False, True), (2, 11000, 1, True, True), (3, 11340, 1, False, True)]
    assert rows[0].province_mean == pytest.approx(10600) and rows[2].diff_pct == pytest.approx(34000 / 10660)


def test_wide_report_keeps_every_fact_row_once(spark):
    fact = spark.createDataFrame([("province", 1, 7, 10, 9, 1.0, 1, 2), ("zone", None, 8, 11, 9, 1.0, None, None)],
                                 "area_level STRING, area_id INT, commodity_id INT, avg_price INT, "
                                 "ceiling_price INT, disparity_pct DOUBLE, date_id INT, status_id INT")
    star = Star(spark.createDataFrame([(1, day(4))], "date_id INT, obs_date DATE"),
                spark.createDataFrame([(7, "b", None), (7, "a", "s")],
                                      "commodity_id INT, commodity_name STRING, sector_name STRING"),
                spark.createDataFrame([(1, " A ", "y"), (None, "x", "n")],
                                      "area_id INT, area_name STRING, is_producer STRING"),
                spark.createDataFrame([(2, "Waspada", "text")],
                                      "status_id INT, status STRING, status_description STRING"), fact)
    assert spark_rows(wide_prices(star)) == [
        ("2024-03-04", "province", 1, " A ", "y", 7, "a", "s", 10, 9, 1.0, "Waspada", "text"),
        (None, "zone", None, None, None, 8, None, None, 11, 9, 1.0, "tidak diketahui", None)]


def test_text_passes_a_csv_folder_unchanged(spark, tmp_path):
    # Deliberately awkward texts made up for the test.
    texts = ['a,"b"', " padded ", "two\nlines", "carriage\r\nreturn", "back\\slash\\", '"', "\\\"", "#x", None]
    path = str(tmp_path / "texts")
    write_csv(spark.createDataFrame(list(enumerate(texts)), "n INT, t STRING"), path)
    assert [r.t for r in read_landed_csv(spark, path, "n INT, t STRING").orderBy("n").collect()] == texts
