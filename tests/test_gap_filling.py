"""Recovered documents, province estimates, comovement and stored checks against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest

from pricestar.operators import estimates, national, quality
from pricestar.operators.documents import retail_documents
from pricestar.session import checkpoint_root
from pricestar.sources.storage import ParquetWarehouse, input_namespace
from tests.compare import spark_rows
from tests.fixtures import document_row, documents_df, golden


def stored(spark, folder, rows) -> str:
    documents_df(spark, rows).write.mode("overwrite").parquet(f"{folder}/price_documents.parquet")
    return str(folder)


def priced_documents(spark, prices: dict[int, dict[int, int | None]]):
    """Retail documents ``{doc_id: {area_id: price}}``, one day each."""
    rows = []
    for doc_id, areas in prices.items():
        entries = [{"date": "2024-03-04", "province_id": a, "commodity_id": 7, "rata_rata_geometrik": p}
                   for a, p in areas.items()]
        rows.append(document_row(doc_id, golden(data=entries), period_date=f"{doc_id:02d}/03/2024"))
    return retail_documents(documents_df(spark, rows))


def province_estimates(spark, prices) -> dict:
    areas = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "area_id INT")
    found = estimates.estimated_prices(estimates.province_prices(priced_documents(spark, prices), areas))
    rows = found.collect()
    assert len(rows) == 3 * len(prices)
    return {(r.doc_id, r.area_id): (r.actual_price, r.estimated_price) for r in rows}


def test_estimates_never_use_the_estimated_price(spark):
    prices = {1: {1: 100, 2: 200, 3: 300}, 2: {1: 110, 2: None, 3: 330}, 3: {1: 90}, 4: {1: 120, 2: 240, 3: 0}}
    found = province_estimates(spark, prices)

    def ratio(doc, area):
        others = [p for a, p in prices[doc].items() if a != area and p]
        own = prices[doc].get(area)
        return own / statistics.mean(others) if own and others else None

    for (doc, area), (actual, estimate) in found.items():
        assert actual == prices[doc].get(area)
        others = [p for a, p in prices[doc].items() if a != area and p]
        if others:
            seen = [r for d in prices if d != doc and (r := ratio(d, area)) is not None]
            level = (sum(seen) + estimates.PRIOR_DOCUMENTS) / (len(seen) + estimates.PRIOR_DOCUMENTS)
            want = statistics.mean(others) * level
        else:
            want = statistics.mean(p for d, known in prices.items() for a, p in known.items()
                                   if p is not None and (d, a) != (doc, area))
        assert estimate == pytest.approx(want), (doc, area)

    for changed in (7, 0, None):
        again = province_estimates(spark, prices | {1: {1: 100, 2: changed, 3: 300}})
        assert again[1, 2] == (changed, pytest.approx(found[1, 2][1]))
    assert province_estimates(spark, {1: {1: 100}})[1, 1] == (100, None)


def test_estimates_beat_the_mean_of_the_other_provinces(spark, data_dir):
    found = estimates.province_price_estimates(spark, os.path.join(data_dir, "sf0.1")).where("actual_price > 0").toPandas()
    by_document = found.groupby("doc_id").actual_price
    others = by_document.transform("count") - 1
    mean = ((by_document.transform("sum") - found.actual_price) / others)[others > 0]
    found = found[others > 0]
    error = ((found.estimated_price - found.actual_price).abs() / found.actual_price).mean()
    assert len(found) >= 5000 and error < 0.8 * ((mean - found.actual_price).abs() / found.actual_price).mean()


def test_monthly_changes_hold_the_last_price(spark):
    days = [(1, dt.date(2024, 1, 31), 100), (1, dt.date(2024, 2, 10), 50), (1, dt.date(2024, 4, 2), 75),
            (1, dt.date(2024, 5, 30), 80), (2, dt.date(2024, 1, 5), 10), (2, dt.date(2024, 1, 30), 10)]
    prices = spark.createDataFrame(days, "commodity_id INT, obs_day DATE, price INT")
    assert spark_rows(national.monthly_changes(prices)) == [
        (1, "2024-02-29", -0.5), (1, "2024-03-31", 0.0), (1, "2024-04-30", 0.5)]


def test_comovement_is_the_correlation_of_common_months(spark):
    changes = {1: [0.1, -0.2, 0.3, 0.0], 2: [0.2, -0.4, 0.6, 0.1], 3: [0.5] * 4, 4: [0.3, 0.1]}
    rows = [(c, dt.date(2024, m + 1, 1), v) for c, values in changes.items() for m, v in enumerate(values)]
    found = national.comovement(spark.createDataFrame(rows, "commodity_id INT, month DATE, change DOUBLE"), 3)
    got = {(r.commodity_a, r.commodity_b): (r.months, r.correlation) for r in found.collect()}
    assert got == {(1, 2): (4, pytest.approx(statistics.correlation(changes[1], changes[2]))),
                   (1, 3): (4, None), (2, 3): (4, None)}


def test_checks_store_their_report_and_leave_nothing_else(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables = os.path.join(checkpoint_root(spark).removeprefix("file:"), "tables")
    before = set(os.listdir(tables)) if os.path.isdir(tables) else set()
    checks = {"primary_keys": quality.check_primary_key, "status_rule": quality.status_rule_check}
    for table, check in checks.items():
        report = spark_rows(check(spark, folder))
        assert spark_rows(ParquetWarehouse(spark, input_namespace("checks", folder)).read(table)) == report
    assert set(os.listdir(tables)) == before
