"""Physical plans: no Python in the query plans, no fact shuffle for the date key,
filters pushed into the Parquet scan."""

from __future__ import annotations

import os

import pytest

from pricestar.operators import (analytics, dimensions, documents, fact, flatten, orders,
                                 prices, quality)
from pricestar.sources import extracts, requests
from pricestar.streaming import ledger

PURE_QUERIES = [
    documents.latest_documents, flatten.flatten_province_prices, flatten.flatten_zone_prices,
    flatten.flatten_national_price, flatten.flatten_status_legend, flatten.flatten_areas,
    flatten.flatten_commodities, flatten.daily_prices, prices.clean_prices, dimensions.dim_date,
    dimensions.dim_commodity, dimensions.dim_area, dimensions.dim_status,
    dimensions.dim_status_legacy, fact.fact_daily_price, fact.fact_row_key,
    quality.check_primary_key, quality.check_foreign_key, quality.check_column_bounds,
    quality.disparity_recompute_check, quality.status_rule_check,
    analytics.status_summary_by_area, analytics.monthly_price_summary,
    analytics.national_daily_series, analytics.geometric_mean_price,
    analytics.national_price_reconciliation, analytics.commodity_coverage,
    analytics.level_margin, analytics.ceiling_history, analytics.refetch_changes,
    analytics.status_threshold_fit, analytics.ceiling_parse, analytics.extract_document_diff,
    
    
    
     extracts.csv_scan,
    orders.order_message_validation, orders.order_events_dedup, ledger.late_order_quarantine,
    orders.order_window_totals, orders.customer_order_sessions,
    orders.order_revenue_by_furniture_color, orders.customer_spend_summary,
    orders.top_customers, orders.event_time_lag, orders.hourly_customers_approx,
    requests.request_dates, requests.backfill_resume,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("query", PURE_QUERIES, ids=[q.__name__ for q in PURE_QUERIES])
def test_no_python_runs_in_the_plan(spark, folder, query):
    plan = _plan(query(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_date_key_lookup_does_not_shuffle_the_fact(spark, folder):
    plan = _plan(fact.fact_daily_price(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_retail_level_filter_reaches_the_scan(spark, folder, monkeypatch):
    plans, store = [], fact.materialize  # the fact stores its clean rows, and their plan holds the scan
    monkeypatch.setattr(fact, "materialize", lambda rows: plans.append(_plan(rows)) or store(rows))
    fact.fact_daily_price(spark, folder)
    assert len(plans) == 1
    assert "PushedFilters: [IsNotNull(level_id), EqualTo(level_id,3)]" in plans[0]


def test_backfill_is_the_only_python_step(spark, folder):
    wanted = requests.expand_requests(spark.read.parquet(f"{folder}/price_requests.parquet"))
    fetched = requests.fetch_documents(wanted, requests.unconfigured_transport, 2)
    assert "MapInPandas" in _plan(fetched)


def test_checks_read_stored_documents(spark, folder):
    assert "price_documents" not in _plan(quality.check_primary_key(spark, folder))
