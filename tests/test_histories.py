"""Catalog history, prices by the names of their day, versions, and customers over time."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricestar.operators.customers import hourly_sketches, rolling_customers, weekly_retention
from pricestar.operators.orders import decode_messages, dedup_orders, on_time_orders
from pricestar.operators.documents import accepted_documents
from pricestar.operators.fact import fact_without_dates
from pricestar.plans.restated import (KEY, VALUES, changed_days, published_prices, restatements, store_prices)
from pricestar.sources.storage import ParquetWarehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(spark, data_dir, request):
    return lambda name: spark.read.parquet(os.path.join(data_dir, request.param, f"{name}.parquet"))


def test_customer_figures_equal_counts_over_all_orders(source):
    orders = dedup_orders(decode_messages(source("order_messages"))).cache()
    on_time = [(r.event_time.date(), r.customer_id) for r in on_time_orders(orders).collect() if r.customer_id is not None]
    got = rolling_customers(hourly_sketches(on_time_orders(orders))).collect()
    assert {r.order_day for r in got} == {day for day, _ in on_time}
    for r in got:
        assert r.orders == sum(day == r.order_day for day, _ in on_time)
        for value, first in ((r.customers_day, r.order_day), (r.customers_7d, r.order_day - dt.timedelta(6)),
                             (r.customers_month, r.order_day.replace(day=1))):
            exact = len({c for day, c in on_time if first <= day <= r.order_day})
            assert abs(value - exact) <= 0.05 * exact
    weeks = {}
    for r in orders.where("customer_id is not null and event_time is not null").collect():
        day = r.event_time.date()
        weeks.setdefault(r.customer_id, []).append(day - dt.timedelta(day.weekday()))
    for r in weekly_retention(orders).collect():
        own = {c: w for c, w in weeks.items() if min(w) == r.first_week}
        active = [w.count(r.order_week) for w in own.values() if r.order_week in w]
        assert (r.customers, r.active_customers, r.orders) == (len(own), len(active), sum(active))
        assert r.retention == len(active) / len(own)
    assert weekly_retention(orders).agg(F.sum("orders")).first()[0] == sum(map(len, weeks.values()))


def test_restated_prices_equal_a_full_comparison(spark, source, tmp_path):
    accepted = accepted_documents(source("price_documents").where("level_id = 3")).cache()
    frames = [published_prices(accepted, first) for first in (True, False)]
    latest = fact_without_dates(source("price_documents")).select(*KEY, *VALUES)
    assert latest.exceptAll(frames[1]).isEmpty() and frames[1].exceptAll(latest).isEmpty()
    old, new = (ParquetWarehouse(spark, "x", root=str(tmp_path / name)) for name in ("old", "new"))
    rows = []
    for warehouse, frame in ((old, frames[0]), (new, frames[1])):
        store_prices(warehouse, frame)
        rows.append({})
        for r in frame.collect():
            rows[-1].setdefault(tuple(r)[:4], []).append(tuple(r)[4:])
    want = set()
    for key in rows[0].keys() | rows[1].keys():
        a, b = rows[0].get(key, []), rows[1].get(key, [])
        if sorted(a, key=repr) != sorted(b, key=repr):
            least = [min((v[0] for v in x if v[0] is not None), default=None) for x in (a, b)]
            want.add((*key, "changed" if a and b else "removed" if a else "added", len(a), len(b), *least))
    got = [tuple(r) for r in restatements(old, new).collect()]
    assert set(got) == want and len(got) == len(want)
    assert {r.obs_date for r in changed_days(old, new).collect()} == {w[0] for w in want}
