"""Dimensions, constraint reports, the extract reader and the threshold fit."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from pricestar.operators.analytics import threshold_fit
from pricestar.operators.dimensions import (area_catalog_frame, dim_area_frame,
                                            dim_commodity_frame, dim_status_frame,
                                            dim_status_legacy_frame)
from pricestar.operators.quality import (Star, build_star, column_bounds_report,
                                         foreign_key_report, primary_key_report)
from pricestar.sources.extracts import EXTRACT_HEADER, scan_lines
from tests.fixtures import (EXTRACT_COLUMNS, GOLDEN, catalog_df, commodities_body,
                            document_row, documents_df, golden, provinces_body, ts)


def _catalogs(spark):
    return catalog_df(spark, [
        (10, "provinces", ts(1), 200, provinces_body([(1, "Old", "y")])),
        (11, "provinces", ts(2), 200, provinces_body([(1, "Alpha", "y"), (2, None, "n"),
                                                      (2, None, "n"), (3, "Gamma", "yes-really!")])),
        (12, "provinces", ts(3), 503, None),
        (13, "provinces", ts(4), 200, '{"data": []}'),
        (20, "commodities", ts(1), 200, commodities_body([(7, "Rice", "Food"), (7, "Rice", "Food")])),
    ])


def test_area_dimension_uses_latest_fetch_with_rows(spark):
    raw = documents_df(spark, [document_row(1, GOLDEN)])
    rows = dim_area_frame(_catalogs(spark), raw).collect()
    catalog = sorted((r.area_id, r.area_name, r.is_producer, r.is_province)
                     for r in rows if r.is_province == "y")
    assert catalog == [(1, "Alpha", "y", "y"), (2, None, "n", "y"), (2, None, "n", "y"),
                       (3, "Gamma", "yes-really!", "y")]
    rollups = sorted((r.area_id, r.area_name, r.is_producer) for r in rows if r.is_province == "n")
    assert rollups == [(1006, "Nasional", None), (1007, "Zona 1", None), (1008, "Zona 2", None),
                       (1009, "Zona 3", None)]


def test_status_legends_attach_by_key_not_by_text(spark):
    reordered = golden(detail__status={"status_intervensi": "Intervensi: more than 5% over",
                                       "status_aman": "Aman: within ceiling",
                                       "status_waspada": "Waspada: up to 5% over"})
    raw = documents_df(spark, [document_row(1, reordered)])
    by_key = {r.status_id: (r.status, r.status_description)
              for r in dim_status_frame(spark, raw).collect()}
    assert by_key[2] == ("Waspada", "Waspada: up to 5% over")
    assert by_key[3] == ("Intervensi", "Intervensi: more than 5% over")
    legacy = {r.status_id: (r.status, r.status_description)
              for r in dim_status_legacy_frame(spark, raw).collect()}
    assert legacy[2] == ("Waspada", "Intervensi: more than 5% over")
    assert legacy[3] == ("Intervensi", "Waspada: up to 5% over")


def test_constraint_reports(spark):
    raw = documents_df(spark, [document_row(1, golden(data__1__province_id=1))])
    star = build_star(spark, raw, _catalogs(spark))
    fact = star.fact_daily_price.union(
        star.fact_daily_price.limit(1).withColumn("commodity_id", F.lit(999)))
    star = Star(star.dim_date, star.dim_commodity, star.dim_area, star.dim_status, fact)
    pk = {(r.table_name, r.key_value): r.occurrences for r in primary_key_report(star).collect()}
    assert pk[("dim_area", "2")] == 2
    assert pk[("dim_commodity", "7")] == 2
    assert pk[("fact_daily_price", "1|1|7")] == 2
    fk = {(r.column_name, r.key_value): r.fact_rows for r in foreign_key_report(star).collect()}
    assert fk == {("commodity_id", 999): 1}
    bounds = {(r.table_name, r.column_name): (r.violations, r.longest)
              for r in column_bounds_report(spark, star).collect()}
    assert len(bounds) == 7
    assert bounds[("dim_area", "is_producer")] == (1, 11)
    assert bounds[("dim_area", "area_name")] == (0, 8)


def test_csv_lines_bind_by_position(spark):
    lines = [
        (1, 1, EXTRACT_HEADER), (1, 2, "2024-03-04,1,7,9800,10.000,-2.0,green"),
        (1, 3, '2024-03-04,2,7,100.0,"10.400",2.5,yellow'),
        (1, 4, "29/02/2024,3,7,11340,10.800,5.0,red"),
        (1, 5, "2024-03-04,4,7,9900,9.900,0.0,green,extra"),
        (1, 6, EXTRACT_HEADER), (1, 7, "2024-03-04,5"), (1, 8, ""),
        (1, 9, '2024-03-04,6,7,9000,"9,000",-1.0,green'),
    ]
    df = spark.createDataFrame([(a, b, c, ts(5)) for a, b, c in lines], EXTRACT_COLUMNS)
    got = {r.line_no: r for r in scan_lines(df).collect()}
    assert sorted(got) == [2, 3, 4, 5, 7, 9]
    assert not got[2].malformed and got[2].corrupt_line is None and got[2].avg_price == 9800
    assert got[3].malformed and got[3].avg_price is None and got[3].ceiling_text == "10.400"
    assert got[4].malformed and got[4].obs_date is None and got[4].avg_price == 11340
    assert got[5].malformed and got[5].color == "green" and got[5].avg_price == 9900
    assert got[7].malformed and got[7].commodity_id is None
    assert not got[9].malformed and got[9].ceiling_text == "9,000"


def _brute_force_fit(rows):
    values = sorted({d for d, _ in rows})
    best = None
    for t1, t2 in itertools.product(values, values):
        if t1 > t2:
            continue
        errors = sum(1 for d, lab in rows
                     if (1 if d <= t1 else 2 if d <= t2 else 3) != lab)
        cand = (errors, t1, t2)
        best = cand if best is None or cand < best else best
    return best


def test_threshold_fit_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        d = round(rng.uniform(-10, 10), 1)
        lab = 1 if d <= 0.3 else 2 if d <= 4.8 else 3
        if rng.random() < 0.1:
            lab = rng.choice([1, 2, 3])
        rows.append((d, lab))
    df = spark.createDataFrame(rows, "disparity_pct DOUBLE, label INT")
    got = threshold_fit(df).collect()[0]
    errors, t1, t2 = _brute_force_fit(rows)
    assert (got.errors, got.green_max, got.yellow_max, got.training_rows) == (errors, t1, t2, 300)
    empty = spark.createDataFrame([], "disparity_pct DOUBLE, label INT")
    assert threshold_fit(empty).count() == 0


def test_commodity_dimension_is_a_pass_through(spark):
    rows = dim_commodity_frame(_catalogs(spark)).collect()
    assert [tuple(r) for r in rows] == [(7, "Rice", "Food"), (7, "Rice", "Food")]
    assert area_catalog_frame(_catalogs(spark)).count() == 4
