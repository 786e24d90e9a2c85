"""Invented input rows for unit tests: documents, catalogs, extracts and messages.

All names, prices and ids below are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
import json

UTC = dt.timezone.utc

PRICE_DOCUMENT_COLUMNS = ("doc_id BIGINT, level_id INT, commodity_id INT, period_date STRING, "
                          "fetched_at TIMESTAMP, http_status INT, body STRING")
CATALOG_COLUMNS = "doc_id BIGINT, catalog STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
EXTRACT_COLUMNS = "extract_id BIGINT, line_no INT, line STRING, landed_at TIMESTAMP"
MESSAGE_COLUMNS = "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, value STRING"

LEGENDS = {"status_aman": "Aman: within ceiling",
           "status_waspada": "Waspada: up to 5% over",
           "status_intervensi": "Intervensi: more than 5% over"}

# A document whose zone setting ids (2, 3, 4) collide with province ids.
GOLDEN = {
    "request_data": {"setting_harga": [
        {"id": 2, "komoditas_id": 7, "harga_provinsi": 10000},
        {"id": 3, "komoditas_id": 7, "harga_provinsi": 10400},
        {"id": 4, "komoditas_id": 7, "harga_provinsi": 10800},
        {"id": 1006, "komoditas_id": 7, "harga_provinsi": 10000}]},
    "detail": {
        "status": dict(LEGENDS),
        "hargaratarata": 10600, "map_color": "red", "hpp_hap": "10.000",
        "hpp_hap_percentage": 6.0,
        "zona": [
            {"rata_rata": 9800, "hpp_hap_percentage": -2.0, "hpp_hap_color_gap": "green"},
            {"rata_rata": 10660, "hpp_hap_percentage": 2.5, "hpp_hap_color_gap": "yellow"},
            {"rata_rata": 11340, "hpp_hap_percentage": 5.0, "hpp_hap_color_gap": "yellow"}]},
    "data": [
        {"date": "2024-03-04", "province_id": 1, "commodity_id": 7, "rata_rata_geometrik": 9800,
         "hpp_hap": "10.000", "hpp_hap_percentage": -2.0, "map_color": "green"},
        {"date": "2024-03-04", "province_id": 2, "commodity_id": 7,
         "rata_rata_geometrik": 10660, "hpp_hap": "10.400", "hpp_hap_percentage": 2.5,
         "map_color": "yellow"},
        {"date": "2024-03-04", "province_id": 3, "commodity_id": 7,
         "rata_rata_geometrik": 11340, "hpp_hap": "10.800", "hpp_hap_percentage": 5.0}],
}


def golden(**changes) -> dict:
    doc = copy.deepcopy(GOLDEN)
    for path, value in changes.items():
        node = doc
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[int(k)] if k.isdigit() else node[k]
        last = keys[-1]
        if value is DELETE:
            del node[last]
        else:
            node[int(last) if last.isdigit() else last] = value
    return doc


DELETE = object()


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, second, tzinfo=UTC)


def document_row(doc_id: int, body, level_id: int = 3, commodity_id: int = 7,
                 period_date: str = "04/03/2024", fetched_at: dt.datetime | None = None,
                 http_status: int = 200) -> tuple:
    text = body if (body is None or isinstance(body, str)) else json.dumps(body)
    return (doc_id, level_id, commodity_id, period_date, fetched_at or ts(5, doc_id % 24),
            http_status, text)


def documents_df(spark, rows):
    return spark.createDataFrame(rows, PRICE_DOCUMENT_COLUMNS)


def catalog_df(spark, rows):
    return spark.createDataFrame(rows, CATALOG_COLUMNS)


def provinces_body(entries) -> str:
    return json.dumps({"data": [{"id": i, "nama": n, "is_produsen": f} for i, n, f in entries]})


def commodities_body(entries) -> str:
    return json.dumps({"data": [{"id": i, "nama": n, "secctor_id_desc": s} for i, n, s in entries]})
