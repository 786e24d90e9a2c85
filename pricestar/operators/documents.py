"""Price documents: parse once, judge, and pick the current fetch per request.

A fetch of the price API is one row of ``price_documents``.  The body is parsed
once with a fixed schema.  Ids and prices are parsed as VARIANT so that the
integer check needs no second parse, and the typed document struct is built from
the same parse.

Filters on parsed fields would be pushed below the parse by the optimizer, which
would then run ``from_json`` twice.  So acceptance is applied through a generator
(``explode`` of a one-element array when accepted), never through a filter on the
parse result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestar.functions.json_values import (STRICT_JSON, is_json_integer_or_null,
                                            is_single_json_value, json_int, request_day)
from pricestar.sources.storage import ParquetWarehouse, input_namespace, materialize
from pricestar.sources.tables import read_table

# Fixed schema of a price document body.  Ids and prices are VARIANT so that their
# JSON type survives; texts and percentages are read directly.
DOCUMENT_SCHEMA = (
    "request_data STRUCT<setting_harga: ARRAY<STRUCT<id: VARIANT, komoditas_id: VARIANT, "
    "harga_provinsi: STRING>>>, "
    "detail STRUCT<status: STRUCT<status_aman: STRING, status_waspada: STRING, "
    "status_intervensi: STRING>, hargaratarata: VARIANT, map_color: STRING, hpp_hap: STRING, "
    "hpp_hap_percentage: DOUBLE, zona: ARRAY<STRUCT<rata_rata: VARIANT, "
    "hpp_hap_percentage: DOUBLE, hpp_hap_color_gap: STRING>>>, "
    "data ARRAY<STRUCT<date: STRING, province_id: VARIANT, commodity_id: VARIANT, "
    "rata_rata_geometrik: VARIANT, hpp_hap: STRING, hpp_hap_percentage: DOUBLE, "
    "map_color: STRING>>, "
    "_corrupt_record STRING"
)

REQUEST_KEY = ("level_id", "commodity_id", "period_date")
RETAIL_LEVEL = 3

# Rejection reasons, in the order they are tested.
REASONS = ("fetch_error", "malformed_json", "no_data", "zone_mismatch", "bad_number")

META = ("doc_id", "level_id", "commodity_id", "period_date", "fetched_at", "http_status")


def _all_pass(arr: Column, fields: tuple[str, ...], test: Callable[[Column], Column]) -> Column:
    """True when every listed field of every element passes ``test``."""
    return F.coalesce(F.forall(arr, lambda e: _and(*(test(e[f]) for f in fields))), F.lit(True))


def ids_and_prices_pass(p: Column, test: Callable[[Column], Column]) -> Column:
    """True when every id and price of the parsed document ``p`` passes ``test``."""
    return (
        _all_pass(p["request_data"]["setting_harga"], ("id", "komoditas_id"), test)
        & _all_pass(p["data"], ("province_id", "commodity_id", "rata_rata_geometrik"), test)
        & _all_pass(p["detail"]["zona"], ("rata_rata",), test)
        & test(p["detail"]["hargaratarata"])
    )


def _and(*cols: Column) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def rejection_reason(p: Column, body: Column, http_status: Column) -> Column:
    """The first of ``REASONS`` that applies to the parsed document ``p``, null when accepted."""
    settings = p["request_data"]["setting_harga"]
    zones = p["detail"]["zona"]
    data = p["data"]
    not_object = (
        p.isNull()
        | ~body.rlike(r"^\s*\{")
        | (p["_corrupt_record"].isNotNull() & F.try_parse_json(body).isNull())
        | ~is_single_json_value(body)
    )
    bad_number = ~ids_and_prices_pass(p, is_json_integer_or_null)
    return (
        F.when((http_status != 200) | http_status.isNull() | body.isNull(), F.lit("fetch_error"))
        .when(not_object, F.lit("malformed_json"))
        .when(data.isNull() | (F.size(data) == 0), F.lit("no_data"))
        .when(
            settings.isNull()
            | (F.size(settings) == 0)
            | (F.size(settings) - 1 != F.coalesce(F.size(zones), F.lit(0))),
            F.lit("zone_mismatch"),
        )
        .when(bad_number, F.lit("bad_number"))
    )


def typed_document(p: Column, number: Callable[[Column], Column] = json_int) -> Column:
    """Document struct with the source's field names mapped to ours; ``number`` types ids and prices."""
    settings = F.transform(
        p["request_data"]["setting_harga"],
        lambda s: F.struct(
            number(s["id"]).alias("source_id"),
            number(s["komoditas_id"]).alias("commodity_id"),
            s["harga_provinsi"].alias("ceiling_text"),
        ),
    )
    zones = F.transform(
        p["detail"]["zona"],
        lambda z: F.struct(
            number(z["rata_rata"]).alias("avg_price"),
            z["hpp_hap_percentage"].alias("disparity_pct"),
            z["hpp_hap_color_gap"].alias("color"),
        ),
    )
    provinces = F.transform(
        p["data"],
        lambda d: F.struct(
            d["date"].alias("date_text"),
            number(d["province_id"]).alias("area_id"),
            number(d["commodity_id"]).alias("commodity_id"),
            number(d["rata_rata_geometrik"]).alias("avg_price"),
            d["hpp_hap"].alias("ceiling_text"),
            d["hpp_hap_percentage"].alias("disparity_pct"),
            d["map_color"].alias("color"),
        ),
    )
    detail = p["detail"]
    return F.struct(
        settings.alias("settings"),
        zones.alias("zones"),
        provinces.alias("provinces"),
        F.struct(
            number(detail["hargaratarata"]).alias("avg_price"),
            detail["hpp_hap"].alias("ceiling_text"),
            detail["hpp_hap_percentage"].alias("disparity_pct"),
            detail["map_color"].alias("color"),
        ).alias("national"),
        F.struct(
            detail["status"]["status_aman"].alias("status_aman"),
            detail["status"]["status_waspada"].alias("status_waspada"),
            detail["status"]["status_intervensi"].alias("status_intervensi"),
        ).alias("legends"),
    )


def parsed_bodies(raw: DataFrame) -> DataFrame:
    """Fetch metadata, ``body`` and the body parsed by ``DOCUMENT_SCHEMA`` as ``_p``."""
    return raw.select(
        *META, "body",
        F.when(F.col("body").isNotNull(),
               F.from_json("body", DOCUMENT_SCHEMA, STRICT_JSON)).alias("_p"),
    )


def parse_documents(raw: DataFrame, keep_body: bool = False) -> DataFrame:
    """Every fetch with its verdict and, when parseable, its typed document.

    Output: the fetch metadata, ``reason`` (null when accepted), ``accepted`` and
    ``doc`` (the typed struct; meaningful only for accepted fetches).
    """
    extra = ["body"] if keep_body else []
    return parsed_bodies(raw).select(
        *META, *extra,
        rejection_reason(F.col("_p"), F.col("body"), F.col("http_status")).alias("reason"),
        typed_document(F.col("_p")).alias("doc"),
    ).withColumn("accepted", F.col("reason").isNull())


def judge_documents(raw: DataFrame) -> DataFrame:
    """``doc_id, accepted, reason`` for every fetch, plus its request key."""
    return parse_documents(raw).select(*META, "accepted", "reason")


def accepted_documents(raw: DataFrame) -> DataFrame:
    """Accepted fetches with their typed document, one row each.

    Uses a generator instead of a filter so the body is parsed only once.
    """
    parsed = parse_documents(raw)
    return parsed.select(
        *META,
        F.explode(F.when(F.col("accepted"), F.array(F.col("doc")))).alias("doc"),
    )


def latest_from_judged(judged: DataFrame) -> DataFrame:
    """Latest accepted fetch per request key from judged fetches.

    One partial-and-final aggregate per request key; the winner is the maximum
    of ``(fetched_at, doc_id)`` over accepted fetches only, so a rejected fetch
    never displaces an accepted one.
    """
    agg = judged.groupBy(*REQUEST_KEY).agg(
        F.max(F.when(F.col("accepted"), F.struct("fetched_at", "doc_id"))).alias("_win"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("accepted")).alias("accepted_fetches"),
    )
    return agg.where(F.col("_win").isNotNull()).select(
        "level_id", "commodity_id", "period_date",
        request_day(F.col("period_date")).alias("obs_day"),
        F.col("_win.doc_id").alias("doc_id"),
        F.col("_win.fetched_at").alias("fetched_at"),
        "fetches", "accepted_fetches",
    )


def current_documents(raw: DataFrame, level_id: int | None = None,
                      keep_body: bool = False) -> DataFrame:
    """Accepted documents that are the latest fetch of their request.

    One parse, then one shuffle by request key.  The winner per key is the first
    row of ``(accepted, fetched_at, doc_id)`` descending; because it is a
    ``row_number() == 1`` filter, Spark keeps only the first row per key on each
    input partition before the shuffle (a partial group limit), so a request
    fetched very often never sends all its fetches to one task.  With
    ``level_id`` only that level is read (the filter reaches the Parquet scan).
    Adds ``obs_day``, the request day, and with ``keep_body`` the raw ``body``.
    """
    if level_id is not None:
        raw = raw.where(F.col("level_id") == level_id)
    parsed = parse_documents(raw, keep_body)
    first = Window.partitionBy(*REQUEST_KEY).orderBy(
        F.col("accepted").desc(), F.col("fetched_at").desc(), F.col("doc_id").desc())
    ranked = parsed.withColumn("_rn", F.row_number().over(first))
    current = ranked.where((F.col("_rn") == 1) & F.col("accepted"))
    return current.select(*META, *(["body"] if keep_body else []), "doc",
                          request_day(F.col("period_date")).alias("obs_day"))


def retail_documents(raw: DataFrame) -> DataFrame:
    """Current documents at the retail level, the level the warehouse loads."""
    return current_documents(raw, RETAIL_LEVEL)


# ---------------------------------------------------------------- query entry points

def document_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Verdict for every fetched price document: ``doc_id, accepted, reason``.

    Each body is parsed once; rejected documents are written with their reason
    and body to the ``rejected_documents`` table of the input's validation
    namespace, and the verdicts are read from the same materialized parse.
    """
    raw = read_table(spark, input_dir, "price_documents")
    judged = materialize(parse_documents(raw, keep_body=True).select(
        "doc_id", "accepted", "reason", F.when(~F.col("accepted"), F.col("body")).alias("body")))
    wh = ParquetWarehouse(spark, input_namespace("validation", input_dir))
    wh.write(judged.where(~F.col("accepted")).select("doc_id", "reason", "body"),
             "rejected_documents")
    return judged.select("doc_id", "accepted", "reason")


def latest_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest accepted fetch of every request key, with fetch counts."""
    raw = read_table(spark, input_dir, "price_documents")
    return latest_from_judged(judge_documents(raw))
