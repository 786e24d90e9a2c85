"""Flattening documents into price, legend and catalog rows.

Each price document carries three levels of prices: one entry per province in
``data``, one per zone (settings paired with ``detail.zona`` by position), and
the country figures in ``detail`` with the last setting.  All rows are produced
by generators on the document row itself, so flattening never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.json_values import iso_date, json_int
from pricestar.functions.labels import COUNTRY_AREA_ID, LEGEND_KEYS
from pricestar.operators.documents import accepted_documents, current_documents
from pricestar.sources.tables import read_table

PRICE_COLUMNS = ("doc_id", "level_id", "area_level", "obs_date", "area_id", "commodity_id",
                 "avg_price", "ceiling_text", "disparity_pct", "color")


def _first_date(doc: Column) -> Column:
    return iso_date(F.get(doc["provinces"], 0)["date_text"])


def province_structs(doc: Column) -> Column:
    """One struct per ``data`` element, with its 1-based position."""
    return F.transform(
        doc["provinces"],
        lambda d, i: F.struct(
            (i + 1).cast("int").alias("position"),
            F.lit(None).cast("int").alias("zone"),
            F.lit(None).cast("int").alias("source_id"),
            F.lit("province").alias("area_level"),
            iso_date(d["date_text"]).alias("obs_date"),
            d["area_id"].alias("area_id"),
            d["commodity_id"].alias("commodity_id"),
            d["avg_price"].alias("avg_price"),
            d["ceiling_text"].alias("ceiling_text"),
            d["disparity_pct"].alias("disparity_pct"),
            d["color"].alias("color"),
        ),
    )


def zone_structs(doc: Column) -> Column:
    """Zone n pairs setting n with zona element n; its area id is 1006 + n."""
    first_date = _first_date(doc)
    return F.transform(
        doc["zones"],
        lambda z, i: F.struct(
            F.lit(None).cast("int").alias("position"),
            (i + 1).cast("int").alias("zone"),
            F.get(doc["settings"], i)["source_id"].alias("source_id"),
            F.lit("zone").alias("area_level"),
            first_date.alias("obs_date"),
            (F.lit(COUNTRY_AREA_ID) + i + 1).cast("int").alias("area_id"),
            F.get(doc["settings"], i)["commodity_id"].alias("commodity_id"),
            z["avg_price"].alias("avg_price"),
            F.get(doc["settings"], i)["ceiling_text"].alias("ceiling_text"),
            z["disparity_pct"].alias("disparity_pct"),
            z["color"].alias("color"),
        ),
    )


def national_struct(doc: Column) -> Column:
    """The country row: ids from the last setting, measures from ``detail``."""
    last = F.try_element_at(doc["settings"], F.lit(-1))
    nat = doc["national"]
    return F.struct(
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("int").alias("zone"),
        last["source_id"].alias("source_id"),
        F.lit("country").alias("area_level"),
        _first_date(doc).alias("obs_date"),
        last["source_id"].alias("area_id"),
        last["commodity_id"].alias("commodity_id"),
        nat["avg_price"].alias("avg_price"),
        nat["ceiling_text"].alias("ceiling_text"),
        nat["disparity_pct"].alias("disparity_pct"),
        nat["color"].alias("color"),
    )


def price_rows(docs: DataFrame, levels: tuple[str, ...] = ("province", "zone", "country"),
               extra: tuple[str, ...] = ()) -> DataFrame:
    """Price rows of the chosen levels for documents with a typed ``doc`` column.

    All levels come out of a single ``inline`` over the concatenated row arrays,
    one pass over the document, rather than three scans and a union.
    """
    parts = []
    if "province" in levels:
        parts.append(province_structs(F.col("doc")))
    if "zone" in levels:
        parts.append(zone_structs(F.col("doc")))
    if "country" in levels:
        parts.append(F.array(national_struct(F.col("doc"))))
    arr = parts[0] if len(parts) == 1 else F.concat(*parts)
    return docs.select("doc_id", "level_id", *extra, F.inline(arr))


def legend_rows(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Three rows per document, legends attached by their source key."""
    legends = F.col("doc")["legends"]
    arr = F.array(*[
        F.struct(F.lit(sid).cast("int").alias("status_id"), F.lit(label).alias("status"),
                 legends[key].alias("legend"))
        for key, sid, label in LEGEND_KEYS
    ])
    return docs.select("doc_id", *extra, F.inline(arr))


# ---------------------------------------------------------------- catalogs

CATALOG_SCHEMA = {
    "provinces": "data ARRAY<STRUCT<id: VARIANT, nama: STRING, is_produsen: STRING>>",
    "commodities": "data ARRAY<STRUCT<id: VARIANT, nama: STRING, secctor_id_desc: STRING>>",
}


def catalog_entries(catalogs: DataFrame, catalog: str) -> DataFrame:
    """Elements of every successful fetch of one catalog endpoint, in array order.

    Output: ``doc_id, fetched_at, position, e`` where ``e`` is the element struct.
    A fetch counts when its status is 200 and its body is an object whose
    ``data`` is an array; other rows give nothing.
    """
    rows = catalogs.where((F.col("catalog") == catalog) & (F.col("http_status") == 200)
                          & F.col("body").isNotNull())
    parsed = rows.select("doc_id", "fetched_at",
                         F.from_json("body", CATALOG_SCHEMA[catalog]).alias("p"))
    name_field = "is_produsen" if catalog == "provinces" else "secctor_id_desc"
    out = parsed.select(
        "doc_id", "fetched_at",
        F.posexplode(F.transform(
            F.col("p.data"),
            lambda e: F.struct(json_int(e["id"]).alias("id"), e["nama"].alias("nama"),
                               e[name_field].alias("extra")),
        )).alias("position", "e"),
    )
    return out


def province_catalog_rows(catalogs: DataFrame) -> DataFrame:
    """Flattened provinces catalog: one row per listed area, as given."""
    return catalog_entries(catalogs, "provinces").select(
        "doc_id", "fetched_at", F.col("e.id").alias("area_id"),
        F.col("e.nama").alias("area_name"), F.col("e.extra").alias("is_producer"),
        "position",
    )


def commodity_catalog_rows(catalogs: DataFrame) -> DataFrame:
    """Flattened commodities catalog: one row per listed commodity, as given."""
    return catalog_entries(catalogs, "commodities").select(
        "doc_id", "fetched_at", F.col("e.id").alias("commodity_id"),
        F.col("e.nama").alias("commodity_name"), F.col("e.extra").alias("sector_name"),
        "position",
    )


# ---------------------------------------------------------------- query entry points

def flatten_province_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """One price row per ``data`` element of every accepted document."""
    docs = accepted_documents(read_table(spark, input_dir, "price_documents"))
    rows = price_rows(docs, ("province",))
    return rows.select("doc_id", "position", "level_id", "area_level", "obs_date", "area_id",
                       "commodity_id", "avg_price", "ceiling_text", "disparity_pct", "color")


def flatten_zone_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """One price row per zone of every accepted document."""
    docs = accepted_documents(read_table(spark, input_dir, "price_documents"))
    rows = price_rows(docs, ("zone",))
    return rows.select("doc_id", "zone", "source_id", "level_id", "area_level", "obs_date",
                       "area_id", "commodity_id", "avg_price", "ceiling_text", "disparity_pct",
                       "color")


def flatten_national_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """The country row of every accepted document."""
    docs = accepted_documents(read_table(spark, input_dir, "price_documents"))
    return price_rows(docs, ("country",)).select(*PRICE_COLUMNS)


def flatten_status_legend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Three keyed legend rows per accepted document."""
    docs = accepted_documents(read_table(spark, input_dir, "price_documents"))
    return legend_rows(docs)


def flatten_areas(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per area listed by any successful provinces catalog fetch."""
    cats = read_table(spark, input_dir, "catalog_documents")
    return province_catalog_rows(cats).select("doc_id", "fetched_at", "area_id", "area_name",
                                              "is_producer")


def flatten_commodities(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per commodity listed by any successful commodities catalog fetch."""
    cats = read_table(spark, input_dir, "catalog_documents")
    return commodity_catalog_rows(cats).select("doc_id", "fetched_at", "commodity_id",
                                               "commodity_name", "sector_name")


def daily_prices_frame(raw: DataFrame, level_id: int | None = None,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Province, zone and country rows of the current documents (optionally one level)."""
    docs = current_documents(raw, level_id)
    return price_rows(docs, extra=("obs_day",) + extra)


def daily_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current daily price table: all three levels of the latest documents."""
    raw = read_table(spark, input_dir, "price_documents")
    return daily_prices_frame(raw).select(*PRICE_COLUMNS)
