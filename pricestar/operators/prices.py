"""Cleaning daily price rows: numeric ceiling and alert label, keeping every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.ceilings import lenient_ceiling
from pricestar.functions.labels import status_label
from pricestar.operators.documents import RETAIL_LEVEL
from pricestar.operators.flatten import PRICE_COLUMNS, daily_prices_frame
from pricestar.sources.tables import read_table

CLEAN_COLUMNS = PRICE_COLUMNS + ("ceiling_price", "status")


def clean(rows: DataFrame) -> DataFrame:
    """Add ``ceiling_price`` (lenient parse of ``ceiling_text``) and ``status``."""
    return rows.withColumns({
        "ceiling_price": lenient_ceiling(F.col("ceiling_text")),
        "status": status_label(F.col("color")),
    })


def clean_frame(raw: DataFrame, level_id: int | None = None,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows of the current documents, optionally of one level."""
    return clean(daily_prices_frame(raw, level_id, extra))


def retail_clean_frame(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows of the retail documents, with the request day ``obs_day``."""
    return clean_frame(raw, RETAIL_LEVEL, extra)


def clean_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily price rows of all levels with numeric ceiling and alert label."""
    raw = read_table(spark, input_dir, "price_documents")
    return clean_frame(raw).select(*CLEAN_COLUMNS)
