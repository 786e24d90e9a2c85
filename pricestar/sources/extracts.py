"""Reading landed CSV price extracts with the fixed seven-column schema.

The old loader landed one CSV file per commodity and day; ``price_extracts``
holds them one text line per row.  Lines are split with built-in regular
expressions (commas outside double quotes), cells bind by position, a cell that
does not fit its type becomes null, and a line with a bad cell or a cell count
other than seven keeps its text in ``corrupt_line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.sources.tables import read_table

# Header line of a landed extract (the loader's column names, in order).
EXTRACT_HEADER = "date,id_provinsi,id_komoditas,harga_rata_rata,het,disparitas_het,status"
CELL_COUNT = 7
# A comma outside double quotes: followed by an even number of quotes.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INT = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

SCAN_COLUMNS = ("extract_id", "line_no", "obs_date", "area_id", "commodity_id", "avg_price",
                "ceiling_text", "disparity_pct", "color", "malformed", "corrupt_line")


def _unquote(cell: Column) -> Column:
    """Remove one pair of surrounding double quotes."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    return F.when(quoted, cell.substr(F.lit(2), F.length(cell) - 2)).otherwise(cell)


def _typed(cell: Column, pattern: str, cast: Column) -> tuple[Column, Column]:
    """Value of a cell and whether a non-empty cell failed its type."""
    value = F.when(cell.rlike(pattern), cast)
    bad = cell.isNotNull() & value.isNull()
    return value, bad


def scan_lines(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of extract lines, skipping empty lines and header lines.

    The columns of ``lines`` named in ``extra`` follow the typed ones.
    """
    body = lines.where((F.col("line") != "") & (F.col("line") != EXTRACT_HEADER))
    cells = body.withColumn("_cells", F.split(F.col("line"), _SPLIT))
    raw = [F.get(F.col("_cells"), i) for i in range(CELL_COUNT)]
    vals = []
    for c in raw:
        u = _unquote(c)
        vals.append(F.when(u != "", u))
    date_v, date_bad = _typed(vals[0], _DATE, F.try_to_date(vals[0], "yyyy-MM-dd"))
    area_v, area_bad = _typed(vals[1], _INT, vals[1].try_cast("int"))
    comm_v, comm_bad = _typed(vals[2], _INT, vals[2].try_cast("int"))
    price_v, price_bad = _typed(vals[3], _INT, vals[3].try_cast("int"))
    disp_v, disp_bad = _typed(vals[5], _DECIMAL, vals[5].try_cast("double"))
    malformed = ((F.size("_cells") != CELL_COUNT) | date_bad | area_bad | comm_bad | price_bad
                 | disp_bad)
    return cells.select(
        "extract_id", "line_no",
        date_v.alias("obs_date"), area_v.alias("area_id"), comm_v.alias("commodity_id"),
        price_v.alias("avg_price"), vals[4].alias("ceiling_text"),
        disp_v.alias("disparity_pct"), vals[6].alias("color"),
        malformed.alias("malformed"),
        F.when(malformed, F.col("line")).alias("corrupt_line"),
        *extra,
    )


def csv_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed rows of every landed CSV extract line, bad lines kept visible."""
    return scan_lines(read_table(spark, input_dir, "price_extracts"))
