"""Alert status vocabulary: the source's map colours and the warehouse labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour sent by the source -> alert label and its key in dim_status.
COLOR_LABELS = {"green": "Aman", "yellow": "Waspada", "red": "Intervensi"}
STATUS_IDS = {"Aman": 1, "Waspada": 2, "Intervensi": 3}
UNKNOWN_STATUS = "tidak diketahui"
# Legend keys inside a document's detail.status, in key order 1, 2, 3.
LEGEND_KEYS = (("status_aman", 1, "Aman"), ("status_waspada", 2, "Waspada"),
               ("status_intervensi", 3, "Intervensi"))
# Names of the roll-up areas: the country, and zone n.
COUNTRY_AREA_ID = 1006
COUNTRY_AREA_NAME = "Nasional"
ZONE_AREA_NAME = "Zona {n}"


def status_label(color: Column) -> Column:
    """Exact, case-sensitive colour to label; anything else is the unknown label."""
    branches = [(color == F.lit(c), F.lit(label)) for c, label in COLOR_LABELS.items()]
    expr = reduce(lambda acc, b: acc.when(*b), branches[1:], F.when(*branches[0]))
    return expr.otherwise(F.lit(UNKNOWN_STATUS))


def status_id(label: Column) -> Column:
    """Key of a label in dim_status; null for the unknown label."""
    branches = [(label == F.lit(name), F.lit(key)) for name, key in STATUS_IDS.items()]
    expr = reduce(lambda acc, b: acc.when(*b), branches[1:], F.when(*branches[0]))
    return expr.cast("int")


def status_name(status_id_col: Column) -> Column:
    """Label of a dim_status key; the unknown label for a null or foreign key."""
    branches = [(status_id_col == F.lit(key), F.lit(name)) for name, key in STATUS_IDS.items()]
    expr = reduce(lambda acc, b: acc.when(*b), branches[1:], F.when(*branches[0]))
    return expr.otherwise(F.lit(UNKNOWN_STATUS))


def rule_status_id(disparity_pct: Column) -> Column:
    """Status the published rule gives a percent gap: <= 0 safe, <= 5 alert, else intervene."""
    return (F.when(disparity_pct <= 0, 1).when(disparity_pct <= 5, 2)
            .when(disparity_pct > 5, 3).cast("int"))
