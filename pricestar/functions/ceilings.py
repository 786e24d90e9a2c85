"""Parsing the regulated ceiling price, which the source sends as dotted text.

The source writes ``12.500`` for twelve thousand five hundred, sometimes plain
digits, a JSON number, or dirt such as ``Rp 14.200`` or ``-``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+\z"
STRICT_TEXT = r"^([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)\z"



def lenient_ceiling(text: Column) -> Column:
    """The original loader's rule: drop every dot, then read an integer.

    ``14.200`` and ``14200`` give 14200; ``14200.0`` gives 142000 and ``14.2``
    gives 142, because the dot is taken for a thousands separator.  Anything
    that is not an optional sign and digits after trimming spaces, or that
    overflows 32 bits, is null.
    """
    stripped = F.trim(F.regexp_replace(text, r"\.", ""))
    return F.when(stripped.rlike(INT_TEXT), stripped.try_cast("int"))


def strict_ceiling(text: Column) -> Column:
    """Only plain digits or digit groups of three separated by dots are prices."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(STRICT_TEXT), F.regexp_replace(trimmed, r"\.", "").try_cast("int")
    )
