"""Typed reads of JSON values parsed as VARIANT.

Ids and prices must be JSON integers.  Parsing those fields as VARIANT keeps the
JSON type, so ``12040``, ``"12040"`` and ``12040.0`` can be told apart without a
second parse of the body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

#: Reader options under which single quotes and ``NaN`` make a text malformed.
STRICT_JSON = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE",
               "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_json_value(text: Column) -> Column:
    """True when nothing but white space follows the JSON value that ``text`` begins with.

    Spark's JSON parsers stop after the first value.  Between brackets, trailing text breaks
    the syntax unless it begins with the closing bracket, so two kinds of brackets are tried.
    Both functions only scan tokens and build no values.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(in_array & in_object, F.lit(False))


def json_int(v: Column) -> Column:
    """The 32-bit integer a variant holds, or null (also for text and decimals)."""
    return F.when(is_json_integer_or_null(v), F.try_variant_get(v, "$", "int"))


def is_json_integer(v: Column) -> Column:
    """True for a number written without point or exponent, of up to 38 digits.

    Integers beyond 64 bits are kept as decimals.  So is ``12040.0``, whose zeros are dropped,
    but its value fits 64 bits.
    """
    kind = F.schema_of_variant(v)
    wide = kind.rlike(r"^DECIMAL\([0-9]+,0\)$") & F.try_variant_get(v, "$", "bigint").isNull()
    return kind.isin(*_INTEGER_TYPES) | wide


def is_json_integer_or_null(v: Column) -> Column:
    """True for a missing value, JSON null, or a number without point or exponent."""
    return v.isNull() | F.is_variant_null(v) | is_json_integer(v)


def written_int(v: Column) -> Column:
    """The 32-bit integer a variant stands for however it is written, or null.

    ``12040.0``, ``"12040"`` and ``"12040.0"`` all stand for 12040.
    """
    text = F.try_variant_get(v, "$", "string")
    whole = F.when(text.rlike(r"^-?[0-9]+(\.0+)?\z"), F.substring_index(text, ".", 1).try_cast("int"))
    number = F.try_variant_get(v, "$", "double")
    # Numbers with an exponent are kept as doubles, whose text may have one too.
    return F.when(F.schema_of_variant(v) == "DOUBLE",
                  F.when(F.rint(number) == number, number.try_cast("int"))).otherwise(whole)


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; null when null or not a valid day."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def request_day(text: Column) -> Column:
    """The API's ``dd/MM/yyyy`` request day to DATE; null when not a valid day."""
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
                  F.try_to_date(text, "dd/MM/yyyy"))
