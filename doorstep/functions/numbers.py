"""Cast CSV and JSON string values to SQL types. Invalid values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.columns import ColumnOrName, as_column, blank_to_null

INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_integer(text: ColumnOrName, kind: str = "bigint") -> Column:
    """Parse an optionally signed integer, allowing a trailing ``.0`` from float-based writers."""
    digits = F.regexp_extract(text, r"^([+-]?\d++)(?:\.0)?\z", 1)
    return blank_to_null(digits).try_cast(kind)


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent. Literals such as ``NaN`` become null."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")


def typed_value(text: ColumnOrName, kind: str) -> Column:
    """Cast ``text`` to SQL type ``kind``, treating empty strings as null."""
    if kind in ("int", "bigint"):
        return parse_integer(text, kind)
    if kind == "double":
        return parse_double(text)
    return blank_to_null(text).try_cast(kind)


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(F.abs(value) < math.inf, as_column(value))
