"""Infer CSV column types from their string values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.columns import ColumnOrName
from doorstep.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, typed_value
from doorstep.functions.times import parse_iso_timestamp

# Candidate column types, narrowest first. Each numeric type is a widening of those before it.
INFERRED_TYPES = ["int", "bigint", "double", "timestamp", "string"]

_type_rank = INFERRED_TYPES.index


def infer_type_rank(cell: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of a cell's narrowest type, or null if it is empty."""
    integer_value = F.when(cell.rlike(INTEGER_PATTERN), cell).try_cast("bigint")
    return (
        F.when(cell.isNull() | (cell == ""), None)
        .when(integer_value.between(-(2**31), 2**31 - 1), _type_rank("int"))
        .when(integer_value.isNotNull(), _type_rank("bigint"))
        .when(cell.rlike(DECIMAL_PATTERN), _type_rank("double"))
        .when(parse_iso_timestamp(cell).isNotNull(), _type_rank("timestamp"))
        .otherwise(_type_rank("string"))
    )


def common_type(ranks: ColumnOrName) -> Column:
    """Aggregate type ranks into the name of the narrowest common type."""
    is_compatible = (F.max(ranks) <= _type_rank("double")) | (
        F.min(ranks) == F.max(ranks)
    )
    return F.when(is_compatible, F.get(F.lit(INFERRED_TYPES), F.max(ranks))).otherwise(
        "string"
    )


def inferred_value(cell: Column, kind: str) -> Column:
    return parse_iso_timestamp(cell) if kind == "timestamp" else typed_value(cell, kind)
