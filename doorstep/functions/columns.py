"""Small general-purpose column helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(value: ColumnOrName) -> Column:
    """Wrap ``value`` so that it is evaluated only once per row.

    Spark inlines a column's expression into every filter on it, which doubles the cost of parsing.
    A single-row generator acts as an optimisation barrier and prevents this.
    """
    return F.explode(F.array(value))


def blank_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def map_literal_values(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``value`` in a constant ``mapping``, returning null if the key is missing."""
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, value)


def sum_or_zero(value: ColumnOrName, kind: str = "bigint") -> Column:
    """Sum ``value`` and cast to SQL type ``kind``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def sum_money(value: ColumnOrName) -> Column:
    return sum_or_zero(value, "decimal(31,2)")
