"""Strict JSON object parsing for message payloads and database documents."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.columns import ColumnOrName, as_column
from doorstep.functions.numbers import typed_value

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_seal"

# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-+.\deE]++)'


def _seal(text: Column) -> Column:
    return F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":'), F.xxhash64(text).cast("string"), F.lit("}")
    )


def _parse_with_sentinel(text: Column, element_type: str) -> Column:
    """Parse ``[text, sentinel]`` as a JSON array.

    Spark stops after the first JSON value and ignores trailing content. The sentinel, which holds
    a hash of the text, is parsed as the second element only if the text is exactly one value.
    """
    json_array = F.concat(F.lit("["), text, F.lit(","), _seal(text), F.lit("]"))
    return F.from_json(json_array, f"array<{element_type}>", _STANDARD_JSON)


def _parse_object(text: Column, element_type: str) -> Column:
    def unwrap_if_valid(pair: Column) -> Column:
        sentinel_hash = F.get(pair, 1)[_SENTINEL_KEY].try_cast("bigint")
        return F.when(sentinel_hash == F.xxhash64(text), F.get(pair, 0))

    return F.transform(
        F.array(_parse_with_sentinel(text, element_type)), unwrap_if_valid
    )[0]


def parse_json_struct(text: ColumnOrName, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct of strings.

    Returns null unless ``text`` is exactly one JSON object.
    """
    fields_ddl = ", ".join(
        f"`{name}`: string" for name in (*field_names, _SENTINEL_KEY)
    )
    return _parse_object(as_column(text), f"struct<{fields_ddl}>")


def parse_json_map(text: ColumnOrName, value_type: str = "string") -> Column:
    """Parse all top-level fields into a map; null unless ``text`` is exactly one JSON object."""
    return _parse_object(as_column(text), f"map<string, {value_type}>")


def is_json_value(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one standard JSON value of any type."""
    text = as_column(text)
    return F.coalesce(
        F.get(_parse_with_sentinel(text, "string"), 1) == _seal(text), F.lit(False)
    )


def extract_raw_number(
    text: ColumnOrName, parsed: ColumnOrName, field_name: str
) -> Column:
    """Extract a field from ``parsed``, preserving the original number formatting in ``text``.

    Spark parses numbers with a decimal point as doubles, so the ID 9000016017.0 becomes
    9.000016017E9. The few affected rows are reparsed with their numbers quoted.
    """
    value = as_column(parsed)[field_name]
    has_fraction = value.contains(".") & value.rlike(r"^-?\d")
    return F.when(has_fraction, _parse_numbers_as_strings(text)[field_name]).otherwise(
        value
    )


def extract_extra_fields(text: Column, known_fields: Iterable[str]) -> Column:
    """Return a map of top-level fields, excluding ``known_fields`` and empty keys.

    Numbers keep their original formatting; objects and arrays are returned as compact JSON.
    """

    def select_value(_: Column, parsed: Column, quoted: Column) -> Column:
        return F.when(parsed.rlike(r"^[\[{]"), parsed).otherwise(quoted)

    entries = F.map_zip_with(
        parse_json_map(text), _parse_numbers_as_strings(text), select_value
    )
    return F.map_filter(entries, lambda name, _: ~name.isin("", *known_fields))


def _parse_numbers_as_strings(text: ColumnOrName) -> Column:
    return F.from_json(
        F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), "map<string, string>"
    )


def extract_field_texts(
    text: ColumnOrName, parsed: ColumnOrName, column_types: Mapping[str, str]
) -> dict[str, Column]:
    """Extract each column from ``parsed`` as a string with enough precision for its SQL type."""
    return {
        name: (
            extract_raw_number(text, parsed, name)
            if data_type in ("int", "bigint")
            else as_column(parsed)[name]
        )
        for name, data_type in column_types.items()
    }


def extract_typed_fields(
    text: ColumnOrName, parsed: ColumnOrName, column_types: Mapping[str, str]
) -> list[Column]:
    """Extract and cast each column from ``parsed``. Missing or invalid values become null."""
    raw_values = extract_field_texts(text, parsed, column_types)
    return [
        typed_value(raw_values[name], data_type).alias(name)
        for name, data_type in column_types.items()
    ]
