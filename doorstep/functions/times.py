"""Timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Timestamp formats used in feed file names, inventory records and published messages.
FILE_TIMESTAMP_PATTERN = r"[0-9]{8}_[0-9]{6}"
FILE_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"
DAY_FIRST_FORMAT = "dd-MM-yyyy HH:mm"
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC. Invalid values become null.

    The format is validated first because a plain cast also accepts ``2025`` or ``12:30``.
    Nearly all events use the wire format, which takes a fast path with no regex matching.
    """
    raw, text = as_column(text), F.trim(text)
    is_wire_format = (
        (F.octet_length(raw) == 20) & raw.startswith("2") & raw.endswith("Z")
    )
    return (
        F.when(is_wire_format & (F.instr(raw, "T") == 11), raw)
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def parse_day_first_timestamp(text: ColumnOrName) -> Column:
    """Parse a zero-padded ``dd-MM-yyyy HH:mm`` string as UTC. Invalid values become null."""
    return _parse_utc_timestamp(
        as_column(text), r"^\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d\z", DAY_FIRST_FORMAT
    )


def parse_file_timestamp(file_name: ColumnOrName) -> Column:
    """Parse the first timestamp in a file name, returning null if it is missing or invalid."""
    return _parse_utc_timestamp(
        F.regexp_extract(file_name, FILE_TIMESTAMP_PATTERN, 0),
        r"^(?!0000)\d",
        FILE_TIMESTAMP_FORMAT,
    )


def _parse_utc_timestamp(text: Column, regex: str, timestamp_format: str) -> Column:
    utc_text = F.when(text.rlike(regex), F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(utc_text, F.lit(timestamp_format + "X"))


def time_slot(timestamp: ColumnOrName, slot_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time slot containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / slot_seconds)


def slot_start(timestamp: ColumnOrName, slot_seconds: int) -> Column:
    return F.timestamp_seconds(time_slot(timestamp, slot_seconds) * slot_seconds)


def slots_between(start: ColumnOrName, end: ColumnOrName, slot_seconds: int) -> Column:
    """Return the indices of all time slots overlapping ``start`` to ``end``, inclusive."""
    return F.sequence(time_slot(start, slot_seconds), time_slot(end, slot_seconds))


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.pmod(time_slot(timestamp, HOUR), F.lit(24)).cast("int")


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
