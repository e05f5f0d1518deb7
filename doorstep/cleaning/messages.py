"""Encode and decode the event feeds' wire format: one flat UTF-8 JSON object per message."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.feeds import Feed
from doorstep.functions.columns import evaluate_once
from doorstep.functions.json_text import (
    extract_extra_fields,
    is_json_value,
    parse_json_struct,
    extract_typed_fields,
)
from doorstep.functions.numbers import finite_or_null
from doorstep.functions.times import WIRE_FORMAT, parse_iso_timestamp

COORDINATE_DECIMALS = 6


def encode_events(events: DataFrame, feed: Feed) -> DataFrame:
    """Serialise each event to a JSON ``payload`` with all feed fields in order, including nulls."""
    fields = [
        _encode_field(name, data_type).alias(name)
        for name, data_type in feed.columns.items()
    ]
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": WIRE_FORMAT,
    }
    return events.select(F.to_json(F.struct(*fields), options).alias("payload"))


def _encode_field(name: str, data_type: str) -> Column:
    if name == "ts":
        return parse_iso_timestamp(name)
    if data_type == "double":
        return F.bround(finite_or_null(name), COORDINATE_DECIMALS)
    return F.col(name)


def decode_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns and a ``rejection`` reason (null if accepted) to each message.

    A payload is accepted if it is valid UTF-8 and a single standard JSON object, with any fields.
    """
    text = F.col("payload").cast("string")
    rejection = (
        F.when(F.col("_fields").isNotNull(), None)
        .when(F.length("payload") == 0, "empty")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(is_json_value(text), "not_object")
        .otherwise("not_json")
    )
    parsed = messages.withColumn(
        "_fields",
        evaluate_once(parse_json_struct(F.try_validate_utf8(text), feed.columns)),
    )
    return parsed.select(
        *messages.columns,
        *extract_typed_fields(text, "_fields", feed.columns),
        rejection.alias("rejection"),
    )


def with_extra_fields(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Add ``further``: a map of the fields that are not in the feed's schema, or null.

    Only payloads with more keys than non-null columns can have extra fields, so few are re-parsed.
    """
    text = F.col("payload").cast("string")
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in feed.columns)
    may_have_extras = F.col("rejection").isNull() & (
        F.regexp_count(text, F.lit(r'"\s*:')) > non_null_count
    )
    return decoded.withColumn(
        "further", F.when(may_have_extras, extract_extra_fields(text, feed.columns))
    )


def get_accepted_rows(
    decoded: DataFrame, feed: Feed, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Return the feed's columns, followed by ``extra_fields``, for every accepted message."""
    extra_cols = [F.col("further")[F.lit(name)].alias(name) for name in extra_fields]
    return decoded.filter(F.col("rejection").isNull()).select(
        *feed.columns, *extra_cols
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return every rejected message with its original payload bytes and rejection ``reason``."""
    return decoded.filter(F.col("rejection").isNotNull()).select(
        "message_id", "publish_time", "payload", F.col("rejection").alias("reason")
    )


def repair_messages(rejected: DataFrame, feed: Feed) -> DataFrame:
    """Recover complete events from rejected messages as ``message_id``, ``repair`` and ``payload``.

    The repair types are ``requoted`` (single quotes normalised), ``unlisted`` (JSON array exploded)
    and ``latin1`` (invalid UTF-8 decoded as Latin-1). An event is complete if all feed fields and
    its timestamp parse. A corrupt byte is indistinguishable from a Latin-1 character, so that
    repair is rejected if any feed field is non-ASCII. Truncated data is never reconstructed.
    """
    utf8 = F.try_validate_utf8(F.col("payload").cast("string"))
    text = F.coalesce(utf8, F.decode("payload", "ISO-8859-1"))
    is_array = text.rlike(r"^\s*\[")
    json_array = F.when(is_array, text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    repair_type = (
        F.when(utf8.isNull(), "latin1").when(is_array, "unlisted").otherwise("requoted")
    )
    elements = F.explode(
        F.from_json(json_array, "array<string>", {"allowSingleQuotes": "true"})
    )
    candidates = rejected.select(
        "message_id", repair_type.alias("repair"), elements.alias("payload")
    )
    has_ambiguous_bytes = (F.col("repair") == "latin1") & F.concat_ws(
        "", *feed.columns
    ).rlike(r"[^\x00-\x7F]")
    complete_events = decode_messages(candidates, feed).dropna(
        subset=list(feed.columns)
    )
    return complete_events.filter(
        parse_iso_timestamp("ts").isNotNull() & ~has_ambiguous_bytes
    ).select(candidates.columns)


def decode_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Parse each ``doc`` into the feed's typed columns, dropping any that is not a JSON object."""
    parsed = documents.withColumn(
        "_fields", evaluate_once(parse_json_struct("doc", feed.columns))
    )
    return parsed.filter(F.col("_fields").isNotNull()).select(
        *extract_typed_fields("doc", "_fields", feed.columns)
    )
