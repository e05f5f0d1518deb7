"""Clean, validate and deduplicate the order status events reported by couriers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.columns import evaluate_once
from doorstep.functions.statuses import EVENT_STATUSES, map_status
from doorstep.functions.times import parse_iso_timestamp
from doorstep.operators.frames import lookup_join

EVENT_KEY = ["order_id", "courier_id", "status", "event_time"]
EVENT_SCHEMA = "order_id bigint, courier_id string, status string, event_time timestamp"


def clean_status_events(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter to events for curated orders, map the status and parse ``ts``. Keeps duplicates."""
    return filter_known_orders(raw, orders).withColumns(
        {
            "status": map_status("status", EVENT_STATUSES),
            "ts": parse_iso_timestamp("ts"),
        }
    )


def filter_known_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return rows whose order id exists in ``orders``; null ids never match."""
    return lookup_join(df, orders.select("order_id"), ["order_id"], "left_semi")


def parse_status_events(raw: DataFrame) -> DataFrame:
    """Return events with an order id and a parseable time, with statuses mapped. Keeps duplicates."""
    return (
        raw.filter(F.col("order_id").isNotNull())
        .withColumn("event_time", evaluate_once(parse_iso_timestamp("ts")))
        .filter(F.col("event_time").isNotNull())
        .withColumn("status", map_status("status", EVENT_STATUSES))
        .select(*EVENT_KEY)
    )


def deduplicate_events(raw: DataFrame) -> DataFrame:
    """Return distinct events after normalising statuses and timestamps."""
    return parse_status_events(raw).distinct()


def validate_events(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``event_time`` and a rejection ``reason`` (null if valid) to each raw row."""
    known_orders = orders.select("order_id", F.lit(True).alias("_known"))
    reason = F.when(F.col("_known").isNull(), "unknown_order").when(
        F.col("event_time").isNull(), "unreadable_time"
    )
    return (
        lookup_join(raw, known_orders, ["order_id"])
        .withColumn("event_time", evaluate_once(parse_iso_timestamp("ts")))
        .withColumn("reason", reason)
        .drop("_known")
    )


def first_event_time(*statuses: str) -> Column:
    """Return an aggregate expression for the earliest event time with one of ``statuses``."""
    return F.min(F.when(F.col("status").isin(*statuses), F.col("event_time")))
