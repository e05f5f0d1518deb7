"""Build order timelines and trips from orders, status events and GPS tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.cleaning.status import first_event_time
from doorstep.functions.geo import distance_m
from doorstep.functions.statuses import UNKNOWN, lifecycle_step
from doorstep.functions.times import HOUR, seconds_between
from doorstep.operators.asof import nearest_join

MAX_TRIP_SECONDS = 4 * HOUR

# Maximum time difference, in seconds, for matching a GPS ping to a status event.
PING_MATCH_SECONDS = 120


def build_order_timeline(
    orders: DataFrame, events: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per curated order with its event times, courier and latest status.

    ``events`` must be deduplicated. ``extra_cols`` lists additional order columns to keep.
    """
    status = F.col("status")
    pickup_key = F.struct(
        "event_time", F.col("courier_id").isNull().alias("nameless"), "courier_id"
    )
    status_key = F.struct("event_time", lifecycle_step(status).alias("step"), "status")
    event_summary = events.groupBy("order_id").agg(
        F.min(F.when(status == "picked_up", pickup_key))["courier_id"].alias(
            "courier_id"
        ),
        first_event_time("picked_up").alias("picked_up_at"),
        first_event_time("delivered").alias("delivered_at"),
        first_event_time("cancelled").alias("cancelled_at"),
        F.count("*").alias("event_count"),
        F.max(F.when(status != UNKNOWN, status_key))["status"].alias("last_status"),
    )
    return (
        orders.filter(F.col("order_id").isNotNull())
        .select(
            "order_id", "item_id", "order_ts", status.alias("order_status"), *extra_cols
        )
        .join(event_summary, "order_id", "left")
        .fillna({"event_count": 0})
    )


def filter_completed_trips(timeline: DataFrame) -> DataFrame:
    """Return orders delivered by a known courier within four hours of pickup."""
    duration = seconds_between("picked_up_at", "delivered_at")
    return timeline.filter(
        F.col("courier_id").isNotNull() & duration.between(0, MAX_TRIP_SECONDS)
    ).select("order_id", "item_id", "courier_id", "picked_up_at", "delivered_at")


def add_trip_locations(trips: DataFrame, points: DataFrame) -> DataFrame:
    """Add pickup and drop-off coordinates, and the distance ``straight_m`` between them.

    Each location is the courier's nearest point in time, or null if none is within tolerance.
    """
    endpoints = trips.select(
        "*",
        F.posexplode(F.array("picked_up_at", "delivered_at")).alias(
            "end", "reported_at"
        ),
    )
    matched = nearest_join(
        endpoints, points, "courier_id", "reported_at", "event_time", PING_MATCH_SECONDS
    )
    position_aggs = [
        F.max(F.when(F.col("end") == index, F.col(axis))).alias(f"{endpoint}_{axis}")
        for index, endpoint in enumerate(("pickup", "drop"))
        for axis in ("lat", "lon")
    ]
    return (
        matched.groupBy(*trips.columns)
        .agg(*position_aggs)
        .withColumn(
            "straight_m", distance_m("pickup_lat", "pickup_lon", "drop_lat", "drop_lon")
        )
    )
