"""Validate GPS pings, join them to statuses, and build tracks of points and legs.

A *point* is a courier's deduplicated position at a timestamp. A *leg* links two consecutive points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.columns import evaluate_once, sum_or_zero
from doorstep.functions.geo import distance_m, is_valid_position
from doorstep.functions.statuses import lifecycle_step
from doorstep.functions.times import parse_iso_timestamp, seconds_between
from doorstep.operators.asof import asof_join
from doorstep.operators.frames import first_per_key, lookup_join, replicate_rows
from doorstep.operators.sequences import sessionize_slots, with_previous
from doorstep.session import get_parallelism

POINT_SCHEMA = "courier_id string, event_time timestamp, lat double, lon double"

# A longer leg is a signal gap, and a faster one (in metres per second) is a GPS jump.
MAX_LEG_SECONDS = 300
MAX_SPEED = 40

# A courier who moves at most this far between two pings is considered stationary.
STATIONARY_METRES = 30

FANOUT_ROWS_PER_TASK = 10_000_000

# Skew thresholds. If there are too many hot keys for an IN filter, deduplicate all pings first.
BUSY_COURIER_PINGS = 1_000_000
MAX_BUSY_COURIERS = 1_000

# A longer gap between pings ends a shift.
SHIFT_GAP_SECONDS = 1_800
SHIFT_COLUMNS = ["courier_id", "shift_start", "shift_end", "point_count"]


def filter_valid_pings(raw: DataFrame) -> DataFrame:
    """Keep pings with valid coordinates; replace ``ts`` with ``event_time``, null if unparseable."""
    parsed = raw.filter(is_valid_position()).withColumn(
        "event_time", evaluate_once(parse_iso_timestamp("ts"))
    )
    return parsed.drop("ts")


def filter_usable_pings(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Return pings with a courier id, a parseable time and valid coordinates. Keeps duplicates."""
    return (
        filter_valid_pings(raw)
        .filter(F.col("courier_id").isNotNull() & F.col("event_time").isNotNull())
        .select("courier_id", "event_time", "lat", "lon", *extra_cols)
    )


def count_fanout(raw: DataFrame, events: DataFrame) -> tuple[int, int, int]:
    """Return the counts of raw pings, valid pings and rows produced by the status join."""
    ping_counts = raw.groupBy("courier_id").agg(
        F.count("*").alias("loaded"), F.count_if(is_valid_position()).alias("valid")
    )
    fanout_rows = F.col("valid") * F.coalesce("count", F.lit(1))
    courier_counts = ping_counts.join(
        events.groupBy("courier_id").count(), "courier_id", "left"
    )
    return tuple(
        courier_counts.agg(*map(sum_or_zero, ["loaded", "valid", fanout_rows])).first()
    )


def join_all_statuses(
    pings: DataFrame, events: DataFrame, expected_rows: int = 0
) -> DataFrame:
    """Left join each ping to every event for its courier, adding ``status`` (null if unmatched).

    The output is far larger than either input, so events are pre-aggregated to counts of the five
    mapped statuses and joined as one row per courier. Rows are replicated last, after
    repartitioning has spread skewed couriers across enough tasks for ``expected_rows``.
    """
    status_counts = (
        events.groupBy("courier_id", "status")
        .agg(F.count("*").alias("copies"))
        .groupBy("courier_id")
        .agg(F.collect_list(F.struct("status", "copies")).alias("tallies"))
    )
    spark = pings.sparkSession
    num_partitions = math.ceil(expected_rows / FANOUT_ROWS_PER_TASK) or get_parallelism(
        spark
    )
    pings_with_counts = (
        lookup_join(pings, status_counts, ["courier_id"])
        .repartition(max(num_partitions, spark.sparkContext.defaultParallelism))
        .select(*pings.columns, F.inline_outer("tallies"))
        .fillna({"copies": 1})
    )
    return replicate_rows(pings_with_counts, "copies")


def join_latest_status(pings: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join each ping to its courier's latest ``status``, ``order_id`` and ``status_time``."""
    status_updates = first_per_key(
        events.filter(F.col("courier_id").isNotNull()),
        ["courier_id", "event_time"],
        [lifecycle_step("status").desc(), F.desc("order_id")],
    ).withColumnRenamed("event_time", "status_time")
    joined = asof_join(pings, status_updates, "courier_id", "event_time", "status_time")
    return joined.select(*pings.columns, "status", "order_id", "status_time")


def deduplicate_pings(pings: DataFrame, *sum_cols: str) -> DataFrame:
    """Deduplicate usable ``pings`` by courier and timestamp, keeping the smallest (lat, lon).

    Columns in ``sum_cols`` are summed over each group of duplicates.
    """
    totals = [F.sum(name).alias(name) for name in sum_cols]
    return (
        pings.groupBy("courier_id", "event_time")
        .agg(F.min(F.struct("lat", "lon")).alias("position"), *totals)
        .select("courier_id", "event_time", "position.*", *sum_cols)
    )


def thinned_pings(raw: DataFrame) -> DataFrame:
    """Prepare usable pings for :func:`with_legs` so that most are shuffled only once.

    Only hot keys (couriers with too many pings to sort in one task) are deduplicated up front.
    Detecting them scans a single column.
    """
    ping_counts = raw.groupBy("courier_id").count().dropna()
    hot_keys = ping_counts.filter(F.col("count") > BUSY_COURIER_PINGS).take(
        MAX_BUSY_COURIERS + 1
    )
    pings = filter_usable_pings(raw)
    if len(hot_keys) > MAX_BUSY_COURIERS:
        return deduplicate_pings(pings)
    is_hot_key = F.col("courier_id").isin([row.courier_id for row in hot_keys])
    return pings.filter(~is_hot_key).unionByName(
        deduplicate_pings(pings.filter(is_hot_key))
    )


def with_legs(points: DataFrame) -> DataFrame:
    """Add the leg that ends at each point: its ``previous`` point, ``seconds`` and ``metres``.

    All three are null for a courier's first point and after a signal gap. The same sort also
    deduplicates pings that share a timestamp.
    """
    lagged = with_previous(
        points, "courier_id", "event_time", ["lat", "lon"], MAX_LEG_SECONDS
    )
    return lagged.withColumns(
        {
            "seconds": seconds_between("previous.event_time", "event_time"),
            "metres": distance_m("previous.lat", "previous.lon", "lat", "lon"),
        }
    )


def build_shift_slots(points: DataFrame) -> DataFrame:
    """Sessionize points into shifts: each courier's active half hours with ``SHIFT_COLUMNS``."""
    slots = sessionize_slots(points, "courier_id", "event_time", SHIFT_GAP_SECONDS)
    return slots.toDF("courier_id", "slot", *SHIFT_COLUMNS[1:])


def is_valid_leg() -> Column:
    """Check that a leg's ``seconds`` and ``metres`` are within the duration and speed limits."""
    return (F.col("seconds") <= MAX_LEG_SECONDS) & (leg_speed() <= MAX_SPEED)


def leg_speed() -> Column:
    return F.try_divide("metres", "seconds")
