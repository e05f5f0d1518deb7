"""Geospatial reports on delivery trips: endpoints, flows and routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.cleaning.gps import is_valid_leg
from doorstep.cleaning.inventory import join_items
from doorstep.dataset import Dataset
from doorstep.functions.columns import sum_or_zero
from doorstep.functions.geo import distance_m, grid_cell
from doorstep.functions.times import (
    MINUTE,
    add_seconds,
    seconds_between,
    slots_between,
    time_slot,
)
from doorstep.operators.polylines import simplify_lines
from doorstep.operators.proximity import find_nearest_neighbours, compute_search_radii
from doorstep.operators.quantiles import summarize_percentiles
from doorstep.operators.sequences import with_following

BLOCK_SECONDS = 4 * MINUTE
SIMPLIFY_TOLERANCE_DEGREES = 0.0002
DISPATCH_RADIUS_M = 3_000
MAX_POSITION_AGE_SECONDS = 5 * MINUTE


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's pickup and drop-off location, from its courier's nearest pings."""
    return Dataset(spark, data_dir).located_trips.drop(
        "item_id", "picked_up_at", "delivered_at"
    )


def count_flows(located_trips: DataFrame) -> DataFrame:
    """Aggregate trip count, courier count and mean duration by pickup and drop-off grid cell."""
    cell_cols = [
        grid_cell(f"{endpoint}_{axis}").alias(f"{prefix}_{axis}")
        for prefix, endpoint in (("from", "pickup"), ("to", "drop"))
        for axis in ("lat", "lon")
    ]
    return (
        located_trips.dropna(subset=["pickup_lat", "drop_lat"])
        .groupBy(*cell_cols)
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("courier_id").alias("couriers"),
            F.avg(seconds_between("picked_up_at", "delivered_at")).alias(
                "mean_seconds"
            ),
        )
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery flows between grid cells."""
    return count_flows(Dataset(spark, data_dir).located_trips)


def locate_warehouses(located_trips: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate each warehouse's location as its median pickup position, as no feed provides it."""
    pickups = join_items(located_trips, items, "warehouse")
    medians = summarize_percentiles(
        pickups.unpivot(
            "warehouse", ["pickup_lat", "pickup_lon"], "axis", "degrees"
        ).dropna(),
        ["warehouse", "axis"],
        "degrees",
        percents={"median": 50},
        sums={"pickups": F.lit(1)},
    )
    return medians.groupBy("warehouse", "pickups").agg(
        *[
            F.max(F.when(F.col("axis") == f"pickup_{axis}", F.col("median"))).alias(
                axis
            )
            for axis in ("lat", "lon")
        ]
    )


def warehouse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the estimated location of every warehouse that has pickups."""
    dataset = Dataset(spark, data_dir)
    return locate_warehouses(dataset.located_trips, dataset.items)


def _explode_trip_blocks(trips: DataFrame) -> DataFrame:
    """Explode each trip into one row per time block it overlaps (at most 61)."""
    blocks = slots_between("picked_up_at", "delivered_at", BLOCK_SECONDS)
    return trips.withColumn("block", F.explode(blocks))


def _is_during_trip(time_col: str) -> Column:
    return F.col(time_col).between(F.col("picked_up_at"), F.col("delivered_at"))


def measure_routes(trips: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the point count, distance travelled and longest tracking gap for each trip.

    Any number of trips may overlap for one courier ID, so joining trips to all their points could
    explode the row count. Instead, tracks are pre-aggregated per time block. A trip joins to those
    aggregates for its interior blocks, and to individual points only for its first and last block.
    """
    point = F.struct("event_time", "lat", "lon")
    point_segments = points.select(
        "courier_id",
        time_slot("event_time", BLOCK_SECONDS).alias("block"),
        point.alias("first"),
        point.alias("last"),
        F.lit(1).cast("bigint").alias("point_count"),
        F.lit(0.0).alias("distance_m"),
        F.lit(None).cast("double").alias("longest_gap_seconds"),
    )
    segments = point_segments.withColumn("whole", F.lit(False)).unionByName(
        _merge_track_segments(point_segments, ["courier_id", "block"]).withColumn(
            "whole", F.lit(True)
        )
    )
    boundary_blocks = [
        time_slot(col, BLOCK_SECONDS) for col in ("picked_up_at", "delivered_at")
    ]
    trip_segments = (
        _explode_trip_blocks(trips)
        .withColumn("whole", ~F.col("block").isin(*boundary_blocks))
        .join(segments, ["courier_id", "block", "whole"])
        .filter(_is_during_trip("first.event_time"))
    )
    metric_cols = ["point_count", "distance_m", "longest_gap_seconds"]
    return (
        trips.join(
            _merge_track_segments(trip_segments, ["order_id"]), "order_id", "left"
        )
        .select("order_id", "courier_id", *metric_cols)
        .fillna({"point_count": 0, "distance_m": 0.0})
    )


def _merge_track_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive track segments into one per key, including the legs between them."""
    previous_end = F.lag("last").over(
        Window.partitionBy(*keys).orderBy("first.event_time")
    )
    segment_distance = F.col("distance_m") + F.when(
        is_valid_leg(), F.col("metres")
    ).otherwise(0)
    return (
        segments.withColumn("before", previous_end)
        .withColumn("seconds", seconds_between("before.event_time", "first.event_time"))
        .withColumn(
            "metres", distance_m("before.lat", "before.lon", "first.lat", "first.lon")
        )
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("point_count").alias("point_count"),
            sum_or_zero(segment_distance, "double").alias("distance_m"),
            F.max(F.greatest("seconds", "longest_gap_seconds")).alias(
                "longest_gap_seconds"
            ),
        )
    )


def delivery_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distance travelled and tracking quality for each delivery."""
    dataset = Dataset(spark, data_dir)
    return measure_routes(dataset.trips, dataset.points)


def simplify_routes(
    trips: DataFrame, points: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each trip's route polyline. A route spans at most four hours."""
    points_with_block = points.withColumn(
        "block", time_slot("event_time", BLOCK_SECONDS)
    )
    routes = (
        _explode_trip_blocks(trips)
        .join(points_with_block, ["courier_id", "block"])
        .filter(_is_during_trip("event_time"))
        .select("order_id", "event_time", "lat", "lon")
    )
    return simplify_lines(routes, ["order_id"], "event_time", "lat", "lon", tolerance)


def route_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's route, simplified for storage and display."""
    dataset = Dataset(spark, data_dir)
    return simplify_routes(dataset.trips, dataset.points)


def find_nearest_couriers(
    located_trips: DataFrame, points: DataFrame, radii: list[float], k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest other couriers to each pickup.

    ``radii`` are increasing search radii, the last of which is the maximum distance. A courier's
    position is valid until their next point, for at most five minutes.
    """
    valid_until = F.timestamp_micros(F.unix_micros("following.event_time") - 1)
    positions = with_following(
        points, "courier_id", "event_time", [], MAX_POSITION_AGE_SECONDS
    ).select(
        *points.columns,
        F.coalesce(
            valid_until, add_seconds("event_time", MAX_POSITION_AGE_SECONDS)
        ).alias("until"),
    )
    pickups = located_trips.filter(F.col("pickup_lat").isNotNull()).select(
        "order_id",
        F.col("courier_id").alias("probe_key"),
        F.col("picked_up_at").alias("probe_time"),
        F.col("pickup_lat").alias("probe_lat"),
        F.col("pickup_lon").alias("probe_lon"),
    )
    return find_nearest_neighbours(
        pickups, positions, "order_id", "courier_id", k, radii
    ).select(
        "order_id",
        "place",
        "courier_id",
        "distance_m",
        F.col("event_time").alias("seen_at"),
    )


def nearest_couriers_at_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three nearest alternative couriers for each order at pickup time."""
    dataset = Dataset(spark, data_dir)
    radii = compute_search_radii(dataset.pings, DISPATCH_RADIUS_M)
    return find_nearest_couriers(dataset.located_trips, dataset.points, radii)
