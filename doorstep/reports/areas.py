"""Courier density, busy zone and travel time reports on a grid of 256 cells per degree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.dataset import Dataset
from doorstep.functions.geo import cell_column, cell_key, cell_row, grid_cell
from doorstep.functions.times import MICROS_PER_SECOND, MINUTE, utc_day, utc_hour
from doorstep.operators.components import connected_components
from doorstep.operators.sequences import with_neighbours, with_previous
from doorstep.operators.shortest_paths import Tiling, least_costs
from doorstep.session import checkpoint_df

MIN_BUSY_CELL_COURIERS = 3
MIN_REGULAR_PICKUPS = 5
MAX_HOP_SECONDS = 10 * MINUTE

# One-degree square tiles, with a margin wide enough to search most towns in a single pass.
TILING = Tiling(size=256, margin=32)

# (north, east) offsets of a cell and four of its eight neighbours. Adjacency is symmetric, so the
# other four edges are generated from the neighbouring cells.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def _encode_cell(lat_col: str, lon_col: str) -> Column:
    return cell_key(grid_cell(lat_col), grid_cell(lon_col)).alias("cell")


def _decode_cell(cell_col: str, prefix: str) -> list[Column]:
    return [
        cell_row(cell_col).alias(f"{prefix}_lat"),
        cell_column(cell_col).alias(f"{prefix}_lon"),
    ]


def compute_courier_density(points: DataFrame) -> DataFrame:
    """Count GPS points, distinct couriers and active days per grid cell and hour of day."""
    return points.groupBy(
        grid_cell("lat").alias("cell_lat"),
        grid_cell("lon").alias("cell_lon"),
        utc_hour("event_time").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("point_count"),
        F.count_distinct("courier_id").alias("couriers"),
        F.count_distinct(utc_day("event_time")).alias("active_days"),
    )


def courier_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat map data for courier density."""
    return compute_courier_density(Dataset(spark, data_dir).points)


def find_busy_zones(points: DataFrame) -> DataFrame:
    """Label each cell visited by at least three couriers with its zone.

    A zone is a connected component of adjacent busy cells.
    """
    busy_cells = checkpoint_df(
        points.groupBy(_encode_cell("lat", "lon"))
        .agg(F.count_distinct("courier_id").alias("couriers"))
        .filter(F.col("couriers") >= MIN_BUSY_CELL_COURIERS)
    )
    neighbour_keys = [
        cell_key(cell_row("cell") + n, cell_column("cell") + e)
        for n, e in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    edges = busy_cells.select(
        F.col("cell").alias("a"), F.explode(F.array(*neighbour_keys)).alias("b")
    ).join(busy_cells.select(F.col("cell").alias("b")), "b", "left_semi")
    zones = connected_components(edges).withColumnRenamed("node", "cell")
    return busy_cells.join(zones, "cell").select(
        *_decode_cell("cell", "cell"),
        "couriers",
        *_decode_cell("component", "zone"),
        F.col("size").alias("zone_cells"),
    )


def busy_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected zones in which the fleet operates."""
    return find_busy_zones(Dataset(spark, data_dir).points)


def compute_min_hop_times(points: DataFrame) -> DataFrame:
    """Compute the minimum observed microseconds from entering a cell to entering each neighbour."""
    track = points.select("courier_id", "event_time", _encode_cell("lat", "lon"))
    cell_entries = (
        with_neighbours(track, "courier_id", "event_time", ["cell"])
        .filter(~F.col("cell").eqNullSafe(F.col("previous.cell")))
        .select(*track.columns)
    )
    axis_deltas = [
        F.abs(axis("cell") - axis("previous.cell")) for axis in (cell_row, cell_column)
    ]
    elapsed_micros = F.unix_micros("event_time") - F.unix_micros("previous.event_time")
    return (
        with_previous(
            cell_entries, "courier_id", "event_time", ["cell"], MAX_HOP_SECONDS
        )
        .filter(F.greatest(*axis_deltas) <= 1)
        .groupBy(F.col("previous.cell").alias("source"), F.col("cell").alias("target"))
        .agg(F.min(elapsed_micros).alias("cost"))
    )


def compute_travel_times(points: DataFrame, located_trips: DataFrame) -> DataFrame:
    """Compute the shortest travel time from any regular pickup cell to each reachable cell."""
    origins = (
        located_trips.filter(F.col("pickup_lat").isNotNull())
        .groupBy(_encode_cell("pickup_lat", "pickup_lon"))
        .count()
        .filter(F.col("count") >= MIN_REGULAR_PICKUPS)
    )
    return least_costs(compute_min_hop_times(points), origins, TILING).select(
        *_decode_cell("cell", "cell"),
        (F.col("cost") / MICROS_PER_SECOND).alias("travel_seconds"),
    )


def travel_time_from_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel times from regular pickup cells, based on observed hops."""
    dataset = Dataset(spark, data_dir)
    return compute_travel_times(dataset.points, dataset.located_trips)
