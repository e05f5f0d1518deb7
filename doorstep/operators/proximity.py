"""Spatiotemporal joins, implemented as equi-joins on grid cells and time slots.

Cells are cubes in Earth-centred 3D coordinates, so the poles and the antimeridian need no special
handling. The distance between two points along any axis never exceeds their surface distance, so
searching within one radius on each axis finds every match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.columns import evaluate_once
from doorstep.functions.geo import EARTH_RADIUS_M, distance_m
from doorstep.functions.times import (
    add_seconds,
    seconds_between,
    slots_between,
    time_slot,
)
from doorstep.operators.frames import lookup_join, top_n_per_key, union_all
from doorstep.session import checkpoint_df, get_parallelism

POSITION_SLOT_SECONDS = 120

# Start with a smaller search radius if any bucket at the full radius exceeds this row count.
CROWDED_BUCKET = 2_000
RADIUS_GROWTH_FACTOR = 8
MIN_RADIUS_M = 5

# Target number of points per salt when an all-pairs join splits a skewed bucket.
LANE_ROWS = 1_000
CROWD_SAMPLING = 50


def with_buckets(
    rows: DataFrame,
    lat: str,
    lon: str,
    slot: Column,
    side_m: float,
    radius_m: float = 0,
) -> DataFrame:
    """Add a ``bucket`` key for the grid cell and ``slot``, with a row per cell within ``radius_m``.

    The key packs the low bits of the slot and three cell indices into one integer for fast sorting.
    Adjacent buckets never collide but distant ones may, so joins must recheck distance and time.
    """
    cos_lat = F.cos(F.radians(lat))
    axes = {
        "_x": cos_lat * F.cos(F.radians(lon)),
        "_y": cos_lat * F.sin(F.radians(lon)),
        "_z": F.sin(F.radians(lat)),
    }
    rows = rows.withColumns(
        {name: axis * (EARTH_RADIUS_M / side_m) for name, axis in axes.items()}
    )
    radius_cells = (radius_m + 0.001) / side_m
    for name in axes:
        cells = F.sequence(
            F.floor(F.col(name) - radius_cells), F.floor(F.col(name) + radius_cells)
        )
        rows = rows.withColumn(name, F.explode(cells) if radius_m else F.floor(name))
    parts = ["_slot", *axes]
    bucket = " | ".join(
        f"shiftleft({name} & 65535, {16 * n})" for n, name in enumerate(parts)
    )
    return (
        rows.withColumn("_slot", slot)
        .withColumn("bucket", evaluate_once(F.expr(bucket)))
        .drop(*parts)
    )


def find_nearby_pairs(
    points: DataFrame, key: str, metres: float, seconds: int
) -> DataFrame:
    """Return each pair of points with different keys within ``metres`` and ``seconds``, once.

    ``points`` has ``key``, ``event_time``, ``lat`` and ``lon``. The result has the earlier point's
    columns, and the later point's columns prefixed with ``other_``.
    """
    side_m, slot_seconds = 6 * metres, 3 * seconds
    lookahead_slots = slots_between(
        "event_time", add_seconds("event_time", seconds), slot_seconds
    )
    earlier = with_buckets(
        points, "lat", "lon", F.explode(lookahead_slots), side_m, metres
    )
    later = with_buckets(
        points, "lat", "lon", time_slot("event_time", slot_seconds), side_m
    )
    join_keys = ["bucket"]
    skewed_buckets = checkpoint_df(_find_skewed_buckets(later, key))
    if not skewed_buckets.isEmpty():
        earlier, later = _salt_skewed_buckets(earlier, later, skewed_buckets, key)
        join_keys.append("lane")
    later = later.withColumnsRenamed({name: f"other_{name}" for name in points.columns})
    gap = seconds_between("event_time", "other_event_time")
    key_a, key_b = F.col(key), F.col(f"other_{key}")
    return (
        earlier.join(later, join_keys)
        .filter(
            (key_a != key_b) & gap.between(0, seconds) & ((gap > 0) | (key_a < key_b))
        )
        .filter(distance_m("lat", "lon", "other_lat", "other_lon") <= metres)
        .drop(*join_keys)
    )


def _find_skewed_buckets(bucketed: DataFrame, key: str) -> DataFrame:
    """Return skewed buckets with their hot key (``main_key``) and salt counts for it and the rest.

    Counts are estimated from a sample, since they affect only partitioning and not the result.
    """
    sample = bucketed.filter(
        F.pmod(F.xxhash64(key, "event_time"), F.lit(CROWD_SAMPLING)) == 0
    )
    total_rows = F.sum("count") * CROWD_SAMPLING
    hot_key_rows = F.max("count") * CROWD_SAMPLING
    return (
        sample.groupBy("bucket", key)
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by(key, "count").alias("main_key"),
            F.ceil(hot_key_rows / LANE_ROWS).alias("main_lanes"),
            F.ceil((total_rows - hot_key_rows + 1) / LANE_ROWS).alias("other_lanes"),
        )
        .filter(F.col("main_lanes") + F.col("other_lanes") > 2)
    )


def _salt_skewed_buckets(
    earlier: DataFrame, later: DataFrame, skewed_buckets: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Assign later points one salt (``lane``) and replicate earlier points to the salts they need.

    Negative salts are reserved for the hot key's later points, and its earlier points skip them.
    This avoids comparing a key that dominates a bucket with itself.
    """
    is_hot = F.col(key).eqNullSafe(F.col("main_key"))
    hot_salts = F.col("main_lanes")
    other_salts = F.coalesce("other_lanes", F.lit(1))
    row_hash = F.xxhash64("event_time", key)
    salt = F.when(is_hot, -1 - F.pmod(row_hash, hot_salts)).otherwise(
        F.pmod(row_hash, other_salts)
    )
    salt_range = F.sequence(
        F.coalesce(F.when(~is_hot, -hot_salts), F.lit(0)), other_salts - 1
    )

    def add_salt(df: DataFrame, expr: Column) -> DataFrame:
        salted = lookup_join(df, skewed_buckets, ["bucket"]).select(
            *df.columns, expr.alias("lane")
        )
        return salted.repartition(get_parallelism(df.sparkSession), "bucket", "lane")

    return add_salt(earlier, F.explode(salt_range)), add_salt(later, salt)


def compute_search_radii(points: DataFrame, metres: float) -> list[float]:
    """Return increasing radii up to ``metres``, starting small enough for the densest bucket."""
    slot = time_slot("event_time", POSITION_SLOT_SECONDS)
    buckets = with_buckets(points, "lat", "lon", slot, 2 * metres).groupBy("bucket")
    max_bucket_size = buckets.count().agg(F.max("count")).first()[0] or 0
    radii = [metres]
    while (
        max_bucket_size > CROWDED_BUCKET
        and radii[0] / RADIUS_GROWTH_FACTOR >= MIN_RADIUS_M
    ):
        radii.insert(0, radii[0] / RADIUS_GROWTH_FACTOR)
        max_bucket_size /= RADIUS_GROWTH_FACTOR**2
    return radii


def find_nearest_neighbours(
    probes: DataFrame,
    positions: DataFrame,
    probe_id: str,
    key: str,
    k: int,
    radii: list[float],
) -> DataFrame:
    """Return the ``k`` nearest positions of other keys that are valid at each probe's timestamp.

    ``probes`` has ``probe_id``, ``probe_key``, ``probe_time``, ``probe_lat`` and ``probe_lon``.
    ``positions`` has ``key``, ``lat`` and ``lon``, valid from ``event_time`` to ``until``
    inclusive. Only probes with fewer than ``k`` matches advance to the next radius, which limits
    the number of candidates in dense areas.
    """
    valid_slots = F.explode(slots_between("event_time", "until", POSITION_SLOT_SECONDS))
    probe_slot = time_slot("probe_time", POSITION_SLOT_SECONDS)
    if len(radii) > 1:
        positions, probes = checkpoint_df(positions), checkpoint_df(probes)

    def search(pending_probes: DataFrame, radius: float) -> DataFrame:
        candidates = (
            with_buckets(
                pending_probes, "probe_lat", "probe_lon", probe_slot, 2 * radius, radius
            )
            .join(
                with_buckets(positions, "lat", "lon", valid_slots, 2 * radius), "bucket"
            )
            .filter(F.col("probe_time").between(F.col("event_time"), F.col("until")))
            .filter(F.col(key) != F.col("probe_key"))
            .withColumn(
                "distance_m", distance_m("probe_lat", "probe_lon", "lat", "lon")
            )
            .filter(F.col("distance_m") <= radius)
            .select(probe_id, key, "distance_m", "event_time")
        )
        return top_n_per_key(candidates, [probe_id], ["distance_m", key], k, "place")

    results = []
    for radius in radii[:-1]:
        num_matches = F.count("*").over(Window.partitionBy(probe_id))
        complete = (
            search(probes, radius)
            .withColumn("size", num_matches)
            .filter(F.col("size") == k)
        )
        results.append(checkpoint_df(complete.drop("size")))
        probes = probes.join(results[-1].select(probe_id), probe_id, "left_anti")
    return union_all([*results, search(probes, radii[-1])])
