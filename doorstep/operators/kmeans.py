"""Per-group k-means clustering, with all groups fitted in parallel.

Each group is first aggregated to a weighted grid of bounded size, on which a single task computes
initial centroids. Distributed Lloyd iterations over all points then run until convergence. With
this initialization, one iteration is usually enough to confirm it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.frames import lookup_join
from doorstep.session import checkpoint_df

# Grid resolutions as log2(cells per degree), from four degrees to well under a millimetre.
GRID_EXPONENTS = [*range(-2, 22, 2), 40]
SUMMARY_CELLS = 50_000
RESTARTS = 3


def cluster_per_group(
    df: DataFrame,
    group: str,
    lat: str,
    lon: str,
    k: int,
    tolerance: float,
    summary_cells: int = SUMMARY_CELLS,
) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its centroid (``centre_lat``, ``centre_lon``).

    Each non-null group gets ``k`` non-empty clusters, or one per distinct point if there are fewer.
    Rows are assigned to the nearest centroid by planar distance, and each centroid is within
    ``tolerance`` of its cluster's mean. ``df`` is read several times, so materialize it first.
    """
    points = df.groupBy(group, F.col(lat).alias("x"), F.col(lon).alias("y")).agg(
        F.count("*").alias("weight")
    )
    active = checkpoint_df(_init_centroids(points, group, k, summary_cells))
    converged = active.filter(F.lit(False)).withColumn("settled", F.lit(True))
    while True:
        assigned = _assign_clusters(points, active, group, "x", "y", k)
        state = checkpoint_df(
            _run_lloyd_iteration(assigned, group, tolerance).unionByName(converged)
        )
        converged = state.filter("settled")
        active = state.filter("NOT settled")
        if active.isEmpty():
            return _assign_clusters(df, converged, group, lat, lon, k).drop(
                "centres", "gap"
            )


def _assign_clusters(
    df: DataFrame, centroids: DataFrame, group: str, x: str, y: str, k: int
) -> DataFrame:
    """Add the group's nearest centroid, its ``cluster`` and the squared distance as ``gap``."""

    def build_candidate(cluster_id: int) -> Column:
        centroid = F.get("centres", cluster_id)
        squared_distance = F.pow(centroid.x - F.col(x), 2) + F.pow(
            centroid.y - F.col(y), 2
        )
        return F.struct(
            F.coalesce(squared_distance, F.lit(math.inf)).alias("gap"),
            F.lit(cluster_id).alias("cluster"),
            centroid.x.alias("centre_lat"),
            centroid.y.alias("centre_lon"),
        )

    nearest = F.array_min(F.array(*map(build_candidate, range(k))))
    joined = lookup_join(df, centroids.select(group, "centres"), [group], "inner")
    return joined.select("*", F.inline(F.array(nearest)))


def _weighted_mean(axis: str) -> Column:
    return (F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")).alias(axis)


def _init_centroids(points: DataFrame, group: str, k: int, max_cells: int) -> DataFrame:
    """Fit each group's initial centroids on the finest grid with at most about ``max_cells``."""
    cell = [F.floor(F.col(axis) * F.pow(2.0, "exponent")) for axis in "xy"]
    exponent = F.when(F.col("cells") <= max_cells, F.col("exponent")).otherwise(
        GRID_EXPONENTS[0]
    )
    grids = (
        points.withColumn("exponent", F.explode(F.lit(GRID_EXPONENTS)))
        .groupBy(group, "exponent")
        .agg(F.approx_count_distinct(F.xxhash64(*cell), 0.15).alias("cells"))
        .groupBy(group)
        .agg(F.max(exponent).alias("exponent"))
    )

    def fit_group(summary: pa.Table) -> pa.Table:
        summary = summary.sort_by([("x", "ascending"), ("y", "ascending")])
        coords = summary["x"].to_numpy() + 1j * summary["y"].to_numpy()
        num_clusters = min(k, summary["positions"].to_numpy().sum())
        centroids = _weighted_kmeans(coords, summary["weight"].to_numpy(), num_clusters)
        structs = [{"x": centroid.real, "y": centroid.imag} for centroid in centroids]
        return pa.table({group: summary[group][:1], "centres": [structs]})

    key_type = points.schema[group].dataType.simpleString()
    return (
        lookup_join(points, grids, [group], "inner")
        .groupBy(group, cell[0].alias("row"), cell[1].alias("column"))
        .agg(
            _weighted_mean("x"),
            _weighted_mean("y"),
            F.sum("weight").alias("weight"),
            F.count("*").alias("positions"),
        )
        .groupBy(group)
        .applyInArrow(
            fit_group,
            f"{group} {key_type}, centres array<struct<x: double, y: double>>",
        )
    )


def _weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centroids of several k-means++ runs. Points are complex numbers."""
    rng = np.random.default_rng(0)
    solutions = []
    for _ in range(RESTARTS):
        centroids, scores = np.empty(0, complex), weights
        while len(centroids) < k:
            scores = scores if scores.any() else weights
            centroids = np.append(
                centroids, rng.choice(points, p=scores / scores.sum())
            )
            scores = weights * np.abs(points[:, None] - centroids).min(axis=1) ** 2
        cost = np.inf
        while True:
            distances = np.abs(points[:, None] - centroids)
            previous_cost = cost
            cost = (weights * distances.min(axis=1) ** 2).sum()
            if cost >= previous_cost:
                break
            member_weights = (
                distances.argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            totals = member_weights.sum(axis=1)
            np.divide(
                (member_weights * points).sum(axis=1),
                totals,
                out=centroids,
                where=totals > 0,
            )
        solutions.append((cost, centroids))
    return min(solutions, key=lambda solution: solution[0])[1]


def _run_lloyd_iteration(
    assigned: DataFrame, group: str, tolerance: float
) -> DataFrame:
    """Update each centroid to its cluster's mean, unless the whole group has converged.

    Empty clusters are reseeded at the point farthest from its assigned centroid.
    """
    centroid = F.struct(
        F.first("centre_lat").alias("x"), F.first("centre_lon").alias("y")
    )
    mean = F.struct(_weighted_mean("x"), _weighted_mean("y"))
    outlier = F.struct(*[F.max_by(axis, "gap").alias(axis) for axis in "xy"])
    shift = F.hypot(
        F.col("centre.x") - F.col("mean.x"), F.col("centre.y") - F.col("mean.y")
    )
    num_empty_clusters = (F.col("wanted") - F.count("*")).cast("int")
    has_converged = (num_empty_clusters == 0) & (F.max(shift) <= tolerance)
    reseeded = F.array_repeat(F.max_by("outlier", "gap"), num_empty_clusters)
    updated = F.concat(F.collect_list("mean"), reseeded)
    # Preserve the order of converged centroids, since it breaks ties for equidistant points.
    current = F.sort_array(F.collect_list(F.struct("cluster", "centre")))["centre"]
    return (
        assigned.groupBy(group, F.size("centres").alias("wanted"), "cluster")
        .agg(
            centroid.alias("centre"),
            mean.alias("mean"),
            outlier.alias("outlier"),
            F.max("gap").alias("gap"),
        )
        .groupBy(group, "wanted")
        .agg(
            F.when(has_converged, current)
            .otherwise(F.sort_array(updated))
            .alias("centres"),
            has_converged.alias("settled"),
        )
        .drop("wanted")
    )
