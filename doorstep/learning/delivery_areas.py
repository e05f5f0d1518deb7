"""Cluster each warehouse's drop-off locations into delivery areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.inventory import join_items
from doorstep.dataset import Dataset
from doorstep.operators.kmeans import cluster_per_group
from doorstep.session import checkpoint_df

# A straight-line distance above this threshold indicates a bad GPS ping at pickup or drop-off.
MAX_TRIP_M = 20_000
CENTRE_TOLERANCE_DEGREES = 0.00005


def cluster_drops(
    located_trips_df: DataFrame, items_df: DataFrame, num_areas: int = 4
) -> DataFrame:
    """Assign each valid trip's drop-off to a k-means ``area`` and include the area's centroid."""
    valid_trips_df = located_trips_df.filter(F.col("straight_m") <= MAX_TRIP_M)
    dropoffs_df = checkpoint_df(
        join_items(valid_trips_df, items_df, "warehouse")
        .filter(F.col("warehouse").isNotNull())
        .select("order_id", "warehouse", "drop_lat", "drop_lon")
    )
    clustered_df = cluster_per_group(
        dropoffs_df,
        "warehouse",
        "drop_lat",
        "drop_lon",
        num_areas,
        CENTRE_TOLERANCE_DEGREES,
    )
    return clustered_df.withColumnRenamed("cluster", "area")


def delivery_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each warehouse's deliveries into four areas."""
    dataset = Dataset(spark, data_dir)
    return cluster_drops(dataset.located_trips, dataset.items)
