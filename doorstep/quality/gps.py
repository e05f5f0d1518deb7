"""GPS quality checks: tracker errors, position outliers and status join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.gps import MAX_SPEED
from doorstep.cleaning.status import filter_known_orders
from doorstep.dataset import Dataset
from doorstep.feeds import GPS, STATUS
from doorstep.functions.columns import sum_or_zero
from doorstep.functions.geo import distance_m, is_valid_position, is_zero_position
from doorstep.functions.times import parse_iso_timestamp, seconds_between
from doorstep.operators.sequences import with_neighbours
from doorstep.session import checkpoint_df


def count_ping_errors(raw_df: DataFrame) -> DataFrame:
    """Count pings by error type for each courier ID. Error counts include duplicates."""
    is_missing = F.isnull("lat") | F.isnull("lon") | F.isnan("lat") | F.isnan("lon")
    conditions = {
        "valid_position": is_valid_position(),
        "missing_position": is_missing,
        "out_of_range": ~is_missing & ~is_valid_position(),
        "zero_position": is_zero_position(),
        "unreadable_time": parse_iso_timestamp("ts").isNull(),
    }
    row_count = F.col("count")
    return (
        raw_df.groupBy(*GPS.columns)
        .count()
        .groupBy("courier_id")
        .agg(
            F.sum(row_count).alias("pings"),
            *[
                sum_or_zero(F.when(condition, row_count)).alias(name)
                for name, condition in conditions.items()
            ],
            F.sum(row_count - 1).alias("repeats"),
        )
    )


def gps_quality_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ping error counts per courier across all landed files."""
    return count_ping_errors(Dataset(spark, data_dir).landed(GPS))


def estimate_join_fanout(
    raw_pings_df: DataFrame, curated_events_df: DataFrame
) -> DataFrame:
    """Estimate the curated GPS table's rows per courier using only input row counts."""
    ping_counts_df = (
        raw_pings_df.filter(is_valid_position())
        .groupBy("courier_id")
        .agg(F.count("*").alias("pings"))
    )
    event_counts_df = curated_events_df.groupBy("courier_id").agg(
        F.count("*").alias("status_events")
    )
    fanout_df = checkpoint_df(
        ping_counts_df.join(event_counts_df, "courier_id", "left")
        .fillna({"status_events": 0})
        .withColumn(
            "output_rows", F.col("pings") * F.greatest("status_events", F.lit(1))
        )
    )
    total_rows = fanout_df.agg(F.sum("output_rows")).scalar()
    return fanout_df.withColumn("output_share", F.col("output_rows") / total_rows)


def gps_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the output rows per courier for the next GPS refresh."""
    dataset = Dataset(spark, data_dir)
    return estimate_join_fanout(
        dataset.newest(GPS), filter_known_orders(dataset.newest(STATUS), dataset.orders)
    )


def find_jumps(points_df: DataFrame) -> DataFrame:
    """Find points whose incoming and outgoing speeds both exceed ``MAX_SPEED``."""

    def compute_speed(neighbour: str) -> Column:
        metres = distance_m(f"{neighbour}.lat", f"{neighbour}.lon", "lat", "lon")
        return metres / F.abs(seconds_between(f"{neighbour}.event_time", "event_time"))

    return (
        with_neighbours(points_df, "courier_id", "event_time", ["lat", "lon"])
        .withColumns(
            {
                "speed_in": compute_speed("previous"),
                "speed_out": compute_speed("following"),
            }
        )
        .filter((F.col("speed_in") > MAX_SPEED) & (F.col("speed_out") > MAX_SPEED))
        .drop("previous", "following")
    )


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings that pass the coordinate range check but imply impossible speeds."""
    return find_jumps(Dataset(spark, data_dir).points)
