"""Timeliness and courier ID consistency checks for the status and GPS feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.dataset import Dataset
from doorstep.feeds import EVENT_FEEDS
from doorstep.functions.columns import sum_or_zero
from doorstep.functions.times import parse_file_timestamp, parse_iso_timestamp
from doorstep.operators.frames import lookup_join, union_all


def _read_event_rows(dataset: Dataset) -> DataFrame:
    return union_all(
        dataset.landed(feed).withColumn("feed", F.lit(feed.name))
        for feed in EVENT_FEEDS
    )


def measure_timeliness(events_df: DataFrame) -> DataFrame:
    """Count late-arriving and future-dated rows per ``feed`` and file.

    Late rows were due in an earlier flush and determine the lookback window a daily job needs.
    Future rows are timestamped after their own flush and indicate clock skew.
    """
    prior_flushes_window = (
        Window.partitionBy("feed")
        .orderBy(F.unix_seconds("flushed_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    flushes_df = (
        events_df.select("feed", "file_name")
        .distinct()
        .withColumn("flushed_at", parse_file_timestamp("file_name"))
        .withColumn("previous_flush", F.max("flushed_at").over(prior_flushes_window))
    )
    event_time = F.col("event_time")
    conditions = {
        "row_count": F.lit(True),
        "untimed_rows": event_time.isNull(),
        "late_rows": event_time <= F.col("previous_flush"),
        "future_rows": event_time > F.col("flushed_at"),
    }
    event_counts_df = events_df.groupBy(
        "feed", "file_name", parse_iso_timestamp("ts").alias("event_time")
    ).count()
    return (
        lookup_join(event_counts_df, flushes_df, ["feed", "file_name"])
        .groupBy(flushes_df.columns)
        .agg(
            *[
                sum_or_zero(F.when(conditions[name], F.col("count"))).alias(name)
                for name in conditions
            ]
        )
    )


def landed_batch_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timeliness metrics for each landed status and GPS batch."""
    return measure_timeliness(_read_event_rows(Dataset(spark, data_dir)))


def find_id_variants(events_df: DataFrame) -> DataFrame:
    """Find courier IDs that differ from a more frequent ID only in case or surrounding spaces.

    IDs are matched exactly everywhere, so these rows are missing from their courier's metrics.
    """
    feed_counts = {
        f"{feed.name}_rows": F.count_if(F.col("feed") == feed.name)
        for feed in EVENT_FEEDS
    }
    frequency_window = Window.partitionBy(F.lower(F.trim("courier_id"))).orderBy(
        F.desc("uses"), "courier_id"
    )
    return (
        events_df.groupBy("courier_id")
        .agg(
            F.count("*").alias("uses"),
            *[count.alias(name) for name, count in feed_counts.items()],
        )
        .select(
            "courier_id",
            F.first("courier_id").over(frequency_window).alias("usual_id"),
            *feed_counts,
        )
        .filter(F.col("courier_id") != F.col("usual_id"))
    )


def courier_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inconsistently formatted courier IDs in the landed status and GPS rows."""
    return find_id_variants(_read_event_rows(Dataset(spark, data_dir)))
