"""Backfill the full status event history from all landed batches."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.status import EVENT_KEY, validate_events
from doorstep.dataset import Dataset
from doorstep.feeds import STATUS
from doorstep.functions.statuses import EVENT_STATUSES, map_status
from doorstep.functions.times import utc_day
from doorstep.session import cached, new_scratch_path, run_concurrently
from doorstep.sources.curated import write_by_day


def backfill_status_history(
    landed_df: DataFrame,
    orders_df: DataFrame,
    history_path: str,
    quarantine_path: str,
    days: Collection[date] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write deduplicated events for known orders and return the history and quarantine tables.

    Each event records its occurrence count (``copies``) and earliest source file (``first_file``).
    Rows with an unknown order or no timestamp are quarantined with a reason, so the two tables
    account for every landed row. If ``days`` is given, only those partitions of both are rebuilt.
    """
    validated_df = validate_events(landed_df, orders_df).withColumn(
        "event_date", utc_day("event_time")
    )
    if days is not None:
        validated_df = validated_df.filter(F.col("event_date").isin(*days))
    with cached(validated_df):
        history_df = (
            validated_df.filter(F.col("reason").isNull())
            .withColumn("status", map_status("status", EVENT_STATUSES))
            .groupBy(*EVENT_KEY, "event_date")
            .agg(F.count("*").alias("copies"), F.min("file_name").alias("first_file"))
        )
        invalid_df = validated_df.filter(F.col("reason").isNotNull())
        stored_history_df, quarantine_df = run_concurrently(
            landed_df.sparkSession,
            lambda: write_by_day(history_df, history_path, days),
            lambda: write_by_day(invalid_df, quarantine_path, days),
        )
    return stored_history_df, quarantine_df


def status_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the status history from all landed batches and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "status-history")
    history_df, _ = backfill_status_history(
        dataset.landed(STATUS), dataset.orders, f"{root}/history", f"{root}/set_aside"
    )
    return history_df
