"""Compact small GPS files into a single typed table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.dataset import Dataset
from doorstep.feeds import GPS
from doorstep.functions import csv_text
from doorstep.functions.columns import sum_or_zero
from doorstep.functions.numbers import parse_double
from doorstep.functions.times import parse_iso_timestamp, utc_day
from doorstep.session import new_scratch_path, run_concurrently
from doorstep.sources.curated import write_by_day
from doorstep.sources.dropped_files import parse_feed_records, filter_csv_files


class CompactionError(RuntimeError):
    """Raised when the compacted row count does not match the source record count."""


def compact_gps(files_df: DataFrame, path: str) -> DataFrame:
    """Write all GPS records in ``files_df``, including invalid ones, to the table at ``path``.

    The source files are not modified. Their records are counted independently of the write and
    reconciled with the output row count, so the files can be safely archived afterwards.
    """
    pings_df = (
        parse_feed_records(files_df, GPS)
        .withColumn("event_time", parse_iso_timestamp("ts"))
        .select(
            "courier_id",
            parse_double("lat").alias("lat"),
            parse_double("lon").alias("lon"),
            "event_time",
            utc_day("event_time").alias("event_date"),
            F.col("path").alias("source_path"),
        )
    )
    records_per_file = F.greatest(F.size(csv_text.records("content")) - 1, F.lit(0))
    compacted_df, source_count = run_concurrently(
        files_df.sparkSession,
        lambda: write_by_day(pings_df, path),
        lambda: filter_csv_files(files_df, GPS)
        .agg(sum_or_zero(records_per_file))
        .first()[0],
    )
    if (written_count := compacted_df.count()) != source_count:
        raise CompactionError(
            f"{source_count} records were read but {written_count} rows are in {path}"
        )
    return compacted_df


def compact_gps_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the GPS files in the drop zone and return the compacted table."""
    return compact_gps(
        Dataset(spark, data_dir).dropped_files, new_scratch_path(spark, "compact-gps")
    )
