"""Read small CSV files from many producers as rows of ``path``, ``feed`` and ``content``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.feeds import Feed
from doorstep.functions import csv_text
from doorstep.functions.columns import blank_to_null, evaluate_once
from doorstep.sources.landing import SUFFIX
from doorstep.sources.storage import literal_path

RAW_FILE_SCHEMA = "path string, feed string, content string"


def read_drop_area(spark: SparkSession, drop_dir: str, feed: Feed) -> DataFrame:
    """Recursively read the non-empty files under ``drop_dir``, one row per file."""
    files = spark.read.text(
        literal_path(drop_dir), wholetext=True, recursiveFileLookup=True
    )
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(feed.name).alias("feed"),
        F.col("value").alias("content"),
    )


def filter_csv_files(files: DataFrame, *feeds: Feed) -> DataFrame:
    feed_names = [feed.name for feed in feeds]
    return files.filter(F.col("feed").isin(feed_names) & F.col("path").endswith(SUFFIX))


def parse_feed_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's files into one row per data record: ``path`` and the feed columns as strings.

    Columns are resolved by name from each file's own header. Missing and empty values are null.
    """
    return (
        filter_csv_files(files, feed)
        .withColumn(
            "header", evaluate_once(csv_text.cells(csv_text.first_record("content")))
        )
        .select(
            "path",
            "header",
            F.posexplode(csv_text.records("content")).alias("line", "record"),
        )
        .filter(F.col("line") > 0)
        .withColumn("cells", evaluate_once(csv_text.cells("record")))
        .select(
            "path",
            *[
                blank_to_null(csv_text.get_cell_by_name("header", "cells", name)).alias(
                    name
                )
                for name in feed.columns
            ],
        )
    )
