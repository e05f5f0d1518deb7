"""File name, header and data type checks for CSV files from multiple producers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.dataset import Dataset
from doorstep.feeds import FEEDS, INVENTORY, ORDERS, Feed
from doorstep.functions import csv_text
from doorstep.functions.columns import evaluate_once, map_literal_values
from doorstep.functions.inference import infer_type_rank, common_type
from doorstep.functions.numbers import typed_value
from doorstep.functions.times import parse_file_timestamp
from doorstep.sources.dropped_files import parse_feed_records, filter_csv_files
from doorstep.sources.landing import SUFFIX


def find_newest_files(files_df: DataFrame) -> DataFrame:
    """Return each folder's CSV file count and its latest CSV file by file name timestamp."""
    file_name = F.substring_index("path", "/", -1)
    folder = F.left("path", F.length("path") - F.length(file_name) - 1)
    is_csv = F.col("path").endswith(SUFFIX)
    sort_key = F.struct(
        F.col("stamp").isNull().alias("unstamped"),
        (-F.unix_seconds("stamp")).alias("age"),
        F.col("path").alias("newest_path"),
        "stamp",
    )
    return (
        files_df.select(
            "path",
            folder.alias("folder"),
            parse_file_timestamp(file_name).alias("stamp"),
        )
        .groupBy("folder")
        .agg(
            F.count_if(is_csv).alias("csv_count"),
            F.min(F.when(is_csv, sort_key)).alias("top"),
        )
        .select("folder", "csv_count", "top.newest_path", "top.stamp")
    )


def newest_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot file in each drop zone folder."""
    return find_newest_files(Dataset(spark, data_dir).dropped_files)


def read_with_declared_schema(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse records with the feed's declared schema; ``bad_cells`` counts values cast to null."""
    typed_columns = {
        name: typed_value(name, data_type) for name, data_type in feed.columns.items()
    }
    cast_failures = [
        (F.col(name).isNotNull() & typed_columns[name].isNull()).cast("int")
        for name, data_type in feed.columns.items()
        if data_type != "string"
    ]
    return parse_feed_records(files_df, feed).select(
        "path",
        *[value.alias(name) for name, value in typed_columns.items()],
        sum(cast_failures, F.lit(0)).alias("bad_cells"),
    )


def csv_declared_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory files in the drop zone with the declared schema."""
    return read_with_declared_schema(Dataset(spark, data_dir).dropped_files, INVENTORY)


def infer_column_types(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and header column."""
    cell = F.col("cell")
    return (
        filter_csv_files(files_df, feed)
        .select(
            "path", F.posexplode(csv_text.records("content")).alias("line", "record")
        )
        .select(
            "path",
            "line",
            F.posexplode(csv_text.cells("record")).alias("index", "cell"),
        )
        .withColumn("width", F.when(F.col("line") > 0, infer_type_rank(cell)))
        .groupBy("path", (F.col("index") + 1).alias("position"))
        .agg(
            F.max(F.when(F.col("line") == 0, cell)).alias("column_name"),
            F.count("width").alias("filled_cells"),
            common_type("width").alias("inferred_type"),
        )
        .filter(F.col("column_name").isNotNull())
    )


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred column types for each orders file in the drop zone."""
    return infer_column_types(Dataset(spark, data_dir).dropped_files, ORDERS)


def check_headers(files_df: DataFrame) -> DataFrame:
    """Compare each CSV header with its feed's schema and count the file's ragged records."""
    header = F.col("header")
    expected = F.col("expected")
    missing_columns = F.array_except(expected, header)
    extra_columns = F.filter(header, lambda name: ~F.array_contains(expected, name))
    header_status = (
        F.when(F.size(header) == 0, "empty")
        .when(F.size(missing_columns) > 0, "missing")
        .when(F.size(extra_columns) > 0, "extra")
        .when(header != expected, "reordered")
        .otherwise("ok")
    )
    ragged_records = F.filter(
        "records", lambda record: F.size(csv_text.cells(record)) != F.size(header)
    )
    return (
        filter_csv_files(files_df, *FEEDS)
        .withColumn("records", evaluate_once(csv_text.records("content")))
        .withColumn(
            "header",
            evaluate_once(F.coalesce(csv_text.cells(F.get("records", 0)), F.array())),
        )
        .withColumn(
            "expected",
            map_literal_values(
                "feed", {feed.name: list(feed.columns) for feed in FEEDS}
            ),
        )
        .select(
            "path",
            "feed",
            header_status.alias("verdict"),
            F.array_join(missing_columns, ",").alias("missing_columns"),
            F.array_join(extra_columns, ",").alias("extra_columns"),
            F.greatest(F.size("records") - 1, F.lit(0))
            .cast("bigint")
            .alias("record_count"),
            F.size(ragged_records).cast("bigint").alias("ragged_count"),
        )
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check drop zone files for schema drift that would corrupt a positional read."""
    return check_headers(Dataset(spark, data_dir).dropped_files)
