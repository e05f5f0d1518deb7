"""Helpers to read corpus tables, select holdout folds and materialise intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.columns import named
from doorstep.operators.frames import repartition_small_scan
from doorstep.session import new_scratch_path, session_options
from doorstep.sources.storage import literal_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        literal_path(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string mod ``num_folds`` equals ``fold``.

    Returns false for a null ID.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def text_bytes(column: str) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(named(column).cast("string"), F.lit(""))).cast(
        "binary"
    )


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size of a text column in bytes, plus one byte per row."""
    row_bytes = F.coalesce(F.octet_length(named(column)), F.lit(0)) + 1
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def task_bytes(spark: SparkSession) -> int:
    """Return the maximum input size per task (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared scratch directory and read it back.

    Executor loss then requires no recomputation, so the upstream shuffle files are cleaned up.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    with session_options(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(literal_path(path))
