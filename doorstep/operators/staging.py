"""Utilities for staging intermediate results to limit disk usage and per-task memory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from doorstep.session import new_scratch_path, session_options
from doorstep.sources.storage import literal_path

# Eagerly evaluates a DataFrame and returns a DataFrame backed by the result.
Materializer = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 8 * 2**20

_WRITE_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_PARTITION_COUNT_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch storage as compressed Parquet and read it back.

    Its shuffle files are cleaned up after the write.
    """
    return _write(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose output directory is deleted on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    counter = count()
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(path)
    try:
        yield lambda df: _write(df, f"{temp_dir}/{next(counter)}")
    finally:
        fs.delete(path, True)


def estimate_task_count(rows: int) -> int:
    return math.ceil(rows / ROWS_PER_TASK)


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily limit task size for actions that shuffle approximately ``rows`` rows.

    Spark sizes tasks by compressed bytes and starts from a fixed number of shuffle partitions, but
    narrow rows take ten times that space in a sort or a hash table. Existing settings that already
    produce smaller tasks are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    byte_limits = {
        "spark.sql.files.maxPartitionBytes": BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4
        * BYTES_PER_TASK,
    }
    options = {
        key: min(limit, parse_bytes(spark.conf.get(key)))
        for key, limit in byte_limits.items()
    }
    for key in _PARTITION_COUNT_KEYS:
        if configured := spark.conf.get(key):
            options[key] = max(int(configured), estimate_task_count(rows))
    with session_options(spark, {key: str(value) for key, value in options.items()}):
        yield


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Compressed file size greatly underestimates table size, so broadcast only on AQE runtime stats.
    threshold = spark.conf.get(
        _AQE_BROADCAST_THRESHOLD_KEY, spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    )
    broadcast_options = {
        _BROADCAST_THRESHOLD_KEY: "-1",
        _AQE_BROADCAST_THRESHOLD_KEY: threshold,
    }
    with session_options(spark, {**_WRITE_OPTIONS, **broadcast_options}):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))
