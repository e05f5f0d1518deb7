"""Message topics. Every topic delivers ``message_id``, ``publish_time`` and ``payload``."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType

from doorstep.operators.frames import repartition_small_scan
from doorstep.sources.storage import literal_path

MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, payload binary"

# Approximate micro-batch size limits per cluster core when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 2**20
BATCH_MESSAGES_PER_CORE = 1_000_000

# By default, a file stream ignores files more than a week older than its newest file.
UNLIMITED_FILE_AGE = "36500d"


class Topic(Protocol):
    def publish(self, payloads: DataFrame) -> None:
        """Publish the ``payload`` string column as unkeyed UTF-8 messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages, starting from the earliest."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet folder or a single file, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    # File streams reject a single-file path, but accept a glob that matches only that file.
    parent, slash, name = literal_path(path.rstrip("/")).rpartition("/")
    return reader.parquet(parent + slash + "{" + name.replace(",", r"\,") + "}")


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files, such as a broker's archive."""

    path: str
    files_per_batch: int | None = None

    def publish(self, payloads: DataFrame) -> None:
        payloads.select(
            F.monotonically_increasing_id()
            .bitwiseXOR(secrets.randbits(63))
            .alias("message_id"),
            F.current_timestamp().alias("publish_time"),
            F.col("payload").cast("binary"),
        ).write.parquet(self.path, mode="append")

    def read(self, spark: SparkSession) -> DataFrame:
        return repartition_small_scan(
            spark.read.schema(MESSAGE_SCHEMA).parquet(literal_path(self.path))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_parquet_stream(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker; Spark's Kafka connector must be on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, payloads: DataFrame) -> None:
        values = payloads.select(F.col("payload").cast("binary").alias("value"))
        values.write.save(format="kafka", **self._options(topic=self.name))

    def read(self, spark: SparkSession) -> DataFrame:
        return kafka_records_to_messages(
            spark.read.load(format="kafka", **self._subscription())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        max_offsets = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        options = {"maxOffsetsPerTrigger": str(max_offsets), **self._subscription()}
        return kafka_records_to_messages(
            spark.readStream.load(format="kafka", **options)
        )

    def _subscription(self) -> dict[str, str]:
        return self._options(subscribe=self.name, startingOffsets="earliest")

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class ConnectorTopic:
    """A topic backed by any Spark connector, with its columns mapped to the message schema.

    Each mapping is a column name or SQL expression. Non-integer message ids are hashed.
    ``publish_options`` replaces ``options`` for writes if the broker needs different settings.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    message_id: str = "message_id"
    publish_time: str = "publish_time"
    payload: str = "payload"
    schema: str | None = None
    publish_options: Mapping[str, str] | None = field(default=None, repr=False)

    def publish(self, payloads: DataFrame) -> None:
        values = payloads.select(F.col("payload").cast("binary").alias(self.payload))
        values.write.save(
            format=self.format, mode="append", **self.publish_options or self.options
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._messages(spark.readStream)

    def _messages(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        records = reader.load(format=self.format, schema=self.schema, **self.options)
        source_id = F.expr(self.message_id)
        is_integer = isinstance(
            records.select(source_id).schema[0].dataType, IntegralType
        )
        return records.select(
            (source_id.cast("bigint") if is_integer else F.xxhash64(source_id)).alias(
                "message_id"
            ),
            F.expr(self.publish_time).cast("timestamp").alias("publish_time"),
            F.coalesce(F.expr(self.payload).cast("binary"), F.lit(b"")).alias(
                "payload"
            ),
        )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving the id from partition and offset."""
    return records.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("publish_time"),
        F.coalesce("value", F.lit(b"")).alias("payload"),
    )
