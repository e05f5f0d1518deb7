"""Operational database sources for exports. The caller supplies addresses and credentials."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.sources.storage import literal_path


class Source(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. Document sources return each document as a JSON string in ``doc``."""


@dataclass(frozen=True)
class JdbcTable:
    """A relational table; ``options`` holds the credentials and any other JDBC options.

    Reads are split into ``connections`` range partitions on the integer column ``split_by``, with
    the bounds query pushed down to the database. Null values go to the first partition.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: str = "order_id"
    connections: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        bounds_query = f"SELECT MIN({self.split_by}) AS lo, MAX({self.split_by}) AS hi FROM {self.table}"
        lower_bound, upper_bound = self._load(spark, query=bounds_query).first()
        if lower_bound is None:
            return self._load(spark, dbtable=self.table)
        return self._load(
            spark,
            dbtable=self.table,
            partitionColumn=self.split_by,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(self.connections),
        )

    def _load(self, spark: SparkSession, **read_options: str) -> DataFrame:
        options = {
            "url": self.url,
            "fetchsize": "10000",
            **self.options,
            **read_options,
        }
        return spark.read.load(format="jdbc", **options)


@dataclass(frozen=True)
class JsonLinesCollection:
    """A dump of a document collection with one JSON document on each line."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(literal_path(self.path)).select(
            F.try_validate_utf8("value").alias("doc")
        )


@dataclass(frozen=True)
class ConnectorCollection:
    """A document collection read through a Spark connector that maps each field to a column."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        documents = spark.read.load(format=self.format, **self.options)
        return documents.select(
            F.to_json(F.struct("*"), {"timeZone": "UTC"}).alias("doc")
        )
