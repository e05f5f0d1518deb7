"""Curated tables that are overwritten in full or by date partition."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.frames import RowCountObserver
from doorstep.sources.storage import Folder, literal_path


@dataclass(frozen=True)
class CuratedTable:
    """A table identified by a ``path``, a ``catalog_name`` or connector options."""

    path: str | None = None
    catalog_name: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        observer = RowCountObserver(df)
        writer = (
            observer.frame.write.format(self.format)
            .options(**self.options)
            .mode("overwrite")
        )
        if self.catalog_name:
            writer.saveAsTable(self.catalog_name)
        else:
            writer.save(self.path)
        return observer["rows"]

    def read(self, spark: SparkSession) -> DataFrame:
        if self.catalog_name:
            return spark.read.table(self.catalog_name)
        reader = spark.read.format(self.format).options(**self.options)
        return reader.load(self.path and literal_path(self.path))


def write_by_day(
    df: DataFrame, path: str, days: Collection[date] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``event_date`` and return the full stored table.

    If ``days`` is given, only those partitions are overwritten, and any with no rows in ``df`` are
    emptied. Rebalancing writes one file for a small partition and splits large ones as needed.
    """
    spark = df.sparkSession
    if days is not None:
        df = df.filter(F.col("event_date").isin(*days))
    observer = RowCountObserver(
        df.hint("rebalance", "event_date"), days=F.collect_set("event_date")
    )
    overwrite_mode = "static" if days is None else "dynamic"
    writer = observer.frame.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, mode="overwrite", partitionBy="event_date")
    if days is not None:
        table_dir = Folder(spark, path)
        empty_df = df.drop("event_date").filter(F.lit(False))
        for day in set(days) - set(observer["days"]):
            if table_dir.exists(f"event_date={day}"):
                empty_df.write.parquet(
                    table_dir.path_of(f"event_date={day}"), mode="overwrite"
                )
    return spark.read.schema(df.schema).parquet(literal_path(path)).select(*df.columns)
