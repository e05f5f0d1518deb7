"""Merge-on-read tables with one row per key, where an update writes only the changed rows.

Changed rows are appended with their commit number, and deletes are appended as tombstones. Reads
return the latest version of each key, and compacting a partition permanently drops older versions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.operators.frames import first_per_key, union_all
from doorstep.sources.versioned import VersionedTable


class KeyedTable(VersionedTable):
    """A versioned table whose ``partition`` and ``sorted_by`` are derived from the ``key`` columns.

    Key comparisons are null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition: Column | None = None,
        sorted_by: str | None = None,
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition, sorted_by)
        self.key = list(key or self.notes["key"])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        selected = (
            self.partitions if partitions is None else self.partitions & set(partitions)
        )
        uncompacted = {
            partition
            for partition in selected
            if len(self._folders_of([partition])) > 1
        }
        compacted_df, uncompacted_df = super().read(
            selected - uncompacted
        ), super().read(uncompacted)
        return self._present(compacted_df.unionByName(self._newest(uncompacted_df)))

    def read_matching(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        partitions: Iterable[str],
        condition: Column,
    ) -> DataFrame:
        """Read stored rows whose key satisfies ``condition`` and matches ``rows`` on ``join_keys``.

        ``join_keys`` is a subset of the key columns. Rows are filtered before their versions are
        deduplicated, so a small batch shuffles little data.
        """
        lookup_keys = rows.select(F.struct(*join_keys).alias("_wanted")).distinct()
        stored = super().read(partitions).filter(condition)
        matching = stored.join(
            lookup_keys, F.struct(*join_keys) == F.col("_wanted"), "left_semi"
        )
        return self._present(self._newest(matching))

    def current(self, rows: DataFrame) -> DataFrame:
        """Return the current stored rows for the keys in ``rows``."""
        bounds = self.reach(rows)
        in_bounds = bounds.overlaps(self._sorted_by, self._sorted_by)
        return self.read_matching(rows, self.key, bounds.partitions, in_bounds)

    def upsert(
        self, rows: DataFrame, removing: DataFrame | None = None, **notes: Any
    ) -> set[str]:
        """Delete the keys in ``removing`` and upsert ``rows`` (one per key) in a single commit."""
        changes = rows.select(*self.schema.names, F.lit(False).alias("_removed"))
        if removing is not None and self.partitions:
            tombstones = removing.select(*self.key, F.lit(True).alias("_removed"))
            changes = first_per_key(
                union_all([changes, tombstones]), self.key, ["_removed"]
            )
        changes = changes.withColumn("_commit", F.lit(self._head.number).cast("bigint"))
        return self.commit(changes, key=self.key, **notes)

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> set[str]:
        """Union ``rows`` with the stored rows for the same keys, apply ``combine`` and upsert."""
        unioned = rows.select(*self.schema.names).unionByName(self.current(rows))
        return self.upsert(combine(unioned), **notes)

    @property
    def _stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema))
            .add("_commit", "long")
            .add("_removed", "boolean")
        )

    def _folded(
        self, rows: DataFrame, fully_compacted_partitions: set[str]
    ) -> DataFrame:
        """Keep the latest version per key, dropping tombstones in fully compacted partitions.

        A tombstone must be retained as long as an older directory may contain the deleted row.
        """
        is_obsolete_tombstone = F.col("_removed") & self._partition.isin(
            *fully_compacted_partitions
        )
        return self._newest(rows).filter(~is_obsolete_tombstone)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.key, [F.desc("_commit")])

    def _present(self, latest_versions: DataFrame) -> DataFrame:
        return latest_versions.filter(~F.col("_removed")).select(*self.schema.names)


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table at ``path`` for reading, as a ``KeyedTable`` if it has a key."""
    table = VersionedTable(spark, path)
    return KeyedTable(spark, path) if "key" in table.notes else table
