"""Versioned Parquet tables with atomic merges.

Plain Parquet cannot be read and overwritten in one step, and an interrupted overwrite loses rows.
A merge here writes the changed partitions to a new folder and then commits a small JSON manifest
listing the table's current folders. The table is unchanged until the manifest exists, so a failed
merge can safely be retried. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from heapq import nlargest
from itertools import accumulate, chain
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from doorstep.functions.columns import ColumnOrName
from doorstep.functions.times import MICROS_PER_SECOND, add_seconds, utc_day
from doorstep.operators.frames import create_empty_df
from doorstep.sources.storage import Folder, literal_path

DEFAULT_PARTITION = "all"
NULL_TIME_PARTITION = "timeless"

# Once a partition has this many folders, its small recent folders are compacted into one.
MAX_FOLDERS_PER_PARTITION = 32

# Maximum scan ranges per batch. Separate ranges keep a late row from widening the whole scan.
MAX_RANGES = 16
_CELLS_PER_PARTITION = 64


def partition_by_day(timestamp: ColumnOrName) -> Column:
    """Partition by UTC date; null timestamps share a partition that sorts after all dates."""
    return F.coalesce(utc_day(timestamp).cast("string"), F.lit(NULL_TIME_PARTITION))


def partition_by_id_block(key: str, partitions: int = 1_024) -> Column:
    """Partition by blocks of about a million ids, so recent ids fall into few partitions."""
    return F.pmod(F.shiftright(key, 20), F.lit(partitions)).cast("string")


@dataclass(frozen=True)
class Version:
    """The manifest of a table version: folders per partition, commit metadata and schema."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    schema: dict[str, Any] | None = None


@dataclass(frozen=True)
class BatchScope:
    """The partitions and sort key ranges that a batch can affect."""

    partitions: set[str]
    ranges: list[tuple[Column, Column]]

    def overlaps(self, start: str, end: str) -> Column:
        """Test whether a row's interval overlaps any range; a null endpoint is unbounded."""
        start, end = F.col(start), F.col(end)
        conditions = (
            (start.isNull() | (start <= high)) & (end.isNull() | (end >= low))
            for low, high in self.ranges
        )
        return reduce(or_, conditions, F.lit(False))


def _merge_ranges(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ``spans`` into at most ``MAX_RANGES`` covering ranges, split at the widest gaps."""
    spans = sorted(spans)
    if not spans:
        return []
    running_max = list(accumulate((high for _, high in spans), max))
    gaps = [(end, low) for end, (low, _) in zip(running_max, spans[1:]) if low > end]
    widest_gaps = sorted(
        nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [spans[0][0], *chain.from_iterable(widest_gaps), running_max[-1]]
    return list(zip(bounds[::2], bounds[1::2]))


class VersionedTable:
    """A table at ``path``, partitioned by the string expression ``partition``.

    Readers need only the path: ``VersionedTable(spark, path).read()``. If the files are
    ``sorted_by`` a timestamp or id, writers can limit scans to the key ranges of a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition: Column | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self._partition = partition
        self._sorted_by = sorted_by
        self._data = Folder(spark, f"{path}/data")
        self._log = Folder(spark, f"{path}/versions")
        manifests = self._log.names()
        self._head = self._load(manifests[-1]) if manifests else Version()
        if schema:
            self.schema = StructType.fromDDL(schema)
        elif manifests:
            self.schema = StructType.fromJson(self._head.schema)
        else:
            raise FileNotFoundError(f"there is no table at {path}")

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed atomically with the data, such as the last batch id."""
        return self._head.notes

    @property
    def partitions(self) -> set[str]:
        return set(self._head.folders)

    def touched_by(self, rows: DataFrame) -> set[str]:
        """Return the existing partitions ``rows`` map to, collecting only partition values."""
        if self._partition is None or not self.partitions:
            return self.partitions
        partition_values = rows.select(self._partition).distinct().collect()
        return self.partitions & {value for (value,) in partition_values}

    def days_from(self, day: date) -> set[str]:
        """Return :func:`partition_by_day` partitions from ``day`` on, including the null one."""
        return {
            partition for partition in self.partitions if partition >= day.isoformat()
        }

    def reach(self, rows: DataFrame, seconds: int = 0) -> BatchScope:
        """Return the partitions and key ranges of ``rows``, padded by ``seconds`` on each side."""
        if not self.partitions:
            return BatchScope(set(), [])
        sort_key = F.col(self._sorted_by)
        if seconds:
            bounds = F.array(
                add_seconds(sort_key, -seconds), add_seconds(sort_key, seconds)
            )
            rows = rows.select(F.explode(bounds).alias(self._sorted_by))
        is_timestamp = self.schema[self._sorted_by].dataType == TimestampType()
        numeric_key = F.unix_micros(sort_key) if is_timestamp else sort_key
        # Bucket by about half an hour, or 1/64 of an id block, so distant rows get separate ranges.
        bucket = F.pmod(
            F.shiftright(numeric_key, 31 if is_timestamp else 14),
            F.lit(_CELLS_PER_PARTITION),
        )
        stats = (
            rows.groupBy(self._partition, bucket)
            .agg(F.min(numeric_key), F.max(numeric_key))
            .collect()
        )
        padding = seconds * MICROS_PER_SECOND
        spans = _merge_ranges(
            (low - padding, high + padding)
            for *_, low, high in stats
            if low is not None
        )
        to_key_type = F.timestamp_micros if is_timestamp else F.lit
        ranges = [
            (to_key_type(F.lit(low)), to_key_type(F.lit(high))) for low, high in spans
        ]
        return BatchScope({partition for partition, *_ in stats}, ranges)

    def near(self, rows: DataFrame, seconds: int = 0) -> DataFrame:
        """Read the stored rows in the scope given by :meth:`reach`, skipping other row groups."""
        scope = self.reach(rows, seconds)
        return self.read(scope.partitions).filter(
            scope.overlaps(self._sorted_by, self._sorted_by)
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        return self._scan(self._folders_of(partitions))

    def commit(
        self, rows: DataFrame, replacing: Iterable[str] = (), **metadata: Any
    ) -> set[str]:
        """Atomically clear the partitions in ``replacing``, append ``rows`` and update metadata.

        Returns the partitions that were written.
        """
        folders, to_compact = {}, []
        for partition in self.partitions - set(replacing):
            existing = self._head.folders[partition]
            keep_count = self._settled(existing)
            folders[partition], to_compact = (
                existing[:keep_count],
                to_compact + existing[keep_count:],
            )
        rows = rows.select(*self._stored_schema.names)
        if to_compact:
            fully_compacted = {
                partition for partition, retained in folders.items() if not retained
            }
            rows = self._folded(
                rows.unionByName(self._scan(to_compact)), fully_compacted
            )
        folders = {
            partition: retained for partition, retained in folders.items() if retained
        }
        new_folders = self._write(rows)
        for partition, folder in new_folders.items():
            folders[partition] = [*folders.get(partition, ()), folder]
        metadata = {**self.notes, **metadata}
        version = Version(
            self._head.number + 1, folders, metadata, self.schema.jsonValue()
        )
        self._log.create(
            f"{version.number:012d}.json", json.dumps(asdict(version)).encode()
        )
        self._head = version
        return set(new_folders)

    def overwrite(self, rows: DataFrame, **metadata: Any) -> None:
        self.commit(rows, replacing=self.partitions, **metadata)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **metadata: Any,
    ) -> set[str]:
        """Rewrite affected partitions by applying ``merge_fn`` to their existing and new rows."""
        affected_partitions = self.touched_by(rows)
        combined_df = rows.select(*self.schema.names).unionByName(
            self.read(affected_partitions)
        )
        return self.commit(
            merge_fn(combined_df), replacing=affected_partitions, **metadata
        )

    def append_once(self, rows: DataFrame, batch: str) -> None:
        """Append ``rows`` unless ``batch`` is a replay of the last committed batch."""
        if self.notes.get("batch") != batch:
            self.commit(rows, batch=batch)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the distinct ``rows`` not yet in the table, using null-safe equality.

        A semi join filters the stored rows first, so a small batch shuffles few of them.
        """
        row_struct = F.struct(*self.schema.names).alias("row")
        incoming_df = rows.select(*self.schema.names).distinct().select(row_struct)
        stored_df = (
            self.near(rows) if self._sorted_by else self.read(self.touched_by(rows))
        )
        matched_df = stored_df.select(row_struct).join(incoming_df, "row", "left_semi")
        return incoming_df.join(matched_df, "row", "left_anti").select("row.*")

    def superseded_paths(self, keep_versions: int = 10) -> list[str]:
        """List data folders that no recent version references, for a retention job to expire."""
        recent_versions = map(self._load, self._log.names()[-keep_versions:])
        referenced = {
            folder.partition("/")[0]
            for version in recent_versions
            for folders in version.folders.values()
            for folder in folders
        }
        candidates = (
            name for name in self._data.names() if int(name[:12]) <= self._head.number
        )
        return [
            self._data.path_of(name) for name in candidates if name not in referenced
        ]

    @property
    def _stored_schema(self) -> StructType:
        return self.schema

    def _folders_of(self, partitions: Iterable[str] | None) -> list[str]:
        selected = (
            self.partitions if partitions is None else self.partitions & set(partitions)
        )
        return [
            folder
            for partition in sorted(selected)
            for folder in self._head.folders[partition]
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self._stored_schema)
        paths = [literal_path(self._data.path_of(folder)) for folder in folders]
        return self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _settled(self, folders: list[str]) -> int:
        """Return how many of a partition's oldest folders to exclude from compaction.

        At the folder limit, the newer half is compacted, extending backwards while the preceding
        folder is at most twice the total size selected so far. This limits write amplification.
        """
        if len(folders) < MAX_FOLDERS_PER_PARTITION:
            return len(folders)
        sizes = [self._data.size(folder) for folder in folders]
        keep_count = len(folders) // 2
        while keep_count and sizes[keep_count - 1] <= 2 * sum(sizes[keep_count:]):
            keep_count -= 1
        return keep_count

    def _folded(self, rows: DataFrame, fully_compacted: set[str]) -> DataFrame:
        """Return the old and new rows to retain during compaction; by default, all of them."""
        return rows

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` to a new folder and return each partition's relative path."""
        name = f"{self._head.number + 1:012d}-{uuid.uuid4().hex[:8]}"
        if self._partition is None:
            rows.write.parquet(self._data.path_of(name))
            return {DEFAULT_PARTITION: name}
        partitioned_df = rows.withColumn("part", self._partition).hint(
            "rebalance", "part"
        )
        if self._sorted_by:
            partitioned_df = partitioned_df.sortWithinPartitions(
                "part", self._sorted_by
            )
        partitioned_df.write.parquet(self._data.path_of(name), partitionBy="part")
        return {
            part.removeprefix("part="): f"{name}/{part}"
            for part in self._data.names(name)
        }

    def _load(self, name: str) -> Version:
        return Version(**json.loads(self._log.read(name)))
