"""Landing folders holding the timestamped CSV snapshots and batches of a feed.

A snapshot is either a flat ``<name>.csv`` file from an external writer or a ``<name>.csv``
directory of part files, which executors write and read in parallel. A directory is complete only
once it has a ``_SUCCESS`` marker, so a partial snapshot is never selected as the latest.

A feed lands thousands of batches a day, too many to inspect individually. A completed snapshot
whose header starts with the feed's columns therefore also gets a marker in the ``_declared``
subfolder, so two directory listings are enough to plan a read of any number of them.
"""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from doorstep.feeds import Feed
from doorstep.functions.columns import named
from doorstep.functions.csv_text import get_cell_by_name
from doorstep.functions.inference import infer_type_rank, common_type, inferred_value
from doorstep.functions.numbers import typed_value
from doorstep.functions.times import FILE_TIMESTAMP_PATTERN
from doorstep.operators.frames import RowCountObserver, create_empty_df, union_all
from doorstep.session import session_options
from doorstep.sources.flat_files import FlatFiles
from doorstep.sources.storage import Folder, literal_path
from doorstep.sources.topics import UNLIMITED_FILE_AGE

SUFFIX = ".csv"
SUCCESS_MARKER = "_SUCCESS"
DECLARED_MARKER = "_declared"
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

# Quoted line breaks make a CSV file unsplittable, so each part file is sized for a single task.
ROWS_PER_PART = 2_000_000
CONCURRENT_LOOKUPS = 16

# Default value of the maxColumns option in Spark's CSV reader.
DEFAULT_MAX_COLUMNS = 20_480

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Escape quotes by doubling, with no other escape character; Spark's default drops NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timeZone": "UTC",
}


def snapshot_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that includes a header, doubles quotes and preserves whitespace."""
    return df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_PART,
    )


def stamp_of(name: str) -> datetime | None:
    """Parse the first timestamp in a file name; return None if it is missing or invalid."""
    match = re.search(FILE_TIMESTAMP_PATTERN, name)
    try:
        return (
            datetime.strptime(match[0], TIMESTAMP_FORMAT).replace(tzinfo=UTC)
            if match
            else None
        )
    except ValueError:
        return None


@dataclass(frozen=True)
class Snapshot:
    """A completed snapshot or batch written by this library."""

    name: str
    path: str
    record_count: int


class LandingFolder:
    """The landing folder for a single feed."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.spark = spark
        self.feed = feed
        self._folder = Folder(spark, path)
        self._declared = Folder(spark, self._folder.path_of(DECLARED_MARKER))

    def names(self, name_filter: Callable[[str], bool] | None = None) -> list[str]:
        """List completed snapshots, applying ``name_filter`` before checking success markers."""
        is_directory = self._candidates()
        declared = set(self._declared.names())
        candidates = list(filter(name_filter, is_directory))
        unverified = [
            name for name in candidates if is_directory[name] and name not in declared
        ]
        is_complete = dict(
            zip(unverified, _map_concurrently(self._is_marked, unverified))
        )
        return [name for name in candidates if is_complete.get(name, True)]

    def newest_first(self) -> Iterator[str]:
        """Yield completed snapshots by descending timestamp (missing last), then by name."""
        is_directory = self._candidates()
        min_timestamp = datetime.min.replace(tzinfo=UTC)
        ordered = sorted(
            is_directory, key=lambda name: stamp_of(name) or min_timestamp, reverse=True
        )
        return (
            name for name in ordered if not is_directory[name] or self._is_marked(name)
        )

    def newest(self) -> str:
        for name in self.newest_first():
            return name
        raise FileNotFoundError(f"no finished CSV snapshot in {self._folder.path}")

    def latest_stamp(self) -> datetime | None:
        """Return the latest timestamp in use, including those of incomplete snapshots."""
        return max(filter(None, map(stamp_of, self._candidates())), default=None)

    def write(
        self, df: DataFrame, timestamp: datetime | None = None, tag: str = ""
    ) -> Snapshot:
        """Write ``<prefix>_<timestamp><tag>.csv``, adding a second until the name is unused."""
        timestamp = (timestamp or datetime.now(UTC)).astimezone(UTC)
        while self._folder.exists(
            name := f"{self.feed.prefix}_{timestamp:{TIMESTAMP_FORMAT}}{tag}{SUFFIX}"
        ):
            timestamp += timedelta(seconds=1)
        path = self._folder.path_of(name)
        columns = df.columns
        # Names that differ only in case are distinct columns, which Spark rejects by default.
        has_case_collision = len({column.lower() for column in columns}) < len(columns)
        with session_options(
            df.sparkSession,
            {"spark.sql.caseSensitive": "true"} if has_case_collision else {},
        ):
            observer = RowCountObserver(df)
            snapshot_writer(observer.frame).csv(path)
        if not self._is_marked(name):
            self._folder.create(f"{name}/{SUCCESS_MARKER}")
        feed_columns = list(self.feed.columns)
        if (
            columns[: len(feed_columns)] == feed_columns
            and len(columns) <= DEFAULT_MAX_COLUMNS
        ):
            self._declared.create(name)
        return Snapshot(name, path, observer["rows"])

    def read(
        self,
        names: Sequence[str],
        keep_extra: bool = False,
        with_file_name: bool = False,
    ) -> DataFrame:
        """Read the given snapshots using the feed's declared schema.

        Columns are resolved by name from each snapshot's header. Missing columns and unparsable
        values become null; ``keep_extra`` appends extra columns as strings. All flat files are
        read in one scan, and directories in one scan per distinct header.
        """
        is_directory = self._candidates()
        declared = set() if keep_extra else set(self._declared.names())
        flat_files = [name for name in names if not is_directory.get(name)]
        directories = [name for name in names if is_directory.get(name)]
        undeclared = [name for name in directories if name not in declared]
        headers = dict(zip(undeclared, _map_concurrently(self._header, undeclared)))
        dirs_by_header = defaultdict(list)
        for name in directories:
            if header := headers.get(name, tuple(self.feed.columns)):
                dirs_by_header[header].append(name)
        scans = [
            self._scan_directories(group, header, keep_extra, with_file_name)
            for header, group in dirs_by_header.items()
        ]
        if flat_files:
            scans.append(self._scan_flat_files(flat_files, keep_extra, with_file_name))
        if not scans:
            empty_df = create_empty_df(
                self.spark, f"{self.feed.schema}, file_name string"
            )
            return empty_df if with_file_name else empty_df.drop("file_name")
        return union_all(scans)

    def read_further(self, names: Sequence[str]) -> DataFrame:
        """Read the feed's columns and unpivot non-empty extra cells into ``field`` and ``value``.

        Headers are parsed on the executors, and extra column names are treated as data. The plan
        is therefore independent of the number of batches and headers, and any name is allowed.
        """
        is_directory = self._candidates()
        flat_files = [name for name in names if not is_directory.get(name)]
        directories = [name for name in names if is_directory.get(name)]
        scans = [
            self._scan_further(group, cast_fn)
            for group, cast_fn in ((directories, _cast_cell), (flat_files, typed_value))
            if group
        ]
        empty_df = create_empty_df(
            self.spark, f"{self.feed.schema}, field string, value string"
        )
        return union_all([empty_df, *scans])

    def arrivals(self) -> DataFrame:
        """Stream the ``path`` of each arriving file and each ``_declared`` snapshot marker."""
        pattern = f"{literal_path(self._folder.path)}/{{*{SUFFIX},{DECLARED_MARKER}/*{SUFFIX}}}"
        reader = self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        return reader.load(pattern, "binaryFile", _FILE_SCHEMA).select("path")

    def read_inferred(self, name: str) -> DataFrame:
        """Read one snapshot with schema inference, which requires a second pass.

        Extra columns get the narrowest type that fits all their values. The feed's columns keep
        their declared types: invalid values become null, strings stay strings, and only the
        width of integer columns is inferred.
        """
        int_columns = [
            column
            for column, dtype in self.feed.columns.items()
            if dtype.endswith("int")
        ]
        widened_feed = replace(
            self.feed, columns=self.feed.columns | dict.fromkeys(int_columns, "bigint")
        )
        df = LandingFolder(self.spark, self._folder.path, widened_feed).read(
            [name], keep_extra=True
        )
        extra_columns = df.columns[len(widened_feed.columns) :]
        cells = {
            column: named(column).cast("string")
            for column in (*int_columns, *extra_columns)
        }
        if not cells:
            return df
        inferred_types = df.agg(
            *[common_type(infer_type_rank(cell)) for cell in cells.values()]
        ).first()
        return df.withColumns(
            dict(zip(cells, map(inferred_value, cells.values(), inferred_types)))
        )

    def _candidates(self) -> dict[str, bool]:
        entries = self._folder.entries()
        return {name: entries[name] for name in entries if name.endswith(SUFFIX)}

    def _is_marked(self, name: str) -> bool:
        return self._folder.exists(f"{name}/{SUCCESS_MARKER}")

    def _header(self, name: str) -> tuple[str, ...]:
        """Read the header from a directory's first part file; all part files share it."""
        part_files = self._folder.names(name)
        read_size = 4_096
        while part_files:
            head_bytes = self._folder.read(f"{name}/{part_files[0]}", read_size)
            buffer = io.StringIO(head_bytes.decode("utf-8-sig", "replace"), newline="")
            header = next(filter(None, csv.reader(buffer)), ())
            if buffer.read(1) or len(head_bytes) < read_size:
                return tuple(header)
            read_size *= 16
        return ()

    def _kinds(self, columns: Sequence[str]) -> Mapping[str, str]:
        declared = self.feed.columns
        return {
            **declared,
            **{name: "string" for name in columns if name and name not in declared},
        }

    def _scan_directories(
        self,
        names: Sequence[str],
        header: tuple[str, ...],
        keep_extra: bool,
        with_file_name: bool,
    ) -> DataFrame:
        reader = self.spark.read.options(**_CSV_OPTIONS, lineSep="\n", multiLine=True)
        raw_df = reader.csv(
            [literal_path(self._folder.path_of(name)) for name in names],
            schema=_build_string_schema(header),
            maxColumns=max(DEFAULT_MAX_COLUMNS, len(header)),
        )
        cells = dict(zip(reversed(header), map(named, reversed(raw_df.columns))))
        null_string = F.lit(None).cast("string")
        columns = [
            _cast_cell(cells.get(name, null_string), dtype).alias(name)
            for name, dtype in self._kinds(header if keep_extra else ()).items()
        ]
        return raw_df.select(
            *columns, *[_extract_file_name("_metadata.file_path", -2)] * with_file_name
        )

    def _scan_flat_files(
        self, names: Sequence[str], keep_extra: bool, with_file_name: bool
    ) -> DataFrame:
        files = FlatFiles(self.spark, [self._folder.path_of(name) for name in names])
        columns = [
            typed_value(get_cell_by_name("header", "cells", name), dtype).alias(name)
            for name, dtype in self._kinds(
                files.column_names() if keep_extra else ()
            ).items()
        ]
        return files.records.select(
            *columns, *[_extract_file_name("path", -1)] * with_file_name
        )

    def _scan_further(
        self, names: Sequence[str], cast_fn: Callable[..., Column]
    ) -> DataFrame:
        records = FlatFiles(
            self.spark, [self._folder.path_of(name) for name in names]
        ).records
        columns = [
            cast_fn(get_cell_by_name("header", "cells", name), dtype).alias(name)
            for name, dtype in self.feed.columns.items()
        ]
        extra_cells = F.filter(
            F.arrays_zip("header", "cells"),
            lambda cell: ~cell.header.isin("", *self.feed.columns) & (cell.cells != ""),
        )
        return records.select(*columns, F.inline(extra_cells).alias("field", "value"))


def _extract_file_name(url_column: str, segment_index: int) -> Column:
    encoded = F.element_at(F.split(url_column, "/"), segment_index)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias("file_name")


def _map_concurrently(
    lookup_fn: Callable[[str], Any], names: Sequence[str]
) -> list[Any]:
    """Apply ``lookup_fn`` to snapshot names concurrently to hide object store request latency."""
    with ThreadPoolExecutor(CONCURRENT_LOOKUPS) as pool:
        return list(pool.map(lookup_fn, names))


def _build_string_schema(header: Sequence[str]) -> StructType:
    """Build an all-string schema, using positional names if Spark cannot use the header's."""
    valid_names = {name.lower() for name in header if name and not name.startswith("_")}
    names = header if len(valid_names) == len(header) else map(str, range(len(header)))
    return StructType([StructField(name, StringType()) for name in names])


def _cast_cell(cell: Column, kind: str) -> Column:
    """Cast a part file cell. Spark wrote these files, so NaN and infinity are valid doubles."""
    return cell.try_cast(kind) if kind == "double" else typed_value(cell, kind)
