"""A read-only map from 64-bit hashes to rows of counts, stored as sorted arrays in shard files.

Tasks write shards to the shared directory and workers memory-map them, so no single process handles
the whole map and workers on the same machine share its pages. There are few distinct rows of
counts, so they are dictionary-encoded: each entry stores only a row index (Pauls and Klein, 2011).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from doorstep.llm.words import (
    distinct,
    downcast_unsigned,
    argsort_by_upper_bits,
    hash_rows,
    find_run_starts,
)


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition keys evenly, using the high 64 bits of the 128-bit ``key * shards``."""
    return (keys >> 32) * shards + ((keys & 0xFFFFFFFF) * shards >> 32) >> 32


def _hash_within_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the low 64 bits of ``key * shards``: the offset in the shard, scaled to 64 bits."""
    return keys * shards


class _Shard(NamedTuple):
    """Sorted hashes whose leading bits select a ``directory`` bucket of about eight entries."""

    directory: np.ndarray
    remainders: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, values: Sequence[np.ndarray], remainder_bytes: int
    ) -> _Shard:
        bucket_bits = max(1, (len(hashes) // 12).bit_length())
        buckets, remainders = _split_hashes(hashes, bucket_bits, remainder_bytes)
        directory = np.append(
            0, np.cumsum(np.bincount(buckets, minlength=2**bucket_bits))
        )
        unique_indices, row_numbers = distinct(hash_rows(values))
        rows = np.column_stack([column[unique_indices] for column in values])
        return cls(
            downcast_unsigned(directory),
            remainders,
            downcast_unsigned(row_numbers),
            downcast_unsigned(rows).ravel(),
        )

    def look_up(self, hashes: np.ndarray, out: np.ndarray) -> None:
        """Binary-search each hash's bucket and write the matching rows to ``out``."""
        if not len(self.remainders):
            return
        bucket_bits = len(self.directory).bit_length() - 1
        buckets, targets = _split_hashes(hashes, bucket_bits, self.remainders.itemsize)
        low = self.directory.take(buckets).astype(np.int64)
        high = self.directory.take(buckets + 1).astype(np.int64) - 1
        non_empty = low <= high
        for power in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probe = np.maximum(high - 2**power, low)
            high += (probe - high) * (
                self.remainders.take(probe, mode="clip") >= targets
            )
        matched = np.flatnonzero(
            non_empty & (self.remainders.take(high, mode="clip") == targets)
        )
        rows = self.rows.reshape(-1, out.shape[1])
        out[matched] = rows.take(self.row_numbers.take(high[matched]), axis=0)


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int, remainder_bytes: int
) -> tuple[np.ndarray, ...]:
    remainders = hashes << bucket_bits >> 64 - 8 * remainder_bytes
    return (hashes >> 64 - bucket_bits).view(np.int64), remainders.astype(
        f"u{remainder_bytes}"
    )


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table stored in ``shards`` files under ``uri``, with ``width`` counts per key.

    Unless ``exact`` is set, each entry stores only the 32 bits after its bucket prefix. The false
    positive rate is then about two per billion lookups, regardless of table size.
    """

    uri: str
    shards: int
    width: int
    exact: bool = False

    def write(
        self, shard_id: int, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from sorted keys. The write is atomic, so task retries are safe."""
        shard = _Shard.of(
            _hash_within_shard(keys, self.shards), values, 8 if self.exact else 4
        )
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in shard
        ]
        batch = pa.record_batch(columns, list(_Shard._fields))
        fs, base_dir = FileSystem.from_uri(self.uri)
        fs.create_dir(base_dir)
        tmp_path = f"{base_dir}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(tmp_path, f"{base_dir}/{shard_id}.arrow")

    def publish(self, spark: SparkSession) -> None:
        """Distribute the completed shard files to executors, unless they are already mounted."""
        if not _is_mounted(self.uri):
            spark.sparkContext.addFile(self.uri, recursive=True)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return ``width`` columns of counts for the keys, with zeros for missing keys.

        Keys are sorted first so that each is looked up once and each file is read sequentially.
        """
        order = argsort_by_upper_bits(keys)
        keys = keys[order]
        run_starts = find_run_starts(keys)
        inverse = np.empty(len(keys), np.int32)
        inverse[order] = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(keys))
        )
        keys = keys[run_starts]
        shard_ids = get_shard_ids(keys, self.shards)
        hashes = _hash_within_shard(keys, self.shards)
        counts = np.zeros((len(keys), self.width), np.int64)
        shard_starts = find_run_starts(shard_ids).tolist()
        for start, end in zip(shard_starts, [*shard_starts[1:], len(keys)]):
            _mmap_shard(self.uri, int(shard_ids[start])).look_up(
                hashes[start:end], counts[start:end]
            )
        return downcast_unsigned(counts).take(inverse, axis=0).T


def _is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


@lru_cache(maxsize=16_384)
def _mmap_shard(uri: str, shard_id: int) -> _Shard:
    """Memory-map a shard. Its arrays are backed by the page cache and hold no open file handle."""
    if _is_mounted(uri):
        base_dir = FileSystem.from_uri(uri)[1]
    else:
        base_dir = SparkFiles.get(uri.rpartition("/")[2])
    with pa.memory_map(f"{base_dir}/{shard_id}.arrow") as source:
        columns = pa.ipc.open_file(source).get_batch(0).columns
    return _Shard(*(column.values.to_numpy() for column in columns))
