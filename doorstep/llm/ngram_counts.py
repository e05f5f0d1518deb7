"""Distributed n-gram count aggregation that shuffles compressed blocks instead of single rows.

A corpus has nearly as many distinct trigrams as words, and as Spark rows they would be several
times the size of its text. Each task therefore pre-aggregates its counts and sends one block to
each shard. N-grams are hash-partitioned, and a hot key is only one record per block, so the load
is roughly even across shards.

With more shards than ``fan_out``, blocks would shrink to a few records. The shuffle then runs in
several hops, each of which re-aggregates and resolves one more base-``fan_out`` digit of the
shard id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.hash_arrays import get_shard_ids
from doorstep.llm.words import (
    downcast_unsigned,
    argsort_by_upper_bits,
    hash_rows,
    find_run_starts,
)

SHUFFLE_BLOCK_SCHEMA = "address int, parcel binary"
FAN_OUT = 256


class NgramCounts(NamedTuple):
    """Distinct n-grams sorted by their hash ``keys``, stored as unsigned integer columns."""

    keys: np.ndarray
    words: list[np.ndarray]
    values: list[np.ndarray]


def aggregate_ngrams(
    words: Sequence[np.ndarray], values: Sequence[np.ndarray] | None = None
) -> NgramCounts:
    """Sum ``values`` per distinct n-gram, or count occurrences if no values are given."""
    keys = hash_rows(words)
    order = argsort_by_upper_bits(keys)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        exact_order = np.argsort(keys, kind="stable")
        order = order[exact_order]
        keys = keys[exact_order]
    run_starts = find_run_starts(keys)
    bounds = np.append(run_starts, len(keys))
    unique_idx = order[run_starts]
    sums = []
    prefix_sums = np.zeros(len(keys) + 1, np.uint64)
    for column in values or ():
        np.cumsum(column.take(order), out=prefix_sums[1:])
        sums.append(downcast_unsigned(np.diff(prefix_sums.take(bounds))))
    words = [column.take(unique_idx) for column in words]
    return NgramCounts(
        keys[run_starts], words, sums or [downcast_unsigned(np.diff(bounds))]
    )


@dataclass(frozen=True)
class Exchange:
    """Shuffles n-grams of ``order`` words, each with ``width`` values, to their shards."""

    order: int
    width: int
    shards: int
    fan_out: int = FAN_OUT

    def send(
        self, counts: NgramCounts, sender: int | None = None, hop: int = 1
    ) -> pa.Table:
        """Serialise ``counts`` into one compressed shuffle block per destination address.

        A record's address matches its shard id in the lowest ``hop`` base-``fan_out`` digits.
        """
        if sender is None:
            sender = int(counts.keys.sum() % self.shards)
        modulus = self.fan_out**hop
        routes = (
            np.arange(self.shards, dtype=np.uint64) % modulus
            + sender // modulus * modulus
        )
        addresses = routes.take(get_shard_ids(counts.keys, self.shards).view(np.int64))
        # Sort each block by first word, so that its deltas are small and compress well.
        first_words = _left_align_bits(counts.words[0]) >> _max_bit_length(addresses)
        order = argsort_by_upper_bits(_left_align_bits(addresses) | first_words)
        addresses = downcast_unsigned(addresses).take(order)
        block_starts = find_run_starts(addresses)
        columns = [column.take(order) for column in (*counts.words, *counts.values)]
        base_values = columns[0][block_starts]
        columns[0][1:] = np.diff(columns[0])
        columns[0][block_starts] = base_values
        byte_widths = [
            columns[0].itemsize,
            *((_max_bit_length(column) + 7) // 8 for column in columns[1:]),
        ]
        planes = [
            (column >> 8 * byte_idx).astype(np.uint8)
            for column, byte_width in zip(columns, byte_widths)
            for byte_idx in range(byte_width)
        ]
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = [
            bytes(byte_widths)
            + _compress(compressor, [plane[start:end] for plane in planes])
            for start, end in zip(block_starts, [*block_starts[1:], len(order)])
        ]
        address = addresses[block_starts].astype(np.int32)
        return pa.table({"address": address, "parcel": pa.array(blocks, pa.binary())})

    def receive(self, blocks: pa.Table) -> NgramCounts:
        decompressor = zstandard.ZstdDecompressor()
        decoded = []
        for block in blocks["parcel"].drop_null().to_pylist():
            byte_widths = block[: self.order + self.width]
            payload = np.frombuffer(
                decompressor.decompress(block[len(byte_widths) :]), np.uint8
            )
            planes = np.split(
                payload.reshape(sum(byte_widths), -1),
                list(accumulate(byte_widths[:-1])),
            )
            deltas, *other_columns = map(_from_byte_planes, planes)
            decoded.append([np.cumsum(deltas, dtype=deltas.dtype), *other_columns])
        empty_columns = [np.zeros(0, np.uint8)] * (self.order + self.width)
        columns = [np.concatenate(parts) for parts in zip(empty_columns, *decoded)]
        return aggregate_ngrams(columns[: self.order], columns[self.order :])

    def deliver(
        self,
        blocks: DataFrame,
        finalise: Callable[[int, NgramCounts], pa.Table],
        schema: str,
        wave: int = 0,
        waves: int = 1,
    ) -> DataFrame:
        """Shuffle the blocks and apply ``finalise`` to the totals of every shard, even if empty.

        The shards can be processed in several ``waves``. Only the blocks for the shards in the
        given ``wave`` are then shuffled.
        """
        all_shards = blocks.sparkSession.range(self.shards).selectExpr(
            "int(id) AS address"
        )
        in_wave = F.col("address") % self.fan_out % waves == wave
        blocks = blocks.select("address", "parcel").filter(in_wave)
        hop = 1
        while self.fan_out**hop < self.shards:
            hop += 1
            forward = partial(self._forward, hop=hop)
            blocks = self._at_each_address(blocks, forward, SHUFFLE_BLOCK_SCHEMA)
        blocks = blocks.unionByName(
            all_shards.filter(in_wave), allowMissingColumns=True
        )
        return self._at_each_address(blocks, finalise, schema)

    def _forward(self, address: int, counts: NgramCounts, hop: int) -> pa.Table:
        return self.send(counts, address, hop)

    def _at_each_address(
        self,
        blocks: DataFrame,
        handler: Callable[[int, NgramCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_group(group: pa.Table) -> pa.Table:
            return handler(group["address"][0].as_py(), self.receive(group))

        # Hash partitioning on the address would give some tasks several shards and others none.
        blocks = blocks.repartitionById(self.shards, "address")
        return blocks.groupBy("address").applyInArrow(process_group, schema)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _left_align_bits(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64) << (64 - _max_bit_length(values)) % 64


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    values = np.zeros(planes.shape[1], np.min_scalar_type(256 ** len(planes) - 1))
    for byte_idx, plane in enumerate(planes):
        values.view(np.uint8)[byte_idx :: values.itemsize] = plane
    return values


def _compress(
    compressor: zstandard.ZstdCompressor, planes: Sequence[np.ndarray]
) -> bytes:
    """Compress each byte plane as its own zstd block, so that it is entropy-coded separately."""
    stream = compressor.compressobj(size=sum(map(len, planes)))
    blocks = [
        stream.compress(p) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join(blocks) + stream.flush()
