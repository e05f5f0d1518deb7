"""Vectorized tokenization of text batches, with 64-bit hashing of words and word sequences."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordBatch:
    """A batch of texts tokenized on ASCII whitespace and stored as flat arrays.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[offsets[t]]`` and
    contains ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        octets = np.frombuffer(self.data, np.uint8)
        is_whitespace = (octets == 32) | ((octets >= 9) & (octets <= 13))
        transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine unsigned integer columns into one hash per row."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return mix64(hashes)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``. Eight bytes of padding must follow the last slice.

    Nearly all words fit in 16 bytes and are hashed with two vectorized 64-bit reads. Longer
    slices fall back to xxHash.
    """
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    head = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(head + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
    over_8 = np.flatnonzero(lengths > 8)
    tail = uint64_view[starts[over_8] + 8] & _LOW_BYTE_MASKS.take(
        lengths[over_8] - 8, mode="clip"
    )
    hashes[over_8] = mix64(hashes[over_8] ^ tail)
    over_16 = over_8[lengths[over_8] > 16]
    slices = (
        data[a:b] for a, b in zip(starts[over_16].tolist(), ends[over_16].tolist())
    )
    hashes[over_16] = np.fromiter(
        map(xxh3_64_intdigest, slices), np.uint64, len(over_16)
    )
    return hashes


class RollingHash:
    """Polynomial rolling hash. Equal subarrays have equal hashes regardless of position."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse_powers = _compute_powers(len(values).bit_length())
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def windows(self, size: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``size`` values."""
        sums = self._sums[size:] - self._sums[:-size]
        return sums * self._inverse_powers[: len(sums)]


@lru_cache(maxsize=3)
def _compute_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 2**64))
    return tuple(np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def argsort_by_upper_bits(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit keys, ignoring the low bits needed to store an index.

    Sorting keys with their index packed into the low bits is several times faster than ``argsort``.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & index_mask).view(np.int64)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and the inverse mapping."""
    inverse, uniques = pd.factorize(values)
    indices = np.empty(len(uniques), np.int64)
    indices[inverse] = np.arange(len(values))
    return indices, inverse


def to_code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets in the decoded text."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open intervals. Adjacent intervals are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]
