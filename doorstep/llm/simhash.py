"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Texts are linked if their 64-bit fingerprints are within a given Hamming distance. Each hash table
is keyed on the bits selected by one mask, and the masks are built so that at least one excludes all
differing bits of any such pair. The pair therefore shares a bucket, and the groups are exact.

Fingerprints are deduplicated before bucketing. Large buckets are split into blocks, and each pair
of blocks forms a separate cell. Each task emits a spanning forest instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doorstep.functions.columns import named
from doorstep.llm.batches import map_text_batches
from doorstep.llm.corpus import read_documents, materialise, text_bytes
from doorstep.operators.components import connected_components, union_components
from doorstep.operators.frames import first_per_key, lookup_join

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEED = 42
BLOCK_ROWS = 1_024


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle, and
    a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def build_covering_masks(radius: int) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` masks so that any ``radius`` bits are all zero in some mask.

    Each bit position and each mask maps to a non-zero vector over GF(2) of length ``radius + 1``.
    A mask selects the bits whose dot product with it is 1. For any ``radius`` vectors there is a
    non-zero vector orthogonal to all of them, and its mask excludes those bits.
    """
    num_vectors = 2 ** (radius + 1) - 1
    return [
        sum(
            ((bit % num_vectors + 1) & mask).bit_count() % 2 << bit for bit in range(64)
        )
        for mask in range(1, num_vectors + 1)
    ]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, signed ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest id in the row's connected component. ``row_key`` is unique
    except for exact duplicates, and ``is_first`` marks one representative key per group.

    Null, empty and blank texts have fingerprint zero and are linked like any other. A row with a
    null id still links its neighbours, but only represents a group if all of its ids are null, in
    which case ``component_id`` is null. Rows that share an id are handled independently. Empty
    input returns no rows.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[np.ndarray]:
        return [
            np.array(
                [compute_simhash(t, shingle_words) for t in texts], np.uint64
            ).view(np.int64)
        ]

    df = docs.select(
        _row_key(id_col, text_col).alias("row_key"), text_bytes(text_col).alias("text")
    )
    df = map_text_batches(
        df, compute_fingerprints, "fingerprint long", F.col("text")
    ).drop("text")
    df = materialise(df, "fingerprints")
    components = connected_components(build_similarity_edges(df, radius))
    components = components.select(F.col("node").alias("fingerprint"), "component")
    grouped = lookup_join(df, components, ["fingerprint"])
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = grouped.groupBy("component").agg(F.min("row_key").alias("leader"))
    return lookup_join(grouped, representatives, ["component"]).select(
        F.col("row_key.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        "row_key",
        (F.col("row_key") == F.col("leader")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, with its columns unchanged."""
    groups = group_near_duplicates(docs, shingle_words, radius, id_col, text_col)
    representatives = groups.filter("is_first").select("row_key").distinct()
    # Match the key types exactly so the join reuses the window's shuffle and texts shuffle once.
    row_key = _row_key(id_col, text_col).cast(
        representatives.schema["row_key"].dataType
    )
    keyed_docs = docs.select(row_key.alias("row_key"), F.struct("*").alias("row"))
    deduplicated = first_per_key(keyed_docs, ["row_key"], ["row_key"])
    return deduplicated.join(representatives, "row_key").select("row.*")


def build_similarity_edges(
    df: DataFrame, radius: int = MAX_HAMMING_DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``radius`` bits."""
    masks = np.array(build_covering_masks(radius), np.uint64).view(np.int64).tolist()
    keys = [F.col("fingerprint").bitwiseAND(mask) for mask in masks]
    buckets = F.array(
        *[F.xxhash64(F.lit(table), key) for table, key in enumerate(keys)]
    )
    entries = (
        df.select("fingerprint").distinct().withColumn("bucket", F.explode(buckets))
    )
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)

    # A bucket of up to two blocks is a single cell. Larger buckets get one cell per pair of blocks.
    num_blocks = F.greatest(F.ceil(F.col("count") / block_rows), F.lit(2))
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_blocks = F.array_remove(F.sequence(F.lit(0), num_blocks - 1), block)
    cell = F.xxhash64("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    edges = (
        lookup_join(entries, shared_buckets, ["bucket"], "inner")
        .withColumn("partner", F.explode(other_blocks))
        .select(cell.alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(partial(_link_within_buckets, radius=radius), "a long, b long")
    )
    return materialise(edges.distinct(), "links")


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a sort key that orders rows by id, nulls last, and breaks ties by text hash."""
    doc_id = named(id_col)
    text_hash = F.xxhash64(named(text_col))
    return F.struct(
        doc_id.isNull().alias("nameless"),
        doc_id.alias("id"),
        text_hash.alias("content"),
    )


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges in each cell of a sorted partition, buffering cells that may span batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_cell_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield _build_spanning_forest(*buffer[:, :last_cell_start], radius)
        buffer = buffer[:, last_cell_start:]
    yield _build_spanning_forest(*buffer, radius)


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build a spanning forest of matches by comparing each cell's rows at increasing offsets."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(nodes))
    rows, offset = np.arange(len(cells)), 1
    remaining_in_cell = np.searchsorted(cells, cells, "right") - rows - 1
    while len(rows := rows[remaining_in_cell[rows] >= offset]):
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        roots = union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")
