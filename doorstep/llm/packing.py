"""Pack tokenized documents into training sequences of several context lengths (tiers).

Documents are distributed over pools of bounded size, and each pool is packed independently:

1. Route. Split each document into full-length chunks of the longest tier, and assign the remainder
   to the shortest tier that fits it.
2. Pack. From the longest tier down, bin-pack each tier's chunks using best-fit decreasing.
3. Fill. Fill gaps with whole chunks from shorter tiers. Only then close the remaining gaps by
   splitting the emptiest sequences, so that at most one sequence per pool needs padding.
4. Balance. Assign each tier's sequences to steps of equal token count and similar attention cost.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from doorstep.functions.columns import named
from doorstep.llm.batches import CHUNK_BYTES, split_into_chunks, release_memory
from doorstep.llm.corpus import read_table, task_bytes, text_bytes, total_bytes
from doorstep.llm.tokenizing import ID_BYTES, Encoder, encoder_for

TOKENIZER_FILE = "word_bpe_49k.json"
TIERS = (256, 512, 1_024, 2_048)
STEP_TOKENS = 32_768
POOL_TOKENS = 8_000_000
POOL_DOCUMENTS = 50_000

_PIECES_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier int, step_id long, ids binary"
)


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        remainder = Piece(self.length - length, self.document, self.start + length)
        return self._replace(length=length), remainder


class PackedSequence:
    """A training sequence being packed; ``gap`` is its remaining capacity in tokens."""

    def __init__(self, tier: int):
        self.tier = self.gap = tier
        self.pieces: list[Piece] = []

    def add(self, chunk: Piece) -> None:
        self.pieces.append(chunk)
        self.gap -= chunk.length

    @property
    def attention_cost(self) -> int:
        return sum(chunk.length**2 for chunk in self.pieces)


_gap = attrgetter("gap")
_length = attrgetter("length")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    tiers: Sequence[int] = TIERS,
    eos_id: int = 1,
    step_tokens: int = STEP_TOKENS,
    pool_tokens: int = POOL_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence and its token ``ids``.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A
    chunk covers ``length`` tokens from ``start`` and is placed at ``offset`` in sequence
    ``sequence_id``, whose context length is ``tier``. Sequences with the same ``step_id`` share a
    tier and hold at most ``step_tokens`` tokens in total.

    Null or empty text is encoded as just the EOS token. Every row is packed, including duplicates
    and rows with a null id; other columns are dropped. Empty input produces no rows. The tokenizer
    file is read on the driver and broadcast; by default it is loaded from ``$TOKENIZER_DIR``.

    Pool assignment depends on the input partitioning and the number of cores, so another run may
    split and place the same tokens differently. Save the result if it must be reproducible.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError("tiers must be positive, and none longer than a step")
    spark = docs.sparkSession
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_bc = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    texts = docs.select(named(doc_id).alias("id"), text_bytes(text).alias("text"))
    id_field = StructField(doc_id, texts.schema["id"].dataType)
    output_schema = StructType([id_field, *StructType.fromDDL(_PIECES_SCHEMA)])
    arrow_schema = to_arrow_schema(output_schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for doc_ids, documents in _iter_token_pools(
            batches, encoder_for(tokenizer_bc.value), eos_id, pool_tokens
        ):
            sequences = pack_pool([len(ids) // ID_BYTES for ids in documents], tiers)
            steps = zip(balance_steps(sequences, step_tokens), step_ids)
            doc_indices, *columns = zip(
                *_iter_chunk_rows(steps, documents, sequence_ids)
            )
            yield pa.record_batch(
                [doc_ids.take(list(doc_indices)), *columns], schema=arrow_schema
            )

    # Round-robin repartitioning removes skew and mixes the sources. Sorting makes the row order
    # deterministic, so a retried task builds the same sequences.
    input_bytes = total_bytes(docs, text)
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(input_bytes / CHUNK_BYTES)
    )
    repartitioned_df = texts.repartition(
        max(1, parallelism, math.ceil(input_bytes / task_bytes(spark)))
    )
    sorted_df = repartitioned_df.sortWithinPartitions(F.xxhash64("id", "text"))
    return sorted_df.mapInArrow(pack_partition, output_schema)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and its chunks' start ``offsets``."""
    return chunks.groupBy("step_id", "sequence_id", "tier").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


def pack_pool(lengths: Sequence[int], tiers: Sequence[int]) -> list[PackedSequence]:
    """Pack documents by length; all but the last sequence are full. ``tiers`` must be ascending."""
    pending = [Piece(length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    packed: list[PackedSequence] = []
    for tier, shorter_tier in reversed(list(zip(tiers, [0, *tiers]))):
        pending = sorted(_split_long_pieces(tier, pending))
        split_idx = bisect_right(pending, shorter_tier, key=_length)
        sequences = _pack_best_fit(pending[split_idx:], tier)
        pending = pending[:split_idx]
        _fill_gaps(sequences, pending)
        full, unassigned = _compact_sequences(sequences)
        packed += full
        pending += unassigned
    return packed + _pack_best_fit(sorted(pending), tiers[0])


def _split_long_pieces(tier: int, chunks: Iterable[Piece]) -> Iterator[Piece]:
    for chunk in chunks:
        while chunk.length > tier:
            head, chunk = chunk.cut(tier)
            yield head
        yield chunk


def _pack_best_fit(sorted_chunks: Sequence[Piece], tier: int) -> list[PackedSequence]:
    """Pack chunks (given shortest first) by best-fit decreasing; return sequences sorted by gap."""
    sequences: list[PackedSequence] = []
    for chunk in reversed(sorted_chunks):
        best_idx = bisect_left(sequences, chunk.length, key=_gap)
        sequence = (
            sequences.pop(best_idx)
            if best_idx < len(sequences)
            else PackedSequence(tier)
        )
        sequence.add(chunk)
        insort(sequences, sequence, key=_gap)
    return sequences


def _fill_gaps(sequences: Iterable[PackedSequence], sorted_chunks: list[Piece]) -> None:
    """Fill each gap with the longest chunks that fit, removing them from ``sorted_chunks``."""
    for sequence in sequences:
        while n_fitting := bisect_right(sorted_chunks, sequence.gap, key=_length):
            sequence.add(sorted_chunks.pop(n_fitting - 1))


def _compact_sequences(
    sequences: Iterable[PackedSequence],
) -> tuple[list[PackedSequence], list[Piece]]:
    """Fill the fullest sequences with chunks from the emptiest, splitting chunks as needed.

    Return the full sequences and the unassigned chunks, which total less than one sequence.
    """
    pending = deque(sorted(sequences, key=_gap))
    full = []
    unassigned = []
    while pending:
        sequence = pending[0]
        if not sequence.gap:
            full.append(pending.popleft())
        elif not unassigned:
            unassigned = pending.pop().pieces
        elif unassigned[-1].length <= sequence.gap:
            sequence.add(unassigned.pop())
        else:
            head, unassigned[-1] = unassigned[-1].cut(sequence.gap)
            sequence.add(head)
    return full, unassigned


def balance_steps(
    sequences: Sequence[PackedSequence], step_tokens: int
) -> list[list[PackedSequence]]:
    """Assign each tier's sequences to steps in snake order, by descending attention cost."""
    steps = []
    for tier in sorted({sequence.tier for sequence in sequences}):
        tier_sequences = [sequence for sequence in sequences if sequence.tier == tier]
        tier_sequences.sort(key=attrgetter("attention_cost"), reverse=True)
        tier_steps = [
            [] for _ in range(math.ceil(len(tier_sequences) / (step_tokens // tier)))
        ]
        snake_order = tier_steps + tier_steps[::-1]
        for i, sequence in enumerate(tier_sequences):
            snake_order[i % len(snake_order)].append(sequence)
        steps += tier_steps
    return steps


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, pool_tokens: int
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Tokenize the batches and yield the document ids and encoded documents of each pool."""
    eos = eos_id.to_bytes(ID_BYTES, "little")
    doc_ids, documents, n_tokens = [], [], 0
    for batch in batches:
        for row_indices in split_into_chunks(
            batch["text"], 2 * CHUNK_BYTES, by_length=False
        ):
            sub_batch = batch.take(row_indices)
            encoded = [
                ids + eos for ids in encoder.encode(sub_batch["text"].cast(pa.string()))
            ]
            doc_ids.append(sub_batch["id"])
            documents += encoded
            release_memory()
            n_tokens += sum(map(len, encoded)) // ID_BYTES
            if n_tokens >= pool_tokens or len(documents) >= POOL_DOCUMENTS:
                yield pa.concat_arrays(doc_ids), documents
                doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield pa.concat_arrays(doc_ids), documents


def _iter_chunk_rows(
    steps: Iterable[tuple[list[PackedSequence], int]],
    documents: list[bytes],
    sequence_ids: Iterator[int],
) -> Iterator[tuple]:
    for sequences, step_id in steps:
        for sequence, sequence_id in zip(sequences, sequence_ids):
            offset = 0
            for length, doc_idx, start in sequence.pieces:
                encoded_doc = documents[doc_idx]
                ids = encoded_doc[start * ID_BYTES : (start + length) * ID_BYTES]
                placement = (sequence_id, offset, sequence.tier, step_id)
                yield doc_idx, start, length, len(
                    encoded_doc
                ) // ID_BYTES, *placement, ids
                offset += length


def add_chunk_checksums(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's token ids with their CRC-32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = ["sequence_id", "offset", "tier", "step_id"]
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *placement_cols
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each chunk's placement."""
    return add_chunk_checksums(pack_documents(read_table(spark, data_dir, "documents")))
