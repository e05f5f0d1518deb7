"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for perplexity.

All n-grams in the training texts are counted, without pruning. Words are first mapped to integer
IDs. The highest order is counted directly from the texts; each lower order is derived from the
distinct n-grams of the order above, as continuation counts for their suffixes and statistics for
their contexts. Counts are stored as sorted hash arrays and converted to probabilities at scoring
time, so training needs no join and scoring needs no shuffle.

Texts are tokenised on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.batches import map_text_batches, split_into_chunks
from doorstep.llm.corpus import (
    in_fold,
    read_documents,
    materialise,
    text_bytes,
    total_bytes,
)
from doorstep.llm.hash_arrays import ShardedHashTable
from doorstep.llm.ngram_counts import (
    FAN_OUT,
    SHUFFLE_BLOCK_SCHEMA,
    NgramCounts,
    Exchange,
    aggregate_ngrams,
)
from doorstep.llm.words import WordBatch, hash_rows
from doorstep.operators.frames import union_all
from doorstep.session import new_scratch_path
from doorstep.sources.storage import Folder

ORDER = 3
SHARD_TEXT_BYTES = 4 * 2**20
CHUNK_BYTES = 4 * 2**20

# Build the lower orders in waves to limit how much shuffle data is on disk at once.
TASK_WAVES = 2

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or skewed to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# ID 0 is reserved for out-of-vocabulary words and ID 1 for the start marker. Word IDs start at 2.
_START, _FIRST_WORD = 1, 2
_END_HASH = 0

# Number of values per n-gram below the highest order: its count, then its context statistics (the
# total count of its successors and the number of successors with a count of 1, 2 and 3+).
_WITH_CONTEXT = 5

# Per-shard statistics: total count, distinct n-grams, and counts of counts for 1 to 4.
_SHARD_RESULT_SCHEMA = f"{SHUFFLE_BLOCK_SCHEMA}, figures array<long>"
_NUM_STATS = 6


@dataclass(frozen=True)
class NgramLevel:
    """The count table and summary statistics for one n-gram order."""

    table: ShardedHashTable
    total: int
    types: int
    with_count: tuple[int, int, int, int]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2 and 3+."""
        n = self.with_count
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            estimates = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])

    @property
    def as_context(self) -> tuple[int, int, int, int]:
        n1, n2 = self.with_count[:2]
        return self.total, n1, n2, self.types - n1 - n2


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, holding references to its stored count tables and its global statistics."""

    vocabulary: NgramLevel
    levels: tuple[NgramLevel, ...]

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the log10 probability of the text, and its per-token ``perplexity``.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and the baseline
        ``base_score``: the log10 probability under a unigram model with add-one smoothing. Null or
        empty text consists of only the end-of-text token. Rows are scored independently, so
        duplicates get the same score. All out-of-vocabulary words share one probability. A model
        trained on an empty corpus scores every row as 0.
        """
        schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
        return map_text_batches(
            docs, self._score, schema, text_bytes(text), chunk_bytes=CHUNK_BYTES
        )

    def _score(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        hashes, lengths = _hash_tokens(texts)
        token_ids, token_freqs = self.vocabulary.table.look_up(hash_rows([hashes]))
        padded, positions = _pad_with_start_markers(
            token_ids, lengths, len(self.levels)
        )
        context_positions = positions - 1
        vocab_size = self.vocabulary.types + 1

        probability = np.full(len(positions), 1 / vocab_size)
        total, *successor_counts = self.levels[0].as_context
        for n, level in enumerate(self.levels, 1):
            keys = hash_rows([np.roll(padded, lag) for lag in reversed(range(n))])
            counts, *context_stats = level.table.look_up(keys)
            counts, discounts = counts[positions], level.discounts
            backoff_mass = sum(
                discount * count
                for discount, count in zip(discounts[1:], successor_counts)
            )
            discounted = counts - discounts.take(counts, mode="clip")
            np.divide(
                discounted + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            if context_stats:
                total, *successor_counts = (
                    column.take(context_positions) for column in context_stats
                )

        unigram_log_probs = np.log10(
            (token_freqs + 1.0) / (self.vocabulary.total + vocab_size)
        )
        sum_per_text = partial(np.add.reduceat, indices=np.cumsum(lengths) - lengths)
        scores = sum_per_text(np.log10(probability))
        n_known = sum_per_text((token_freqs > 0).astype(np.int64))
        return (
            lengths,
            n_known,
            sum_per_text(unigram_log_probs),
            scores,
            10 ** (-scores / lengths),
        )


def train_kneser_ney(
    docs: DataFrame,
    order: int = ORDER,
    text: str = "text",
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    fan_out: int = FAN_OUT,
) -> KneserNeyModel:
    """Train a model by counting all n-grams up to ``order``.

    Duplicate rows are counted, and null text is treated as empty. The count tables are written to
    shared storage, with one shard per order for every ``shard_text_bytes`` of text.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(text_bytes(text).alias("text"))
    num_shards = max(1, math.ceil(total_bytes(docs, text) / shard_text_bytes))

    def create_table(name: str, width: int, exact: bool = False) -> ShardedHashTable:
        folder = Folder(spark, new_scratch_path(spark, name))
        return ShardedHashTable(folder.uri, num_shards, width, exact)

    def build_level(
        table: ShardedHashTable,
        exchange: Exchange,
        blocks: DataFrame,
        write_shard: Callable,
        waves: int,
    ) -> tuple[NgramLevel, DataFrame]:
        results = union_all(
            materialise(
                exchange.deliver(
                    blocks, write_shard, _SHARD_RESULT_SCHEMA, wave, waves
                ),
                "ngram-parcels",
            )
            for wave in range(min(waves, num_shards))
        )
        sums = [F.sum(F.col("figures")[i]) for i in range(_NUM_STATS)]
        total, types, *counts_of_counts = results.agg(*sums).first()
        table.publish(spark)
        return NgramLevel(table, total, types, tuple(counts_of_counts)), results

    vocab_table = create_table("vocabulary", 2, exact=True)
    exchange = Exchange(1, 1, num_shards, fan_out)
    blocks = _count_ngrams(texts, _word_hashes, exchange)
    vocabulary, _ = build_level(
        vocab_table, exchange, blocks, partial(_assign_word_ids, vocab_table), 1
    )

    levels = []
    exchange = Exchange(order, 1, num_shards, fan_out)
    blocks = _count_ngrams(texts, partial(_ngrams, vocab_table, order), exchange)
    for n in range(order, 0, -1):
        table = create_table(f"{n}-grams", exchange.width)
        lower_exchange = (
            Exchange(n - 1, _WITH_CONTEXT, num_shards, fan_out) if n > 1 else None
        )
        write_shard = partial(_write_level_shard, table, lower_exchange)
        level, blocks = build_level(
            table, exchange, blocks, write_shard, TASK_WAVES if 1 < n < order else 1
        )
        levels.insert(0, level)
        exchange = lower_exchange
    return KneserNeyModel(vocabulary, tuple(levels))


def _count_ngrams(
    texts: DataFrame,
    extract_ngrams: Callable[[list[bytes]], list[np.ndarray]],
    exchange: Exchange,
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in split_into_chunks(batch["text"], CHUNK_BYTES):
                counts = aggregate_ngrams(
                    extract_ngrams(batch["text"].take(indices).to_pylist())
                )
                yield from exchange.send(counts).to_batches()

    return texts.mapInArrow(count_partition, SHUFFLE_BLOCK_SCHEMA)


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count of each text."""
    words = WordBatch([text.lower() for text in texts])
    return np.insert(words.hashes, words.bounds[1:], _END_HASH), words.counts + 1


def _word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    return [_hash_tokens(texts)[0]]


def _ngrams(
    vocabulary: ShardedHashTable, order: int, texts: list[bytes]
) -> list[np.ndarray]:
    hashes, lengths = _hash_tokens(texts)
    token_ids, _ = vocabulary.look_up(hash_rows([hashes]))
    padded, positions = _pad_with_start_markers(token_ids, lengths, order)
    return [padded[positions - lag] for lag in reversed(range(order))]


def _pad_with_start_markers(
    token_ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start markers to each text; return the padded IDs and token positions."""
    positions = np.arange(len(token_ids)) + np.repeat(
        np.arange(1, len(lengths) + 1) * (order - 1), lengths
    )
    padded = np.full(
        len(token_ids) + len(lengths) * (order - 1), _START, token_ids.dtype
    )
    padded[positions] = token_ids
    return padded, positions


def _assign_word_ids(
    table: ShardedHashTable, shard: int, counts: NgramCounts
) -> pa.Table:
    """Assign word IDs and write one vocabulary shard.

    IDs are interleaved across shards. Frequent words get the lowest, to keep shuffle blocks small.
    """
    freqs = counts.values[0]
    ranks = np.argsort(np.argsort(~freqs, kind="stable")).astype(np.uint64)
    table.write(shard, counts.keys, [ranks * table.shards + shard + _FIRST_WORD, freqs])
    return _shard_result(freqs)


def _write_level_shard(
    table: ShardedHashTable,
    lower_exchange: Exchange | None,
    shard: int,
    counts: NgramCounts,
) -> pa.Table:
    """Write a shard and emit continuation counts and context statistics for the next lower order."""
    table.write(shard, counts.keys, counts.values)
    is_observed = counts.values[0] > 0
    *words, freqs = (
        column[is_observed] for column in (*counts.words, counts.values[0])
    )
    if lower_exchange is None:
        return _shard_result(freqs)
    zeros = np.zeros(len(freqs), np.uint8)
    suffix_columns = [*words[1:], zeros + 1, zeros, zeros, zeros, zeros]
    context_columns = [*words[:-1], zeros, freqs, freqs == 1, freqs == 2, freqs > 2]
    columns = [np.concatenate(parts) for parts in zip(suffix_columns, context_columns)]
    lower_counts = aggregate_ngrams(
        columns[: lower_exchange.order], columns[lower_exchange.order :]
    )
    return pa.concat_tables(
        [_shard_result(freqs), lower_exchange.send(lower_counts)],
        promote_options="default",
    )


def _shard_result(freqs: np.ndarray) -> pa.Table:
    stats = [
        int(freqs.sum()),
        len(freqs),
        *(int((freqs == k).sum()) for k in (1, 2, 3, 4)),
    ]
    null_block = {
        "address": pa.nulls(1, pa.int32()),
        "parcel": pa.nulls(1, pa.binary()),
    }
    return pa.table({**null_block, "figures": [stats]})


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", in_fold(7, 2).alias("held_out"), "text"
    )
    model = train_kneser_ney(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.vocabulary.total).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
