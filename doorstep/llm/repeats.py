"""Exact substring deduplication using a compacted De Bruijn graph.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a
text is a walk along these edges. The algorithm has four steps:

1. Group windows that share a minimizer into runs. A window can only repeat if its minimizer does,
   so runs with a unique minimizer, which make up most of a corpus, are left out of the graph.
2. Count the edges of the remaining runs. Identical texts are processed once, weighted by count.
3. Join the repeated edges back to the walks and compact them into non-branching paths. Every walk
   that enters such a path follows it to its end, so all walks agree on the path boundaries.
4. Look up each path by its word offsets in the source text. To rule out edge hash collisions, it
   only counts as a duplicate if the same words also occur at another location.

Counts are pre-aggregated before each shuffle and lookup joins can be split across tasks, so a
passage may occur in any number of documents. A task only holds the windows of individual texts.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.llm.batches import map_text_batches, flat_map_text_batches
from doorstep.llm.corpus import read_documents, materialise, text_bytes
from doorstep.llm.words import RollingHash, WordBatch, merge_intervals, ranges
from doorstep.operators.frames import lookup_join

WINDOW_WORDS = 35

_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string, removed array<struct<start:int,end:int>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (original whitespace preserved) and ``removed``
    (half-open ranges of word indices). Words are compared exactly; whitespace is ignored.
    All occurrences are removed, including those within one document and those in duplicate rows.
    Null text is treated as empty, and text shorter than the window is unchanged. Ids are not used,
    so they may be null or duplicated. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        _digest(text_col).alias("digest"), text_bytes(text_col).alias("text")
    )
    candidates = _find_candidates(texts, window)
    spans = _verify_duplicate_spans(
        _find_repeated_paths(candidates, window), candidates
    )

    # Suffix the lookup columns so that their names cannot collide with the input columns.
    digest_col, spans_col = (
        f"{name}{'_' * max(map(len, docs.columns))}" for name in spans.columns
    )
    joined = docs.join(
        spans.toDF(digest_col, spans_col),
        _digest(text_col) == F.col(digest_col),
        "left",
    )
    return map_text_batches(
        joined, _remove_spans, _RESULT_SCHEMA, text_bytes(text_col), F.col(spans_col)
    ).drop(digest_col, spans_col)


def _digest(text_col: str) -> Column:
    return F.substring(F.unhex(F.sha2(text_bytes(text_col), 256)), 1, 16)


def _find_candidates(texts: DataFrame, window: int) -> DataFrame:
    """Return distinct texts that may contain duplicates, with ``copies`` and ``runs`` to check."""
    find_runs = partial(_find_minimizer_runs, window=window)
    runs = flat_map_text_batches(
        texts, find_runs, "start int, end int, minimizer long", ["text"], ["digest"]
    )
    runs = materialise(runs, "minimizers")
    shared_minimizers = runs.groupBy("minimizer").count().filter(F.col("count") > 1)
    runs_by_text = (
        lookup_join(runs, shared_minimizers, ["minimizer"], "left_semi")
        .groupBy("digest")
        .agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    )
    candidates = (
        texts.groupBy("digest")
        .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
        .join(materialise(runs_by_text, "runs"), "digest")
    )
    return materialise(
        candidates.withColumn("text_id", F.monotonically_increasing_id()), "suspects"
    )


def _find_repeated_paths(candidates: DataFrame, window: int) -> DataFrame:
    """Return the word ranges of the non-branching ``paths`` of repeated edges per ``text_id``."""
    edges = flat_map_text_batches(
        candidates,
        partial(_build_edges, window=window),
        "position int, edge long, next_word long",
        ["text", "runs"],
        ["text_id", "copies"],
    )
    is_branching = F.min("next_word") != F.max("next_word")
    repeated_edges = (
        edges.groupBy("edge")
        .agg(F.sum("copies").alias("weight"), is_branching.alias("forks"))
        .filter(F.col("weight") > 1)
    )
    walks = lookup_join(
        edges.select("text_id", "position", "edge"), repeated_edges, ["edge"], "inner"
    )

    # A non-branching edge passes its full weight to the next edge. If their weights are equal, no
    # other walk joins or starts at the node between them, so both belong to the same path.
    text_window = Window.partitionBy("text_id").orderBy("position")
    position = F.col("position")
    outgoing_weight = F.when(~F.col("forks"), F.col("weight"))
    joins_previous = F.lag(position).over(text_window).eqNullSafe(position - 1)
    joins_previous &= (
        F.lag(outgoing_weight).over(text_window).eqNullSafe(F.col("weight"))
    )
    joins_next = F.lead(position).over(text_window).eqNullSafe(position + 1)
    joins_next &= F.lead("weight").over(text_window).eqNullSafe(outgoing_weight)
    last_edge = F.when(F.col("is_last"), position).otherwise(
        F.lead(position).over(text_window)
    )
    paths = (
        walks.withColumns({"is_first": ~joins_previous, "is_last": ~joins_next})
        .filter(F.col("is_first") | F.col("is_last"))
        .withColumn(
            "path", F.struct(position.alias("start"), (last_edge + window).alias("end"))
        )
        .filter("is_first")
    )
    return materialise(
        paths.groupBy("text_id").agg(F.collect_list("path").alias("paths")), "paths"
    )


def _verify_duplicate_spans(paths: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return, per text ``digest``, the ``spans`` whose exact words also occur as another path."""
    hashed_paths = flat_map_text_batches(
        candidates.join(paths, "text_id"),
        _hash_paths,
        "start int, end int, words binary",
        ["text", "paths"],
        ["digest", "copies"],
    )
    hashed_paths = materialise(hashed_paths, "spelled-paths")
    duplicates = (
        hashed_paths.groupBy("words")
        .agg(F.sum("copies").alias("seen"))
        .filter(F.col("seen") > 1)
    )
    spans = (
        lookup_join(hashed_paths, duplicates, ["words"], "left_semi")
        .groupBy("digest")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return materialise(spans, "repeated-spans")


def _find_minimizer_runs(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Return the runs of windows sharing one occurrence of a minimizer (smallest n-gram hash)."""
    words = WordBatch(texts)
    ngram_size = max(1, window // 3)
    ngram_hashes = RollingHash(words.hashes).windows(ngram_size)
    rolling_min = ngram_hashes
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step

    positions = ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    minimizers = rolling_min[positions]
    leaves_window = ngram_hashes[positions] == minimizers
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (
        (np.diff(positions) > 1)
        | (minimizers[1:] != minimizers[:-1])
        | leaves_window[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    text_indices = words.owners[positions[run_starts]]
    starts = positions[run_starts] - words.bounds[text_indices]
    ends = starts + np.diff(run_starts, append=len(positions))
    return text_indices, starts, ends, minimizers[run_starts].view(np.int64)


def _build_edges(
    texts: list[bytes], runs: pa.ListArray, window: int
) -> tuple[np.ndarray, ...]:
    """Return an edge per window in ``runs``, with the next word's hash (0 at the end of a text)."""
    words = WordBatch(texts)
    _, starts, ends = _locate_spans(runs, words)
    positions = ranges(starts, ends - starts)
    text_indices = words.owners[positions]
    edges = RollingHash(words.hashes).of(positions, positions + window)
    has_next_word = positions + window < words.bounds[text_indices + 1]
    next_words = words.hashes.take(positions + window, mode="clip") * has_next_word
    return (
        text_indices,
        positions - words.bounds[text_indices],
        edges.view(np.int64),
        next_words.view(np.int64),
    )


def _hash_paths(texts: list[bytes], paths: pa.ListArray) -> tuple:
    """Compute a cryptographic digest of the words covered by each path."""
    words = WordBatch([b" ".join(text.split()) for text in texts])
    text_indices, starts, ends = _locate_spans(paths, words)
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    digests = [
        sha256(words.data[start:end]).digest()[:16] for start, end in byte_ranges
    ]
    return (
        text_indices,
        starts - words.bounds[text_indices],
        ends - words.bounds[text_indices],
        digests,
    )


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> tuple:
    """Remove the words in ``spans``, along with their trailing whitespace."""
    words = WordBatch(texts)
    starts, ends = merge_intervals(*_locate_spans(spans, words)[1:])
    text_indices = words.owners[starts]
    kept_parts = [[] for _ in texts]
    removed_spans = [[] for _ in texts]
    cursors = words.offsets[:-1].tolist()
    text_ends = (words.offsets[1:] - 1).tolist()
    for text_index, start, end in zip(
        text_indices.tolist(), starts.tolist(), ends.tolist()
    ):
        first_word, end_word = words.bounds[text_index : text_index + 2].tolist()
        kept_parts[text_index].append(
            words.data[cursors[text_index] : words.starts[start]]
        )
        removed_spans[text_index].append((start - first_word, end - first_word))
        cursors[text_index] = (
            words.starts[end] if end < end_word else text_ends[text_index]
        )
    tails = (words.data[start:end] for start, end in zip(cursors, text_ends))
    kept_texts = [b"".join([*parts, tail]) for parts, tail in zip(kept_parts, tails)]
    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    return words.counts, n_removed, kept_texts, removed_spans


def _locate_spans(
    spans: pa.ListArray, words: WordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and end word offsets within the batch."""
    text_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        words.bounds[text_indices] + field.to_numpy()
        for field in spans.flatten().flatten()
    )
    return text_indices, starts, ends


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining words."""
    cleaned = remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    kept_words = F.trim(F.regexp_replace("kept_text", r"[\x09-\x0D]\s*| \s+", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )
