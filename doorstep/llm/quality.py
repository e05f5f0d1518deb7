"""Text quality classification using an additive model over document-level features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.columns import named
from doorstep.llm.additive_model import AdditiveModel, fit_additive_model
from doorstep.llm.batches import map_text_batches
from doorstep.llm.corpus import in_fold, read_documents, read_table, text_bytes
from doorstep.llm.words import RollingHash, WordBatch, mix64, ranges, find_run_starts

THRESHOLD = 0.3
TRAINING_ROWS = 20_000

_BYTE_CLASSES = {
    "letter_share": [*string.ascii_letters.encode(), *range(128, 256)],
    "capital_share": [*string.ascii_uppercase.encode()],
    "digit_share": [*string.digits.encode()],
    "punctuation_share": [*b".,;:?'\"()-"],
    "symbol_share": [*b"!#$%&*+/<=>@[\\]^_`{|}~"],
    "control_share": [*range(9), *range(14, 32), 127],
}

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "log_words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def extract_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All features of an empty text are zero."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    freqs = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    features = {
        name: freqs[:, members].sum(axis=1) for name, members in _BYTE_CLASSES.items()
    }
    features["byte_entropy"] = -(freqs * np.log2(freqs + (freqs == 0))).sum(axis=1)

    words = WordBatch(texts)
    lengths = words.ends - words.starts
    divisor = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[words.bounds]) / divisor

    positions = ranges(words.bounds[:-1], np.maximum(words.counts - 2, 0))
    trigram_hashes = mix64(RollingHash(words.hashes).windows(3)[positions])
    repeated_words, max_repeats = _count_repetitions(
        words.hashes, words.owners, len(texts)
    )
    repeated_trigrams, _ = _count_repetitions(
        trigram_hashes, words.owners[positions], len(texts)
    )
    line_counts, repeated_lines, punctuated_lines = np.array(
        [_compute_line_stats(text) for text in texts]
    ).T
    line_counts = np.maximum(line_counts, 1)
    features |= {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(mean_per_text(lengths)),
        "short_word_share": mean_per_text(lengths <= 2),
        "long_word_share": mean_per_text(lengths >= 20),
        "repeated_word_share": repeated_words / divisor,
        "top_word_share": max_repeats / divisor,
        "repeated_phrase_share": repeated_trigrams / divisor,
        "log_words_per_line": np.log1p(words.counts / line_counts),
        "repeated_line_share": repeated_lines / line_counts,
        "finished_line_share": punctuated_lines / line_counts,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _count_repetitions(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, ...]:
    """Return each text's total and maximum per-item repeat counts, excluding first occurrences."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    run_starts = find_run_starts(keys)
    text_indices = keys[run_starts] >> 40
    repeat_counts = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_indices, repeat_counts)
    return np.bincount(text_indices, repeat_counts, num_texts), max_repeats


def _compute_line_stats(text: bytes) -> tuple[int, int, int]:
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line[-1] in b'.!?"' for line in lines),
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality. The terms of ``model`` refer to ``FEATURES`` by index."""

    model: AdditiveModel

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add a column with the probability that each text is high quality.

        Null text is treated as empty. The score depends only on the text, so identical texts get
        identical scores.
        """
        return map_text_batches(
            docs,
            lambda texts: [self.model.probabilities(extract_features(texts))],
            f"`{output_col}` double",
            text_bytes(text_col),
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        temp_col = "score" + "_" * max(map(len, docs.columns))
        return (
            self.score(docs, text_col, temp_col)
            .filter(F.col(temp_col) >= threshold)
            .drop(temp_col)
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> QualityClassifier:
    """Train on a hash-based sample of at most ``training_rows`` documents labelled 0 or 1.

    Other labels and null ids are ignored, rows are deduplicated, and a document with both labels
    counts towards both classes. With no training examples, every text scores 0.5.
    """
    label_df = labels.select(
        named(id_col).alias("id"), named(label_col).try_cast("int").alias("label")
    )
    label_df = label_df.filter(
        F.col("label").isin(0, 1) & F.col("id").isNotNull()
    ).distinct()
    sampled_labels = label_df.orderBy(F.xxhash64("id"), "id", "label").limit(
        training_rows
    )
    texts = docs.select(named(id_col).alias("id"), text_bytes(text_col).alias("text"))
    schema = ", ".join(f"{name} double" for name in FEATURES)
    examples = texts.join(F.broadcast(sampled_labels), "id")
    feature_df = map_text_batches(
        examples, lambda batch: extract_features(batch).T, schema, F.col("text")
    )
    sample = feature_df.drop("text").distinct()
    table = sample.orderBy(F.xxhash64(*sample.columns)).limit(training_rows).toArrow()
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return QualityClassifier(fit_additive_model(features, table["label"].to_numpy()))


def train_corpus_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on a corpus, holding out one fifth of its labels."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    return train_quality_classifier(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the threshold."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "text"
    )
    scored = train_corpus_classifier(spark, data_dir).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted)
