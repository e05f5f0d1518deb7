"""Span-level language identification.

A word is a run of letters in a single script. The script restricts the candidate languages, which
are scored by a naive Bayes model over character n-grams. Viterbi decoding then labels the words,
with a penalty for each language switch so that an isolated word does not start a new span.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.columns import named, map_literal_values
from doorstep.llm.batches import CHUNK_BYTES, map_text_batches, split_into_chunks
from doorstep.llm.corpus import in_fold, read_documents, text_bytes
from doorstep.llm.viterbi import viterbi
from doorstep.llm.words import RollingHash, distinct, mix64, ranges, find_run_starts

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 400
NGRAM_SIZES = (1, 2, 3, 4)
BUCKET_BITS = 17
SMOOTHING = 0.1

# A language is a candidate for a script if more than this fraction of its training words use it.
MIN_SCRIPT_SHARE = 0.01

# In log-likelihood units. Per-word evidence is capped, but a script mismatch outweighs any switch.
SWITCH_PENALTY = 10.0
MAX_WORD_EVIDENCE = 6.0
WRONG_SCRIPT_PENALTY = 100.0

# Unicode ranges of the major scripts. All other letters are grouped into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x36F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ID 0 is reserved for non-word characters and ID 1 for letters outside SCRIPT_RANGES.
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_NUM_BUCKETS = 2**BUCKET_BITS
_RESULT_SCHEMA = (
    "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables from code point to letter flag, script ID and lowercase code point."""
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.char.isalpha(lower.view("U1"))
    is_word_char = is_letter.copy()
    is_word_char[:0x2000] |= np.array(
        [unicodedata.category(chr(c))[0] == "M" for c in range(0x2000)]
    )
    scripts = is_word_char.astype(np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            scripts[first : last + 1] *= script_id
    uppercase = np.flatnonzero(np.char.isupper(lower.view("U1")))
    lower[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return is_letter, scripts, lower


class _ScriptWords:
    """Texts split into single-script words. ``spellings`` maps each to its distinct-word index."""

    def __init__(self, texts: list[bytes]):
        is_letter, script_table, self._lower = _build_character_tables()
        decoded = [text.decode() for text in texts]
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in decoded)])
        self._characters = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
        )
        scripts = script_table.take(self._characters)
        run_starts = find_run_starts(scripts)
        word_runs = np.flatnonzero(scripts[run_starts])
        starts = run_starts[word_runs]
        ends = run_starts[word_runs + 1]
        has_letter = is_letter[self._characters[starts]]
        for i in np.flatnonzero(~has_letter):
            has_letter[i] = is_letter[self._characters[starts[i] : ends[i]]].any()
        self.starts = starts[has_letter]
        self.ends = ends[has_letter]
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))
        hashes = RollingHash(self._characters).of(self.starts, self.ends)
        self._examples, self.spellings = distinct(hashes)
        self.scripts = scripts[self.starts[self._examples]]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the distinct-word index and hash bucket of every n-gram.

        Words are padded with a space on each side to mark their boundaries.
        """
        lengths = (self.ends - self.starts)[self._examples] + 2
        ends = np.cumsum(lengths)
        letters = self._lower[
            self._characters[ranges(self.starts[self._examples] - 1, lengths)]
        ]
        letters[ends - lengths] = letters[ends - 1] = ord(" ")
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        hasher = RollingHash(letters)
        for size in NGRAM_SIZES:
            hashes = hasher.windows(size)
            within_word = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[size - 1 :]
            )
            yield word_ids[within_word], (
                mix64(hashes[within_word]) >> 64 - BUCKET_BITS
            ).view(np.int64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model, holding each language's n-gram bucket log-likelihoods and its scripts."""

    languages: list[str]
    likelihoods: np.ndarray
    written_in: np.ndarray

    def identify(
        self,
        docs: DataFrame,
        text: str = "text",
        switch_penalty: float = SWITCH_PENALTY,
    ) -> DataFrame:
        """Add the dominant language ``lang_pred``, its ``score`` and single-language ``spans``.

        Span offsets are in code points. The dominant language is the one with the most letters,
        with ties broken by name. ``score`` is its fraction of all letters, with each span weighted
        by the probability of its label. Text that is null or has no letters gets ``und``, a score
        of 0 and no spans, as does all text if the model has no languages. Each row is classified
        independently, using its full text.
        """
        # Broadcast size is about 0.5 MB per language, for at most MAX_LANGUAGES languages.
        model = docs.sparkSession.sparkContext.broadcast(self)
        return map_text_batches(
            docs,
            lambda texts: model.value._label(texts, switch_penalty),
            _RESULT_SCHEMA,
            text_bytes(text),
            chunk_bytes=CHUNK_BYTES // (2 + len(self.languages) // 16),
        )

    def _label(self, texts: list[bytes], switch_penalty: float) -> tuple:
        spans = [[] for _ in texts]
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), spans
        words = _ScriptWords(texts)
        scores = self._word_scores(words).take(words.spellings, axis=1)
        labels = viterbi(
            scores, words.counts, (np.eye(len(scores)) - 1) * switch_penalty
        )

        text_ids = np.repeat(np.arange(len(texts)), words.counts)
        first_words = find_run_starts(text_ids * len(scores) + labels)
        last_words = first_words + np.diff(first_words, append=len(labels)) - 1
        text_ids = text_ids[first_words]
        labels = labels[first_words]
        span_bounds = (
            np.array([words.starts[first_words], words.ends[last_words]])
            - words.offsets[text_ids]
        )
        for text_id, start, end, label in zip(text_ids, *span_bounds.tolist(), labels):
            spans[text_id].append((start, end, self.languages[label]))

        span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=np.float64)
        confidence = np.exp(
            span_scores[labels, np.arange(len(first_words))]
            - np.logaddexp.reduce(span_scores)
        )
        letters_per_span = np.add.reduceat(words.ends - words.starts, first_words)
        letter_counts, weighted_counts = np.zeros((2, len(texts), len(scores)))
        np.add.at(letter_counts, (text_ids, labels), letters_per_span)
        np.add.at(weighted_counts, (text_ids, labels), letters_per_span * confidence)
        dominant = letter_counts.argmax(axis=1)
        shares = weighted_counts[np.arange(len(texts)), dominant] / np.maximum(
            letter_counts.sum(axis=1), 1
        )
        predictions = [
            self.languages[label] if text_spans else UNDETERMINED
            for label, text_spans in zip(dominant, spans)
        ]
        return predictions, shares.clip(0, 1), spans

    def _word_scores(self, words: _ScriptWords) -> np.ndarray:
        """Score each language for each distinct word, relative to that word's best candidate."""
        scores = np.zeros((len(self.languages), len(words.scripts)), np.float32)
        is_candidate = self.written_in[:, words.scripts]
        for word_ids, buckets in words.ngrams():
            for language in np.flatnonzero(is_candidate.any(axis=1)):
                weights = self.likelihoods[language].take(buckets)
                scores[language] += np.bincount(word_ids, weights, len(words.scripts))
        best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
        relative_scores = np.maximum(
            (scores - best_scores) / len(NGRAM_SIZES), -MAX_WORD_EVIDENCE
        )
        # Skip the penalty if no language uses the word's script, as the word carries no signal.
        mismatch_scores = np.float32(-WRONG_SCRIPT_PENALTY) * is_candidate.any(axis=0)
        return np.where(is_candidate, relative_scores, mismatch_scores)


def train_language_identifier(
    docs: DataFrame,
    label: str = "lang",
    text: str = "text",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageIdentifier:
    """Train on the full text of about ``sample_per_language`` rows per non-null label.

    Languages with fewer rows use all of them. Texts are deduplicated within each language.
    """
    labelled = docs.select(named(label).cast("string"), text_bytes(text)).toDF(
        "lang", "text"
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    row_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has over {MAX_LANGUAGES} values; are they really languages?"
        )
    counts = np.zeros((len(row_counts), _NUM_SCRIPTS + _NUM_BUCKETS), np.float32)
    if row_counts:
        is_sampled = (
            F.pmod(F.xxhash64("text"), map_literal_values("lang", row_counts))
            < sample_per_language
        )
        label_index = map_literal_values(
            "lang", {name: i for i, name in enumerate(row_counts)}
        )
        sample = (
            labelled.filter(is_sampled)
            .select(label_index.alias("language"), "text")
            .distinct()
        )
        partial_counts = sample.mapInArrow(
            _count_features, "language long, feature long, seen double"
        )
        totals = (
            partial_counts.groupBy("language", "feature").agg(F.sum("seen")).toArrow()
        )
        language_ids, feature_ids, feature_counts = (
            column.to_numpy() for column in totals.columns
        )
        counts[language_ids, feature_ids] = feature_counts
    script_counts = counts[:, :_NUM_SCRIPTS]
    ngram_counts = counts[:, _NUM_SCRIPTS:] + SMOOTHING
    uses_script = script_counts > MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    log_likelihoods = np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True))
    return LanguageIdentifier(list(row_counts), log_likelihoods, uses_script)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each language's feature counts: words per script, followed by n-grams per bucket."""
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            texts = batch["text"].filter(languages == language)
            counts = np.zeros(_NUM_SCRIPTS + _NUM_BUCKETS)
            for indices in split_into_chunks(texts, CHUNK_BYTES // 2):
                words = _ScriptWords(texts.take(indices).to_pylist())
                word_freqs = np.bincount(words.spellings)
                counts[:_NUM_SCRIPTS] += np.bincount(
                    words.scripts, word_freqs, _NUM_SCRIPTS
                )
                for word_ids, buckets in words.ngrams():
                    counts[_NUM_SCRIPTS:] += np.bincount(
                        buckets, word_freqs[word_ids], _NUM_BUCKETS
                    )
            feature_ids = np.flatnonzero(counts)
            columns = [
                np.full(len(feature_ids), language),
                feature_ids,
                counts[feature_ids],
            ]
            yield pa.record_batch(columns, ["language", "feature", "seen"])


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's dominant language with a model trained on two of three folds."""
    docs = read_documents(spark, data_dir)
    docs = docs.select("doc_id", in_fold(3, 1).alias("held_out"), "text", "lang")
    identifier = train_language_identifier(docs.filter(~F.col("held_out")))
    return identifier.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )
