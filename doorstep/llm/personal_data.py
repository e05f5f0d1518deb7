"""Detect and mask personal data (PII).

Patterns match entities with a fixed format. A conditional random field (CRF) over word shapes adds
entities that can only be recognised from context, such as names, secrets and local phone numbers.
Its only lexical features are a short list of context keywords, so it cannot memorise names.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.columns import named
from doorstep.llm.batches import map_text_batches
from doorstep.llm.corpus import read_documents, text_bytes
from doorstep.llm.crf import Crf, Sequences, fit_crf
from doorstep.llm.personal_examples import generate_examples
from doorstep.llm.personal_patterns import find_pattern_spans
from doorstep.llm.words import (
    WordBatch,
    to_code_point_offsets,
    distinct,
    hash_slices,
    find_run_starts,
)

PATTERN_ENTITY_TYPES = ("email", "ip", "card", "phone")
TRAINING_ROWS = 5_000

# Words that often appear in or near personal data, lowercased and without outer punctuation.
CONTEXT_KEYWORDS = """
    mr mrs ms dr prof herr frau mme señor señora name patient signed written sincerely
    address lives street road avenue lane email at dot com org call phone tel fax mobile host
    ssn passport iban token api_key secret key bearer password passwd version isbn commit sha
""".encode().split()

_OUTER_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()[]{}<>#$%&*"))
_MAX_OUTER_PUNCTUATION = 6
_WORD_SHAPE_TABLE = bytes.maketrans(
    f"{string.digits}{string.ascii_uppercase}{string.ascii_lowercase}".encode()
    + bytes(range(128, 256)),
    b"d" * 10 + b"X" * 26 + b"x" * (26 + 128),
)
_RESULT_SCHEMA = "spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"

Span = tuple[str, int, int, bool]


class _TokenBatch:
    """A batch of texts as sequences of token types. A token's core excludes outer punctuation.

    A key-value pair such as ``password=value`` is one token, whose key is matched against the
    context keywords.
    """

    def __init__(self, texts: list[bytes]):
        self.words = words = WordBatch(texts)
        raw_bytes = np.frombuffer(words.data, np.uint8)
        self._core_starts, self._core_ends = starts, ends = (
            words.starts.copy(),
            words.ends.copy(),
        )
        for bounds, edge_offset, step in ((starts, 0, 1), (ends, -1, -1)):
            to_trim = np.flatnonzero(
                _OUTER_PUNCTUATION.take(raw_bytes[bounds + edge_offset])
            )
            for _ in range(_MAX_OUTER_PUNCTUATION):
                to_trim = to_trim[ends[to_trim] - starts[to_trim] > 1]
                bounds[to_trim] += step
                to_trim = to_trim[
                    _OUTER_PUNCTUATION[raw_bytes[bounds[to_trim] + edge_offset]]
                ]

        equals_offsets = np.flatnonzero(raw_bytes == ord("="))
        key_ends = ends.copy()
        kv_tokens = np.searchsorted(words.ends, equals_offsets, "right")
        np.minimum.at(
            key_ends, kv_tokens, np.maximum(equals_offsets, starts[kv_tokens] + 1)
        )
        key_hashes = hash_slices(words.data.lower(), starts, key_ends)
        keyword_ids = pd.Index(WordBatch(CONTEXT_KEYWORDS).hashes).get_indexer(
            key_hashes
        )
        shapes = words.data.translate(_WORD_SHAPE_TABLE)
        unique_idx, type_ids = distinct(
            hash_slices(shapes, words.starts, words.ends).view(int) + keyword_ids
        )
        type_columns = (
            column[unique_idx].tolist()
            for column in (words.starts, words.ends, keyword_ids)
        )
        features = [
            _extract_features(shapes[start:end], keyword_id)
            for start, end, keyword_id in zip(*type_columns)
        ]
        self.sequences = Sequences(type_ids, words.counts, features)

    def extent(self, first: int, last: int) -> tuple[int, int]:
        """Return the byte range from the core of token ``first`` through that of token ``last``.

        A directly preceding opening parenthesis is included if it is closed within the range.
        """
        data = self.words.data
        start = self._core_starts[first]
        end = self._core_ends[last]
        has_unmatched_paren = data.count(b")", start, end) > data.count(
            b"(", start, end
        )
        return start - (has_unmatched_paren and data[start - 1] == ord("(")), end


@lru_cache(maxsize=8_192)
def _extract_features(shape: bytes, keyword_id: int) -> tuple[str, ...]:
    """Build CRF features from a token's shape (``Xxxx,`` for "Anna,") and its keyword, if any."""
    full_shape = shape.decode()
    core = full_shape.strip(".,;!?\"'#$%&*") or full_shape
    short_shape = re.sub(r"(.)\1+", r"\1", core)
    return (
        "word",
        f"shape {core if len(core) <= 16 else 'long'}",
        f"outline {short_shape if len(short_shape) <= 8 else 'mixed'}",
        f"classes {sorted(set(short_shape))}",
        f"length {len(core).bit_length()} digits {'d' in core} letters {'x' in core.lower()}",
        f"digits {min(core.count('d'), 24)}",
        f"first {full_shape[0]}",
        f"last {full_shape[-1]}",
        *(
            [
                f"cue {CONTEXT_KEYWORDS[keyword_id]}",
                f"cue {CONTEXT_KEYWORDS[keyword_id]} as {full_shape}",
            ]
            if keyword_id >= 0
            else ["no cue"]
        ),
    )


@dataclass(frozen=True)
class PersonalDataTagger:
    """Tags PII. ``model`` label 0 marks non-PII tokens; the others map to ``kinds`` in order."""

    kinds: tuple[str, ...]
    model: Crf

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``spans`` of ``kind``, ``start`` and ``end`` (code points), sorted by kind and start.

        ``by_pattern`` flags pattern matches, which are always kept and may overlap across kinds.
        Model predictions are added only if they overlap no pattern match. Null or empty text has
        no spans, and each row is tagged independently, using its full text.
        """
        return map_text_batches(
            docs, lambda texts: [self._spans(texts)], _RESULT_SCHEMA, text_bytes(text)
        )

    def mask(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each detected span in the text with ``[KIND]``, keeping all rows and columns.

        Overlapping spans are merged and use the first span's placeholder. Null text stays null.
        """

        def mask_batch(texts: list[bytes]) -> list[list[str]]:
            return [
                [
                    _mask_spans(t.decode(), spans)
                    for t, spans in zip(texts, self._spans(texts))
                ]
            ]

        temp_col = "masked" + "_" * max(map(len, docs.columns))
        masked_df = map_text_batches(
            docs, mask_batch, f"{temp_col} string", text_bytes(text)
        )
        return masked_df.withColumn(
            text, F.when(named(text).isNotNull(), F.col(temp_col))
        ).drop(temp_col)

    def _spans(self, texts: list[bytes]) -> list[list[Span]]:
        spans_per_text = []
        for text, predictions in zip(texts, self._tagged(texts)):
            spans = [(*span, True) for span in find_pattern_spans(text.decode())]
            if predictions:
                pattern_ranges = sorted((start, end) for _, start, end, _ in spans)
                max_ends = [0, *accumulate((end for _, end in pattern_ranges), max)]
                kinds, *byte_ranges = zip(*predictions)
                for kind, start, end in zip(
                    kinds, *to_code_point_offsets(text, np.array(byte_ranges))
                ):
                    if max_ends[bisect_left(pattern_ranges, (end,))] <= start:
                        spans.append((kind, int(start), int(end), False))
                spans.sort(key=lambda span: (self.kinds.index(span[0]), span[1]))
            spans_per_text.append(spans)
        return spans_per_text

    def _tagged(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return, per text, the kind and byte range of each token run with the same PII label."""
        tokens = _TokenBatch(texts)
        labels = self.model.decode(tokens.sequences)
        words = tokens.words
        first_tokens = find_run_starts(words.owners * (len(self.kinds) + 1) + labels)
        last_tokens = first_tokens + np.diff(first_tokens, append=len(labels)) - 1
        is_pii = labels[first_tokens] > 0
        predictions = [[] for _ in texts]
        for first, last in zip(first_tokens[is_pii], last_tokens[is_pii]):
            offset = words.offsets[words.owners[first]]
            byte_range = np.array(tokens.extent(first, last)) - offset
            predictions[words.owners[first]].append(
                (self.kinds[labels[first] - 1], *byte_range)
            )
        return predictions


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def train_tagger(
    examples: DataFrame, training_rows: int = TRAINING_ROWS
) -> PersonalDataTagger:
    """Train a tagger on at most ``training_rows`` short texts, sampled by hash.

    ``examples`` has ``text`` and ``spans`` of ``kind``, ``start`` and ``end`` in code points. Null
    spans and spans with a null field are ignored. With no examples, only the patterns detect PII.
    """
    sample = examples.select(text_bytes("text").alias("text"), "spans")
    rows = (
        sample.orderBy(F.xxhash64("text", "spans"))
        .limit(training_rows)
        .toArrow()
        .to_pylist()
    )
    tokens = _TokenBatch([row["text"] for row in rows])
    words = tokens.words
    kinds = list(PATTERN_ENTITY_TYPES)
    labels = np.zeros(len(words.starts), np.int64)
    for row, offset, first, end in zip(
        rows, words.offsets, words.bounds, words.bounds[1:]
    ):
        byte_ranges = (
            np.array([words.starts[first:end], words.ends[first:end]]) - offset
        )
        starts, ends = to_code_point_offsets(row["text"], byte_ranges)
        for span in filter(None, row["spans"] or []):
            if None not in (span["kind"], span["start"], span["end"]):
                if span["kind"] not in kinds:
                    kinds.append(span["kind"])
                overlaps_span = (starts < span["end"]) & (ends > span["start"])
                labels[first:end][overlaps_span] = kinds.index(span["kind"]) + 1
    return PersonalDataTagger(
        tuple(kinds), fit_crf(tokens.sequences, labels, len(kinds) + 1)
    )


def train_default_tagger(spark: SparkSession) -> PersonalDataTagger:
    """Train a tagger on the built-in synthetic examples."""
    return train_tagger(generate_examples(spark))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, counts and a digest of pattern matches, and all spans as a string."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    tagged_df = train_default_tagger(spark).find(docs)
    return tagged_df.select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_ENTITY_TYPES],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
