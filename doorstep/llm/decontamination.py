"""Detect benchmark contamination with an Aho-Corasick automaton over benchmark word n-grams.

Documents and benchmark text are normalised identically: A to Z are lowercased, and a word is a run
of ASCII letters, digits and non-ASCII characters. Each document is scanned once regardless of the
number of n-grams, without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.columns import named
from doorstep.llm.batches import map_text_batches
from doorstep.llm.corpus import read_documents, read_table, text_bytes, total_bytes
from doorstep.llm.words import WordBatch, to_code_point_offsets, merge_intervals
from doorstep.session import checkpoint_df

WINDOW_WORDS = 10

# An automaton uses about 400 bytes of worker memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 2**20

# The translation is byte-for-byte, so offsets in the translated text match the original.
_TRANSLATION = bytes(
    c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
).lower()

_HITS_TYPE = "array<struct<first_word:int,end_word:int,start:int,end:int>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hits {_HITS_TYPE}"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    item_id_col: str = "item_id",
    text_col: str = "text",
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find document spans that match a ``window``-word n-gram in the benchmark items' ``fields``.

    A shorter field forms a single n-gram; a null or wordless field forms none. Adds ``n_words``,
    ``n_hit``, the distinct ``item_ids`` as sorted strings, and ``hits``: half-open ranges of word
    indices and of code point offsets in the original text. Items with a null ID match but are not
    listed. Null or empty text has no words, and each row is evaluated independently.

    The benchmark's size is checked before broadcasting. If it exceeds ``automaton_text_bytes``, it
    is sharded and the documents are scanned once per shard, with the same result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    passage = F.explode(F.array(*map(text_bytes, fields))).alias("passage")
    passages = items.select(
        named(item_id_col).cast("string").alias("item"), passage
    ).distinct()
    num_shards = max(
        1, math.ceil(total_bytes(passages, "passage") / automaton_text_bytes)
    )
    prior_results = [F.array().cast("array<string>"), F.array().cast(_HITS_TYPE)]
    for shard in range(num_shards):
        shard_df = passages.filter(
            F.pmod(F.xxhash64("item", "passage"), F.lit(num_shards)) == shard
        )
        broadcast = docs.sparkSession.sparkContext.broadcast(
            tuple(map(tuple, shard_df.collect()))
        )
        scan = partial(_scan, broadcast, window)
        if shard:
            # Checkpoint between passes; within one stage, all automata would be in memory at once.
            docs = checkpoint_df(docs)
        docs = map_text_batches(
            docs, scan, _RESULT_SCHEMA, text_bytes(text_col), *prior_results
        )
        prior_results = [F.col("item_ids"), F.col("hits")]
    return docs


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    item_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with no benchmark matches, leaving their columns unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("row"), named(text_col).alias("text"))
    annotated_df = find_contamination(wrapped_df, items, fields, window, item_id_col)
    return annotated_df.filter(F.col("n_hit") == 0).select("row.*")


def _join_and_pad_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match; decode one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


@lru_cache(maxsize=1)
def _build_automaton(
    passages: tuple[tuple[str, bytes], ...], window: int
) -> ahocorasick.Automaton:
    """Build an automaton mapping each n-gram to its word count and the items that contain it."""
    items_by_ngram = defaultdict(set)
    for item_id, passage in passages:
        words = passage.translate(_TRANSLATION).split()
        for ngram in zip(
            *(words[offset:] for offset in range(min(window, len(words))))
        ):
            items_by_ngram[ngram].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in items_by_ngram.items():
        automaton.add_word(
            _join_and_pad_words(ngram), (len(ngram), frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan(
    passages: Broadcast,
    window: int,
    texts: list[bytes],
    item_ids: pa.Array,
    hits: pa.Array,
) -> tuple:
    """Scan texts and merge the matches with item IDs and hits from earlier benchmark shards."""
    automaton = _build_automaton(passages.value, window)
    n_words, item_ids, hits = [], item_ids.to_pylist(), hits.to_pylist()
    for row, text in enumerate(texts):
        words = text.translate(_TRANSLATION).split()
        n_words.append(len(words))
        normalised = _join_and_pad_words(words)
        if len(automaton) and (matches := list(automaton.iter(normalised))):
            end_offsets, payloads = zip(*matches)
            spaces = np.flatnonzero(
                np.frombuffer(normalised.encode("latin-1"), np.uint8) == 32
            )
            ends = np.searchsorted(spaces, end_offsets)
            hits[row] = _merge_hit_ranges(
                text, hits[row], ends - [size for size, _ in payloads], ends
            )
            item_ids[row] = sorted(
                set(item_ids[row]).union(*(ids for _, ids in set(payloads)))
            )
    n_hit = [
        sum(hit["end_word"] - hit["first_word"] for hit in doc_hits)
        for doc_hits in hits
    ]
    return n_words, n_hit, item_ids, hits


def _merge_hit_ranges(
    text: bytes, prior_hits: list[dict], starts: np.ndarray, ends: np.ndarray
) -> list[dict]:
    """Merge existing and new word ranges, adding their code point offsets in the original text."""
    prior_ranges = np.array(
        [(hit["first_word"], hit["end_word"]) for hit in prior_hits], int
    ).reshape(-1, 2)
    starts, ends = merge_intervals(*np.hstack([prior_ranges.T, [starts, ends]]))
    words = WordBatch([text.translate(_TRANSLATION)])
    byte_offsets = (
        np.array([words.starts[starts], words.ends[ends - 1]]) - words.offsets[0]
    )
    columns = np.vstack([starts, ends, to_code_point_offsets(text, byte_offsets)])
    names = ("first_word", "end_word", "start", "end")
    return [dict(zip(names, hit)) for hit in columns.T.tolist()]


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
