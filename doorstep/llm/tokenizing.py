"""Text tokenization using a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
MAX_CACHE_BYTES = 40 * 2**20
WORDS_PER_CALL = 64

_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_PROBE_TEXT = " It's\ttwo  Words,\r\n3 4 . . naïve, McDONALD.\x0bend.\x0c'll "


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit token ids, without special tokens.

    A probe text detects whether the tokenizer drops whitespace, ignores case and splits off
    punctuation. If so, token ids are cached per word. Most words in a corpus recur, so this is
    several times faster and produces the same ids.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, so the tokenizer must not start a thread on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.record_batch([[], []], schema=_CACHE_SCHEMA)
        self._bar = next(iter(array("I", self._encode(["|"])[0])), None)
        words = " ".join(
            _normalize_words(pa.array(_PROBE_TEXT.split())).to_pylist()
        ).split()
        self._word_by_word = self._encode([_PROBE_TEXT]) == [
            b"".join(self._encode_words(words))
        ]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        if not self._word_by_word:
            return self._encode(texts.to_pylist())
        return _encode_by_word(
            texts, lambda words: _encode_by_word(_normalize_words(words), self._recall)
        ).to_pylist()

    def _recall(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of distinct words from the cache, encoding any misses.

        Frequent words appear early, so a full cache stops growing instead of evicting entries.
        """
        word_indices = pc.index_in(self._known["word"], words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses.slice(i, WORDS_PER_CALL)
            for i in range(0, len(misses), WORDS_PER_CALL)
        )
        ids = [
            ids for batch in batches for ids in self._encode_words(batch.to_pylist())
        ]
        cache = pa.concat_batches(
            [self._known, pa.record_batch([misses, ids], schema=_CACHE_SCHEMA)]
        )
        if cache.nbytes <= MAX_CACHE_BYTES:
            self._known = cache
        return cache["ids"].take(cache_indices)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words as one pipe-delimited text, which is cheaper than encoding them separately.

        Falls back to separate encoding if a word contains the delimiter.
        """
        ids = array("I", self._encode([" | ".join(words)])[0])
        separators = [i for i, token_id in enumerate(ids) if token_id == self._bar]
        if len(separators) != len(words) - 1:
            return self._encode(words)
        return [
            ids[sep + 1 : end].tobytes()
            for sep, end in pairwise([-1, *separators, len(ids)])
        ]

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _encode_by_word(
    texts: pa.StringArray, encode: Callable[[pa.StringArray], pa.Array]
) -> pa.BinaryArray:
    """Encode each distinct word once with ``encode``, then concatenate the token ids per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")


def _normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Lowercase ASCII-letter words and split a lone trailing comma or period off Latin words."""
    stems = pc.ascii_rtrim(words, ".,")
    words = pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(words), words)
    has_single_punct = pc.equal(
        pc.subtract(pc.binary_length(words), pc.binary_length(stems)), 1
    )
    parts = pc.utf8_slice_codeunits(words, 0, -1), pc.utf8_slice_codeunits(words, -1)
    separated = pc.binary_join_element_wise(*parts, " ")
    is_latin = pc.match_substring_regex(stems, "^[A-Za-zÀ-ÖØ-öø-ž]+$")
    return pc.if_else(pc.and_(has_single_punct, is_latin), separated, words)


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the encoder for a tokenizer file's contents, cached on each worker across tasks."""
    return Encoder(tokenizer_json)
