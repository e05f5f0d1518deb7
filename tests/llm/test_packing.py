"""Test sequence packing by reconstructing documents from the packed sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorstep.llm.packing import (
    TIERS,
    TOKENIZER_FILE,
    assemble_sequences,
    balance_steps,
    pack_documents,
    pack_pool,
    sequence_packing,
)
from doorstep.llm.tokenizing import Encoder
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    add_extra_columns,
)


def tokenizer_path(tokenizer_file: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)


def encode(
    texts: list[str | None], tokenizer_file: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    caching_encoder = Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))
    assert caching_encoder._word_by_word
    return caching_encoder


def sequence_lengths(pieces: list) -> dict[int, int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
        assert lengths[piece.sequence_id] <= piece.tier
    return lengths


def test_packs_all_sample_tokens_with_low_padding(spark, sample_dir):
    doc_ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected = dict(zip(doc_ids, encode(texts)))
    pieces = sequence_packing(spark, sample_dir).collect()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        packed_counts[piece.doc_id] += piece.length
        piece_tokens = np.array(
            token_ids[piece.start : packed_counts[piece.doc_id]], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(piece_tokens.tobytes())
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    lengths = sequence_lengths(pieces).values()
    assert sum(2_048 - n for n in lengths if n not in TIERS) < 0.01 * sum(lengths)
    assert len({piece.tier for piece in pieces}) > 1


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip(awkward_session, name):
    rows = [
        *make_edge_case_rows(),
        (1, "é ́e ΟΔΟΣ <|endoftext|> it 's 12 3"),
        (2, generate_text(2, 300)),
    ]
    docs_df = add_extra_columns(
        documents(awkward_session, rows), "id", "ids", "start", "sequence_id"
    )
    packed_df = pack_documents(
        docs_df, tokenizer_path(name), tiers=(16, 64, 512), pool_tokens=1
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sequence_lengths(pieces) == {
        seq_id: len(ids) // 4 for seq_id, ids in sequences.items()
    }
    actual = Counter()
    for piece in pieces:
        ids = np.frombuffer(
            sequences[piece.sequence_id], "<u4", piece.length, 4 * piece.offset
        )
        actual.update(
            (piece.doc_id, *token) for token in enumerate(ids.tolist(), piece.start)
        )
    encoded = zip(rows, encode([text for _, text in rows], name))
    assert actual == Counter(
        (row[0], *token) for row, ids in encoded for token in enumerate(ids)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*" \n.,'sJaÉΣ×|1\u030c\x85", "<|ENDOFTEXT|>", "<|endoftext|>"])
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, parts):
    text = "".join(parts)
    assert encoder.encode(pa.array([text])) == encoder._encode([text])


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_fills_long_window_from_shorter_tier_without_splitting():
    windows = pack_pool([13, 3, 8, 4], tiers=(4, 8, 16))
    actual = [
        (window.tier, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert actual == [(16, [13, 3]), (8, [8]), (4, [4])]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 200)), st.sets(st.integers(1, 64), min_size=1, max_size=4)
)
def test_packs_each_token_once_and_fills_all_but_last_window(lengths, tiers):
    windows = pack_pool(lengths, sorted(tiers))
    pieces = [piece for window in windows for piece in window.pieces]
    actual = sorted(
        (p.document, p.start + offset) for p in pieces for offset in range(p.length)
    )
    assert actual == [
        (doc_idx, pos)
        for doc_idx, length in enumerate(lengths)
        for pos in range(length)
    ]
    assert all(window.gap == 0 for window in windows[:-1])
    assert all(window.gap >= 0 for window in windows) and all(
        piece.length for piece in pieces
    )


def test_steps_have_single_tier_and_balanced_attention_cost():
    rng = random.Random(0)
    windows = pack_pool(
        [int(rng.lognormvariate(6, 1)) + 1 for _ in range(5_000)], TIERS
    )
    steps = balance_steps(windows, 32_768)
    assert sum(map(len, steps)) == len(windows)
    assert all(len({w.tier for w in step}) == 1 for step in steps)
    assert all(sum(w.tier for w in step) <= 32_768 for step in steps)
    costs = [
        sum(w.attention_cost for w in step) for step in steps if step[0].tier == 2_048
    ]
    assert max(costs) < 1.1 * min(costs)
