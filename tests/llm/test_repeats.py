"""Tests for substring deduplication against a brute-force n-gram count."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from doorstep.llm import repeats
from doorstep.llm.repeats import remove_duplicate_substrings, substring_dedup
from tests.comparing import assert_same_rows, frame, collect_rows
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    add_extra_columns,
)


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        w[i : i + window] for w in tokenized for i in range(len(w) - window + 1)
    )
    result = []
    for (doc_id, _), words in zip(rows, tokenized):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[words[i : i + window]] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + window)}
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result.append((doc_id, len(words), len(removed), kept_text))
    return result


def assert_matches_brute_force(result_df, rows: list[tuple], window: int) -> None:
    actual = collect_rows(
        result_df.select("doc_id", "n_words", "n_removed", "kept_text")
    )
    normalised = [(*row[:3], b" ".join(row[3].encode().split())) for row in actual]
    assert_same_rows(normalised, brute_force_dedup(rows, window))


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = brute_force_dedup(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 35
    )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    expected_hashed = [(*row[:3], sha256(row[3]).hexdigest()) for row in expected]
    assert_same_rows(substring_dedup(spark, sample_dir), expected_hashed)


def test_requires_full_window_match_and_preserves_whitespace(spark):
    texts = ["one\ttwo  a b\nc three\nfour", "a  b c", "x a b y A B C", "z a b c "]
    result_df = remove_duplicate_substrings(
        documents(spark, list(enumerate(texts, 1))), window=3
    )
    assert sorted(collect_rows(result_df.select("doc_id", "kept_text", "removed"))) == [
        (1, "one\ttwo  three\nfour", [{"start": 2, "end": 5}]),
        (2, "", [{"start": 0, "end": 3}]),
        (3, "x a b y A B C", []),
        (4, "z ", [{"start": 1, "end": 4}]),
    ]


@pytest.mark.parametrize("window, vocabulary", [(1, 900), (5, 4), (10, 2)])
def test_handles_graphs_with_branches_and_cycles(awkward_session, window, vocabulary):
    rows = [(seed, generate_text(seed, seed * 2, vocabulary)) for seed in range(30)]
    rows += [
        (100, "loop " * (window + 1)),
        (101, "solo " * window),
        (102, "p q r " * window),
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(awkward_session, rows), window),
        rows,
        window,
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    passage = generate_text(1, 55)
    rows = make_edge_case_rows() + [
        (n, f"{generate_text(n, 20)} {passage} {generate_text(-n, 9)}")
        for n in range(2, 60)
    ]
    extra_columns = ("digest", "spans", "copies", "start")
    result_df = remove_duplicate_substrings(
        add_extra_columns(
            documents(spark, rows), *extra_columns, "N_WORDS", "kept_text"
        )
    )
    assert_matches_brute_force(result_df, rows, 35)
    assert_extra_columns_preserved(result_df, *extra_columns)


def test_span_verification_rejects_hash_collisions(spark):
    """The third text simulates an edge hash collision with the other two."""
    texts = [(1, b"1", b"a b c"), (2, b"2", b"a\nb  c"), (3, b"3", b"a b d")]
    candidates_df = frame(spark, texts, "text_id long, digest binary, text binary")
    full_span = F.array(F.struct(F.lit(0).alias("start"), F.lit(3).alias("end")))
    paths_df = spark.range(1, 4).select(
        F.col("id").alias("text_id"), full_span.alias("paths")
    )
    spans_df = repeats._verify_duplicate_spans(
        paths_df, candidates_df.withColumn("copies", F.lit(1))
    )
    assert_same_rows(spans_df.select("digest"), [(b"1",), (b"2",)])


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
