"""Test benchmark decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from doorstep.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_same_rows, frame
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    add_extra_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_overlap(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def test_overlap_matches_brute_force_on_sample_data(spark, sample_dir):
    overlaps = brute_force_overlap(
        read_table_rows(sample_dir, "documents", "doc_id", "text"),
        read_table_rows(sample_dir, "benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)


def test_question_and_answer_hit_offsets_index_original_text(spark):
    # Synthetic benchmark item.
    items = [(1, "Who sells crêpes here?", "Old Zoë")]
    benchmark_df = frame(spark, items, "item_id long, question string, answer string")
    text = "😀 Ünder… WHO -- sells\ncrêpes, here?! Bold Zoë; no, 'old_Zoë'."
    docs_df = documents(spark, [(1, text)])
    row = find_contamination(
        docs_df, benchmark_df, ["question", "answer"], window=3
    ).first()
    passages = [text[hit.start : hit.end] for hit in row.hits]
    assert passages == ["WHO -- sells\ncrêpes, here", "old_Zoë"]
    assert (row.n_words, row.n_hit, row.item_ids) == (11, 6, ["1"])


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 200])
def test_handles_edge_case_rows_and_column_name_collisions(
    awkward_session, automaton_text_bytes
):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 200, 2)) for n in range(9)),
        (20, "echo " * 500),
    ]
    items = [(n, generate_text(50 + n, 4 + n, 2)) for n in range(12)]
    items += [
        (100, items[3][1]),
        (4, "ECHO " * 11),
        (None, "lowest"),
        (30, None),
        (31, "?!"),
    ]
    docs_df = add_extra_columns(
        documents(awkward_session, rows), "row", "item", "hits", "N_HIT"
    )
    benchmark_df = add_extra_columns(
        frame(awkward_session, items * 2, ITEMS_SCHEMA), "passage"
    )
    result_df = find_contamination(
        docs_df, benchmark_df, automaton_text_bytes=automaton_text_bytes
    )
    expected = brute_force_overlap(rows, items)
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_same_rows(
        clean_df.select("doc_id"), [row[:1] for row in expected if not row[2]]
    )
    assert_extra_columns_preserved(clean_df, "row", "item", "hits", "N_HIT")


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), frame(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), frame(spark, [], ITEMS_SCHEMA)
    )
    assert_same_rows(result_df, [(1, "a b", 2, 0, [], [])])
