"""Test the quality classifier's features and held-out accuracy."""

from __future__ import annotations

import zlib
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from doorstep.llm.additive_model import fit_additive_model
from doorstep.llm.quality import (
    FEATURES,
    extract_features,
    quality_scores,
    train_quality_classifier,
)
from tests.comparing import assert_same_rows, frame, collect_rows
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    add_extra_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_without_label_leakage(spark, sample_dir, folder):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    result = quality_scores(spark, sample_dir).collect()
    assert len(result) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    held_out_preds = {row.doc_id: row.predicted for row in result if row.held_out}
    for label in (0, 1):
        assert (
            fmean(
                held_out_preds[doc_id] == label
                for doc_id in held_out_preds
                if labels.get(doc_id) == label
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_preds else label)
        for doc_id, label in labels.items()
    ]
    frame(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    Path(folder, "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(quality_scores(spark, folder), map(tuple, result))


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(0).uniform(size=(3_000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)
    accuracies = []
    for num_pairs in (0, 1):
        model = fit_additive_model(features[:2_000], labels[:2_000], pairs=num_pairs)
        accuracies.append(
            fmean((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:])
        )
    assert accuracies[0] < 0.6 and accuracies[1] > 0.93
    assert model.terms[-1].features == (1, 3)


def test_features_match_hand_computed_values():
    empty_features, features = extract_features([b"", b"a b c.\na b c.\nXY 12"])
    assert not empty_features.any()
    expected = {
        "capital_share": 2 / 19,
        "digit_share": 2 / 19,
        "repeated_word_share": 3 / 8,
        "top_word_share": 1 / 8,
        "repeated_phrase_share": 1 / 8,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_handles_edge_case_rows_and_column_name_collisions(awkward_session):
    # Simulate spam by repeating one word.
    rows = [
        (n, generate_text(n, 30 + n) if n % 2 else "BUY!! " * (30 + n))
        for n in range(80)
    ] + make_edge_case_rows()
    label_rows = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (None, 1),
        (900, 0),
        (901, None),
        (902, 7),
    ]
    docs_df = add_extra_columns(
        documents(awkward_session, rows), "id", "label", "quality", "score"
    )
    labels_df = frame(awkward_session, label_rows, LABELS_SCHEMA)
    classifier = train_quality_classifier(docs_df, labels_df, training_rows=60)
    scored_rows = collect_rows(
        classifier.score(docs_df).select("doc_id", "text", "score")
    )
    assert_same_rows([row[:2] for row in scored_rows], rows)
    assert len({score for _, text, score in scored_rows if not text}) == 1
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, _, score in scored_rows
        if doc_id in range(80)
    )
    filtered_df = classifier.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in scored_rows if row[2] >= 0.3],
    )
    assert_extra_columns_preserved(filtered_df, "score")


def test_handles_empty_inputs(spark):
    classifier = train_quality_classifier(
        documents(spark, []), frame(spark, [], LABELS_SCHEMA)
    )
    assert classifier.score(documents(spark, [])).collect() == []
    assert classifier.score(documents(spark, [(1, "any text")])).first().score == 0.5
