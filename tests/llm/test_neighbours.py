"""Test nearest-neighbour search against brute-force pairwise scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest

from doorstep.llm.neighbours import (
    DimensionScan,
    build_index,
    compute_pruning_thresholds,
    nearest_neighbours,
)
from tests.comparing import assert_same_rows, frame, collect_rows
from tests.llm.samples import read_table_rows, add_extra_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows: list[tuple], k: int = 20) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    result = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1)
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        for rank, idx in enumerate(top_k, 1):
            result.append(
                (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            )
    return result


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_ranking_recall_and_scores_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    actual = sorted(collect_rows(nearest_neighbours(spark, sample_dir)))
    expected = brute_force_neighbours(rows)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert recall(actual, expected) >= 0.93
    vectors = dict(rows)
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_sharded_search_handles_varying_norms_and_duplicate_vectors(awkward_session):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1_500, 48)) * rng.lognormal(0, 0.5, size=(1_500, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = frame(awkward_session, rows, VECTORS_SCHEMA)
    index = build_index(vectors_df, task_values=48 * 200)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert max(size for _, size in index.rows.groupBy("shard").count().collect()) < 260
    expected = brute_force_neighbours(rows)
    assert_same_rows(index.search(queries_df, exact=True), expected)
    assert (
        index.recall(queries_df)
        == recall(collect_rows(index.search(queries_df)), expected)
        >= 0.93
    )


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [9.0, 9.0])
    ]
    rows += [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (1, [-4.0]),
    ]
    vectors_df = add_extra_columns(
        frame(spark, rows, VECTORS_SCHEMA), "id", "vector", "score", "rank", "shard"
    )
    result_df = build_index(vectors_df).search(vectors_df.filter("vec_id % 20 = 0"))
    assert_same_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -4.0)])


def test_handles_empty_inputs(spark):
    empty_df = frame(spark, [], VECTORS_SCHEMA)
    single_row_df = frame(spark, [(0, [1.0, 2.0])], VECTORS_SCHEMA)
    assert build_index(empty_df).search(single_row_df).collect() == []
    assert build_index(single_row_df).search(empty_df).collect() == []


def test_pruning_error_rate_matches_significance_level():
    squares = np.random.default_rng(0).normal(size=(50_000, 96)) ** 2
    distance_fractions = squares.cumsum(axis=1)[:, [31, 63]] / squares.sum(
        axis=1, keepdims=True
    )
    thresholds = compute_pruning_thresholds(np.array([32, 64, 96]), 0.01)
    assert (distance_fractions > thresholds[:2]).mean(axis=0) == pytest.approx(
        [0.01, 0.01], abs=0.002
    )


def test_prunes_candidate_after_first_block():
    """Both candidates are within the distance limit, but the second's distance is all in dimension 0."""
    candidates = np.array([np.full(96, 96**-0.5), np.eye(96)[0]])
    for significance, expected in [(0.001, [0]), (0, [0, 1])]:
        scan = DimensionScan(96, significance)
        blocks = scan.column_blocks(np.zeros((1, 96))), scan.column_blocks(candidates)
        assert scan.survivors(*blocks, np.array([1.1]))[1].tolist() == expected
