"""Test operators against brute-force results, with settings that force large-data code paths."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise, permutations, product

import pytest
from pyspark.sql import functions as F

from doorstep.functions.geo import cell_column, cell_key, cell_row
from doorstep.operators import cooccurrence, proximity
from doorstep.operators.asof import asof_join, nearest_join
from doorstep.operators.components import connected_components
from doorstep.operators.frames import (
    COPIES_PER_CHUNK,
    RowCountObserver,
    create_empty_df,
    replicate_rows,
)
from doorstep.operators.kmeans import cluster_per_group
from doorstep.operators.quantiles import summarize_percentiles
from doorstep.operators.sequences import with_neighbours, with_running_total
from tests.comparing import (
    assert_same_rows,
    assert_kmeans_converged,
    frame,
    collect_rows,
    parse_utc,
)

pytestmark = pytest.mark.usefixtures("awkward_session")


@pytest.fixture
def rng() -> random.Random:
    return random.Random(3)


def minute(offset: int):
    return parse_utc("1969-12-31 20:00") + timedelta(minutes=offset)


@pytest.fixture
def probes_and_marks(spark, rng):
    left_rows = [(rng.choice("aab"), minute(rng.randrange(900))) for _ in range(300)]
    left_rows += [("a", minute(500))] * 200 + [
        ("c", minute(5)),
        (None, minute(5)),
        ("a", None),
    ] * 9
    right_rows = [
        (key, minute(offset), offset)
        for key in "ab"
        for offset in rng.sample(range(60, 900, 6), 25)
    ]
    return (
        left_rows,
        right_rows,
        frame(spark, left_rows, "key string, at timestamp").repartition(5),
        frame(spark, right_rows, "key string, marked_at timestamp, value int"),
    )


@pytest.mark.parametrize("probes_per_lane", [10, 1_000_000])
def test_asof_join(probes_and_marks, probes_per_lane):
    left_rows, right_rows, left_df, right_df = probes_and_marks
    expected = []
    for key, ts in left_rows:
        candidates = [
            row[1:] for row in right_rows if ts and row[0] == key and row[1] <= ts
        ]
        expected.append((key, ts, *max(candidates, default=(None, None))))
    joined_df = asof_join(
        left_df, right_df, "key", "at", "marked_at", probes_per_lane=probes_per_lane
    )
    assert_same_rows(joined_df, expected)


def test_asof_join_distributes_skewed_duplicates_across_partitions(probes_and_marks):
    _, _, left_df, right_df = probes_and_marks
    joined_df = asof_join(
        left_df, right_df, "key", "at", "marked_at", probes_per_lane=10
    )
    rows = collect_rows(joined_df.select("key", "at", "value", F.spark_partition_id()))
    assert (
        len(
            {
                partition_id
                for key, ts, _, partition_id in rows
                if (key, ts) == ("a", minute(500))
            }
        )
        > 1
    )


def test_nearest_join(probes_and_marks):
    left_rows, right_rows, left_df, right_df = probes_and_marks
    expected = []
    for key, ts in left_rows:
        candidates = [
            (abs(row[1] - ts), *row[1:]) for row in right_rows if ts and row[0] == key
        ]
        matches = [
            candidate
            for candidate in candidates
            if candidate[0] <= timedelta(minutes=9)
        ]
        expected.append((key, ts, *min(matches, default=[None] * 3)[1:]))
    assert_same_rows(
        nearest_join(left_df, right_df, "key", "at", "marked_at", 540), expected
    )


def test_neighbours_are_found_across_any_time_gap(spark):
    timestamps = [minute(offset) for offset in (-(10**7), 0, 1, 59, 60, 61, 600, 10**7)]
    input_df = frame(
        spark, [("a", ts) for ts in timestamps], "key string, at timestamp"
    )
    result_df = with_neighbours(input_df, "key", "at", []).select(
        "previous.at", "at", "following.at"
    )
    assert_same_rows(
        result_df, zip([None, *timestamps], timestamps, [*timestamps[1:], None])
    )


def test_running_total_treats_null_as_a_key(spark, rng):
    rows = [
        (rng.choice(["a", "a", None]), position, rng.randrange(-5, 9))
        for position in range(200)
    ]
    expected = [
        (key, position, value, sum(v for k, _, v in rows[: position + 1] if k == key))
        for key, position, value in rows
    ]
    position = F.col("place")
    input_df = frame(spark, rows, "key string, place int, value int")
    totals_df = with_running_total(
        input_df, "key", [position], F.floor(position / 16), "value", "total"
    )
    assert_same_rows(totals_df, expected)


def test_percentiles_are_exact(spark, rng):
    groups = {
        "spread": [rng.gauss(0, 1e4) for _ in range(999)],
        "one bin": [1_000 + rng.random() for _ in range(200)],
        "ties": [rng.choice([0.0, 1.0, None]) for _ in range(100)],
        "only nulls": [None],
        None: [3.0],
    }
    expected = []
    for key, values in groups.items():
        non_null = sorted(value for value in values if value is not None)
        percentiles = [
            non_null[-(-len(non_null) * p // 100) - 1] if non_null else None
            for p in (1, 50, 100)
        ]
        expected.append((key, len(values), *percentiles))
    rows = [(key, value) for key, values in groups.items() for value in values]
    summary_df = summarize_percentiles(
        frame(spark, rows, "key string, value double"),
        ["key"],
        "value",
        {"low": 1, "median": 50, "top": 100},
        {"rows": F.lit(1)},
    )
    assert_same_rows(summary_df, expected)


@pytest.mark.parametrize("spread", [False, True])
def test_replicate_rows_across_chunks(spark, spread):
    counts = {"a": 1, "b": COPIES_PER_CHUNK, None: 2 * COPIES_PER_CHUNK + 1}
    replicated_df = replicate_rows(
        frame(spark, counts.items(), "key string, n bigint"), "n", spread
    )
    assert Counter(key for (key,) in collect_rows(replicated_df)) == counts


def test_row_count_observer_counts_branch_pruned_by_optimizer(spark):
    observer = RowCountObserver(spark.range(10), even=F.count_if(F.col("id") % 2 == 0))
    assert (
        observer.frame.join(create_empty_df(spark, "id bigint"), "id").collect() == []
    )
    assert (observer["rows"], observer["even"]) == (10, 5)


def test_connected_components_of_chain_star_and_isolated_node(spark, rng):
    nodes = [f"n{i}é" for i in rng.sample(range(10_000), 601)]
    chain = nodes[:400]
    star = nodes[400:600]
    isolated = nodes[600:]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        (isolated[0], isolated[0]),
    ]
    components_df = connected_components(
        frame(spark, edges, "a string, b string"), partitions=3
    )
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, isolated)
        for node in component
    ]
    assert_same_rows(components_df, expected)


@pytest.fixture
def grid(spark, rng):
    """Return random directed edges between adjacent cells around (0, 0), some with zero cost."""
    cells = list(product(range(-6, 6), repeat=2))
    edges = [
        (*cell, cell[0] + row_offset, cell[1] + col_offset, rng.randrange(9))
        for cell in cells
        for row_offset, col_offset in product((-1, 0, 1), repeat=2)
        if (row_offset or col_offset) and rng.random() < 0.35
    ]
    return edges, frame(spark, edges, "a int, b int, c int, d int, cost bigint").select(
        cell_key("a", "b").alias("source"), cell_key("c", "d").alias("target"), "cost"
    )


def compute_reference_shortest_paths(edges: list[tuple], origins: list[tuple]) -> dict:
    distances = dict.fromkeys(origins, 0)
    changed = True
    while changed:
        changed = False
        for src_row, src_col, dst_row, dst_col, cost in edges:
            if distances.get((src_row, src_col), math.inf) + cost < distances.get(
                (dst_row, dst_col), math.inf
            ):
                distances[dst_row, dst_col], changed = (
                    distances[src_row, src_col] + cost,
                    True,
                )
    return distances


def test_nearby_pairs_in_dense_area_are_distributed_across_partitions(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(proximity, "LANE_ROWS", 20)
    monkeypatch.setattr(proximity, "CROWD_SAMPLING", 2)
    timestamps = [
        minute(0) + timedelta(seconds=offset / 2)
        for offset in rng.sample(range(500), 300)
    ]
    points = [(rng.choice("aaaabcd"), ts, 1.0, 1.0) for ts in timestamps]
    points += [
        ("x", timestamps[0], 5.0, 5.0),
        ("y", timestamps[0] + timedelta(seconds=1), 5.0, 5.0),
    ]
    input_df = frame(
        spark, points, "key string, event_time timestamp, lat double, lon double"
    )
    actual = collect_rows(
        proximity.find_nearby_pairs(input_df, "key", 50, 60).select(
            "*", F.spark_partition_id()
        )
    )
    expected = [
        (*a, *b)
        for a, b in product(points, repeat=2)
        if a[0] != b[0]
        and a[2] == b[2]
        and timedelta(0) < b[1] - a[1] <= timedelta(seconds=60)
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < 0.6 * len(actual)


def test_nearby_pairs_skips_same_key_comparisons(spark):
    """A pairwise comparison of these points would take hours."""
    points_df = spark.range(400_000).selectExpr(
        "concat('C', sign(id + 1)) AS key",
        "timestamp_micros(id) AS event_time",
        "1D lat",
        "1D lon",
    )
    assert proximity.find_nearby_pairs(points_df, "key", 50, 60).count() == 0


@pytest.mark.parametrize("summary_cells", [2, 50_000])
def test_kmeans_converges_even_from_coarse_summary(spark, rng, summary_cells):
    centroids = [(1.0, 1.0), (1.0, 1.1), (1.1, 1.0), (1.1, 1.1)]
    rows = [
        ("town", *(rng.gauss(c, 0.002) for c in rng.choice(centroids)))
        for _ in range(200)
    ]
    rows += [("pair", 5.0, 5.0)] * 30 + [
        ("pair", 5.0, 5.000001),
        ("single", -90.0, 180.0),
    ]
    input_df = frame(spark, rows, "site string, lat double, lon double")
    clustered_rows = collect_rows(
        cluster_per_group(input_df, "site", "lat", "lon", 4, 1e-4, summary_cells)
    )
    assert_same_rows([row[:3] for row in clustered_rows], rows)
    assert_kmeans_converged(clustered_rows)


@pytest.mark.parametrize("path_length", [2, 16])
def test_top_cooccurrences_match_brute_force(spark, rng, monkeypatch, path_length):
    monkeypatch.setattr(cooccurrence, "PATH_LENGTH", path_length)
    monkeypatch.setattr(cooccurrence, "MEMBERS_PER_LANE", 16)
    baskets = [
        rng.sample(range(150), size)
        for size in [140, 90, 90, 60, 30, 9, *[1, 2, 5] * 9]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranks, expected = Counter(), []
    for member, partner in sorted(
        pair_counts, key=lambda pair: (-pair_counts[pair], pair)
    ):
        ranks[member] += 1
        if ranks[member] <= 3:
            expected.append(
                (member, partner, pair_counts[member, partner], ranks[member])
            )
    rows = [
        (basket_id, member)
        for basket_id, basket in enumerate(baskets)
        for member in basket
    ]
    memberships_df = frame(spark, rows, "basket bigint, member bigint")
    assert_same_rows(
        cooccurrence.find_top_cooccurrences(memberships_df, 3, large_basket=4), expected
    )


def test_large_basket_generates_bounded_candidate_pairs_per_member(spark):
    memberships_df = spark.range(20_000).select(
        F.lit(1).alias("basket"), F.col("id").alias("member")
    )
    assert (
        cooccurrence.count_candidate_pairs(memberships_df, 10).count()
        == 11 * 20_000 - 11
    )
