"""Tests for SimHash clustering against brute-force pairwise fingerprint comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from doorstep.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    build_similarity_edges,
    group_near_duplicates,
    simhash_groups,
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


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    bits = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_near_duplicate_pairs(nodes: set[int]) -> list[tuple[int, int]]:
    return [
        (a, b) for a, b in combinations(nodes, 2) if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    nodes = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(nodes, find_near_duplicate_pairs(nodes))
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = brute_force_clusters(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert len({row[2] for row in expected}) < len(expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]
    assert_same_rows(simhash_groups(spark, sample_dir), expected_hex)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    masks = build_covering_masks(radius)
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(not mask & sum(bits) for mask in masks)
    assert min(mask.bit_count() for mask in masks) >= 32


def test_preserves_connectivity_with_skewed_buckets_and_long_chains(awkward_session):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    chain_node = rng.getrandbits(64)
    fingerprints = [centre ^ rng.getrandbits(17) << 47 for _ in range(250)]
    for step in range(60):
        chain_node ^= sum(
            1 << bit for bit in rng.sample(range(64), 3 if step % 25 else 4)
        )
        fingerprints.append(chain_node)
    nodes = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = frame(
        awkward_session, [(node,) for node in nodes], "fingerprint long"
    )
    edges = collect_rows(build_similarity_edges(fingerprints_df, block_rows=1))
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_duplicate_pairs(nodes)
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    base_text = generate_text(1, 3_000)
    extended_text = f"{base_text} {generate_text(2, 30)}"
    assert (
        1
        <= (
            compute_reference_fingerprint(base_text)
            ^ compute_reference_fingerprint(extended_text)
        ).bit_count()
        <= 3
    )
    rows = [
        *make_edge_case_rows(),
        (5, base_text),
        (4, extended_text),
        (None, base_text),
        (7, "Two WORDS"),
        (8, "É"),
    ]
    rows += [(6, "two\nwords"), (9, "é"), (10, "a b c d")]
    extra_columns = ("row", "row_key", "fingerprint", "component", "_place")
    docs_df = add_extra_columns(documents(spark, rows), *extra_columns)
    expected = brute_force_clusters(rows)
    actual = collect_rows(
        group_near_duplicates(docs_df).select("doc_id", "fingerprint", "component_id")
    )
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual],
        expected,
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = [4, 6, 8, 9, 10, 900, 903, 904, 905, None, 907, 908, 908, -(2**63)]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduplicated_df, *extra_columns)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_shuffles_document_text_once(awkward_session, sample_dir, capsys):
    drop_near_duplicates(
        awkward_session.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan parquet [doc_id")[0]
    assert plan_above_scan.count("Exchange") == 1
