"""Tests for corpus queries against their DuckDB reference SQL."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doorstep.llm.decontamination import benchmark_overlap
from doorstep.llm.repeats import substring_dedup
from doorstep.llm.sql import BENCHMARK_OVERLAP_SQL, SUBSTRING_DEDUP_SQL
from tests.comparing import assert_matches_sql
from tests.llm.samples import make_edge_case_rows, generate_text

SQL_BY_QUERY = {
    substring_dedup: SUBSTRING_DEDUP_SQL,
    benchmark_overlap: BENCHMARK_OVERLAP_SQL,
}

pytestmark = pytest.mark.parametrize("query", SQL_BY_QUERY)


def test_matches_sql_on_sample_documents(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, SQL_BY_QUERY[query])


def test_matches_sql_on_edge_cases_and_window_boundaries(
    awkward_session, folder, query
):
    texts = [text for _, text in make_edge_case_rows()] + ["again " * 36, "once " * 35]
    for seed, length in enumerate([9, 10, 34, 35, 36]):
        texts += [
            f"before {generate_text(seed, length)}",
            f"{generate_text(seed, length)}\tafter",
        ]
    items = [
        generate_text(0, 12),
        generate_text(1, 12),
        generate_text(1, 10).upper(),
        "Ünïcode, STAYS",
        "?",
        None,
    ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {"item_id": range(8, 8 + len(items)), "text": items},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    assert_matches_sql(query(awkward_session, folder), folder, SQL_BY_QUERY[query])
