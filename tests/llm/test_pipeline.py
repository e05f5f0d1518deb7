"""Test each corpus pipeline stage on documents with injected data quality issues."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from doorstep.llm.corpus import materialise
from tests.comparing import frame
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    read_table_rows,
    add_extra_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def compute_pipeline_outputs(spark, df, data_dir: str) -> dict:
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = df = materialise(stage(spark, df, data_dir), name)
    return outputs


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    high_quality_ids = [
        doc_id
        for doc_id, quality in read_table_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if quality
    ]
    lines = [
        line
        for doc_id in high_quality_ids
        for line in texts[doc_id].split("\n")[:1]
        if 100 < len(line) < 400
    ]
    lines = sorted({line for line in lines if not any(map(str.isdigit, line))})
    random.Random(0).shuffle(lines)
    clean_texts = ["\n".join(lines[start : start + 6]) for start in range(0, 24, 6)]
    benchmark_text = read_table_rows(sample_dir, "benchmark", "text")[0][0]
    # The spam text and email address are synthetic.
    input_texts = {
        1: clean_texts[0],
        2: "BUY!! NOW!! " * 100,
        3: clean_texts[0].replace("\n", " \n"),
        4: f"{clean_texts[1]}\n{benchmark_text}",
        5: f"{clean_texts[2]} zq@mail.example.com",
        6: clean_texts[3],
    }
    rows = [
        (doc_id, text, "en", "site", len(text)) for doc_id, text in input_texts.items()
    ]
    outputs = compute_pipeline_outputs(
        spark, frame(spark, rows, DOCUMENTS_SCHEMA), sample_dir
    )
    ids_by_stage = {
        name: {row.doc_id for row in df.collect()} for name, df in outputs.items()
    }
    assert list(ids_by_stage.values()) == [
        {1, 3, 4, 5, 6},
        {1, 4, 5, 6},
        {1, 5, 6},
        {1, 5, 6},
        {1, 5, 6},
    ]
    masked_row = (5, f"{clean_texts[2]} [EMAIL]", "en", "site", len(clean_texts[2]) + 8)
    assert sorted(map(tuple, outputs["personal_data"].collect())) == [
        rows[0],
        masked_row,
        rows[5],
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage
):
    rows = [(*row, None, None, None) for row in make_edge_case_rows()]
    rows += read_table_rows(
        sample_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )[:9]
    extra_columns = ("score", "row", "fingerprint", "n_hit", "spans", "ids")
    docs_df = add_extra_columns(frame(spark, rows, DOCUMENTS_SCHEMA), *extra_columns)
    result_df = materialise(stage(spark, docs_df, sample_dir), name)
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_extra_columns_preserved(result_df, *extra_columns)
    assert stage(spark, frame(spark, [], DOCUMENTS_SCHEMA), sample_dir).collect() == []


def test_removes_low_quality_and_duplicate_documents_from_sample_data(
    spark, sample_dir
):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    low_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if not quality
    }
    pieces = corpus_pipeline.run_pipeline(spark, sample_dir).collect()
    output_ids = {piece.doc_id for piece in pieces}
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > 0.6 * len(texts)
    )
    assert len(output_ids & low_quality_ids) <= 0.05 * len(low_quality_ids)
    assert sum(p.length for p in pieces) == sum(
        p.doc_tokens for p in pieces if p.start == 0
    )
