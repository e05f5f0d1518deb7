"""Test language identification on held-out documents and synthetic mixed-language texts."""

from __future__ import annotations

import random
import zlib
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from doorstep.llm.language import language_id, train_language_identifier
from tests.comparing import assert_same_rows, frame, collect_rows
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
    add_extra_columns,
)

# Syllables for the synthetic test languages.
SYLLABLES = {
    "aa": "ka ki ku mo na ne ri to".split(),
    "bb": "sch werd lich pf ung zü eß".split(),
    "cc": "да не ко ми ра ст".split(),
    "dd": "कि ता बे नु मो".split(),
}


def generate_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_language_text(lang, 50, seed))
        for lang in SYLLABLES
        for seed in range(1, 30)
    ]
    rows += [(None, "unlabelled"), ("aa", None), ("aa", ""), ("bb", "123"), rows[0]]
    train_df = add_extra_columns(
        frame(spark, rows, "lang string, text string"), "language", "count"
    )
    return train_language_identifier(train_df, sample_per_language=15)


def detect_language_spans(spark, identifier, text: str) -> list[tuple[str, str]]:
    spans = identifier.identify(documents(spark, [(1, text)])).first().spans
    return [(span.lang, text[span.start : span.end]) for span in spans]


def test_classifies_held_out_documents_without_label_leakage(spark, sample_dir, folder):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    result = language_id(spark, sample_dir).collect()
    assert len(result) == len(labels) and all(0 <= row.score <= 1 for row in result)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in result if row.held_out)
        > 0.97
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in result if row.held_out])
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(f"{folder}/documents.parquet")
    assert_same_rows(language_id(spark, folder), map(tuple, result))


def test_splits_mixed_text_at_language_boundaries(spark, identifier):
    segments = [
        (lang, generate_language_text(lang, 12))
        for lang in ("bb", "aa", "dd", "cc", "aa")
    ]
    assert (
        detect_language_spans(
            spark, identifier, "😀 " + ", 42 ".join(text for _, text in segments)
        )
        == segments
    )


def test_single_foreign_word_starts_span_only_in_different_known_script(
    spark, identifier
):
    context = generate_language_text("aa", 10)
    assert (
        len(
            detect_language_spans(
                spark,
                identifier,
                f"{context} {generate_language_text('bb', 1)} {context}",
            )
        )
        == 1
    )
    assert detect_language_spans(spark, identifier, f"{context}ДАНЕ{context}")[1] == (
        "cc",
        "ДАНЕ",
    )
    assert (
        len(
            detect_language_spans(
                spark, identifier, f"{context} άγνωστη γραφή {context}"
            )
        )
        == 1
    )


def test_handles_edge_case_rows_and_column_name_collisions(awkward_session, identifier):
    long_mixed_text = (
        generate_language_text("aa", 3_000) + " " + generate_language_text("bb", 9_000)
    )
    rows = [
        *make_edge_case_rows(),
        (1, "12 + ½ ́ ?"),
        (2, long_mixed_text),
        (3, "漢字"),
    ]
    docs_df = add_extra_columns(
        documents(awkward_session, rows), "lang", "score", "SPANS"
    )
    result_df = identifier.identify(docs_df)
    actual = collect_rows(result_df.select("doc_id", "text", "lang_pred", "score"))
    assert_same_rows([row[:2] for row in actual], rows)
    for _, text, lang, score in actual:
        assert (
            (lang == "und") == (score == 0) == (not any(map(str.isalpha, text or "")))
        )
    assert {row[0]: row[2] for row in actual if row[0] in (2, 3)} == {2: "bb", 3: "aa"}
    assert_extra_columns_preserved(result_df, "lang")
    assert detect_language_spans(awkward_session, identifier, "") == []


def test_handles_empty_input(spark, identifier):
    assert identifier.identify(documents(spark, [])).collect() == []
    untrained = train_language_identifier(frame(spark, [], "lang string, text string"))
    assert (
        untrained.identify(documents(spark, [(1, "words")])).first().lang_pred == "und"
    )
