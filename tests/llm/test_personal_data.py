"""Test PII detection and masking against reference regexes and held-out examples.

All names, addresses, numbers and credentials in this module are synthetic.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.personal_data import (
    PATTERN_ENTITY_TYPES,
    train_default_tagger,
    personal_data_spans,
    train_tagger,
)
from doorstep.llm.personal_examples import generate_examples
from doorstep.llm.personal_patterns import find_pattern_spans
from tests.comparing import assert_same_rows, frame
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
    add_extra_columns,
)

EXAMPLES_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        if kind == "card":
            luhn_terms = [
                digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
            ]
            return (
                13 <= len(digits) <= 19
                and sum(d - 9 * (d > 9) for d in luhn_terms) % 10 == 0
            )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def format_spans(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_default_tagger(spark)


@settings(deadline=None, database=None, max_examples=2_000)
@given(
    st.lists(
        st.sampled_from([*"@.-+ _(é٣0a", "b.c", "@d.e", "1.2", "256", "4111", "1111"])
    )
)
def test_optimised_patterns_match_reference(parts):
    assert find_pattern_spans("".join(parts * 2)) == find_reference_spans(
        "".join(parts * 2)
    )


def test_scans_long_character_runs_in_linear_time():
    text = "7" * 300_000 + "@ " + "a" * 300_000 + "@b " + "9" * 9_000 + ".1.1.1"
    assert find_pattern_spans(text) == []


def test_detects_only_pattern_matches_and_secrets_in_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        pattern_spans = find_reference_spans(text)
        counts = [
            sum(span[0] == kind for span in pattern_spans)
            for kind in PATTERN_ENTITY_TYPES
        ]
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer('"([0-9a-f]{40})"', text)
        ]
        digest = sha256(format_spans(pattern_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, format_spans(pattern_spans + secret_spans))
        )
    assert any("secret" in row[-1] for row in expected)
    assert_same_rows(personal_data_spans(spark, sample_dir), expected)


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    examples_df = generate_examples(spark, 1_000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = list(enumerate(tagger.find(examples_df).collect()))
    expected = {(idx, *span) for idx, row in rows for span in row.truth}
    predicted = {
        (idx, *span[:3])
        for idx, row in rows
        for span in row.spans
        if not span.by_pattern
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_masks_pii_in_handwritten_examples(spark, tagger):
    cases = {
        "Ünder 😀 review by Dr. Zoë Quill, who left.": "Ünder 😀 review by Dr. [NAME], who left.",
        "Please call (555) 010-7788 after nine.": "Please call [PHONE] after nine.",
        "The parcel went to 12 Larch Street today.": "The parcel went to [ADDRESS] today.",
        "Mail zq@10.0.0.1 or pay by 4111 1111 1111 1111.": "Mail [EMAIL] or pay by [CARD].",
        "The Red Barn opened on 2019-04-02 with 1,200 chairs. Its key hangs by the door.": None,
    }
    masked = dict(tagger.mask(documents(spark, list(enumerate(cases)))).collect())
    assert masked == {doc_id: cases[text] or text for doc_id, text in enumerate(cases)}


def test_masks_credentials_but_preserves_list_markers_and_code(spark, tagger):
    # These credentials are fake.
    cases = {
        "Log in with password=0a1b2c3d4e5f6a7b8c and wait.": "Log in with [SECRET] and wait.",
        "export API_KEY=q7Zk2Lm9Xw4Rt8Vb1Nc6Hd3J": "export [SECRET]",
        "The job ran as QQQQ7MADE2UP4TEST5ID last night.": "The job ran as [SECRET] last night.",
        "It has two steps: (1) read sections 2 and 3 above, and (b) sign.": None,
        "Then call total = sorted(rows, key=len) with width=80 and x.__len__() = 3": None,
        "= == =a b= (=)": None,
        "A copy is at https://example.org/terms/TERMS-2.0 for everyone.": None,
    }
    masked = dict(tagger.mask(documents(spark, list(enumerate(cases)))).collect())
    assert masked == {doc_id: cases[text] or text for doc_id, text in enumerate(cases)}


def test_handles_edge_case_rows_and_column_name_collisions(awkward_session, tagger):
    long_prefix = "plain words " * 20_000
    rows = [
        row for row in make_edge_case_rows() if not (row[1] or "").startswith("w")
    ] * 2
    docs_df = documents(awkward_session, [*rows, (1, f"{long_prefix}a@b.example")])
    docs_df = add_extra_columns(docs_df, "spans", "masked")
    assert tagger.find(docs_df).filter("size(spans) > 0").first().spans[0].start == len(
        long_prefix
    )
    masked_df = tagger.mask(docs_df)
    assert masked_df.columns == docs_df.columns
    assert_same_rows(
        masked_df.select("doc_id", "text"), [*rows, (1, f"{long_prefix}[EMAIL]")]
    )
    assert_extra_columns_preserved(masked_df, "spans", "masked")


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("a b", [None, (None, 0, 1)]), ("", [])]]
)
def test_applies_patterns_without_valid_training_examples(spark, examples):
    untrained = train_tagger(frame(spark, examples, EXAMPLES_SCHEMA))
    assert (
        untrained.mask(documents(spark, [(1, "see 10.0.0.1")])).first().text
        == "see [IP]"
    )
    assert untrained.mask(documents(spark, [(1, "")])).first().text == ""
    assert untrained.find(documents(spark, [])).collect() == []
