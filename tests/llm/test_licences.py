"""Test licence detection. All copyright holders are fictional."""

from __future__ import annotations

import re
import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from doorstep.llm.licence_digests import LONG_LICENCE_DIGESTS
from doorstep.llm.licence_texts import RIGHTS_RESERVED, TEXTS
from doorstep.llm.licences import licence_scan, scan_licences
from tests.comparing import assert_same_rows, frame
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    add_extra_columns,
)

# Location of the standard licence texts on Debian-based systems.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")


def assert_scan(
    spark, cases: list[tuple[str, list[str], bool]], catalogue_df=None
) -> None:
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    result_df = scan_licences(docs_df, catalogue_df).select(
        "doc_id", "licences", "is_licence_text"
    )
    assert_same_rows(
        result_df, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    )


def test_scans_sample_data_without_python_workers(spark, sample_dir, capsys):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            ",".join(
                licence for line, licence in notices.items() if line in text.split("\n")
            ),
        )
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert {licences for _, licences in expected} >= set(notices.values())
    result_df = licence_scan(spark, sample_dir)
    assert_same_rows(result_df.select("doc_id", "licences"), expected)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_detects_licences_despite_formatting_and_spelling_changes(spark):
    cases = []
    for licence, text in TEXTS.items():
        text = (
            text.replace("License", "Licence").replace(" and ", " & ").replace('"', "”")
        )
        text = (
            re.sub(r"(?m)^\d\. ", "", text)
            .replace("http:", "https:")
            .replace("HOLDER", "OWNER")
        )
        lines = textwrap.wrap(text.replace(" & ", "_&_").swapcase(), 40)
        lines = [
            "Copyright (c) 2031 Quill & Sons",
            "© Zoë Quill. All rights reserved.",
            *lines,
        ]
        comment = "".join(f" * {line}\r\n" for line in lines).replace("_&_", " & ")
        cases.append((f"/*\r\n{comment} */", [licence], True))
    wrapped = TEXTS["MIT"].replace(" copyright", "\ncopyright")
    cases.append(
        (f"The MIT License (MIT)\n\nCopyright Zoë Quill\n{wrapped}", ["MIT"], True)
    )
    assert_scan(spark, cases)


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="this system ships no licence texts"
)
def test_detects_system_licences_with_and_without_appendix(spark):
    cases = []
    for licence in LONG_LICENCE_DIGESTS:
        text = (
            SYSTEM_LICENCES_DIR / re.sub(r"(\.0)?-only|-1\.0-Perl", "", licence)
        ).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        cases += [
            (variant, [licence], True) for variant in (text, terms + end_marker, terms)
        ]
    apache_text = (
        (SYSTEM_LICENCES_DIR / "Apache-2.0")
        .read_text()
        .replace("[name of copyright owner]", "Quill")
    )
    for width in range(40, 120, 7):
        paragraphs = [
            textwrap.fill(" ".join(p.split()), width) for p in apache_text.split("\n\n")
        ]
        cases.append(("\n\n".join(paragraphs), ["Apache-2.0"], True))
    cases.append((apache_text.replace("irrevocable", "revocable"), [], False))
    cases.append(((SYSTEM_LICENCES_DIR / "BSD").read_text(), ["BSD-3-Clause"], True))
    assert_scan(spark, cases)


def test_accepts_custom_holder_names_but_rejects_modified_clauses(spark):
    def substitute_holder(licence: str, holder: str) -> str:
        return re.sub("(?i)the (authors?|copyright holders?)", holder, TEXTS[licence])

    templated_licences = ["MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause"]
    cases = [
        (substitute_holder(licence, "Quill &\nSons, Inc."), [licence], True)
        for licence in templated_licences
    ]
    cases.append((substitute_holder("BSD-3-Clause", generate_text(2, 30)), [], False))
    cases.append(
        (TEXTS["BSD-3-Clause"].replace("Neither the name", "The name"), [], False)
    )
    assert_scan(spark, cases)


def test_matches_only_whole_texts_paragraphs_and_lines(spark):
    gpl_text = TEXTS["GPL-3.0-or-later"]
    cases = [
        (TEXTS["MIT"].replace("sell copies", "not sell copies"), [], False),
        ("This is not released under the MIT License.", [], False),
        (
            f"Intro\n{gpl_text}\n// SPDX-License-Identifier: MIT",
            ["GPL-3.0-or-later", "MIT"],
            False,
        ),
        (
            f"{generate_text(1, 30_000)}\nreleased under the isc licence\nLicense: ISC",
            ["ISC"],
            False,
        ),
    ]
    assert_scan(spark, cases)


def test_custom_catalogue_returns_all_matching_licences(awkward_session):
    entries = [("B", "Use it."), ("A", "USE IT"), ("A", "use it")]
    entries += [("C", "\n!"), (None, "x"), ("D", None)]
    catalogue_df = frame(awkward_session, entries, "licence string, text string")
    cases = [("use\nit", ["A", "B"], True), ("x\n\n", [], False), ("", [], False)]
    assert_scan(awkward_session, cases, catalogue_df)


def test_handles_edge_case_rows_and_column_name_collisions(awkward_session):
    rows = [*make_edge_case_rows(), (908, "License: MIT"), (908, "License: MIT")]
    docs_df = add_extra_columns(
        documents(awkward_session, rows), "digest", "lines", "licence", "unit"
    )
    result_df = scan_licences(docs_df)
    expected = [(doc_id, ["MIT"] * (text == "License: MIT")) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", "licences"), expected)
    assert result_df.where("doc_id = 900").first().digest == sha256().hexdigest()


def test_handles_empty_input(spark):
    assert scan_licences(documents(spark, [])).collect() == []
