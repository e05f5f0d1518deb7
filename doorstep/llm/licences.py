"""Licence detection by hashing canonicalised text, using only built-in DataFrame functions.

Text is lowercased and reduced to letters and digits, with spelling variants normalised and
copyright lines, list markers and holder names removed. Its digest is then hash-joined to the
digests of known licences. Notices are usually embedded in larger documents, so each paragraph and
line is looked up in the same way. Matching is exact: a modified clause or a negated notice does not
match.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.columns import named, evaluate_once
from doorstep.llm import licence_texts as wording
from doorstep.llm.corpus import read_documents, text_bytes
from doorstep.llm.licence_digests import LONG_LICENCE_DIGESTS
from doorstep.operators.frames import lookup_join, replicate_rows, create_report_df

# A wrapped clause can start a line with "copyright notice" or similar, which must not be stripped.
_CLAUSE_CONTINUATION = rf"""[,.;"-]|[ \t]*+(?:$|(?:{"|".join(wording.COPYRIGHT_CLAUSE_WORDS)})s?(?![\w-]))"""
_COPYRIGHT = rf"(?:copyright\b(?!{_CLAUSE_CONTINUATION})|©|c\)[ \t]*+\d{{4}}).*?(?=all rights reserved|$)"
_LIST_MARKER = r"(?:\d{1,2}|[a-z])"
_LINE_PREFIX = rf"(?m)^[^\p{{L}}\p{{N}}©\r\n]*+(?:{_COPYRIGHT}|{_LIST_MARKER}[.)][ \t])"

# Strip parenthesised list markers everywhere, since wrapping may move them to the start of a line.
_PUNCTUATION = rf"[^\p{{L}}\p{{N}}\n]++(?:(?<=\(){_LIST_MARKER}\))?"

_HOLDER = "|".join(
    f"(?<={before}).{{1,{wording.MAX_HOLDER_LENGTH}}}?(?={after})".replace(" ", "")
    for before, after in wording.HOLDER_DELIMITERS
)


def canonicalise_lines(text: Column) -> Column:
    """Canonicalise text for licence matching, preserving line breaks."""
    text = F.regexp_replace(F.lower(text), _LINE_PREFIX, "")
    text = F.regexp_replace(
        F.replace(text, F.lit(" & "), F.lit("and")), _PUNCTUATION, ""
    )
    for spellings in wording.EQUIVALENT_SPELLINGS.items():
        for sep in ("", "\n") if " " in spellings[0] else ("",):
            text = F.replace(
                text, *[F.lit(spelling.replace(" ", sep)) for spelling in spellings]
            )
    return text


def _digest(lines: Column | str) -> Column:
    """Return the SHA-256 digest of canonical text, with line breaks and holder names removed.

    The holder regex only runs on text with a liability disclaimer, so nearly all rows skip it.
    """
    text = F.replace(lines, F.lit("\n"))
    without_holders = F.when(
        text.contains("beliable"), F.regexp_replace(text, _HOLDER, "")
    )
    return F.sha2(without_holders.otherwise(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the ``licence`` and ``text`` of every built-in licence and notice variant.

    The result has a few thousand rows, regardless of corpus size.
    """
    entries = [
        (
            licence,
            "|".join([licence, *wording.NAMES.get(licence, [])]),
            wording.TEXTS.get(licence),
        )
        for licence in wording.NAMES | wording.TEXTS
    ]
    names = create_report_df(
        spark, entries, "licence string, names string, body string"
    )
    names = names.withColumn("name", F.explode(F.split("names", r"\|")))

    phrases = product(
        wording.NOTICE_SUBJECTS, wording.NOTICE_VERBS, wording.NOTICE_ARTICLES
    )
    prefixes = [*map(" ".join, phrases), *wording.NOTICE_LABELS]
    notices = F.transform(
        F.lit(prefixes), lambda prefix: F.concat_ws(" ", prefix, "name")
    )
    titles = [F.lit(""), F.col("name"), F.concat(F.lit("The "), "name")]
    headings = product(titles, [F.lit(""), F.lit(wording.RIGHTS_RESERVED_NOTICE)])
    bodies = F.array_compact(
        F.array(*[F.concat(*heading, "body") for heading in headings])
    )
    rights_reserved_rows = [(wording.RIGHTS_RESERVED, wording.RIGHTS_RESERVED_NOTICE)]
    return names.select(
        "licence", F.explode(F.concat(notices, bodies)).alias("text")
    ).union(
        create_report_df(spark, rights_reserved_rows, "licence string, text string")
    )


def _compute_digests(catalogue: DataFrame) -> DataFrame:
    return (
        catalogue.select(
            "licence", evaluate_once(canonicalise_lines(F.col("text"))).alias("lines")
        )
        .filter(F.col("lines").rlike("[^\n]") & F.col("licence").isNotNull())
        .select("licence", _digest("lines").alias("unit"))
    )


def _built_in_digests(spark: SparkSession) -> DataFrame:
    entries = [
        (licence, digest)
        for licence, digests in LONG_LICENCE_DIGESTS.items()
        for digest in digests
    ]
    precomputed = create_report_df(spark, entries, "licence string, unit string")
    return _compute_digests(known_licences(spark)).union(precomputed)


def scan_licences(
    docs: DataFrame,
    known: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, the ``digest`` of its canonical text and its ``licences``.

    ``is_licence_text`` is true when the full text matches a licence. Otherwise, ``licences`` holds
    the sorted, distinct licences matched by its paragraphs and lines. Pass a DataFrame with
    ``licence`` and ``text`` columns as ``known`` to replace the built-in catalogue; rows with nulls
    or with no words after canonicalisation are ignored.

    Null or empty text gets the digest of the empty string and no licences. There is one output row
    per input row, including null or duplicate IDs and duplicate rows. Other columns are dropped.
    Empty input returns no rows.
    """
    catalogue = (
        _built_in_digests(docs.sparkSession)
        if known is None
        else _compute_digests(known)
    )
    digests = catalogue.groupBy("unit").agg(
        F.sort_array(F.collect_set("licence")).alias("names")
    )
    canonical = canonicalise_lines(text_bytes(text).cast("string"))
    texts = docs.select(
        named(doc_id).alias("doc_id"), evaluate_once(canonical).alias("lines")
    )
    parts = F.concat(F.array("lines"), F.split("lines", "\n\n"), F.split("lines", "\n"))
    part_digests = (
        texts.withColumn("digest", evaluate_once(_digest("lines")))
        .select(
            "doc_id",
            "digest",
            F.posexplode(F.array_distinct(parts)).alias("place", "part"),
        )
        .withColumns({"whole": F.col("place") == 0, "unit": _digest("part")})
    )
    joined = lookup_join(
        part_digests, F.broadcast(digests) if known is None else digests, ["unit"]
    )
    matches_by_doc = (
        joined.filter(F.col("whole") | F.col("names").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.collect_set(F.when(F.col("whole"), F.col("names"))).alias("of_whole"),
            F.collect_set("names").alias("of_parts"),
            F.count_if("whole").alias("rows"),
        )
    )
    is_licence_text = F.size("of_whole") > 0
    licences = F.when(is_licence_text, F.col("of_whole")).otherwise(F.col("of_parts"))
    return replicate_rows(matches_by_doc, "rows").select(
        "doc_id",
        "digest",
        F.sort_array(F.array_distinct(F.flatten(licences))).alias("licences"),
        is_licence_text.alias("is_licence_text"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licences and the digest of its canonical text."""
    results = scan_licences(read_documents(spark, data_dir))
    return results.withColumns(
        {"licences": F.array_join("licences", ","), "n_licences": F.size("licences")}
    )
