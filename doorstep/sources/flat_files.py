"""Read external CSV files of any size in parallel, using each file's own header.

Spark's CSV reader needs a single task per file to handle quoted line breaks, and treats blank
records differently when it splits a file. To parse consistently, files are read as text lines
instead. Lines are merged into multiline records only if some line ends inside quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from doorstep.functions import csv_text
from doorstep.functions.columns import evaluate_once, sum_or_zero
from doorstep.operators.frames import lookup_join, replicate_rows
from doorstep.operators.sequences import with_running_total
from doorstep.session import checkpoint_df
from doorstep.sources.storage import literal_path

# Broadcast the file headers if their total size does not exceed this threshold.
BROADCAST_HEADER_BYTES = 16 * 2**20


class FlatFiles:
    """CSV files parsed into ``records``, with columns ``path``, ``header`` and ``cells``."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        lines = spark.read.text(list(map(literal_path, paths)), lineSep="\n").select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("text"),
        )
        headers = checkpoint_df(_headers(lines))
        size_expr = sum_or_zero(F.octet_length("path") + F.octet_length("header_text"))
        has_multiline, header_bytes = headers.agg(
            F.bool_or("spans_lines"), size_expr
        ).first()
        if has_multiline:
            lines = checkpoint_df(_merge_multiline_records(lines))
            headers = checkpoint_df(_headers(lines))
            (header_bytes,) = headers.agg(size_expr).first()
        self._headers = headers
        if header_bytes <= BROADCAST_HEADER_BYTES:
            headers = F.broadcast(headers)

        # A data record may be identical to the header, so drop only one match per file.
        with_headers = lookup_join(
            _drop_empty_records(lines), headers, ["path"], "inner"
        )
        matches_header = F.col("text") == F.col("header_text")
        duplicates = (
            with_headers.filter(matches_header)
            .groupBy("path", "header", "text")
            .count()
        )
        duplicates = duplicates.withColumn("count", F.col("count") - 1).filter(
            F.col("count") > 0
        )
        data_rows = with_headers.filter(~matches_header).select(
            "path", "header", "text"
        )
        self.records = data_rows.union(replicate_rows(duplicates, "count")).select(
            "path", "header", evaluate_once(csv_text.cells("text")).alias("cells")
        )

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, ordered by earliest position."""
        positions = (
            self._headers.select(F.posexplode("header"))
            .groupBy("col")
            .min("pos")
            .collect()
        )
        return [name for name, _ in sorted(positions, key=lambda row: (row[1], row[0]))]


def _drop_empty_records(records: DataFrame) -> DataFrame:
    """Drop empty records and strip the trailing CR left by CRLF line endings."""
    text = F.col("text")
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return records.filter(~text.isin("", "\r")).withColumn("text", stripped)


def _headers(records: DataFrame) -> DataFrame:
    # Including collect_set makes Spark hash-aggregate min(struct) instead of sorting all lines.
    open_quote_flags = F.collect_set(csv_text.ends_inside_quotes("text"))
    return (
        _drop_empty_records(records)
        .groupBy("path")
        .agg(
            F.min(F.struct("block", "line", "text"))["text"].alias("header_text"),
            F.array_contains(open_quote_flags, True).alias("spans_lines"),
        )
        .withColumn("header", csv_text.cells("header_text"))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into CSV records without scanning a whole file in a single task.

    Each line is a transition on the quote state: it sets the state to a fixed value, preserves it
    or toggles it. Transitions are composed within each block, then across the blocks of a file.
    """
    opens_quote = csv_text.ends_inside_quotes("text")
    stays_open = csv_text.ends_inside_quotes(F.concat(F.lit('"'), "text"))
    transitions = {
        "settles": F.when(opens_quote == stays_open, opens_quote),
        "flips": opens_quote & ~stays_open,
    }
    block_window = Window.partitionBy("path", "block").orderBy("line")
    lines = checkpoint_df(
        _accumulate_quote_state(lines.withColumns(transitions), block_window)
    )

    file_window = Window.partitionBy("path").orderBy("block")
    blocks = lines.groupBy("path", "block").agg(
        *[F.max_by(c, "line").alias(c) for c in transitions]
    )
    starts_in_quotes = F.lag(_ends_inside_quotes(F.lit(False)), default=False).over(
        file_window
    )
    start_states = _accumulate_quote_state(blocks, file_window).select(
        "path", "block", starts_in_quotes.alias("inside")
    )

    ends_record = (~_ends_inside_quotes(F.col("inside"))).cast("int")
    lines = lines.join(start_states, ["path", "block"]).withColumn(
        "closes", ends_record
    )
    lines = with_running_total(
        lines, "path", [F.col("line")], F.col("block"), "closes", "closed"
    )
    parts = F.col("parts")
    return (
        lines.groupBy("path", F.col("closed") - F.col("closes"))
        .agg(
            F.sort_array(F.collect_list(F.struct("block", "line", "text"))).alias(
                "parts"
            )
        )
        .select("path", parts[0].block, parts[0].line, F.array_join("parts.text", "\n"))
        .toDF("path", "block", "line", "text")
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions over ``window``, up to and including the current row."""
    flipped_before = F.col("flipped") != F.col("flips")
    base_state = F.last(F.col("settles") != flipped_before, ignorenulls=True).over(
        window
    )
    return (
        transitions.withColumn("flipped", F.count_if("flips").over(window) % 2 == 1)
        .withColumns({"settles": base_state, "flips": F.col("flipped")})
        .drop("flipped")
    )


def _ends_inside_quotes(starts_in_quotes: Column) -> Column:
    return F.coalesce("settles", starts_in_quotes) != F.col("flips")
