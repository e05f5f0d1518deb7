"""Helpers for building small synthetic test corpora and reading sample tables."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import frame

DOCS_SCHEMA = "doc_id long, text string"


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null IDs, and duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "Ünïcode stays İ ẞ 漢字 😀 nul\x00byte \x1cfile\x85next"),
        (904, generate_text(904, 30_000)),
        (905, "x" * 50_000),
        (None, generate_text(906, 50)),
        (None, None),
        (907, generate_text(907, 60)),
        (907, generate_text(907, 60)),
        (908, generate_text(908, 40)),
        (908, generate_text(909, 40)),
        (-(2**63), "lowest"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return frame(spark, rows, DOCS_SCHEMA).repartition(num_partitions)


def add_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns and one whose name needs quoting, each with its name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in (*column_names, "a.b c")})


def assert_extra_columns_preserved(df: DataFrame, *column_names: str) -> None:
    table = df.toArrow()
    for name in (*column_names, "a.b c"):
        assert set(table[name].to_pylist()) == {name}


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))
