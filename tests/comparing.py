"""Test helpers for building small inputs and comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.cleaning.sql import build_statement


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_files(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def count_parquet_rows(folder: str) -> int:
    """Count the rows in all Parquet part files under ``folder``, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with all timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def run_duckdb_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def exact(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared SQL definitions, and return its rows."""
    return collect_rows(run_duckdb_sql(data_dir, build_statement(query)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order. NaNs compare equal, and doubles use a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, types and rows match the SQL result, which must be non-empty."""
    actual = actual_df.toArrow()
    expected = run_duckdb_sql(data_dir, statement)
    assert len(expected), "an empty result proves nothing"
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} are not {_get_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_kmeans_converged(rows: list[tuple]) -> None:
    """Assert that each group is a converged k-means solution with k = min(4, distinct positions).

    Each row is (group, lat, lon, cluster, centre_lat, centre_lon).
    """
    for group in {row[0] for row in rows}:
        members = [(row[1:3], row[3], row[4:]) for row in rows if row[0] == group]
        centroids = {(cluster, centroid) for _, cluster, centroid in members}
        k = min(4, len({position for position, _, _ in members}))
        assert sorted(cluster for cluster, _ in centroids) == list(range(k))
        for position, _, assigned_centroid in members:
            min_distance = min(
                math.dist(position, centroid) for _, centroid in centroids
            )
            assert math.dist(position, assigned_centroid) <= min_distance + 1e-12
        for _, centroid in centroids:
            positions = [
                position
                for position, _, assigned_centroid in members
                if assigned_centroid == centroid
            ]
            assert (
                math.dist(centroid, [fmean(axis) for axis in zip(*positions)]) <= 1e-4
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_equal(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return actual == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        (0, 0) if math.isnan(v) else (1, v) for v in row if isinstance(v, float)
    ]
    return [type(value).__name__ for value in row], non_float_keys, float_keys
