"""Running NumPy code over the texts of a table, a few megabytes at a time.

Only whole texts are handed over, so a task's memory follows the longest text and not the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.functions.columns import evaluate_once

CHUNK_BYTES = 2 * 2**20


def split_into_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, by_length: bool = True
) -> list[np.ndarray]:
    """The row numbers in groups of about ``chunk_bytes``.

    Code that steps through all texts of a group at once is fastest if they are sorted by length.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    order = np.argsort(sizes, kind="stable") if by_length else np.arange(len(sizes))
    group = np.cumsum(sizes[order]) // chunk_bytes
    return np.split(order, np.flatnonzero(np.diff(group)) + 1)


def release_memory() -> None:
    """Hand freed buffers back to the system; Arrow would keep them for the life of the worker."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_text_batches(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    texts: Column,
    *arguments: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """``rows`` with the columns of ``schema``, which ``compute`` returns for a list of texts.

    Further ``arguments`` reach it as Arrow arrays. No other column leaves the JVM.
    """
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def annotation(column: pa.Array, *others: pa.Array) -> pa.Array:
        groups = split_into_chunks(column, chunk_bytes)
        parts = []
        for group in groups:
            values = compute(
                column.take(group).to_pylist(), *[o.take(group) for o in others]
            )
            parts.append(
                pa.StructArray.from_arrays(
                    _to_arrow_arrays(values, layout), fields=list(layout)
                )
            )
        result = pa.concat_arrays(parts).take(np.argsort(np.concatenate(groups)))
        parts.clear()
        release_memory()
        return result

    spare = "_" * (1 + max(map(len, rows.columns)))
    annotated = rows.select(
        "*", evaluate_once(annotation(texts, *arguments)).alias(spare)
    )
    return annotated.drop(*fields.names).select("*", f"{spare}.*").drop(spare)


def flat_map_text_batches(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    inputs: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Any number of result rows for each row, beside that row's ``keep`` columns.

    ``compute`` gets the ``inputs``, of which the first is the list of texts. It returns the number
    of the text that each result row belongs to, and then the columns of ``schema``.
    """
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in split_into_chunks(batch[inputs[0]]):
                chunk = batch.take(group)
                texts, *others = (chunk[name] for name in inputs)
                owners, *values = compute(texts.to_pylist(), *others)
                kept = [chunk[name].take(owners) for name in keep]
                yield pa.record_batch(
                    [*kept, *_to_arrow_arrays(values, layout)], [*keep, *layout.names]
                )

    result = StructType([*(rows.schema[name] for name in keep), *fields])
    return rows.select(*inputs, *keep).mapInArrow(expanded, result)


def _to_arrow_arrays(values: Sequence, layout: pa.Schema) -> list[pa.Array]:
    return [
        pa.array(column, field.type)
        for column, field in zip(values, layout, strict=True)
    ]
