"""Common DataFrame helpers for write metrics, deduplication and lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.functions.columns import ColumnOrName, evaluate_once
from doorstep.session import get_parallelism

COPIES_PER_CHUNK = 4_096


class RowCountObserver:
    """Collects the ``rows`` count and any extra aggregates while ``self.frame`` is written.

    Do not shuffle downstream of it: a stage retry after executor loss would double-count rows.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        aggregates = {"rows": F.count("*"), **aggregates}
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._source = df
        self._observation = Observation()
        self.frame = df.observe(self._observation, *self._aggregates)

    def __getitem__(self, name: str) -> Any:
        return self._values[name]

    @cached_property
    def _values(self) -> dict[str, Any]:
        # Spark prunes plan branches that cannot affect the result, along with their observations.
        try:
            observed = self._observation.get
        except Py4JJavaError:
            observed = None
        return observed or self._source.agg(*self._aggregates).first().asDict()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*nulls).filter(F.lit(False))


def create_report_df(
    spark: SparkSession, rows: Iterable[Iterable[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metrics from literals, avoiding a Python worker."""
    fields = StructType.fromDDL(schema)
    structs = F.array(*[F.struct(*map(F.lit, row)).cast(fields) for row in rows])
    return spark.range(1, numPartitions=1).select(F.inline(structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Rebalance a scan that has too few input files to use the available cores.

    Useful before parsing or writing JSON. Large inputs have enough files and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if len(df.inputFiles()) * 2 <= cores else df


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so a hot key shuffles at most
    ``n`` rows from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Nulls compare as equal."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise
    splits skewed fact partitions. AQE skips that split if the join shares its shuffle with an
    upstream or downstream aggregation on the same key. To prevent this, the first join key is
    projected as a new column on both inputs and on the output.
    """
    key_projection = {keys[0]: evaluate_once(keys[0])}
    key_aliases = {key: f"_their_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(key_aliases[key]) for key in keys]
    joined = facts.withColumns(key_projection).join(
        dimension.withColumns(key_projection).withColumnsRenamed(key_aliases),
        key_conditions if condition is None else [*key_conditions, condition],
        how,
    )
    return joined.drop(*key_aliases.values()).withColumns(key_projection)


def replicate_rows(df: DataFrame, count_col: str, spread: bool = False) -> DataFrame:
    """Repeat each row by its value in ``count_col``, which must be positive.

    Rows are exploded in chunks to limit array size. Set ``spread`` to repartition the chunks
    first when a single input row may produce a large share of the output.
    """
    starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_CHUNK))
    chunks = df.withColumn("_start", F.explode(starts))
    if spread:
        chunks = chunks.repartition(get_parallelism(df.sparkSession))
    chunk_size = F.least(F.col(count_col) - F.col("_start"), F.lit(COPIES_PER_CHUNK))
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size))).drop(
        count_col, "_start", "_copy"
    )
