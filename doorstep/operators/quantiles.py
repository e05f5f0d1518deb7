"""Exact percentiles of groups that are too large to sort or to hold in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are binned on a logarithmic scale, in bins about 0.4% wide.
BINS_PER_LOG_UNIT = 256


def summarize_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Aggregate to one row per group, with a column for each entry in ``sums`` and ``percents``.

    Uses the nearest-rank method: percentile p of n non-null values is the value at 1-based
    ascending rank ceil(n * p / 100), or null if n is 0. A histogram locates the bin containing that
    rank, so only that bin's distinct values are sorted.
    """
    log_value = F.signum(value_col) * F.log1p(F.abs(value_col))
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(
            F.count(value_col).alias("_copies"),
            *[F.sum(sums[name]).alias(name) for name in sums],
        )
        .withColumn("_group", F.struct(*keys))
        .withColumn(
            "_bin", F.coalesce(F.floor(log_value * BINS_PER_LOG_UNIT), F.lit(0))
        )
    )
    group_window = Window.partitionBy("_group")
    target_bins = (
        value_counts.groupBy("_group", "_bin")
        .agg(
            F.sum("_copies").alias("_size"), *[F.sum(name).alias(name) for name in sums]
        )
        .withColumn(
            "_below", F.sum("_size").over(group_window.orderBy("_bin")) - F.col("_size")
        )
        .withColumn("_total", F.sum("_size").over(group_window))
        .withColumns({name: F.sum(name).over(group_window) for name in sums})
        .withColumn("_percent", F.explode(F.lit(sorted(set(percents.values())))))
        .withColumn("_position", F.expr("(_total * _percent + 99) DIV 100 - _below"))
        .filter(F.col("_position").between(1, F.col("_size")) | (F.col("_total") == 0))
    )
    cum_count = F.sum("_copies").over(
        Window.partitionBy("_group", "_percent").orderBy(value_col)
    )
    meets_rank = F.col("_reached") >= F.col("_position")
    return (
        value_counts.select("_group", "_bin", value_col, "_copies")
        .join(target_bins, ["_group", "_bin"])
        .withColumn("_reached", cum_count)
        .groupBy("_group")
        .agg(
            *[F.max(name).alias(name) for name in sums],
            *[
                F.min(
                    F.when(meets_rank & (F.col("_percent") == pct), F.col(value_col))
                ).alias(name)
                for name, pct in percents.items()
            ],
        )
        .select("_group.*", *sums, *percents)
    )
