"""Per-key window operations, partitioned into slices so that no task sorts an entire hot key.

Each slice is processed independently. Only two things cross slice boundaries: copies of the few
rows near a boundary, or one summary row per slice, whose count is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.times import (
    HOUR,
    add_seconds,
    seconds_between,
    slots_between,
    time_slot,
)

SLICE_SECONDS = HOUR


def with_previous(
    df: DataFrame, key: str, time: str, cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``previous``: the key's prior ``time`` and ``cols``, if within ``max_gap`` seconds.

    Rows are deduplicated on key and timestamp, keeping the smallest by ``cols``. The result is
    partitioned by ``key`` and a new ``slice`` column, so windows and aggregations over both need
    no shuffle.
    """
    slice_window = Window.partitionBy(key, "slice").orderBy(time, *cols)
    deduplicated = (
        with_overlapping_slices(df, time, before=max_gap, after=0)
        .withColumn("_again", F.lag(time).over(slice_window).eqNullSafe(F.col(time)))
        .filter(~F.col("_again"))
        .drop("_again")
    )
    return _with_adjacent(deduplicated, key, time, cols, max_gap, "previous", 1)


def with_overlapping_slices(
    df: DataFrame, time: str, before: int, after: int
) -> DataFrame:
    """Assign each row to its ``slice`` and copy it to slices whose lookback or lookahead covers it.

    A window over key and slice can then look ``before`` seconds back and ``after`` seconds ahead.
    Filter on ``at_home`` afterwards to drop the copies.
    """
    slices = slots_between(
        add_seconds(time, -after), add_seconds(time, before), SLICE_SECONDS
    )
    is_original = F.col("slice") == time_slot(time, SLICE_SECONDS)
    return df.withColumn("slice", F.explode(slices)).withColumn("at_home", is_original)


def with_following(
    df: DataFrame, key: str, time: str, cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Add the next row as ``following``, like :func:`with_previous` but without deduplicating."""
    sliced = with_overlapping_slices(df, time, before=0, after=max_gap)
    return _with_adjacent(sliced, key, time, cols, max_gap, "following", -1)


def _with_adjacent(
    sliced: DataFrame,
    key: str,
    time: str,
    cols: Sequence[str],
    max_gap: int,
    name: str,
    lag: int,
) -> DataFrame:
    slice_window = Window.partitionBy(key, "slice").orderBy(time, *cols)
    is_within_gap = F.abs(seconds_between(F.col(name)[time], time)) <= max_gap
    return (
        sliced.withColumn(name, F.lag(F.struct(time, *cols), lag).over(slice_window))
        .filter("at_home")
        .drop("at_home")
        .withColumn(name, F.when(is_within_gap, F.col(name)))
    )


def with_neighbours(
    df: DataFrame, key: str, time: str, cols: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``following`` with no limit on the time gap.

    Each is a struct of ``time`` and ``cols``, which also order the rows of each non-null key.
    """
    row = F.struct(time, *cols)
    sliced = df.withColumn("slice", time_slot(time, SLICE_SECONDS))
    slice_window = Window.partitionBy(key, "slice").orderBy(time, *cols)
    key_window = Window.partitionBy(key).orderBy("slice")
    boundaries = (
        sliced.groupBy(key, "slice")
        .agg(F.min(row).alias("first"), F.max(row).alias("last"))
        .select(
            key,
            "slice",
            F.lag("last").over(key_window).alias("_before"),
            F.lead("first").over(key_window).alias("_after"),
        )
    )
    adjacent = {
        "previous": F.lag(row).over(slice_window),
        "following": F.lead(row).over(slice_window),
    }
    return (
        sliced.withColumns(adjacent)
        .join(boundaries, [key, "slice"], "left")
        .select(
            *df.columns,
            F.coalesce("previous", "_before").alias("previous"),
            F.coalesce("following", "_after").alias("following"),
        )
    )


def with_running_total(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    slice_of: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` per key, ordered by ``order``.

    ``slice_of`` must be non-null and non-decreasing in ``order``. Null keys form their own group.
    """
    sliced = df.withColumn("_slice", F.struct(key, slice_of.alias("position")))
    prior_slices = (
        Window.partitionBy(f"_slice.{key}")
        .orderBy("_slice.position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy("_slice")
        .agg(F.sum(value).alias("total"))
        .select(
            "_slice",
            F.coalesce(F.sum("total").over(prior_slices), F.lit(0)).alias("_offset"),
        )
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumn(name, F.sum(value).over(window))
        .join(offsets, "_slice", "left")
        .select(*df.columns, (F.col(name) + F.col("_offset")).alias(name))
    )


def sessionize_slots(df: DataFrame, key: str, time: str, gap: int) -> DataFrame:
    """Sessionize each key's events, splitting after more than ``gap`` seconds of inactivity.

    A session cannot break within a slot of ``gap`` seconds, so rows are pre-aggregated per slot and
    only slots are sorted. The result has one row per key and ``slot``, with ``session_start``,
    ``session_end`` and ``session_rows``. A session has rows in every slot that it spans.
    """
    key_window = Window.partitionBy(key).orderBy("slot")
    session_window = Window.partitionBy(key, "session_start")
    is_same_session = seconds_between(F.lag("last").over(key_window), "first") <= gap
    return (
        df.groupBy(key, time_slot(time, gap).alias("slot"))
        .agg(
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            F.count("*").alias("rows"),
        )
        .withColumn("opens", F.when(is_same_session, None).otherwise(F.col("first")))
        .withColumn("session_start", F.max("opens").over(key_window))
        .select(
            key,
            "slot",
            "session_start",
            F.max("last").over(session_window).alias("session_end"),
            F.sum("rows").over(session_window).alias("session_rows"),
        )
    )
