"""As-of joins that match each left row (probe) to the latest prior or the nearest right row.

Both sides are unioned and sorted within time slices, and a window function finds each match, so
the cost is that of a sort regardless of the number of right rows per key. Right rows must have a
non-null key and timestamp, and be unique on that pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.times import (
    add_seconds,
    seconds_between,
    slots_between,
    time_slot,
)
from doorstep.operators.frames import union_all
from doorstep.operators.sequences import SLICE_SECONDS

PROBES_PER_SALT = 250_000
MAX_SKEWED_SLICES = 10_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    slice_seconds: int = SLICE_SECONDS,
    probes_per_lane: int = PROBES_PER_SALT,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its timestamp.

    Every slice with left rows is seeded with the last right row from earlier slices. Slices that
    are still skewed, e.g. by a burst of duplicates, are salted: left rows are split across salts
    and right rows are replicated to all of them. Left rows with a null key or timestamp never
    match, so they can take any salt.
    """
    slice_keys = [key, "_slice"]
    sliced_left = left.withColumn("_slice", time_slot(left_time, slice_seconds))
    has_keys = F.col(key).isNotNull() & F.col("_slice").isNotNull()
    slice_sizes = (
        sliced_left.filter(has_keys)
        .groupBy(*slice_keys)
        .agg(F.count("*").alias("_probes"))
    )

    sliced_right = right.select(
        key,
        time_slot(right_time, slice_seconds).alias("_slice"),
        _to_sortable_struct(right, key, right_time),
    )
    latest_per_slice = sliced_right.groupBy(*slice_keys).agg(
        F.max("_mark").alias("_mark")
    )
    prior_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        union_all([slice_sizes, latest_per_slice])
        .withColumn("_mark", F.max("_mark").over(prior_slices))
        .filter(F.col("_probes").isNotNull() & F.col("_mark").isNotNull())
        .drop("_probes")
    )

    skewed_slices = _find_skewed_slices(slice_sizes, probes_per_lane)
    num_salts = F.coalesce("_lanes", F.lit(1))
    # Salt by input partition ID, which is stable across task retries, unlike a random number.
    part_id = F.spark_partition_id()
    salted_left = sliced_left.join(skewed_slices, slice_keys, "left").withColumns(
        {
            "_lane": F.when(has_keys, part_id % num_salts).otherwise(part_id),
            "_at": F.col(left_time),
        }
    )
    salted_right = (
        sliced_right.unionByName(seed_rows)
        .join(skewed_slices, slice_keys, "left")
        .withColumn("_lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .withColumn("_at", F.col("_mark")[right_time])
    )
    fill_window = (
        Window.partitionBy(*slice_keys, "_lane")
        .orderBy("_at", F.col("_mark").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([salted_left, salted_right])
        .withColumn("_match", F.last("_mark", ignorenulls=True).over(fill_window))
        .filter(F.col("_mark").isNull())
        .select(*left.columns, "_match.*")
    )


def _find_skewed_slices(slice_sizes: DataFrame, probes_per_lane: int) -> DataFrame:
    """Return the slices that need salting, with the number of salts for each.

    Each holds more than ``1 / MAX_SKEWED_SLICES`` of all left rows, so the result has fewer than
    ``MAX_SKEWED_SLICES`` rows at any scale and is safe to broadcast.
    """
    threshold = slice_sizes.agg(F.sum("_probes") / MAX_SKEWED_SLICES).scalar()
    skewed = slice_sizes.filter(
        F.col("_probes") > F.greatest(threshold, F.lit(probes_per_lane))
    )
    num_salts = F.least(
        F.ceil(F.col("_probes") / probes_per_lane), F.lit(MAX_SKEWED_SLICES)
    )
    return F.broadcast(
        skewed.withColumn("_lanes", num_salts.cast("int")).drop("_probes")
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: int,
) -> DataFrame:
    """Left join each row to the nearest right row with the same key within ``tolerance`` seconds.

    Ties resolve to the earlier right row.
    """
    slices_in_range = slots_between(
        add_seconds(right_time, -tolerance),
        add_seconds(right_time, tolerance),
        SLICE_SECONDS,
    )
    sliced_right = right.select(
        key,
        F.explode(slices_in_range).alias("_slice"),
        F.col(right_time).alias("_at"),
        _to_sortable_struct(right, key, right_time),
    )
    sliced_left = left.withColumns(
        {"_slice": time_slot(left_time, SLICE_SECONDS), "_at": F.col(left_time)}
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy("_at")
    gap_before = seconds_between(F.col("_before")[right_time], "_at")
    gap_after = seconds_between("_at", F.col("_after")[right_time])
    nearest = F.when(
        gap_before <= F.least(gap_after, F.lit(tolerance)), F.col("_before")
    ).when(gap_after <= tolerance, F.col("_after"))
    return (
        union_all([sliced_left, sliced_right])
        .withColumns(
            {
                "_before": F.expr("lag(_mark) IGNORE NULLS").over(slice_window),
                "_after": F.expr("lead(_mark) IGNORE NULLS").over(slice_window),
            }
        )
        .filter(F.col("_mark").isNull())
        .withColumn("_match", nearest)
        .select(*left.columns, "_match.*")
    )


def _to_sortable_struct(df: DataFrame, key: str, time_col: str) -> Column:
    """Pack the non-key columns into a struct that sorts by timestamp."""
    value_cols = [name for name in df.columns if name not in (key, time_col)]
    return F.struct(time_col, *value_cols).alias("_mark")
