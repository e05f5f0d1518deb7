"""Approximate fleet metrics from mergeable sketches whose size does not grow with ping volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.gps import MAX_SPEED, leg_speed, with_legs
from doorstep.dataset import Dataset
from doorstep.feeds import GPS
from doorstep.functions.columns import evaluate_once
from doorstep.functions.times import utc_day, utc_hour

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15

MIN_RIDING_SPEED = 1
QUANTILE_ACCURACY = 1_000

# With this many counters, the estimation error is below 0.04% of the total row count. A 0.15%
# threshold therefore includes every sender with at least 0.2% of rows, and none below 0.1%.
MAX_TRACKED_SENDERS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0015
SKETCH_MERGE_GROUPS = 256


def estimate_active_couriers(pings: DataFrame) -> DataFrame:
    """Estimate distinct couriers per day and, by merging daily HLL sketches, per trailing week."""
    daily_sketches = pings.groupBy(utc_day("event_time").alias("day")).agg(
        F.count("*").alias("pings"),
        F.hll_sketch_agg("courier_id", DISTINCT_SKETCH_BITS).alias("couriers"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("pings"))).alias("pings"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("couriers"))).alias(
                "couriers_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("couriers")).alias("couriers_7d"),
        )
        .filter(F.col("pings").isNotNull())
    )


def approx_active_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and weekly active courier counts."""
    return estimate_active_couriers(Dataset(spark, data_dir).pings)


def estimate_speed_quantiles(points: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 riding speed, in metres per second, for each hour of day."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "speed", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_legs(points)
        .select(
            utc_hour("event_time").alias("hour_of_day"),
            evaluate_once(leg_speed()).alias("speed"),
        )
        .filter(F.col("speed").between(MIN_RIDING_SPEED, MAX_SPEED))
        .groupBy("hour_of_day")
        .agg(
            F.count("*").alias("legs"),
            *[quantiles[i].alias(f"p{p}_speed") for i, p in enumerate(percentiles)],
        )
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate riding speed quantiles by hour of day."""
    return estimate_speed_quantiles(Dataset(spark, data_dir).thinned_pings)


def estimate_heavy_hitters(raw_pings: DataFrame) -> DataFrame:
    """Find courier IDs that send a large share of all pings, using a frequent-items sketch.

    Only sketches are shuffled, and they are merged in two stages so no task receives all of them.
    """
    top_k = int(1 / HEAVY_HITTER_MIN_SHARE) * 2
    partial_sketch = F.expr(
        f"approx_top_k_accumulate(courier_id, {MAX_TRACKED_SENDERS})"
    )
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_SENDERS})")
    return (
        raw_pings.filter(F.col("courier_id").isNotNull())
        .select(
            "courier_id",
            (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("pings"))
        .groupBy(F.lit("fleet"))
        .agg(merged_sketch.alias("sketch"), F.sum("pings").alias("total_pings"))
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_pings"
        )
        .toDF("courier_id", "estimated_pings", "total_pings")
        .filter(
            F.col("estimated_pings") >= F.col("total_pings") * HEAVY_HITTER_MIN_SHARE
        )
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter courier IDs in the raw GPS feed."""
    return estimate_heavy_hitters(Dataset(spark, data_dir).landed(GPS))
