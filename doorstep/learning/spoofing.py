"""Unsupervised GPS spoofing detection for courier shifts.

Signals are extracted from every GPS leg and delivery event. Each signal's fleet-wide baseline uses
the median and quartiles so that spoofed shifts cannot skew it. A shift is scored by how far its
signal means deviate from the baseline, adjusted for sample size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.deliveries import PING_MATCH_SECONDS
from doorstep.cleaning.gps import (
    MAX_SPEED,
    SHIFT_COLUMNS,
    SHIFT_GAP_SECONDS,
    STATIONARY_METRES,
    leg_speed,
    build_shift_slots,
    with_legs,
)
from doorstep.dataset import Dataset
from doorstep.functions.columns import map_literal_values
from doorstep.functions.geo import cell_key, grid_cell, is_zero_position
from doorstep.functions.times import time_slot
from doorstep.operators.asof import nearest_join
from doorstep.operators.frames import lookup_join, union_all
from doorstep.session import checkpoint_df

# Signal weights; a negative weight means low values indicate spoofing. Legitimate couriers also
# report late or from the wrong location, so event signals are only supporting evidence.
SIGNAL_DIRECTIONS = {
    "frozen_position": 1.0,
    "standing_jitter": -1.0,
    "coarse_position": 1.0,
    "riding_speed": 1.0,
    "impossible_jump": 1.0,
    "moving_at_door": 0.5,
    "lonely_pickup": 0.5,
}

# Lower bound on a signal's standard deviation, even if it is constant across legitimate shifts.
MIN_SPREAD = 0.05
IQR_PER_STDDEV = 1.349
SUSPECT_SCORE_THRESHOLD = 8


def score_shifts(points: DataFrame, events: DataFrame) -> DataFrame:
    """Return each shift's ``spoof_score``, in standard deviations, and its ``main_signal``.

    A shift with no evidence of spoofing scores 0. Scores of 8 or more are flagged ``suspected``.
    """
    legs = checkpoint_df(with_legs(points).drop("previous", "slice"))
    observations = union_all(
        [_extract_leg_signals(legs), _extract_event_signals(legs, events)]
    )
    signals = checkpoint_df(_aggregate_shift_signals(observations, legs))
    baselines = signals.groupBy("signal").agg(
        F.percentile_approx("mean", [0.25, 0.5, 0.75]).alias("quartiles"),
        F.avg("variance").alias("noise"),
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    stddev = F.greatest((q3 - q1) / IQR_PER_STDDEV, F.lit(MIN_SPREAD))
    z_score = (F.col("mean") - median) / F.sqrt(
        stddev * stddev + F.col("noise") / F.col("count")
    )
    signal_score = F.greatest(
        z_score * map_literal_values("signal", SIGNAL_DIRECTIONS), F.lit(0)
    )
    # Baselines are safe to broadcast: one row per signal, and the set of signals is fixed.
    return (
        signals.join(F.broadcast(baselines), "signal")
        .groupBy(SHIFT_COLUMNS)
        .agg(
            F.sqrt(F.sum(signal_score * signal_score)).alias("spoof_score"),
            F.max_by("signal", F.nullif(signal_score, F.lit(0))).alias("main_signal"),
        )
        .withColumn("suspected", F.col("spoof_score") >= SUSPECT_SCORE_THRESHOLD)
    )


def _aggregate_shift_signals(observations: DataFrame, points: DataFrame) -> DataFrame:
    """Compute ``count``, ``mean`` and ``variance`` per shift and signal from per-slot sums."""
    slot = time_slot("event_time", SHIFT_GAP_SECONDS).alias("slot")
    sums = {
        name: F.array(F.count(name), F.sum(name), F.sum(F.pow(name, 2)))
        for name in SIGNAL_DIRECTIONS
    }
    slot_sums = observations.groupBy("courier_id", slot).agg(
        *[sums[n].alias(n) for n in SIGNAL_DIRECTIONS]
    )

    def summarise_signal(name: str) -> Column:
        count, total, sum_squares = (F.sum(F.col(name)[i]) for i in range(3))
        mean = F.try_divide(total, count)
        return F.struct(
            F.lit(name).alias("signal"),
            F.nullifzero(count).alias("count"),
            mean.alias("mean"),
            (F.try_divide(sum_squares, count) - mean * mean).alias("variance"),
        )

    return (
        build_shift_slots(points)
        .join(slot_sums, ["courier_id", "slot"])
        .groupBy(SHIFT_COLUMNS)
        .agg(F.array(*map(summarise_signal, SIGNAL_DIRECTIONS)).alias("all"))
        .select(*SHIFT_COLUMNS, F.inline("all"))
    )


def _extract_leg_signals(legs: DataFrame) -> DataFrame:
    """Extract position and speed signals from GPS legs.

    Real receivers jitter when stationary and rarely report low-precision coordinates.
    """
    metres, speed = F.col("metres"), leg_speed()
    is_coarse = [
        F.abs(F.col(c) * 1_000 - F.rint(F.col(c) * 1_000)) < 1e-6
        for c in ("lat", "lon")
    ]
    is_riding = (metres > STATIONARY_METRES) & (speed <= MAX_SPEED)
    has_fix = ~is_zero_position()
    return legs.select(
        "courier_id",
        "event_time",
        F.when(has_fix, metres == 0).cast("double").alias("frozen_position"),
        F.when(has_fix & (metres <= STATIONARY_METRES), F.log1p(metres)).alias(
            "standing_jitter"
        ),
        F.when(has_fix, is_coarse[0] & is_coarse[1])
        .cast("double")
        .alias("coarse_position"),
        F.when(is_riding, F.log(speed)).alias("riding_speed"),
        (speed > MAX_SPEED).cast("double").alias("impossible_jump"),
    )


def _extract_event_signals(legs: DataFrame, events: DataFrame) -> DataFrame:
    """Extract signals from pickup and delivery events matched to GPS pings.

    Legitimate couriers slow down when reporting an event and share pickup locations with others.
    """
    stop_events = events.filter(
        F.col("status").isin("picked_up", "delivered") & F.col("courier_id").isNotNull()
    ).select("courier_id", "status", F.col("event_time").alias("reported_at"))
    pings = legs.select(
        "courier_id",
        "event_time",
        cell_key(grid_cell("lat"), grid_cell("lon")).alias("cell"),
        F.when(leg_speed() <= MAX_SPEED, F.log1p(leg_speed())).alias("moving_at_door"),
    )
    matched_df = nearest_join(
        stop_events.distinct(),
        pings,
        "courier_id",
        "reported_at",
        "event_time",
        PING_MATCH_SECONDS,
    ).filter(F.col("event_time").isNotNull())
    is_pickup = F.col("status") == "picked_up"
    pickup_courier = F.when(is_pickup, F.col("courier_id"))
    cells = matched_df.groupBy("cell").agg(
        (F.min(pickup_courier) == F.max(pickup_courier)).alias("lonely")
    )
    return lookup_join(matched_df, cells, ["cell"]).select(
        "courier_id",
        "event_time",
        "moving_at_door",
        F.when(is_pickup, F.col("lonely")).cast("double").alias("lonely_pickup"),
    )


def gps_spoof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPS spoofing score for each shift."""
    dataset = Dataset(spark, data_dir)
    return score_shifts(dataset.points, dataset.events)
