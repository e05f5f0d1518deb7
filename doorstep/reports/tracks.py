"""Courier GPS track reports: distances, shifts, stops and encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.cleaning.gps import (
    SHIFT_COLUMNS,
    SHIFT_GAP_SECONDS,
    STATIONARY_METRES,
    is_valid_leg,
    build_shift_slots,
    filter_valid_pings,
    join_latest_status,
    with_legs,
)
from doorstep.cleaning.status import filter_known_orders
from doorstep.dataset import Dataset
from doorstep.feeds import GPS
from doorstep.functions.columns import sum_or_zero
from doorstep.functions.geo import is_zero_position
from doorstep.functions.times import (
    MINUTE,
    seconds_between,
    slots_between,
    time_slot,
    utc_day,
)
from doorstep.operators.frames import union_all
from doorstep.operators.proximity import find_nearby_pairs

MIN_STOP_SECONDS = 5 * MINUTE
CONTACT_METRES = 50
CONTACT_SECONDS = 60


def gps_status_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid ping to its courier's single latest status as of the ping time."""
    dataset = Dataset(spark, data_dir)
    events = filter_known_orders(dataset.events, dataset.orders)
    return join_latest_status(
        filter_valid_pings(dataset.landed(GPS).drop("file_name")), events
    )


def compute_daily_distance(points: DataFrame) -> DataFrame:
    """Sum metres and seconds per courier and day, excluding signal gaps and implausible jumps.

    A leg is attributed to the day on which it ends. Every point except a courier's first ends a
    leg, so skipped legs can be derived from the point count without looking across gaps.
    """
    is_valid = is_valid_leg()
    daily_totals = (
        with_legs(points)
        .groupBy("courier_id", utc_day("event_time").alias("work_date"))
        .agg(
            F.count("*").alias("point_count"),
            sum_or_zero(F.when(is_valid, F.col("metres")), "double").alias(
                "distance_m"
            ),
            sum_or_zero(F.when(is_valid, F.col("seconds")), "double").alias(
                "tracked_seconds"
            ),
            F.count_if(is_valid).alias("good_legs"),
        )
    )
    is_first_day = F.col("work_date") == F.min("work_date").over(
        Window.partitionBy("courier_id")
    )
    skipped_legs = F.col("point_count") - F.col("good_legs") - is_first_day.cast("int")
    return daily_totals.withColumn("skipped_legs", skipped_legs).drop("good_legs")


def courier_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distance travelled per courier and day."""
    return compute_daily_distance(Dataset(spark, data_dir).thinned_pings)


def sessionize_shifts(points: DataFrame, events: DataFrame) -> DataFrame:
    """Sessionize points into shifts on a 30-minute gap and count delivered orders per shift."""
    delivery_events = events.filter(F.col("status") == "delivered").withColumn(
        "slot", time_slot("event_time", SHIFT_GAP_SECONDS)
    )
    in_shift = F.col("event_time").between(F.col("shift_start"), F.col("shift_end"))
    return (
        build_shift_slots(points)
        .join(delivery_events, ["courier_id", "slot"], "left")
        .groupBy(SHIFT_COLUMNS)
        .agg(F.count_distinct(F.when(in_shift, F.col("order_id"))).alias("delivered"))
    )


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the working shifts of all couriers."""
    dataset = Dataset(spark, data_dir)
    ping_times = dataset.pings.select("courier_id", "event_time").distinct()
    return sessionize_shifts(ping_times, dataset.events)


def measure_utilisation(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute minutes worked and the fraction spent carrying an order, per courier and day.

    A minute counts as worked if it has a ping or is part of a trip. Overlapping trips count once.
    """
    online_minutes = pings.select(
        "courier_id", time_slot("event_time", MINUTE).alias("minute")
    )
    busy_minutes = trips.select(
        "courier_id",
        F.explode(slots_between("picked_up_at", "delivered_at", MINUTE)).alias(
            "minute"
        ),
        F.lit(True).alias("busy"),
    )
    work_date = utc_day(F.timestamp_seconds(F.col("minute") * MINUTE))
    return (
        union_all([online_minutes, busy_minutes])
        .groupBy("courier_id", "minute")
        .agg(F.bool_or("busy").alias("busy"))
        .groupBy("courier_id", work_date.alias("work_date"))
        .agg(
            F.count("*").alias("worked_minutes"), F.count("busy").alias("busy_minutes")
        )
        .withColumn("utilisation", F.col("busy_minutes") / F.col("worked_minutes"))
    )


def courier_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of working time that couriers spend on deliveries."""
    dataset = Dataset(spark, data_dir)
    return measure_utilisation(dataset.pings, dataset.trips)


def find_stops(points: DataFrame) -> DataFrame:
    """Find runs of near-stationary points that last at least five minutes.

    Runs are detected per time slice and then merged. Only runs that meet the minimum duration or
    may continue in an adjacent slice reach the merge, leaving a few rows per courier and slice.
    """
    is_stationary = F.coalesce(F.col("metres") <= STATIONARY_METRES, F.lit(False))
    slice_window = Window.partitionBy("courier_id", "slice").orderBy("event_time")
    meets_min_duration = (
        seconds_between("first.event_time", "ended_at") >= MIN_STOP_SECONDS
    )
    candidate_runs = (
        with_legs(points)
        .withColumns(
            {
                "still": is_stationary,
                "run": F.count_if(~is_stationary).over(slice_window),
                "ends_slice": F.lead("event_time").over(slice_window).isNull(),
            }
        )
        .filter("still")
        .groupBy("courier_id", "slice", "run")
        .agg(
            F.min("previous").alias("first"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("steps"),
            F.bool_or("ends_slice").alias("ends_slice"),
        )
        .filter(meets_min_duration | (F.col("run") == 0) | F.col("ends_slice"))
    )
    courier_window = Window.partitionBy("courier_id").orderBy("ended_at")
    is_new_stop = (
        ~F.lag("ended_at").over(courier_window).eqNullSafe(F.col("first.event_time"))
    )
    return (
        candidate_runs.withColumn("opens", is_new_stop)
        .withColumn("stop", F.count_if("opens").over(courier_window))
        .groupBy("courier_id", "stop")
        .agg(
            F.min("first").alias("first"),
            F.max("ended_at").alias("ended_at"),
            (F.sum("steps") + 1).alias("point_count"),
        )
        .filter(meets_min_duration)
        .select(
            "courier_id",
            F.col("first.event_time").alias("started_at"),
            "ended_at",
            "point_count",
            "first.lat",
            "first.lon",
        )
    )


def courier_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location, start and end of each courier stop."""
    return find_stops(Dataset(spark, data_dir).thinned_pings)


def resample_by_minute(points: DataFrame) -> DataFrame:
    """Resample courier positions to whole minutes, interpolating linearly along valid legs only."""
    leg_start = F.when(is_valid_leg(), F.col("previous.event_time")).otherwise(
        F.col("event_time")
    )
    is_interpolated = F.col("minute_at") != F.col("event_time")
    leg_fraction = seconds_between("previous.event_time", "minute_at") / F.col(
        "seconds"
    )
    previous = F.col("previous")
    position_cols = [
        F.when(
            is_interpolated,
            previous[axis] + (F.col(axis) - previous[axis]) * leg_fraction,
        )
        .otherwise(F.col(axis))
        .alias(axis)
        for axis in ("lat", "lon")
    ]
    return (
        with_legs(points)
        .withColumn("leg_start", leg_start)
        .withColumn(
            "minute", F.explode(slots_between("leg_start", "event_time", MINUTE))
        )
        .withColumn("minute_at", F.timestamp_seconds(F.col("minute") * MINUTE))
        .filter((F.col("minute_at") > F.col("leg_start")) | ~is_interpolated)
        .select(
            "courier_id",
            "minute_at",
            *position_cols,
            is_interpolated.alias("interpolated"),
        )
    )


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all courier tracks to one-minute intervals."""
    return resample_by_minute(Dataset(spark, data_dir).thinned_pings)


def find_encounters(points: DataFrame) -> DataFrame:
    """Count contacts within 50 metres and one minute, per courier pair and day."""
    nonzero_points = points.filter(~is_zero_position())
    courier_cols = ("courier_id", "other_courier_id")
    return (
        find_nearby_pairs(nonzero_points, "courier_id", CONTACT_METRES, CONTACT_SECONDS)
        .groupBy(
            F.least(*courier_cols).alias("courier_a"),
            F.greatest(*courier_cols).alias("courier_b"),
            utc_day("event_time").alias("contact_date"),
        )
        .agg(
            F.count("*").alias("contacts"),
            F.min("event_time").alias("first_contact"),
            F.max("event_time").alias("last_contact"),
        )
    )


def courier_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily encounters between pairs of couriers."""
    return find_encounters(Dataset(spark, data_dir).points)
