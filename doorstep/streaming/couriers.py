"""Streaming tables built from the GPS topic: courier positions, area activity and signal loss."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.cleaning.gps import POINT_SCHEMA, filter_usable_pings
from doorstep.dataset import Dataset
from doorstep.feeds import GPS
from doorstep.functions.geo import grid_cell
from doorstep.functions.times import (
    DAY,
    MINUTE,
    add_seconds,
    seconds_between,
    slot_start,
    time_slot,
)
from doorstep.operators.frames import first_per_key, union_all
from doorstep.session import cached, new_scratch_path
from doorstep.sources.keyed import KeyedTable
from doorstep.sources.topics import Topic
from doorstep.sources.versioned import VersionedTable, partition_by_day
from doorstep.streaming.runner import (
    DRAIN,
    Pace,
    consume,
    read_decoded_stream,
    has_passed,
    advance_stream_clock,
)

WINDOW_SECONDS = 5 * MINUTE
LATE_SECONDS = 10 * MINUTE
SILENCE_SECONDS = 5 * MINUTE


def track_courier_positions(
    spark: SparkSession, topic: Topic, folder: str, trigger: Pace = DRAIN
) -> DataFrame:
    """Maintain a table with one row per courier: the latest valid position by event time."""
    positions = VersionedTable(spark, f"{folder}/positions", POINT_SCHEMA)

    def get_latest_positions(pings: DataFrame) -> DataFrame:
        return first_per_key(
            pings, ["courier_id"], [F.desc("event_time"), "lat", "lon"]
        )

    pings = filter_usable_pings(read_decoded_stream(spark, topic, GPS))
    consume(
        pings, lambda df, _: positions.merge(df, get_latest_positions), folder, trigger
    )
    return positions.read()


def count_fleet_windows(
    spark: SparkSession, topic: Topic, folder: str, trigger: Pace = DRAIN
) -> DataFrame:
    """Maintain exact ping, courier and late ping counts per 5-minute window and 1-degree cell.

    A deduplication table tracks the messages and couriers counted in each window. A batch adds only
    those not yet in that table, so redeliveries have no effect and old counts are never recomputed.
    """
    key_schema = "window_start timestamp, area_lat int, area_lon int"
    keys = ["window_start", "area_lat", "area_lon"]
    measures = ["pings", "couriers", "late_pings"]
    counts = KeyedTable(
        spark,
        f"{folder}/windows",
        f"{key_schema}, pings bigint, couriers bigint, late_pings bigint",
        partition_by_day("window_start"),
        sorted_by="window_start",
        key=keys,
    )
    dedup_table = VersionedTable(
        spark,
        f"{folder}/counted",
        f"{key_schema}, measure string, member string",
        partition_by_day("window_start"),
        sorted_by="window_start",
    )

    def process_batch(pings: DataFrame, batch_id: str) -> None:
        is_late = seconds_between("event_time", "publish_time") > LATE_SECONDS
        message_id = F.col("message_id").cast("string")
        members = pings.select(
            slot_start("event_time", WINDOW_SECONDS).alias("window_start"),
            grid_cell("lat", 1).alias("area_lat"),
            grid_cell("lon", 1).alias("area_lon"),
            F.when(~is_late, message_id).alias("pings"),
            F.when(~is_late, F.col("courier_id")).alias("couriers"),
            F.when(is_late, message_id).alias("late_pings"),
        ).unpivot(keys, measures, "measure", "member")
        with cached(
            dedup_table.unseen(members.filter(F.col("member").isNotNull()))
        ) as new_members:
            # Commit counts first: until the members are stored too, a replay finds the same ones.
            if counts.notes.get("batch") != batch_id:
                increments = {
                    name: (F.col("measure") == name).cast("bigint") for name in measures
                }
                counts.merge(
                    new_members.withColumns(increments), sum_measures, batch=batch_id
                )
            dedup_table.append_once(new_members, batch_id)

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(*[F.sum(name).alias(name) for name in measures])

    pings = filter_usable_pings(
        read_decoded_stream(spark, topic, GPS), "message_id", "publish_time"
    )
    consume(pings, process_batch, folder, trigger)
    return counts.read()


def watch_signal_loss(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    trigger: Pace = DRAIN,
    timeout_seconds: int = SILENCE_SECONDS,
) -> DataFrame:
    """Track every gap in a courier's pings that is longer than ``timeout_seconds``.

    Gaps are the only state needed, since a ping can only split the gap that contains it. The table
    therefore also stores the unbounded gaps before each courier's first ping and after the last.
    Every batch scans the latter, one row per courier, so couriers who stop sending are still
    reported. Gaps of up to a day are partitioned by end date, so a ping inside one finds it under
    its own date or the next; the few longer gaps share a partition. Only changed gaps are written.
    """
    key = ["courier_id", "lost_at", "resumed_at"]
    partition = (
        F.when(F.col("resumed_at").isNull(), "open")
        .when(
            seconds_between("lost_at", "resumed_at") <= DAY,
            partition_by_day("resumed_at"),
        )
        .otherwise("long")
    )
    schema = (
        "courier_id string, lost_at timestamp, resumed_at timestamp, reported boolean"
    )
    gaps = KeyedTable(spark, f"{folder}/gaps", schema, partition, "resumed_at", key)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        pings = filter_usable_pings(batch_df)
        scope = gaps.reach(
            pings.select("event_time", "event_time").toDF("lost_at", "resumed_at")
        )
        # Partitions sort by date, so the one after a ping's date is the next that has any gaps.
        partitions = sorted(gaps.partitions | scope.partitions)
        next_days = {
            next_day
            for day, next_day in pairwise(partitions)
            if day in scope.partitions
        }
        candidate_gaps = gaps.read_matching(
            pings,
            ["courier_id"],
            {"open", "long", *scope.partitions, *next_days},
            F.col("resumed_at").isNull() | scope.overlaps("lost_at", "resumed_at"),
        ).drop("reported")
        clock = advance_stream_clock(gaps, batch_df)
        should_report = F.col("lost_at").isNotNull() & (
            F.col("resumed_at").isNotNull()
            | has_passed(add_seconds("lost_at", timeout_seconds), clock)
        )
        timed_out_gaps = (
            gaps.read(["open"])
            .filter(should_report & ~F.col("reported"))
            .drop("reported")
        )
        with cached(candidate_gaps), cached(
            split_gaps(candidate_gaps, pings, timeout_seconds)
        ) as remaining_gaps:
            deletes = candidate_gaps.subtract(remaining_gaps)
            upserts = remaining_gaps.subtract(candidate_gaps).union(
                timed_out_gaps.subtract(deletes)
            )
            gaps.upsert(
                upserts.withColumn("reported", should_report), deletes, clock=clock
            )

    consume(read_decoded_stream(spark, topic, GPS), process_batch, folder, trigger)
    return gaps.read().filter("reported").drop("reported")


def split_gaps(gaps: DataFrame, pings: DataFrame, timeout_seconds: int) -> DataFrame:
    """Split ``gaps`` at ``pings`` and return the remaining gaps; a null endpoint is unbounded.

    No gap longer than the timeout fits within a ``timeout_seconds`` slot, so only each slot's first
    and last pings are kept. The rows sorted per courier are thus bounded by time, not ping volume.
    """
    split_points = (
        pings.groupBy("courier_id", time_slot("event_time", timeout_seconds))
        .agg(
            F.array_distinct(F.array(F.min("event_time"), F.max("event_time"))).alias(
                "ends"
            )
        )
        .select("courier_id", F.explode("ends").alias("lost_at"))
    )
    existing_gaps = gaps.select(
        "courier_id", "lost_at", F.struct("resumed_at").alias("gap")
    )
    new_courier_gaps = (
        pings.select("courier_id")
        .distinct()
        .join(gaps.filter(F.col("resumed_at").isNull()), "courier_id", "left_anti")
        .withColumn("gap", F.struct(F.lit(None).cast("timestamp").alias("resumed_at")))
    )
    window = Window.partitionBy("courier_id").orderBy("lost_at", F.col("gap").isNull())
    enclosing_gap = F.last("gap", ignorenulls=True).over(window)
    gap_seconds = seconds_between("lost_at", "resumed_at")
    return (
        union_all([existing_gaps, new_courier_gaps, split_points])
        .withColumns(
            {"enclosing": enclosing_gap, "next_cut": F.lead("lost_at").over(window)}
        )
        .filter(F.col("enclosing").isNotNull())
        .withColumn("resumed_at", F.least("next_cut", "enclosing.resumed_at"))
        .filter(gap_seconds.isNull() | (gap_seconds > timeout_seconds))
        .select("courier_id", "lost_at", "resumed_at")
    )


def stream_courier_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available GPS messages and return each courier's last known position."""
    topic = Dataset(spark, data_dir).topic(GPS)
    return track_courier_positions(spark, topic, new_scratch_path(spark, "positions"))


def stream_fleet_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available GPS messages and return the counts per window and area."""
    topic = Dataset(spark, data_dir).topic(GPS)
    return count_fleet_windows(spark, topic, new_scratch_path(spark, "fleet-windows"))


def stream_signal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available GPS messages and return the signal gaps."""
    topic = Dataset(spark, data_dir).topic(GPS)
    return watch_signal_loss(spark, topic, new_scratch_path(spark, "signal-loss"))
