"""Land event topics as timestamped CSV batches and store rejected messages as dead letters."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.messages import get_accepted_rows, get_rejected_messages
from doorstep.dataset import Dataset
from doorstep.feeds import EVENT_FEEDS, GPS, STATUS, EventFeed
from doorstep.operators.frames import union_all
from doorstep.session import new_scratch_path, run_concurrently
from doorstep.sources.landing import LandingFolder, Snapshot, stamp_of
from doorstep.sources.topics import MESSAGE_SCHEMA, Topic
from doorstep.sources.versioned import VersionedTable, partition_by_day
from doorstep.streaming.runner import DRAIN, Pace, consume, read_decoded_stream

log = logging.getLogger(__name__)


def open_dead_letter_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the consumer's dead-letter table in ``folder``, which stores payloads unmodified."""
    schema = f"{MESSAGE_SCHEMA}, reason string"
    return VersionedTable(
        spark, f"{folder}/dead_letters", schema, partition_by_day("publish_time")
    )


def land_events(
    spark: SparkSession,
    topic: Topic,
    feed: EventFeed,
    landing_folder: str,
    consumer_folder: str,
    trigger: Pace | None = None,
) -> list[Snapshot]:
    """Write one CSV snapshot per micro-batch with accepted messages, and return the snapshots.

    ``trigger`` defaults to the feed's timing. Duplicate and late events are not filtered out.
    Each snapshot gets a later timestamp than any in the folder, which preserves ordering even
    when a fast drain pushes timestamps ahead of the wall clock. If the feed lands extra fields,
    they are appended after its declared columns.
    """
    folder = LandingFolder(spark, landing_folder, feed)
    dead_letters = open_dead_letter_table(spark, consumer_folder)
    snapshots: list[Snapshot] = []

    def write_batch(decoded_df: DataFrame, batch_id: str) -> None:
        keys = F.map_keys("further") if feed.lands_further_keys else F.array()
        keys_df = decoded_df.select("rejection", F.explode_outer(keys).alias("key"))
        is_accepted = F.col("rejection").isNull()
        summary_df = keys_df.agg(
            F.bool_or(is_accepted), F.bool_or(~is_accepted), F.collect_set("key")
        )
        has_accepted, has_rejected, extra_fields = summary_df.first()
        if has_rejected:
            dead_letters.append_once(get_rejected_messages(decoded_df), batch_id)
        if not has_accepted:
            return
        if not snapshots and folder.names(lambda name: batch_id in name):
            log.info("batch %s had already landed before the last stop", batch_id)
            return
        snapshot_ts = datetime.now(UTC)
        if latest_ts := (
            stamp_of(snapshots[-1].name) if snapshots else folder.latest_stamp()
        ):
            snapshot_ts = max(snapshot_ts, latest_ts + timedelta(seconds=1))
        accepted_df = get_accepted_rows(decoded_df, feed, sorted(extra_fields))
        snapshots.append(folder.write(accepted_df, snapshot_ts, f"_{batch_id}"))
        log.info("landed %d rows in %s", snapshots[-1].record_count, snapshots[-1].path)

    trigger = trigger or Pace(
        feed.flush_seconds, feed.run_seconds, stop_when_drained=True
    )
    messages_df = read_decoded_stream(spark, topic, feed, feed.lands_further_keys)
    consume(messages_df, write_batch, consumer_folder, trigger)
    return snapshots


def collect_dead_letters(
    spark: SparkSession,
    topic: Topic,
    feed: EventFeed,
    folder: str,
    trigger: Pace = DRAIN,
) -> DataFrame:
    """Store only the rejected deliveries of a topic, and return one row per rejected message."""
    table = open_dead_letter_table(spark, folder)
    consume(
        get_rejected_messages(read_decoded_stream(spark, topic, feed)),
        table.append_once,
        folder,
        trigger,
    )
    return (
        table.read()
        .groupBy("message_id", "publish_time", "reason", "payload")
        .agg(F.count("*").alias("deliveries"))
        .select(
            F.lit(feed.name).alias("feed"),
            "message_id",
            "publish_time",
            "reason",
            "deliveries",
            F.hex("payload").alias("payload_hex"),
        )
    )


def _drain_to_landing(
    spark: SparkSession, data_dir: str, feed: EventFeed
) -> LandingFolder:
    root = new_scratch_path(spark, f"land-{feed.name}")
    topic = Dataset(spark, data_dir).topic(feed)
    land_events(spark, topic, feed, f"{root}/landing", f"{root}/consumer", DRAIN)
    return LandingFolder(spark, f"{root}/landing", feed)


def land_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the status topic into CSV batches and return all landed rows."""
    folder = _drain_to_landing(spark, data_dir, STATUS)
    return folder.read(folder.names())


def land_gps_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the GPS topic into CSV batches and return all landed rows."""
    folder = _drain_to_landing(spark, data_dir, GPS)
    return folder.read(folder.names())


def gps_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the GPS topic into CSV batches and return the values of fields outside its schema."""
    folder = _drain_to_landing(spark, data_dir, GPS)
    return folder.read_further(folder.names())


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain both topics and return the messages that their consumers reject."""
    dataset = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "dead-letters")
    jobs = [
        lambda feed=feed: collect_dead_letters(
            spark, dataset.topic(feed), feed, f"{root}/{feed.name}"
        )
        for feed in EVENT_FEEDS
    ]
    return union_all(run_concurrently(spark, *jobs))
