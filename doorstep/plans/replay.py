"""Publish stored events as messages and replay them through their consumers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.messages import (
    decode_messages,
    encode_events,
    get_rejected_messages,
    repair_messages,
)
from doorstep.dataset import Dataset
from doorstep.feeds import EVENT_FEEDS, GPS, STATUS, EventFeed
from doorstep.functions.times import parse_iso_timestamp, utc_day
from doorstep.operators.frames import (
    RowCountObserver,
    union_all,
    repartition_small_scan,
)
from doorstep.plans.layout import StorageLayout
from doorstep.session import checkpoint_df, new_scratch_path, run_concurrently
from doorstep.sources.landing import LandingFolder
from doorstep.sources.storage import Folder
from doorstep.sources.topics import FileTopic, Topic
from doorstep.streaming.landing import land_events
from doorstep.streaming.runner import DRAIN

log = logging.getLogger(__name__)

PUBLISHED = "published"


@dataclass(frozen=True)
class ReplaySpec:
    """A feed's events and the empty topic to replay them through."""

    feed: EventFeed
    events: DataFrame
    topic: Topic


@dataclass(frozen=True)
class RepublishResult:
    """The republished events (``sent``), their count and the count of unrepairable messages."""

    sent: DataFrame
    republished: int
    unrepairable: int


def publish_events(events: DataFrame, feed: EventFeed, topic: Topic) -> int:
    """Publish one message per event, including invalid and duplicate events, and return the count."""
    observer = RowCountObserver(encode_events(events, feed))
    topic.publish(observer.frame)
    log.info("published %d %s messages", observer["rows"], feed.name)
    return observer["rows"]


def replay_feeds(
    spark: SparkSession, replays: Sequence[ReplaySpec], layout: StorageLayout
) -> DataFrame:
    """Publish and then land each feed, and count ``published`` and ``landed`` rows per day.

    Feeds run concurrently, and a failure in one does not block the others. A marker file in the
    consumer's directory records a completed publish, so a rerun only lands the remaining messages.
    """

    def replay_feed(replay: ReplaySpec) -> DataFrame:
        feed = replay.feed
        consumer_folder = Folder(spark, layout.consumer(feed))
        if not consumer_folder.exists(PUBLISHED):
            consumer_folder.create(
                PUBLISHED, b"%d" % publish_events(replay.events, feed, replay.topic)
            )
        land_events(
            spark,
            replay.topic,
            feed,
            layout.landing(feed),
            layout.consumer(feed),
            DRAIN,
        )
        landing_folder = LandingFolder(spark, layout.landing(feed), feed)
        dfs_by_stage = {
            "published": replay.events,
            "landed": landing_folder.read(landing_folder.names()),
        }
        return union_all(
            df.select(F.lit(feed.name).alias("feed"), F.lit(stage).alias("side"), "ts")
            for stage, df in dfs_by_stage.items()
        )

    combined_df = union_all(
        run_concurrently(spark, *[partial(replay_feed, replay) for replay in replays])
    )
    return combined_df.groupBy(
        "feed", utc_day(parse_iso_timestamp("ts")).alias("event_date")
    ).agg(
        *[
            F.count_if(F.col("side") == stage).alias(stage)
            for stage in ("published", "landed")
        ]
    )


def _read_published_messages(
    spark: SparkSession, data_dir: str, feed: EventFeed
) -> DataFrame:
    topic = FileTopic(new_scratch_path(spark, f"{feed.name}-topic"))
    publish_events(
        repartition_small_scan(Dataset(spark, data_dir).landed(feed)), feed, topic
    )
    messages_df = decode_messages(topic.read(spark), feed)
    return messages_df.select(F.col("payload").cast("string"), *feed.columns)


def publish_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all landed status events and return the messages with their decoded fields."""
    return _read_published_messages(spark, data_dir, STATUS)


def publish_gps_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all landed GPS pings and return the messages with their decoded fields."""
    return _read_published_messages(spark, data_dir, GPS)


def republish_dead_letters(
    dead_letters_df: DataFrame, feed: EventFeed, topic: Topic
) -> RepublishResult:
    """Deduplicate dead-letter messages and republish the complete events recovered from them."""
    messages_df = checkpoint_df(
        dead_letters_df.select("message_id", "payload").distinct()
    )
    repaired_df = checkpoint_df(repair_messages(messages_df, feed))
    unrepairable_df = messages_df.select("message_id").subtract(
        repaired_df.select("message_id")
    )
    _, republished_count, unrepairable_count = run_concurrently(
        repaired_df.sparkSession,
        lambda: topic.publish(repaired_df),
        repaired_df.count,
        unrepairable_df.count,
    )
    log.info(
        "republished %d events; %d messages are beyond repair",
        republished_count,
        unrepairable_count,
    )
    return RepublishResult(repaired_df, republished_count, unrepairable_count)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected messages from both topics, publish them to retry topics and return them."""
    dataset = Dataset(spark, data_dir)

    def retry_rejected_messages(feed: EventFeed) -> DataFrame:
        retry_topic = FileTopic(new_scratch_path(spark, f"{feed.name}-retry"))
        decoded_df = decode_messages(dataset.topic(feed).read(spark), feed)
        result = republish_dead_letters(
            get_rejected_messages(decoded_df), feed, retry_topic
        )
        return result.sent.select(F.lit(feed.name).alias("feed"), "*")

    return union_all(
        run_concurrently(
            spark, *[partial(retry_rejected_messages, feed) for feed in EVENT_FEEDS]
        )
    )


def publish_and_land_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both event feeds through new topics and reconcile published and landed counts."""
    dataset = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "replay")
    replays = [
        ReplaySpec(
            feed,
            repartition_small_scan(dataset.landed(feed)),
            FileTopic(f"{root}/topics/{feed.name}"),
        )
        for feed in EVENT_FEEDS
    ]
    return replay_feeds(spark, replays, StorageLayout(root))
