"""Run a streaming query in micro-batches, for a fixed duration or until its backlog is drained."""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep.cleaning.messages import decode_messages, with_extra_fields
from doorstep.feeds import Feed
from doorstep.session import cached
from doorstep.sources.topics import Topic
from doorstep.sources.versioned import VersionedTable

POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Pace:
    """Trigger a micro-batch every ``flush_seconds`` for ``run_seconds``, then drain the backlog.

    ``run_seconds`` may be 0 to only drain the backlog, or infinite to run until interrupted. With
    ``stop_when_drained`` the run also ends at the first trigger with no new data. An interrupt
    ends only the timed phase, so the remaining backlog is still processed.
    """

    flush_seconds: float
    run_seconds: float
    stop_when_drained: bool = False


DRAIN = Pace(flush_seconds=0, run_seconds=0)


def read_decoded_stream(
    spark: SparkSession, topic: Topic, feed: Feed, include_extra_fields: bool = False
) -> DataFrame:
    """Stream a topic decoded into the feed's columns. Only rejected messages keep their payload.

    A micro-batch comes from a few files or broker partitions of arbitrary size. Decoding costs
    far more than shuffling the bytes, so messages are rebalanced first.
    """
    decoded_df = decode_messages(
        topic.stream(spark).hint("rebalance", "message_id"), feed
    )
    if include_extra_fields:
        decoded_df = with_extra_fields(decoded_df, feed)
    return decoded_df.withColumn(
        "payload", F.when(F.col("rejection").isNotNull(), F.col("payload"))
    )


def consume(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    folder: str,
    trigger: Pace,
) -> None:
    """Call ``handler(df, batch_id)`` per micro-batch, resuming from the checkpoint in ``folder``.

    After a restart, the last micro-batch may be replayed with the same rows and batch ID.
    """

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers reset with a new checkpoint, so prefix them with the persistent query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df):
            handler(batch_df, f"{query_id[:8]}-{batch_number:06d}")

    writer = stream_df.writeStream.foreachBatch(handle_batch)
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    if trigger.run_seconds > 0:
        interval = f"{trigger.flush_seconds * 1_000:.0f} milliseconds"
        with suppress(KeyboardInterrupt):
            _run_for_a_while(writer.trigger(processingTime=interval).start(), trigger)
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _run_for_a_while(query: StreamingQuery, trigger: Pace) -> None:
    deadline = time.monotonic() + trigger.run_seconds
    try:
        while time.monotonic() < deadline and not query.awaitTermination(POLL_SECONDS):
            status = query.status
            is_idle = not (status["isTriggerActive"] or status["isDataAvailable"])
            if (
                trigger.stop_when_drained
                and is_idle
                and status["message"].startswith("Waiting")
            ):
                break
        # Let any in-flight micro-batch finish so it does not have to be reprocessed.
        last_batch_id = _get_last_batch_id(query)
        while (
            query.status["isTriggerActive"]
            and _get_last_batch_id(query) == last_batch_id
        ):
            query.awaitTermination(POLL_SECONDS)
    finally:
        query.stop()


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress and progress["batchId"]


def advance_stream_clock(table: VersionedTable, messages: DataFrame) -> int | None:
    """Return the later of the table's ``clock`` and the max publish time, in epoch microseconds.

    Deadlines use this high-water mark instead of the wall clock, so replays give the same alerts.
    """
    previous_clock = F.lit(table.notes.get("clock")).cast("bigint")
    return messages.agg(
        F.greatest(F.unix_micros(F.max("publish_time")), previous_clock)
    ).first()[0]


def has_passed(deadline: Column, clock: int | None) -> Column:
    return F.coalesce(F.unix_micros(deadline) < F.lit(clock), F.lit(False))
