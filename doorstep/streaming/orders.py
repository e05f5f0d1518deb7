"""Streaming tables built from the status topic: curated events, order states and overdue alerts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.orders import clean_orders
from doorstep.cleaning.status import EVENT_SCHEMA, validate_events, parse_status_events
from doorstep.dataset import Dataset
from doorstep.feeds import STATUS
from doorstep.functions.statuses import (
    TERMINAL_STATUSES,
    EVENT_STATUSES,
    UNKNOWN,
    lifecycle_step,
    map_status,
)
from doorstep.functions.times import MINUTE, add_seconds
from doorstep.session import cached, new_scratch_path, run_concurrently
from doorstep.sources.keyed import KeyedTable
from doorstep.sources.topics import MESSAGE_SCHEMA, Topic
from doorstep.sources.versioned import (
    VersionedTable,
    partition_by_day,
    partition_by_id_block,
)
from doorstep.streaming.runner import (
    DRAIN,
    Pace,
    consume,
    read_decoded_stream,
    has_passed,
    advance_stream_clock,
)

DELIVERY_DEADLINE_SECONDS = 20 * MINUTE


def curate_status_stream(
    spark: SparkSession,
    topic: Topic,
    orders: DataFrame,
    folder: str,
    trigger: Pace = DRAIN,
) -> DataFrame:
    """Deduplicate and append valid status events for the curated ``orders``.

    Messages that are rejected, reference an unknown order or have no event time are quarantined
    in the ``set_aside`` table with the corresponding ``reason``.
    """
    events_table = VersionedTable(
        spark,
        f"{folder}/events",
        EVENT_SCHEMA,
        partition_by_day("event_time"),
        sorted_by="event_time",
    )
    quarantine_table = VersionedTable(
        spark,
        f"{folder}/set_aside",
        f"{MESSAGE_SCHEMA}, {STATUS.schema}, reason string",
        partition_by_day("publish_time"),
    )

    def append_batch(decoded_df: DataFrame, batch_id: str) -> None:
        validated_df = validate_events(decoded_df, order_ids_df)
        with cached(
            validated_df.withColumn("reason", F.coalesce("rejection", "reason"))
        ) as validated_df:
            invalid_df = validated_df.filter(F.col("reason").isNotNull())
            valid_df = validated_df.filter(F.col("reason").isNull()).withColumn(
                "status", map_status("status", EVENT_STATUSES)
            )
            run_concurrently(
                spark,
                lambda: quarantine_table.append_once(invalid_df, batch_id),
                lambda: events_table.append_once(
                    events_table.unseen(valid_df), batch_id
                ),
            )

    with cached(orders.select("order_id")) as order_ids_df:
        consume(
            read_decoded_stream(spark, topic, STATUS), append_batch, folder, trigger
        )
    return events_table.read()


def track_order_states(
    spark: SparkSession, topic: Topic, folder: str, trigger: Pace = DRAIN
) -> DataFrame:
    """Track each order's latest known status by event time, so late messages cannot revert it."""
    states_table = _open_order_keyed_table(
        spark,
        f"{folder}/states",
        "order_id bigint, status string, courier_id string, status_time timestamp,"
        " first_time timestamp",
    )
    updates_df = (
        parse_status_events(read_decoded_stream(spark, topic, STATUS))
        .filter(F.col("status") != UNKNOWN)
        .withColumn("first_time", F.col("event_time"))
        .withColumnRenamed("event_time", "status_time")
    )
    consume(
        updates_df,
        lambda batch_df, _: states_table.merge(batch_df, _get_latest_states),
        folder,
        trigger,
    )
    return states_table.read()


def _open_order_keyed_table(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        schema,
        partition_by_id_block("order_id"),
        "order_id",
        key=["order_id"],
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_first = F.struct(
        (-F.unix_micros("status_time")).alias("age"),
        (-lifecycle_step("status")).alias("steps_left"),
        F.col("courier_id").isNull().alias("nameless"),
        F.struct("status", "courier_id", "status_time").alias("state"),
    )
    return (
        states.groupBy("order_id")
        .agg(
            F.min(latest_first).alias("latest"), F.min("first_time").alias("first_time")
        )
        .select("order_id", "latest.state.*", "first_time")
    )


def watch_overdue_deliveries(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    trigger: Pace = DRAIN,
    deadline_seconds: int = DELIVERY_DEADLINE_SECONDS,
) -> DataFrame:
    """Maintain an alert for every order not closed within ``deadline_seconds`` of its pickup.

    In-transit orders are stored as pending alerts, sorted by due time. Each micro-batch raises
    those whose due time the stream clock has passed, even if the order has no new messages. A
    late event can reschedule or retract an alert.
    """
    progress_schema = "order_id bigint, picked_up_at timestamp, closed_at timestamp"
    progress_table = _open_order_keyed_table(
        spark, f"{folder}/progress", progress_schema
    )
    alerts_table = KeyedTable(
        spark,
        f"{folder}/alerts",
        f"{progress_schema}, due_at timestamp, raised boolean",
        partition_by_day("due_at"),
        sorted_by="due_at",
        key=["order_id", "due_at"],
    )

    def get_at_risk_orders(orders: DataFrame) -> DataFrame:
        deadlines_df = orders.withColumn(
            "due_at", add_seconds("picked_up_at", deadline_seconds)
        )
        closed_late = F.col("closed_at") > F.col("due_at")
        return deadlines_df.filter(F.coalesce(closed_late, F.col("due_at").isNotNull()))

    def update_alerts(decoded_df: DataFrame, _: str) -> None:
        status = F.col("status")
        event_time = F.col("event_time")
        updates_df = (
            parse_status_events(decoded_df)
            .filter(status.isin("picked_up", *TERMINAL_STATUSES))
            .select(
                "order_id",
                F.when(status == "picked_up", event_time).alias("picked_up_at"),
                F.when(status.isin(TERMINAL_STATUSES), event_time).alias("closed_at"),
            )
        )
        previous_clock = alerts_table.notes.get("clock")
        clock = advance_stream_clock(alerts_table, decoded_df)
        with cached(progress_table.current(updates_df)) as previous_df:
            merged_df = _get_earliest_times(updates_df.unionByName(previous_df))
            unchanged_df = _filter_due_alerts(alerts_table, previous_clock, clock).join(
                updates_df, "order_id", "left_anti"
            )
            candidates_df = get_at_risk_orders(merged_df).unionByName(
                unchanged_df.drop("raised")
            )
            is_overdue = has_passed(F.col("due_at"), clock)
            # Write alerts first: until progress is committed, a replay retracts the same alerts.
            alerts_table.upsert(
                candidates_df.withColumn("raised", is_overdue),
                get_at_risk_orders(previous_df),
                clock=clock,
            )
            progress_table.upsert(merged_df)

    consume(read_decoded_stream(spark, topic, STATUS), update_alerts, folder, trigger)
    return (
        alerts_table.read()
        .filter("raised")
        .select("order_id", "picked_up_at", "due_at", "closed_at")
    )


def _filter_due_alerts(
    alerts_table: KeyedTable, start_micros: int | None, end_micros: int | None
) -> DataFrame:
    """Return the alerts due in the stream clock interval ``[start_micros, end_micros)``."""
    due_at = F.col("due_at")
    if start_micros is None:
        alerts_df = alerts_table.read()
    else:
        start_date = date(1970, 1, 1) + timedelta(microseconds=start_micros)
        alerts_df = alerts_table.read(alerts_table.days_from(start_date))
        alerts_df = alerts_df.filter(due_at >= F.timestamp_micros(F.lit(start_micros)))
    return alerts_df.filter(
        due_at < F.timestamp_micros(F.lit(end_micros).cast("bigint"))
    )


def _get_earliest_times(progress_df: DataFrame) -> DataFrame:
    return progress_df.groupBy("order_id").agg(
        F.min("picked_up_at").alias("picked_up_at"),
        F.min("closed_at").alias("closed_at"),
    )


def stream_curated_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the status topic into curated events for the orders in the live order table."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "curated-status")
    orders_df = clean_orders(dataset.live_orders)
    return curate_status_stream(spark, dataset.topic(STATUS), orders_df, folder)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the status topic into the table of current order states."""
    topic = Dataset(spark, data_dir).topic(STATUS)
    return track_order_states(spark, topic, new_scratch_path(spark, "order-states"))


def stream_overdue_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the status topic into the table of overdue alerts."""
    topic = Dataset(spark, data_dir).topic(STATUS)
    return watch_overdue_deliveries(spark, topic, new_scratch_path(spark, "overdue"))
