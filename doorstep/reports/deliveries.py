"""Order lifecycle and delivery reports derived from status events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.inventory import join_items
from doorstep.dataset import Dataset
from doorstep.functions.columns import sum_money
from doorstep.functions.statuses import UNKNOWN, lifecycle_step
from doorstep.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    seconds_between,
    time_slot,
    utc_day,
)
from doorstep.operators.components import connected_components
from doorstep.operators.frames import lookup_join
from doorstep.operators.quantiles import summarize_percentiles
from doorstep.operators.sequences import with_neighbours, with_running_total
from doorstep.session import checkpoint_df

ON_TIME_SECONDS = 30 * MINUTE
MAX_OPEN_SECONDS = 4 * HOUR

START_STATUS = "start"
ALLOWED_TRANSITIONS = {
    START_STATUS: ("picked_up", "cancelled"),
    "picked_up": ("in_transit", "delivered", "cancelled"),
    "in_transit": ("in_transit", "delivered", "cancelled"),
}


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per curated order with its courier, milestones and last reported status."""
    return Dataset(spark, data_dir).timeline


def summarize_delivery_times(timeline: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize order-to-delivery time, in seconds, per warehouse and day.

    Includes the mean, exact percentiles and the number of on-time deliveries.
    """
    seconds = F.col("seconds")
    delivered_orders = timeline.select(
        "item_id",
        utc_day("order_ts").alias("order_date"),
        seconds_between("order_ts", "delivered_at").alias("seconds"),
    ).filter(seconds >= 0)
    summary = summarize_percentiles(
        join_items(delivered_orders, items, "warehouse"),
        ["warehouse", "order_date"],
        "seconds",
        percents={"median_seconds": 50, "p95_seconds": 95},
        sums={
            "deliveries": F.lit(1),
            "on_time": (seconds <= ON_TIME_SECONDS).cast("int"),
            "total_seconds": seconds,
        },
    )
    return summary.select(
        "warehouse",
        "order_date",
        "deliveries",
        "on_time",
        (F.col("total_seconds") / F.col("deliveries")).alias("mean_seconds"),
        "median_seconds",
        "p95_seconds",
    )


def delivery_time_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time statistics per warehouse and day."""
    dataset = Dataset(spark, data_dir)
    return summarize_delivery_times(dataset.timeline, dataset.items)


def build_daily_courier_scorecard(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate pickups, deliveries, cancellations and delivered value per courier and day.

    Only curated orders are counted.
    """
    statuses = ("picked_up", "delivered", "cancelled")
    order_activity = (
        events.filter(F.col("courier_id").isNotNull())
        .groupBy("order_id", "courier_id", utc_day("event_time").alias("work_date"))
        .agg(
            *[
                F.bool_or(F.col("status") == status).alias(status)
                for status in statuses
            ],
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    order_values = orders.select("order_id", "total_order_value")
    return (
        lookup_join(order_activity, order_values, ["order_id"], "inner")
        .groupBy("courier_id", "work_date")
        .agg(
            *[F.count_if(status).alias(status) for status in statuses],
            sum_money(F.when(F.col("delivered"), F.col("total_order_value"))).alias(
                "delivered_value"
            ),
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
    )


def courier_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity metrics for each courier."""
    dataset = Dataset(spark, data_dir)
    return build_daily_courier_scorecard(dataset.events, dataset.orders)


def find_open_order_peaks(timeline: DataFrame, items: DataFrame) -> DataFrame:
    """Find peak concurrent open orders per warehouse and day, measured at each order placement.

    An order is open until it is delivered or cancelled, for four hours at most. The open count is
    a running total of +1/-1 deltas, which avoids a self-join on orders.
    """
    expiry = add_seconds("order_ts", MAX_OPEN_SECONDS)
    intervals = timeline.select(
        "item_id",
        "order_ts",
        F.least("delivered_at", "cancelled_at", expiry).alias("closed_at"),
    ).filter(F.col("closed_at") > F.col("order_ts"))
    boundary_events = F.stack(F.lit(2), "order_ts", F.lit(1), "closed_at", F.lit(-1))
    deltas = (
        join_items(intervals, items, "warehouse")
        .select("warehouse", boundary_events.alias("at", "change"))
        .groupBy("warehouse", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
    )
    open_counts = with_running_total(
        deltas,
        "warehouse",
        [F.col("at")],
        time_slot("at", HOUR),
        value="change",
        name="open",
    )
    peak_sort_key = F.struct((-F.col("open")).alias("rank"), "at")
    return (
        open_counts.filter(F.col("opened") > 0)
        .groupBy("warehouse", utc_day("at").alias("order_date"))
        .agg(
            F.sum("opened").alias("opened"),
            F.max("open").alias("peak_open"),
            F.min(peak_sort_key)["at"].alias("peak_at"),
        )
    )


def open_order_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of open orders for each warehouse."""
    dataset = Dataset(spark, data_dir)
    return find_open_order_peaks(dataset.timeline, dataset.items)


def count_transitions(events: DataFrame) -> DataFrame:
    """Compute the count and mean duration of each status transition, and flag allowed ones.

    Several couriers can report the same status for an order at the same timestamp. These events
    are aggregated first: one counts as a transition from the previous status, and the rest as
    zero-duration self-transitions.
    """
    grouped_events = (
        events.filter(F.col("status") != UNKNOWN)
        .groupBy(
            "order_id", "event_time", lifecycle_step("status").alias("step"), "status"
        )
        .agg(F.count("*").alias("reports"))
    )
    elapsed = seconds_between("previous.event_time", "event_time")
    incoming_transition = [
        F.coalesce("previous.status", F.lit(START_STATUS)),
        F.lit(1).cast("bigint"),
        elapsed,
    ]
    self_transition = [F.col("status"), F.col("reports") - 1, F.lit(0.0)]
    allowed_pairs = [
        f"{src} {dst}" for src, dsts in ALLOWED_TRANSITIONS.items() for dst in dsts
    ]
    return (
        with_neighbours(
            grouped_events, "order_id", "event_time", ["step", "status", "reports"]
        )
        .select(
            "order_id",
            F.col("status").alias("to_status"),
            F.stack(F.lit(2), *incoming_transition, *self_transition).alias(
                "from_status", "count", "seconds"
            ),
        )
        .filter(F.col("count") > 0)
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("count").alias("transitions"),
            F.count_distinct("order_id").alias("order_count"),
            (F.sum("seconds") / F.sum("count")).alias("mean_seconds"),
        )
        .withColumn(
            "allowed", F.concat_ws(" ", "from_status", "to_status").isin(allowed_pairs)
        )
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition statistics across all orders."""
    return count_transitions(Dataset(spark, data_dir).events)


def group_warehouses_by_shared_couriers(
    timeline: DataFrame, items: DataFrame
) -> DataFrame:
    """Group warehouses that share couriers, directly or transitively, into pools.

    Each courier adds edges only from their minimum warehouse to each warehouse they served, which
    yields the same connected components as adding an edge for every pair.
    """
    assigned_orders = timeline.filter(F.col("courier_id").isNotNull()).select(
        "item_id", "courier_id"
    )
    courier_warehouses = checkpoint_df(
        join_items(assigned_orders, items, "warehouse")
        .drop("item_id")
        .dropna()
        .distinct()
    )
    home_warehouses = courier_warehouses.groupBy("courier_id").agg(
        F.min("warehouse").alias("home")
    )
    edges = lookup_join(courier_warehouses, home_warehouses, ["courier_id"]).select(
        F.col("home").alias("a"), F.col("warehouse").alias("b")
    )
    pools = connected_components(edges.distinct()).toDF(
        "warehouse", "pool", "pool_warehouses"
    )
    courier_counts = (
        home_warehouses.groupBy(F.col("home").alias("warehouse"))
        .count()
        .join(pools, "warehouse")
        .groupBy("pool")
        .agg(F.sum("count").alias("pool_couriers"))
    )
    return lookup_join(pools, courier_counts, ["pool"])


def warehouse_courier_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools of warehouses that share couriers and must be staffed together."""
    dataset = Dataset(spark, data_dir)
    return group_warehouses_by_shared_couriers(dataset.timeline, dataset.items)
