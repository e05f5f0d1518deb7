"""Inventory reports: stock alerts, order allocation, stockouts and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.cleaning.inventory import join_items, join_items_as_of_order
from doorstep.dataset import Dataset
from doorstep.feeds import INVENTORY
from doorstep.functions.columns import sum_or_zero
from doorstep.functions.times import (
    DAY,
    MINUTE,
    add_seconds,
    seconds_between,
    time_slot,
)
from doorstep.operators.sequences import with_running_total
from doorstep.session import checkpoint_df

STALE_AFTER_DAYS = 7
DEMAND_DAYS = 14


def _available_stock() -> Column:
    """Return the sellable units, treating negative and null stock levels as zero."""
    return F.greatest("stock_level", F.lit(0)).cast("bigint")


def summarize_stock_alerts(items: DataFrame, as_of: Column) -> DataFrame:
    """Aggregate alerts, negative stock, units and stale records by warehouse and category.

    Staleness is measured relative to ``as_of``.
    """
    is_stale = F.col("last_update").isNull() | (
        seconds_between("last_update", as_of) > STALE_AFTER_DAYS * DAY
    )
    return items.groupBy("warehouse", "category").agg(
        F.count("*").alias("item_count"),
        F.count_if("stock_alert_flag").alias("alerts"),
        (F.count_if("stock_alert_flag") / F.count("*")).alias("alert_share"),
        F.count_if(F.col("stock_level") < 0).alias("negative_stock"),
        sum_or_zero(_available_stock()).alias("units"),
        F.count_if(is_stale).alias("stale"),
    )


def stock_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stock alerts for the latest inventory snapshot."""
    dataset = Dataset(spark, data_dir)
    return summarize_stock_alerts(dataset.items, dataset.newest_stamp(INVENTORY))


def allocate_stock(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Allocate each item's stock to its pending orders in FIFO order, with undated orders last.

    To limit skew on popular items, the running total is bucketed by minute, or by order ID range
    for undated orders.
    """
    pending_orders = orders.filter(
        (F.col("status") == "pending")
        & F.col("order_id").isNotNull()
        & (F.col("quantity") > 0)
    ).select("order_id", "item_id", "quantity", "order_ts")
    is_undated = F.col("order_ts").isNull()
    bucket = F.coalesce(time_slot("order_ts", MINUTE), F.shiftright("order_id", 16))
    cumulative_demand = with_running_total(
        pending_orders,
        "item_id",
        order=[F.asc_nulls_last("order_ts"), F.asc("order_id")],
        slice_of=F.struct(is_undated.alias("undated"), bucket.alias("block")),
        value="quantity",
        name="wanted_so_far",
    )
    remaining_stock = _available_stock() - (F.col("wanted_so_far") - F.col("quantity"))
    allocated = F.greatest(F.least(F.col("quantity"), remaining_stock), F.lit(0))
    return join_items(cumulative_demand, items, "stock_level").select(
        "order_id",
        "item_id",
        "quantity",
        allocated.alias("allocated"),
        (F.col("quantity") - allocated).alias("shortfall"),
    )


def pending_order_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each pending order can be fulfilled from current stock."""
    dataset = Dataset(spark, data_dir)
    return allocate_stock(dataset.orders, dataset.items)


def estimate_days_of_cover(
    items: DataFrame, orders: DataFrame, as_of: Column
) -> DataFrame:
    """Estimate each item's days of cover from its demand in the two weeks before ``as_of``."""
    order_ts = F.col("order_ts")
    is_recent = (order_ts >= add_seconds(as_of, -DEMAND_DAYS * DAY)) & (
        order_ts < as_of
    )
    demand = (
        orders.filter(
            is_recent & (F.col("status") != "cancelled") & (F.col("quantity") > 0)
        )
        .groupBy("item_id")
        .agg(F.sum("quantity").alias("units"))
    )
    return items.join(demand, "item_id", "left").select(
        "item_id",
        "warehouse",
        "stock_level",
        F.coalesce("units", F.lit(0)).alias("units_14d"),
        (_available_stock() * DEMAND_DAYS / F.col("units")).alias("days_of_cover"),
    )


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days of cover per item as of the latest inventory snapshot."""
    dataset = Dataset(spark, data_dir)
    return estimate_days_of_cover(
        dataset.items, dataset.orders, dataset.newest_stamp(INVENTORY)
    )


def find_stockouts(item_snapshots: DataFrame) -> DataFrame:
    """Group each item's consecutive out-of-stock snapshots into stockout periods.

    A snapshot that omits the item does not end its stockout.
    """
    item_window = Window.partitionBy("item_id").orderBy("snapshot_at")
    return (
        item_snapshots.withColumns(
            {
                "spell": F.count_if(~F.col("stock_alert_flag")).over(item_window),
                "next_seen": F.lead("snapshot_at").over(item_window),
            }
        )
        .filter("stock_alert_flag")
        .groupBy("item_id", "spell")
        .agg(
            F.min("snapshot_at").alias("started_at"),
            F.max_by("next_seen", "snapshot_at").alias("ended_at"),
            F.min_by("warehouse", "snapshot_at").alias("warehouse"),
            F.count("*").alias("snapshots"),
        )
        .drop("spell")
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which items were out of stock."""
    return find_stockouts(Dataset(spark, data_dir).appearances)


def check_orders_against_stock(
    orders: DataFrame, item_snapshots: DataFrame
) -> DataFrame:
    """Join each order to the stock level as of its order time and flag oversold orders."""
    valid_orders = orders.filter(F.col("order_id").isNotNull())
    return join_items_as_of_order(
        valid_orders, item_snapshots, "warehouse", "stock_level"
    ).select(
        "order_id",
        "item_id",
        "status",
        "snapshot_at",
        "warehouse",
        "stock_level",
        (F.col("quantity") > F.col("stock_level")).alias("oversold"),
    )


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stock level at the time each curated order was placed."""
    dataset = Dataset(spark, data_dir)
    return check_orders_against_stock(dataset.orders, dataset.appearances)


def reconcile_stock(item_snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile each item's stock change between consecutive snapshots with the units ordered.

    Positive unexplained units are goods received; negative ones are shrinkage. Periods include
    their start and exclude their end. Cancelled and undated orders do not consume stock.
    """
    demand = orders.filter((F.col("status") != "cancelled") & (F.col("quantity") > 0))
    # Both inputs are read several times, so checkpoint the needed columns to clean them only once.
    demand = checkpoint_df(demand.select("item_id", "order_ts", "quantity").dropna())
    stock = checkpoint_df(
        item_snapshots.select("item_id", "snapshot_at", "warehouse", "stock_level")
    )
    period_demand = (
        join_items_as_of_order(demand, stock)
        .groupBy("item_id", F.col("snapshot_at").alias("period_start"))
        .agg(F.sum("quantity").alias("units_ordered"))
    )
    item_window = Window.partitionBy("item_id").orderBy("snapshot_at")
    periods = stock.select(
        "item_id",
        F.col("snapshot_at").alias("period_start"),
        F.lead("snapshot_at").over(item_window).alias("period_end"),
        F.lead("warehouse").over(item_window).alias("warehouse"),
        F.col("stock_level").alias("opening_stock"),
        F.lead("stock_level").over(item_window).alias("closing_stock"),
    ).filter(F.col("period_end").isNotNull())
    stock_change = F.col("closing_stock").cast("bigint") - F.col("opening_stock")
    return (
        periods.join(period_demand, ["item_id", "period_start"], "left")
        .fillna(0, "units_ordered")
        .withColumn("unexplained_units", stock_change + F.col("units_ordered"))
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report goods received and shrinkage between inventory snapshots."""
    dataset = Dataset(spark, data_dir)
    return reconcile_stock(dataset.appearances, dataset.orders)
