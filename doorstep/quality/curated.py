"""Audit the stored curated tables for data quality issues that remain after cleaning.

Each table is scanned once and pre-aggregated on the columns its rules use, so a hot item key or a
heavily duplicated row is reduced to a single row before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.feeds import FEEDS, GPS, INVENTORY, ORDERS, STATUS, Feed
from doorstep.functions.columns import sum_or_zero
from doorstep.operators.frames import lookup_join, union_all
from doorstep.plans.layout import StorageLayout


def audit_stored_tables(spark: SparkSession, layout: StorageLayout) -> DataFrame:
    """Run a read-only audit of the four curated tables as of the last refresh."""
    return audit_curated(*[layout.table(feed).read(spark) for feed in FEEDS])


def audit_curated(
    orders_df: DataFrame,
    inventory_df: DataFrame,
    status_df: DataFrame,
    gps_df: DataFrame,
) -> DataFrame:
    """Return ``checked_rows`` and ``failed_rows`` per ``table_name`` and ``rule``.

    Both counts are 0 for an empty table. A row may fail several rules, and duplicate checks count
    every occurrence, including the first.
    """
    return union_all(
        [
            _audit_orders(orders_df, inventory_df),
            _audit_inventory(inventory_df),
            _audit_status(status_df, orders_df),
            _audit_gps(gps_df),
        ]
    )


def _audit_orders(orders_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    not_null_rules = {
        "no_id": "order_id",
        "no_time": "order_ts",
        "no_value": "total_order_value",
    }
    null_flags = [
        F.isnull(column).alias(rule) for rule, column in not_null_rules.items()
    ]
    known_items_df = inventory_df.select(
        "item_id", F.lit(True).alias("known")
    ).distinct()
    counts_df = lookup_join(
        orders_df.groupBy("item_id", *null_flags).count(), known_items_df, ["item_id"]
    )
    violations = {rule: F.col(rule) for rule in not_null_rules}
    return _evaluate_rules(
        ORDERS, counts_df, **violations, unknown_item=F.isnull("known")
    )


def _audit_inventory(inventory_df: DataFrame) -> DataFrame:
    item_counts_df = inventory_df.groupBy("item_id").agg(
        F.count("*").alias("count"),
        F.count_if(F.isnull("last_update")).alias("undated"),
        F.count_if(F.col("stock_level") < 0).alias("negative"),
    )
    return _aggregate_rule_counts(
        INVENTORY,
        item_counts_df,
        no_id=_row_count_if(F.isnull("item_id")),
        no_time=F.col("undated"),
        negative_stock=F.col("negative"),
        repeated_id=_row_count_if(F.isnotnull("item_id") & (F.col("count") > 1)),
    )


def _audit_status(status_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    order_times_df = orders_df.groupBy("order_id").agg(
        F.min("order_ts").alias("order_ts")
    )
    return _evaluate_rules(
        STATUS,
        lookup_join(
            status_df.groupBy(status_df.columns).count(), order_times_df, ["order_id"]
        ),
        no_courier=F.isnull("courier_id"),
        no_time=F.isnull("ts"),
        before_order=F.col("ts") < F.col("order_ts"),
        repeated_row=F.col("count") > 1,
    )


def _audit_gps(gps_df: DataFrame) -> DataFrame:
    return _evaluate_rules(
        GPS,
        gps_df.groupBy(gps_df.columns).count(),
        no_courier=F.isnull("courier_id"),
        no_time=F.isnull("event_time"),
        no_status=F.isnull("status"),
        repeated_row=F.col("count") > 1,
    )


def _row_count_if(condition: Column) -> Column:
    return F.when(condition, F.col("count"))


def _evaluate_rules(
    feed: Feed, counts_df: DataFrame, **violations: Column
) -> DataFrame:
    """Count checked and failed rows for rules where each group passes or fails as a whole."""
    return _aggregate_rule_counts(
        feed,
        counts_df,
        **{rule: _row_count_if(condition) for rule, condition in violations.items()},
    )


def _aggregate_rule_counts(
    feed: Feed, counts_df: DataFrame, **failed_counts: Column
) -> DataFrame:
    totals_df = counts_df.agg(
        F.lit(feed.name).alias("table_name"),
        sum_or_zero("count").alias("checked_rows"),
        *[sum_or_zero(count).alias(rule) for rule, count in failed_counts.items()],
    )
    by_rule_df = totals_df.unpivot(
        ["table_name", "checked_rows"], list(failed_counts), "rule", "failed_rows"
    )
    return by_rule_df.select("table_name", "rule", "checked_rows", "failed_rows")
