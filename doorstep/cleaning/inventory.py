"""Clean inventory rows, flag out-of-stock items and deduplicate by item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.columns import evaluate_once
from doorstep.functions.times import (
    DAY,
    parse_day_first_timestamp,
    parse_file_timestamp,
)
from doorstep.operators.asof import asof_join
from doorstep.operators.frames import first_per_key, lookup_join


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Title-case names and categories, parse timestamps and flag zero stock. Drops no rows.

    Null stock is treated as zero and sets the alert flag; negative stock does not.
    """
    stock = F.coalesce("stock_level", F.lit(0))
    return raw.withColumns(
        {
            **{
                col_name: F.initcap(F.trim(col_name))
                for col_name in ("name", "category")
            },
            "stock_level": stock,
            "last_update": parse_day_first_timestamp("last_update"),
            "stock_alert_flag": stock == 0,
        }
    )


def deduplicate_items(inventory: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest cleaned row per item id and ``extra_keys``; break ties by smallest values."""
    tie_breakers = [
        F.asc_nulls_last(name)
        for name in ("stock_level", "name", "category", "warehouse")
    ]
    return first_per_key(
        inventory.filter(F.col("item_id").isNotNull()),
        ["item_id", *extra_keys],
        [F.desc_nulls_last("last_update"), *tie_breakers],
    )


def clean_inventory_snapshots(raw: DataFrame) -> DataFrame:
    """Clean inventory rows and add ``snapshot_at``, the timestamp parsed from ``file_name``.

    Files with the same timestamp form one snapshot; files without a timestamp are skipped.
    """
    timestamped = raw.withColumn(
        "snapshot_at", evaluate_once(parse_file_timestamp("file_name"))
    ).drop("file_name")
    return clean_inventory(timestamped.filter(F.col("snapshot_at").isNotNull()))


def build_item_snapshots(raw: DataFrame) -> DataFrame:
    """Return one cleaned row per item and snapshot."""
    return deduplicate_items(clean_inventory_snapshots(raw), "snapshot_at")


def join_items(df: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """Left join ``columns`` from ``items`` on ``item_id``; they are null for unknown items."""
    return lookup_join(df, items.select("item_id", *columns), ["item_id"])


def join_items_as_of_order(
    orders: DataFrame, item_snapshots: DataFrame, *columns: str
) -> DataFrame:
    """Add ``snapshot_at`` and ``columns`` from the item's latest snapshot at or before the order."""
    item_lookup = item_snapshots.select("item_id", "snapshot_at", *columns)
    return asof_join(
        orders, item_lookup, "item_id", "order_ts", "snapshot_at", slice_seconds=DAY
    )
