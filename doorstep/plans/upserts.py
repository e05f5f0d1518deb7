"""Upsert the current source data into the stored orders and inventory tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.inventory import clean_inventory, deduplicate_items
from doorstep.cleaning.messages import decode_documents
from doorstep.cleaning.orders import curate_orders, drop_reason, get_latest_order_rows
from doorstep.dataset import Dataset
from doorstep.feeds import INVENTORY
from doorstep.operators.frames import RowCountObserver
from doorstep.session import new_scratch_path
from doorstep.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

ORDER_ACTIONS = ("inserted", "updated", "unchanged", "retained", "deleted")
ITEM_ACTIONS = ("inserted", "updated", "kept")


def get_merged_orders_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the merged orders table, where ``action`` is each row's last merge action."""
    return VersionedTable(
        spark,
        path,
        "order_id bigint, customer_id bigint, item_id bigint, quantity int, price double,"
        " status string, order_ts timestamp, note string, total_order_value decimal(21,2),"
        " action string",
    )


def get_merged_inventory_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the merged inventory table, where ``action`` is each row's last merge action."""
    return VersionedTable(
        spark,
        path,
        "item_id bigint, name string, category string, warehouse string, stock_level int,"
        " last_update timestamp, stock_alert_flag boolean, action string",
    )


def merge_orders(table: VersionedTable, raw_df: DataFrame) -> dict[str, int]:
    """Merge raw source orders into ``table`` and return the row count per merge action.

    Orders purged from the source are retained. Orders still in the source with a test or null
    status are deleted.
    """
    value_struct = F.struct(*table.schema.names[1:-1])
    latest_df = get_latest_order_rows(raw_df.filter(F.col("order_id").isNotNull()))
    source_df = curate_orders(latest_df.withColumn("refusal", drop_reason())).select(
        "order_id", "refusal", value_struct.alias("new")
    )
    old = F.col("old")
    new = F.col("new")
    is_rejected = F.col("refusal").isNotNull()
    action = (
        F.when(is_rejected, "deleted")
        .when(new.isNull(), "retained")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged_df = (
        table.read()
        .select("order_id", value_struct.alias("old"))
        .join(source_df, "order_id", "full")
        .filter(old.isNotNull() | ~is_rejected)
        .select("order_id", F.coalesce(new, old).alias("row"), action.alias("action"))
    )
    return _write_and_count_actions(
        table, merged_df.select("order_id", "row.*", "action"), ORDER_ACTIONS
    )


def merge_inventory(table: VersionedTable, raw_df: DataFrame) -> dict[str, int]:
    """Upsert raw inventory into ``table``, updating a row only if the source row is newer."""
    value_struct = F.struct(*table.schema.names[1:-1])
    source_df = deduplicate_items(clean_inventory(raw_df)).select(
        "item_id", value_struct.alias("new")
    )
    old, new = F.col("old"), F.col("new")
    is_newer = F.coalesce(
        new.last_update > old.last_update, new.last_update.isNotNull()
    )
    action = (
        F.when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
    )
    merged_df = (
        table.read()
        .select("item_id", value_struct.alias("old"))
        .join(source_df, "item_id", "full")
        .withColumn("action", action)
        .withColumn("row", F.when(F.col("action") == "kept", old).otherwise(new))
    )
    return _write_and_count_actions(
        table, merged_df.select("item_id", "row.*", "action"), ITEM_ACTIONS
    )


def _write_and_count_actions(
    table: VersionedTable, merged_df: DataFrame, actions: tuple[str, ...]
) -> dict[str, int]:
    observer = RowCountObserver(
        merged_df, **{name: F.count_if(F.col("action") == name) for name in actions}
    )
    table.overwrite(observer.frame.filter(F.col("action") != "deleted"))
    counts = {name: observer[name] for name in actions}
    log.info("merged: %s", counts)
    return counts


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the curated orders, upsert the live orders and return the result."""
    dataset = Dataset(spark, data_dir)
    table = get_merged_orders_table(spark, new_scratch_path(spark, "merged-orders"))
    orders_with_id_df = dataset.orders.filter(F.col("order_id").isNotNull())
    table.overwrite(orders_with_id_df.withColumn("action", F.lit("inserted")))
    merge_orders(table, dataset.live_orders)
    return table.read()


def inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the curated items, upsert the live documents and return the result."""
    dataset = Dataset(spark, data_dir)
    table = get_merged_inventory_table(
        spark, new_scratch_path(spark, "merged-inventory")
    )
    table.overwrite(dataset.items.withColumn("action", F.lit("inserted")))
    merge_inventory(table, decode_documents(dataset.documents, INVENTORY))
    return table.read()
