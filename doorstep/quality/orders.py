"""Order quality checks: quarantined rows, snapshot diffs and cross-feed reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.deliveries import build_order_timeline
from doorstep.cleaning.orders import clean_orders, get_dropped_order_rows
from doorstep.dataset import Dataset
from doorstep.feeds import ORDERS, STATUS
from doorstep.functions.statuses import TERMINAL_STATUSES
from doorstep.functions.times import parse_iso_timestamp
from doorstep.operators.frames import union_all
from doorstep.session import new_scratch_path
from doorstep.sources.curated import CuratedTable


def quarantine_orders(raw_df: DataFrame, table: CuratedTable) -> int:
    """Overwrite ``table`` with the raw rows dropped by cleaning and return the row count."""
    return table.overwrite(get_dropped_order_rows(raw_df))


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the latest orders snapshot's dropped rows with their drop reasons."""
    table = CuratedTable(new_scratch_path(spark, "orders-quarantine"))
    quarantine_orders(Dataset(spark, data_dir).newest(ORDERS), table)
    return table.read(spark)


def diff_orders(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the orders added, removed or changed between two curated snapshots."""
    compare_columns = [name for name in ORDERS.columns if name != "order_id"]

    def pack_values(orders_df: DataFrame, alias: str) -> DataFrame:
        value_struct = F.struct(*compare_columns, "total_order_value").alias(alias)
        return orders_df.filter(F.col("order_id").isNotNull()).select(
            "order_id", value_struct
        )

    old, new = F.col("was"), F.col("now")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in compare_columns
    ]
    return (
        pack_values(old_df, "was")
        .join(pack_values(new_df, "now"), "order_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "order_id",
            change_type.alias("change"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            old["status"].alias("old_status"),
            new["status"].alias("new_status"),
            old["total_order_value"].alias("old_value"),
            new["total_order_value"].alias("new_value"),
        )
    )


def orders_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between the two latest orders snapshots."""
    dataset = Dataset(spark, data_dir)
    return diff_orders(clean_orders(dataset.second_newest(ORDERS)), dataset.orders)


def classify_orphan_events(
    raw_events_df: DataFrame, latest_snapshot_df: DataFrame, all_snapshots_df: DataFrame
) -> DataFrame:
    """Return the reason, count and time range of events with no curated order, per order ID.

    ``latest_snapshot_df`` is the raw orders snapshot that gets curated, and ``all_snapshots_df``
    contains every raw snapshot.
    """
    reason_by_stage = ["purged", "removed", "curated"]
    stage_dfs = (all_snapshots_df, latest_snapshot_df, clean_orders(latest_snapshot_df))
    order_stages_df = union_all(
        df.select("order_id", F.lit(stage).alias("stage"))
        for stage, df in enumerate(stage_dfs)
    )
    events_df = raw_events_df.select(
        "order_id", parse_iso_timestamp("ts").alias("event_time")
    )
    reason = F.coalesce(F.get(F.lit(reason_by_stage), F.max("stage")), F.lit("unknown"))
    return (
        union_all([events_df, order_stages_df])
        .groupBy("order_id")
        .agg(
            F.when(F.col("order_id").isNull(), "no_id")
            .otherwise(reason)
            .alias("reason"),
            F.count_if(F.col("stage").isNull()).alias("event_rows"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .filter((F.col("event_rows") > 0) & (F.col("reason") != "curated"))
    )


def status_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status events dropped by the referential integrity check, per order ID."""
    dataset = Dataset(spark, data_dir)
    return classify_orphan_events(
        dataset.landed(STATUS), dataset.newest(ORDERS), dataset.landed(ORDERS)
    )


def reconcile_statuses(orders_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Find orders whose status differs from the latest courier status, if either is terminal."""
    order_status = F.col("order_status")
    event_status = F.col("last_status")
    mismatch_type = (
        F.when(order_status == event_status, None)
        .when(
            order_status.isin(TERMINAL_STATUSES) & event_status.isin(TERMINAL_STATUSES),
            "conflict",
        )
        .when(event_status.isin(TERMINAL_STATUSES), "order_behind")
        .when(
            order_status.isin(TERMINAL_STATUSES) & event_status.isNotNull(),
            "events_behind",
        )
        .when(order_status.isin(TERMINAL_STATUSES), "no_events")
    )
    return (
        build_order_timeline(orders_df, events_df, "total_order_value")
        .select(
            "order_id",
            order_status,
            event_status,
            mismatch_type.alias("finding"),
            "total_order_value",
        )
        .filter(F.col("finding").isNotNull())
    )


def order_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status mismatches between the orders table and courier events."""
    dataset = Dataset(spark, data_dir)
    return reconcile_statuses(dataset.orders, dataset.events)
