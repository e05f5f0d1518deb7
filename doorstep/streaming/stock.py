"""Generate out-of-stock and restock notices from inventory snapshots as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.cleaning.inventory import deduplicate_items, clean_inventory_snapshots
from doorstep.dataset import Dataset
from doorstep.deployment import Deployment
from doorstep.feeds import INVENTORY
from doorstep.operators.frames import union_all
from doorstep.session import cached, new_scratch_path
from doorstep.sources.landing import LandingFolder
from doorstep.sources.ledger import FileLedger
from doorstep.sources.versioned import VersionedTable, partition_by_day
from doorstep.streaming.runner import DRAIN, Pace, consume


class StockAlertTracker:
    """Store a ``raised`` or ``cleared`` notice in ``folder`` when an item's stock alert changes.

    Inventory rows may arrive out of order, split across batches or more than once. Each batch
    recomputes notices from its earliest day onward, which is only the latest day when snapshots
    arrive in order. The only state needed from earlier days is each item's last notice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key_schema = "item_id bigint, snapshot_at timestamp"
        self._appearances = VersionedTable(
            spark,
            f"{folder}/appearances",
            f"{key_schema}, name string, category string, warehouse string, stock_level int,"
            " last_update timestamp, stock_alert_flag boolean",
            partition_by_day("snapshot_at"),
        )
        self.notices = VersionedTable(
            spark,
            f"{folder}/notices",
            f"{key_schema}, notice string, warehouse string, stock_level int",
            partition_by_day("snapshot_at"),
        )

    def update(self, snapshots_df: DataFrame) -> None:
        history_table = self._appearances
        notices_table = self.notices
        merged_days = history_table.merge(
            snapshots_df, lambda df: deduplicate_items(df, "snapshot_at")
        )
        if merged_days:
            affected_days = {
                day for day in history_table.partitions if day >= min(merged_days)
            }
            prior_notices_df = notices_table.read(
                notices_table.partitions - affected_days
            )
            notices_table.commit(
                detect_stock_alert_changes(
                    history_table.read(affected_days), prior_notices_df
                ),
                replacing=affected_days,
            )


def track_stock_alerts(
    landed_df: DataFrame, folder: str, trigger: Pace = DRAIN
) -> DataFrame:
    """Maintain stock notices from a stream of raw inventory rows with a ``file_name`` column."""
    tracker = StockAlertTracker(landed_df.sparkSession, folder)
    consume(
        clean_inventory_snapshots(landed_df),
        lambda batch_df, _: tracker.update(batch_df),
        folder,
        trigger,
    )
    return tracker.notices.read()


def watch_landed_stock(
    spark: SparkSession, landing_folder: str, folder: str, trigger: Pace = DRAIN
) -> DataFrame:
    """Maintain stock notices as inventory files arrive in a landing folder.

    Spark's file source cannot see completion markers, so each micro-batch uses a file ledger to
    find new, complete snapshots. If another writer marks a directory complete after its last part
    file was detected, it is loaded with the next file arrival or at the end of the run.
    """
    tracker = StockAlertTracker(spark, folder)
    ledger = FileLedger(spark, f"{folder}/files")
    landing = LandingFolder(spark, landing_folder, INVENTORY)

    def load_snapshots(file_names: list[str], _: int) -> None:
        with cached(
            clean_inventory_snapshots(landing.read(file_names, with_file_name=True))
        ) as snapshots_df:
            tracker.update(snapshots_df)

    consume(
        landing.arrivals(),
        lambda *_: ledger.load_new(landing, load_snapshots),
        folder,
        trigger,
    )
    ledger.load_new(landing, load_snapshots)
    return tracker.notices.read()


def detect_stock_alert_changes(
    snapshots_df: DataFrame, prior_notices_df: DataFrame
) -> DataFrame:
    """Return the snapshot rows where an item's alert flag differs from its previous value."""
    initial_state_df = prior_notices_df.groupBy("item_id").agg(
        F.max_by(F.col("notice") == "raised", "snapshot_at").alias("stock_alert_flag")
    )
    item_window = Window.partitionBy("item_id").orderBy(
        F.asc_nulls_first("snapshot_at")
    )
    alert_flag = F.col("stock_alert_flag")
    return (
        union_all([snapshots_df, initial_state_df])
        .withColumn("was", F.lag(alert_flag, default=False).over(item_window))
        .filter(F.col("snapshot_at").isNotNull() & (alert_flag != F.col("was")))
        .withColumn("notice", F.when(alert_flag, "raised").otherwise("cleared"))
    )


def stream_stock_alerts(spark: SparkSession, data_dir: str | Deployment) -> DataFrame:
    """Stream the landed inventory into the table of stock notices."""
    folder = new_scratch_path(spark, "stock-notices")
    if isinstance(data_dir, Deployment):
        return watch_landed_stock(spark, data_dir.layout.landing(INVENTORY), folder)
    return track_stock_alerts(Dataset(spark, data_dir).landed_stream(INVENTORY), folder)
