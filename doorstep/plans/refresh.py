"""Full refresh of the four curated tables from the landing folders.

Each step is idempotent: it overwrites its table using only its inputs, so an interrupted refresh
can simply be rerun. Each step returns its row counts by stage. Orders and status events are cached
between counting and cleaning; the GPS data is too large to cache and is read twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.gps import (
    count_fanout,
    filter_valid_pings,
    join_latest_status,
    join_all_statuses,
)
from doorstep.cleaning.inventory import clean_inventory
from doorstep.cleaning.orders import clean_orders
from doorstep.cleaning.status import clean_status_events
from doorstep.feeds import GPS, INVENTORY, ORDERS, STATUS, Feed
from doorstep.operators.frames import RowCountObserver
from doorstep.plans.layout import StorageLayout
from doorstep.session import cached, run_concurrently
from doorstep.sources.landing import LandingFolder

log = logging.getLogger(__name__)

Counts = dict[str, int]


def refresh_all(
    spark: SparkSession,
    layout: StorageLayout,
    every_batch: bool = False,
    infer_types: bool = False,
    current_status_only: bool = False,
) -> Counts:
    """Refresh orders, status events and GPS in order; inventory is independent and runs concurrently."""

    def refresh_dependent_tables() -> Counts:
        return {
            **refresh_orders(spark, layout, infer_types),
            **refresh_status(spark, layout, every_batch),
            **refresh_gps(spark, layout, every_batch, current_status_only),
        }

    dependent_counts, inventory_counts = run_concurrently(
        spark, refresh_dependent_tables, lambda: refresh_inventory(spark, layout)
    )
    return dependent_counts | inventory_counts


def refresh_orders(
    spark: SparkSession, layout: StorageLayout, infer_types: bool = False
) -> Counts:
    """Refresh curated orders from the latest snapshot, preserving columns outside the schema."""
    folder = LandingFolder(spark, layout.landing(ORDERS), ORDERS)
    latest_file = folder.newest()
    raw_df = (
        folder.read_inferred(latest_file)
        if infer_types
        else folder.read([latest_file], keep_extra=True)
    )
    with cached(raw_df):
        loaded_count = raw_df.count()
        written_count = layout.table(ORDERS).overwrite(clean_orders(raw_df))
    return _log_counts(orders_loaded=loaded_count, orders_written=written_count)


def refresh_inventory(spark: SparkSession, layout: StorageLayout) -> Counts:
    """Refresh curated inventory from the latest snapshot."""
    observer = RowCountObserver(_load(spark, layout, INVENTORY))
    written_count = layout.table(INVENTORY).overwrite(clean_inventory(observer.frame))
    return _log_counts(
        inventory_loaded=observer["rows"], inventory_written=written_count
    )


def refresh_status(
    spark: SparkSession, layout: StorageLayout, every_batch: bool = False
) -> Counts:
    """Refresh status events from the latest batch or all batches, validated against curated orders."""
    orders_df = layout.table(ORDERS).read(spark)
    with cached(_load(spark, layout, STATUS, every_batch)) as raw_df:
        loaded_count, order_count = run_concurrently(
            spark, raw_df.count, orders_df.count
        )
        written_count = layout.table(STATUS).overwrite(
            clean_status_events(raw_df, orders_df)
        )
    return _log_counts(
        status_loaded=loaded_count,
        orders_written=order_count,
        status_written=written_count,
    )


def refresh_gps(
    spark: SparkSession,
    layout: StorageLayout,
    every_batch: bool = False,
    current_status_only: bool = False,
) -> Counts:
    """Refresh GPS pings from the latest batch or all batches, joined to curated status events.

    By default, each ping fans out to one row per status event of its courier. With
    ``current_status_only``, each ping appears once, with the courier's status as of the ping time.
    """
    events_df = layout.table(STATUS).read(spark)
    raw_df = _load(spark, layout, GPS, every_batch)
    loaded_count, valid_count, fanout_count = count_fanout(raw_df, events_df)
    if current_status_only:
        timestamped_df = events_df.filter(F.col("ts").isNotNull()).withColumnRenamed(
            "ts", "event_time"
        )
        curated_df = join_latest_status(
            filter_valid_pings(raw_df), timestamped_df
        ).drop("order_id", "status_time")
    else:
        curated_df = join_all_statuses(
            filter_valid_pings(raw_df), events_df, fanout_count
        )
    written_count = layout.table(GPS).overwrite(curated_df)
    return _log_counts(
        gps_loaded=loaded_count, gps_valid=valid_count, gps_written=written_count
    )


def _load(
    spark: SparkSession, layout: StorageLayout, feed: Feed, every_batch: bool = False
) -> DataFrame:
    folder = LandingFolder(spark, layout.landing(feed), feed)
    return folder.read(folder.names() if every_batch else [folder.newest()])


def _log_counts(**counts: int) -> Counts:
    log.info("refreshed: %s", counts)
    return counts
