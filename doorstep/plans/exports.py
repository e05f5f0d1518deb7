"""Export the orders table and the inventory collection as timestamped CSV snapshots."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from doorstep.dataset import Dataset
from doorstep.feeds import INVENTORY, ORDERS, Feed
from doorstep.functions.columns import evaluate_once
from doorstep.functions.json_text import (
    extract_field_texts,
    extract_raw_number,
    parse_json_map,
)
from doorstep.operators.frames import create_report_df
from doorstep.plans.layout import StorageLayout
from doorstep.session import new_scratch_path
from doorstep.sources.databases import Source
from doorstep.sources.landing import LandingFolder, Snapshot

log = logging.getLogger(__name__)

STORE_ID = "_id"
PREVIEW_ROWS = 5


class ExportError(RuntimeError):
    """Raised when an export fails to read its source or write its snapshot."""


@dataclass(frozen=True)
class ExportReport:
    """Result of an export. An empty source writes no snapshot, so the previous one stays current."""

    feed: str
    snapshot: Snapshot | None = None
    preview: list[Row] = field(default_factory=list)

    def summary(self) -> dict:
        return {
            "feed": self.feed,
            "outcome": "success" if self.snapshot else "empty",
            "record_count": self.snapshot.record_count if self.snapshot else 0,
            "snapshot_path": self.snapshot.path if self.snapshot else None,
        }


def export_sources(
    spark: SparkSession,
    layout: StorageLayout,
    orders: Source | None,
    inventory: Source | None,
) -> list[ExportReport]:
    """Export orders and then inventory, skipping any source that is None."""
    exports = ((export_orders, orders), (export_inventory, inventory))
    return [
        export_fn(spark, source, layout)
        for export_fn, source in exports
        if source is not None
    ]


def export_orders(
    spark: SparkSession,
    source: Source,
    layout: StorageLayout,
    at: datetime | None = None,
) -> ExportReport:
    """Write a full snapshot of the raw orders table."""
    with _wrap_export_errors(ORDERS):
        orders_df = source.read(spark)
        if orders_df.isEmpty():
            return _report_empty_export(ORDERS)
        snapshot = LandingFolder(spark, layout.landing(ORDERS), ORDERS).write(
            orders_df, at
        )
    log.info("exported %d orders to %s", snapshot.record_count, snapshot.path)
    return ExportReport(ORDERS.name, snapshot)


def export_inventory(
    spark: SparkSession,
    source: Source,
    layout: StorageLayout,
    at: datetime | None = None,
) -> ExportReport:
    """Write a full snapshot of the inventory collection, with one row per document."""
    with _wrap_export_errors(INVENTORY):
        items_df = flatten_documents(source.read(spark), INVENTORY)
        if items_df is None:
            return _report_empty_export(INVENTORY)
        snapshot = LandingFolder(spark, layout.landing(INVENTORY), INVENTORY).write(
            items_df, at
        )
        preview = items_df.take(PREVIEW_ROWS)
    log.info(
        "exported %d items to %s, such as %s",
        snapshot.record_count,
        snapshot.path,
        preview,
    )
    return ExportReport(INVENTORY.name, snapshot, preview)


def flatten_documents(documents_df: DataFrame, feed: Feed) -> DataFrame | None:
    """Flatten each JSON object in ``doc`` into string columns, or return None if there are none.

    The feed's columns come first, followed by extra keys found in any document, excluding the
    database ``_id``. Nested values remain JSON strings, and numbers in the extra columns keep
    their original formatting.
    """
    parsed_df = documents_df.select(
        "doc", evaluate_once(parse_json_map("doc")).alias("entries")
    ).filter(F.col("entries").isNotNull())
    key_rows = (
        parsed_df.select(F.explode_outer(F.map_keys("entries"))).distinct().collect()
    )
    if not key_rows:
        return None
    extra_keys = sorted({key for (key,) in key_rows} - {None, STORE_ID, *feed.columns})
    field_exprs = extract_field_texts("doc", "entries", feed.columns)
    field_exprs |= {
        name: extract_raw_number("doc", "entries", name) for name in extra_keys
    }
    return parsed_df.select(*[expr.alias(name) for name, expr in field_exprs.items()])


def _report_empty_export(feed: Feed) -> ExportReport:
    log.warning("the %s source is empty; no snapshot was written", feed.name)
    return ExportReport(feed.name)


@contextmanager
def _wrap_export_errors(feed: Feed) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise ExportError(f"the {feed.name} export failed") from error


def orders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders table and return the new snapshot's rows."""
    layout = StorageLayout(new_scratch_path(spark, "orders-export"))
    export_orders(spark, Dataset(spark, data_dir).source(ORDERS), layout)
    folder = LandingFolder(spark, layout.landing(ORDERS), ORDERS)
    return folder.read(folder.names())


def inventory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inventory collection and return the new snapshot's inventory columns."""
    layout = StorageLayout(new_scratch_path(spark, "inventory-export"))
    export_inventory(spark, Dataset(spark, data_dir).source(INVENTORY), layout)
    folder = LandingFolder(spark, layout.landing(INVENTORY), INVENTORY)
    return folder.read(folder.names())


def source_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both exports and return one summary row per export."""
    dataset = Dataset(spark, data_dir)
    layout = StorageLayout(new_scratch_path(spark, "exports"))
    reports = export_sources(
        spark, layout, dataset.source(ORDERS), dataset.source(INVENTORY)
    )
    return create_report_df(
        spark,
        [report.summary().values() for report in reports],
        "feed string, outcome string, record_count bigint, snapshot_path string",
    )
