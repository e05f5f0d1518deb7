"""Build a deployment's recurring reports from previously loaded data.

Reports read only the landing folders and curated tables, so each can run independently without
access to the sources. Reruns are idempotent: four reports overwrite their tables, and the stock
notifications resume from where they left off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.deliveries import build_order_timeline
from doorstep.cleaning.orders import get_dropped_order_rows
from doorstep.dataset import Dataset
from doorstep.deployment import Deployment
from doorstep.feeds import FEEDS, INVENTORY, ORDERS
from doorstep.functions.columns import sum_or_zero
from doorstep.operators.frames import union_all
from doorstep.plans.end_to_end import Sources, run_from_sources
from doorstep.plans.layout import StorageLayout
from doorstep.reports.sales import summarize_orders_by_day
from doorstep.reports.tracks import courier_daily_distance
from doorstep.session import new_scratch_path, run_concurrently
from doorstep.sources.curated import CuratedTable
from doorstep.streaming.stock import watch_landed_stock


@dataclass(frozen=True)
class ReportSpec:
    """Configuration for writing and summarizing a report.

    ``store`` writes the report to a folder and returns its stored rows. The summary groups them
    by the ``label`` column, counts them and sums the ``amount`` column.
    """

    store: Callable[[SparkSession, Deployment, str], DataFrame]
    label: str
    amount: str


def _overwrite_and_read(folder: str, df: DataFrame) -> DataFrame:
    table = CuratedTable(folder)
    table.overwrite(df)
    return table.read(df.sparkSession)


def _write_daily_orders(
    spark: SparkSession, site: Deployment, folder: str
) -> DataFrame:
    return _overwrite_and_read(
        folder, summarize_orders_by_day(site.layout.table(ORDERS).read(spark))
    )


def _write_timeline(spark: SparkSession, site: Deployment, folder: str) -> DataFrame:
    orders_df = site.layout.table(ORDERS).read(spark)
    return _overwrite_and_read(
        folder, build_order_timeline(orders_df, Dataset(spark, site).events)
    )


def _write_daily_distance(
    spark: SparkSession, site: Deployment, folder: str
) -> DataFrame:
    return _overwrite_and_read(folder, courier_daily_distance(spark, site))


def _write_quarantine(spark: SparkSession, site: Deployment, folder: str) -> DataFrame:
    return _overwrite_and_read(
        folder, get_dropped_order_rows(Dataset(spark, site).newest(ORDERS))
    )


def _write_stock_notifications(
    spark: SparkSession, site: Deployment, folder: str
) -> DataFrame:
    return watch_landed_stock(spark, site.layout.landing(INVENTORY), folder)


REPORTS = {
    "daily_order_summary": ReportSpec(_write_daily_orders, "status", "order_value"),
    "order_timeline": ReportSpec(_write_timeline, "last_status", "event_count"),
    "courier_daily_distance": ReportSpec(
        _write_daily_distance, "work_date", "distance_m"
    ),
    "orders_quarantine": ReportSpec(_write_quarantine, "reason", "quantity"),
    "stream_stock_alerts": ReportSpec(
        _write_stock_notifications, "notice", "stock_level"
    ),
}


def write_reports(
    spark: SparkSession, site: Deployment, report_names: Sequence[str] | None = None
) -> DataFrame:
    """Write the named reports (all by default) and summarize their stored rows by label.

    Reports run concurrently, and a failure in one does not prevent the others from finishing.
    """

    def write_and_summarize(name: str) -> DataFrame:
        report = REPORTS[name]
        label = F.coalesce(F.col(report.label).cast("string"), F.lit("none"))
        total = sum_or_zero(report.amount, "double")
        return (
            report.store(spark, site, site.layout.report(name))
            .groupBy(F.lit(name).alias("report"), label.alias("label"))
            .agg(F.count("*").alias("row_count"), total.alias("total"))
        )

    jobs = [
        partial(write_and_summarize, name)
        for name in dict.fromkeys(report_names or REPORTS)
    ]
    return union_all(run_concurrently(spark, *jobs))


def sources_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four sources into a new scratch directory, then write and summarize all reports."""
    dataset = Dataset(spark, data_dir)
    sources = {feed.name: dataset.source(feed) for feed in FEEDS}
    site = Deployment(StorageLayout(new_scratch_path(spark, "reports")), sources)
    run_from_sources(spark, Sources(**site.sources), site.layout)
    return write_reports(spark, site)
