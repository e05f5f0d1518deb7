"""End-to-end pipeline from the four sources to the four curated tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.dataset import Dataset
from doorstep.feeds import FEEDS, GPS, INVENTORY, ORDERS, STATUS, EventFeed
from doorstep.operators.frames import union_all
from doorstep.plans.exports import export_orders, export_sources
from doorstep.plans.layout import StorageLayout
from doorstep.plans.refresh import Counts, refresh_all, refresh_orders
from doorstep.session import new_scratch_path, run_concurrently
from doorstep.sources.databases import Source
from doorstep.sources.topics import Topic
from doorstep.streaming.landing import land_events
from doorstep.streaming.runner import DRAIN


@dataclass(frozen=True)
class Sources:
    orders: Source
    inventory: Source
    status: Topic
    gps: Topic


def run_from_sources(
    spark: SparkSession, sources: Sources, layout: StorageLayout
) -> Counts:
    """Export both databases and drain both topics, then refresh from all landed event batches.

    The refresh starts only if all ingestion succeeds. The consumers checkpoint their progress, so
    a rerun does not land any message twice.
    """

    def ingest_topic(topic: Topic, feed: EventFeed) -> None:
        land_events(
            spark, topic, feed, layout.landing(feed), layout.consumer(feed), DRAIN
        )

    run_concurrently(
        spark,
        lambda: export_sources(spark, layout, sources.orders, sources.inventory),
        lambda: ingest_topic(sources.status, STATUS),
        lambda: ingest_topic(sources.gps, GPS),
    )
    return refresh_all(spark, layout, every_batch=True)


def summarize_curated(spark: SparkSession, layout: StorageLayout) -> DataFrame:
    """Count the rows in each curated table by status, or by stock alert for inventory."""
    alert_label = F.when(F.col("stock_alert_flag"), "alert").otherwise("no_alert")
    status_label = F.coalesce("status", F.lit("none"))
    labeled_df = union_all(
        layout.table(feed)
        .read(spark)
        .select(
            F.lit(feed.name).alias("table_name"),
            (alert_label if feed is INVENTORY else status_label).alias("label"),
        )
        for feed in FEEDS
    )
    return labeled_df.groupBy("table_name", "label").agg(
        F.count("*").alias("row_count")
    )


def orders_inferred_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders table and refresh its curated table using schema inference."""
    layout = StorageLayout(new_scratch_path(spark, "inferred-orders"))
    export_orders(spark, Dataset(spark, data_dir).source(ORDERS), layout)
    refresh_orders(spark, layout, infer_types=True)
    return layout.table(ORDERS).read(spark)


def sources_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in a new scratch directory and summarize the curated tables."""
    dataset = Dataset(spark, data_dir)
    layout = StorageLayout(new_scratch_path(spark, "end-to-end"))
    sources = Sources(
        orders=dataset.source(ORDERS),
        inventory=dataset.source(INVENTORY),
        status=dataset.topic(STATUS),
        gps=dataset.topic(GPS),
    )
    run_from_sources(spark, sources, layout)
    return summarize_curated(spark, layout)
