"""Access to raw feeds and derived entities, backed by a deployment or a directory of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.deliveries import (
    build_order_timeline,
    filter_completed_trips,
    add_trip_locations,
)
from doorstep.cleaning.gps import thinned_pings, deduplicate_pings, filter_usable_pings
from doorstep.cleaning.inventory import (
    clean_inventory,
    build_item_snapshots,
    deduplicate_items,
)
from doorstep.cleaning.orders import clean_orders
from doorstep.cleaning.status import deduplicate_events
from doorstep.deployment import Deployment
from doorstep.feeds import GPS, INVENTORY, ORDERS, STATUS, EventFeed, Feed
from doorstep.functions.columns import blank_to_null
from doorstep.functions.times import parse_file_timestamp
from doorstep.sources.curated import CuratedTable
from doorstep.sources.databases import Source
from doorstep.sources.dropped_files import RAW_FILE_SCHEMA
from doorstep.sources.storage import literal_path
from doorstep.sources.topics import FileTopic, Topic, read_parquet_stream


class TableFolder:
    """Raw feeds stored as ``<data_dir>/<name>.parquet`` tables. See the README for schemas."""

    def __init__(self, data_dir: str):
        self._data_dir = str(data_dir).rstrip("/")

    def path_of(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def source(self, feed: Feed) -> Source | Topic:
        if isinstance(feed, EventFeed):
            return FileTopic(self.path_of(f"{feed.name}_messages"))
        return CuratedTable(
            self.path_of("orders_source" if feed is ORDERS else "inventory_docs")
        )

    def landed(
        self, spark: SparkSession, feed: Feed, file_names: list[str] | None = None
    ) -> DataFrame:
        df = self._read(spark, f"{feed.name}_landed", _landed_schema(feed))
        return (
            df if file_names is None else df.filter(F.col("file_name").isin(file_names))
        )

    def newest_names(self, spark: SparkSession, feed: Feed, limit: int) -> list[str]:
        file_names_df = self.landed(spark, feed).select("file_name").distinct()
        sorted_df = file_names_df.orderBy(
            parse_file_timestamp("file_name").desc_nulls_last(), "file_name"
        )
        return [row.file_name for row in sorted_df.take(limit)]

    def dropped_files(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "csv_files", RAW_FILE_SCHEMA)

    def _read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(literal_path(self.path_of(table)))


class Dataset:
    """Input data for reports. ``data`` is a deployment or a path to a directory of raw tables."""

    def __init__(self, spark: SparkSession, data: str | Deployment):
        self.spark = spark
        self._origin = data if isinstance(data, Deployment) else TableFolder(data)
        self._newest_names: dict[str, list[str]] = {}

    def path_of(self, table: str) -> str:
        """Return the path of ``table`` in the raw table directory."""
        return self._origin.path_of(table)

    def source(self, feed: Feed) -> Source:
        """Return the operational data store for the orders or inventory feed."""
        return self._origin.source(feed)

    def topic(self, feed: EventFeed) -> Topic:
        """Return the feed's message topic."""
        return self._origin.source(feed)

    def landed(self, feed: Feed) -> DataFrame:
        """Read all of the feed's landed files, including a ``file_name`` column."""
        return _blanks_to_null(self._origin.landed(self.spark, feed), feed)

    def landed_stream(self, feed: Feed) -> DataFrame:
        """Stream the feed's landed rows from the raw table directory."""
        path = self.path_of(f"{feed.name}_landed")
        return _blanks_to_null(
            read_parquet_stream(self.spark, path, _landed_schema(feed)), feed
        )

    def newest(self, feed: Feed) -> DataFrame:
        """Read the feed's latest file, without the ``file_name`` column."""
        return self._file(feed, 0)

    def second_newest(self, feed: Feed) -> DataFrame:
        return self._file(feed, 1)

    def newest_stamp(self, feed: Feed) -> Column:
        (file_name,) = self._ranked(feed, 0) or [None]
        return parse_file_timestamp(F.lit(file_name).cast("string"))

    @cached_property
    def live_orders(self) -> DataFrame:
        """Current raw rows of the source orders table."""
        df = self.source(ORDERS).read(self.spark)
        df = df.withColumns(
            dict.fromkeys(ORDERS.columns.keys() - df.columns, F.lit(None))
        )
        typed_cols = [
            F.col(name).try_cast(data_type)
            for name, data_type in ORDERS.columns.items()
        ]
        return _blanks_to_null(df.select(typed_cols), ORDERS)

    @cached_property
    def documents(self) -> DataFrame:
        """Current documents in the source inventory collection."""
        return self.source(INVENTORY).read(self.spark)

    @cached_property
    def dropped_files(self) -> DataFrame:
        """Small files uploaded by individual sites, one row per file with its full content."""
        return self._origin.dropped_files(self.spark)

    @cached_property
    def orders(self) -> DataFrame:
        """Curated orders from the latest snapshot."""
        return clean_orders(self.newest(ORDERS))

    @cached_property
    def items(self) -> DataFrame:
        """One cleaned row per item in the latest snapshot."""
        return deduplicate_items(clean_inventory(self.newest(INVENTORY)))

    @cached_property
    def appearances(self) -> DataFrame:
        """Inventory history with one cleaned row per item and snapshot."""
        return build_item_snapshots(self.landed(INVENTORY))

    @cached_property
    def events(self) -> DataFrame:
        """Deduplicated status events from all files, including those with no matching order."""
        return deduplicate_events(self.landed(STATUS))

    @cached_property
    def pings(self) -> DataFrame:
        """Usable GPS pings from all files, including duplicates."""
        return filter_usable_pings(self.landed(GPS))

    @cached_property
    def thinned_pings(self) -> DataFrame:
        """Pings with few enough duplicates for the leg reports to deduplicate while sorting."""
        return thinned_pings(self.landed(GPS))

    @cached_property
    def points(self) -> DataFrame:
        """Pings deduplicated to one position per courier and timestamp."""
        return deduplicate_pings(self.pings)

    @cached_property
    def timeline(self) -> DataFrame:
        return build_order_timeline(self.orders, self.events)

    @cached_property
    def trips(self) -> DataFrame:
        return filter_completed_trips(self.timeline)

    @cached_property
    def located_trips(self) -> DataFrame:
        return add_trip_locations(self.trips, self.points)

    def _file(self, feed: Feed, rank: int) -> DataFrame:
        """Read a single file, resolving its name first so the scan can skip the other files."""
        df = self._origin.landed(self.spark, feed, self._ranked(feed, rank))
        return _blanks_to_null(df, feed).drop("file_name")

    def _ranked(self, feed: Feed, rank: int) -> list[str]:
        """Return the latest (0) or second-latest (1) file name as a list, empty if missing."""
        if feed.name not in self._newest_names:
            self._newest_names[feed.name] = self._origin.newest_names(
                self.spark, feed, 2
            )
        return self._newest_names[feed.name][rank : rank + 1]


def _landed_schema(feed: Feed) -> str:
    return f"{feed.schema}, file_name string"


def _blanks_to_null(df: DataFrame, feed: Feed) -> DataFrame:
    string_cols = [
        name for name, data_type in feed.columns.items() if data_type == "string"
    ]
    return df.withColumns({name: blank_to_null(name) for name in string_cols})
