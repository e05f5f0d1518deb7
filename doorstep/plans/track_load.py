"""Incrementally load landed GPS files into a persistent track table, exactly once per file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.cleaning.gps import POINT_SCHEMA, deduplicate_pings, filter_usable_pings
from doorstep.feeds import GPS
from doorstep.functions.columns import evaluate_once
from doorstep.functions.geo import is_valid_position
from doorstep.functions.times import parse_file_timestamp, parse_iso_timestamp
from doorstep.session import cached, run_concurrently
from doorstep.sources.keyed import KeyedTable
from doorstep.sources.landing import LandingFolder
from doorstep.sources.ledger import FileLedger
from doorstep.sources.versioned import VersionedTable, partition_by_day

log = logging.getLogger(__name__)


class TrackStore:
    """GPS tables under ``path``: ``track``, partitioned by event date, and the ``set_aside`` quarantine.

    Each table commits the batch ID atomically with its rows, so an interrupted load can be retried
    without double-counting any file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.track = KeyedTable(
            spark,
            f"{path}/track",
            f"{POINT_SCHEMA}, copies bigint",
            partition_by_day("event_time"),
            sorted_by="event_time",
            key=["courier_id", "event_time"],
        )
        self.set_aside = VersionedTable(
            spark,
            f"{path}/set_aside",
            f"{GPS.schema}, file_name string, reason string",
            partition_by_day(parse_file_timestamp("file_name")),
        )
        self._ledger = FileLedger(spark, f"{path}/files")

    def load_new_files(self, landing_path: str) -> list[str]:
        """Merge files that have not been loaded yet and return their names.

        Only track points with pings in those files are upserted, even for late-arriving data.
        """
        folder = LandingFolder(self.spark, landing_path, GPS)

        def load_batch(file_names: list[str], batch_number: int) -> None:
            raw_df = folder.read(file_names, with_file_name=True)
            batch_id = str(batch_number)
            run_concurrently(
                self.spark,
                lambda: self._merge_pings(raw_df, batch_id),
                lambda: self.set_aside.append_once(_get_invalid_rows(raw_df), batch_id),
            )

        loaded_files = self._ledger.load_new(folder, load_batch)
        log.info("loaded %d new GPS files", len(loaded_files))
        return loaded_files

    def _merge_pings(self, raw_df: DataFrame, batch_id: str) -> None:
        if self.track.notes.get("batch") != batch_id:
            with cached(
                filter_usable_pings(raw_df).withColumn(
                    "copies", F.lit(1).cast("bigint")
                )
            ) as pings_df:
                self.track.merge(
                    pings_df, lambda df: deduplicate_pings(df, "copies"), batch=batch_id
                )


def _get_invalid_rows(raw_df: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("courier_id").isNull(), "no_courier")
        .when(~F.coalesce(is_valid_position(), F.lit(False)), "invalid_position")
        .when(parse_iso_timestamp("ts").isNull(), "unreadable_time")
    )
    return raw_df.withColumn("reason", evaluate_once(reason)).filter(
        F.col("reason").isNotNull()
    )
