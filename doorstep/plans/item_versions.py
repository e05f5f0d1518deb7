"""Maintain item history as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.cleaning.inventory import build_item_snapshots
from doorstep.dataset import Dataset
from doorstep.feeds import INVENTORY
from doorstep.functions.times import parse_file_timestamp
from doorstep.session import new_scratch_path
from doorstep.sources.landing import LandingFolder, stamp_of
from doorstep.sources.versioned import VersionedTable, partition_by_day

TRACKED_COLUMNS = ["name", "category", "warehouse", "stock_level"]


def get_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the SCD2 table, partitioned by end date so merges can skip closed versions."""
    return VersionedTable(
        spark,
        path,
        "item_id bigint, valid_from timestamp, valid_to timestamp, name string, category string,"
        " warehouse string, stock_level int",
        partition_by_day("valid_to"),
    )


def merge_landing_folder(table: VersionedTable, landing_path: str) -> int:
    """Merge new snapshots from an inventory landing folder without reading those already loaded."""
    folder = LandingFolder(table.spark, landing_path, INVENTORY)
    excluded_times = {
        None,
        *(datetime.fromtimestamp(ts, UTC) for ts in table.notes.get("stamps", ())),
    }
    new_files = folder.names(lambda name: stamp_of(name) not in excluded_times)
    return merge_snapshots(table, folder.read(new_files, with_file_name=True))


def merge_snapshots(table: VersionedTable, landed_df: DataFrame) -> int:
    """Merge snapshots whose timestamps are not yet in ``table`` and return how many were merged.

    A version spans consecutive snapshots in which the item is present and unchanged. To handle a
    late-arriving snapshot, versions that extend past it are exploded into one row per snapshot
    and rebuilt.
    """
    # Safe to collect: one name and timestamp per file, no larger than a landing folder listing.
    files_df = landed_df.select("file_name").distinct()
    file_times = dict(
        files_df.select(
            "*", F.unix_seconds(parse_file_timestamp("file_name"))
        ).collect()
    )
    loaded_times = table.notes.get("stamps", [])
    new_times = sorted(set(file_times.values()) - {None, *loaded_times})
    if not new_times:
        return 0
    rebuild_start = max(
        (ts for ts in loaded_times if ts < new_times[0]), default=new_times[0]
    )
    rebuild_times = [ts for ts in loaded_times if ts >= rebuild_start]

    affected_partitions = table.days_from(
        datetime.fromtimestamp(new_times[0], UTC).date()
    )
    existing_df = table.read(affected_partitions)
    is_unaffected = F.coalesce(F.unix_seconds("valid_to") < new_times[0], F.lit(False))
    snapshot_ts = F.timestamp_seconds("stamp")
    exploded_df = (
        existing_df.filter(~is_unaffected)
        .withColumn("stamp", F.explode(F.lit(rebuild_times).cast("array<bigint>")))
        .filter(
            (snapshot_ts >= F.col("valid_from"))
            & F.coalesce(snapshot_ts < F.col("valid_to"), F.lit(True))
        )
        .withColumn(
            "since",
            F.when(F.col("stamp") == rebuild_start, F.col("valid_from")).otherwise(
                snapshot_ts
            ),
        )
    )
    new_files = [name for name, ts in file_times.items() if ts in new_times]
    incoming_df = (
        build_item_snapshots(landed_df.filter(F.col("file_name").isin(new_files)))
        .withColumn("stamp", F.unix_seconds("snapshot_at"))
        .withColumnRenamed("snapshot_at", "since")
    )
    columns = ["item_id", "stamp", "since", *TRACKED_COLUMNS]
    snapshots_df = exploded_df.select(columns).unionByName(incoming_df.select(columns))
    versions_df = _build_scd2_versions(
        snapshots_df, sorted([*rebuild_times, *new_times])
    )
    table.commit(
        versions_df.unionByName(existing_df.filter(is_unaffected)),
        replacing=affected_partitions,
        stamps=sorted([*loaded_times, *new_times]),
    )
    return len(new_times)


def _build_scd2_versions(
    snapshots_df: DataFrame, snapshot_times: list[int]
) -> DataFrame:
    """Collapse consecutive unchanged snapshots of each item into SCD2 versions.

    An item appears at most once per snapshot, which bounds the window partition size.
    """
    times_array = F.lit(snapshot_times).cast("array<bigint>")
    item_window = Window.partitionBy("item_id").orderBy("stamp")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    is_same_version = (F.lag("next_stamp").over(item_window) == F.col("stamp")) & (
        F.lag(tracked_values).over(item_window) == tracked_values
    )
    next_snapshot_ts = F.get(
        times_array, F.array_position(times_array, F.col("stamp")).cast("int")
    )
    return (
        snapshots_df.withColumn("next_stamp", next_snapshot_ts)
        .withColumn("opens", F.when(is_same_version, None).otherwise(F.col("since")))
        .withColumn("valid_from", F.max("opens").over(item_window))
        .groupBy("item_id", "valid_from", *TRACKED_COLUMNS)
        .agg(F.timestamp_seconds(F.max_by("next_stamp", "stamp")).alias("valid_to"))
    )


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from older snapshots, merge in the latest one and return the result."""
    dataset = Dataset(spark, data_dir)
    table = get_history_table(spark, new_scratch_path(spark, "inventory-history"))
    landed_df = dataset.landed(INVENTORY)
    merge_snapshots(
        table,
        landed_df.filter(
            parse_file_timestamp("file_name") < dataset.newest_stamp(INVENTORY)
        ),
    )
    merge_snapshots(table, landed_df)
    return table.read()
