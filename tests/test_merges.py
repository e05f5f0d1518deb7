"""Tests that incremental jobs produce the same table however the input is split across runs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from doorstep.cleaning.messages import decode_documents
from doorstep.dataset import Dataset
from doorstep.feeds import INVENTORY, ORDERS, STATUS
from doorstep.plans import compaction, item_versions, sql, upserts
from doorstep.plans.status_history import backfill_status_history
from doorstep.plans.track_load import TrackStore
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    write_files,
    frame,
    collect_rows,
    count_parquet_rows,
    parse_utc,
)
from tests.conftest import Interrupted


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def test_merge_orders_returns_action_counts_and_is_idempotent(
    spark, folder, stop_before_commit
):
    def create_orders_df(**statuses):
        rows = [
            (ord(key), 1, 1, 1, 2.0, status, None, None)
            for key, status in statuses.items()
        ]
        return frame(spark, rows, ORDERS.schema)

    def get_table():
        return upserts.get_merged_orders_table(spark, f"{folder}/orders")

    upserts.merge_orders(
        get_table(),
        create_orders_df(a="pending", b="pending", c="pending", d="pending"),
    )
    batch_df = create_orders_df(
        a="processing", b="complete", c="test", e="pending", f=None
    )
    stop_before_commit("orders")
    with pytest.raises(Interrupted):
        upserts.merge_orders(get_table(), batch_df)
    assert upserts.merge_orders(get_table(), batch_df) == dict.fromkeys(
        upserts.ORDER_ACTIONS, 1
    )
    merged_rows = collect_rows(get_table().read().drop("action"))
    assert {chr(row[0]) for row in merged_rows} == set("abde")
    assert upserts.merge_orders(get_table(), batch_df)["unchanged"] == 3
    assert_same_rows(get_table().read().drop("action"), merged_rows)


def test_merge_inventory_is_idempotent(spark, data, folder):
    table = upserts.get_merged_inventory_table(spark, folder)
    documents_df = decode_documents(data.documents, INVENTORY)
    upserts.merge_inventory(table, documents_df)
    merged_rows = collect_rows(table.read().drop("action"))
    assert upserts.merge_inventory(table, documents_df)["kept"] == len(merged_rows)
    assert_same_rows(table.read().drop("action"), merged_rows)


@pytest.mark.parametrize(
    "arrivals",
    [
        ["0309|0316", "0323_01", "0323_23", "0324"],
        ["0316|0324", "0323_23", "0309|0323_01"],
    ],
    ids=["in order", "late"],
)
def test_item_history_is_independent_of_snapshot_arrival_order(
    spark, data, awkward_dir, folder, arrivals
):
    raw_df = data.landed(INVENTORY)
    for file_pattern in arrivals:
        table = item_versions.get_history_table(spark, folder)
        item_versions.merge_snapshots(
            table, raw_df.filter(F.col("file_name").rlike(file_pattern))
        )
    assert item_versions.merge_snapshots(table, raw_df) == 0
    assert_matches_sql(table.read(), awkward_dir, sql.INVENTORY_HISTORY_SQL)


def test_status_history_reconciles_row_counts_and_backfills_by_day(data, folder):
    raw_df = data.landed(STATUS)
    paths = (f"{folder}/history", f"{folder}/set_aside")
    history_df, quarantined_df = backfill_status_history(raw_df, data.orders, *paths)
    initial_rows = collect_rows(history_df.select("event_date", "copies"))
    assert (
        sum(copies for _, copies in initial_rows) + quarantined_df.count()
        == raw_df.count()
    )

    backfill_day = date(2025, 3, 23)
    history_df, _ = backfill_status_history(
        raw_df.union(raw_df), data.orders, *paths, days=[backfill_day]
    )
    expected = [
        (day, copies * (2 if day == backfill_day else 1))
        for day, copies in initial_rows
    ]
    assert_same_rows(history_df.select("event_date", "copies"), expected)


@pytest.mark.parametrize("stopped_table", ["track", "set_aside"])
def test_gps_files_are_loaded_exactly_once(
    spark, folder, stop_before_commit, stopped_table
):
    def write_and_load(files: dict[str, str]) -> TrackStore:
        write_files(f"{folder}/landing", files)
        store = TrackStore(spark, folder)
        store.load_new_files(f"{folder}/landing")
        return store

    initial_store = write_and_load(
        {
            "b.csv": "courier_id,lat,lon,ts\nC,2,1,2025-03-01\nC,3,3,2025-03-02\nC,91,0,\n"
        }
    )
    unaffected_files = initial_store.track.read(["2025-03-02"]).inputFiles()
    stop_before_commit(stopped_table)
    with pytest.raises(Interrupted):
        write_and_load(
            {
                "a.csv": "ts,courier_id,lat,lon\n2025-03-01T02:00:00+02:00,C,1,9\nsoon,C,0,0\n"
            }
        )
    write_and_load({})
    store = write_and_load({})
    assert_same_rows(
        store.track.read(),
        [
            ("C", parse_utc("2025-03-01"), 1.0, 9.0, 2),
            ("C", parse_utc("2025-03-02"), 3.0, 3.0, 1),
        ],
    )
    assert_same_rows(
        store.set_aside.read().select("file_name", "reason"),
        [("b.csv", "invalid_position"), ("a.csv", "unreadable_time")],
    )
    assert store.track.read(["2025-03-02"]).inputFiles() == unaffected_files


def test_late_ping_writes_one_row_and_version_metadata_omits_source_files(
    spark, folder
):
    initial_pings = "".join(f"C{i},1,1,2025-03-01\n" for i in range(500))
    store = TrackStore(spark, f"{folder}/store")
    for name, pings in {
        "day.csv": initial_pings,
        "late.csv": "C7,0,0,2025-03-01\n",
    }.items():
        write_files(f"{folder}/landing", {name: f"courier_id,lat,lon,ts\n{pings}"})
        assert store.load_new_files(f"{folder}/landing") == [name]
    assert count_parquet_rows(f"{folder}/store/track") == 501
    assert collect_rows(store.track.read().filter("copies > 1")) == [
        ("C7", parse_utc("2025-03-01"), 0, 0, 2)
    ]
    assert not any(
        ".csv" in version_file.read_text()
        for version_file in Path(folder).rglob("*.json")
    )


def test_repeated_compaction_leaves_one_file_per_day(data, awkward_dir, folder):
    compaction.compact_gps(data.dropped_files, folder)
    compacted_df = compaction.compact_gps(data.dropped_files, folder)
    assert_matches_sql(compacted_df, awkward_dir, sql.COMPACT_GPS_FILES_SQL)
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("event_date").distinct().count()
    )


def test_compaction_raises_on_data_loss(data, folder, monkeypatch):
    monkeypatch.setattr(compaction, "write_by_day", lambda df, _: df.dropna())
    with pytest.raises(compaction.CompactionError):
        compaction.compact_gps(data.dropped_files, folder)
