"""Test that streaming results are independent of arrival order, batching and restarts."""

from __future__ import annotations

import json
import math
import threading
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doorstep.cleaning.orders import clean_orders
from doorstep.dataset import Dataset
from doorstep.feeds import GPS, INVENTORY, STATUS
from doorstep.sources.landing import LandingFolder
from doorstep.sources.topics import MESSAGE_SCHEMA, FileTopic
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming import couriers, landing, orders, runner, sql
from doorstep.streaming.landing import open_dead_letter_table, land_events
from doorstep.streaming.pairing import pair_events_with_pings
from doorstep.streaming.runner import DRAIN, Pace
from doorstep.streaming.stock import (
    StockAlertTracker,
    watch_landed_stock,
    track_stock_alerts,
)
from tests.awkward_tables import EDGE_CASE_STRINGS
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

NUM_CHUNKS = 3


def bind_job_to_topic(job, feed):
    return lambda live, _, folder: job(live.spark, live.topic(feed), folder)


def curated(live: Dataset, whole: Dataset, folder: str):
    known_orders_df = clean_orders(whole.live_orders)
    return orders.curate_status_stream(
        live.spark, live.topic(STATUS), known_orders_df, folder
    )


def paired(live: Dataset, _, folder: str):
    return pair_events_with_pings(
        live.spark, live.topic(STATUS), live.topic(GPS), folder
    )


def noticed(live: Dataset, _, folder: str):
    return track_stock_alerts(live.landed_stream(INVENTORY), folder)


@pytest.mark.parametrize(
    ("job", "last_table", "statement"),
    [
        (curated, "set_aside", sql.STREAM_CURATED_STATUS_SQL),
        (
            bind_job_to_topic(orders.track_order_states, STATUS),
            "states",
            sql.STREAM_ORDER_STATE_SQL,
        ),
        (
            bind_job_to_topic(orders.watch_overdue_deliveries, STATUS),
            "alerts",
            sql.STREAM_OVERDUE_DELIVERIES_SQL,
        ),
        (
            bind_job_to_topic(couriers.track_courier_positions, GPS),
            "positions",
            sql.STREAM_COURIER_POSITION_SQL,
        ),
        (
            bind_job_to_topic(couriers.count_fleet_windows, GPS),
            "counted",
            sql.STREAM_FLEET_WINDOWS_SQL,
        ),
        (
            bind_job_to_topic(couriers.watch_signal_loss, GPS),
            "gaps",
            sql.STREAM_SIGNAL_LOSS_SQL,
        ),
        (paired, "pairs", sql.STREAM_GPS_STATUS_JOIN_SQL),
        (noticed, "notices", sql.STREAM_STOCK_ALERTS_SQL),
    ],
    ids=[
        "events",
        "states",
        "alerts",
        "positions",
        "windows",
        "gaps",
        "pairs",
        "notices",
    ],
)
def test_out_of_order_chunks_match_sql_after_restart(
    spark, awkward_dir, folder, stop_before_commit, job, last_table, statement
):
    live = Dataset(spark, f"{folder}/live")
    full_dataset = Dataset(spark, awkward_dir)
    for chunk in range(NUM_CHUNKS):
        for name in ("status_messages", "gps_messages", "inventory_landed"):
            Path(live.path_of(name)).mkdir(parents=True, exist_ok=True)
            rows = pq.read_table(full_dataset.path_of(name))[chunk::NUM_CHUNKS]
            pq.write_table(rows, f"{live.path_of(name)}/{chunk}.parquet")
        if chunk == 1:
            stop_before_commit(last_table)
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                job(live, full_dataset, folder)
        else:
            result_df = job(live, full_dataset, folder)
    assert_matches_sql(result_df, awkward_dir, statement)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (
            bind_job_to_topic(couriers.watch_signal_loss, GPS),
            sql.STREAM_SIGNAL_LOSS_SQL,
        ),
        (paired, sql.STREAM_GPS_STATUS_JOIN_SQL),
        (noticed, sql.STREAM_STOCK_ALERTS_SQL),
    ],
    ids=["gaps", "pairs", "notices"],
)
def test_chunks_in_arrival_order_match_sql(spark, sample_dir, folder, job, statement):
    live = Dataset(spark, f"{folder}/live")
    full_dataset = Dataset(spark, sample_dir)
    arrival_columns = {
        "status_messages": "publish_time",
        "gps_messages": "publish_time",
        "inventory_landed": "file_name",
    }
    for chunk in range(NUM_CHUNKS):
        for name, sort_column in arrival_columns.items():
            Path(live.path_of(name)).mkdir(parents=True, exist_ok=True)
            rows = pq.read_table(full_dataset.path_of(name)).sort_by(sort_column)
            size = len(rows) // NUM_CHUNKS + 1
            pq.write_table(
                rows.slice(chunk * size, size), f"{live.path_of(name)}/{chunk}.parquet"
            )
        result_df = job(live, full_dataset, folder)
    assert_matches_sql(result_df, sample_dir, statement)


@pytest.fixture
def topic(folder) -> FileTopic:
    return FileTopic(f"{folder}/topic", files_per_batch=1)


@pytest.fixture
def send(spark, topic):
    def publish(*payloads: bytes, at: str = "10:00") -> None:
        messages = [
            (hash(payload), parse_utc(f"2025-03-01 {at}"), payload)
            for payload in payloads
        ]
        frame(spark, messages, MESSAGE_SCHEMA).coalesce(1).write.parquet(
            topic.path, mode="append"
        )

    return publish


def make_streaming_jobs(spark, topic: FileTopic, folder: str) -> dict:
    known_orders_df = spark.range(10_000).toDF("order_id")
    return {
        "events": lambda: orders.curate_status_stream(
            spark, topic, known_orders_df, folder
        ),
        "states": lambda: orders.track_order_states(spark, topic, folder),
        "alerts": lambda: orders.watch_overdue_deliveries(spark, topic, folder),
        "windows": lambda: couriers.count_fleet_windows(spark, topic, folder),
        "gaps": lambda: couriers.watch_signal_loss(spark, topic, folder),
        "pairs": lambda: pair_events_with_pings(spark, topic, topic, folder),
    }


@pytest.mark.parametrize(
    "table", ["events", "states", "alerts", "windows", "gaps", "pairs"]
)
def test_incremental_write_volume_is_independent_of_table_size(spark, folder, table):
    def make_message(index: int, minute: int) -> tuple:
        """Build a message that is valid as both a pickup event and a GPS ping."""
        event_time = parse_utc("2025-03-01") + timedelta(minutes=minute)
        fields = {"order_id": index, "courier_id": f"C{index}", "status": "pickup"}
        fields |= {"lat": index % 80, "lon": index // 80, "ts": event_time.isoformat()}
        return (
            hash((index, minute)),
            parse_utc("2025-03-02"),
            json.dumps(fields).encode(),
        )

    rows_written = []
    for size in (100, 1_000):
        topic = FileTopic(f"{folder}/{size}/topic")
        tables_dir = f"{folder}/{size}/tables"
        initial_batch = [make_message(i, i) for i in range(size)]
        incremental_batch = [make_message(i, i + 1) for i in range(9)] + [
            make_message(9, -(10**7))
        ]
        for batch in (initial_batch, incremental_batch):
            rows_before = count_parquet_rows(tables_dir)
            frame(spark, batch, MESSAGE_SCHEMA).write.parquet(topic.path, mode="append")
            make_streaming_jobs(spark, topic, tables_dir)[table]()
        rows_written.append(count_parquet_rows(tables_dir) - rows_before)
    assert 10 <= rows_written[0] == rows_written[1] < 100


def test_invalid_messages_are_quarantined_with_reason(spark, topic, send, folder):
    event = b'{"order_id": 1, "status": "pickup", "ts": "2025-03-01T10:00:00Z"}'
    equivalent = (
        b'{"order_id": "1", "status": "COLLECTED", "ts": "2025-03-01T12:00:00+02:00"}'
    )
    send(event, b'{"order_id": 2}')
    send(event, equivalent, b'{"order_id": 1}', b"")
    known_orders_df = frame(spark, [(1,)], "order_id bigint")
    events_df = orders.curate_status_stream(spark, topic, known_orders_df, folder)
    assert collect_rows(events_df) == [
        (1, None, "picked_up", parse_utc("2025-03-01 10:00"))
    ]
    reasons_df = VersionedTable(spark, f"{folder}/set_aside").read().select("reason")
    assert_same_rows(reasons_df, [("unknown_order",), ("unreadable_time",), ("empty",)])


def test_overdue_alert_is_raised_on_timeout_and_retracted_by_late_event(
    spark, topic, send, folder
):
    def collect_alerts() -> list[tuple]:
        return collect_rows(orders.watch_overdue_deliveries(spark, topic, folder))

    send(
        b'{"order_id": 1, "status": "pickup", "ts": "2025-03-01T10:00:00Z"}', at="10:20"
    )
    assert collect_alerts() == []
    send(b"", at="10:21")
    assert collect_alerts() == [
        (1, parse_utc("2025-03-01 10:00"), parse_utc("2025-03-01 10:20"), None)
    ]
    send(
        b'{"order_id": 1, "status": "delivered", "ts": "2025-03-01T10:20:00Z"}',
        at="09:00",
    )
    assert collect_alerts() == []


def test_signal_loss_is_reported_without_a_subsequent_ping(spark, topic, send, folder):
    send(
        b'{"courier_id": "C", "lat": 0, "lon": 0, "ts": "2025-03-01T10:00:00Z"}',
        at="10:05",
    )
    assert collect_rows(couriers.watch_signal_loss(spark, topic, folder)) == []
    send(b"{}", at="10:06")
    gaps = collect_rows(couriers.watch_signal_loss(spark, topic, folder))
    assert gaps == [("C", parse_utc("2025-03-01 10:00"), None)]


def test_stock_alerts_update_from_completed_snapshots_while_streaming(
    spark, folder, monkeypatch
):
    landing_folder = LandingFolder(spark, f"{folder}/csv", INVENTORY)

    def land_two_snapshots(query, _):
        def collect_alerts() -> list[tuple]:
            query.processAllAvailable()
            return sorted(
                collect_rows(
                    StockAlertTracker(spark, folder).notices.read().select("notice")
                )
            )

        try:
            files = {
                "csv/a_20250301_000000.csv": "item_id,stock_level\n5,0\n",
                "csv/unfinished_20250302_000000.csv/part-0.csv": "item_id,stock_level\n6,0\n",
            }
            write_files(folder, files)
            assert collect_alerts() == [("raised",)]
            restocked_df = frame(
                spark, [(5, None, None, None, 3, None)], INVENTORY.schema
            )
            landing_folder.write(restocked_df, parse_utc("2025-03-03"))
            assert collect_alerts() == [("cleared",), ("raised",)]
        finally:
            query.stop()

    monkeypatch.setattr(runner, "_run_for_a_while", land_two_snapshots)
    assert (
        watch_landed_stock(spark, f"{folder}/csv", folder, Pace(0.5, math.inf)).count()
        == 2
    )


class TestLanding:
    """Tests for landing events as CSV batches. The malformed payloads are synthetic."""

    @pytest.fixture
    def land(self, spark, topic, folder):
        return lambda trigger=DRAIN: land_events(
            spark, topic, STATUS, f"{folder}/csv", folder, trigger
        )

    @pytest.fixture
    def landed_ids(self, spark, folder):
        landing_folder = LandingFolder(spark, f"{folder}/csv", STATUS)
        return lambda: sorted(
            row[0] for row in collect_rows(landing_folder.read(landing_folder.names()))
        )

    def test_writes_one_batch_per_non_empty_flush(
        self, spark, folder, send, land, landed_ids
    ):
        send(b'{"order_id": 1}', b'{"order_id": 1}', b"\xff")
        send(b"[]")
        send(b'{"order_id": "2"}')
        batches = land()
        assert [batch.record_count for batch in batches] == [2, 1]
        assert (
            LandingFolder(spark, f"{folder}/csv", STATUS).newest() == batches[-1].name
        )
        assert landed_ids() == [1, 1, 2]
        rejected_df = (
            open_dead_letter_table(spark, folder).read().select("payload", "reason")
        )
        assert_same_rows(rejected_df, [(b"\xff", "not_utf8"), (b"[]", "not_object")])
        assert land() == []

    def test_batch_written_before_failure_is_not_duplicated_on_restart(
        self, spark, folder, send, land, landed_ids, monkeypatch
    ):
        original_write = LandingFolder.write

        def write_then_fail(*args):
            original_write(*args)
            raise Interrupted

        send(b'{"order_id": 1}', b"{cut")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(LandingFolder, "write", write_then_fail)
            land()
        send(b'{"order_id": 2}')
        land()
        assert landed_ids() == [1, 2]
        assert open_dead_letter_table(spark, folder).read().count() == 1

    def test_new_batch_sorts_after_existing_future_dated_batch(
        self, spark, folder, send, land
    ):
        landing_folder = LandingFolder(spark, f"{folder}/csv", STATUS)
        future_time = datetime.now(UTC) + timedelta(minutes=10)
        landing_folder.write(
            frame(spark, [(1, None, None, None)], STATUS.schema), future_time
        )
        send(b'{"order_id": 2}')
        assert land()[-1].name == landing_folder.newest()

    def test_interrupt_flushes_pending_messages(
        self, send, land, landed_ids, monkeypatch
    ):
        def interrupt(query, _):
            query.processAllAvailable()
            query.stop()
            send(b'{"order_id": 2}')
            raise KeyboardInterrupt

        send(b'{"order_id": 1}')
        monkeypatch.setattr(runner, "_run_for_a_while", interrupt)
        land(Pace(flush_seconds=0.1, run_seconds=math.inf))
        assert landed_ids() == [1, 2]

    def test_extra_fields_are_appended_to_gps_columns(self, spark, topic, send, folder):
        send(
            b'{"courier_id": "C", "imei" : 4006381333931.0, "LAT": {"x": 0.5}}',
            b'{"lat": 1}',
        )
        (batch,) = land_events(spark, topic, GPS, f"{folder}/csv", folder, DRAIN)
        (part_file,) = Path(batch.path).glob("part-*")
        assert sorted(part_file.read_text().splitlines()) == [
            ",1.0,,,,",
            'C,,,,"{""x"":0.5}",4006381333931.0',
            "courier_id,lat,lon,ts,LAT,imei",
        ]

    @pytest.fixture
    def added_fields(self, spark, topic, folder):
        def land_and_collect_extra_fields() -> list[tuple]:
            land_events(spark, topic, GPS, f"{folder}/csv", folder, DRAIN)
            landing_folder = LandingFolder(spark, f"{folder}/csv", GPS)
            return collect_rows(
                landing_folder.read_further(landing_folder.names()).select(
                    "lat", "field", "value"
                )
            )

        return land_and_collect_extra_fields

    def test_extra_fields_preserve_raw_values_and_leave_earlier_batches_unchanged(
        self, send, folder, added_fields
    ):
        send(
            b'{"lat": 1, "a": 1.50, "b": -0, "c": 1E400, "d": true, "e": null, "f": "", "": 1}'
        )
        send(b'{"lat": 2}')
        initial_rows = [
            (1.0, "a", "1.50"),
            (1.0, "b", "-0"),
            (1.0, "c", "1E400"),
            (1.0, "d", "true"),
        ]
        assert_same_rows(added_fields(), initial_rows)
        original_contents = {
            path: path.read_bytes() for path in Path(folder, "csv").glob("*/part-*")
        }

        send(
            rb'{"a": "\u00e9 1.0", "lat": 3, "z": {"y": [1, "a b"], "ts": null}, "n": [ ]}'
        )
        new_rows = [
            (3.0, "a", "é 1.0"),
            (3.0, "z", '{"y":[1,"a b"],"ts":null}'),
            (3.0, "n", "[]"),
        ]
        assert_same_rows(added_fields(), initial_rows + new_rows)
        assert all(
            path.read_bytes() == content for path, content in original_contents.items()
        )

    def test_extra_fields_accept_arbitrary_names_and_values(self, send, added_fields):
        conflicting_names = [
            "LAT",
            "Lat",
            "a.b",
            "`",
            "*",
            "_metadata",
            "_seal",
            "further",
            "rejection",
        ]
        texts = [
            *filter(None, EDGE_CASE_STRINGS),
            *conflicting_names,
            "value",
            '""',
            "#",
            "\0",
            "🚲\r",
            "x" * 9000,
        ]
        send(*[json.dumps({"lat": 1, text: text}).encode() for text in texts])
        assert_same_rows(added_fields(), [(1.0, text, text) for text in texts])

    def test_duplicate_json_key_is_written_once(self, send, added_fields):
        send(b'{"lat": 1, "a": 2, "a": 2}')
        assert added_fields() == [(1.0, "a", "2")]

    def test_timed_run_flushes_pending_messages_on_exit(self, send, land, landed_ids):
        send(b'{"order_id": 1}')
        delayed_send = threading.Timer(1, send, [b'{"order_id": 2}'])
        delayed_send.start()
        land(Pace(flush_seconds=3_600, run_seconds=5))
        delayed_send.join()
        assert landed_ids() == [1, 2]

    def test_stop_when_drained_ends_run_early(self, send, land, landed_ids):
        send(b'{"order_id": 1}')
        start_time = time.monotonic()
        land(Pace(flush_seconds=0.5, run_seconds=120, stop_when_drained=True))
        assert time.monotonic() - start_time < 30
        assert landed_ids() == [1]

    def test_each_feed_has_its_own_default_trigger(
        self, spark, topic, send, folder, monkeypatch
    ):
        triggers = []
        monkeypatch.setattr(landing, "consume", lambda *args: triggers.append(args[-1]))
        send(b"{}")
        for feed in (STATUS, GPS):
            land_events(spark, topic, feed, f"{folder}/csv", folder)
        assert triggers == [Pace(30, 120, True), Pace(10, 30, True)]
