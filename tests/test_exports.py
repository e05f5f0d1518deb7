"""Tests for source exports and event publishing."""

from __future__ import annotations

import csv
import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from doorstep.cleaning.sql import parse_timestamp_sql
from doorstep.feeds import GPS, ORDERS, STATUS
from doorstep.plans import exports, replay
from doorstep.plans.layout import StorageLayout
from doorstep.sources.curated import CuratedTable
from doorstep.sources.databases import JdbcTable, JsonLinesCollection
from doorstep.sources.landing import LandingFolder
from doorstep.sources.topics import FileTopic
from tests.comparing import (
    assert_same_rows,
    write_files,
    exact,
    frame,
    collect_rows,
    parse_utc,
)


def test_export_schema_is_union_of_document_keys(spark, folder):
    documents = [
        '{"_id": "a", "item_id": 7000000001.0, "shelf": {"_id": 2.5}, "Name": "x"}',
        '{"name": " tea ", "_id": "b", "tags": ["x", "y"], "a.b": true, "e`an": 4006381333931.0}',
        "[1]",
    ]
    write_files(folder, {"dump/items.json": "\n".join(documents)})
    source = JsonLinesCollection(f"{folder}/dump")
    report = exports.export_inventory(
        spark, source, StorageLayout(folder), parse_utc("2025-03-01 10:00")
    )
    assert report.snapshot.name == "inventory_data_20250301_100000.csv"
    assert (report.snapshot.record_count, len(report.preview)) == (2, 2)
    (part_file,) = Path(report.snapshot.path).glob("part-*")
    exported_rows = [
        {name: cell for name, cell in row.items() if cell}
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert exported_rows == [
        {"item_id": "7000000001.0", "Name": "x", "shelf": '{"_id":2.5}'},
        {
            "name": " tea ",
            "a.b": "true",
            "e`an": "4006381333931.0",
            "tags": '["x","y"]',
        },
    ]


def test_empty_sources_write_no_snapshot(spark, folder, caplog):
    orders = CuratedTable(f"{folder}/orders")
    orders.overwrite(frame(spark, [], ORDERS.schema))
    write_files(folder, {"dump/items.json": "null\n"})
    inventory = JsonLinesCollection(f"{folder}/dump")
    reports = exports.export_sources(spark, StorageLayout(folder), orders, inventory)
    assert [tuple(report.summary().values()) for report in reports] == [
        ("orders", "empty", 0, None),
        ("inventory", "empty", 0, None),
    ]
    assert not Path(folder, "landing").exists()
    assert "inventory source is empty" in caplog.text


def test_failed_export_raises_export_error(spark, folder):
    unreachable_source = JdbcTable("jdbc:no-such-database:shop", "Orders")
    with pytest.raises(exports.ExportError, match="orders"):
        exports.export_sources(spark, StorageLayout(folder), unreachable_source, None)


def test_both_exports_report_record_counts(spark, data_dir):
    counts_sql = "SELECT (SELECT count(*) FROM orders_source), (SELECT count(*) FROM item_documents)"
    ((order_count, item_count),) = exact(data_dir, counts_sql)
    reports = collect_rows(exports.source_exports(spark, data_dir))
    assert [report[:3] for report in reports] == [
        ("orders", "success", order_count),
        ("inventory", "success", item_count),
    ]
    for feed, _, _, path in reports:
        assert re.search(rf"/{feed}_data_\d{{8}}_\d{{6}}\.csv$", path)


PAYLOAD_TIMESTAMP_SQL = f"strftime({parse_timestamp_sql('ts')}, '%Y-%m-%dT%H:%M:%SZ')"


def collect_published_rows(query, feed, spark, data_dir) -> list[tuple]:
    """Return the decoded rows, asserting that each payload has the same fields in the same order."""
    messages = collect_rows(query(spark, data_dir))
    for payload, *fields in messages:
        assert "\n" not in payload
        assert list(json.loads(payload).items()) == list(zip(feed.columns, fields))
    return [message[1:] for message in messages]


def test_published_status_events(spark, data_dir):
    expected_sql = (
        f"SELECT order_id, courier_id, status, {PAYLOAD_TIMESTAMP_SQL} FROM status_rows"
    )
    messages = collect_published_rows(
        replay.publish_status_events, STATUS, spark, data_dir
    )
    assert_same_rows(messages, exact(data_dir, expected_sql))


def test_published_coordinates_are_rounded_to_six_decimals(
    awkward_session, awkward_dir
):
    lat, lon = (
        f"CASE WHEN isfinite({axis}) THEN round({axis}, 6) END"
        for axis in ("lat", "lon")
    )
    expected_sql = (
        f"SELECT courier_id, {lat}, {lon}, {PAYLOAD_TIMESTAMP_SQL} FROM gps_rows"
    )
    messages = collect_published_rows(
        replay.publish_gps_events, GPS, awkward_session, awkward_dir
    )
    assert_same_rows(messages, exact(awkward_dir, expected_sql))


def test_repairs_only_unambiguous_dead_letters(spark, folder):
    # These malformed payloads are synthetic.
    ping = b'{"courier_id": "C", "lat": 1.5, "lon": 2, "ts": "2025-03-01"}'
    repairable = [ping.replace(b'"', b"'"), b" [%b, 3, %b, {}]" % (ping, ping)]
    repairable.append(ping.replace(b"}", b', "place": "caf\xe9"}'))
    unrepairable = [
        ping[:-1],
        b"6",
        b"",
        b"{'lat': 1}",
        ping.replace(b'"C"', b'"C\xff"'),
    ]
    unrepairable += [ping.replace(b"-01", b"-01\xff"), ping.replace(b"lat", b"l\xffat")]
    dead_letters = list(enumerate(repairable + unrepairable)) * 2
    retry_topic = FileTopic(folder)
    result = replay.republish_dead_letters(
        frame(spark, dead_letters, "message_id bigint, payload binary"),
        GPS,
        retry_topic,
    )
    assert (result.republished, result.unrepairable) == (4, len(unrepairable))
    expected_repairs = [
        (0, "requoted"),
        (1, "unlisted"),
        (1, "unlisted"),
        (2, "latin1"),
    ]
    assert_same_rows(result.sent.drop("payload"), expected_repairs)
    events = sorted(
        (json.loads(row.payload) for row in retry_topic.read(spark).collect()), key=len
    )
    assert events == [*[json.loads(ping)] * 3, json.loads(ping) | {"place": "café"}]


def test_replayed_dead_letters_have_no_missing_or_corrupt_fields(spark, sample_dir):
    repaired = collect_rows(replay.dead_letter_replay(spark, sample_dir))
    assert {feed for feed, *_ in repaired} == {"status", "gps"}
    for feed, _, _, payload in repaired:
        event = json.loads(payload)
        fields = [event[name] for name in (STATUS if feed == "status" else GPS).columns]
        assert None not in fields and str(fields).isascii()
        assert datetime.fromisoformat(event["ts"].strip())


def test_rerun_after_consumer_failure_does_not_publish_duplicates(
    spark, folder, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    events_df = frame(spark, [("C", 1.0, 2.0, None)] * 3, GPS.schema)
    replays = [replay.ReplaySpec(GPS, events_df, FileTopic(f"{folder}/topic"))]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(replay, "land_events", raise_connection_error)
        replay.replay_feeds(spark, replays, StorageLayout(folder))
    for _ in range(2):
        assert collect_rows(
            replay.replay_feeds(spark, replays, StorageLayout(folder))
        ) == [("gps", None, 3, 3)]


def test_failed_publisher_stops_only_its_own_consumer(spark, folder):
    class FailingTopic(FileTopic):
        def publish(self, payloads):
            raise ConnectionError

    replays = [
        replay.ReplaySpec(
            feed,
            frame(spark, [(None,) * 4], feed.schema),
            topic_cls(f"{folder}/{feed.name}"),
        )
        for feed, topic_cls in ((STATUS, FailingTopic), (GPS, FileTopic))
    ]
    layout = StorageLayout(folder)
    with pytest.raises(ConnectionError):
        replay.replay_feeds(spark, replays, layout)
    assert not Path(layout.consumer(STATUS)).exists()
    assert len(LandingFolder(spark, layout.landing(GPS), GPS).names()) == 1
