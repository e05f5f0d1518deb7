"""Tests for landing folders, stored tables, topics and database readers."""

from __future__ import annotations

import math
import random
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from doorstep.feeds import GPS, INVENTORY, ORDERS, STATUS
from doorstep.session import session_options
from doorstep.sources import versioned
from doorstep.sources.curated import CuratedTable, write_by_day
from doorstep.sources.databases import (
    ConnectorCollection,
    JdbcTable,
    JsonLinesCollection,
)
from doorstep.sources.dropped_files import parse_feed_records, read_drop_area
from doorstep.sources.keyed import KeyedTable, open_table
from doorstep.sources.landing import DEFAULT_MAX_COLUMNS, LandingFolder
from doorstep.sources.storage import Folder
from doorstep.sources.topics import (
    ConnectorTopic,
    FileTopic,
    KafkaTopic,
    kafka_records_to_messages,
)
from doorstep.sources.versioned import (
    VersionedTable,
    partition_by_day,
    partition_by_id_block,
)
from tests.comparing import (
    assert_same_rows,
    write_files,
    frame,
    collect_rows,
    parse_utc,
)
from tests.conftest import Interrupted


@pytest.mark.parametrize(
    "names",
    [
        [
            "a_20250102_000000.csv",
            "z_20250101_000000.csv",
            "a_20251399_000000.csv",
            "plain.csv",
        ],
        ["a_20250102_000000.csv", "b_20250102_000000.csv", "a_20260101_000000.txt"],
        ["a.csv", "b.csv", "deeper/a_20260101_000000.csv"],
        ["a_20250102_000000.csv", "unfinished_20260101_000000.csv/part-0.csv"],
    ],
)
def test_selects_latest_snapshot(spark, folder, names):
    folder = f"{folder}/restored_20300101_000000"
    write_files(folder, dict.fromkeys(names, "order_id\n1\n"))
    assert LandingFolder(spark, folder, ORDERS).newest() == names[0]


def test_folder_without_snapshots_raises(spark, folder):
    write_files(folder, {"notes.txt": ""})
    for path in (folder, f"{folder}/missing"):
        with pytest.raises(FileNotFoundError):
            LandingFolder(spark, path, ORDERS).newest()


def test_snapshot_round_trips_edge_case_values(spark, folder):
    notes = ['"', 'a""b', "a,b", "a\nb", "a\r\nb", "a\r", "\n\n"]
    notes += ["\\", '\\"', " x ", "\t", "#", "\0"]
    prices = [1.005, math.nan, -math.inf, 1e-300, 1.7976931348623157e308]
    rows = [
        (2**63 - 1, -1, None, 1, 0.1, " A ", None, note)
        for note in [*notes, "é" * 300_000]
    ]
    rows += [(1, 1, 1, 1, price, "x", "y", None) for price in prices] + [
        (None,) * 8
    ] * 2
    landing = LandingFolder(spark, f"{folder}/odd [name] {{x}}", ORDERS)
    snapshot = landing.write(frame(spark, rows, ORDERS.schema).repartition(3))
    assert snapshot.record_count == len(rows)
    assert_same_rows(landing.read([landing.newest()]), rows)


def test_snapshot_round_trips_random_strings_across_read_buffers(spark, folder):
    rng = random.Random(4)
    alphabet = '",\\\r\n \t#\0aé\ufeff'
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(100_001)
    ]
    rows = [(text, 1.0, None, next_text) for text, next_text in pairwise(texts)]
    landing = LandingFolder(spark, folder, GPS)
    snapshot = landing.write(frame(spark, rows, GPS.schema).coalesce(1))
    assert collect_rows(landing.read([snapshot.name])) == rows


def test_snapshots_with_same_timestamp_get_unique_names(spark, folder):
    landing = LandingFolder(spark, folder, STATUS)
    for order_id in (1, 2):
        landing.write(
            frame(spark, [(order_id,)], "order_id bigint"),
            parse_utc("2025-03-01 10:00"),
        )
    assert landing.names() == [
        "status_20250301_100000.csv",
        "status_20250301_100001.csv",
    ]
    assert collect_rows(landing.read([landing.newest()])) == [(2, None, None, None)]


def test_external_file_columns_are_mapped_by_each_header(spark, folder):
    files = {
        "a b+.csv": "\ufeffstock_level,x,item_id,name\r\n"
        '12.0,,1,"a ""b"",\r\nc"\r\n\r\nn/a,,2\r\n',
        "b[1].csv": "\nitem_id,item_id,warehouse\n3,4, W \r\n5,6,W,surplus",
        "c.csv": "",
        "d.csv": ",".join(["long" * 3_000, "item_id"]) + "\nx,7\n",
    }
    write_files(folder, files)
    landing = LandingFolder(spark, folder, INVENTORY)
    assert_same_rows(
        landing.read(landing.names(), with_file_name=True),
        [
            (1, 'a "b",\r\nc', None, None, 12, None, "a b+.csv"),
            (2, None, None, None, None, None, "a b+.csv"),
            (3, None, None, " W ", None, None, "b[1].csv"),
            (5, None, None, "W", None, None, "b[1].csv"),
            (7, None, None, None, None, None, "d.csv"),
        ],
    )


@pytest.mark.parametrize("split_bytes", [10**6, 700])
@pytest.mark.parametrize("line_break", ["", "\n"])
def test_malformed_csv_parsing_is_independent_of_split_size(
    awkward_session, folder, split_bytes, line_break
):
    rng = random.Random(6)
    names = [
        "".join(rng.choices(['"', ",", "\r", "a", line_break], k=9)) for _ in range(150)
    ]
    names += ["C2\r", f"long{line_break}" * 400]
    expected_by_line = {
        "name,item_id": ("name", None),
        "  ": ("  ", None),
        '5" nail,2': ('5" nail', 2),
    }
    for item_id, name in enumerate(names):
        expected_by_line['"' + name.replace('"', '""') + f'",{item_id}'] = (
            name,
            item_id,
        )
    lines = ["\r\n\nname,item_id", *expected_by_line]
    text = "".join(line + rng.choice(["\n", "\r\n", "\n\r\n"]) for line in lines)
    write_files(folder, {"a.csv": text, "b.csv": 'item_id,name\r\n1,"last\r"\r\n\t'})
    with session_options(
        awkward_session, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        items_df = LandingFolder(awkward_session, folder, INVENTORY).read(
            ["a.csv", "b.csv"]
        )
        rows = collect_rows(items_df.select("name", "item_id", F.spark_partition_id()))
    assert_same_rows(
        [row[:2] for row in rows],
        [*expected_by_line.values(), ("last\r", 1), (None, None)],
    )
    assert split_bytes > len(text) or len({row[2] for row in rows}) > 2


def test_library_written_batches_skip_file_inspection(spark, folder, monkeypatch):
    landing = LandingFolder(spark, folder, GPS)
    ping_df = frame(spark, [("C", 1.0, 2.0, "t")], GPS.schema)
    for batch_df in (ping_df, ping_df.withColumn("battery", F.lit("7\n%")), ping_df):
        landing.write(batch_df)
    monkeypatch.delattr(Folder, "read")
    monkeypatch.setattr(LandingFolder, "_is_marked", None)
    assert collect_rows(landing.read(landing.names())) == [("C", 1.0, 2.0, "t")] * 3


def test_reads_snapshot_exceeding_default_max_columns(spark, folder):
    columns = [*(f"key{i}" for i in range(DEFAULT_MAX_COLUMNS)), "item_id"]
    text = ",".join(columns) + "\n" + "," * DEFAULT_MAX_COLUMNS + "5\n"
    write_files(folder, {"a.csv/part-0.csv": text, "a.csv/_SUCCESS": "", "b.csv": text})
    items_df = LandingFolder(spark, folder, INVENTORY).read(["a.csv", "b.csv"])
    assert collect_rows(items_df.select("item_id")) == [(5,), (5,)]


def test_drop_area_is_read_recursively(spark, folder):
    write_files(folder, {"a/b/x.csv": "lon,courier_id\n2,C\n", "y.csv.bak": "lon\n3\n"})
    records_df = parse_feed_records(read_drop_area(spark, folder, GPS), GPS)
    assert collect_rows(records_df.drop("path")) == [("C", None, "2", None)]


def test_overwrite_replaces_all_existing_rows(spark, folder):
    tables = [
        CuratedTable(f"{folder}/parquet"),
        CuratedTable(f"{folder}/json", format="json", options={"compression": "gzip"}),
        CuratedTable(catalog_name="overwritten"),
    ]
    for table in tables:
        assert [table.overwrite(spark.range(size)) for size in (5, 2)] == [5, 2]
        assert_same_rows(table.read(spark), [(0,), (1,)])


def test_write_by_day_overwrites_only_selected_partitions(spark, folder):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    schema = "event_date date, value string"
    old_df = frame(spark, [(day, "old") for day in (day1, day2, day3, None)], schema)
    write_by_day(old_df, folder)
    new_df = frame(spark, [(day1, "new"), (day3, "new")], schema)
    stored_df = write_by_day(new_df, folder, [day1, day2])
    assert_same_rows(stored_df, [(day1, "new"), (day3, "old"), (None, "old")])


class TestVersionedTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def reopen(self, spark, folder):
        return lambda: VersionedTable(spark, f"{folder}/t", self.SCHEMA, F.col("key"))

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: frame(spark, values, self.SCHEMA)

    def test_merge_rewrites_only_affected_partitions(self, reopen, rows):
        reopen().commit(rows(("a", 1), ("b", 1)), run=1)
        unaffected_files = reopen().read(["b"]).inputFiles()
        written_partitions = reopen().merge(
            rows(("a", 1), ("a", 2), ("c", 3)), lambda df: df.distinct()
        )
        assert written_partitions == {"a", "c"}
        assert reopen().read(["b"]).inputFiles() == unaffected_files
        assert reopen().notes == {"run": 1}
        assert_same_rows(reopen().read(), [("a", 1), ("a", 2), ("b", 1), ("c", 3)])

    def test_interrupted_commit_leaves_table_unchanged(
        self, reopen, rows, stop_before_commit
    ):
        reopen().commit(rows(("a", 1)))
        stop_before_commit("t")
        with pytest.raises(Interrupted):
            reopen().overwrite(rows(("a", 2)))
        assert collect_rows(reopen().read()) == [("a", 1)]

    def test_concurrent_commit_is_rejected(self, reopen, rows):
        first_writer, second_writer = reopen(), reopen()
        first_writer.commit(rows(("a", 1)))
        with pytest.raises(FileExistsError):
            second_writer.commit(rows(("a", 2)))

    def test_appends_are_compacted_and_replays_ignored(self, reopen, rows, monkeypatch):
        monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PARTITION", 2)
        table = reopen()
        for batch_id in (1, 2, 2, 3):
            table.append_once(rows(("a", batch_id)), f"batch-{batch_id}")
        assert_same_rows(table.read(), [("a", 1), ("a", 2), ("a", 3)])
        assert len(table.read().inputFiles()) == 1
        assert len(table.superseded_paths(keep_versions=1)) == 2
        assert table.superseded_paths(keep_versions=2) == []

    def test_compaction_skips_large_existing_folder(self, reopen, rows, monkeypatch):
        monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PARTITION", 3)
        table = reopen()
        table.commit(rows(*[("a", i**2) for i in range(9_000)]))
        (large_file,) = table.read().inputFiles()
        for i in range(4):
            table.commit(rows(("a", i)))
        assert (
            large_file in table.read().inputFiles()
            and len(table.read().inputFiles()) <= 3
        )
        assert table.read().count() == 9_004

    def test_late_row_does_not_widen_other_scan_ranges(self, spark, folder):
        table = VersionedTable(
            spark, folder, "at timestamp", partition_by_day("at"), sorted_by="at"
        )
        table.commit(
            spark.range(3 * 1_440).select(F.expr("timestamp_seconds(id * 60) AS at"))
        )
        timestamps = ["1970-01-01 03:00", "1970-01-01 23:59", "1900-01-01"]
        nearby_df = table.near(
            frame(spark, [(parse_utc(ts),) for ts in timestamps], "at timestamp"),
            seconds=60,
        )
        assert nearby_df.count() == 10 and len(nearby_df.inputFiles()) == 2

    def test_upserts_and_deletes_persist_across_compactions(
        self, spark, folder, monkeypatch
    ):
        monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PARTITION", 3)
        schema = "id bigint, value int"
        rng = random.Random(2)
        table = KeyedTable(
            spark, folder, schema, partition_by_id_block("id"), "id", key=["id"]
        )
        expected = {row_id: rng.randrange(10**9) for row_id in range(5_000)}
        table.upsert(frame(spark, expected.items(), schema))
        keys = [*range(6), *range(2**20, 2**20 + 6)]
        for step in range(6):
            upserts, deletes = (
                dict.fromkeys(rng.sample(keys, 5), step) for _ in range(2)
            )
            table.upsert(
                *(
                    frame(spark, changes.items(), schema)
                    for changes in (upserts, deletes)
                )
            )
            expected = {
                key: expected[key] for key in expected.keys() - deletes
            } | upserts
            assert_same_rows(open_table(spark, folder).read(), expected.items())

    def test_unseen_returns_distinct_new_rows(self, reopen, rows):
        reopen().commit(rows(("a", None), ("a", 1)))
        incoming_df = rows(("a", None), ("a", 2), ("a", 2), ("b", 1))
        assert_same_rows(reopen().unseen(incoming_df), [("a", 2), ("b", 1)])


def test_published_messages_have_unique_ids(spark, folder):
    topic = FileTopic(folder)
    for _ in range(2):
        topic.publish(frame(spark, [("é",), ("é",)], "payload string"))
    messages = collect_rows(topic.read(spark))
    assert len({message_id for message_id, _, _ in messages}) == 4
    assert {payload for _, _, payload in messages} == {"é".encode()}


def test_kafka_records_are_converted_to_messages(spark):
    publish_time = parse_utc("2025-03-01")
    records_df = frame(
        spark,
        [(0, 5, publish_time, b"{}"), (1, 5, publish_time, None)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_rows(kafka_records_to_messages(records_df)) == [
        (5, publish_time, b"{}"),
        (2**48 + 5, publish_time, b""),
    ]


def test_kafka_stream_limits_offsets_per_trigger(spark, monkeypatch):
    offset_limits = []

    def fake_load(_, **options):
        offset_limits.append(int(options["maxOffsetsPerTrigger"]))
        return frame(
            spark, [], "partition int, offset bigint, timestamp timestamp, value binary"
        )

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    for options in ({}, {"maxOffsetsPerTrigger": "7"}):
        KafkaTopic("broker.example.com:9092", "gps", options).stream(spark)
    assert offset_limits == [1_000_000 * spark.sparkContext.defaultParallelism, 7]


def test_connector_topic_supports_read_stream_and_publish(spark, folder):
    publish_time = parse_utc("2025-03-01")
    schema = "id string, sent_ms bigint, data binary"
    records = [
        (record_id, int(publish_time.timestamp()) * 1_000, b"{}")
        for record_id in ("a-1", "a-1", "b-2")
    ]
    frame(spark, records, schema).write.orc(f"{folder}/topic")
    column_mapping = {
        "message_id": "id",
        "publish_time": "timestamp_millis(sent_ms)",
        "payload": "data",
    }
    topic = ConnectorTopic(
        "orc", {"path": f"{folder}/topic"}, schema=schema, **column_mapping
    )
    ids, *other_columns = map(set, zip(*collect_rows(topic.read(spark))))
    assert len(ids) == 2 and other_columns == [{publish_time}, {b"{}"}]
    assert topic.stream(spark).dtypes == FileTopic(folder).stream(spark).dtypes
    topic.publish(frame(spark, [("é",)], "payload string"))
    assert ("é".encode(),) in collect_rows(topic.read(spark).select("payload"))


@pytest.mark.parametrize("bounds", [(3, 9_000_000_000), (None, None)])
def test_jdbc_read_is_partitioned_by_key_range(spark, monkeypatch, bounds):
    load_calls = []

    def fake_load(_, **options):
        load_calls.append(options)
        return frame(spark, [bounds], "lo bigint, hi bigint")

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    # The URL and password are dummy test values.
    table = JdbcTable(
        "jdbc:example://db/shop", "Orders", {"password": "made-up"}, connections=4
    )
    table.read(spark)
    expected = {
        "format": "jdbc",
        "url": table.url,
        "password": "made-up",
        "dbtable": "Orders",
    }
    if bounds[0]:
        expected |= {"partitionColumn": "order_id", "numPartitions": "4"}
        expected |= {"lowerBound": "3", "upperBound": "9000000000"}
    assert load_calls[-1] == expected | {"fetchsize": "10000"}
    assert "made-up" not in repr(table)


def test_document_sources_return_json_strings(spark, folder):
    document = '{"_id":"1","shelf":{"row":2}}'
    write_files(folder, {"items.json": document + "\n"})
    for source in (
        JsonLinesCollection(folder),
        ConnectorCollection("json", {"path": folder}),
    ):
        assert collect_rows(source.read(spark)) == [(document,)]
