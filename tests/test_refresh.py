"""Test the curated table refresh using handwritten input files and manually computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from doorstep.feeds import FEEDS, GPS, INVENTORY, ORDERS, STATUS
from doorstep.plans.layout import StorageLayout
from doorstep.plans.refresh import refresh_all, refresh_orders
from tests.comparing import assert_same_rows, write_files, collect_rows, parse_utc

INPUT_FILES = {
    "orders/orders_data_20251024_000000.csv": "order_id,status\n9999,pending\n",
    "orders/orders_data_20251026_000000.csv": """order_id,quantity,price,status,order_ts,channel
1000,2,10.50,pending,2025-10-25 09:00:00,app
1000,2,10.50, Complete ,2025-10-25 10:00:00,web
1001,3,1.005,CANCELED,2025-10-25 10:00:00,
1002,,5.00,in progress,not-a-date,
1003,1,100000000,completed,2025-10-25 10:00:00,
1004,1,5.00,delivered,2025-10-25 09:00:00,
1004,1,5.00, TEST ,2025-10-25 10:00:00,
1005,1,5.00,,2025-10-25 10:00:00,
1006,-1,5.00,in_progress,2025-10-25 10:00:00,
,1,5.00,processing,2025-10-25 10:00:00,
""",
    "inventory/inventory_data_20251026_000000.csv": """\
item_id,name,category,warehouse,stock_level,last_update
1, whole MILK ,DAIRY, wh1,12,05-10-2025 09:30
2,ice-cream, frozen,WH2,0,31-02-2025 10:00
3,1L juice,,WH2,,5-10-2025 9:30
3,eggs,dairy&eggs,WH3,-2,2025-10-05 09:30:00
""",
    "status/status_20251025_000000.csv": "status,order_id\npickup,1003\n",
    "status/status_20251026_000000.csv": """order_id,courier_id,status,ts
1000,C100, Pickup,2025-10-25T10:00:00Z
1000,C100,shipped,2025-10-25T15:35:00+05:30
1000,C100,completed,2025-10-25T10:20:00Z
1001,C101,complete,not-a-date
1002,C101,,2025-10-25T10:00:00Z
1004,C102,delivered,2025-10-25T10:00:00Z
9999,C102,delivered,2025-10-25T10:00:00Z
,C102,delivered,2025-10-25T10:00:00Z
""",
    "gps/gps_20251026_000000.csv": """courier_id,lat,lon,ts
C100,48.2,16.37,2025-10-25T10:06:00Z
C101,90,-180,2025-10-25T10:06:00Z
C102,0,0,not-a-date
,-90,180,2025-10-25T10:06:00Z
C100,90.000001,0,2025-10-25T10:06:00Z
C100,0,-180.5,2025-10-25T10:06:00Z
C100,,0,2025-10-25T10:06:00Z
C100,NaN,0,2025-10-25T10:06:00Z
""",
}
EXPECTED_COUNTS = {
    "orders_loaded": 10,
    "orders_written": 6,
    "inventory_loaded": 4,
    "inventory_written": 4,
    "status_loaded": 8,
    "status_written": 5,
    "gps_loaded": 8,
    "gps_valid": 4,
    "gps_written": 7,
}
TEN = parse_utc("2025-10-25 10:00")
PINGED = parse_utc("2025-10-25 10:06")
EXPECTED_CURATED_ORDERS = [
    (1000, "delivered", TEN, "web", Decimal("21.00")),
    (1001, "cancelled", TEN, None, Decimal("3.03")),
    (1002, "pending", None, None, None),
    (1003, "unknown", TEN, None, None),
    (1006, "unknown", TEN, None, Decimal("-5.00")),
    (None, "pending", TEN, None, Decimal("5.00")),
]


def landed(root: str, files: dict[str, str]) -> StorageLayout:
    write_files(f"{root}/landing", files)
    return StorageLayout(root)


def read_stored_orders(spark, layout: StorageLayout):
    orders_df = layout.table(ORDERS).read(spark)
    return orders_df.select(
        "order_id", "status", "order_ts", "channel", "total_order_value"
    )


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> StorageLayout:
    layout = landed(str(tmp_path_factory.mktemp("refresh")), INPUT_FILES)
    assert refresh_all(spark, layout) == EXPECTED_COUNTS
    return layout


def test_orders(spark, refreshed):
    assert_same_rows(read_stored_orders(spark, refreshed), EXPECTED_CURATED_ORDERS)


def test_inventory(spark, refreshed):
    assert_same_rows(
        refreshed.table(INVENTORY).read(spark),
        [
            (
                1,
                "Whole Milk",
                "Dairy",
                " wh1",
                12,
                parse_utc("2025-10-05 09:30"),
                False,
            ),
            (2, "Ice-cream", "Frozen", "WH2", 0, None, True),
            (3, "1l Juice", None, "WH2", 0, None, True),
            (3, "Eggs", "Dairy&eggs", "WH3", -2, None, False),
        ],
    )


def test_status_events(spark, refreshed):
    assert_same_rows(
        refreshed.table(STATUS).read(spark),
        [
            (1000, "C100", "picked_up", TEN),
            (1000, "C100", "in_transit", parse_utc("2025-10-25 10:05")),
            (1000, "C100", "delivered", parse_utc("2025-10-25 10:20")),
            (1001, "C101", "unknown", None),
            (1002, "C101", "unknown", TEN),
        ],
    )


def test_gps_events(spark, refreshed):
    statuses = ("picked_up", "in_transit", "delivered")
    assert_same_rows(
        refreshed.table(GPS).read(spark),
        [
            *[("C100", 48.2, 16.37, PINGED, status) for status in statuses],
            *[("C101", 90.0, -180.0, PINGED, "unknown")] * 2,
            ("C102", 0.0, 0.0, None, None),
            (None, -90.0, 180.0, PINGED, None),
        ],
    )


def test_orders_with_inferred_types(awkward_session, folder):
    layout = landed(folder, INPUT_FILES)
    refresh_orders(awkward_session, layout, infer_types=True)
    assert dict(read_stored_orders(awkward_session, layout).dtypes)["order_id"] == "int"
    assert_same_rows(
        read_stored_orders(awkward_session, layout), EXPECTED_CURATED_ORDERS
    )


def test_type_inference_ignores_malformed_values(spark, folder):
    orders_csv = """order_id,quantity,price,status,order_ts,note,rating,seen,code
1000,n/a,2,pending,12:30,007,4,2025-10-25,1
n/a,3000000000,3,pending,2025-10-25,42,4.5,,x
"""
    layout = landed(
        folder, INPUT_FILES | {"orders/orders_data_20251027_000000.csv": orders_csv}
    )
    assert refresh_all(spark, layout, infer_types=True)["status_written"] > 0
    stored_df = layout.table(ORDERS).read(spark)
    day = parse_utc("2025-10-25")
    assert_same_rows(
        stored_df.drop("customer_id", "item_id", "status"),
        [
            (1000, None, 2.0, None, "007", 4.0, day, "1", None),
            (None, 3 * 10**9, 3.0, day, "42", 4.5, None, "x", Decimal(9 * 10**9)),
        ],
    )


def test_rerun_recovers_from_partial_refresh(spark, folder, refreshed):
    layout = landed(
        folder, {name: text for name, text in INPUT_FILES.items() if "gps" not in name}
    )
    with pytest.raises(FileNotFoundError):
        refresh_all(spark, layout)
    assert refresh_all(spark, landed(folder, INPUT_FILES)) == EXPECTED_COUNTS
    for feed in FEEDS:
        assert_same_rows(
            layout.table(feed).read(spark),
            collect_rows(refreshed.table(feed).read(spark)),
        )


def test_refresh_with_every_batch_and_current_status_only(spark, folder):
    layout = landed(folder, INPUT_FILES)
    counts = refresh_all(spark, layout, every_batch=True, current_status_only=True)
    assert counts == EXPECTED_COUNTS | {
        "status_loaded": 9,
        "status_written": 6,
        "gps_written": 4,
    }
    assert_same_rows(
        layout.table(GPS).read(spark).select("courier_id", "status"),
        [("C100", "in_transit"), ("C101", "unknown"), ("C102", None), (None, None)],
    )


@pytest.mark.parametrize(
    ("emptied", "changes"),
    [
        (
            "orders",
            {
                "orders_loaded": 0,
                "orders_written": 0,
                "status_written": 0,
                "gps_written": 4,
            },
        ),
        ("status", {"status_loaded": 0, "status_written": 0, "gps_written": 4}),
        ("gps", {"gps_loaded": 0, "gps_valid": 0, "gps_written": 0}),
    ],
)
def test_row_counts_with_header_only_file(awkward_session, folder, emptied, changes):
    empty_snapshot = {f"{emptied}/x_20260101_000000.csv": "order_id,courier_id\n"}
    assert (
        refresh_all(awkward_session, landed(folder, INPUT_FILES | empty_snapshot))
        == EXPECTED_COUNTS | changes
    )
