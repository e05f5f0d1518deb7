"""Test report tie-breaking and boundary conditions against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from doorstep.feeds import FEEDS
from doorstep.functions.geo import METRES_PER_DEGREE
from doorstep.quality.curated import audit_curated
from doorstep.reports import deliveries, sales, stock, tracks, trips
from tests.comparing import assert_same_rows, frame, parse_utc


def text(time_str: str) -> str:
    """Return a timestamp string on 1 March 2025, or 2 March if the time starts with "+"."""
    return f"2025-03-0{1 + time_str.startswith('+')} {time_str.lstrip('+')}:00"[:19]


def timestamp_at(time_str: str) -> datetime:
    return parse_utc(text(time_str))


def order(order_id: int, order_time: str = "09:00", item_id: int = 5) -> tuple:
    return order_id, 1, item_id, 1, 2.0, "pending", text(order_time), None


def make_event(
    order_id: int, courier_id: str | None, status: str, time_str: str
) -> tuple:
    return order_id, courier_id, status, text(time_str)


def make_ping(courier_id: str | None, time_str: str, lat: float = 1.0) -> tuple:
    return courier_id, lat, 0.0, text(time_str)


@pytest.fixture
def run(spark, folder):
    """Return a function that runs a query over landed tables containing only the given rows."""

    def run_query(query, **rows_by_feed: list[tuple]):
        for feed in (feed for feed in FEEDS if feed.name in rows_by_feed):
            landed_rows = [
                (*row, "a_20250303_000000.csv") for row in rows_by_feed[feed.name]
            ]
            landed_df = frame(spark, landed_rows, f"{feed.schema}, file_name string")
            landed_df.write.parquet(f"{folder}/{feed.name}_landed.parquet")
        return query(spark, folder)

    return run_query


def test_order_timeline(run):
    events = [
        make_event(1, None, "pickup", "10:00"),
        make_event(1, "C", "pickup", "10:00"),
        make_event(1, "B", "pickup", "10:00"),
        make_event(1, "B", " COLLECTED", "10:00"),
        make_event(1, "A", "pickup", "10:05"),
        make_event(1, "B", "delivered", "09:30"),
        make_event(1, "B", "cancelled", "10:30"),
        make_event(1, "B", "delivered", "10:30"),
        make_event(1, "B", "lost", "11:00"),
        make_event(2, "A", "lost", "11:00"),
        make_event(9, "A", "pickup", "11:00"),
    ]
    timeline_df = run(
        deliveries.order_timeline, orders=[order(1), order(2), order(3)], status=events
    )
    assert_same_rows(
        timeline_df.drop("item_id", "order_ts", "order_status"),
        [
            (
                1,
                "B",
                timestamp_at("10:00"),
                timestamp_at("09:30"),
                timestamp_at("10:30"),
                8,
                "cancelled",
            ),
            (2, None, None, None, None, 1, None),
            (3, None, None, None, None, 0, None),
        ],
    )


def test_gps_status_asof_join(run):
    events = [
        make_event(1, "A", "pickup", "10:00"),
        make_event(2, "A", "pickup", "10:00"),
        make_event(1, "A", "delivered", "10:30"),
        make_event(2, "A", "shipped", "10:30"),
        make_event(9, "A", "cancelled", "10:40"),
    ]
    pings = [
        make_ping("A", time_str)
        for time_str in ("09:59:59", "10:00", "10:00", "10:29:59", "+23:00")
    ]
    pings += [
        make_ping("a", "11:00"),
        make_ping(None, "11:00"),
        make_ping("A", "11:00", lat=91.0),
    ]
    result_df = run(
        tracks.gps_status_asof, orders=[order(1), order(2)], status=events, gps=pings
    )
    assert_same_rows(
        result_df.drop("lat", "lon"),
        [
            ("A", timestamp_at("09:59:59"), None, None, None),
            ("A", timestamp_at("10:00"), "picked_up", 2, timestamp_at("10:00")),
            ("A", timestamp_at("10:00"), "picked_up", 2, timestamp_at("10:00")),
            ("A", timestamp_at("10:29:59"), "picked_up", 2, timestamp_at("10:00")),
            ("A", timestamp_at("+23:00"), "delivered", 1, timestamp_at("10:30")),
            ("a", timestamp_at("11:00"), None, None, None),
            (None, timestamp_at("11:00"), None, None, None),
        ],
    )


def test_trip_endpoints(run):
    dropoffs = {
        1: ("A", "14:00"),
        2: ("A", "14:00:01"),
        3: ("A", "10:00"),
        4: ("A", "09:59:59"),
    }
    dropoffs[5] = ("B", "11:00")
    events = [
        make_event(order_id, courier_id, *transition)
        for order_id, (courier_id, delivery_time) in dropoffs.items()
        for transition in (("pickup", "10:00"), ("delivered", delivery_time))
    ]
    pings = [
        make_ping("A", "09:59", 2.0),
        make_ping("A", "09:59", 3.0),
        make_ping("A", "10:01", 1.0),
    ]
    pings += [
        make_ping("A", "14:02", 4.0),
        make_ping("B", "09:58", 5.0),
        make_ping("B", "11:02:01", 6.0),
    ]
    result_df = run(
        trips.trip_endpoints,
        orders=list(map(order, dropoffs)),
        status=events,
        gps=pings,
    )
    assert_same_rows(
        result_df.drop("pickup_lon", "drop_lon"),
        [
            (1, "A", 2.0, 4.0, 2 * METRES_PER_DEGREE),
            (3, "A", 2.0, 2.0, 0.0),
            (5, "B", 5.0, None, None),
        ],
    )


def test_courier_stops(run):
    def make_track(courier_id: str, *points: tuple[str, float]) -> list[tuple]:
        return [
            make_ping(courier_id, time_str, metres / METRES_PER_DEGREE)
            for time_str, metres in points
        ]

    pings = make_track("just long enough", ("10:00", 0), ("10:00", 500), ("10:05", 0))
    pings += make_track("too short", ("10:00", 0), ("10:04:59", 0))
    pings += make_track("signal gap", ("10:00", 0), ("10:05:01", 0))
    pings += make_track(
        "drifting", ("23:57", 0), ("+00:00", 29.9), ("+00:03", 59.8), ("+00:06", 89.9)
    )
    assert_same_rows(
        run(tracks.courier_stops, gps=pings),
        [
            (
                "just long enough",
                timestamp_at("10:00"),
                timestamp_at("10:05"),
                2,
                0.0,
                0.0,
            ),
            ("drifting", timestamp_at("23:57"), timestamp_at("+00:03"), 3, 0.0, 0.0),
        ],
    )


def test_open_order_peaks(run):
    order_times = [
        "10:00",
        "10:30",
        "11:00",
        "12:00",
        "14:00",
        "23:00",
        "+02:59:59",
        "+03:00",
    ]
    orders = [
        order(order_id, time_str) for order_id, time_str in enumerate(order_times, 1)
    ]
    events = [
        make_event(2, "A", "delivered", "11:00"),
        make_event(4, "A", "cancelled", "12:00"),
    ]
    result_df = run(
        deliveries.open_order_peaks,
        orders=[*orders, order(20, item_id=6), order(21, item_id=6)],
        status=events,
        inventory=[(5, "Tea", "Drinks", "W", 1, None)],
    )
    assert_same_rows(
        result_df,
        [
            ("W", date(2025, 3, 1), 5, 2, timestamp_at("10:30")),
            ("W", date(2025, 3, 2), 2, 2, timestamp_at("+02:59:59")),
            (None, date(2025, 3, 1), 2, 2, timestamp_at("09:00")),
        ],
    )


def test_stock_movements(spark):
    snapshots = [
        (5, timestamp_at("08:00"), "W1", 10),
        (5, timestamp_at("10:00"), "W2", 4),
        (5, timestamp_at("+10:00"), None, 9),
    ]
    snapshots += [
        (6, timestamp_at("08:00"), "W1", -2),
        (6, timestamp_at("+10:00"), "W1", 2**31 - 1),
    ]
    snapshots += [(7, timestamp_at("08:00"), "W1", 1)]
    included_orders = [
        (timestamp_at("08:00"), 2, "pending"),
        (timestamp_at("09:59"), 3, "unknown"),
        (timestamp_at("10:00"), 1, "pending"),
    ]
    excluded_orders = [
        (timestamp_at("07:59"), 9, "pending"),
        (timestamp_at("+10:00"), 9, "pending"),
        (None, 9, "pending"),
    ]
    excluded_orders += [
        (timestamp_at("09:00"), 9, "cancelled"),
        (timestamp_at("09:00"), -9, "pending"),
    ]
    snapshot_schema = (
        "item_id bigint, snapshot_at timestamp, warehouse string, stock_level int"
    )
    movements_df = stock.reconcile_stock(
        frame(spark, snapshots, snapshot_schema),
        frame(
            spark,
            [(5, *row) for row in included_orders + excluded_orders],
            "item_id bigint, order_ts timestamp, quantity int, status string",
        ),
    )
    expected = [
        (5, timestamp_at("08:00"), timestamp_at("10:00"), "W2", 10, 4, 5, -1),
        (5, timestamp_at("10:00"), timestamp_at("+10:00"), None, 4, 9, 1, 6),
        (
            6,
            timestamp_at("08:00"),
            timestamp_at("+10:00"),
            "W1",
            -2,
            2**31 - 1,
            0,
            2**31 + 1,
        ),
    ]
    assert_same_rows(movements_df, expected)


def test_recommendations(spark):
    purchases = [
        (1, 5),
        (1, 5),
        (1, 6),
        (1, 7),
        (2, 5),
        (2, 7),
        (3, 6),
        (4, 8),
        (5, None),
        (None, 5),
    ]
    purchases += [(sales.GUEST_CUSTOMER_ID, 5), (sales.GUEST_CUSTOMER_ID, 8)]
    rows = [*((*row, "delivered") for row in purchases), (4, 5, "pending")]
    orders_df = frame(spark, rows, "customer_id bigint, item_id bigint, status string")
    expected = [(5, 7, 1, 2, 1.0, 2.0), (6, 5, 1, 1, 0.5, 1.0), (7, 5, 1, 2, 1.0, 2.0)]
    assert_same_rows(sales.recommend_items(orders_df, places=1), expected)


def test_audit_counts_violations_per_rule(spark):
    noon = timestamp_at("12:00")
    before_noon = timestamp_at("11:59")
    curated_dfs = [
        frame(
            spark,
            [(1, 5, noon, 2.0), (2, 6, None, 2.0), (None, None, noon, None)],
            "order_id bigint, item_id bigint, order_ts timestamp, total_order_value double",
        ),
        frame(
            spark,
            [
                (5, 0, noon),
                (5, -1, None),
                (None, 1, noon),
                (None, 1, noon),
                (7, 1, noon),
            ],
            "item_id bigint, stock_level int, last_update timestamp",
        ),
        frame(
            spark,
            [(1, None, before_noon)] * 2
            + [(1, "C", noon), (1, "C", None), (2, "C", before_noon)],
            "order_id bigint, courier_id string, ts timestamp",
        ),
        frame(spark, [], "courier_id string, event_time timestamp, status string"),
    ]
    violation_counts = {
        ("orders", 3): {"no_id": 1, "no_time": 1, "no_value": 1, "unknown_item": 2},
        ("inventory", 5): {
            "no_id": 2,
            "no_time": 1,
            "negative_stock": 1,
            "repeated_id": 2,
        },
        ("status", 5): {
            "no_courier": 2,
            "no_time": 1,
            "before_order": 2,
            "repeated_row": 2,
        },
        ("gps", 0): {"no_courier": 0, "no_time": 0, "no_status": 0, "repeated_row": 0},
    }
    expected = [
        (table, rule, checked_count, failed_count)
        for (table, checked_count), counts_by_rule in violation_counts.items()
        for rule, failed_count in counts_by_rule.items()
    ]
    assert_same_rows(audit_curated(*curated_dfs), expected)
