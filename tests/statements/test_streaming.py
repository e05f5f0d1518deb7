"""Tests that each stream expressible in SQL matches its reference query once drained."""

import pytest

from doorstep.streaming import couriers, landing, orders, pairing, sql, stock
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    couriers.stream_courier_position: sql.STREAM_COURIER_POSITION_SQL,
    couriers.stream_fleet_windows: sql.STREAM_FLEET_WINDOWS_SQL,
    couriers.stream_signal_loss: sql.STREAM_SIGNAL_LOSS_SQL,
    landing.gps_schema_evolution: sql.GPS_SCHEMA_EVOLUTION_SQL,
    landing.land_gps_events: sql.LAND_GPS_EVENTS_SQL,
    landing.land_status_events: sql.LAND_STATUS_EVENTS_SQL,
    landing.message_dead_letters: sql.MESSAGE_DEAD_LETTERS_SQL,
    orders.stream_curated_status: sql.STREAM_CURATED_STATUS_SQL,
    orders.stream_order_state: sql.STREAM_ORDER_STATE_SQL,
    orders.stream_overdue_deliveries: sql.STREAM_OVERDUE_DELIVERIES_SQL,
    pairing.stream_gps_status_join: sql.STREAM_GPS_STATUS_JOIN_SQL,
    stock.stream_stock_alerts: sql.STREAM_STOCK_ALERTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
